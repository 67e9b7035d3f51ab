"""Mixing sources to target weights: repeat or thin out each source's documents.

Sizes are words per source. A document is emitted floor(rate) times, plus once more with a probability
equal to the rate's fraction, drawn by a hash of its id, so that reruns choose alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.operators.lineage import checkpointed
from lapsus.operators.ranking import with_row_numbers

WEIGHTS = (5, 2, 1)
MAX_RATE = 3.0
SEED = 17
DRAWS = 4096


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and \\t-\\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources by code point, null last, take the weights in turn. All words are shared out by weight; a
    target stops at `max_rate` times its source, and the excess is shared again among the others. Each
    round caps at least one source more, and only sums come to the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    ranked = with_row_numbers(totals, ["last", "source"], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * max_rate).alias("most"))
    whole = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("most") <= per_weight * F.col("weight")
        n, used, open_weight = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not open_weight:
            break
        capped, per_weight = n, (whole - (used or 0.0)) / open_weight
    return ranked.select("source", "source_size", F.least("most", per_weight * F.col("weight")).alias("target"))


def draw(doc_id: Column, seed: int = SEED) -> Column:
    """A document's draw: one of 4,096 equally likely numbers from 0, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(DRAWS))


def source_plan(docs: DataFrame, weights: tuple[int, ...], max_rate: float, seed: int) -> DataFrame:
    """(source, source_size, target, whole, below) of `docs` (doc_id, source, size).

    Each document of a source is taken `whole` times, and once more if its draw is under `below`. With few
    or very long documents, independent draws can miss the target by far; `below` is therefore the
    fraction of the source's words, counted in the order of the draws, rather than of the numbers drawn.
    """
    drawn = checkpointed(docs.groupBy("source", draw(F.col("doc_id"), seed).alias("draw")).agg(F.sum("size").alias("size")))
    targets = source_targets(drawn, weights, max_rate).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("more", (rate - F.floor(rate)) * F.col("source_size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    spread = drawn.withColumn("middle", upto - F.col("size") / 2).join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    below = F.coalesce(F.max(F.when((F.col("middle") <= F.col("more")) & (F.col("more") > 0), F.col("draw") + 1)), F.lit(0))
    return spread.groupBy("of_source", "source_size", "target", "whole").agg(below.alias("below"))


def with_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: float = MAX_RATE, seed: int = SEED) -> DataFrame:
    """`docs` (doc_id, source, size) with source_size, target and copies."""
    plan = source_plan(docs.select("doc_id", "source", "size"), weights, max_rate, seed)
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    extra = (draw(F.col("doc_id"), seed) < F.col("below")).cast("long")
    return joined.withColumn("copies", F.col("whole") + extra).drop("of_source", "whole", "below")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: float = MAX_RATE, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of `docs`, each as often as the mix takes it, with unchanged columns.

    Null texts have size 0. Documents without words go with their source; a source without any words is
    left out. Rows with equal ids are taken equally often. An empty table gives an empty one.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    sized = docs.select(row).select("row", "row.doc_id", "row.source", word_count(F.col("row.text")).alias("size"))
    mixed = with_copies(sized, weights, max_rate, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    planned = with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
