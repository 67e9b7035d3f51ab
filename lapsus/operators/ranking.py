"""Dense 1-based row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the ordering columns and sorted within
each partition; ``monotonically_increasing_id`` then encodes (partition, position)
for free. The per-partition counts form a table with one row per partition
(bounded by the partition count chosen here), whose prefix sums give each
partition's offset. Only that small table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsus.operators.lineage import checkpointed

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def with_row_numbers(
    df: DataFrame,
    order_cols: list[str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus column ``name``: 1, 2, 3, ... in ascending ``order_cols`` order.

    ``order_cols`` must identify rows uniquely. The range-partitioned copy is
    checkpointed to the session's checkpoint directory, so the numbering is
    computed once and survives executor loss.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .drop("_mid")
    )
    tagged = checkpointed(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def with_previous(rows: DataFrame, key: str, block: Column, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the row before each one (``previous``), its ``position`` and the ``total`` of its key.

    Rows of one ``key`` go by ``order``, which must tell them apart; ``block`` must grow with it. A task holds one
    block of a key, and only one row per block crosses over to the next, so a key with very many rows is spread.
    """
    blocked = rows.withColumn("_block", block)
    value, group = F.struct(*values), [key, "_block"]
    edges = blocked.groupBy(*group).agg(F.max(F.struct(*order, value.alias("value"))).alias("last"), F.count(F.lit(1)).alias("n"))
    blocks = Window.partitionBy(key).orderBy("_block")
    edges = edges.select(
        *group,
        F.lag("last.value").over(blocks).alias("_carried"),
        (F.sum("n").over(blocks) - F.col("n")).alias("_before"),
        F.sum("n").over(Window.partitionBy(key)).alias("total"),
    )
    inside = Window.partitionBy(*group).orderBy(*order)
    near = blocked.withColumns({"_near": F.lag(value).over(inside), "_place": F.row_number().over(inside)})
    found = near.join(edges, group)
    return found.withColumns({"previous": F.coalesce("_near", "_carried"), "position": F.col("_before") + F.col("_place")}).drop(
        "_block", "_near", "_place", "_carried", "_before"
    )
