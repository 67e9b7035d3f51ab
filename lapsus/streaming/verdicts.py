"""Keeping the subscriber table current from verifier answers arriving as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsus.functions.columns import answer_rank, rank_verdict, text_key
from lapsus.operators.audience import SUBSCRIBER_COLUMNS, distinct_subscribers
from lapsus.plans.verification import APPLY_VERDICTS_SQL
from lapsus.sources.tables import new_work_dir, read_table
from lapsus.streaming.sources import FILES_PER_TRIGGER, append_batch, read_stored, start, stream_table
from lapsus.streaming.versions import BucketedTable

#: A subscriber, and the rank of the answer that its address got; NULL until one has been applied.
SUBSCRIBER = "id long, username string, validts long, confirmed boolean, checked boolean, valid boolean, email string, answer long"
ANSWERS = "email_key string, answer long, batch_id long"


def with_answers(subscribers: DataFrame, answers: DataFrame) -> DataFrame:
    """`subscribers` updated by (email_key, answer): a row takes its address's answer unless it has a newer one.

    A subscriber that was checked before any answer keeps its flags.
    """
    found = answers.select("email_key", F.col("answer").alias("_answer"))
    # Rows without an address are spread by their id, so that they don't meet in one task.
    key = F.coalesce(text_key("email"), F.concat(F.lit("\n"), F.col("id").cast("string")))
    joined = subscribers.join(found, key == F.col("email_key"), "left")
    open_ = ~F.col("checked") | F.col("answer").isNotNull()
    newer = F.coalesce(open_ & (F.col("_answer") > F.coalesce("answer", F.lit(-(2**63)))), F.lit(False))
    return joined.select(
        "id",
        "username",
        "validts",
        "confirmed",
        (F.col("checked") | newer).alias("checked"),
        F.when(newer, rank_verdict("_answer")).otherwise(F.col("valid")).alias("valid"),
        "email",
        F.when(newer, F.col("_answer")).otherwise(F.col("answer")).alias("answer"),
    )


def stream_apply_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    wait: bool = False,
) -> DataFrame | StreamingQuery:
    """The subscriber table, updated by every micro-batch of verifier answers, which come late and out of order.

    The table lies in ``<out_dir>/subscribers``, in buckets by address. Each row keeps the time of the answer
    it got, so a late answer with an older time never overrides a newer one, and a repeated batch changes
    nothing. A batch rewrites the buckets of its addresses. Each start takes in the subscribers that are new
    in the source, with the answers that came before them. Returns the table, or the running query when ``wait``.
    """
    work = out_dir or new_work_dir(spark, "stream_apply_verdicts")
    log = os.path.join(work, "answers")
    table = BucketedTable(spark, os.path.join(work, "subscribers"), SUBSCRIBER, text_key("email"))

    source = distinct_subscribers(read_table(spark, data_dir, "subscribers")).withColumn("answer", F.lit(None).cast("long"))
    new = source.join(table.read().select("id"), "id", "left_anti") if table.folders else source
    if touched := table.touched(new):
        known = read_stored(spark, log, ANSWERS).groupBy("email_key").agg(F.max("answer").alias("answer"))
        table.replace(table.read(touched).unionByName(with_answers(new, known)))

    def update(batch: DataFrame, batch_id: int) -> None:
        given = batch.where(F.col("verdict").isNotNull() & F.col("email").isNotNull())
        answers = given.groupBy(text_key("email").alias("email_key")).agg(F.max(answer_rank("answered_at", "verdict")).alias("answer")).persist()
        try:
            append_batch(answers, log, batch_id)
            if touched := table.touched(answers.select(F.col("email_key").alias("email"))):
                table.replace(with_answers(table.read(touched), answers))
        finally:
            answers.unpersist()

    writer = stream_table(spark, data_dir, "address_checks", max_files_per_trigger).writeStream.foreachBatch(update)
    query = start(writer, wait, os.path.join(work, "checkpoint"))
    return query if wait else table.read().select(*SUBSCRIBER_COLUMNS)


# The stream's final table equals the batch update over all answers.
STREAM_APPLY_VERDICTS_SQL = APPLY_VERDICTS_SQL
