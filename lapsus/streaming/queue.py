"""Streaming jobs over the job queue: decoding, run counters and the reminder worker.

Repeated messages are dropped by the stream's own state, which holds a short key per message in the
checkpoint. No micro-batch reads earlier messages again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsus.functions.columns import SECONDS_PER_DAY, SENDER, due_condition, lead_days, render_message, text_key
from lapsus.operators import queue as qops
from lapsus.operators import verification
from lapsus.plans.queue import DECODE_JOBS_SQL, DECODED_CTE
from lapsus.plans.verification import VERDICTS_CTE
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot
from lapsus.streaming.sources import FILES_PER_TRIGGER, append_batch, read_stored, start, stream_table

PARSED = (
    "published_at timestamp, payload string, id long, username string, validts long, confirmed boolean, "
    "checked boolean, valid boolean, email string, reason string, digest string, run_id string"
)
TOTALS = "run_id string, handled long, spent long, batch_id long"
WAITING = (
    "id long, validts long, lead_days int, username string, checked boolean, valid boolean, email string, "
    "run_id string, published_at timestamp, digest string"
)
OUTBOX = "id long, validts long, lead_days int, sender string, recipient string, text string, run_id string, published_at timestamp, day int"
HANDLED = "upto long, folder string"
MESSAGE_KEY = ["run_id", "published_at", "digest"]
REMINDER_KEY = ["id", "validts", "lead_days"]


def distinct_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int) -> DataFrame:
    """The parsed messages of the queue as a stream, each once however often it was published."""
    messages = stream_table(spark, data_dir, "queue_messages", max_files_per_trigger).select(*qops.MESSAGE_COLUMNS)
    keyed = messages.withColumn("digest", F.sha2(F.coalesce("payload", F.lit("")), 256))
    return qops.parse_messages(keyed.dropDuplicates(MESSAGE_KEY))


def stream_decode_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    wait: bool = False,
) -> DataFrame | StreamingQuery:
    """Decode the queue incrementally into typed snapshots; set bad messages aside with their reason.

    Every distinct message is stored once under ``<out_dir>/parsed``; ``reason`` is
    NULL for a decoded one. Returns the decoded jobs, or the running query when ``wait``.
    """
    work = out_dir or new_work_dir(spark, "stream_decode_jobs")
    path = os.path.join(work, "parsed")
    writer = distinct_stream(spark, data_dir, max_files_per_trigger).writeStream.format("parquet").option("path", path)
    query = start(writer, wait, os.path.join(work, "checkpoint"))
    return query if wait else qops.decoded(read_stored(spark, path, PARSED))


def stream_run_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    wait: bool = False,
) -> DataFrame | StreamingQuery:
    """Running per-run totals of handled jobs and verification spend, kept in the stream's checkpoint.

    A job is charged if it is due and unchecked, and its address has an answer when the job is counted.
    After each micro-batch, the totals of the runs it holds are appended to ``<out_dir>/totals``. Returns
    the totals of all runs, or the running query when ``wait``.
    """
    work = out_dir or new_work_dir(spark, "stream_run_counters")
    log = os.path.join(work, "totals")
    runs = read_table(spark, data_dir, "campaign_runs").select("run_id", "as_of")
    answered = verification.current_verdicts(read_table(spark, data_dir, "address_checks")).select("email_key", F.lit(True).alias("answered"))
    jobs = distinct_stream(spark, data_dir, max_files_per_trigger).where("reason IS NULL").join(runs, "run_id", "left")
    candidate = due_condition(F.col("validts"), F.col("as_of")) & ~F.col("checked") & (F.length("email") > 0)
    # The other jobs are spread by their digest, which is no address, so that they don't meet in one task.
    asked = jobs.withColumn("email_key", F.when(candidate, text_key("email")).otherwise(F.col("digest"))).join(answered, "email_key", "left")
    counted = asked.groupBy("run_id").agg(F.count("*").alias("handled"), F.count("answered").alias("spent"))
    writer = counted.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: append_batch(batch, log, batch_id))
    query = start(writer, wait, os.path.join(work, "checkpoint"))
    # Totals only grow, so the newest ones are the largest.
    return query if wait else read_stored(spark, log, TOTALS).groupBy("run_id").agg(F.max("handled").alias("handled"), F.max("spent").alias("spent"))


class WaitingJobs:
    """The due jobs of the queue that have not been sent, below `path`.

    Micro-batches add theirs. Once handled, the jobs that still wait are written to a new folder, with a
    record that says up to which batch it goes; the jobs of these batches are then not read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        last = read_stored(spark, os.path.join(path, "handled"), HANDLED).orderBy(F.desc("upto")).first()
        self.upto, self.folder = last or (-1, None)
        stored = read_stored(spark, os.path.join(path, "new"), f"{WAITING}, batch_id long").where(F.col("batch_id") > self.upto)
        last_id = stored.agg(F.max("batch_id")).first()[0]
        #: The last batch with stored jobs, if only by a call that stopped before it handled them.
        self.taken = self.upto if last_id is None else last_id

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, "new", f"batch_id={batch_id}")

    def add(self, jobs: DataFrame, batch_id: int) -> None:
        """Store the jobs of a batch; if it is repeated, they are stored twice, which does no harm."""
        jobs.write.mode("append").parquet(self.batch_path(batch_id))
        self.taken = max(self.taken, batch_id)

    def read(self) -> DataFrame:
        """All waiting jobs."""
        folders = [self.batch_path(k) for k in range(self.upto + 1, self.taken + 1)] + ([self.folder] if self.folder else [])
        return self.spark.read.schema(WAITING).parquet(*folders) if folders else self.spark.createDataFrame([], WAITING)

    def keep(self, jobs: DataFrame) -> None:
        """Let only `jobs` wait, of all taken so far."""
        folder = os.path.join(self.path, "waiting", uuid.uuid4().hex)
        jobs.write.parquet(folder)
        self.spark.createDataFrame([(self.taken, folder)], HANDLED).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "handled"))
        self.upto, self.folder = self.taken, folder


def send_reminders(waiting: WaitingJobs, checks: DataFrame, outbox_path: str) -> None:
    """Send every waiting reminder that can be sent, from the earliest job of its key; the unanswered ones wait on.

    Of the outbox, only the days on which the waiting subscriptions end are read.
    """
    jobs = waiting.read().withColumn("day", F.floor(F.col("validts") / SECONDS_PER_DAY).cast("int")).persist()
    try:
        days = [r["day"] for r in jobs.select("day").distinct().collect()]
        sent = read_stored(jobs.sparkSession, outbox_path, OUTBOX).where(F.col("day").isin(days)).select(*REMINDER_KEY)
        verdicts = verification.current_verdicts(checks)
        asked = verification.attach_verdicts(jobs.join(sent, REMINDER_KEY, "left_anti"), verdicts)
        asked = write_snapshot(asked, os.path.join(waiting.path, "asked", uuid.uuid4().hex))
    finally:
        jobs.unpersist()
    good = asked.where(verification.deliverable_condition())
    first = Window.partitionBy(*REMINDER_KEY).orderBy("published_at", "run_id", "digest")
    good.withColumn("n", F.row_number().over(first)).where("n = 1").select(
        *REMINDER_KEY,
        F.lit(SENDER).alias("sender"),
        F.col("email").alias("recipient"),
        render_message("username").alias("text"),
        "run_id",
        "published_at",
        "day",
    ).write.mode("append").partitionBy("day").parquet(outbox_path)
    # A later answer can turn a refused address into a good one, so refused jobs wait too.
    rest = asked.where(~F.col("checked")).join(good.select(*REMINDER_KEY), REMINDER_KEY, "left_anti")
    waiting.keep(rest.drop("verdict", "day").dropDuplicates(MESSAGE_KEY))


def process_reminder_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    wait: bool = False,
) -> DataFrame | StreamingQuery:
    """The reminder worker as a stream: take in jobs, verify unchecked addresses, send each reminder once.

    Bad messages go to ``<out_dir>/quarantine`` with their reason, due jobs to ``<out_dir>/jobs``. Once the
    queue is drained, reminders go to ``<out_dir>/outbox``, each from its earliest deliverable job; with
    ``wait`` they go out after every micro-batch, and the running query is returned. Verifier answers are
    read anew each time. A job without a good one waits and is tried again; one without a username is not sent.
    """
    work = out_dir or new_work_dir(spark, "process_reminder_jobs")
    waiting, outbox_path = WaitingJobs(spark, os.path.join(work, "jobs")), os.path.join(work, "outbox")

    def take(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            append_batch(qops.quarantined(rows), os.path.join(work, "quarantine"), batch_id)
            due = rows.where("reason IS NULL AND username IS NOT NULL AND length(email) > 0 AND (valid OR NOT checked)")
            due = due.join(read_table(spark, data_dir, "campaign_runs").select("run_id", "as_of"), "run_id")
            due = due.withColumn("lead_days", lead_days("validts", F.col("as_of"))).where("lead_days IS NOT NULL")
            waiting.add(due.select(*(c.split()[0] for c in WAITING.split(", "))), batch_id)
        finally:
            rows.unpersist()
        if wait:
            send()

    def send() -> None:
        send_reminders(waiting, read_table(spark, data_dir, "address_checks"), outbox_path)

    writer = distinct_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(take)
    query = start(writer, wait, os.path.join(work, "checkpoint"))
    if wait:
        return query
    send()
    return read_stored(spark, outbox_path, OUTBOX).select(*REMINDER_KEY, "sender", "recipient", "text")


STREAM_DECODE_JOBS_SQL = DECODE_JOBS_SQL

STREAM_RUN_COUNTERS_SQL = (
    "WITH "
    + DECODED_CTE
    + ", "
    + VERDICTS_CTE
    + """
SELECT dj.run_id, COUNT(*) AS handled,
       COUNT(*) FILTER (WHERE (dj.validts - r.as_of BETWEEN 1 AND 86400 OR dj.validts - r.as_of BETWEEN 172800 AND 259200)
                          AND NOT dj.checked AND dj.email <> '' AND v.verdict IS NOT NULL) AS spent
FROM dj LEFT JOIN campaign_runs r USING (run_id) LEFT JOIN v ON v.email_key = lower(dj.email)
GROUP BY dj.run_id"""
)

PROCESS_REMINDER_JOBS_SQL = (
    "WITH "
    + DECODED_CTE
    + ", "
    + VERDICTS_CTE
    + """,
j AS (
    SELECT dj.*, CASE WHEN dj.validts - r.as_of BETWEEN 1 AND 86400 THEN 1
                      WHEN dj.validts - r.as_of BETWEEN 172800 AND 259200 THEN 3 END AS lead_days
    FROM dj JOIN campaign_runs r USING (run_id)
), d AS (
    SELECT j.* FROM j LEFT JOIN v ON v.email_key = lower(j.email)
    WHERE j.lead_days IS NOT NULL AND j.email <> ''
      AND ((j.checked AND j.valid) OR (NOT j.checked AND v.verdict))
), f AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id, validts, lead_days ORDER BY published_at, run_id) AS rn FROM d
)
SELECT id, validts, CAST(lead_days AS INTEGER) AS lead_days, 'info@website.com' AS sender, email AS recipient,
       username || ', your subscription is expiring soon' AS text
FROM f WHERE rn = 1"""
)
