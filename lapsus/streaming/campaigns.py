"""Campaign runs that start without waiting for each other, and the worker that drains their shared queue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsus.functions.columns import SECONDS_PER_DAY, SENDER, render_message
from lapsus.operators import audience, verification
from lapsus.operators.campaign import REMINDER_KEY
from lapsus.operators.queue import job_payload
from lapsus.plans.campaign import SERIES_CTE
from lapsus.sources.tables import new_work_dir, read_table
from lapsus.streaming.jobs import stream_published_jobs
from lapsus.streaming.sources import FILES_PER_TRIGGER, read_stored, start
from lapsus.streaming.versions import BucketedTable

SUBSCRIBER = "id long, username string, validts long, confirmed boolean, checked boolean, valid boolean, email string, charged boolean"
JOB = "run_id string, id long"
MESSAGE = "id long, validts long, lead_days int, sender string, recipient string, text string, run_id string, day int"


class SharedQueue:
    """The queue of all runs below `path`, with the worker's outbox, handled jobs and subscriber table.

    Everything can be called again after a stop: a run that was not wholly published is published again, and
    repeated jobs change nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str):
        self.spark, self.data_dir, self.path = spark, data_dir, path
        self.folder = lambda name: os.path.join(path, name)
        spark.createDataFrame([], "value string").write.mode("append").text(self.folder("jobs"))

    def start_runs(self, runs: DataFrame) -> None:
        """Publish a job per subscriber due in each of `runs` (run_id, as_of), and return before any is handled."""
        new = runs.select("run_id", "as_of").join(read_stored(self.spark, self.folder("started"), "run_id string"), "run_id", "left_anti")
        due = audience.due_per_run(read_table(self.spark, self.data_dir, "subscribers"), new)
        jobs = due.select("run_id", job_payload(F.col("run_id")).alias("payload"))
        jobs.write.mode("append").partitionBy("run_id").text(self.folder("jobs"))
        new.select("run_id").coalesce(1).write.mode("append").parquet(self.folder("started"))

    def start_worker(self, wait: bool = False, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
        """Handle the queue's jobs: drain it and stop, or keep polling when `wait`.

        Verifier answers are read anew for every micro-batch. A reminder is sent once, by the first job whose
        address is good, and the subscriber table takes each verdict with its charge.
        """
        table = self.subscribers()
        if not table.folders:
            source = audience.distinct_subscribers(read_table(self.spark, self.data_dir, "subscribers"))
            table.replace(source.withColumn("charged", F.lit(False)))

        def handle(batch: DataFrame, batch_id: int) -> None:
            verdicts = verification.current_verdicts(read_table(self.spark, self.data_dir, "address_checks"))
            jobs = verification.attach_verdicts(batch, verdicts).withColumn("day", F.floor(F.col("validts") / SECONDS_PER_DAY).cast("int")).persist()
            try:
                self.send(jobs.where(verification.deliverable_condition()))
                answered = jobs.where("verdict IS NOT NULL").select("id", "verdict").distinct()
                if touched := table.touched(answered):
                    table.replace(with_charges(table.read(touched), answered))
                jobs.select("run_id", "id").write.mode("append").parquet(self.folder("handled"))
            finally:
                jobs.unpersist()

        jobs = stream_published_jobs(self.spark, self.folder("jobs"), max_files_per_trigger).where("reason IS NULL")
        return start(jobs.writeStream.foreachBatch(handle), wait, self.folder("checkpoint"))

    def send(self, jobs: DataFrame) -> None:
        """Add the reminders of `jobs` to the outbox, but for those in it; only the days they end on are read."""
        days = [r["day"] for r in jobs.select("day").distinct().collect()]
        new = jobs.join(self.outbox().where(F.col("day").isin(days)).select(*REMINDER_KEY), REMINDER_KEY, "left_anti")
        first = new.groupBy(*REMINDER_KEY, "day").agg(F.min(F.struct("run_id", "email", "username")).alias("job"))
        text = render_message("job.username").alias("text")
        messages = first.select(*REMINDER_KEY, F.lit(SENDER).alias("sender"), F.col("job.email").alias("recipient"), text, "job.run_id", "day")
        messages.write.mode("append").partitionBy("day").parquet(self.folder("outbox"))

    def subscribers(self) -> BucketedTable:
        """The subscriber table with the verdicts stored so far, and whether each row was charged."""
        return BucketedTable(self.spark, self.folder("subscribers"), SUBSCRIBER, F.col("id"))

    def outbox(self) -> DataFrame:
        return read_stored(self.spark, self.folder("outbox"), MESSAGE)

    def handled(self) -> DataFrame:
        """Each job (run_id, id) that the worker has handled, once."""
        return read_stored(self.spark, self.folder("handled"), JOB).distinct()

    def progress(self) -> DataFrame:
        """(run_id, jobs, handled, percent) of every started run, also while the worker is busy."""
        published = self.spark.read.option("recursiveFileLookup", "true").text(self.folder("jobs")).select(F.from_json("value", JOB).alias("job"))
        jobs = published.select("job.*").distinct().groupBy("run_id").agg(F.count("id").alias("jobs"))
        done = self.handled().groupBy("run_id").agg(F.count("id").alias("handled"))
        runs = read_stored(self.spark, self.folder("started"), "run_id string").distinct().join(jobs, "run_id", "left").join(done, "run_id", "left")
        runs = runs.fillna(0, ["jobs", "handled"])
        return runs.withColumn("percent", F.when(F.col("jobs") > 0, F.floor(100 * F.col("handled") / F.col("jobs"))))


def with_charges(subscribers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """`subscribers` with the verdicts (id, verdict) of those not checked yet, each of which is charged."""
    joined = subscribers.join(verdicts, "id", "left")
    new = ~F.col("checked") & F.col("verdict").isNotNull()
    changes = {"valid": F.when(new, F.col("verdict")).otherwise(F.col("valid")), "charged": F.col("charged") | new, "checked": F.col("checked") | new}
    return joined.withColumns(changes).drop("verdict")


def campaigns_without_waiting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Start every campaign run at once and let the worker drain their shared queue.

    Per subscriber due in any run: the runs' jobs, the messages sent and whether its address check was charged.
    A call with the same ``out_dir`` goes on where the last one stopped, and starts only new runs.
    """
    queue = SharedQueue(spark, data_dir, out_dir or new_work_dir(spark, "campaigns_without_waiting"))
    queue.start_runs(read_table(spark, data_dir, "campaign_runs"))
    queue.start_worker(max_files_per_trigger=max_files_per_trigger)
    jobs = queue.handled().groupBy("id").agg(F.count("run_id").alias("jobs"))
    messages = queue.outbox().groupBy("id").agg(F.count("lead_days").alias("messages"))
    charged = queue.subscribers().read().select("id", "charged")
    found = jobs.join(messages, "id", "left").join(charged, "id", "left")
    return found.select("id", "jobs", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), F.coalesce("charged", F.lit(False)).alias("charged"))


CAMPAIGNS_WITHOUT_WAITING_SQL = (
    "WITH "
    + SERIES_CTE
    + """
SELECT id, COUNT(*) AS jobs, COUNT(*) FILTER (WHERE outcome = 'sent') AS messages, bool_or(charged) AS charged
FROM so GROUP BY id"""
)
