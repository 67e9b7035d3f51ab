"""The reminder worker's books: one run sent through the queue, and the ledger of every message.

Messages are consumed as a stream and stored; what became of them is worked out
once the queue is drained, so it does not depend on how they were batched.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus import DEFAULT_AS_OF
from lapsus.functions.columns import lead_days, render_message, text_key
from lapsus.operators import audience, campaign, verification
from lapsus.operators import queue as qops
from lapsus.plans.audience import default_run_id
from lapsus.plans.campaign import REMINDER_CAMPAIGN_SQL, run_outcomes
from lapsus.plans.queue import DECODED_CTE, dispatch_reminders
from lapsus.plans.verification import VERDICTS_CTE
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot
from lapsus.streaming.jobs import stream_published_jobs
from lapsus.streaming.queue import PARSED, REMINDER_KEY, stream_decode_jobs
from lapsus.streaming.sources import FILES_PER_TRIGGER, read_stored, start

JOB = (
    "payload string, id long, username string, validts long, confirmed boolean, checked boolean, "
    "valid boolean, email string, reason string, run_id string, lead_days int"
)
LEDGER_COLUMNS = ["run_id", "published_at", "payload", "id", "outcome", "charged"]


def finished_step(spark: SparkSession, path: str, run: Callable[[str], object]) -> str:
    """The folder in which ``run(folder)`` finished, now or in an earlier call with the same ``path``.

    A step that was interrupted has left no record, and starts anew in another folder.
    """
    log = os.path.join(path, "finished")
    done = read_stored(spark, log, "folder string").first()
    if done:
        return done["folder"]
    folder = os.path.join(path, uuid.uuid4().hex)
    run(folder)
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(log)
    return folder


def publish_and_consume(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """One reminder run through the queue: publish a job per due subscriber, and let the worker consume them.

    The handled run is written below ``<out_dir>/handled``: ``outcomes``, ``outbox``,
    the updated ``subscribers``, ``spend``, and ``differences``, the messages that only
    this run's outbox (``queue``) or only that of a plain batch run (``batch``) holds.
    A call with the same ``out_dir`` goes on where the last one stopped.
    """
    work, run_id = out_dir or new_work_dir(spark, "publish_and_consume"), default_run_id(as_of)
    published = finished_step(
        spark, os.path.join(work, "published"), lambda folder: dispatch_reminders(spark, data_dir, as_of, run_id, folder)
    )
    consumed = os.path.join(work, "consumed")
    jobs = stream_published_jobs(spark, os.path.join(published, "jobs"), max_files_per_trigger)
    start(jobs.writeStream.format("parquet").option("path", consumed), False, os.path.join(work, "checkpoint"))

    def handle(folder: str) -> None:
        due = read_stored(spark, consumed, JOB).where("reason IS NULL").withColumn("as_of", F.lit(as_of).cast("long"))
        verifier = verification.current_verdicts(read_table(spark, data_dir, "address_checks"))
        answers = verification.verify_addresses(verification.verification_worklist(due), verifier, os.path.join(folder, "answers"))
        outcomes = write_snapshot(campaign.campaign_outcomes(due, answers, series=False), os.path.join(folder, "outcomes"))
        outbox = write_snapshot(campaign.outbox(outcomes), os.path.join(folder, "outbox"))
        subscribers = audience.distinct_subscribers(read_table(spark, data_dir, "subscribers"))
        write_snapshot(campaign.apply_charges(subscribers, outcomes), os.path.join(folder, "subscribers"))
        write_snapshot(campaign.spend(outcomes, outcomes.select("run_id").distinct()), os.path.join(folder, "spend"))
        batch = campaign.outbox(run_outcomes(spark, data_dir, as_of, run_id, os.path.join(folder, "batch"))).select(*outbox.columns)
        only_queue = outbox.exceptAll(batch).withColumn("found_in", F.lit("queue"))
        only_batch = batch.exceptAll(outbox).withColumn("found_in", F.lit("batch"))
        write_snapshot(only_queue.unionByName(only_batch), os.path.join(folder, "differences"))

    handled = finished_step(spark, os.path.join(work, "handled"), handle)
    text = F.when(F.col("outcome") == "sent", render_message("username"))
    return spark.read.parquet(os.path.join(handled, "outcomes")).select(
        "id", "username", "email", "validts", "lead_days", "charged", "outcome", text.alias("text")
    )


PUBLISH_AND_CONSUME_SQL = (
    "SELECT id, username, email, validts, lead_days, charged, outcome,\n"
    "       CASE WHEN outcome = 'sent' THEN username || ', your subscription is expiring soon' END AS text\n"
    "FROM (" + REMINDER_CAMPAIGN_SQL + ") r"
)


def message_ledger(messages: DataFrame, runs: DataFrame, checks: DataFrame, work: str) -> DataFrame:
    """What became of each distinct message, as if handled by time of publication, run and payload.

    The first sendable message of a reminder is sent, and the later ones are
    duplicates; the first message that a verdict decides for an id and address is
    charged. Both firsts are found by aggregates, which combine before the shuffle,
    so that an id with very many messages is no bottleneck.
    """
    place = F.struct("published_at", "run_id", "payload")
    timed = messages.join(runs.select("run_id", "as_of"), "run_id", "left").withColumn("lead_days", lead_days("validts", F.col("as_of")))
    due = F.col("reason").isNull() & F.col("lead_days").isNotNull()
    has_email = F.coalesce(F.length("email") > 0, F.lit(False))
    good = F.when(F.col("checked"), F.col("valid")).otherwise(F.col("verdict"))
    rows = verification.attach_verdicts(timed.where(due), verification.current_verdicts(checks))
    rows = write_snapshot(rows.withColumn("sendable", has_email & F.coalesce(good, F.lit(False))), os.path.join(work, "due"))

    sent = rows.where("sendable").groupBy(*REMINDER_KEY).agg(F.min(place).alias("sent_at"))
    rows = rows.join(sent, REMINDER_KEY, "left").withColumn("repeats", F.coalesce(place > F.col("sent_at"), F.lit(False)))
    decided = ~F.col("repeats") & has_email & ~F.col("checked") & F.col("verdict").isNotNull()
    rows = rows.withColumn("email_key", text_key("email")).withColumn("decided", decided).drop("sent_at")
    rows = write_snapshot(rows, os.path.join(work, "decided"))

    paid = rows.where("decided").groupBy("id", "email_key").agg(F.min(place).alias("paid_at"))
    asked = rows.where("decided").join(paid, ["id", "email_key"]).withColumn("charged", place == F.col("paid_at")).drop("paid_at")
    outcome = (
        F.when(F.col("repeats"), "duplicate")
        .when(F.col("sendable"), "sent")
        .when(has_email & ~F.col("checked") & F.col("verdict").isNull(), "unverified")
        .otherwise("suppressed")
    )
    handled = asked.unionByName(rows.where("NOT decided").withColumn("charged", F.lit(False))).withColumn("outcome", outcome)
    skipped = timed.where(~due).withColumns({
        "outcome": F.when(F.col("reason").isNotNull(), "undecodable").otherwise("not_due"),
        "id": F.when(F.col("reason").isNull(), F.col("id")),
        "charged": F.lit(False),
        "verdict": F.lit(None).cast("boolean"),
    })
    columns = [*LEDGER_COLUMNS, "verdict", "reason", "as_of"]
    return handled.select(*columns).unionByName(skipped.select(*columns))


def stream_worker_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Account for every message the reminder worker consumes, and store the verdicts it paid for.

    The queue is read as a stream into ``<out_dir>/queue``. The ledger of all messages
    consumed so far goes to a new folder below ``<out_dir>/ledgers``, with the updated
    ``subscribers`` (the latest verdict charged for an id counts), the ``spend`` of each
    run, the ``log`` of each job's steps and the ``quarantine``. It follows from the
    messages and answers alone, so a stop neither loses, repeats nor charges twice.
    """
    work = out_dir or new_work_dir(spark, "stream_worker_ledger")
    stream_decode_jobs(spark, data_dir, os.path.join(work, "queue"), max_files_per_trigger)
    messages = read_stored(spark, os.path.join(work, "queue", "parsed"), PARSED)
    runs, checks, subscribers = (read_table(spark, data_dir, name) for name in ("campaign_runs", "address_checks", "subscribers"))
    folder = os.path.join(work, "ledgers", uuid.uuid4().hex)
    ledger = write_snapshot(message_ledger(messages, runs, checks, folder), os.path.join(folder, "ledger"))

    latest = F.max(F.struct("published_at", "run_id", "payload", "verdict"))["verdict"]
    verdicts = ledger.where("charged").groupBy("id").agg(latest.alias("verdict")).withColumn("charged", F.lit(True))
    write_snapshot(campaign.apply_charges(audience.distinct_subscribers(subscribers), verdicts), os.path.join(folder, "subscribers"))
    write_snapshot(campaign.spend(ledger, runs), os.path.join(folder, "spend"))
    handled = ledger.where("reason IS NULL").withColumn("as_of", F.unix_timestamp())
    write_snapshot(campaign.audit_events(handled), os.path.join(folder, "log"))
    write_snapshot(qops.quarantined(ledger), os.path.join(folder, "quarantine"))
    return ledger.select(*LEDGER_COLUMNS)


STREAM_WORKER_LEDGER_SQL = (
    "WITH "
    + DECODED_CTE.replace("SELECT run_id, published_at,", "SELECT run_id, published_at, payload,", 1)
    + ", "
    + VERDICTS_CTE
    + """,
j AS (
    SELECT m.*, dj.* EXCLUDE (run_id, published_at, payload), r.as_of,
           CASE WHEN dj.validts - r.as_of BETWEEN 1 AND 86400 THEN 1
                WHEN dj.validts - r.as_of BETWEEN 172800 AND 259200 THEN 3 END AS lead_days,
           CASE WHEN NOT dj.checked AND dj.email <> '' THEN v.verdict END AS answer
    FROM m LEFT JOIN dj USING (run_id, published_at, payload) LEFT JOIN campaign_runs r USING (run_id)
           LEFT JOIN v ON v.email_key = lower(dj.email)
), s AS (
    SELECT *, COALESCE(email <> '' AND CASE WHEN checked THEN valid ELSE answer END, false) AS sendable FROM j
), d AS (
    SELECT *, lead_days IS NOT NULL AND COALESCE(bool_or(sendable) OVER (
               PARTITION BY id, validts, lead_days ORDER BY published_at, run_id, payload
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS repeats
    FROM s
), c AS (
    SELECT *, lead_days IS NOT NULL AND NOT repeats AND answer IS NOT NULL AS decided FROM d
)
SELECT run_id, published_at, payload, id,
       CASE WHEN id IS NULL THEN 'undecodable' WHEN lead_days IS NULL THEN 'not_due' WHEN repeats THEN 'duplicate'
            WHEN sendable THEN 'sent' WHEN NOT checked AND email <> '' AND answer IS NULL THEN 'unverified'
            ELSE 'suppressed' END AS outcome,
       decided AND ROW_NUMBER() OVER (PARTITION BY id, lower(email), decided ORDER BY published_at, run_id, payload) = 1 AS charged
FROM c"""
)
