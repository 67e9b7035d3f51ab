"""Job queue jobs: decoding, quarantine, duplicates, orphans, lateness, reconciliation
and the dispatch run that publishes jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus import DEFAULT_AS_OF
from lapsus.operators import audience
from lapsus.operators import queue as ops
from lapsus.plans.audience import RUN_DUE_CTE, SUBSCRIBERS_CTE, default_run_id, due_subscribers
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def decode_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed subscriber snapshots of the distinct decodable messages.

    Undecodable messages are written with their reason to ``<out_dir>/quarantine``;
    the decoded jobs to ``<out_dir>/jobs``, which is returned.
    """
    work = out_dir or new_work_dir(spark, "decode_jobs")
    parsed = ops.decode_jobs(_messages(spark, data_dir))
    stored = write_snapshot(parsed, os.path.join(work, "parsed"))
    write_snapshot(ops.quarantined(stored), os.path.join(work, "quarantine"))
    return write_snapshot(ops.decoded(stored), os.path.join(work, "jobs"))


# Distinct messages and the decodable ones, with the snapshot fields.
DECODED_CTE = """m AS (SELECT DISTINCT run_id, published_at, payload FROM queue_messages),
dj AS (
    SELECT run_id, published_at,
           CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
           json_extract_string(payload, '$.username') AS username,
           CAST(json_extract(payload, '$.validts') AS BIGINT) AS validts,
           CASE json_extract(payload, '$.confirmed')::VARCHAR WHEN '1' THEN true WHEN '0' THEN false END AS confirmed,
           CASE json_extract(payload, '$.checked')::VARCHAR WHEN '1' THEN true WHEN '0' THEN false END AS checked,
           CASE json_extract(payload, '$.valid')::VARCHAR WHEN '1' THEN true WHEN '0' THEN false END AS valid,
           json_extract_string(payload, '$.email') AS email
    FROM (SELECT * FROM m WHERE CASE WHEN COALESCE(json_valid(payload), false)
                                     THEN json_type(payload) = 'OBJECT' ELSE false END) o
    WHERE json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
      AND json_extract(payload, '$.checked')::VARCHAR IN ('0', '1')
)"""

DECODE_JOBS_SQL = "WITH " + DECODED_CTE + " SELECT * FROM dj"


def duplicate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than once, with the number of copies."""
    return ops.duplicate_jobs(_messages(spark, data_dir))


DUPLICATE_JOBS_SQL = """
SELECT run_id, published_at, payload, COUNT(*) AS copies
FROM queue_messages GROUP BY ALL HAVING COUNT(*) > 1
"""


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decoded(ops.decode_jobs(_messages(spark, data_dir)))


def orphan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded jobs naming a subscriber id absent from the subscriber table."""
    return ops.orphan_jobs(_jobs(spark, data_dir), read_table(spark, data_dir, "subscribers"))


ORPHAN_JOBS_SQL = (
    "WITH "
    + DECODED_CTE
    + """
SELECT run_id, id, COUNT(*) AS jobs FROM dj
WHERE id NOT IN (SELECT id FROM subscribers) GROUP BY run_id, id"""
)


def late_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived only after the following campaign run had begun."""
    return ops.late_jobs(_messages(spark, data_dir), read_table(spark, data_dir, "campaign_runs"))


LATE_JOBS_SQL = """
WITH n AS (SELECT a.run_id, arg_min(b.run_id, (b.as_of, b.run_id)) AS next_run_id, MIN(b.as_of) AS next_as_of
           FROM campaign_runs a JOIN campaign_runs b ON b.as_of > a.as_of GROUP BY a.run_id),
m AS (SELECT DISTINCT run_id, published_at, payload FROM queue_messages)
SELECT m.run_id, m.published_at, m.payload, n.next_run_id
FROM m JOIN n USING (run_id)
WHERE n.next_run_id IS NOT NULL AND epoch_us(m.published_at) >= n.next_as_of * 1000000
"""


def stale_job_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded jobs whose snapshot flags no longer match the subscriber table."""
    subs = audience.distinct_subscribers(read_table(spark, data_dir, "subscribers"), ["checked", "valid"])
    return ops.stale_job_snapshots(_jobs(spark, data_dir), subs)


STALE_JOB_SNAPSHOTS_SQL = (
    "WITH "
    + DECODED_CTE
    + ", "
    + SUBSCRIBERS_CTE
    + """
SELECT dj.run_id, dj.published_at, dj.id, dj.checked AS job_checked, dj.valid AS job_valid, s.checked, s.valid
FROM dj JOIN s ON s.id = dj.id
WHERE dj.checked IS DISTINCT FROM s.checked OR dj.valid IS DISTINCT FROM s.valid"""
)


def queue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign run: due subscribers vs. jobs actually published."""
    runs = read_table(spark, data_dir, "campaign_runs")
    pairs = audience.due_per_run(read_table(spark, data_dir, "subscribers"), runs, columns=[])
    return ops.queue_reconciliation(pairs, _jobs(spark, data_dir), runs)


QUEUE_RECONCILIATION_SQL = (
    "WITH "
    + RUN_DUE_CTE
    + ", "
    + DECODED_CTE
    + """,
p AS (SELECT DISTINCT run_id, id FROM dj),
d AS (SELECT run_id, id FROM rd)
SELECT r.run_id,
       (SELECT COUNT(*) FROM d WHERE d.run_id = r.run_id) AS due,
       (SELECT COUNT(*) FROM p WHERE p.run_id = r.run_id) AS published,
       (SELECT COUNT(*) FROM d WHERE d.run_id = r.run_id
          AND NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = d.run_id AND p.id = d.id)) AS missing,
       (SELECT COUNT(*) FROM p WHERE p.run_id = r.run_id
          AND NOT EXISTS (SELECT 1 FROM d WHERE d.run_id = p.run_id AND d.id = p.id)) AS extra
FROM campaign_runs r"""
)


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign run: published jobs, handled jobs, percent and whether finished."""
    parsed = ops.parse_messages(_messages(spark, data_dir).select(*ops.MESSAGE_COLUMNS))
    return ops.run_progress(parsed, read_table(spark, data_dir, "campaign_runs"))


RUN_PROGRESS_SQL = """
WITH p AS (
    SELECT run_id,
           CASE WHEN COALESCE(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
                THEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
                     AND COALESCE(json_extract(payload, '$.checked')::VARCHAR IN ('0', '1'), false)
                ELSE false END AS ok
    FROM queue_messages
), a AS (SELECT run_id, COUNT(*) AS jobs, COUNT(*) FILTER (WHERE ok) AS handled FROM p GROUP BY run_id)
SELECT r.run_id, COALESCE(jobs, 0) AS jobs, COALESCE(handled, 0) AS handled,
       CASE WHEN COALESCE(jobs, 0) > 0 THEN CAST(floor(100 * handled / jobs) AS BIGINT) END AS percent,
       COALESCE(handled, 0) >= COALESCE(jobs, 0) AS finished
FROM campaign_runs r LEFT JOIN a USING (run_id)
"""


def dispatch_reminders(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    run_id: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One dispatch run: select the due subscribers, batch them and publish one JSON job each.

    Writes ``<out_dir>/report`` (ready count, due rows ``n``, batch ``size``) and
    the jobs as JSON lines into ``<out_dir>/jobs/run_id=<run_id>``, the folder the
    job stream reads. Returns the published jobs with their batch numbers.
    """
    run_id = run_id or default_run_id(as_of)
    work = out_dir or new_work_dir(spark, "dispatch_reminders")
    due = due_subscribers(spark, data_dir, as_of)
    report = due.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("valid")).alias("ready")).select(
        F.lit(run_id).alias("run_id"), F.lit(as_of).cast("long").alias("as_of"), "ready", "n",
        audience.batch_size_of(F.col("n")).alias("size"),
    )
    report = write_snapshot(report, os.path.join(work, "report"))
    size = report.first()["size"]
    batched = audience.assign_batches(due, size)
    jobs = batched.select(F.lit(run_id).alias("run_id"), "id", "lead_days", "batch", ops.job_payload(run_id).alias("payload"))
    stored = write_snapshot(jobs, os.path.join(work, "dispatched"))
    stored.select("payload").write.text(os.path.join(work, "jobs", f"run_id={run_id}"))
    return stored


DISPATCH_REMINDERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscribers),
due AS (
    SELECT *, CAST(CASE WHEN validts - 1705276800 BETWEEN 1 AND 86400 THEN 1 ELSE 3 END AS INTEGER) AS lead_days
    FROM s WHERE validts - 1705276800 BETWEEN 1 AND 86400 OR validts - 1705276800 BETWEEN 172800 AND 259200
), sz AS (SELECT LEAST(COUNT(*) // 150 + 1, 2000) AS size FROM due)
SELECT 'r20240115' AS run_id, id, lead_days,
       (ROW_NUMBER() OVER (ORDER BY id) - 1) // (SELECT size FROM sz) + 1 AS batch,
       to_json({'id': id, 'username': username, 'validts': validts, 'confirmed': confirmed::INTEGER,
                'checked': checked::INTEGER, 'valid': valid::INTEGER, 'email': email,
                'run_id': 'r20240115', 'lead_days': lead_days}) AS payload
FROM due
"""


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each subscriber when, rebuilt from the queued snapshots."""
    return ops.subscriber_history(ops.decode_jobs(_messages(spark, data_dir)))


SUBSCRIBER_HISTORY_SQL = (
    "WITH "
    + DECODED_CTE.replace("SELECT run_id, published_at,", "SELECT run_id, published_at, payload,", 1)
    + """,
x AS (
    SELECT *, (username, validts, confirmed, checked, valid, email) AS known,
           ROW_NUMBER() OVER (PARTITION BY id ORDER BY published_at, run_id, payload) AS n
    FROM dj
), c AS (
    SELECT a.*, SUM(CASE WHEN b.n IS NULL OR a.known IS DISTINCT FROM b.known THEN 1 ELSE 0 END)
                    OVER (PARTITION BY a.id ORDER BY a.n) AS period
    FROM x a LEFT JOIN x b ON b.id = a.id AND b.n = a.n - 1
), g AS (
    SELECT id, CAST(period AS BIGINT) AS period, MIN(published_at) AS seen_from, COUNT(*) AS snapshots, ANY_VALUE(known) AS k
    FROM c GROUP BY id, period
)
SELECT id, period, seen_from, LEAD(seen_from) OVER (PARTITION BY id ORDER BY period) AS seen_until, snapshots,
       k[1], k[2], k[3], k[4], k[5], k[6]
FROM g"""
)


def catch_up_reminders(spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Reminders that the runs up to ``now`` owed but never queued, of subscriptions that still run.

    One job each is published as a JSON line into ``<out_dir>/jobs/run_id=<run>``, as a dispatch run does.
    """
    work = out_dir or new_work_dir(spark, "catch_up_reminders")
    runs = read_table(spark, data_dir, "campaign_runs").where(F.col("as_of") <= F.lit(now)).select("run_id", "as_of")
    running = read_table(spark, data_dir, "subscribers").where(F.col("validts") > F.lit(now))
    missed = write_snapshot(ops.missed_reminders(audience.due_per_run(running, runs), _jobs(spark, data_dir), runs), os.path.join(work, "missed"))
    missed.select("run_id", ops.job_payload(F.col("run_id")).alias("payload")).write.partitionBy("run_id").text(os.path.join(work, "jobs"))
    return missed.select("run_id", "id", "lead_days", "validts", "email")


CATCH_UP_REMINDERS_SQL = (
    "WITH "
    + DECODED_CTE
    + """,
q AS (
    SELECT dj.id, dj.validts, CASE WHEN dj.validts - r.as_of BETWEEN 1 AND 86400 THEN 1 ELSE 3 END AS lead_days
    FROM dj JOIN campaign_runs r USING (run_id)
    WHERE r.as_of <= 1705276800
      AND (dj.validts - r.as_of BETWEEN 1 AND 86400 OR dj.validts - r.as_of BETWEEN 172800 AND 259200)
), d AS (
    SELECT DISTINCT r.run_id, r.as_of, s.id, s.validts, s.email,
           CAST(CASE WHEN s.validts - r.as_of <= 86400 THEN 1 ELSE 3 END AS INTEGER) AS lead_days
    FROM campaign_runs r JOIN subscribers s
      ON s.validts - r.as_of BETWEEN 1 AND 86400 OR s.validts - r.as_of BETWEEN 172800 AND 259200
    WHERE r.as_of <= 1705276800 AND s.validts > 1705276800
)
SELECT arg_max(run_id, (as_of, run_id)) AS run_id, id, lead_days, validts, email
FROM d ANTI JOIN q USING (id, validts, lead_days)
GROUP BY id, lead_days, validts, email"""
)
