"""Reminder campaign jobs: one batch run, and the replayed daily series of runs.

A run writes its outcomes partitioned by ``run_id`` and a new subscriber
snapshot; reports write neither outbox nor snapshot. Nothing is written over a
table being read. Verifier answers are stored before they are used, so no action re-asks
(and re-pays for) an address.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus import DEFAULT_AS_OF
from lapsus.functions.columns import text_key
from lapsus.operators import audience, campaign, verification
from lapsus.plans.audience import DUE_CTE, default_run_id
from lapsus.plans.verification import VERDICTS_CTE
from lapsus.sources import schemas
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot


@dataclass
class RunOutput:
    outcomes: DataFrame
    outbox: DataFrame
    audit: DataFrame
    subscribers: DataFrame
    report: DataFrame


def run_outcomes(
    spark: SparkSession, data_dir: str, as_of: int, run_id: str, work: str, verifier: verification.VerdictFn | None = None
) -> DataFrame:
    """The stored outcome of every subscriber due at ``as_of``; the verifier's answers are stored first.

    Without a ``verifier`` to call, the answers come from the ``address_checks`` table.
    """
    due = audience.expiring_subscriptions(read_table(spark, data_dir, "subscribers"), as_of).select(
        F.lit(run_id).alias("run_id"), F.lit(as_of).cast("long").alias("as_of"), *audience.SUBSCRIBER_COLUMNS, "lead_days"
    )
    due = write_snapshot(due, os.path.join(work, "due"))
    verifier = verifier or verification.current_verdicts(read_table(spark, data_dir, "address_checks"))
    answers = verification.verify_addresses(verification.verification_worklist(due), verifier, os.path.join(work, "answers"))
    return write_snapshot(campaign.campaign_outcomes(due, answers, series=False), os.path.join(work, "outcomes"), partition_by=["run_id"])


def run_campaign(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    run_id: str | None = None,
    out_dir: str | None = None,
    unit_cost: int = 1,
    verifier: verification.VerdictFn | None = None,
) -> RunOutput:
    """One whole batch reminder run at ``as_of``, with everything it writes."""
    run_id = run_id or default_run_id(as_of)
    work = out_dir or new_work_dir(spark, "reminder_campaign")
    subs = audience.distinct_subscribers(read_table(spark, data_dir, "subscribers"))
    outcomes = run_outcomes(spark, data_dir, as_of, run_id, work, verifier)
    outbox = write_snapshot(campaign.outbox(outcomes), os.path.join(work, "outbox"), partition_by=["run_id"])
    audit = write_snapshot(campaign.audit_events(outcomes), os.path.join(work, "audit"), partition_by=["run_id"])
    snapshot = write_snapshot(campaign.apply_charges(subs, outcomes), os.path.join(work, "subscribers"))
    runs = outcomes.select("run_id").distinct()
    report = campaign.progress(outcomes).join(campaign.spend(outcomes, runs, unit_cost), "run_id", "left")
    report = write_snapshot(report, os.path.join(work, "report"))
    return RunOutput(outcomes, outbox, audit, snapshot, report)


def reminder_campaign(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    run_id: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One batch reminder run: the outcome of every due subscriber."""
    return run_campaign(spark, data_dir, as_of, run_id, out_dir).outcomes.select(*campaign.OUTCOME_COLUMNS)


REMINDER_CAMPAIGN_SQL = (
    "WITH "
    + DUE_CTE
    + ", "
    + VERDICTS_CTE
    + """,
o AS (
    SELECT d.*, CASE WHEN NOT d.checked AND d.email IS NOT NULL THEN v.verdict END AS vv
    FROM due d LEFT JOIN v ON v.email_key = lower(d.email)
)
SELECT 'r20240115' AS run_id, id, username, email, validts, lead_days,
       (email IS NOT NULL AND NOT checked AND vv IS NOT NULL) AS charged,
       vv AS verdict,
       CASE WHEN email IS NULL THEN 'suppressed'
            WHEN checked THEN CASE WHEN valid THEN 'sent' ELSE 'suppressed' END
            WHEN vv IS NULL THEN 'unverified'
            WHEN vv THEN 'sent' ELSE 'suppressed' END AS outcome
FROM o"""
)


def check_by_length(address: str) -> bool | None:
    """A stand-in for a paid address check: false, true or no answer by the address's length modulo 3."""
    return (False, True, None)[len(address) % 3]


def for_each(verifier: Callable[[str], bool | None]) -> verification.VerdictFn:
    """A check of single addresses as one of many."""
    return lambda addresses: pd.Series([verifier(address) for address in addresses], dtype="boolean")


def campaign_with_verifier(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    verifier: Callable[[str], bool | None] = check_by_length,
    out_dir: str | None = None,
) -> DataFrame:
    """One whole reminder run that calls ``verifier`` once for each unchecked address, in lower case.

    The answers are stored before they are used. Only a task that Spark has to repeat asks again.
    """

    outcomes = run_campaign(spark, data_dir, as_of, out_dir=out_dir, verifier=for_each(verifier)).outcomes
    return outcomes.select("id", "email", "lead_days", "charged", "verdict", "outcome")


CAMPAIGN_WITH_VERIFIER_SQL = (
    "WITH "
    + DUE_CTE
    + """,
o AS (
    SELECT *, NOT checked AND email IS NOT NULL AND length(lower(email)) % 3 < 2 AS charged,
           length(lower(email)) % 3 = 1 AS answer
    FROM due
)
SELECT id, email, lead_days, COALESCE(charged, false) AS charged, CASE WHEN charged THEN answer END AS verdict,
       CASE WHEN email IS NULL THEN 'suppressed'
            WHEN checked THEN CASE WHEN valid THEN 'sent' ELSE 'suppressed' END
            WHEN NOT charged THEN 'unverified'
            WHEN answer THEN 'sent' ELSE 'suppressed' END AS outcome
FROM o"""
)


def audit_log(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    run_id: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The event log of one batch reminder run, step by step per due subscriber, written to ``<out_dir>/audit`` by run."""
    work = out_dir or new_work_dir(spark, "audit_log")
    outcomes = run_outcomes(spark, data_dir, as_of, run_id or default_run_id(as_of), work)
    events = write_snapshot(campaign.audit_events(outcomes), os.path.join(work, "audit"), partition_by=["run_id"])
    return events.select("run_id", "id", "step", "event", "logged_at")


@dataclass
class SeriesOutput:
    outcomes: DataFrame
    outbox: DataFrame
    audit: DataFrame
    subscribers: DataFrame
    runs: DataFrame


COMMITS = "run_id string, as_of long, pass_no int, folder string"
OUTCOMES = (
    "as_of long, id long, username string, email string, validts long, lead_days int, "
    "charged boolean, verdict boolean, outcome string, run_id string"
)
OUTBOX = "run_id string, id long, validts long, lead_days int, sender string, recipient string, text string"
AUDIT = "run_id string, id long, step int, event string, logged_at string"


def _stored(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """The rows of the given folders; a pass without rows has written none."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _committed(spark: SparkSession, work: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(os.path.join(work, "commits", "*"))
    except AnalysisException:  # no pass has finished
        return spark.createDataFrame([], COMMITS)


def run_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until_as_of: int | None = None,
    joined: DataFrame | None = None,
    verifier: verification.VerdictFn | None = None,
) -> SeriesOutput:
    """Replay every campaign run in ``as_of`` order, carrying verifications and sent
    reminders forward, and resume from the last finished pass when ``out_dir`` holds one.

    The runs not yet finished are computed together in one distributed pass from
    the state the finished ones left (subscriber snapshot and sent reminders). A
    pass commits by writing its record under ``<out_dir>/commits`` after its
    outcomes, outbox, audit events and snapshot are stored; an interrupted pass leaves no record and is
    recomputed into a new folder. ``until_as_of`` stops after the runs whose
    clock is at or before it (the later ones are left for a later call).

    ``joined`` holds subscribers that are not in the table, with the time ``received_at`` from which runs see
    them. A ``verifier`` is asked in each run about the addresses that have no answer yet; without one, the
    answers come from the ``address_checks`` table.
    """
    work = out_dir or new_work_dir(spark, "daily_campaign_series")
    runs = read_table(spark, data_dir, "campaign_runs").select("run_id", "as_of")
    if until_as_of is not None:
        runs = runs.where(F.col("as_of") <= F.lit(until_as_of))
    commits = _committed(spark, work)
    folders = [r["folder"] for r in commits.select("pass_no", "folder").distinct().orderBy("pass_no").collect()]
    subscribers = schemas.TABLES["subscribers"]
    if folders:
        state = _stored(spark, [os.path.join(folders[-1], "subscribers")], subscribers)
        pending = runs.join(commits.select("run_id"), "run_id", "left_anti")
    else:
        state = audience.distinct_subscribers(read_table(spark, data_dir, "subscribers"))
        pending = runs
    if joined is not None:
        state = state.unionByName(joined.select(*audience.SUBSCRIBER_COLUMNS).join(state.select("id"), "id", "left_anti"))
    if not pending.isEmpty():
        # A reminder can only repeat one for the same subscription end, so older ones are not read.
        first = pending.agg(F.min("as_of")).first()[0]
        prior = _stored(spark, [os.path.join(f, "outcomes") for f in folders], OUTCOMES)
        prior = prior.where((F.col("outcome") == "sent") & (F.col("validts") > first)) if folders else None
        pass_no = len(folders)
        folder = os.path.join(work, "passes", f"{pass_no:05d}-{uuid.uuid4().hex}")
        outcomes = write_snapshot(series_pass(spark, data_dir, state, pending, folder, prior, joined, verifier), os.path.join(folder, "outcomes"))
        write_snapshot(campaign.outbox(outcomes), os.path.join(folder, "outbox"))
        write_snapshot(campaign.audit_events(outcomes), os.path.join(folder, "audit"))
        write_snapshot(campaign.apply_charges(state, outcomes), os.path.join(folder, "subscribers"))
        record = pending.select("run_id", "as_of", F.lit(pass_no).alias("pass_no"), F.lit(folder).alias("folder"))
        record.coalesce(1).write.parquet(os.path.join(work, "commits", f"{pass_no:05d}-{uuid.uuid4().hex}"))
        folders.append(folder)
        state = _stored(spark, [os.path.join(folder, "subscribers")], subscribers)
    outcomes, outbox, audit = (
        _stored(spark, [os.path.join(f, name) for f in folders], schema) for name, schema in (("outcomes", OUTCOMES), ("outbox", OUTBOX), ("audit", AUDIT))
    )
    return SeriesOutput(outcomes, outbox, audit, state, runs)


def series_pass(
    spark: SparkSession,
    data_dir: str,
    state: DataFrame,
    runs: DataFrame,
    folder: str,
    prior: DataFrame | None = None,
    joined: DataFrame | None = None,
    verifier: verification.VerdictFn | None = None,
) -> DataFrame:
    """Outcomes of ``runs`` on the subscribers ``state``; the verifier's answers are stored under ``folder`` first."""
    pairs = audience.due_per_run(state, runs, deduplicate=False)
    if joined is not None:
        pairs = pairs.join(joined.select("id", "received_at"), "id", "left")
        pairs = pairs.where("received_at IS NULL OR received_at <= timestamp_seconds(as_of)").drop("received_at")
    pairs = write_snapshot(pairs, os.path.join(folder, "due"))
    path = os.path.join(folder, "answers")
    if verifier:
        asked = verification.needs_verification(pairs).select(text_key("email").alias("email_key"), "run_id", "as_of")
        answers = verification.verify_per_run(asked, verifier, path)
    else:
        verdicts = verification.current_verdicts(read_table(spark, data_dir, "address_checks"))
        answers = verification.verify_addresses(verification.verification_worklist(pairs), verdicts, path)
    return campaign.campaign_outcomes(pairs, answers, prior, series=True)


def series_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Outcomes of the whole series, and its runs.

    Without ``out_dir`` there is nothing to resume, and no subscriber snapshot is written.
    """
    if out_dir:
        result = run_series(spark, data_dir, out_dir)
        return result.outcomes, result.runs
    runs = read_table(spark, data_dir, "campaign_runs").select("run_id", "as_of")
    state = audience.distinct_subscribers(read_table(spark, data_dir, "subscribers"))
    return series_pass(spark, data_dir, state, runs, new_work_dir(spark, "series_report")), runs


def daily_campaign_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcomes of every campaign run replayed in order: one row per run and due subscriber.

    Below ``<out_dir>/passes`` lie the outcomes, outbox and audit events of the runs, and the subscriber snapshot.
    """
    return run_series(spark, data_dir, out_dir).outcomes.select("run_id", "id", "lead_days", "charged", "verdict", "outcome")


def series_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reminder sent over the replayed series, one per (id, validts, lead_days)."""
    return campaign.outbox(series_outcomes(spark, data_dir, out_dir)[0]).select(*campaign.OUTBOX_COLUMNS)


def series_subscriber_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The subscriber table after every run of the series stored its verification results."""
    return run_series(spark, data_dir, out_dir).subscribers.select(*audience.SUBSCRIBER_COLUMNS)


def verification_spend(
    spark: SparkSession, data_dir: str, unit_cost: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Checks charged and money spent per run of the replayed series.

    The lifetime spend (the sum over all runs) is written to ``<out_dir>/lifetime_spend``.
    """
    work = out_dir or new_work_dir(spark, "verification_spend")
    per_run = write_snapshot(campaign.spend(*series_outcomes(spark, data_dir, out_dir and os.path.join(work, "series")), unit_cost), os.path.join(work, "spend"))
    lifetime = per_run.agg(F.sum("checks").cast("long").alias("checks"), F.sum("spent").cast("long").alias("spent"))
    write_snapshot(lifetime, os.path.join(work, "lifetime_spend"))
    return per_run


def series_outcome_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run of the replayed series: due subscribers by outcome."""
    return campaign.outcome_summary(*series_outcomes(spark, data_dir, out_dir))


AUDIT_LOG_SQL = (
    "WITH o AS ("
    + REMINDER_CAMPAIGN_SQL
    + """),
e AS (
    SELECT run_id, id, 1 AS step, 'processing' AS event FROM o
    UNION ALL SELECT run_id, id, 2, 'checked' FROM o WHERE charged
    UNION ALL SELECT run_id, id, 3, 'charged' FROM o WHERE charged
    UNION ALL SELECT run_id, id, 4, 'updated' FROM o WHERE charged
    UNION ALL SELECT run_id, id, CASE WHEN charged THEN 5 ELSE 2 END, 'sent' FROM o WHERE outcome = 'sent'
    UNION ALL SELECT run_id, id, 2 + CASE WHEN charged THEN 3 ELSE 0 END + CASE WHEN outcome = 'sent' THEN 1 ELSE 0 END,
                     'done' FROM o
)
SELECT run_id, id, CAST(step AS INTEGER) AS step, event, '15.01.2024 00:00:00' AS logged_at FROM e"""
)

# The replayed series stated per subscriber: in as_of order, a sendable reminder
# repeats an earlier one with the same lead (duplicate), and an unchecked
# subscriber is charged at its first due run that is not a duplicate.
SERIES_CTE = """s AS (SELECT DISTINCT * FROM subscribers),
v AS (
    SELECT email_key, bool_and(verdict) AS verdict
    FROM (SELECT lower(email) AS email_key, verdict, answered_at,
                 MAX(answered_at) OVER (PARTITION BY lower(email)) AS latest
          FROM address_checks WHERE verdict IS NOT NULL) t
    WHERE answered_at = latest GROUP BY email_key
),
rd AS (
    SELECT r.run_id, r.as_of, s.*,
           CAST(CASE WHEN s.validts - r.as_of BETWEEN 1 AND 86400 THEN 1 ELSE 3 END AS INTEGER) AS lead_days
    FROM campaign_runs r JOIN s
      ON s.validts - r.as_of BETWEEN 1 AND 86400 OR s.validts - r.as_of BETWEEN 172800 AND 259200
),
x AS (
    SELECT rd.*, CASE WHEN NOT rd.checked AND rd.email IS NOT NULL THEN v.verdict END AS vv
    FROM rd LEFT JOIN v ON v.email_key = lower(rd.email)
),
y AS (
    SELECT x.*,
           email IS NOT NULL AND COALESCE(CASE WHEN checked THEN valid ELSE vv END, false)
             AND COUNT(*) OVER (PARTITION BY id, lead_days ORDER BY as_of, run_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS dup
    FROM x
),
z AS (
    SELECT y.*,
           COALESCE(SUM(CASE WHEN NOT dup THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY as_of, run_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_live
    FROM y
),
so AS (
    SELECT run_id, as_of, id, username, email, validts, lead_days,
           (NOT checked AND email IS NOT NULL AND vv IS NOT NULL AND NOT dup AND prev_live = 0) AS charged,
           CASE WHEN NOT checked AND email IS NOT NULL AND vv IS NOT NULL AND NOT dup AND prev_live = 0 THEN vv END AS verdict,
           CASE WHEN email IS NULL THEN 'suppressed'
                WHEN dup THEN 'duplicate'
                WHEN checked THEN CASE WHEN valid THEN 'sent' ELSE 'suppressed' END
                WHEN vv IS NULL THEN 'unverified'
                WHEN vv THEN 'sent' ELSE 'suppressed' END AS outcome
    FROM z
)"""

DAILY_CAMPAIGN_SERIES_SQL = "WITH " + SERIES_CTE + " SELECT run_id, id, lead_days, charged, verdict, outcome FROM so"

SERIES_OUTBOX_SQL = (
    "WITH "
    + SERIES_CTE
    + """
SELECT run_id, id, validts, lead_days, 'info@website.com' AS sender, email AS recipient,
       username || ', your subscription is expiring soon' AS text
FROM so WHERE outcome = 'sent'"""
)

SERIES_SUBSCRIBER_SNAPSHOT_SQL = (
    "WITH "
    + SERIES_CTE
    + """,
c AS (SELECT id, verdict FROM so WHERE charged)
SELECT s.id, s.username, s.validts, s.confirmed,
       s.checked OR c.id IS NOT NULL AS checked,
       CASE WHEN c.id IS NOT NULL THEN c.verdict ELSE s.valid END AS valid,
       s.email
FROM s LEFT JOIN c USING (id)"""
)

VERIFICATION_SPEND_SQL = (
    "WITH "
    + SERIES_CTE
    + """,
c AS (SELECT run_id, COUNT(*) FILTER (WHERE charged) AS checks FROM so GROUP BY run_id)
SELECT r.run_id, CAST(COALESCE(c.checks, 0) AS BIGINT) AS checks, CAST(COALESCE(c.checks, 0) AS BIGINT) AS spent
FROM campaign_runs r LEFT JOIN c USING (run_id)"""
)

SERIES_OUTCOME_SUMMARY_SQL = (
    "WITH "
    + SERIES_CTE
    + """,
c AS (
    SELECT run_id, COUNT(*) AS due,
           COUNT(*) FILTER (WHERE outcome = 'sent') AS sent,
           COUNT(*) FILTER (WHERE outcome = 'suppressed') AS suppressed,
           COUNT(*) FILTER (WHERE outcome = 'unverified') AS unverified,
           COUNT(*) FILTER (WHERE outcome = 'duplicate') AS duplicate
    FROM so GROUP BY run_id
)
SELECT r.run_id, CAST(COALESCE(due, 0) AS BIGINT) AS due, CAST(COALESCE(sent, 0) AS BIGINT) AS sent,
       CAST(COALESCE(suppressed, 0) AS BIGINT) AS suppressed, CAST(COALESCE(unverified, 0) AS BIGINT) AS unverified,
       CAST(COALESCE(duplicate, 0) AS BIGINT) AS duplicate
FROM campaign_runs r LEFT JOIN c USING (run_id)"""
)


def lifetime_verification_spend(
    spark: SparkSession, data_dir: str, unit_cost: int = 1, out_dir: str | None = None
) -> DataFrame:
    """One row: the runs, checks charged and money spent over the whole replayed series."""
    per_run = verification_spend(spark, data_dir, unit_cost, out_dir)
    return per_run.agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("checks"), F.lit(0)).cast("long").alias("checks"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("long").alias("spent"),
    )


LIFETIME_VERIFICATION_SPEND_SQL = (
    "WITH p AS ("
    + VERIFICATION_SPEND_SQL
    + """)
SELECT COUNT(*) AS runs, CAST(COALESCE(SUM(checks), 0) AS BIGINT) AS checks, CAST(COALESCE(SUM(spent), 0) AS BIGINT) AS spent
FROM p"""
)


def series_audit_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run of the replayed series and audit event name: the number of events logged."""
    audit = campaign.audit_events(series_outcomes(spark, data_dir, out_dir)[0])
    return audit.groupBy("run_id", "event").agg(F.count(F.lit(1)).alias("events"))


SERIES_AUDIT_SUMMARY_SQL = (
    "WITH "
    + SERIES_CTE
    + """,
e AS (
    SELECT run_id, 'processing' AS event, COUNT(*) AS events FROM so GROUP BY run_id
    UNION ALL SELECT run_id, 'done', COUNT(*) FROM so GROUP BY run_id
    UNION ALL SELECT run_id, 'checked', COUNT(*) FROM so WHERE charged GROUP BY run_id
    UNION ALL SELECT run_id, 'charged', COUNT(*) FROM so WHERE charged GROUP BY run_id
    UNION ALL SELECT run_id, 'updated', COUNT(*) FROM so WHERE charged GROUP BY run_id
    UNION ALL SELECT run_id, 'sent', COUNT(*) FROM so WHERE outcome = 'sent' GROUP BY run_id
)
SELECT run_id, event, events FROM e"""
)
