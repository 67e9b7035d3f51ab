"""Address verification jobs over the verifier's answers (``address_checks``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus import DEFAULT_AS_OF
from lapsus.operators import audience
from lapsus.operators import verification as ops
from lapsus.plans.audience import DUE_CTE, SUBSCRIBERS_CTE, due_subscribers
from lapsus.sources.tables import new_work_dir, read_table


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_verdicts(read_table(spark, data_dir, "address_checks"))


def current_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verifier's current answer per address: the table reminder runs verify against."""
    return _verdicts(spark, data_dir)


# The verdict that applies per address: latest non-NULL answer, false on a tie.
VERDICTS_CTE = """v AS (
    SELECT email_key, bool_and(verdict) AS verdict, MAX(answered_at) AS answered_at
    FROM (SELECT lower(email) AS email_key, verdict, answered_at,
                 MAX(answered_at) OVER (PARTITION BY lower(email)) AS latest
          FROM address_checks WHERE verdict IS NOT NULL) t
    WHERE answered_at = latest
    GROUP BY email_key
)"""

CURRENT_VERDICTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
n AS (SELECT lower(email) AS email_key, COUNT(DISTINCT check_id) AS answers
      FROM address_checks WHERE verdict IS NOT NULL GROUP BY 1)
SELECT v.email_key, v.verdict, v.answered_at, n.answers FROM v JOIN n USING (email_key)"""
)


def verification_worklist(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The addresses a run at ``as_of`` must send to the paid verifier, each once."""
    return ops.verification_worklist(due_subscribers(spark, data_dir, as_of, ["checked", "email"]))


VERIFICATION_WORKLIST_SQL = (
    "WITH "
    + DUE_CTE
    + """
SELECT lower(email) AS email_key, COUNT(DISTINCT id) AS subscribers
FROM due WHERE NOT checked AND email IS NOT NULL GROUP BY 1"""
)


def attach_verdicts(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Each due subscriber with the verifier's answer where its address needs checking."""
    due = due_subscribers(spark, data_dir, as_of, ["checked", "email"])
    return ops.attach_verdicts(due, _verdicts(spark, data_dir)).select("id", "email", "checked", "lead_days", "verdict")


ATTACH_VERDICTS_SQL = (
    "WITH "
    + DUE_CTE
    + ", "
    + VERDICTS_CTE
    + """
SELECT d.id, d.email, d.checked, d.lead_days,
       CASE WHEN NOT d.checked AND d.email IS NOT NULL THEN v.verdict END AS verdict
FROM due d LEFT JOIN v ON v.email_key = lower(d.email)"""
)


def deliverable_recipients(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Due subscribers who would receive a reminder, by stored flags or the verifier's answer."""
    due = due_subscribers(spark, data_dir, as_of, ["checked", "valid", "email"])
    with_verdicts = ops.attach_verdicts(due, _verdicts(spark, data_dir))
    return ops.deliverable_recipients(with_verdicts).select("id", "email", "lead_days")


DELIVERABLE_RECIPIENTS_SQL = (
    "WITH "
    + DUE_CTE
    + ", "
    + VERDICTS_CTE
    + """
SELECT d.id, d.email, d.lead_days
FROM due d LEFT JOIN v ON v.email_key = lower(d.email)
WHERE d.email IS NOT NULL AND ((d.checked AND d.valid) OR (NOT d.checked AND v.verdict))"""
)


def verify_addresses(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Ask the verifier about each worklist address once; the stored answers are returned."""
    work = out_dir or new_work_dir(spark, "verify_addresses")
    worklist = ops.verification_worklist(due_subscribers(spark, data_dir, as_of, ["checked", "email"]))
    return ops.verify_addresses(worklist, _verdicts(spark, data_dir), os.path.join(work, "answers"))


VERIFY_ADDRESSES_SQL = (
    "WITH "
    + DUE_CTE
    + ", "
    + VERDICTS_CTE
    + """
SELECT w.email_key, v.verdict
FROM (SELECT DISTINCT lower(email) AS email_key FROM due WHERE NOT checked AND email IS NOT NULL) w
LEFT JOIN v USING (email_key)"""
)


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses the verifier has answered both ways, with the answer that applies."""
    return ops.verdict_conflicts(read_table(spark, data_dir, "address_checks"))


VERDICT_CONFLICTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
c AS (SELECT lower(email) AS email_key,
             COUNT(DISTINCT check_id) FILTER (WHERE verdict) AS true_answers,
             COUNT(DISTINCT check_id) FILTER (WHERE NOT verdict) AS false_answers
      FROM address_checks WHERE verdict IS NOT NULL GROUP BY 1)
SELECT c.email_key, c.true_answers, c.false_answers, v.verdict
FROM c JOIN v USING (email_key) WHERE true_answers > 0 AND false_answers > 0"""
)


def daily_verifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verifier answers per UTC day: all, billable and timeouts."""
    return ops.daily_verifier_summary(read_table(spark, data_dir, "address_checks"))


DAILY_VERIFIER_SUMMARY_SQL = """
SELECT CAST(answered_at AT TIME ZONE 'UTC' AS DATE) AS answer_date,
       COUNT(DISTINCT check_id) AS answers,
       COUNT(DISTINCT check_id) FILTER (WHERE verdict IS NOT NULL) AS billable,
       COUNT(DISTINCT check_id) FILTER (WHERE verdict IS NULL) AS timeouts
FROM address_checks GROUP BY 1
"""


def apply_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed update of the subscriber table with the verifier's answers, as a new snapshot."""
    from lapsus.sources.tables import write_snapshot

    work = out_dir or new_work_dir(spark, "apply_verdicts")
    subs = audience.distinct_subscribers(read_table(spark, data_dir, "subscribers"))
    updated = ops.apply_verdicts(subs, _verdicts(spark, data_dir))
    return write_snapshot(updated, os.path.join(work, "subscribers"))


APPLY_VERDICTS_SQL = (
    "WITH "
    + SUBSCRIBERS_CTE
    + ", "
    + VERDICTS_CTE
    + """
SELECT s.id, s.username, s.validts, s.confirmed,
       s.checked OR (NOT s.checked AND v.verdict IS NOT NULL) AS checked,
       CASE WHEN NOT s.checked AND v.verdict IS NOT NULL THEN v.verdict ELSE s.valid END AS valid,
       s.email
FROM s LEFT JOIN v ON v.email_key = lower(s.email)"""
)



def verification_backlog(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Addresses of active, unchecked subscribers that the verifier has never answered.

    These are the paid checks still ahead: one row per address (compared
    ignoring case) with the number of such subscribers and the earliest end of
    their subscriptions, which is when the first reminder will need the answer.
    """
    active = read_table(spark, data_dir, "subscribers").where(F.col("validts") > as_of)
    subs = audience.distinct_subscribers(active, ["validts", "checked", "email"])
    return ops.verification_backlog(subs, _verdicts(spark, data_dir))


VERIFICATION_BACKLOG_SQL = (
    "WITH "
    + SUBSCRIBERS_CTE
    + ", "
    + VERDICTS_CTE
    + """
SELECT lower(s.email) AS email_key, COUNT(DISTINCT s.id) AS subscribers, MIN(s.validts) AS first_expiry
FROM s
WHERE s.validts > 1705276800 AND NOT s.checked AND s.email IS NOT NULL
  AND lower(s.email) NOT IN (SELECT email_key FROM v)
GROUP BY 1"""
)
