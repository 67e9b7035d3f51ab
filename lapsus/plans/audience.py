"""Reminder audience jobs: who is active, who is due, how a run is batched.

``as_of`` is the run's clock in epoch seconds; a job never reads the wall clock,
so a run can be replayed exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus import DEFAULT_AS_OF
from lapsus.functions.columns import SENDER, render_message
from lapsus.operators import audience as ops
from lapsus.sources.tables import read_table


def default_run_id(as_of: int) -> str:
    """``rYYYYMMDD`` of the run's UTC date, the run id when none is given."""
    return "r" + dt.datetime.fromtimestamp(as_of, dt.timezone.utc).strftime("%Y%m%d")


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def due_subscribers(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF, columns: list[str] | None = None) -> DataFrame:
    """Subscribers due at ``as_of``, one row per id, with ``lead_days`` and the given columns or all."""
    return ops.expiring_subscriptions(_subscribers(spark, data_dir), as_of, columns)


def active_subscriptions(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers whose subscription has not ended at ``as_of``."""
    return ops.active_subscriptions(_subscribers(spark, data_dir), as_of)


# Shared pieces of the SQL statements: one row per subscriber, and the due rows
# at the default clock 1705276800 with their lead in days.
SUBSCRIBERS_CTE = "s AS (SELECT DISTINCT * FROM subscribers)"
DUE_CTE = (
    SUBSCRIBERS_CTE
    + """,
due AS (
    SELECT *, CAST(CASE WHEN validts - 1705276800 BETWEEN 1 AND 86400 THEN 1 ELSE 3 END AS INTEGER) AS lead_days
    FROM s
    WHERE validts - 1705276800 BETWEEN 1 AND 86400
       OR validts - 1705276800 BETWEEN 172800 AND 259200
)"""
)

ACTIVE_SUBSCRIPTIONS_SQL = "WITH " + SUBSCRIBERS_CTE + " SELECT * FROM s WHERE validts > 1705276800"


def expiring_subscriptions(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers due for a reminder at ``as_of``, labelled with the lead in days."""
    return due_subscribers(spark, data_dir, as_of)


EXPIRING_SUBSCRIPTIONS_SQL = "WITH " + DUE_CTE + " SELECT * FROM due"


def count_ready(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The number of due subscribers whose address is marked valid."""
    return ops.count_ready(due_subscribers(spark, data_dir, as_of, ["valid"]))


COUNT_READY_SQL = "WITH " + DUE_CTE + " SELECT COUNT(*) FILTER (WHERE valid) AS ready FROM due"


def batch_size(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF, batches: int = ops.PAGE_BATCHES, cap: int = ops.PAGE_CAP
) -> DataFrame:
    """The sender batch size of a run from its number of due rows."""
    return ops.batch_size(due_subscribers(spark, data_dir, as_of, ["validts"]), batches, cap)


BATCH_SIZE_SQL = (
    "WITH " + DUE_CTE + " SELECT COUNT(*) AS n, LEAST(COUNT(*) // 150 + 1, 2000) AS size FROM due"
)


def page_rows(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF, limit: int = ops.PAGE_CAP, offset: int = 0
) -> DataFrame:
    """One page of the due subscribers in id order."""
    return ops.page_rows(due_subscribers(spark, data_dir, as_of), limit, offset)


PAGE_ROWS_SQL = "WITH " + DUE_CTE + " SELECT * FROM due ORDER BY id LIMIT 2000 OFFSET 0"


def assign_batches(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF, size: int | None = None
) -> DataFrame:
    """Every due subscriber numbered into consecutive sender batches, no cap on their number."""
    due = due_subscribers(spark, data_dir, as_of, ["validts"]).select("id", "lead_days")
    if size is None:
        size = ops.batch_size(due).first()["size"]
    return ops.assign_batches(due, size).select("id", "lead_days", "batch")


ASSIGN_BATCHES_SQL = (
    "WITH "
    + DUE_CTE
    + """,
sz AS (SELECT LEAST(COUNT(*) // 150 + 1, 2000) AS size FROM due)
SELECT id, lead_days, (ROW_NUMBER() OVER (ORDER BY id) - 1) // (SELECT size FROM sz) + 1 AS batch
FROM due"""
)


def reminder_texts(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Preview of the reminders for due subscribers already marked valid."""
    due = due_subscribers(spark, data_dir, as_of)
    return due.where(F.col("valid") & F.col("email").isNotNull()).select(
        "id",
        F.lit(SENDER).alias("sender"),
        F.col("email").alias("recipient"),
        render_message("username").alias("text"),
    )


REMINDER_TEXTS_SQL = (
    "WITH "
    + DUE_CTE
    + """
SELECT id, 'info@website.com' AS sender, email AS recipient,
       username || ', your subscription is expiring soon' AS text
FROM due WHERE valid AND email IS NOT NULL"""
)


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions ending per UTC day and how many have a valid address."""
    return ops.expiry_calendar(_subscribers(spark, data_dir))


EXPIRY_CALENDAR_SQL = (
    "WITH "
    + SUBSCRIBERS_CTE
    + """
SELECT CAST(to_timestamp(validts) AT TIME ZONE 'UTC' AS DATE) AS expiry_date,
       COUNT(*) AS subscribers, COUNT(*) FILTER (WHERE valid) AS valid_subscribers
FROM s WHERE validts > 0 GROUP BY 1"""
)


def _due_per_run(spark: SparkSession, data_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "campaign_runs")
    return ops.due_per_run(_subscribers(spark, data_dir), runs, columns=columns), runs


def run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign run: its audience at its own ``as_of`` on the stored table."""
    pairs, runs = _due_per_run(spark, data_dir, ["valid", "checked", "email"])
    return ops.run_forecast(pairs, runs)


# Due rows of every campaign run, each at its own clock.
RUN_DUE_CTE = (
    SUBSCRIBERS_CTE
    + """,
rd AS (
    SELECT r.run_id, r.as_of, s.*,
           CAST(CASE WHEN s.validts - r.as_of BETWEEN 1 AND 86400 THEN 1 ELSE 3 END AS INTEGER) AS lead_days
    FROM campaign_runs r JOIN s
      ON s.validts - r.as_of BETWEEN 1 AND 86400 OR s.validts - r.as_of BETWEEN 172800 AND 259200
)"""
)

RUN_FORECAST_SQL = (
    "WITH "
    + RUN_DUE_CTE
    + """,
agg AS (
    SELECT run_id, COUNT(*) AS due,
           COUNT(*) FILTER (WHERE lead_days = 1) AS due_1d,
           COUNT(*) FILTER (WHERE lead_days = 3) AS due_3d,
           COUNT(*) FILTER (WHERE valid) AS ready,
           COUNT(DISTINCT lower(email)) FILTER (WHERE NOT checked AND email IS NOT NULL) AS to_verify
    FROM rd GROUP BY run_id
)
SELECT r.run_id, r.as_of,
       CAST(COALESCE(due, 0) AS BIGINT) AS due, CAST(COALESCE(due_1d, 0) AS BIGINT) AS due_1d,
       CAST(COALESCE(due_3d, 0) AS BIGINT) AS due_3d, CAST(COALESCE(ready, 0) AS BIGINT) AS ready,
       CAST(COALESCE(to_verify, 0) AS BIGINT) AS to_verify,
       CAST(LEAST(COALESCE(due, 0) // 150 + 1, 2000) AS BIGINT) AS batch_size
FROM campaign_runs r LEFT JOIN agg USING (run_id)"""
)


def repeat_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers due with the same lead in two or more campaign runs."""
    pairs, runs = _due_per_run(spark, data_dir, [])
    return ops.repeat_reminders(pairs, runs).select("id", "lead_days", "validts", "runs", "first_run", "last_run")


REPEAT_REMINDERS_SQL = (
    "WITH "
    + RUN_DUE_CTE
    + """
SELECT id, lead_days, ANY_VALUE(validts) AS validts, COUNT(*) AS runs,
       arg_min(run_id, as_of) AS first_run, arg_max(run_id, as_of) AS last_run
FROM rd GROUP BY id, lead_days HAVING COUNT(*) >= 2"""
)


def estimated_verification_cost(spark: SparkSession, data_dir: str, unit_cost: float = 1) -> DataFrame:
    """Per campaign run: estimated distinct addresses to verify and their cost."""
    pairs, runs = _due_per_run(spark, data_dir, ["checked", "email"])
    return ops.estimated_verification_cost(pairs, runs, unit_cost)


# Exact figures; the estimates must lie within 5% of them.
EXACT_VERIFICATION_COST_SQL = (
    "WITH "
    + RUN_DUE_CTE
    + """,
agg AS (
    SELECT run_id, COUNT(DISTINCT lower(email)) AS n FROM rd
    WHERE NOT checked AND email IS NOT NULL GROUP BY run_id
)
SELECT r.run_id, COALESCE(n, 0)::DOUBLE AS approx_addresses, COALESCE(n, 0)::DOUBLE AS approx_cost
FROM campaign_runs r LEFT JOIN agg USING (run_id)"""
)
