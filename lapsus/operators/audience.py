"""Selecting the reminder audience: active and due subscriptions, batches and pages.

A subscriber export can repeat a row (re-exports overlap); rows equal in ``id``
are copies, so every operator works on one row per id. The due predicate is
applied before de-duplication so only due rows are shuffled, and it is written
on the bare ``validts`` column against literals so it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsus.functions.columns import LEAD_RANGES, SECONDS_PER_DAY, due_condition, lead_days
from lapsus.operators.ranking import with_row_numbers

SUBSCRIBER_COLUMNS = ["id", "username", "validts", "confirmed", "checked", "valid", "email"]

PAGE_BATCHES = 150  # number of sender batches a run aims for
PAGE_CAP = 2000  # largest sender batch


def distinct_subscribers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per subscriber id (copies of a row collapse), with ``id`` and the given columns or all.

    Only those columns are read and shuffled.

    Rows equal in id are whole-row copies, so a plain ``distinct`` is exact; it
    plans as a hash aggregate with map-side combining, where de-duplicating on
    ``id`` alone would need a sort aggregate to carry the string columns.
    """
    return (df.select("id", *[c for c in columns if c != "id"]) if columns else df).distinct()


def active_subscriptions(df: DataFrame, as_of: int) -> DataFrame:
    """Subscribers whose subscription ends after ``as_of``; NULL and 0 never qualify."""
    return distinct_subscribers(df.where(F.col("validts") > F.lit(as_of)))


def expiring_subscriptions(df: DataFrame, as_of: int, columns: list[str] | None = None) -> DataFrame:
    """Subscribers due for a reminder at ``as_of``, with ``lead_days`` 1 or 3, and the given columns or all."""
    due = distinct_subscribers(df.where(due_condition("validts", as_of)), columns and ["validts", *columns])
    return due.withColumn("lead_days", lead_days("validts", as_of))


def count_ready(due: DataFrame) -> DataFrame:
    """One row: the due subscribers whose address is marked valid (0 when none)."""
    return due.agg(F.count_if(F.col("valid")).alias("ready"))


def batch_size_of(n: F.Column, batches: int = PAGE_BATCHES, cap: int = PAGE_CAP) -> F.Column:
    """``min(floor(n / batches) + 1, cap)``: not a ceiling, 150 rows give 2."""
    return F.least(F.floor(n / F.lit(batches)).cast("long") + F.lit(1), F.lit(cap).cast("long"))


def batch_size(due: DataFrame, batches: int = PAGE_BATCHES, cap: int = PAGE_CAP) -> DataFrame:
    """One row: the number of due rows ``n`` and the sender batch ``size``."""
    counted = due.agg(F.count(F.lit(1)).alias("n"))
    return counted.select("n", batch_size_of(F.col("n"), batches, cap).alias("size"))


def assign_batches(due: DataFrame, size: int) -> DataFrame:
    """Every due row numbered into consecutive 1-based batches of ``size`` rows by id."""
    ranked = with_row_numbers(due, ["id"], name="_rank")
    return ranked.withColumn("batch", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("long") + F.lit(1)).drop("_rank")


def page_rows(due: DataFrame, limit: int = PAGE_CAP, offset: int = 0) -> DataFrame:
    """Ranks ``offset + 1`` to ``offset + limit`` of ``due`` by ascending id."""
    ranked = with_row_numbers(due, ["id"], name="_rank")
    return ranked.where((F.col("_rank") > offset) & (F.col("_rank") <= offset + limit)).drop("_rank")


def due_per_run(subscribers: DataFrame, runs: DataFrame, deduplicate: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Every (run, subscriber) pair where the subscriber is due at the run's ``as_of``.

    A range join written as an equi-join: each run is expanded into the UTC day
    buckets its two due ranges touch (at most four), subscribers get the bucket
    of their ``validts``, and the exact predicate is applied after the join. The
    overall ``validts`` window of all runs is pushed into the scan first. Pass
    ``deduplicate=False`` for a snapshot that already has one row per id, and
    ``columns`` to read no others than these, ``id`` and ``validts``.
    """
    kept = ["id", "validts", *[c for c in columns if c not in ("id", "validts")]] if columns is not None else SUBSCRIBER_COLUMNS
    subscribers = subscribers.select(*kept)
    bounds = runs.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi")).first()
    if bounds["lo"] is None:
        empty = subscribers.limit(0).select(
            F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("long").alias("as_of"), *kept
        )
        return empty.withColumn("lead_days", F.lit(None).cast("int"))
    first_lo = min(lo for _, lo, _ in LEAD_RANGES)
    last_hi = max(hi for _, _, hi in LEAD_RANGES)
    window = (F.col("validts") >= F.lit(bounds["lo"] + first_lo)) & (F.col("validts") <= F.lit(bounds["hi"] + last_hi))
    subs = subscribers.where(window)
    subs = (distinct_subscribers(subs) if deduplicate else subs).withColumn(
        "_bucket", F.floor(F.col("validts") / F.lit(SECONDS_PER_DAY))
    )
    buckets = None
    for _, lo, hi in LEAD_RANGES:
        seq = F.sequence(
            F.floor((F.col("as_of") + F.lit(lo)) / F.lit(SECONDS_PER_DAY)),
            F.floor((F.col("as_of") + F.lit(hi)) / F.lit(SECONDS_PER_DAY)),
        )
        buckets = seq if buckets is None else F.array_union(buckets, seq)
    run_buckets = runs.select("run_id", "as_of", F.explode(buckets).alias("_bucket"))
    joined = subs.join(run_buckets, "_bucket", "inner").where(
        due_condition(F.col("validts"), F.col("as_of"))
    )
    return joined.select(
        "run_id", "as_of", *kept, lead_days(F.col("validts"), F.col("as_of")).alias("lead_days")
    )


def run_forecast(due_pairs: DataFrame, runs: DataFrame, batches: int = PAGE_BATCHES, cap: int = PAGE_CAP) -> DataFrame:
    """Per run: due rows by lead, ready rows, distinct addresses to verify, batch size."""
    per_run = due_pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(F.col("lead_days") == 1).alias("due_1d"),
        F.count_if(F.col("lead_days") == 3).alias("due_3d"),
        F.count_if(F.col("valid")).alias("ready"),
        F.count_distinct(F.when(~F.col("checked") & F.col("email").isNotNull(), F.lower("email"))).alias("to_verify"),
    )
    counts = ["due", "due_1d", "due_3d", "ready", "to_verify"]
    out = runs.select("run_id", "as_of").join(per_run, "run_id", "left").select(
        "run_id", "as_of", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    return out.withColumn("batch_size", batch_size_of(F.col("due"), batches, cap))


def estimated_verification_cost(due_pairs: DataFrame, runs: DataFrame, unit_cost: float = 1, rsd: float = 0.01) -> DataFrame:
    """Per run: a HyperLogLog++ estimate of the distinct addresses to verify, and its cost."""
    per_run = due_pairs.where(~F.col("checked") & F.col("email").isNotNull()).groupBy("run_id").agg(
        F.approx_count_distinct(F.lower("email"), rsd).alias("_n")
    )
    out = runs.select("run_id").join(per_run, "run_id", "left")
    approx = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    return out.select("run_id", approx.alias("approx_addresses"), (approx * F.lit(unit_cost)).cast("double").alias("approx_cost"))


def repeat_reminders(due_pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """(id, lead_days) pairs due in two or more runs, with the first and last run.

    Runs are numbered by ``(as_of, run_id)`` on the small runs table, so the
    per-pair aggregate only takes the minimum and maximum of a number (a hash
    aggregate) and the two run ids are looked up afterwards.
    """
    from pyspark.sql import Window

    numbered = runs.select("run_id", F.row_number().over(Window.orderBy("as_of", "run_id")).alias("_no"))
    lookup = numbered
    pairs = due_pairs.join(lookup, "run_id", "inner")
    agg = (
        pairs.groupBy("id", "lead_days")
        .agg(
            F.max("validts").alias("validts"),
            F.count(F.lit(1)).alias("runs"),
            F.min("_no").alias("_first"),
            F.max("_no").alias("_last"),
        )
        .where(F.col("runs") >= 2)
    )
    first = lookup.select(F.col("_no").alias("_first"), F.col("run_id").alias("first_run"))
    last = lookup.select(F.col("_no").alias("_last"), F.col("run_id").alias("last_run"))
    return agg.join(first, "_first").join(last, "_last").drop("_first", "_last")


def expiry_calendar(subscribers: DataFrame) -> DataFrame:
    """Subscriptions ending per UTC day, and how many of them have a valid address."""
    from lapsus.functions.columns import utc_date_of_epoch

    subs = distinct_subscribers(subscribers.where(F.col("validts") > 0), ["validts", "valid"])
    return subs.groupBy(utc_date_of_epoch("validts").alias("expiry_date")).agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("valid")).alias("valid_subscribers")
    )
