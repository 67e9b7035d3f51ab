"""The job queue: decoding published JSON jobs and reconciling them with runs.

A published message is ``(run_id, published_at, payload)``; the payload is a
JSON snapshot of one subscriber row. Identical messages (all three fields equal)
are one job published twice. Decoding uses Spark's JSON reader with a declared
schema and a corrupt-record column, so malformed text is detected without any
Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsus.functions.columns import encode_job, flag, lead_days
from lapsus.operators.ranking import with_previous
from lapsus.sources.schemas import JOB_PAYLOAD

MESSAGE_COLUMNS = ["run_id", "published_at", "payload"]
SNAPSHOT_COLUMNS = ["id", "username", "validts", "confirmed", "checked", "valid", "email"]
# A payload is parsed as the only element of a list, so that text after the object is noticed.
_PARSE_SCHEMA = T.StructType([T.StructField("v", T.ArrayType(JOB_PAYLOAD)), T.StructField("_corrupt", T.StringType())])
_KINDS = T.StructType([T.StructField("v", T.ArrayType(T.StringType())), T.StructField("_corrupt", T.StringType())])
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _as_flag(c: F.Column) -> F.Column:
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded snapshot fields and a ``reason`` (NULL when decodable).

    A message decodes when its payload is a JSON object with an integer ``id``
    and ``checked`` 0 or 1. Reasons: ``empty``, ``malformed`` (not a JSON
    object, or cut short), ``missing_id``, ``bad_checked``.
    """
    wrapped = F.concat(F.lit('{"v":['), F.col("payload"), F.lit("]}"))
    parsed = messages.withColumn("_typed", F.from_json(wrapped, _PARSE_SCHEMA, _STRICT))
    # A field of a wrong type fails the typed parser too; only such payloads are read again, as text.
    kinds = F.from_json(wrapped, _KINDS, _STRICT)
    items = F.when(F.col("_typed._corrupt").isNull(), F.size("_typed.v")).otherwise(F.when(kinds["_corrupt"].isNull(), F.size(kinds["v"])))
    # Only with a closing bracket can a payload end the list that it is put into, and add keys of its own.
    enclosed = F.when(F.contains("payload", F.lit("]")), F.size(F.json_object_keys(wrapped)) == 1).otherwise(True)
    single = (items == 1) & enclosed & F.col("payload").rlike(r"^\s*\{") & F.col("payload").rlike(r"\}\s*$")
    parsed = parsed.withColumn("_object", F.coalesce(single, F.lit(False))).withColumn("_j", F.get("_typed.v", F.lit(0)))
    reason = (
        F.when(F.col("payload").isNull() | (F.trim(F.col("payload")) == ""), "empty")
        .when(~F.col("_object"), "malformed")
        .when(F.col("_j.id").isNull(), "missing_id")
        .when(~F.coalesce(F.col("_j.checked").isin(0, 1), F.lit(False)), "bad_checked")
    )
    return parsed.select(
        *[c for c in messages.columns],
        F.col("_j.id").alias("id"),
        F.col("_j.username").alias("username"),
        F.col("_j.validts").alias("validts"),
        _as_flag(F.col("_j.confirmed")).alias("confirmed"),
        _as_flag(F.col("_j.checked")).alias("checked"),
        _as_flag(F.col("_j.valid")).alias("valid"),
        F.col("_j.email").alias("email"),
        reason.alias("reason"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct ``(run_id, published_at, payload)``."""
    return messages.select(*MESSAGE_COLUMNS).distinct()


def decode_jobs(messages: DataFrame) -> DataFrame:
    """Distinct decodable messages as typed snapshots (``reason`` kept for quarantine)."""
    return parse_messages(distinct_messages(messages))


def decoded(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("run_id", "published_at", *SNAPSHOT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")


def duplicate_jobs(messages: DataFrame) -> DataFrame:
    """Messages published more than once, with their number of copies."""
    return messages.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def orphan_jobs(jobs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per (run, id): decoded jobs naming a subscriber id that does not exist."""
    missing = jobs.join(subscribers.select("id"), "id", "left_anti")
    return missing.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("jobs"))


def next_runs(runs: DataFrame) -> DataFrame:
    """Each run with the first run of a later ``as_of``, none for the last; ties go to the smaller run id.

    The runs table holds one row per campaign run (a few per day), so ordering it
    in one window partition is cheap.
    """
    later = Window.orderBy("as_of").rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.struct("as_of", "run_id")).over(later)
    return runs.withColumn("_next", following).select(
        "run_id", "as_of", F.col("_next.run_id").alias("next_run_id"), F.col("_next.as_of").alias("next_as_of")
    )


def late_jobs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct messages published at or after the start of their run's next run."""
    following = next_runs(runs).where(F.col("next_run_id").isNotNull()).select("run_id", "next_run_id", "next_as_of")
    late = messages.join(following, "run_id").where(F.col("published_at") >= F.timestamp_seconds("next_as_of"))
    return late.select(*MESSAGE_COLUMNS, "next_run_id").distinct()


def stale_job_snapshots(jobs: DataFrame, distinct_subs: DataFrame) -> DataFrame:
    """Decoded jobs whose checked or valid flag no longer matches the subscriber table."""
    s = distinct_subs.select("id", "checked", "valid")
    j = jobs.select("run_id", "published_at", "id", F.col("checked").alias("job_checked"), F.col("valid").alias("job_valid"))
    return j.join(s, "id", "inner").where(
        ~F.col("job_checked").eqNullSafe(F.col("checked")) | ~F.col("job_valid").eqNullSafe(F.col("valid"))
    ).select("run_id", "published_at", "id", "job_checked", "job_valid", "checked", "valid")


def queue_reconciliation(due_pairs: DataFrame, jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: due subscribers, published ids, due ones never published and published ones not due."""
    d = due_pairs.select("run_id", "id", F.lit(True).alias("_due"))
    p = jobs.select("run_id", "id").distinct().withColumn("_pub", F.lit(True))
    both = d.join(p, ["run_id", "id"], "full_outer")
    per_run = both.groupBy("run_id").agg(
        F.count_if(F.col("_due")).alias("due"),
        F.count_if(F.col("_pub")).alias("published"),
        F.count_if(F.col("_due") & F.col("_pub").isNull()).alias("missing"),
        F.count_if(F.col("_pub") & F.col("_due").isNull()).alias("extra"),
    )
    counts = ["due", "published", "missing", "extra"]
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def run_progress(parsed_all: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: messages, decodable messages (repeats included), percent handled, finished."""
    per_run = parsed_all.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("reason").isNull()).alias("handled")
    )
    out = runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"), F.coalesce("handled", F.lit(0)).cast("long").alias("handled")
    )
    percent = F.when(F.col("jobs") > 0, F.floor(F.lit(100) * F.col("handled") / F.col("jobs")).cast("long"))
    return out.select("run_id", "jobs", "handled", percent.alias("percent"), (F.col("handled") >= F.col("jobs")).alias("finished"))


def job_payload(run_id: str | F.Column) -> F.Column:
    """The JSON job of a due row: the snapshot, its run and lead; flags as 0/1, NULLs kept."""
    return encode_job(
        F.col("id"),
        F.col("username"),
        F.col("validts"),
        flag("confirmed").alias("confirmed"),
        flag("checked").alias("checked"),
        flag("valid").alias("valid"),
        F.col("email"),
        F.lit(run_id).alias("run_id"),
        F.col("lead_days"),
    )


def subscriber_history(parsed: DataFrame) -> DataFrame:
    """Periods in which the queued snapshots of a subscriber agree in every value, numbered from 1 for each id.

    Snapshots go by time of publication, run and payload. ``seen_until`` is the start of the next period.
    """
    values = SNAPSHOT_COLUMNS[1:]
    hour = F.floor(F.unix_micros("published_at") / F.lit(3_600_000_000))
    rows = with_previous(parsed.where("reason IS NULL"), "id", hour, ["published_at", "run_id", "payload"], values)
    starts = rows.where(~F.col("previous").eqNullSafe(F.struct(*values)))
    periods = Window.partitionBy("id").orderBy("position")
    following = F.coalesce(F.lead("position").over(periods), F.col("total") + 1)
    return starts.select(
        "id",
        F.row_number().over(periods).cast("long").alias("period"),
        F.col("published_at").alias("seen_from"),
        F.lead("published_at").over(periods).alias("seen_until"),
        (following - F.col("position")).alias("snapshots"),
        *values,
    )


def missed_reminders(due_pairs: DataFrame, jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """The reminders (id, lead_days) due in ``runs`` for which none of these has a job, each under its latest run.

    A job counts for the lead that its subscription end has at its own run's clock.
    """
    timed = jobs.select("run_id", "id", "validts").join(runs.select("run_id", "as_of"), "run_id")
    queued = timed.select("id", "validts", lead_days("validts", F.col("as_of")).alias("lead_days")).where("lead_days IS NOT NULL")
    missed = due_pairs.join(queued.distinct(), ["id", "validts", "lead_days"], "left_anti")
    latest = missed.groupBy(*SNAPSHOT_COLUMNS, "lead_days").agg(F.max(F.struct("as_of", "run_id")).alias("latest"))
    return latest.select(F.col("latest.run_id").alias("run_id"), *SNAPSHOT_COLUMNS, "lead_days")
