"""Reminder runs: outcomes, outbox, audit events, spend and the subscriber update.

A run gives every due subscriber one outcome:

* NULL email: ``suppressed``.
* The reminder ``(id, validts, lead_days)`` was already sent: ``duplicate``.
* Checked address: ``sent`` if valid, else ``suppressed``.
* Unchecked address: it is verified (and charged) once; with no answer the row
  is ``unverified``, else ``sent`` or ``suppressed`` by the verdict, and the
  subscriber becomes checked with ``valid`` set to the verdict.

A series of runs is computed in one pass, not run by run: a subscriber's fate in
a run depends only on its own row, its address's verdict and its earlier due
runs. So the (run, subscriber) due pairs are windowed per subscriber id in
``as_of`` order: the first non-duplicate row of an unchecked subscriber with a verdict is the
charged one, and a sendable reminder is a duplicate once an earlier sendable row with the
same lead exists. Each window partition holds one subscriber's due runs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsus.functions.columns import LEAD_RANGES, SECONDS_PER_DAY, SENDER, render_message, text_key

OUTCOME_COLUMNS = ["run_id", "id", "username", "email", "validts", "lead_days", "charged", "verdict", "outcome"]
OUTBOX_COLUMNS = ["run_id", "id", "validts", "lead_days", "sender", "recipient", "text"]
REMINDER_KEY = ["id", "validts", "lead_days"]


def campaign_outcomes(
    due_pairs: DataFrame,
    verdicts: DataFrame,
    prior_sent: DataFrame | None = None,
    series: bool = True,
) -> DataFrame:
    """Outcomes of due ``(run_id, as_of, subscriber..., lead_days)`` pairs.

    ``verdicts`` holds the stored answers (``email_key, verdict``) for the
    addresses that needed verification, for each run if it has a ``run_id``;
    ``prior_sent`` the reminder keys sent before this pass. With ``series=False`` every subscriber is due in one run
    only, and the per-subscriber window is skipped.
    """
    v = verdicts.withColumnsRenamed({"email_key": "_key", "verdict": "_v", "run_id": "_run"})
    same = text_key(due_pairs["email"]) == v["_key"]
    if "_run" in v.columns:
        same &= due_pairs["run_id"] == v["_run"]
    rows = due_pairs.join(v, same, "left").drop("_key", "_run")
    rows = rows.withColumn("_v", F.when(~F.col("checked") & F.col("email").isNotNull(), F.col("_v")))
    if prior_sent is not None:
        sent_keys = prior_sent.select(*REMINDER_KEY).distinct().withColumn("_prior", F.lit(True))
        rows = rows.join(sent_keys, REMINDER_KEY, "left")
    else:
        rows = rows.withColumn("_prior", F.lit(None).cast("boolean"))
    has_email = F.col("email").isNotNull()
    sendable = has_email & F.coalesce(F.when(F.col("checked"), F.col("valid")).otherwise(F.col("_v")), F.lit(False))
    rows = rows.withColumn("_sendable", sendable)

    if series:
        before = Window.partitionBy("id").orderBy("as_of", "run_id").rowsBetween(Window.unboundedPreceding, -1)
        earlier_same_lead = None
        for label, _, _ in LEAD_RANGES:
            seen = F.coalesce(F.sum(F.when((F.col("lead_days") == label) & F.col("_sendable"), 1)).over(before), F.lit(0)) > 0
            part = (F.col("lead_days") == label) & seen
            earlier_same_lead = part if earlier_same_lead is None else (earlier_same_lead | part)
        dup = has_email & (F.coalesce(F.col("_prior"), F.lit(False)) | (F.col("_sendable") & earlier_same_lead))
        rows = rows.withColumn("_dup", dup)
        first_live = F.coalesce(F.sum(F.when(~F.col("_dup") & F.col("_v").isNotNull(), 1)).over(before), F.lit(0)) == 0
    else:
        rows = rows.withColumn("_dup", has_email & F.coalesce(F.col("_prior"), F.lit(False)))
        first_live = F.lit(True)

    charged = ~F.col("checked") & has_email & F.col("_v").isNotNull() & ~F.col("_dup") & first_live
    rows = rows.withColumn("charged", charged)
    outcome = (
        F.when(~has_email, "suppressed")
        .when(F.col("_dup"), "duplicate")
        .when(F.col("checked"), F.when(F.col("valid"), "sent").otherwise("suppressed"))
        .when(F.col("_v").isNull(), "unverified")
        .when(F.col("_v"), "sent")
        .otherwise("suppressed")
    )
    return rows.select(
        "run_id",
        "as_of",
        "id",
        "username",
        "email",
        "validts",
        "lead_days",
        "charged",
        F.when(F.col("charged"), F.col("_v")).alias("verdict"),
        outcome.alias("outcome"),
    )


def outbox(outcomes: DataFrame, sender: str = SENDER) -> DataFrame:
    """One message per sent outcome: from ``sender`` to the address, with the reminder text."""
    return outcomes.where(F.col("outcome") == "sent").select(
        "run_id",
        "id",
        "validts",
        "lead_days",
        F.lit(sender).alias("sender"),
        F.col("email").alias("recipient"),
        render_message("username").alias("text"),
    )


def utc_log_time(epoch: F.Column) -> F.Column:
    """Epoch seconds as ``dd.MM.yyyy HH:mm:ss`` in UTC, whatever the session time zone."""
    secs = F.pmod(epoch, F.lit(SECONDS_PER_DAY))
    day = F.date_from_unix_date(F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int"))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "dd.MM.yyyy"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )


def audit_events(outcomes: DataFrame) -> DataFrame:
    """The run's event log: processing, [checked, charged, updated], [sent], done."""
    events = F.array_compact(
        F.array(
            F.lit("processing"),
            F.when(F.col("charged"), F.lit("checked")),
            F.when(F.col("charged"), F.lit("charged")),
            F.when(F.col("charged"), F.lit("updated")),
            F.when(F.col("outcome") == "sent", F.lit("sent")),
            F.lit("done"),
        )
    )
    return outcomes.select(
        "run_id", "id", utc_log_time(F.col("as_of")).alias("logged_at"), F.posexplode(events).alias("_pos", "event")
    ).select("run_id", "id", (F.col("_pos") + 1).cast("int").alias("step"), "event", "logged_at")


def apply_charges(subscribers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Subscribers after the runs stored their answers: a charged subscriber is
    checked with ``valid`` equal to its verdict; every other row is unchanged."""
    charged = outcomes.where(F.col("charged")).select("id", F.col("verdict").alias("_verdict"), F.lit(True).alias("_hit"))
    joined = subscribers.join(charged, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "id",
        "username",
        "validts",
        "confirmed",
        (F.col("checked") | hit).alias("checked"),
        F.when(hit, F.col("_verdict")).otherwise(F.col("valid")).alias("valid"),
        "email",
    )


def spend(outcomes: DataFrame, runs: DataFrame, unit_cost: int = 1) -> DataFrame:
    """Per run: charged checks and money spent (0 for runs without charges)."""
    per_run = outcomes.groupBy("run_id").agg(F.count_if(F.col("charged")).alias("checks"))
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("checks", F.lit(0)).cast("long").alias("checks"),
        (F.coalesce("checks", F.lit(0)) * F.lit(unit_cost)).cast("long").alias("spent"),
    )


def outcome_summary(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: due rows and how many ended in each outcome."""
    kinds = ["sent", "suppressed", "unverified", "duplicate"]
    per_run = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("due"), *[F.count_if(F.col("outcome") == k).alias(k) for k in kinds]
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["due", *kinds]]
    )


def progress(outcomes: DataFrame) -> DataFrame:
    """Per run: due rows, handled rows, percent handled and whether finished."""
    per_run = outcomes.groupBy("run_id").agg(F.count(F.lit(1)).alias("due"), F.count(F.col("outcome")).alias("handled"))
    return per_run.select(
        "run_id",
        "due",
        "handled",
        F.when(F.col("due") > 0, F.floor(F.lit(100) * F.col("handled") / F.col("due")).cast("long")).alias("percent"),
        (F.col("handled") >= F.col("due")).alias("finished"),
    )
