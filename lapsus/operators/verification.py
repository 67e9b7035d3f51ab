"""Address verification: the verifier's current answers, the worklist and the paid calls.

An address is compared ignoring case (Unicode lower case, white space kept).
The verifier may answer an address several times and disagree with itself; the
answer that applies is the latest non-NULL one, and a tie at the latest time
between true and false gives false. This is one hash aggregate per address:
the maximum of ``(answered_at, NOT verdict)`` picks the latest time and, among
equal times, prefers a false answer; it is encoded as one 64-bit number
(``answer_rank``) so the aggregate is a fixed-width hash aggregate that merges
map-side, and an address with a huge number of answers costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsus.functions.columns import answer_rank, rank_time, rank_verdict, text_key
from lapsus.sources.tables import write_snapshot

VerdictFn = Callable[[pd.Series], pd.Series]


def current_verdicts(checks: DataFrame) -> DataFrame:
    """One row per answered address: ``email_key, verdict, answered_at, answers``."""
    return (
        checks.where(F.col("verdict").isNotNull() & F.col("email").isNotNull())
        .groupBy(text_key("email").alias("email_key"))
        .agg(F.max(answer_rank("answered_at", "verdict")).alias("_rank"), F.count_distinct("check_id").alias("answers"))
        .select("email_key", rank_verdict("_rank").alias("verdict"), rank_time("_rank").alias("answered_at"), "answers")
    )


def verdict_conflicts(checks: DataFrame) -> DataFrame:
    """Addresses with both a true and a false answer, and the answer that applies."""
    return (
        checks.distinct()
        .where(F.col("verdict").isNotNull() & F.col("email").isNotNull())
        .groupBy(text_key("email").alias("email_key"))
        .agg(
            F.count_if(F.col("verdict")).alias("true_answers"),
            F.count_if(~F.col("verdict")).alias("false_answers"),
            F.max(answer_rank("answered_at", "verdict")).alias("_rank"),
        )
        .where((F.col("true_answers") > 0) & (F.col("false_answers") > 0))
        .select("email_key", "true_answers", "false_answers", rank_verdict("_rank").alias("verdict"))
    )


def daily_verifier_summary(checks: DataFrame) -> DataFrame:
    """Per UTC day: distinct answers, billable ones (with a verdict) and timeouts."""
    from lapsus.functions.columns import utc_date_of_timestamp

    # rows equal in check_id are copies: keep one, then count plainly
    answers = checks.select("check_id", "verdict", "answered_at").distinct()
    return answers.groupBy(utc_date_of_timestamp("answered_at").alias("answer_date")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("verdict").isNotNull()).alias("billable"),
        F.count_if(F.col("verdict").isNull()).alias("timeouts"),
    )


def needs_verification(due: DataFrame) -> DataFrame:
    """Due rows whose address has not been checked, whatever ``valid`` and ``confirmed`` say."""
    return due.where(~F.col("checked") & F.col("email").isNotNull())


def verification_worklist(due: DataFrame) -> DataFrame:
    """One row per address to verify: ``email_key`` and the due subscribers holding it.

    ``due`` has one row per subscriber id, so counting rows counts distinct ids.
    """
    return (
        needs_verification(due)
        .groupBy(text_key("email").alias("email_key"))
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def verify_addresses(
    worklist: DataFrame,
    verifier: DataFrame | VerdictFn,
    path: str,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Ask the verifier about each worklist address once and store the answers.

    ``verifier`` is either a table of answers (``email_key, verdict``) or a
    function from a pandas Series of addresses to a Series of nullable booleans,
    called on Arrow batches inside the tasks. The answers are written to
    ``path`` before anything reads them, so no later action re-runs (and
    re-pays for) the calls; a task retry can still repeat a call, so spend is
    counted from the stored answers. ``parallel_calls`` bounds the number of
    concurrent callers (partitions) of a function verifier.
    """
    keys = worklist.select("email_key").distinct()
    if isinstance(verifier, DataFrame):
        answers = keys.join(verifier.select("email_key", "verdict"), "email_key", "left")
    else:
        if parallel_calls:
            keys = keys.repartition(parallel_calls)

        def call(batches):
            for pdf in batches:
                yield pd.DataFrame({"email_key": pdf["email_key"], "verdict": verifier(pdf["email_key"])})

        answers = keys.mapInPandas(
            call, T.StructType([T.StructField("email_key", T.StringType()), T.StructField("verdict", T.BooleanType())])
        )
    return write_snapshot(answers, path)


def verify_per_run(asked: DataFrame, verifier: VerdictFn, path: str) -> DataFrame:
    """Ask about each address in the runs that need it, until there is an answer; store ``(email_key, run_id, verdict)``.

    ``asked`` has ``(email_key, run_id, as_of)``. An address is asked about once in a run at most, and a later
    run asks again only if the earlier ones got no answer; else it takes the answer they got.
    """
    order = F.array_sort(F.collect_set(F.struct("as_of", "run_id")))
    keys = asked.groupBy("email_key").agg(F.transform(order, lambda r: r["run_id"]).alias("runs"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            known, step = pd.Series(pd.NA, rows.index, dtype="boolean"), 0
            while len(rows := rows[rows["runs"].str.len() > step]):
                known = known[rows.index]
                if len(open_ := rows[known.isna()]):
                    known[open_.index] = verifier(open_["email_key"].reset_index(drop=True)).array
                yield pd.DataFrame({"email_key": rows["email_key"], "run_id": rows["runs"].str[step], "verdict": known})
                step += 1

    return write_snapshot(keys.mapInPandas(call, "email_key string, run_id string, verdict boolean"), path)


def attach_verdicts(due: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``due`` plus ``verdict``: the address's answer where it still needs checking, else NULL."""
    v = verdicts.select(F.col("email_key").alias("_key"), F.col("verdict").alias("_verdict"))
    asked = F.coalesce(~F.col("checked") & F.col("email").isNotNull(), F.lit(False))
    joined = due.where(asked).join(v, text_key("email") == F.col("_key"), "left").drop("_key").withColumnRenamed("_verdict", "verdict")
    return joined.unionByName(due.where(~asked).withColumn("verdict", F.lit(None).cast("boolean")))


def deliverable_condition() -> F.Column:
    """Send when the address is known good: checked and valid, or unchecked with a true verdict."""
    return F.col("email").isNotNull() & F.coalesce(
        (F.col("checked") & F.col("valid")) | (~F.col("checked") & F.col("verdict")), F.lit(False)
    )


def deliverable_recipients(due_with_verdicts: DataFrame) -> DataFrame:
    """The due rows that would receive a reminder."""
    return due_with_verdicts.where(deliverable_condition())


def apply_verdicts(subscribers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keyed update: an unchecked subscriber whose address has a verdict becomes
    checked with ``valid`` set to it; every other row is returned unchanged."""
    v = verdicts.select(F.col("email_key").alias("_key"), F.col("verdict").alias("_verdict"))
    asked = F.coalesce(~F.col("checked") & F.col("email").isNotNull(), F.lit(False))
    joined = subscribers.where(asked).join(v, text_key("email") == F.col("_key"), "left").drop("_key")
    joined = joined.unionByName(subscribers.where(~asked).withColumn("_verdict", F.lit(None).cast("boolean")))
    hit = ~F.col("checked") & F.col("_verdict").isNotNull()
    return joined.select(
        "id",
        "username",
        "validts",
        "confirmed",
        (F.col("checked") | hit).alias("checked"),
        F.when(hit, F.col("_verdict")).otherwise(F.col("valid")).alias("valid"),
        "email",
    )


def verification_backlog(active: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per unanswered address of active unchecked subscribers: how many hold it and
    the earliest end of their subscriptions."""
    pending = needs_verification(active).withColumn("email_key", text_key("email"))
    unanswered = pending.join(verdicts.select("email_key"), "email_key", "left_anti")
    return unanswered.groupBy("email_key").agg(
        F.count_distinct("id").alias("subscribers"), F.min("validts").alias("first_expiry")
    )
