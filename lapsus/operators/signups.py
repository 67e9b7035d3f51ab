"""Bulk insert of sign-up batches into the subscriber table.

Batches apply in ``batch_id`` order and are all-or-nothing. A batch is rejected
when a row has a NULL or overlong username or email, collides (ignoring case)
with an existing subscriber, with another row of the same batch, or with a row
accepted from an earlier batch. The last rule makes acceptance depend on
earlier decisions; it is settled in distributed rounds instead of batch by
batch:

* every key (lower-cased username or email) of a still-live batch points at the
  earliest live batch holding it (one aggregate, no pairs);
* an undecided batch that is the earliest holder of all its keys is accepted;
* an undecided batch sharing a key whose earliest holder is accepted is rejected.

The earliest undecided batch is always decided, so the rounds terminate; in
practice conflicts are rare and a few rounds settle everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsus.functions.columns import text_key
from lapsus.operators.lineage import checkpointed
from lapsus.operators.ranking import with_row_numbers

MAX_USERNAME = 32
MAX_EMAIL = 320
KEY_COLUMNS = ["username", "email"]


def row_keys(rows: DataFrame) -> DataFrame:
    """``(batch_id, line_no, kind, key)`` for each non-NULL username and email."""
    return rows.select(
        "batch_id",
        "line_no",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("kind"), text_key(c).alias("key")) for c in KEY_COLUMNS]
            )
        ).alias("_k"),
    ).select("batch_id", "line_no", F.col("_k.kind").alias("kind"), F.col("_k.key").alias("key")).where(
        F.col("key").isNotNull()
    )


def intrinsic_offences(signups: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per sign-up row: whether it breaks a rule that does not depend on other batches."""
    keys = row_keys(signups)
    existing = subscribers.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), text_key(c).alias("key")) for c in KEY_COLUMNS])).alias("_k")
    ).select(F.col("_k.kind").alias("kind"), F.col("_k.key").alias("key")).where(F.col("key").isNotNull()).distinct()
    taken = keys.join(existing, ["kind", "key"], "left_semi").select("batch_id", "line_no").distinct().withColumn("_taken", F.lit(True))
    shared = (
        keys.groupBy("batch_id", "kind", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    in_batch = keys.join(shared, ["batch_id", "kind", "key"], "left_semi").select("batch_id", "line_no").distinct().withColumn(
        "_twin", F.lit(True)
    )
    bad_value = (
        F.col("username").isNull()
        | F.col("email").isNull()
        | (F.char_length("username") > MAX_USERNAME)
        | (F.char_length("email") > MAX_EMAIL)
    )
    return (
        signups.join(taken, ["batch_id", "line_no"], "left")
        .join(in_batch, ["batch_id", "line_no"], "left")
        .withColumn("offending", bad_value | F.coalesce("_taken", F.lit(False)) | F.coalesce("_twin", F.lit(False)))
        .drop("_taken", "_twin")
    )


def decide_batches(rows: DataFrame) -> DataFrame:
    """``(batch_id, accepted)`` for every batch, applying the batches in order."""
    batch_ok = rows.groupBy("batch_id").agg((~F.max(F.col("offending").cast("int")).cast("boolean")).alias("_ok"))
    ok_keys = row_keys(rows.join(batch_ok.where("_ok"), "batch_id", "left_semi")).select("batch_id", "kind", "key").distinct()
    # Only keys held by two or more acceptable batches can block anything; a
    # batch holding none of them is accepted outright, without any round.
    shared = ok_keys.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    keys = checkpointed(ok_keys.join(shared, ["kind", "key"], "left_semi"))
    contested = keys.select("batch_id").distinct().withColumn("_contested", F.lit(True))
    status = checkpointed(
        batch_ok.join(contested, "batch_id", "left").select(
            "batch_id",
            F.when(~F.col("_ok"), F.lit("rejected"))
            .when(F.col("_contested"), F.lit("undecided"))
            .otherwise(F.lit("accepted"))
            .alias("status"),
        )
    )
    # Each round decides the earliest undecided batch at least, so this ends.
    while not status.where(F.col("status") == "undecided").isEmpty():
        live = keys.join(status.where(F.col("status") != "rejected"), "batch_id", "left_semi")
        first = live.groupBy("kind", "key").agg(F.min("batch_id").alias("_first"))
        first_status = first.join(
            status.select(F.col("batch_id").alias("_first"), F.col("status").alias("_first_status")), "_first", "left"
        )
        verdict = (
            live.join(first_status, ["kind", "key"], "inner")
            .groupBy("batch_id")
            .agg(
                F.min(F.col("_first") == F.col("batch_id")).alias("_earliest"),
                F.max((F.col("_first") < F.col("batch_id")) & (F.col("_first_status") == "accepted")).alias("_blocked"),
            )
        )
        status = checkpointed(
            status.join(verdict, "batch_id", "left").select(
                "batch_id",
                F.when(F.col("status") != "undecided", F.col("status"))
                .when(F.coalesce("_blocked", F.lit(False)), F.lit("rejected"))
                .when(F.coalesce("_earliest", F.lit(True)), F.lit("accepted"))
                .otherwise(F.lit("undecided"))
                .alias("status"),
            )
        )
    return status.select("batch_id", (F.col("status") == "accepted").alias("accepted"))


def blocked_rows(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows holding a key already taken by an accepted earlier batch."""
    keys = row_keys(rows)
    accepted_keys = (
        keys.join(decisions.where("accepted"), "batch_id", "left_semi")
        .groupBy("kind", "key")
        .agg(F.min("batch_id").alias("_first_accepted"))
    )
    return (
        keys.join(accepted_keys, ["kind", "key"], "inner")
        .where(F.col("_first_accepted") < F.col("batch_id"))
        .select("batch_id", "line_no")
        .distinct()
    )


def judged_rows(signups: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The sign-up rows with ``offending`` set by the rules that hold within a batch, stored for every later step."""
    return checkpointed(intrinsic_offences(signups, subscribers))


def rejected_batches(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per rejected batch with its row count and offending rows."""
    late = blocked_rows(rows, decisions).withColumn("_late", F.lit(True))
    judged = rows.join(late, ["batch_id", "line_no"], "left").withColumn(
        "offending", F.col("offending") | F.coalesce("_late", F.lit(False))
    )
    return (
        judged.join(decisions.where(~F.col("accepted")), "batch_id", "left_semi")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("batch_rows"), F.count_if("offending").alias("offending"))
    )


def appended_rows(signups: DataFrame, subscribers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted rows with new ids above every existing id, increasing with ``(batch_id, line_no)``; NULL flags become false."""
    base = subscribers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    accepted = signups.join(decisions.where("accepted"), "batch_id", "left_semi")
    numbered = with_row_numbers(accepted, ["batch_id", "line_no"], name="_rank")
    return numbered.crossJoin(F.broadcast(base)).select(
        "batch_id",
        "line_no",
        (F.col("_base") + F.col("_rank")).cast("long").alias("id"),
        "username",
        "email",
        "validts",
        F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
        F.coalesce("checked", F.lit(False)).alias("checked"),
        F.coalesce("valid", F.lit(False)).alias("valid"),
    )
