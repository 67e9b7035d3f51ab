"""Shop statistics maintained as orders and payments stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsus.functions.columns import payment_fails
from lapsus.operators.customers import reliable_condition
from lapsus.plans.customers import PAYMENT_STATS_SQL
from lapsus.sources.tables import new_work_dir, read_table
from lapsus.streaming.sources import FILES_PER_TRIGGER, append_batch, read_stored, start, stream_table


def stream_payment_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    wait: bool = False,
) -> DataFrame | StreamingQuery:
    """Per-user payment totals and failures as payments stream in (orders are a fixed table).

    The stream keeps one state row per order (payments and failures), a
    streaming aggregate that combines map-side, so an order with a retry storm
    of payments never skews a micro-batch (adaptive skew handling does not run
    inside streams). Changed order states are appended per micro-batch; the
    per-user totals roll the newest state of each existing order up to its user.
    """
    work = out_dir or new_work_dir(spark, "stream_payment_stats")
    payments = stream_table(spark, data_dir, "payments", max_files_per_trigger)
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(payment_fails("status")).alias("failures")
    )
    log = os.path.join(work, "orders")
    writer = per_order.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: append_batch(df, log, batch_id))
    query = start(writer, wait, os.path.join(work, "checkpoint"))
    if wait:
        return query
    orders = read_table(spark, data_dir, "shop_orders").select(F.col("id").alias("order_id"), "user_id")
    # Counts only grow, so an order's newest state is its largest.
    logged = read_stored(spark, log, "order_id long, payments long, failures long, batch_id long")
    state = logged.groupBy("order_id").agg(F.max("payments").alias("payments"), F.max("failures").alias("failures"))
    return (
        state.join(orders, "order_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("payments").cast("long").alias("total_payments"), F.sum("failures").cast("long").alias("failed_payments"))
    )


def stream_reliable_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    wait: bool = False,
    min_paid_ratio: int = 2,
    max_failed_share: float = 0.15,
) -> DataFrame | StreamingQuery:
    """Keep the reliable-customer list current while orders and payments both stream in.

    The two streams are unioned into one keyed by order id and co-aggregated:
    each order's state holds its user and paid flag (once the order has arrived)
    and its payment and failure counts (whenever they arrive), so a payment may
    come before its order. Changed order states are appended per micro-batch;
    the report rolls the newest state per order up to users and applies the
    thresholds, as the batch report does.
    """
    work = out_dir or new_work_dir(spark, "stream_reliable_customers")
    orders = stream_table(spark, data_dir, "shop_orders", max_files_per_trigger).select(
        F.col("id").alias("order_id"),
        "user_id",
        "payed",
        F.lit(True).alias("is_order"),
        F.lit(0).alias("payment"),
        F.lit(0).alias("failure"),
    )
    payments = stream_table(spark, data_dir, "payments", max_files_per_trigger).select(
        "order_id",
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("boolean").alias("payed"),
        F.lit(False).alias("is_order"),
        F.lit(1).alias("payment"),
        payment_fails("status").cast("int").alias("failure"),
    )
    per_order = orders.unionByName(payments).groupBy("order_id").agg(
        F.max("is_order").alias("has_order"),
        F.max("user_id").alias("user_id"),
        F.max(F.when(F.col("is_order"), F.col("payed").cast("int"))).alias("payed"),
        F.sum("payment").alias("payments"),
        F.sum("failure").alias("failures"),
    )
    log = os.path.join(work, "orders")
    writer = per_order.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: append_batch(df, log, batch_id))
    query = start(writer, wait, os.path.join(work, "checkpoint"))
    if wait:
        return query
    logged = read_stored(spark, log, "order_id long, has_order boolean, user_id long, payed int, payments long, failures long, batch_id long")
    # An order's fields are set once and its counts only grow, so its newest state is the largest.
    largest = [F.max(c).alias(c) for c in ("has_order", "user_id", "payed", "payments", "failures")]
    state = logged.groupBy("order_id").agg(*largest).where("has_order")
    users = state.groupBy("user_id").agg(
        F.count_if(F.col("payed") == 1).alias("paid_orders"),
        F.count_if(F.col("payed") == 0).alias("unpaid_orders"),
        F.sum("payments").cast("long").alias("total_payments"),
        F.sum("failures").cast("long").alias("failed_payments"),
    )
    kept = users.where(reliable_condition(min_paid_ratio, max_failed_share)).select(F.col("user_id").alias("id"))
    return read_table(spark, data_dir, "accounts").join(kept, "id", "left_semi").select("id", "username")


# The stream's final result equals the batch report over the whole tables.
STREAM_PAYMENT_STATS_SQL = PAYMENT_STATS_SQL
