"""Shop analytics: order and payment statistics per user and the reliability report.

Scale notes. Orders and payments are heavily skewed (one account holds a large
share of orders, one order a retry storm of payments). Every statistic is
therefore aggregated *before* it is joined: payments collapse to one row per
order with a map-side partial aggregate, so the hot order becomes a handful of
partial rows rather than a skewed join partition; orders with their payment
counts then collapse to one row per user the same way. Joins run on these
one-row-per-key results, never on raw rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsus.functions.columns import is_success, payment_fails, safe_ratio
from lapsus.operators.joins import salted_join
from lapsus.operators.ranking import with_previous


def payments_per_order(payments: DataFrame) -> DataFrame:
    """One row per ``order_id``: all payments, the failing ones and the successful ones."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(payment_fails("status")).alias("failed_payments"),
        F.count_if(F.coalesce(is_success("status"), F.lit(False))).alias("success_payments"),
    )


def payments_with_user(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every payment whose order exists, with the order's ``user_id``.

    A row-level many-to-one join, so a retry storm on one order cannot be
    pre-aggregated away: the hot orders are salted (``salted_join``), spreading
    their payments over all shuffle partitions.
    """
    o = orders.select(F.col("id").alias("_order_id"), "user_id")
    return salted_join(payments, o, "order_id", "_order_id").select(
        "id", "order_id", "user_id", "amount", "pay_system", "status"
    )


def order_stats(orders: DataFrame) -> DataFrame:
    """One row per ``user_id``: paid and unpaid orders; NULL ``payed`` is neither."""
    return orders.groupBy("user_id").agg(
        F.count_if(F.col("payed")).alias("paid_orders"),
        F.count_if(~F.col("payed")).alias("unpaid_orders"),
    )


def payment_stats(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per ordering user with a matched payment: payments and failed payments."""
    per_order = payments_per_order(payments)
    o = orders.select(F.col("id").alias("order_id"), "user_id")
    return (
        per_order.join(o, "order_id", "inner")
        .groupBy("user_id")
        .agg(
            F.sum("total_payments").alias("total_payments"),
            F.sum("failed_payments").alias("failed_payments"),
        )
    )


def user_stats(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per ordering user with all order and payment counts, in one aggregate.

    Orders are left-joined to their per-order payment counts (both one row per
    order), then summed per user: the order counts and payment counts come out
    of the same pass, and payments never multiply the order counts.
    """
    per_order = payments_per_order(payments)
    o = orders.select(F.col("id").alias("order_id"), "user_id", "payed")
    return (
        o.join(per_order, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("payed")).alias("paid_orders"),
            F.count_if(~F.col("payed")).alias("unpaid_orders"),
            F.coalesce(F.sum("total_payments"), F.lit(0)).cast("long").alias("total_payments"),
            F.coalesce(F.sum("failed_payments"), F.lit(0)).cast("long").alias("failed_payments"),
        )
    )


def reliable_condition(min_paid_ratio: int = 2, max_failed_share: float = 0.15):
    """The report's two strict thresholds, compared exactly in integers.

    ``paid / unpaid > min_paid_ratio`` with ``unpaid > 0`` (a user with no unpaid
    order has no ratio and is left out), and ``failed / total < max_failed_share``
    with ``total > 0``.
    """
    num, den = _as_fraction(max_failed_share)
    return (
        (F.col("unpaid_orders") > 0)
        & (F.col("paid_orders") > F.lit(min_paid_ratio) * F.col("unpaid_orders"))
        & (F.col("total_payments") > 0)
        & (F.lit(den) * F.col("failed_payments") < F.lit(num) * F.col("total_payments"))
    )


def _as_fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x)).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def reliable_customers(
    accounts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    min_paid_ratio: int = 2,
    max_failed_share: float = 0.15,
) -> DataFrame:
    """Accounts with more than ``min_paid_ratio`` times as many paid as unpaid orders
    and under ``max_failed_share`` unsuccessful payments: ``(id, username)``."""
    stats = user_stats(payments, orders).where(reliable_condition(min_paid_ratio, max_failed_share))
    return accounts.join(
        stats.select(F.col("user_id").alias("id")), "id", "left_semi"
    ).select("id", "username")


def customer_scorecard(
    accounts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    min_paid_ratio: int = 2,
    max_failed_share: float = 0.15,
) -> DataFrame:
    """Per account: the counts behind the report, both ratios and the verdict."""
    stats = user_stats(payments, orders).withColumnRenamed("user_id", "id")
    counts = ["orders", "paid_orders", "unpaid_orders", "total_payments", "failed_payments"]
    joined = accounts.join(stats, "id", "left").select(
        "id", "username", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    return joined.select(
        "id",
        "username",
        "paid_orders",
        "unpaid_orders",
        "total_payments",
        "failed_payments",
        safe_ratio("paid_orders", "unpaid_orders").alias("paid_ratio"),
        safe_ratio("failed_payments", "total_payments").alias("failed_share"),
        reliable_condition(min_paid_ratio, max_failed_share).alias("reliable"),
        "orders",
    )


def exclusion_reasons(
    accounts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    min_paid_ratio: int = 2,
    max_failed_share: float = 0.15,
) -> DataFrame:
    """For each account the report leaves out, the first threshold it fails."""
    card = customer_scorecard(accounts, orders, payments, min_paid_ratio, max_failed_share)
    num, den = _as_fraction(max_failed_share)
    reason = (
        F.when(F.col("orders") == 0, "no_orders")
        .when(F.col("total_payments") == 0, "no_payments")
        .when(F.col("unpaid_orders") == 0, "no_unpaid_orders")
        .when(F.col("paid_orders") <= F.lit(min_paid_ratio) * F.col("unpaid_orders"), "paid_ratio")
        .when(F.lit(den) * F.col("failed_payments") >= F.lit(num) * F.col("total_payments"), "failed_share")
    )
    return card.where(~F.col("reliable")).select("id", reason.alias("reason"))


def payment_order_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid flag disagrees with their successful payments."""
    per_order = payments.groupBy("order_id").agg(
        F.count_if(F.coalesce(is_success("status"), F.lit(False))).alias("success_payments")
    )
    o = orders.select("id", "user_id", "payed")
    joined = o.join(per_order, o["id"] == per_order["order_id"], "left").select(
        "id", "user_id", "payed", F.coalesce("success_payments", F.lit(0)).cast("long").alias("success_payments")
    )
    kind = (
        F.when(F.col("payed") & (F.col("success_payments") == 0), "paid_without_success")
        .when(~F.col("payed") & (F.col("success_payments") > 0), "success_but_unpaid")
    )
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull())


def pay_system_failure_rates(payments: DataFrame) -> DataFrame:
    """Per payment system, compared ignoring case: payments, failures and their share."""
    return (
        payments.groupBy(F.lower("pay_system").alias("pay_system"))
        .agg(F.count(F.lit(1)).alias("payments"), F.count_if(payment_fails("status")).alias("failed"))
        .withColumn("failed_share", F.col("failed").cast("double") / F.col("payments").cast("double"))
    )


def approx_distinct_payers(payments: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per payment system, an estimate of the distinct users paying with it.

    Payments first collapse to distinct ``(order_id, pay_system)`` pairs, so the
    retry storm of a hot order shrinks to a few rows before the join; the
    HyperLogLog++ sketch then merges map-side.
    """
    pairs = payments.select("order_id", F.lower("pay_system").alias("pay_system")).distinct()
    o = orders.select(F.col("id").alias("order_id"), "user_id")
    return (
        pairs.join(o, "order_id", "inner")
        .groupBy("pay_system")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
    )


def top_retried_orders(orders: DataFrame, payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` orders with the most failing payments (ties by id), ranked from 1."""
    per_order = payments_per_order(payments).where(F.col("failed_payments") > 0)
    o = orders.select(F.col("id").alias("order_id"), "user_id")
    top = (
        per_order.join(o, "order_id", "inner")
        .orderBy(F.col("failed_payments").desc(), F.col("order_id").asc())
        .limit(k)
    )
    return _rank_top(top, [F.col("failed_payments").desc(), F.col("order_id").asc()]).select(
        "rank", F.col("order_id").alias("id"), "user_id", "failed_payments", "total_payments"
    )


def top_customers_by_orders(accounts: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most orders (ties by id), ranked from 1."""
    counts = orders.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    top = (
        accounts.join(counts, "id", "inner")
        .orderBy(F.col("orders").desc(), F.col("id").asc())
        .limit(k)
    )
    return _rank_top(top, [F.col("orders").desc(), F.col("id").asc()]).select(
        "rank", "id", "username", "orders"
    )


def _rank_top(top: DataFrame, order: list) -> DataFrame:
    # ``top`` holds at most k rows (a TakeOrderedAndProject), so numbering them
    # in a single window partition is cheap by construction.
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def account_balances(accounts: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per account: what its orders were billed, received, still lack and got too much.

    Each order is settled by itself, so the surplus of one never covers the debt of another.
    """
    paid = F.when(is_success("status"), F.col("amount")).otherwise(0)
    per_order = payments.groupBy("order_id").agg(F.sum(paid).alias("paid"))
    open_sum = F.col("amount") - F.coalesce("paid", F.lit(0))
    settled = orders.join(per_order, orders["id"] == per_order["order_id"], "left").select("user_id", "amount", open_sum.alias("open"))
    sums = {
        "billed": F.sum("amount"),
        "received": F.sum(F.col("amount") - F.col("open")),
        "outstanding": F.sum(F.greatest("open", F.lit(0))),
        "overpaid": F.sum(F.greatest(-F.col("open"), F.lit(0))),
    }
    per_user = settled.groupBy("user_id").agg(*[total.alias(name) for name, total in sums.items()])
    return accounts.join(per_user, accounts["id"] == per_user["user_id"], "left").select(
        "id", *[F.coalesce(name, F.lit(0)).cast("decimal(20,2)").alias(name) for name in sums]
    )


#: Payment ids that one task goes through for an order, so that a retry storm is spread over many tasks.
IDS_PER_BLOCK = 100_000


def retry_recovery(payments: DataFrame, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Per pair of payment systems: attempts right after a failed one for the same order, and how many succeeded.

    An order's attempts go by id. A NULL status neither fails nor succeeds.
    """
    attempts = payments.select(
        "order_id",
        "id",
        F.lower("pay_system").alias("system"),
        payment_fails("status").alias("fails"),
        F.coalesce(is_success("status"), F.lit(False)).alias("succeeds"),
    )
    block = F.floor(F.col("id") / F.lit(ids_per_block))
    retries = with_previous(attempts, "order_id", block, ["id"], ["system", "fails"]).where("previous.fails")
    counted = retries.groupBy(F.col("previous.system").alias("failed_system"), F.col("system").alias("retry_system")).agg(
        F.count(F.lit(1)).alias("retries"), F.count_if("succeeds").alias("recovered")
    )
    return counted.withColumn("recovery_share", safe_ratio("recovered", "retries"))
