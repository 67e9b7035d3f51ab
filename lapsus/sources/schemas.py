"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (instead of inferring it) keeps column types
stable across files and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBSCRIBERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("validts", T.LongType()),
        T.StructField("confirmed", T.BooleanType()),
        T.StructField("checked", T.BooleanType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("email", T.StringType()),
    ]
)

QUEUE_MESSAGES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

ADDRESS_CHECKS = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("verdict", T.BooleanType()),
        T.StructField("answered_at", T.TimestampType()),
    ]
)

CAMPAIGN_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("as_of", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

SIGNUPS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("confirmed", T.BooleanType()),
        T.StructField("checked", T.BooleanType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("validts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("payed", T.BooleanType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("pay_system", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

ERASURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The JSON job a dispatch run publishes: a subscriber snapshot whose flags are
# 0/1 integers. Flags are parsed as integers, because a boolean field would turn
# a 0 into NULL.
JOB_PAYLOAD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("validts", T.LongType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("checked", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("email", T.StringType()),
    ]
)

# Constraint violations found by the integrity checks.

TABLES = {
    "subscribers": SUBSCRIBERS,
    "queue_messages": QUEUE_MESSAGES,
    "address_checks": ADDRESS_CHECKS,
    "campaign_runs": CAMPAIGN_RUNS,
    "signups": SIGNUPS,
    "accounts": ACCOUNTS,
    "shop_orders": SHOP_ORDERS,
    "payments": PAYMENTS,
    "erasure_requests": ERASURE_REQUESTS,
}
