"""Declared constraints, checked as queries: keys, column rules, foreign keys.

Parquet tables do not enforce primary keys, NOT NULL, lengths or foreign keys,
so each check returns the violating rows as ``(table_name, rule, column_name,
id)``. Mutations (cascading deletes) return new snapshots instead of changing a
table in place.

Key checks never emit pairs of colliding rows: a key's rows are counted with a
(map-side combined) aggregate, and the rows of keys with a count above one are
found with a semi-join against that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsus.functions.columns import text_key
from lapsus.operators.joins import salted_join

ALLOWED_STATUSES = ["success", "failed", "pending"]  # payment statuses, compared ignoring case

# Declared column rules per table: (rule, column, parameter).
COLUMN_RULES: dict[str, list[tuple[str, str, object]]] = {
    "subscribers": [
        ("not_null", "username", None),
        ("not_null", "email", None),
        ("not_null", "confirmed", None),
        ("not_null", "checked", None),
        ("not_null", "valid", None),
        ("max_length", "username", 32),
        ("max_length", "email", 320),
    ],
    "accounts": [
        ("not_null", "username", None),
        ("max_length", "username", 255),
    ],
    "shop_orders": [
        ("not_null", "user_id", None),
        ("not_null", "amount", None),
        ("not_null", "payed", None),
    ],
    "payments": [
        ("not_null", "order_id", None),
        ("not_null", "amount", None),
        ("not_null", "pay_system", None),
        ("not_null", "status", None),
        ("max_length", "pay_system", 50),
        ("max_length", "status", 50),
        ("allowed_values", "status", ALLOWED_STATUSES),
    ],
}

# Declared keys per table: (column, compared ignoring case).
UNIQUE_KEYS: dict[str, list[tuple[str, bool]]] = {
    "subscribers": [("id", False), ("username", True), ("email", True)],
    "accounts": [("id", False)],
    "shop_orders": [("id", False)],
    "payments": [("id", False)],
}

# Declared foreign keys: child table, child column, parent table, parent column.
FOREIGN_KEYS = [
    ("shop_orders", "user_id", "accounts", "id"),
    ("payments", "order_id", "shop_orders", "id"),
]


def _violation(df: DataFrame, table: str, rule: str, column: str, id_col: str = "id") -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(id_col).cast("long").alias("id"),
    )


def repeated_ids(df: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """Primary key: every id value on two or more rows, identical rows included."""
    counted = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _violation(counted, table, "unique", id_col, id_col)


def colliding_ids(df: DataFrame, table: str, column: str, ignore_case: bool = True, id_col: str = "id") -> DataFrame:
    """Unique key: every distinct id whose value equals that of another distinct id.

    NULL values never collide.
    """
    key = text_key(column) if ignore_case else F.col(column)
    pairs = df.where(F.col(column).isNotNull()).select(F.col(id_col).alias("_id"), key.alias("_key")).distinct()
    shared = pairs.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
    hits = pairs.join(shared, "_key", "left_semi").select("_id").distinct()
    return _violation(hits, table, "unique", column, "_id")


def check_unique(df: DataFrame, table: str, keys: list[tuple[str, bool]] | None = None) -> DataFrame:
    """All key violations of ``table``."""
    out = None
    for column, ignore_case in keys or UNIQUE_KEYS[table]:
        part = repeated_ids(df, table, column) if column == "id" else colliding_ids(df, table, column, ignore_case)
        out = part if out is None else out.unionByName(part)
    return out


def _rule_broken(rule: str, column: str, param) -> F.Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.coalesce(F.char_length(c) > F.lit(param), F.lit(False))
    if rule == "allowed_values":
        return F.coalesce(~F.lower(c).isin(list(param)), F.lit(False))
    raise ValueError(f"unknown rule {rule}")


def check_columns(df: DataFrame, table: str, rules: list[tuple[str, str, object]] | None = None) -> DataFrame:
    """Not-null, maximum length (in code points) and allowed-value violations, one row per broken rule.

    One pass over the table: each row carries an array of the rules it breaks,
    which is exploded; identical rows collapse at the end.
    """
    rules = rules or COLUMN_RULES[table]
    broken = F.array(
        *[F.when(_rule_broken(r, c, p), F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"))) for r, c, p in rules]
    )
    exploded = df.select("id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("_v"))
    return exploded.select(
        F.lit(table).alias("table_name"), F.col("_v.rule").alias("rule"), F.col("_v.column_name").alias("column_name"), "id"
    ).distinct()


def check_foreign_keys(child: DataFrame, parent: DataFrame, child_table: str, child_key: str, parent_key: str = "id") -> DataFrame:
    """Child rows whose key names no parent row (hot keys salted)."""
    parents = parent.select(F.col(parent_key).alias("_parent_key"))
    orphans = salted_join(child.select("id", child_key), parents, child_key, "_parent_key", "left_anti")
    return _violation(orphans, child_table, "foreign_key", child_key)


def integrity_summary(violations: DataFrame) -> DataFrame:
    """Distinct violating ids per table, rule and column."""
    return violations.groupBy("table_name", "rule", "column_name").agg(F.count_distinct("id").alias("violations"))


def address_collisions(subscribers: DataFrame) -> DataFrame:
    """Addresses held by two or more subscriber ids once case is ignored, with the ids."""
    pairs = subscribers.where(F.col("email").isNotNull()).select("id", text_key("email").alias("email_key")).distinct()
    shared = pairs.groupBy("email_key").agg(F.count(F.lit(1)).alias("subscribers")).where(F.col("subscribers") > 1)
    ids = pairs.join(shared.select("email_key"), "email_key", "left_semi").groupBy("email_key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return shared.join(ids, "email_key")


SUBSCRIBER_QUARANTINE_RULES = [
    ("not_null", "username", None),
    ("not_null", "email", None),
    ("max_length", "username", 32),
    ("max_length", "email", 320),
]


def quarantine_subscribers(distinct_subs: DataFrame) -> DataFrame:
    """Subscribers breaking a declared rule: ``id`` and the ``rules`` broken (rule:column)."""
    violations = check_columns(distinct_subs, "subscribers", SUBSCRIBER_QUARANTINE_RULES).unionByName(
        colliding_ids(distinct_subs, "subscribers", "username")
    ).unionByName(colliding_ids(distinct_subs, "subscribers", "email"))
    return violations.groupBy("id").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("rules")
    )


def erasure_targets(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Existing accounts named by erasure requests: one ``id`` per account."""
    asked = requests.select(F.col("account_id").alias("id")).distinct()
    return accounts.select("id").join(asked, "id", "left_semi")


def cascade_targets(targets: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every row a cascading delete of ``targets`` removes: ``(table_name, id)``."""
    gone_orders = salted_join(orders.select("id", "user_id"), targets.select(F.col("id").alias("_user")), "user_id", "_user", "left_semi")
    gone_payments = salted_join(
        payments.select("id", "order_id"), gone_orders.select(F.col("id").alias("_gone")), "order_id", "_gone", "left_semi"
    )
    return (
        targets.select(F.lit("accounts").alias("table_name"), "id")
        .unionByName(gone_orders.select(F.lit("shop_orders").alias("table_name"), "id"))
        .unionByName(gone_payments.select(F.lit("payments").alias("table_name"), "id"))
    )


def without_deleted(table: DataFrame, deleted: DataFrame, table_name: str) -> DataFrame:
    """``table`` minus the rows of ``deleted`` that belong to it."""
    keys = deleted.where(F.col("table_name") == table_name).select("id")
    return table.join(keys, "id", "left_anti")


def erasure_impact(requests: DataFrame, accounts: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per requested account: whether it exists, its requests, and the orders and
    payments a cascading delete would remove (0 for unknown accounts)."""
    asked = requests.groupBy("account_id").agg(F.count(F.lit(1)).alias("requests"))
    existing = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_exists"))
    with_flag = asked.join(existing, "account_id", "left")
    targets = with_flag.where(F.col("_exists")).select(F.col("account_id").alias("_user"))
    their_orders = salted_join(orders.select("id", "user_id"), targets, "user_id", "_user", "left_semi").withColumnRenamed("id", "order_id")
    paid = (
        salted_join(payments.select("id", "order_id"), their_orders.select(F.col("order_id").alias("_o")), "order_id", "_o", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    per_account = (
        their_orders.join(paid, "order_id", "left")
        .groupBy(F.col("user_id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_p"), F.lit(0)).alias("payments"))
    )
    return with_flag.join(per_account, "account_id", "left").select(
        "account_id",
        F.coalesce(F.col("_exists"), F.lit(False)).alias("account_exists"),
        "requests",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
    )


def refusal_reasons(rows: DataFrame, table: str, parents: DataFrame | None = None, parent_key: str | None = None) -> DataFrame:
    """``rows`` with the ``reason`` the declared schema refuses each for, NULL for an accepted one.

    The first broken column rule counts, then a ``parent_key`` that names none of the accepted ``parents``.
    """
    rules = [F.when(_rule_broken(rule, column, param), F.lit(rule)) for rule, column, param in COLUMN_RULES[table]]
    marked = rows.withColumn("reason", F.coalesce(*rules))
    if parents is None:
        return marked
    joined = salted_join(marked, parents.select(F.col("id").alias("_parent")), parent_key, "_parent", "left")
    orphan = F.when(F.col("_parent").isNull(), F.lit("foreign_key"))
    return joined.withColumn("reason", F.coalesce("reason", orphan)).drop("_parent")
