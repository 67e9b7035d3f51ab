"""Integrity jobs over the subscriber and shop tables, and cascading erasure."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.operators import integrity as ops
from lapsus.operators.audience import distinct_subscribers
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot

SHOP_TABLES = ["accounts", "shop_orders", "payments"]
CHECKED_TABLES = ["subscribers", *SHOP_TABLES]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a declared primary or unique key."""
    return _union([ops.check_unique(read_table(spark, data_dir, t), t) for t in CHECKED_TABLES])


def _key_sql(table: str, column: str) -> str:
    if column == "id":
        return (
            f"SELECT '{table}' AS table_name, 'unique' AS rule, 'id' AS column_name, id "
            f"FROM {table} GROUP BY id HAVING COUNT(*) > 1"
        )
    pairs = f"(SELECT DISTINCT id, lower({column}) AS k FROM {table} WHERE {column} IS NOT NULL)"
    return (
        f"SELECT DISTINCT '{table}', 'unique', '{column}', id FROM {pairs} p "
        f"WHERE k IN (SELECT k FROM {pairs} q GROUP BY k HAVING COUNT(*) > 1)"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    _key_sql(t, c) for t, keys in ops.UNIQUE_KEYS.items() for c, _ in keys
)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a declared not-null, length or allowed-value rule."""
    return _union([ops.check_columns(read_table(spark, data_dir, t), t) for t in CHECKED_TABLES])


def _rule_sql(table: str, rule: str, column: str, param) -> str:
    if rule == "not_null":
        cond = f"{column} IS NULL"
    elif rule == "max_length":
        cond = f"length({column}) > {param}"
    else:
        allowed = ", ".join(f"'{v}'" for v in param)
        cond = f"lower({column}) NOT IN ({allowed})"
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, id FROM {table} WHERE {cond}"


COLUMN_VIOLATIONS_SQL = (
    "SELECT DISTINCT * FROM (\n"
    + "\nUNION ALL\n".join(_rule_sql(t, r, c, p) for t, rules in ops.COLUMN_RULES.items() for r, c, p in rules)
    + "\n)"
)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without an existing account and payments without an existing order."""
    frames = []
    for child, key, parent, parent_key in ops.FOREIGN_KEYS:
        frames.append(
            ops.check_foreign_keys(read_table(spark, data_dir, child), read_table(spark, data_dir, parent), child, key, parent_key)
        )
    return _union(frames)


ORPHAN_ROWS_SQL = """
SELECT 'shop_orders' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, id
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = o.user_id)
UNION ALL
SELECT 'payments', 'foreign_key', 'order_id', id
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)
"""


def integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All constraint checks: violating ids per table, rule and column.

    The violations themselves are written to ``<out_dir>/violations`` (partitioned
    by table) and the summary is computed from that stored copy.
    """
    work = out_dir or new_work_dir(spark, "integrity_report")
    violations = _union([duplicate_keys(spark, data_dir), column_violations(spark, data_dir), orphan_rows(spark, data_dir)])
    stored = write_snapshot(violations, os.path.join(work, "violations"), partition_by=["table_name"])
    return ops.integrity_summary(stored)


INTEGRITY_REPORT_SQL = (
    "SELECT table_name, rule, column_name, COUNT(DISTINCT id) AS violations FROM (\n"
    + DUPLICATE_KEYS_SQL
    + "\nUNION ALL\n"
    + COLUMN_VIOLATIONS_SQL
    + "\nUNION ALL\n"
    + ORPHAN_ROWS_SQL
    + "\n) GROUP BY ALL"
)


def validate_subscribers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the subscriber export: collapse copies, quarantine rule breakers, keep the rest.

    Writes ``<out_dir>/quarantine`` (the quarantined rows with the rules they
    break) and ``<out_dir>/subscribers`` (the clean snapshot, which is returned).
    """
    work = out_dir or new_work_dir(spark, "validate_subscribers")
    subs = distinct_subscribers(read_table(spark, data_dir, "subscribers"))
    bad = write_snapshot(ops.quarantine_subscribers(subs), os.path.join(work, "quarantine_rules"))
    write_snapshot(subs.join(bad, "id", "inner"), os.path.join(work, "quarantine"))
    return write_snapshot(subs.join(bad.select("id"), "id", "left_anti"), os.path.join(work, "subscribers"))


VALIDATE_SUBSCRIBERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscribers),
u AS (SELECT lower(username) AS k FROM s WHERE username IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1),
e AS (SELECT lower(email) AS k FROM s WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT * FROM s
WHERE username IS NOT NULL AND email IS NOT NULL
  AND length(username) <= 32 AND length(email) <= 320
  AND lower(username) NOT IN (SELECT k FROM u)
  AND lower(email) NOT IN (SELECT k FROM e)
"""


def address_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses shared by two or more subscribers once case is ignored."""
    return ops.address_collisions(read_table(spark, data_dir, "subscribers"))


ADDRESS_COLLISIONS_SQL = """
SELECT lower(email) AS email_key, COUNT(DISTINCT id) AS subscribers, list_sort(list(DISTINCT id)) AS ids
FROM subscribers WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id) > 1
"""


def cascade_delete_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase requested accounts with their orders and those orders' payments.

    The deleted keys are written first (``<out_dir>/deleted``); new snapshots of
    ``accounts``, ``shop_orders`` and ``payments`` without them follow, each in
    its own folder, never over the tables being read. Returns the deleted keys.
    """
    work = out_dir or new_work_dir(spark, "cascade_delete_accounts")
    tables = {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}
    return erase_accounts(tables, read_table(spark, data_dir, "erasure_requests"), work)[0]


def erase_accounts(tables: dict[str, DataFrame], requests: DataFrame, work: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the accounts named in ``requests`` with all that hangs on them: the deleted keys, and the tables left.

    Both are written below ``work``, the keys first.
    """
    targets = ops.erasure_targets(requests, tables["accounts"])
    deleted = write_snapshot(ops.cascade_targets(targets, tables["shop_orders"], tables["payments"]), os.path.join(work, "deleted"))
    left = {name: write_snapshot(ops.without_deleted(table, deleted, name), os.path.join(work, name)) for name, table in tables.items()}
    return deleted, left


CASCADE_DELETE_ACCOUNTS_SQL = """
WITH a AS (SELECT id FROM accounts WHERE id IN (SELECT account_id FROM erasure_requests)),
o AS (SELECT id FROM shop_orders WHERE user_id IN (SELECT id FROM a)),
p AS (SELECT id FROM payments WHERE order_id IN (SELECT id FROM o))
SELECT 'accounts' AS table_name, id FROM a
UNION ALL SELECT 'shop_orders', id FROM o
UNION ALL SELECT 'payments', id FROM p
"""


def erasure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested account: what a cascading delete would remove."""
    return ops.erasure_impact(
        read_table(spark, data_dir, "erasure_requests"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "payments"),
    )


ERASURE_IMPACT_SQL = """
WITH r AS (SELECT account_id, COUNT(*) AS requests FROM erasure_requests GROUP BY 1)
SELECT r.account_id,
       EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.account_id) AS account_exists,
       r.requests,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.account_id)
            THEN (SELECT COUNT(*) FROM shop_orders o WHERE o.user_id = r.account_id) ELSE 0 END AS orders,
       CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.account_id)
            THEN (SELECT COUNT(*) FROM payments p JOIN shop_orders o ON o.id = p.order_id
                  WHERE o.user_id = r.account_id) ELSE 0 END AS payments
FROM r
"""


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load accounts, then orders, then payments, refusing rows that break a rule or hang on a refused row.

    Writes the accepted rows to ``<out_dir>/accepted/<table>.parquet`` and the refused ones, whole and with
    their reason, to ``<out_dir>/refused/<table>.parquet``. Returns the refused rows' ids and reasons.
    """
    work = out_dir or new_work_dir(spark, "load_shop_tables")
    links = {child: (key, parent) for child, key, parent, _ in ops.FOREIGN_KEYS}
    accepted, refused = {}, []
    for table in SHOP_TABLES:
        key, parent = links.get(table, (None, None))
        marked = ops.refusal_reasons(read_table(spark, data_dir, table), table, accepted.get(parent), key).persist()
        good = marked.where("reason IS NULL").drop("reason")
        accepted[table] = write_snapshot(good, os.path.join(work, "accepted", f"{table}.parquet"))
        bad = write_snapshot(marked.where("reason IS NOT NULL"), os.path.join(work, "refused", f"{table}.parquet"))
        marked.unpersist()
        refused.append(bad.select(F.lit(table).alias("table_name"), "id", "reason"))
    return _union(refused)


LOAD_SHOP_TABLES_SQL = """
WITH a AS (
    SELECT id, CASE WHEN username IS NULL THEN 'not_null' WHEN length(username) > 255 THEN 'max_length' END AS reason
    FROM accounts
), o AS (
    SELECT id, CASE WHEN payed IS NULL THEN 'not_null'
                    WHEN user_id NOT IN (SELECT id FROM a WHERE reason IS NULL) THEN 'foreign_key' END AS reason
    FROM shop_orders
), p AS (
    SELECT id, CASE WHEN status IS NULL THEN 'not_null'
                    WHEN length(pay_system) > 50 OR length(status) > 50 THEN 'max_length'
                    WHEN lower(status) NOT IN ('success', 'failed', 'pending') THEN 'allowed_values'
                    WHEN order_id NOT IN (SELECT id FROM o WHERE reason IS NULL) THEN 'foreign_key' END AS reason
    FROM payments
)
SELECT 'accounts' AS table_name, * FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_orders', * FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'payments', * FROM p WHERE reason IS NOT NULL
"""
