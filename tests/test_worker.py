"""The worker's ledger, the run through the queue, and the checks of loaded shop rows (all rows are made up)."""

import glob
import os
from decimal import Decimal

import pytest

from lapsus.operators import customers as shop
from lapsus.operators import integrity as rules
from lapsus.streaming import worker


def test_surplus_of_one_order_leaves_the_debt_of_another(spark):
    accounts = spark.createDataFrame([(1, "a"), (2, "b")], "id long, username string")
    orders = spark.createDataFrame([(1, 1, Decimal("10.00")), (2, 1, Decimal("5.50"))], "id long, user_id long, amount decimal(10,2)")
    payments = spark.createDataFrame(
        [(1, 1, Decimal("12.00"), "Success"), (2, 2, Decimal("5.49"), "success"), (3, 2, Decimal("9.00"), "failed"), (4, 2, Decimal("9.00"), None)],
        "id long, order_id long, amount decimal(10,2), status string",
    )
    got = {r.id: tuple(map(str, r[1:])) for r in shop.account_balances(accounts, orders, payments).collect()}
    assert got == {1: ("15.50", "17.49", "0.01", "2.00"), 2: ("0.00", "0.00", "0.00", "0.00")}


def test_children_of_refused_rows_are_refused(spark):
    accounts = spark.createDataFrame([(1, "a"), (2, None)], "id long, username string")
    marked = rules.refusal_reasons(accounts, "accounts")
    orders = spark.createDataFrame([(1, 1, 5, True), (2, 2, 5, True), (3, 2, 5, None)], "id long, user_id long, amount int, payed boolean")
    good = marked.where("reason IS NULL")
    assert {r.id: r.reason for r in rules.refusal_reasons(orders, "shop_orders", good, "user_id").collect()} == {1: None, 2: "foreign_key", 3: "not_null"}


def test_run_through_the_queue_equals_the_batch_run_and_resumes(spark, mid_dir, tmp_path):
    out = str(tmp_path / "out")
    first = worker.publish_and_consume(spark, mid_dir, out_dir=out)
    again = worker.publish_and_consume(spark, mid_dir, out_dir=out)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    (differences,) = glob.glob(os.path.join(out, "handled", "*", "differences"))
    assert spark.read.parquet(differences).count() == 0


def test_ledger_of_repeated_and_undecided_messages(spark, tmp_path):
    parsed = "run_id string, published_at int, payload string, id long, validts long, checked boolean, valid boolean, email string, reason string"
    rows = [
        ("r", 1, "a", 1, 150, False, False, "A@x", None),
        ("r", 2, "b", 1, 150, False, False, "a@X", None),
        ("r", 3, "c", 2, 150, False, False, "bad@x", None),
        ("r", 4, "d", 2, 150, False, False, "bad@x", None),
        ("r", 5, "e", 3, 150, False, False, "new@x", None),
        ("r", 6, "f", 4, 150, True, None, "d@x", None),
        ("r", 7, "g", 5, 50, True, True, "e@x", None),
        ("r", 8, "h", None, None, None, None, None, "malformed"),
        ("r", 9, "i", 6, 150, False, True, "", None),
        ("r", 10, "j", 7, 150, True, True, "g@x", None),
    ]
    runs = spark.createDataFrame([("r", 100)], "run_id string, as_of long")
    checks = spark.createDataFrame([(1, "a@x", True), (2, "bad@x", False)], "check_id long, email string, verdict boolean").selectExpr(
        "*", "TIMESTAMP '2024-01-01' AS answered_at"
    )
    ledger = worker.message_ledger(spark.createDataFrame(rows, parsed), runs, checks, str(tmp_path))
    assert {r.payload: (r.outcome, r.charged) for r in ledger.collect()} == {
        "a": ("sent", True),
        "b": ("duplicate", False),
        "c": ("suppressed", True),
        "d": ("suppressed", False),
        "e": ("unverified", False),
        "f": ("suppressed", False),
        "g": ("not_due", False),
        "h": ("undecodable", False),
        "i": ("suppressed", False),
        "j": ("sent", False),
    }
