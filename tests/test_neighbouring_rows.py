"""Jobs that compare a row with the one before it: payment retries and subscriber histories."""

import datetime as dt

import pytest

from lapsus.operators.customers import retry_recovery
from lapsus.operators.queue import subscriber_history


@pytest.mark.parametrize("ids_per_block", [1, 2, 100])
def test_retries_across_blocks(spark, ids_per_block):
    rows = [
        (1, 7, "Card", "failed"),
        (2, 7, "bank", "pending"),
        (3, 8, "card", "failed"),
        (5, 7, "card", "SUCCESS"),
        (6, 7, "card", None),
        (9, 7, "card", "success"),
        (12, 7, "card", "refunded"),
    ]
    payments = spark.createDataFrame(rows, "id long, order_id long, pay_system string, status string")
    got = sorted(map(tuple, retry_recovery(payments, ids_per_block).collect()))
    assert got == [("bank", "card", 1, 1, 1.0), ("card", "bank", 1, 0, 0.0)]


def test_state_that_returns_is_a_new_period(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in (1, 1, 5, 9, 12)]
    emails = ["a@x", "a@x", None, None, "a@x"]  # made-up addresses
    rows = [("r", t, f"p{k}", 4, "u", 5, True, False, True, e, None) for k, (t, e) in enumerate(zip(at, emails, strict=True))]
    parsed = spark.createDataFrame(
        rows,
        "run_id string, published_at timestamp, payload string, id long, username string, validts long, "
        "confirmed boolean, checked boolean, valid boolean, email string, reason string",
    )
    got = [(r.period, r.seen_from, r.seen_until, r.snapshots, r.email) for r in subscriber_history(parsed).orderBy("period").collect()]
    assert got == [(1, at[0], at[2], 2, "a@x"), (2, at[2], at[4], 2, None), (3, at[4], None, 1, "a@x")]
