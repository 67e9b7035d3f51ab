"""Hand-built rows at the edges of each rule (all rows are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from lapsus.operators import audience, campaign, customers, integrity, verification

AS_OF = 1705276800
SUBS = "id long, username string, validts long, confirmed boolean, checked boolean, valid boolean, email string"

# id, seconds left (NULL = no subscription), confirmed, checked, valid, verifier answer,
# expected lead_days, outcome, charged
REMINDER_CASES = [
    (1, None, True, True, True, True, None, None, False),
    (2, -AS_OF, False, False, False, True, None, None, False),
    (3, -1, True, True, True, True, None, None, False),
    (4, 0, True, True, True, True, None, None, False),
    (5, 1, False, True, True, False, 1, "sent", False),
    (6, 86400, False, True, False, True, 1, "suppressed", False),
    (7, 86401, True, True, True, True, None, None, False),
    (8, 172799, True, True, True, True, None, None, False),
    (9, 172800, False, False, False, True, 3, "sent", True),
    (10, 259200, True, False, True, False, 3, "suppressed", True),
    (11, 259201, True, True, True, True, None, None, False),
]


@pytest.fixture(scope="module")
def reminder_rows(spark):
    rows = [
        (i, f"user{i}", None if left is None else (0 if i == 2 else AS_OF + left), c, k, v, f"u{i}@example.com")
        for i, left, c, k, v, *_ in REMINDER_CASES
    ]
    subs = spark.createDataFrame(rows + rows[:3], SUBS)  # the first rows repeat, as in a re-export
    answers = spark.createDataFrame(
        [(f"U{i}@EXAMPLE.COM", verdict, f"2024-01-0{1 + i % 5} 00:00:00", i) for i, *_, verdict, _, _, _ in REMINDER_CASES],
        "email string, verdict boolean, at string, check_id long",
    ).select("check_id", "email", "verdict", F.col("at").cast("timestamp").alias("answered_at"))
    return subs, answers


def test_due_ranges_and_leads(spark, reminder_rows):
    subs, _ = reminder_rows
    due = {r["id"]: r["lead_days"] for r in audience.expiring_subscriptions(subs, AS_OF).collect()}
    assert due == {i: lead for i, *_, lead, _, _ in REMINDER_CASES if lead is not None}
    assert audience.count_ready(audience.expiring_subscriptions(subs, AS_OF)).first()["ready"] == 2


def test_outcomes_route_by_flags_and_verdicts(spark, reminder_rows):
    subs, answers = reminder_rows
    due = audience.expiring_subscriptions(subs, AS_OF).select(
        F.lit("r").alias("run_id"), F.lit(AS_OF).cast("long").alias("as_of"), *audience.SUBSCRIBER_COLUMNS, "lead_days"
    )
    verdicts = verification.current_verdicts(answers)
    out = {r["id"]: (r["outcome"], r["charged"]) for r in campaign.campaign_outcomes(due, verdicts, series=False).collect()}
    assert out == {i: (o, ch) for i, *_, lead, o, ch in REMINDER_CASES if lead is not None}
    updated = {r["id"]: (r["checked"], r["valid"]) for r in campaign.apply_charges(audience.distinct_subscribers(subs), campaign.campaign_outcomes(due, verdicts, series=False)).collect()}
    assert updated[9] == (True, True) and updated[10] == (True, False) and updated[5] == (True, True)


def test_tied_answers_disagreeing_give_false(spark):
    answers = spark.createDataFrame(
        [
            (1, "a@x.test", True, "2024-01-02 00:00:00"),
            (2, "A@X.TEST", False, "2024-01-02 00:00:00"),
            (3, "b@x.test", False, "2024-01-01 00:00:00"),
            (4, "b@x.test", True, "2024-01-03 00:00:00"),
            (5, "b@x.test", None, "2024-01-04 00:00:00"),
            (6, "c@x.test", None, "2024-01-04 00:00:00"),
        ],
        "check_id long, email string, verdict boolean, at string",
    ).select("check_id", "email", "verdict", F.col("at").cast("timestamp").alias("answered_at"))
    got = {r["email_key"]: (r["verdict"], r["answers"]) for r in verification.current_verdicts(answers).collect()}
    assert got == {"a@x.test": (False, 2), "b@x.test": (True, 2)}


# id, paid, unpaid, success, failed, pending, kept
REPORT_CASES = [
    (1, 3, 1, 10, 0, 0, True),
    (2, 2, 1, 10, 0, 0, False),
    (3, 5, 0, 10, 0, 0, False),
    (4, 3, 1, 17, 3, 0, False),
    (5, 3, 1, 18, 2, 0, True),
    (6, 3, 1, 8, 0, 2, False),
    (7, 3, 1, 0, 0, 0, False),
    (8, 0, 0, 0, 0, 0, False),
    (9, 5, 2, 10, 0, 0, True),
]


def test_report_thresholds_are_strict(spark):
    accounts, orders, payments = [], [], []
    oid = pid = 0
    for uid, paid, unpaid, success, failed, pending, _ in REPORT_CASES:
        accounts.append((uid, f"acct{uid}"))
        first = oid + 1
        for k in range(paid + unpaid):
            oid += 1
            orders.append((oid, uid, "1.00", k < paid))
        statuses = ["success"] * success + ["FAILED"] * failed + ["pending"] * pending
        for j, st in enumerate(statuses):
            pid += 1
            payments.append((pid, first, "1.00", "card", st))
    orders.append((oid + 1, 99, "1.00", None))  # an order of an unknown account, payed unknown
    a = spark.createDataFrame(accounts, "id long, username string")
    o = spark.createDataFrame(orders, "id long, user_id long, amount string, payed boolean").withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    p = spark.createDataFrame(payments, "id long, order_id long, amount string, pay_system string, status string").withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    kept = {r["id"] for r in customers.reliable_customers(a, o, p).collect()}
    assert kept == {uid for uid, *_, k in REPORT_CASES if k}
    reasons = {r["id"]: r["reason"] for r in customers.exclusion_reasons(a, o, p).collect()}
    assert reasons == {2: "paid_ratio", 3: "no_unpaid_orders", 4: "failed_share", 6: "failed_share", 7: "no_payments", 8: "no_orders"}


@pytest.mark.parametrize("n,size", [(0, 1), (149, 1), (150, 2), (2010, 14), (299849, 1999), (299850, 2000), (1000000, 2000)])
def test_batch_size_formula(spark, n, size):
    df = spark.range(n).select(F.col("id"))
    assert tuple(audience.batch_size(df).first()) == (n, size)


def test_batches_cover_each_row_once(spark):
    due = spark.range(1, 5000, 3).select(F.col("id"), F.lit(1).alias("lead_days"))
    rows = audience.assign_batches(due, 7).orderBy("id").collect()
    assert [r["batch"] for r in rows] == [i // 7 + 1 for i in range(len(rows))]


def test_keys_collide_ignoring_case_and_nulls_never_collide(spark):
    subs = spark.createDataFrame(
        [
            (1, "ann", 0, False, False, False, "a@example.com"),
            (2, "bob", 0, False, False, False, "A@example.com"),
            (3, "cy", 0, False, False, False, None),
            (4, "dee", 0, False, False, False, None),
            (4, "dee", 0, False, False, False, None),
            (5, "x" * 33, 0, False, False, False, " a@example.com"),
        ],
        SUBS,
    )
    keys = {(r["column_name"], r["id"]) for r in integrity.check_unique(subs, "subscribers").collect()}
    assert keys == {("id", 4), ("email", 1), ("email", 2)}
    cols = {(r["rule"], r["column_name"], r["id"]) for r in integrity.check_columns(subs, "subscribers").collect()}
    assert cols == {("not_null", "email", 3), ("not_null", "email", 4), ("max_length", "username", 5)}


def test_salted_join_equals_plain_join(spark):
    from lapsus.operators.joins import hot_keys, salted_join

    # one made-up key holds a third of the child rows
    child = spark.range(0, 30000).select(F.col("id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500).alias("k"))
    parent = spark.range(0, 400).select(F.col("id").alias("pk"), (F.col("id") * 10).alias("v"))
    assert list(hot_keys(child, "k", 8)) == [7]
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = child.join(parent, child["k"] == parent["pk"], how)
        salted = salted_join(child, parent, "k", "pk", how)
        assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.select(*salted.columns).collect())), how


def test_hot_key_is_split_only_as_often_as_its_rows_need(spark):
    from lapsus.operators.joins import hot_keys

    # one made-up key holds a tenth of the rows, the others four each
    rows = spark.range(0, 300_000).select(F.when(F.col("id") % 10 == 0, -7).otherwise(F.floor(F.col("id") / 4)).alias("k"))
    for partitions in (200, 20_000):
        found = hot_keys(rows, "k", partitions)
        assert list(found) == [-7] and 15 <= found[-7] <= 45
    assert hot_keys(rows, "k", 4) == {}


def test_pages_tile_the_due_rows(spark):
    due = spark.range(1, 2000, 7).select(F.col("id"), F.lit(1).alias("lead_days"))
    ids = [r["id"] for r in due.orderBy("id").collect()]
    pages = [[r["id"] for r in audience.page_rows(due, 50, off).orderBy("id").collect()] for off in range(0, len(ids) + 50, 50)]
    assert [i for page in pages for i in page] == ids
    assert all(len(p) == 50 for p in pages[:-2])


def test_chained_batches_are_decided_as_if_applied_one_by_one(spark):
    from lapsus.operators import signups

    # made-up batches: each shares an address with the next, so every second one is rejected
    rows = [(b, line, f"user{b}-{line}", f"a{b + line}@example.com") for b in range(1, 8) for line in (0, 1)]
    frame = spark.createDataFrame(rows, "batch_id long, line_no int, username string, email string")
    judged = signups.judged_rows(frame, spark.createDataFrame([], SUBS))
    accepted = {r.batch_id for r in signups.decide_batches(judged).where("accepted").collect()}
    assert accepted == {1, 3, 5, 7}


def test_dominant_account_is_erased_with_all_its_orders(spark):
    orders = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("user_id"))
    payments = spark.range(100).select("id", (F.col("id") * 2).alias("order_id"))
    gone = integrity.cascade_targets(spark.createDataFrame([(1,)], "id long"), orders, payments)
    counts = {r.table_name: r["count"] for r in gone.groupBy("table_name").count().collect()}
    assert counts == {"accounts": 1, "shop_orders": 3333, "payments": 66}
    assert "_salt" in gone._jdf.queryExecution().toString()


def test_counting_due_rows_reads_no_text(spark, mid_dir):
    from lapsus.plans import audience as plans

    for job in (plans.count_ready, plans.batch_size):
        plan = job(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
        assert "validts" in plan and "username" not in plan and "email" not in plan


def test_next_run_is_strictly_later(spark):
    from lapsus.operators import queue

    runs = spark.createDataFrame([("a", 10), ("b", 10), ("c", 20), ("d", 20)], "run_id string, as_of long")
    assert {r.run_id: r.next_run_id for r in queue.next_runs(runs).collect()} == {"a": "c", "b": "c", "c": None, "d": None}
