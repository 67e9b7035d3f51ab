from decimal import Decimal
from lapsus.plans.nightly import nightly_customer_report


def test_list_changes_by_refused_and_erased_rows(spark, tmp_path):
    # Made-up shop: each account has three paid orders and one unpaid one, each with a successful payment.
    data_dir, out = str(tmp_path / "data"), str(tmp_path / "out")
    accounts = [(1, "stays"), (2, "erased"), (3, None), (4, "joins"), (5, "never")]
    orders = [(10 * a + k, a, Decimal("5.00"), k > 0) for a, _ in accounts for k in range(4)]
    payments = [(o, o, Decimal("5.00"), "card", "success") for o, *_ in orders]
    # A failed payment that the schema refuses keeps account 4 off the old list, an accepted one account 5 off both.
    payments += [(900, 40, Decimal("5.00"), "card", "refunded"), (901, 50, Decimal("5.00"), "card", "failed")]
    tables = {
        "accounts": (accounts, "id long, username string"),
        "shop_orders": (orders, "id long, user_id long, amount decimal(10,2), payed boolean"),
        "payments": (payments, "id long, order_id long, amount decimal(10,2), pay_system string, status string"),
        "erasure_requests": ([(1, 2), (2, 2), (3, 77)], "request_id long, account_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).selectExpr("*", *(["now() AS requested_at"] if name == "erasure_requests" else [])).write.parquet(f"{data_dir}/{name}.parquet")
    got = nightly_customer_report(spark, data_dir, out)
    assert {r.id: (r.username, r.change) for r in got.collect()} == {1: ("stays", "kept"), 2: ("erased", "left"), 3: (None, "left"), 4: ("joins", "joined")}
    erased = {r.table_name: r.rows for r in spark.read.parquet(f"{out}/erased_rows").collect()}
    assert erased == {"accounts": 1, "shop_orders": 4, "payments": 4}
