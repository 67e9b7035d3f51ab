import os

import pytest

from lapsus.plans import integrity as plans
from tests.conftest import assert_same_rows

EXACT = [
    ("duplicate_keys", plans.duplicate_keys, plans.DUPLICATE_KEYS_SQL),
    ("column_violations", plans.column_violations, plans.COLUMN_VIOLATIONS_SQL),
    ("orphan_rows", plans.orphan_rows, plans.ORPHAN_ROWS_SQL),
    ("integrity_report", plans.integrity_report, plans.INTEGRITY_REPORT_SQL),
    ("validate_subscribers", plans.validate_subscribers, plans.VALIDATE_SUBSCRIBERS_SQL),
    ("address_collisions", plans.address_collisions, plans.ADDRESS_COLLISIONS_SQL),
    ("cascade_delete_accounts", plans.cascade_delete_accounts, plans.CASCADE_DELETE_ACCOUNTS_SQL),
    ("erasure_impact", plans.erasure_impact, plans.ERASURE_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, where, name, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_cascade_leaves_no_orphans(spark, mid_dir, tmp_path):
    out = str(tmp_path / "erase")
    plans.cascade_delete_accounts(spark, mid_dir, out_dir=out)
    accounts = spark.read.parquet(os.path.join(out, "accounts"))
    orders = spark.read.parquet(os.path.join(out, "shop_orders"))
    payments = spark.read.parquet(os.path.join(out, "payments"))
    deleted = spark.read.parquet(os.path.join(out, "deleted"))
    gone_accounts = deleted.where("table_name = 'accounts'").select("id")
    gone_orders = deleted.where("table_name = 'shop_orders'").select("id")
    assert orders.join(gone_accounts.withColumnRenamed("id", "user_id"), "user_id").count() == 0
    assert payments.join(gone_orders.withColumnRenamed("id", "order_id"), "order_id").count() == 0
    before = spark.read.parquet(os.path.join(mid_dir, "accounts.parquet")).count()
    assert accounts.count() == before - gone_accounts.count()
