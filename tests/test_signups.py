import pytest

from lapsus.plans import signups as plans
from tests.conftest import duck_rows
from tests.signup_model import simulate


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_append_matches_batch_by_batch_model(spark, request, where, tmp_path):
    data_dir = request.getfixturevalue(where)
    appended, rejections = plans.append_signups(spark, data_dir, str(tmp_path / "a")), plans.signup_rejections(spark, data_dir)
    accepted, rejected = simulate(data_dir)
    rows = appended.orderBy("batch_id", "line_no").collect()
    assert {(r["batch_id"], r["line_no"]) for r in rows} == accepted
    assert {r["batch_id"]: (r["batch_rows"], r["offending"]) for r in rejections.collect()} == rejected
    ids = [r["id"] for r in rows]
    top = duck_rows("SELECT max(id) FROM subscribers", data_dir)[0][0]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and min(ids) > top
    assert all(r["confirmed"] is not None and r["checked"] is not None and r["valid"] is not None for r in rows)


def test_later_batch_blocked_only_by_accepted_batches(spark, tmp_path):
    # made-up sign-ups: batch 1 is bad (overlong name) so it does not block
    # batch 2, which takes the address; batch 3 repeats it and is rejected
    subs = spark.createDataFrame([(1, "old", None, False, False, False, "old@x.test")], "id long, username string, validts long, confirmed boolean, checked boolean, valid boolean, email string")
    rows = [
        (1, 1, "a" * 33, "Same@x.test"),
        (2, 1, "bob", "same@x.test"),
        (3, 1, "carol", "SAME@X.TEST"),
        (3, 2, "dave", "dave@x.test"),
        (4, 1, "OLD", "new@x.test"),
    ]
    signups = spark.createDataFrame(
        [(b, n, u, e, None, None, None, None, None) for b, n, u, e in rows],
        "batch_id long, line_no int, username string, email string, confirmed boolean, checked boolean, valid boolean, validts long, received_at timestamp",
    )
    from lapsus.operators import signups as ops

    rows = ops.judged_rows(signups, subs)
    decisions = ops.decide_batches(rows)
    appended, rejections = ops.appended_rows(signups, subs, decisions), ops.rejected_batches(rows, decisions)
    assert [(r["batch_id"], r["id"]) for r in appended.collect()] == [(2, 2)]
    assert sorted(map(tuple, rejections.collect())) == [(1, 1, 1), (3, 2, 1), (4, 1, 1)]


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_rejections_match_sql(spark, request, where, tmp_path):
    from tests.conftest import assert_same_rows

    data_dir = request.getfixturevalue(where)
    assert_same_rows(plans.signup_rejections(spark, data_dir), plans.SIGNUP_REJECTIONS_SQL, data_dir)
