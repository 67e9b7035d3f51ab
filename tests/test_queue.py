import json

import pytest

from lapsus.plans import queue as plans
from tests.conftest import assert_same_rows, duck_rows, normalize

EXACT = [
    ("decode_jobs", plans.decode_jobs, plans.DECODE_JOBS_SQL),
    ("duplicate_jobs", plans.duplicate_jobs, plans.DUPLICATE_JOBS_SQL),
    ("orphan_jobs", plans.orphan_jobs, plans.ORPHAN_JOBS_SQL),
    ("late_jobs", plans.late_jobs, plans.LATE_JOBS_SQL),
    ("stale_job_snapshots", plans.stale_job_snapshots, plans.STALE_JOB_SNAPSHOTS_SQL),
    ("queue_reconciliation", plans.queue_reconciliation, plans.QUEUE_RECONCILIATION_SQL),
    ("run_progress", plans.run_progress, plans.RUN_PROGRESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, where, name, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _parsed(rows):
    return normalize((r[0], r[1], r[2], r[3], tuple(sorted(json.loads(r[4]).items()))) for r in rows)


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_dispatch_payloads_parse_equal(spark, request, where, tmp_path):
    data_dir = request.getfixturevalue(where)
    got = plans.dispatch_reminders(spark, data_dir, out_dir=str(tmp_path / "d"))
    assert _parsed([tuple(r) for r in got.collect()]) == _parsed(duck_rows(plans.DISPATCH_REMINDERS_SQL, data_dir))
    published = spark.read.text(str(tmp_path / "d" / "jobs" / "run_id=r20240115"))
    assert published.count() == got.count()


def test_quarantine_reasons(spark, tmp_path):
    # made-up payloads for the test: one good, one cut short, one empty,
    # one with a misspelled flag key and one without an id
    rows = [
        ("r1", "2024-01-01 00:00:00", '{"id":1,"username":"a\\/b","validts":5,"confirmed":1,"checked":0,"valid":1,"email":null}'),
        ("r1", "2024-01-01 00:00:00", '{"id":2,"username":"x'),
        ("r1", "2024-01-01 00:00:00", ""),
        ("r1", "2024-01-01 00:00:00", '{"id":3,"chekced":0}'),
        ("r1", "2024-01-01 00:00:00", '{"username":"y","checked":1}'),
        ("r1", "2024-01-01 00:00:00", "{'id':1,'checked':0}"),
        ("r1", "2024-01-01 00:00:00", '{"id":1,"checked":0} and more'),
        ("r1", "2024-01-01 00:00:00", '{"id":1,"checked":0}{"id":2,"checked":0}'),
        ("r1", "2024-01-01 00:00:00", '{"id":1,"checked":0},{"id":2,"checked":0}'),
        ("r1", "2024-01-01 00:00:00", '{"id":1,"checked":0}],"x":[{}'),
        ("r1", "2024-01-01 00:00:00", '[{"id":1,"checked":0}]'),
    ]
    from lapsus.operators import queue as ops

    df = spark.createDataFrame(rows, "run_id string, published_at string, payload string").selectExpr(
        "run_id", "CAST(published_at AS TIMESTAMP) AS published_at", "payload"
    )
    parsed = {r["payload"]: (r["reason"], r["username"]) for r in ops.parse_messages(df).collect()}
    assert parsed[rows[0][2]] == (None, "a/b")
    assert parsed[rows[1][2]][0] == "malformed"
    assert parsed[""][0] == "empty"
    assert parsed[rows[3][2]][0] == "bad_checked"
    assert parsed[rows[4][2]][0] == "missing_id"
    assert {parsed[r[2]][0] for r in rows[5:]} == {"malformed"}


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_dispatch_matches_sql_exactly(spark, request, where, tmp_path):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(plans.dispatch_reminders(spark, data_dir, out_dir=str(tmp_path / "d")), plans.DISPATCH_REMINDERS_SQL, data_dir)
