import pytest

from lapsus.plans import campaign as plans
from tests.conftest import assert_same_rows
from tests.series_model import simulate


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_single_run_matches_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(plans.reminder_campaign(spark, data_dir), plans.REMINDER_CAMPAIGN_SQL, data_dir)


def test_audit_events_follow_outcomes(spark, mid_dir, tmp_path):
    out = plans.run_campaign(spark, mid_dir, out_dir=str(tmp_path / "run"))
    outcomes = {r["id"]: r for r in out.outcomes.collect()}
    events = {}
    for r in out.audit.collect():
        events.setdefault(r["id"], []).append((r["step"], r["event"], r["logged_at"]))
    assert events.keys() == outcomes.keys()
    for sid, evs in events.items():
        o = outcomes[sid]
        want = ["processing"] + (["checked", "charged", "updated"] if o["charged"] else [])
        want += (["sent"] if o["outcome"] == "sent" else []) + ["done"]
        assert [e for _, e, _ in sorted(evs)] == want
        assert [s for s, _, _ in sorted(evs)] == list(range(1, len(want) + 1))
        assert {t for _, _, t in evs} == {"15.01.2024 00:00:00"}
    assert out.outbox.count() == sum(1 for o in outcomes.values() if o["outcome"] == "sent")


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_series_matches_run_by_run_model(spark, request, where, tmp_path):
    data_dir = request.getfixturevalue(where)
    result = plans.run_series(spark, data_dir, str(tmp_path / "series"))
    want, final = simulate(data_dir)
    got = {(r["run_id"], r["id"]): (r["lead_days"], r["charged"], r["verdict"], r["outcome"]) for r in result.outcomes.collect()}
    assert got == want
    snap = {r["id"]: list(r) for r in result.subscribers.collect()}
    assert snap == final
    keys = [(r["id"], r["validts"], r["lead_days"]) for r in result.outbox.collect()]
    assert len(keys) == len(set(keys))


def test_series_resumes_without_repeating(spark, mid_dir, tmp_path):
    work = str(tmp_path / "series")
    first = plans.run_series(spark, mid_dir, work)
    n = first.outcomes.count()
    again = plans.run_series(spark, mid_dir, work)
    assert again.outcomes.count() == n
    assert again.outbox.count() == first.outbox.count()


def test_series_stopped_midway_resumes_to_the_same_result(spark, mid_dir, tmp_path):
    work = str(tmp_path / "series")
    part = plans.run_series(spark, mid_dir, work, until_as_of=1705276800)
    done_first = {r["run_id"] for r in part.outcomes.select("run_id").distinct().collect()}
    assert done_first and all(r <= "r20240115b" for r in done_first)
    resumed = plans.run_series(spark, mid_dir, work)
    fresh = plans.run_series(spark, mid_dir, str(tmp_path / "fresh"))
    cols = ["run_id", "id", "lead_days", "charged", "verdict", "outcome"]
    assert sorted(map(tuple, resumed.outcomes.select(*cols).collect())) == sorted(map(tuple, fresh.outcomes.select(*cols).collect()))
    assert sorted(map(tuple, resumed.subscribers.collect())) == sorted(map(tuple, fresh.subscribers.select(*resumed.subscribers.columns).collect()))


def test_series_writes_what_each_run_did(spark, mid_dir, tmp_path):
    from tests.conftest import duck_rows, normalize

    work = str(tmp_path / "series")
    plans.run_series(spark, mid_dir, work, until_as_of=1705276800)
    plans.daily_campaign_series(spark, mid_dir, work)  # goes on where the first call stopped
    folders = [r["folder"] for r in spark.read.parquet(f"{work}/commits/*").select("folder").distinct().collect()]
    assert len(folders) == 2

    def written(name):
        rows = [r for folder in folders for r in spark.read.parquet(f"{folder}/{name}").collect()]
        return sorted(rows)

    outbox = [(r.run_id, r.id, r.validts, r.lead_days) for r in written("outbox")]
    sent = [(r.run_id, r.id, r.validts, r.lead_days) for r in written("outcomes") if r.outcome == "sent"]
    assert outbox == sorted(sent) and outbox
    events = {(r.run_id, r.id) for r in written("audit") if r.event == "done"}
    assert events == {(r.run_id, r.id) for r in written("outcomes")}
    last = max(folders)
    assert normalize(map(tuple, spark.read.parquet(f"{last}/subscribers").collect())) == normalize(duck_rows(plans.SERIES_SUBSCRIBER_SNAPSHOT_SQL, mid_dir))


def test_audit_log_is_written_by_run(spark, mid_dir, tmp_path):
    events = plans.audit_log(spark, mid_dir, out_dir=str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "audit" / "run_id=r20240115"))
    assert stored.count() == events.count() > 0


SERIES_SQL = [
    ("audit_log", plans.audit_log, plans.AUDIT_LOG_SQL),
    ("daily_campaign_series", plans.daily_campaign_series, plans.DAILY_CAMPAIGN_SERIES_SQL),
    ("series_outbox", plans.series_outbox, plans.SERIES_OUTBOX_SQL),
    ("series_subscriber_snapshot", plans.series_subscriber_snapshot, plans.SERIES_SUBSCRIBER_SNAPSHOT_SQL),
    ("verification_spend", plans.verification_spend, plans.VERIFICATION_SPEND_SQL),
    ("series_outcome_summary", plans.series_outcome_summary, plans.SERIES_OUTCOME_SUMMARY_SQL),
    ("lifetime_verification_spend", plans.lifetime_verification_spend, plans.LIFETIME_VERIFICATION_SPEND_SQL),
    ("series_audit_summary", plans.series_audit_summary, plans.SERIES_AUDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SERIES_SQL, ids=[c[0] for c in SERIES_SQL])
@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_series_jobs_match_sql(spark, request, where, name, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_series_sql_matches_run_by_run_model(mid_dir):
    from tests.conftest import duck_rows

    want, _ = simulate(mid_dir)
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in duck_rows(plans.DAILY_CAMPAIGN_SERIES_SQL, mid_dir)}
    assert got == want


@pytest.mark.parametrize("emptied", ["subscribers", "campaign_runs", "address_checks"])
def test_series_jobs_without_anything_to_send(spark, mid_dir, emptied, tmp_path):
    import os

    from tests.conftest import TABLE_NAMES

    data = tmp_path / "data"
    data.mkdir()
    for name in TABLE_NAMES:
        source = os.path.join(mid_dir, f"{name}.parquet")
        if name == emptied:
            spark.read.parquet(source).limit(0).write.parquet(str(data / f"{name}.parquet"))
        else:
            (data / f"{name}.parquet").symlink_to(source)
    runs = 0 if emptied == "campaign_runs" else 32
    assert plans.series_outcome_summary(spark, str(data), str(tmp_path / "series")).count() == runs
    assert plans.series_outcome_summary(spark, str(data), str(tmp_path / "series")).count() == runs
    assert plans.verification_spend(spark, str(data)).agg({"spent": "sum"}).first()[0] in (None, 0)
    if emptied != "address_checks":
        assert plans.series_outbox(spark, str(data)).count() == 0
        assert plans.series_audit_summary(spark, str(data)).count() == 0
