"""The mailing over all runs, with sign-ups and with runs that don't wait (addresses are made up)."""

import collections

import pandas as pd
import pytest

from lapsus.operators import verification
from lapsus.plans.campaign import check_by_length
from lapsus.plans.mailing import mailing_with_signups
from lapsus.streaming import campaigns
from tests import series_model, signup_model
from tests.conftest import assert_same_rows, duck_rows


def expected(data_dir):
    accepted, _ = signup_model.simulate(data_dir)
    sql = """SELECT batch_id, line_no, username, validts, COALESCE(confirmed, false), COALESCE(checked, false),
                    COALESCE(valid, false), email, epoch(received_at) FROM signups"""
    joined = {(b, n): ((None, *row), at) for b, n, *row, at in duck_rows(sql, data_dir) if (b, n) in accepted}
    outcomes, _ = series_model.simulate(data_dir, joined, check_by_length)
    return collections.Counter((run, key, *rest) for (run, key), rest in outcomes.items())


def found(df):
    rows = [(r.run_id, r.id if r.batch_id is None else (r.batch_id, r.line_no), r.lead_days, r.charged, r.verdict, r.outcome) for r in df.collect()]
    return collections.Counter(rows)


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_mailing_equals_run_by_run_model(spark, request, where):
    data_dir = request.getfixturevalue(where)
    rows = found(mailing_with_signups(spark, data_dir))
    assert rows == expected(data_dir)
    assert any(isinstance(key, tuple) for _, key, *_ in rows)


def test_stopped_mailing_goes_on(spark, mid_dir, tmp_path):
    out = str(tmp_path / "out")
    first = mailing_with_signups(spark, mid_dir, out_dir=out, until_as_of=1705276800).count()
    rows = found(mailing_with_signups(spark, mid_dir, out_dir=out))
    assert 0 < first < rows.total() and rows == expected(mid_dir)


def test_unanswered_address_is_asked_again_in_the_next_run(spark, tmp_path):
    # "late" gets its answer in the second run it is due in, and nobody answers for "never".
    asked = spark.createDataFrame([("late", "b", 2), ("late", "a", 1), ("late", "c", 3), ("late", "c", 3), ("good", "a", 1), ("never", "c", 3)], "email_key string, run_id string, as_of long")

    class Verifier:
        calls: dict = {}

        def __call__(self, addresses: pd.Series) -> pd.Series:
            def answer(address):
                self.calls[address] = self.calls.get(address, 0) + 1
                return {"good": True, "late": False if self.calls[address] == 2 else None}.get(address)

            return pd.Series([answer(a) for a in addresses], dtype="boolean")

    rows = verification.verify_per_run(asked, Verifier(), str(tmp_path / "answers")).collect()
    assert {(r.email_key, r.run_id): r.verdict for r in rows} == {
        ("late", "a"): None, ("late", "b"): False, ("late", "c"): False, ("good", "a"): True, ("never", "c"): None,
    }


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_runs_without_waiting_match_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(campaigns.campaigns_without_waiting(spark, data_dir), campaigns.CAMPAIGNS_WITHOUT_WAITING_SQL, data_dir)


def test_runs_start_while_the_worker_is_busy(spark, mid_dir, tmp_path):
    runs = spark.read.parquet(f"{mid_dir}/campaign_runs.parquet")
    queue = campaigns.SharedQueue(spark, mid_dir, str(tmp_path / "out"))
    queue.start_runs(runs.where("as_of < 1705276800"))
    assert {r.percent for r in queue.progress().collect()} == {0}
    worker = queue.start_worker(wait=True)
    try:
        queue.start_runs(runs)
        worker.processAllAvailable()
    finally:
        worker.stop()
    assert {r.percent for r in queue.progress().collect()} == {100}
    got = campaigns.campaigns_without_waiting(spark, mid_dir, str(tmp_path / "out"))
    assert_same_rows(got, campaigns.CAMPAIGNS_WITHOUT_WAITING_SQL, mid_dir)
    assert queue.outbox().count() == queue.outbox().select("id", "validts", "lead_days").distinct().count()
