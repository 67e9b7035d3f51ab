import pytest

from lapsus.plans import audience as plans
from lapsus.plans import verification as vplans
from lapsus.plans.audience import due_subscribers
from tests.conftest import assert_same_rows, duck_rows

EXACT = [
    ("active_subscriptions", plans.active_subscriptions, plans.ACTIVE_SUBSCRIPTIONS_SQL),
    ("expiring_subscriptions", plans.expiring_subscriptions, plans.EXPIRING_SUBSCRIPTIONS_SQL),
    ("count_ready", plans.count_ready, plans.COUNT_READY_SQL),
    ("batch_size", plans.batch_size, plans.BATCH_SIZE_SQL),
    ("page_rows", plans.page_rows, plans.PAGE_ROWS_SQL),
    ("assign_batches", plans.assign_batches, plans.ASSIGN_BATCHES_SQL),
    ("reminder_texts", plans.reminder_texts, plans.REMINDER_TEXTS_SQL),
    ("expiry_calendar", plans.expiry_calendar, plans.EXPIRY_CALENDAR_SQL),
    ("run_forecast", plans.run_forecast, plans.RUN_FORECAST_SQL),
    ("repeat_reminders", plans.repeat_reminders, plans.REPEAT_REMINDERS_SQL),
    ("current_verdicts", vplans.current_verdicts, vplans.CURRENT_VERDICTS_SQL),
    ("verification_worklist", vplans.verification_worklist, vplans.VERIFICATION_WORKLIST_SQL),
    ("attach_verdicts", vplans.attach_verdicts, vplans.ATTACH_VERDICTS_SQL),
    ("deliverable_recipients", vplans.deliverable_recipients, vplans.DELIVERABLE_RECIPIENTS_SQL),
    ("verify_addresses", vplans.verify_addresses, vplans.VERIFY_ADDRESSES_SQL),
    ("verdict_conflicts", vplans.verdict_conflicts, vplans.VERDICT_CONFLICTS_SQL),
    ("daily_verifier_summary", vplans.daily_verifier_summary, vplans.DAILY_VERIFIER_SUMMARY_SQL),
    ("apply_verdicts", vplans.apply_verdicts, vplans.APPLY_VERDICTS_SQL),
    ("verification_backlog", vplans.verification_backlog, vplans.VERIFICATION_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, where, name, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_estimated_cost_within_five_percent(spark, mid_dir):
    got = {r["run_id"]: r["approx_addresses"] for r in plans.estimated_verification_cost(spark, mid_dir).collect()}
    want = {r[0]: r[1] for r in duck_rows(plans.EXACT_VERIFICATION_COST_SQL, mid_dir)}
    assert got.keys() == want.keys()
    for run, exact in want.items():
        assert abs(got[run] - exact) <= 0.05 * exact


def test_function_verifier_is_called_once_per_address(spark, mid_dir, tmp_path):
    import pandas as pd

    from lapsus.operators import verification as ops

    worklist = ops.verification_worklist(due_subscribers(spark, mid_dir))
    calls = spark.sparkContext.accumulator(0)

    def verifier(addresses: pd.Series) -> pd.Series:
        calls.add(len(addresses))
        return addresses.str[0] < "m"

    answers = ops.verify_addresses(worklist, verifier, str(tmp_path / "answers"), parallel_calls=4)
    n = worklist.count()
    assert answers.count() == n and calls.value == n
    answers.collect()
    answers.count()
    assert calls.value == n
    got = {r["email_key"]: r["verdict"] for r in answers.collect()}
    assert all(v == (k[0] < "m") for k, v in got.items())
