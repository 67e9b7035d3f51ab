"""Dates and log times are UTC whatever the session time zone."""

import pytest

from lapsus.plans import audience, campaign, queue, verification
from tests.conftest import assert_same_rows

CASES = [
    ("expiry_calendar", audience.expiry_calendar, audience.EXPIRY_CALENDAR_SQL),
    ("daily_verifier_summary", verification.daily_verifier_summary, verification.DAILY_VERIFIER_SUMMARY_SQL),
    ("late_jobs", queue.late_jobs, queue.LATE_JOBS_SQL),
    ("audit_log", campaign.audit_log, campaign.AUDIT_LOG_SQL),
]


@pytest.fixture
def other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_utc_results_in_another_session_zone(other_zone, mid_dir, name, job, sql):
    assert_same_rows(job(other_zone, mid_dir), sql, mid_dir)
