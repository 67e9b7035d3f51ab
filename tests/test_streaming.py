"""Stream jobs over tables split into several files, compared with the batch results."""

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsus.streaming import queue as squeue
from lapsus.streaming import shop as sshop
from lapsus.streaming import verdicts as sverdicts
from tests.conftest import TABLE_NAMES, assert_same_rows

ORDER = {
    "queue_messages": "published_at",
    "address_checks": "check_id",
    "payments": "id",
    "shop_orders": "id",
}


def split_copy(spark, src, dst, parts=4, keep=None, streamed=()):
    """Copy the tables into folders of several files; ``keep`` limits the ``streamed`` tables to some chunks."""
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        out = os.path.join(dst, f"{name}.parquet")
        if name in ORDER:
            order = [ORDER[name]] + [c for c in df.columns if c != ORDER[name]]
            staged = os.path.join(dst, "_staged", name)
            if not os.path.exists(staged):
                df.withColumn("_p", F.ntile(parts).over(Window.orderBy(*order)) - 1).write.parquet(staged)
            numbered = spark.read.parquet(staged)
            chunks = keep if keep is not None and name in streamed else range(parts)
            if keep is not None and name not in streamed and os.path.exists(out):
                continue
            for i in chunks:
                numbered.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(out)
        elif not os.path.exists(out):
            df.write.parquet(out)


@pytest.fixture(scope="module")
def split_dir(spark, mid_dir, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("split"))
    split_copy(spark, mid_dir, d)
    return d


CASES = [
    ("stream_decode_jobs", squeue.stream_decode_jobs, squeue.STREAM_DECODE_JOBS_SQL),
    ("stream_run_counters", squeue.stream_run_counters, squeue.STREAM_RUN_COUNTERS_SQL),
    ("process_reminder_jobs", squeue.process_reminder_jobs, squeue.PROCESS_REMINDER_JOBS_SQL),
    ("stream_apply_verdicts", sverdicts.stream_apply_verdicts, sverdicts.STREAM_APPLY_VERDICTS_SQL),
    ("stream_payment_stats", sshop.stream_payment_stats, sshop.STREAM_PAYMENT_STATS_SQL),
]

STREAMED = {
    "stream_decode_jobs": {"queue_messages"},
    "stream_run_counters": {"queue_messages"},
    "process_reminder_jobs": {"queue_messages"},
    "stream_apply_verdicts": {"address_checks"},
    "stream_payment_stats": {"payments"},
    "stream_reliable_customers": {"shop_orders", "payments"},
}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_over_many_files_matches_sql(spark, split_dir, name, job, sql, tmp_path):
    assert_same_rows(job(spark, split_dir, out_dir=str(tmp_path / "out")), sql, split_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_neither_loses_nor_repeats(spark, mid_dir, name, job, sql, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    split_copy(spark, mid_dir, data, keep=[0, 1], streamed=STREAMED[name])
    job(spark, data, out_dir=out)
    split_copy(spark, mid_dir, data, keep=[2, 3], streamed=STREAMED[name])
    assert_same_rows(job(spark, data, out_dir=out), sql, data)


@pytest.mark.parametrize("name,job,sql", CASES[:1] + CASES[4:5], ids=["stream_decode_jobs", "stream_payment_stats"])
def test_stream_on_single_file_tables(spark, mid_dir, name, job, sql, tmp_path):
    assert_same_rows(job(spark, mid_dir, out_dir=str(tmp_path / "out")), sql, mid_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_on_odd_rows(spark, odd_dir, name, job, sql, tmp_path):
    assert_same_rows(job(spark, odd_dir, out_dir=str(tmp_path / "out")), sql, odd_dir)


JOBS = [c[1] for c in CASES]


@pytest.mark.parametrize("job", JOBS, ids=[c[0] for c in CASES])
def test_streams_accept_empty_tables(spark, mid_dir, job, tmp_path):
    for name in TABLE_NAMES:
        spark.read.parquet(os.path.join(mid_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 0


def write_worker_tables(spark, folder, jobs, answers):
    """Made-up runs, queue messages (minute, id, username, checked) and answers (id, verdict)."""
    spark.createDataFrame([("r1", 1705276800, None)], "run_id string, as_of long, started_at timestamp").write.mode("overwrite").parquet(f"{folder}/campaign_runs.parquet")
    rows = [
        ("r1", f"2024-01-15 00:{minute:02d}:00", json.dumps({"id": i, "username": name, "validts": 1705276900, "confirmed": 1, "checked": checked, "valid": 1, "email": f"u{i}@example.com"}))
        for minute, i, name, checked in jobs
    ]
    frame = spark.createDataFrame(rows, "run_id string, at string, payload string").selectExpr("run_id", "CAST(at AS TIMESTAMP) AS published_at", "payload")
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/queue_messages.parquet")
    found = spark.createDataFrame([(i, f"U{i}@example.com", v) for i, v in answers], "check_id long, email string, verdict boolean")
    found.withColumn("answered_at", F.lit("2024-01-14").cast("timestamp")).write.mode("append").parquet(f"{folder}/address_checks.parquet")


def test_worker_retries_jobs_once_answers_arrive(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_worker_tables(spark, data, [(5, 1, "late copy", 1), (6, 2, "waiting", 0), (7, 3, None, 1)], [])
    first = squeue.process_reminder_jobs(spark, data, out_dir=out)
    assert [r.id for r in first.collect()] == [1]  # 2 has no answer yet, and 3 no name to address
    write_worker_tables(spark, data, [(8, 4, "new", 0)], [(2, True), (4, True)])
    again = {r.id: r.text for r in squeue.process_reminder_jobs(spark, data, out_dir=out).collect()}
    assert again == {i: f"{name}, your subscription is expiring soon" for i, name in [(1, "late copy"), (2, "waiting"), (4, "new")]}


def test_earliest_job_is_sent_whatever_the_file_order(spark, tmp_path):
    data = str(tmp_path / "data")
    write_worker_tables(spark, data, [(9, 1, "second", 1)], [])
    write_worker_tables(spark, data, [(2, 1, "first", 1)], [])
    sent = squeue.process_reminder_jobs(spark, data, out_dir=str(tmp_path / "out"), max_files_per_trigger=1).collect()
    assert [r.text for r in sent] == ["first, your subscription is expiring soon"]


@pytest.mark.parametrize("job", JOBS, ids=[c[0] for c in CASES])
def test_waiting_stream_is_returned_running(spark, mid_dir, job, tmp_path):
    query = job(spark, mid_dir, out_dir=str(tmp_path / "out"), wait=True)
    assert query.isActive
    query.stop()


def test_jobs_taken_by_a_call_that_stopped_are_still_sent(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_worker_tables(spark, data, [(5, 1, "one", 1)], [])
    squeue.process_reminder_jobs(spark, data, out_dir=out)
    waiting = squeue.WaitingJobs(spark, f"{out}/jobs")
    left = [(9, 1705276900, 1, "left behind", True, True, "left@example.com", "r1", None, "d")]
    waiting.add(spark.createDataFrame(left, squeue.WAITING), waiting.taken + 1)  # taken, but not handled
    sent = squeue.process_reminder_jobs(spark, data, out_dir=out).collect()
    assert sorted(r.id for r in sent) == [1, 9]


def test_later_batches_read_waiting_jobs_only(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_worker_tables(spark, data, [(k, k, "sent", 1) for k in range(1, 9)] + [(9, 9, "waiting", 0)], [])
    squeue.process_reminder_jobs(spark, data, out_dir=out)
    assert [r.id for r in squeue.WaitingJobs(spark, f"{out}/jobs").read().collect()] == [9]


def test_every_batch_of_answers_updates_the_stored_table(spark, tmp_path):
    """Made-up subscribers and answers: a late answer with an older time changes nothing, and a new subscriber gets earlier ones."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")

    def subscribe(*rows):
        found = [(i, f"u{i}", None, True, checked, False, email) for i, checked, email in rows]
        schema = "id long, username string, validts long, confirmed boolean, checked boolean, valid boolean, email string"
        spark.createDataFrame(found, schema).coalesce(1).write.mode("append").parquet(f"{data}/subscribers.parquet")

    def answer(check_id, email, verdict, day):
        row = spark.createDataFrame([(check_id, email, verdict, f"2024-01-{day:02d}")], "check_id long, email string, verdict boolean, day string")
        row = row.select("check_id", "email", "verdict", F.col("day").cast("timestamp").alias("answered_at"))
        row.coalesce(1).write.mode("append").parquet(f"{data}/address_checks.parquet")

    def table():
        found = sverdicts.stream_apply_verdicts(spark, data, out_dir=out, max_files_per_trigger=1)
        return {r.id: (r.checked, r.valid) for r in found.collect()}

    def versions():
        return spark.read.parquet(f"{out}/subscribers/versions").agg({"version": "max"}).first()[0]

    subscribe((1, False, "A@example.com"), (2, True, "b@example.com"), (3, False, None))
    answer(1, "a@example.com", True, 20)
    answer(2, "b@example.com", True, 20)
    assert table() == {1: (True, True), 2: (True, False), 3: (False, False)}
    before = versions()
    assert before == 3  # the first load and one version per batch
    answer(3, "a@EXAMPLE.com", False, 10)
    assert table() == {1: (True, True), 2: (True, False), 3: (False, False)}
    answer(4, "a@example.com", False, 20)
    subscribe((4, False, "B@example.com"))
    assert table() == {1: (True, False), 2: (True, False), 3: (False, False), 4: (True, True)}
    assert versions() == before + 3


def test_counters_go_on_from_the_checkpoint(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_worker_tables(spark, data, [(5, 1, "paid", 0), (6, 2, "known", 1)], [(1, True)])
    assert [tuple(r) for r in squeue.stream_run_counters(spark, data, out_dir=out).collect()] == [("r1", 2, 1)]
    write_worker_tables(spark, data, [(6, 2, "known", 1), (7, 1, "paid", 0)], [])
    assert [tuple(r) for r in squeue.stream_run_counters(spark, data, out_dir=out).collect()] == [("r1", 3, 2)]
    assert not (tmp_path / "out" / "parsed").exists()  # no message is stored to be counted again
