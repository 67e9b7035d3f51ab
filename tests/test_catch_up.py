import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from lapsus.plans import queue
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("where", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(queue.catch_up_reminders(spark, data_dir), queue.CATCH_UP_REMINDERS_SQL, data_dir)


def test_nothing_is_missed_once_the_jobs_are_queued(spark, mid_dir, tmp_path):
    out, data_dir = str(tmp_path / "out"), str(tmp_path / "data")
    assert queue.catch_up_reminders(spark, mid_dir, out_dir=out).count() > 0
    os.mkdir(data_dir)
    for name in ("subscribers", "campaign_runs"):
        for path in glob.glob(os.path.join(mid_dir, f"{name}.parquet")):
            shutil.copy(path, data_dir)
    jobs = spark.read.text(os.path.join(out, "jobs")).select("run_id", F.current_timestamp().alias("published_at"), F.col("value").alias("payload"))
    messages = spark.read.parquet(os.path.join(mid_dir, "queue_messages.parquet")).unionByName(jobs)
    messages.write.parquet(os.path.join(data_dir, "queue_messages.parquet"))
    assert queue.catch_up_reminders(spark, data_dir).count() == 0
