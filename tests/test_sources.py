import os

from pyspark.sql import functions as F

from lapsus.plans import queue as qplans
from lapsus.sources.tables import create_tables
from lapsus.streaming.jobs import stream_published_jobs
from tests.conftest import normalize


def test_create_tables_declares_defaults(spark, tmp_path):
    create_tables(spark, "lapsus_ddl_test", str(tmp_path / "db"))
    cols = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE lapsus_ddl_test.subscribers").collect()}
    assert cols["username"] == "varchar(32)" and cols["validts"] == "bigint"
    spark.sql("INSERT INTO lapsus_ddl_test.subscribers (id, username, email) VALUES (1, 'a', 'a@x.test')")
    row = spark.table("lapsus_ddl_test.subscribers").first()
    assert (row["confirmed"], row["checked"], row["valid"], row["validts"]) == (False, False, False, None)
    assert spark.sql("SHOW TABLES IN lapsus_ddl_test").count() == 4


def test_published_jobs_round_trip(spark, mid_dir, tmp_path):
    out = str(tmp_path / "dispatch")
    sent = qplans.dispatch_reminders(spark, mid_dir, run_id="r1", out_dir=out)
    stream = stream_published_jobs(spark, os.path.join(out, "jobs"))
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "cp"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "consumed"))
    )
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "consumed"))
    assert got.where(F.col("reason").isNotNull()).count() == 0
    due = qplans.due_subscribers(spark, mid_dir)
    want = due.select(F.lit("r1"), "id", "username", "validts", "confirmed", "checked", "valid", "email", "lead_days")
    cols = ["run_id", "id", "username", "validts", "confirmed", "checked", "valid", "email", "lead_days"]
    assert normalize(map(tuple, got.select(*cols).collect())) == normalize(map(tuple, want.collect()))
    assert got.count() == sent.count()


def test_scale_conf_sizes_partitions():
    from lapsus.session import scale_conf

    conf = scale_conf(100 * 1024**4, "/shared/cp")
    assert conf["spark.sql.shuffle.partitions"] == "409601"  # partitions of 256 MiB
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert scale_conf(10 * 1024**2, "/shared/cp")["spark.sql.shuffle.partitions"] == "200"


def test_accepted_signups_append_to_the_catalog_table(spark, mid_dir, tmp_path):
    from lapsus.operators.audience import SUBSCRIBER_COLUMNS
    from lapsus.plans.signups import append_signups
    from lapsus.sources.tables import insert_rows

    from lapsus.plans.integrity import validate_subscribers

    create_tables(spark, "lapsus_append_test", str(tmp_path / "db"))
    # the declared lengths are enforced on insert, so the table is loaded from the validated export
    insert_rows(validate_subscribers(spark, mid_dir, str(tmp_path / "clean")), "lapsus_append_test.subscribers")
    before = spark.table("lapsus_append_test.subscribers").count()
    appended = append_signups(spark, mid_dir, str(tmp_path / "run"))
    insert_rows(appended.select(*SUBSCRIBER_COLUMNS), "lapsus_append_test.subscribers")
    table = spark.table("lapsus_append_test.subscribers")
    assert table.count() == before + appended.count()
    assert table.select("id").distinct().count() == table.count() - table.groupBy("id").count().where("count > 1").count()
