"""The shop's nightly job: load, erase, report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.operators.customers import reliable_customers
from lapsus.plans import customers
from lapsus.plans.integrity import SHOP_TABLES, erase_accounts, load_shop_tables
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot


def nightly_customer_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the list of reliable customers changes once bad rows are refused and erasure requests are carried out.

    ``change`` says whether an account is on both lists (``kept``), only on the new one (``joined``) or only on
    that of the tables as they are (``left``). Below ``out_dir`` lie the rows loaded and refused (``load``), the
    remaining tables and the deleted keys (``erased``), their number by table (``erased_rows``), and the new
    list (``reliable_customers``).
    """
    work = out_dir or new_work_dir(spark, "nightly_customer_report")
    load = os.path.join(work, "load")
    load_shop_tables(spark, data_dir, load)
    accepted = {name: read_table(spark, os.path.join(load, "accepted"), name) for name in SHOP_TABLES}
    deleted, left = erase_accounts(accepted, read_table(spark, data_dir, "erasure_requests"), os.path.join(work, "erased"))
    names = spark.createDataFrame([(name,) for name in SHOP_TABLES], "table_name string")
    counts = names.join(deleted, "table_name", "left").groupBy("table_name").agg(F.count("id").alias("rows"))
    write_snapshot(counts, os.path.join(work, "erased_rows"))
    new = write_snapshot(reliable_customers(*(left[name] for name in SHOP_TABLES)), os.path.join(work, "reliable_customers"))
    old = customers.reliable_customers(spark, data_dir)
    both = old.withColumn("old", F.lit(True)).join(new.withColumn("new", F.lit(True)), ["id", "username"], "full_outer")
    change = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left").otherwise("kept")
    return both.select("id", "username", change.alias("change"))
