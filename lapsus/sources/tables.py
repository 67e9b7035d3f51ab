"""Scanning typed tables and storing new snapshots.

Tables live as ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Jobs never overwrite a table they read: every mutation is written as a
new snapshot folder, and every job run writes into its own fresh folder under
the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster is shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapsus.sources import schemas

SUBSCRIBER_DDL = """
CREATE TABLE IF NOT EXISTS {db}.subscribers (
  id BIGINT NOT NULL,
  username VARCHAR(32) NOT NULL,
  validts BIGINT,
  confirmed BOOLEAN NOT NULL DEFAULT false,
  checked BOOLEAN NOT NULL DEFAULT false,
  valid BOOLEAN NOT NULL DEFAULT false,
  email VARCHAR(320) NOT NULL
) USING parquet
"""

SHOP_DDL = [
    """
CREATE TABLE IF NOT EXISTS {db}.accounts (
  id BIGINT NOT NULL,
  username VARCHAR(255) NOT NULL
) USING parquet
""",
    """
CREATE TABLE IF NOT EXISTS {db}.shop_orders (
  id BIGINT NOT NULL,
  user_id BIGINT NOT NULL,
  amount DECIMAL(10,2) NOT NULL,
  payed BOOLEAN NOT NULL DEFAULT false
) USING parquet
""",
    """
CREATE TABLE IF NOT EXISTS {db}.payments (
  id BIGINT NOT NULL,
  order_id BIGINT NOT NULL,
  amount DECIMAL(10,2) NOT NULL,
  pay_system VARCHAR(50) NOT NULL,
  status VARCHAR(50) NOT NULL
) USING parquet
""",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with a declared schema.

    ``fmt`` and ``options`` go straight to ``spark.read``; for a JDBC source pass
    ``fmt="jdbc"`` with its url/dbtable options and an empty ``source``. The
    result is cast to ``schema`` so that every source yields the same types.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "jdbc":
        df = reader.load()
    else:
        df = reader.schema(schema).load(source)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the known tables of ``data_dir`` with its declared schema."""
    return scan_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the subscriber and shop tables, if absent.

    Parquet tables keep the declared defaults and VARCHAR lengths; keys, NOT
    NULL and the cascading foreign keys are checked by ``lapsus.operators.integrity``.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    spark.sql(SUBSCRIBER_DDL.format(db=database))
    for ddl in SHOP_DDL:
        spark.sql(ddl.format(db=database))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    ``spark.checkpoint.dir``, else the context's checkpoint folder, else a folder
    in the warehouse, which all executors share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def new_work_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    root = base or checkpoint_root(spark)
    return os.path.join(root, "lapsus", job, uuid.uuid4().hex)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new snapshot folder and return a scan of it.

    Reading the written copy back cuts the lineage: later steps reuse stored
    rows instead of recomputing (and, for paid calls, re-paying) them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(_snapshot_schema(df, partition_by)).parquet(path)


def _snapshot_schema(df: DataFrame, partition_by: list[str] | None) -> T.StructType:
    if not partition_by:
        return df.schema
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [df.schema[c] for c in partition_by]
    return T.StructType(fields)


def insert_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to catalog table ``table`` (columns matched by name, declared types kept)."""
    target = df.sparkSession.table(table)
    df.select([df[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields]).write.insertInto(table)
