"""Tables that micro-batches update: rows in hash buckets, of which an update rewrites only those it touches."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.streaming.sources import read_stored

RECORD = "version long, bucket int, folder string"


class BucketedTable:
    """A table below `path`, in at most `buckets` buckets by the hash of `key`.

    Nothing is overwritten. An update writes its buckets to a new folder, and then a record that points to
    it, so readers see the old table or the new one. What an interrupted update wrote is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Column, buckets: int = 64):
        self.spark, self.path, self.schema = spark, path, schema
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        newest = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("version")))
        records = read_stored(spark, os.path.join(path, "versions"), RECORD).withColumn("age", newest).where("age = 1").collect()
        self.folders = {r["bucket"]: r["folder"] for r in records}
        self.version = max((r["version"] for r in records), default=0)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of the given buckets or of all."""
        found = [os.path.join(folder, f"bucket={b}") for b, folder in self.folders.items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that `rows` fall into."""
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def replace(self, rows: DataFrame) -> None:
        """Make `rows` the whole content of the buckets they fall into."""
        folder = os.path.join(self.path, "data", uuid.uuid4().hex)
        rows.withColumn("bucket", self.bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = [r[0] for r in read_stored(self.spark, folder, f"{self.schema}, bucket int").select("bucket").distinct().collect()]
        if written:
            record = [(self.version + 1, b, folder) for b in written]
            self.spark.createDataFrame(record, RECORD).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "versions"))
            self.version += 1
            self.folders |= dict.fromkeys(written, folder)
