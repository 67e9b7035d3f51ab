"""Streaming scans of the tables and helpers shared by the stream jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsus.sources import schemas
from lapsus.sources.tables import table_path

#: Files in one micro-batch at most, so that a long backlog is read in bounded steps.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A table stored as a folder is streamed file by file as files appear; a table
    stored as one Parquet file is streamed from its parent folder with a file
    name filter. ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(data_dir, name)
    schema = schemas.TABLES[name]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start(writer, wait: bool, checkpoint: str, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start ``writer`` with a checkpoint: drain the source and stop, or keep polling when ``wait``."""
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(processingTime=processing_time) if wait else writer.trigger(availableNow=True)).start()
    if not wait:
        query.awaitTermination()
    return query


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``path``, tagged with ``batch_id``.

    Nothing is ever overwritten. A batch replayed after a restart appends the
    same rows again; readers take the largest or the distinct ones, so the
    repeat is harmless.
    """
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored under ``path``; none when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
