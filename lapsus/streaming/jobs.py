"""Consuming the JSON-lines job folders a dispatch run publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.operators.queue import parse_messages
from lapsus.streaming.sources import FILES_PER_TRIGGER


def stream_published_jobs(spark: SparkSession, jobs_dir: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Each published job once, as a stream over ``<jobs_dir>/run_id=<run>/`` text files.

    Jobs are decoded like queue messages: flags come back as booleans, and ``reason``
    says why a job cannot be decoded, or is NULL.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.option("recursiveFileLookup", "true").text(jobs_dir)  # so that runs can be added later
    parsed = parse_messages(lines.select(F.col("value").alias("payload")))
    run = F.from_json("payload", "run_id string, lead_days int")
    return parsed.withColumns({"run_id": run["run_id"], "lead_days": run["lead_days"]})
