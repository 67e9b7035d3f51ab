"""Cutting lineage with a reliable checkpoint, computing the input only once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint directory and read back from there.

    A reliable checkpoint runs its own job over the plan; persisting first lets
    that job reuse the rows computed once, instead of computing them twice. The
    checkpoint files live in shared storage, so later stages survive the loss of
    the executors that computed them.
    """
    _register_checkpoint_dir(df)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def _register_checkpoint_dir(df: DataFrame) -> None:
    """Point the context at the session's checkpoint folder if only the SQL conf names it."""
    from lapsus.sources.tables import checkpoint_root

    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
