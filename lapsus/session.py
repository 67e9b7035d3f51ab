"""Session settings for running the jobs at scale.

The jobs only use built-in operators, so their performance comes from the
session: adaptive execution (partition coalescing and skew-join splitting),
partition sizes matched to executor memory, a RocksDB state store for the
streams, UTC as the session zone, and a shared checkpoint folder.
"""

from __future__ import annotations

MIB = 1024 * 1024


def scale_conf(
    input_bytes: int,
    checkpoint_dir: str,
    partition_bytes: int = 256 * MIB,
) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` of Parquet.

    Scan splits and shuffle partitions target ``partition_bytes`` each; the
    initial shuffle partition count is sized for the whole input and adaptive
    execution coalesces it down where stages are smaller.
    """
    shuffle_partitions = max(200, input_bytes // partition_bytes + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
