"""Joins that spread the rows of hot keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with fewer rows is never split, however many partitions there are.
TASK_ROWS = 1000


def hot_keys(df: DataFrame, key: str, partitions: int, task_rows: int = TASK_ROWS, fraction: float = 0.01, seed: int = 17) -> dict:
    """The keys with more rows than one task should get, and how many tasks each needs.

    A task should get one of ``partitions`` equal shares of the rows, or ``task_rows`` if that is more. The
    counts are estimated from a ``fraction`` sample, of which the scan reads only ``key``. There are fewer
    such keys than partitions, and together they need at most twice as many tasks as there are partitions.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counted = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counted.agg(F.sum("_n").alias("t")).first()["t"] or 0
    share = max(total / partitions, task_rows * fraction)
    return {r[key]: r["_tasks"] for r in counted.where(F.col("_n") > share).select(key, F.ceil(F.col("_n") / share).alias("_tasks")).collect()}


def salted_join(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    how: str = "inner",
    salt_by: str = "id",
    keys: dict | None = None,
) -> DataFrame:
    """Many-to-one equi-join that spreads the rows of each hot key over as many tasks as it needs.

    ``keys`` maps hot keys to their number of tasks, by default as ``hot_keys`` finds them. Their child
    rows get a salt from a hash of their own ``salt_by`` column (deterministic, so a retried task salts the
    same way), and their parent rows (one per key) are repeated once per salt; every other row has salt 0.
    The join is then an ordinary shuffle join on ``(key, salt)``. Supports inner, left, left_semi and
    left_anti joins; the result has the columns of the plain join.
    """
    spark = child.sparkSession
    hot = hot_keys(child, child_key, int(spark.conf.get("spark.sql.shuffle.partitions"))) if keys is None else keys
    if not hot:
        return child.join(parent, child[child_key] == parent[parent_key], how)
    key_type = child.schema[child_key].dataType.simpleString()
    tasks = F.broadcast(spark.createDataFrame(list(hot.items()), f"_hot {key_type}, _tasks long"))
    n = F.coalesce("_tasks", F.lit(1))
    c = child.join(tasks, child[child_key] == F.col("_hot"), "left").withColumn("_salt", F.pmod(F.xxhash64(child[salt_by]), n)).drop("_hot", "_tasks")
    p = parent.join(tasks, parent[parent_key] == F.col("_hot"), "left").withColumn("_psalt", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    p = p.drop("_hot", "_tasks")
    return c.join(p, (c[child_key] == p[parent_key]) & (c["_salt"] == p["_psalt"]), how).drop("_salt", "_psalt")
