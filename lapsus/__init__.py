"""lapsus: subscription-reminder and shop-payment analytics as Spark jobs.

Layout:

* ``lapsus.functions``  column expressions (predicates, JSON codec, formatting)
* ``lapsus.sources``    declared schemas, table scans and snapshot storage
* ``lapsus.operators``  DataFrame -> DataFrame transforms
* ``lapsus.plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``lapsus.streaming``  Structured Streaming versions of the incremental jobs
"""

DEFAULT_AS_OF = 1705276800  # 2024-01-15 00:00:00 UTC, the default run clock

__all__ = ["DEFAULT_AS_OF"]
