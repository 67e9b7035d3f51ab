"""Sign-up batches appended to the subscriber table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsus.operators import signups as ops
from lapsus.operators.audience import SUBSCRIBER_COLUMNS, distinct_subscribers
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot


def append_signups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every sign-up batch in order: the rows the bulk insert appends, with their new ids.

    Writes them, the rejected batches and the new subscriber snapshot (existing
    rows plus appended ones) under ``out_dir``.
    """
    work = out_dir or new_work_dir(spark, "append_signups")
    subs, signups = distinct_subscribers(read_table(spark, data_dir, "subscribers")), read_table(spark, data_dir, "signups")
    rows = ops.judged_rows(signups, subs)
    decisions = ops.decide_batches(rows)
    appended = write_snapshot(ops.appended_rows(signups, subs, decisions), os.path.join(work, "appended"))
    write_snapshot(ops.rejected_batches(rows, decisions), os.path.join(work, "rejections"))
    write_snapshot(subs.unionByName(appended.select(*SUBSCRIBER_COLUMNS)), os.path.join(work, "subscribers"))
    return appended


def signup_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches the bulk insert rejects, with their offending rows; nothing is appended."""
    rows = ops.judged_rows(read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "subscribers"))
    return ops.rejected_batches(rows, ops.decide_batches(rows))


# Walks the batches in batch_id order, carrying the keys (kind:lower-cased value)
# of the accepted ones; a batch is accepted when none of its rows breaks a rule
# on its own and none of its keys is already carried.
SIGNUP_REJECTIONS_SQL = """
WITH RECURSIVE
ex AS (
    SELECT 'u:' || lower(username) AS key FROM subscribers WHERE username IS NOT NULL
    UNION SELECT 'e:' || lower(email) FROM subscribers WHERE email IS NOT NULL
),
k AS (
    SELECT batch_id, line_no, 'u:' || lower(username) AS key FROM signups WHERE username IS NOT NULL
    UNION ALL SELECT batch_id, line_no, 'e:' || lower(email) FROM signups WHERE email IS NOT NULL
),
twin AS (
    SELECT DISTINCT a.batch_id, a.line_no FROM k a JOIN k b
      ON a.batch_id = b.batch_id AND a.key = b.key AND a.line_no <> b.line_no
),
taken AS (SELECT DISTINCT k.batch_id, k.line_no FROM k JOIN ex USING (key)),
rows AS (
    SELECT s.batch_id, s.line_no,
           (s.username IS NULL OR s.email IS NULL OR length(s.username) > 32 OR length(s.email) > 320
            OR t.batch_id IS NOT NULL OR w.batch_id IS NOT NULL) AS bad
    FROM signups s
    LEFT JOIN taken t ON t.batch_id = s.batch_id AND t.line_no = s.line_no
    LEFT JOIN twin w ON w.batch_id = s.batch_id AND w.line_no = s.line_no
),
b AS (
    SELECT batch_id, ROW_NUMBER() OVER (ORDER BY batch_id) AS n, bool_or(bad) AS bad,
           list(DISTINCT key) FILTER (WHERE key IS NOT NULL) AS keys
    FROM rows LEFT JOIN k USING (batch_id, line_no)
    GROUP BY batch_id
),
walk(n, acc) AS (
    SELECT 0, []::VARCHAR[]
    UNION ALL
    SELECT w.n + 1,
           CASE WHEN NOT b.bad AND len(list_intersect(w.acc, b.keys)) = 0
                THEN list_concat(w.acc, b.keys) ELSE w.acc END
    FROM walk w JOIN b ON b.n = w.n + 1
),
decided AS (
    SELECT b.batch_id, w.acc AS before,
           NOT b.bad AND len(list_intersect(w.acc, b.keys)) = 0 AS accepted
    FROM b JOIN walk w ON w.n = b.n - 1
)
SELECT d.batch_id, COUNT(*) AS batch_rows,
       COUNT(*) FILTER (WHERE r.bad OR EXISTS (
           SELECT 1 FROM k WHERE k.batch_id = r.batch_id AND k.line_no = r.line_no AND list_contains(d.before, k.key)
       )) AS offending
FROM decided d JOIN rows r USING (batch_id)
WHERE NOT d.accepted
GROUP BY d.batch_id
"""
