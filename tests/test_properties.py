"""Properties over random inputs (small, since every example runs Spark jobs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapsus.operators.audience import assign_batches
from lapsus.operators.ranking import with_row_numbers

IDS = st.sets(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=300)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(ids=IDS, parts=st.integers(min_value=1, max_value=9))
def test_row_numbers_are_dense_in_id_order(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [(r["id"], r["row_number"]) for r in with_row_numbers(df, ["id"], num_partitions=parts).collect()]
    assert sorted(got) == [(i, n) for n, i in enumerate(sorted(ids), start=1)]


@SLOW
@given(ids=IDS, size=st.integers(min_value=1, max_value=40))
def test_batches_are_consecutive_and_full(spark, ids, size):
    df = spark.createDataFrame([(i, 1) for i in ids], "id long, lead_days int")
    rows = sorted((r["id"], r["batch"]) for r in assign_batches(df, size).collect())
    assert [b for _, b in rows] == [k // size + 1 for k in range(len(rows))]
    counts = {}
    for _, b in rows:
        counts[b] = counts.get(b, 0) + 1
    assert all(c == size for b, c in counts.items() if b != max(counts, default=0))

