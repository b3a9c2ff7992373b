import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from ledgerlens.operators.scd2 import history_from_batches, merge_batch
from ledgerlens.schemas import OPEN_END, Dimension, parse_schema

DIM = Dimension("dim_test", "k", ["a", "b"], parse_schema(
    "uuid string, k string, a string, b int, effective_from timestamp_ntz, effective_to timestamp_ntz, "
    "deleted_flg int"))
D1, D2, D3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)


def b(d):
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time())


def batches(spark, rows):
    return spark.createDataFrame(rows, "k string, batch_date date, a string, b int")


def versions(df):
    rows = [(r["k"], r["a"], r["b"], r["effective_from"], r["effective_to"], r["deleted_flg"])
            for r in df.collect()]
    return sorted(rows, key=lambda v: (v[0], v[3]))


def iterate(spark, rows):
    dim = spark.createDataFrame([], DIM.schema)
    for d in sorted({r[1] for r in rows}):
        batch = spark.createDataFrame([(k, a, bb) for k, dd, a, bb in rows if dd == d], "k string, a string, b int")
        dim = spark.createDataFrame(merge_batch(dim, batch, DIM, b(d)).collect(), DIM.schema)
    return dim


def test_revert_opens_new_version(spark):
    rows = [("x", D1, "A", 1), ("x", D2, "B", 1), ("x", D3, "A", 1)]
    want = [("x", "A", 1, b(D1), b(D2), 1), ("x", "B", 1, b(D2), b(D3), 1), ("x", "A", 1, b(D3), OPEN_END, 0)]
    assert versions(history_from_batches(batches(spark, rows), DIM)) == want
    assert versions(iterate(spark, rows)) == want


def test_repeat_and_nulls_and_absence(spark):
    rows = [("x", D1, "A", 1), ("x", D2, "B", 1), ("x", D3, "B", 1),
            ("y", D1, None, None), ("y", D2, None, None), ("y", D3, "A", None),
            ("z", D1, "A", 1)]
    hist = versions(history_from_batches(batches(spark, rows), DIM))
    assert [v for v in hist if v[0] == "x"] == [("x", "A", 1, b(D1), b(D2), 1), ("x", "B", 1, b(D2), OPEN_END, 0)]
    assert [v for v in hist if v[0] == "y"] == [("y", None, None, b(D1), b(D3), 1),
                                                ("y", "A", None, b(D3), OPEN_END, 0)]
    assert [v for v in hist if v[0] == "z"] == [("z", "A", 1, b(D1), OPEN_END, 0)]
    assert hist == versions(iterate(spark, rows))


def test_batch_with_repeated_key_fails(spark):
    rows = [("x", D1, "A", 1), ("x", D1, "B", 1)]
    with pytest.raises(Exception, match="twice"):
        history_from_batches(batches(spark, rows), DIM).collect()
    dim = spark.createDataFrame([], DIM.schema)
    batch = spark.createDataFrame([("x", "A", 1), ("x", "B", 1)], "k string, a string, b int")
    with pytest.raises(Exception, match="twice"):
        merge_batch(dim, batch, DIM, b(D1)).collect()


def test_repeating_a_batch_changes_nothing(spark):
    rows = [("x", D1, "A", 1), ("x", D2, "B", 2), ("y", D2, None, 3)]
    dim = iterate(spark, rows)
    again = spark.createDataFrame([("x", "B", 2), ("y", None, 3)], "k string, a string, b int")
    assert versions(merge_batch(dim, again, DIM, b(D3))) == versions(dim)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 4),
                          st.sampled_from(["A", "B", None]), st.sampled_from([1, None])),
                max_size=25))
def test_bulk_history_equals_daily_merges(spark, raw):
    seen, rows = set(), []
    for k, day, a, bb in raw:
        if (k, day) not in seen:
            seen.add((k, day))
            rows.append((k, D1 + dt.timedelta(days=day), a, bb))
    if not rows:
        return
    bulk = history_from_batches(batches(spark, rows), DIM)
    stepwise = iterate(spark, rows)
    assert versions(bulk) == versions(stepwise)
    assert sorted(r["uuid"] for r in bulk.collect()) == sorted(r["uuid"] for r in stepwise.collect())
