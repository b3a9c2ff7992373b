"""Properties: the scale-friendly operators equal their plain formulations."""
import datetime as dt
import random

from hypothesis import given, settings, HealthCheck, strategies as st
from pyspark.sql import Window, functions as F

from ledgerlens.operators.rules import pairs_within
from ledgerlens.operators.sequence import sequence_neighbours

BASE = dt.datetime(2021, 3, 1, 0, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 400),
              st.integers(-5, 50), st.sampled_from(["SUCCESS", "REJECT", None])),
    min_size=0, max_size=60)


def _frame(spark, rows):
    data = [(i, k, BASE + dt.timedelta(seconds=s), v, r) for i, (k, s, v, r) in enumerate(rows)]
    return spark.createDataFrame(data, "id bigint, k string, t timestamp_ntz, v int, r string")


@SETTINGS
@given(rows=rows_strategy, bucket=st.sampled_from([1, 7, 60, 3600]), partitioned=st.booleans())
def test_sequence_neighbours_equals_plain_window(spark, rows, bucket, partitioned):
    df = _frame(spark, rows)
    parts = ["k"] if partitioned else []
    got = sequence_neighbours(df, parts, ["t", "id"], "t",
                              lags={"v1": ("v", 1), "v2": ("v", 2), "t1": ("t", 1)},
                              leads={"r1": ("r", 1)}, bucket_seconds=bucket)
    w = Window.partitionBy(*parts).orderBy("t", "id") if parts else Window.orderBy("t", "id")
    want = df.select("*", F.lag("v", 1).over(w).alias("v1"), F.lag("v", 2).over(w).alias("v2"),
                     F.lag("t", 1).over(w).alias("t1"), F.lead("r", 1).over(w).alias("r1"))
    cols = ["id", "v1", "v2", "t1", "r1"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


@SETTINGS
@given(rows=rows_strategy, window=st.sampled_from([1, 10, 60]))
def test_pairs_within_equals_brute_force(spark, rows, window):
    df = _frame(spark, rows)
    got = sorted((r["a_id"], r["b_id"]) for r in pairs_within(df, "k", "t", window).collect())
    want = sorted((i, j) for i, (ki, si, _, _) in enumerate(rows) for j, (kj, sj, _, _) in enumerate(rows)
                  if ki is not None and ki == kj and si < sj <= si + window)
    assert got == want


def test_pairs_send_rows_about_once(spark):
    """Only rows of a stretch's last window are sent to a second task, and one shuffle serves both sides."""
    df = _frame(spark, [("hot", s, 0, "SUCCESS") for s in range(0, 86_400 * 2, 60)])
    pairs = pairs_within(df, "k", "t", 3600)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert pairs.count() == 60 * df.count() - 60 * 61 // 2


def test_sequence_on_a_single_hot_key_spreads_over_buckets(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 20000), rnd.randint(0, 9), "SUCCESS") for _ in range(3000)]
    df = _frame(spark, rows)
    got = sequence_neighbours(df, ["k"], ["t", "id"], "t", lags={"v1": ("v", 1)}, leads={}, bucket_seconds=60)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("v", 1).over(w).alias("v1"))
    assert sorted(map(tuple, got.select("id", "v1").collect())) == sorted(map(tuple, want.collect()))
