"""Exact lag/lead over long ordered sequences without one-task partitions.

A plain ``lag().over(partitionBy(k).orderBy(t))`` puts every row of a key in
one task, and an unpartitioned window puts the whole table in one task.  Here
the window runs per (key, time bucket); only the first and last few rows of
each bucket can have neighbours outside it.  Those edge rows, at most
``2 * depth`` per bucket, are re-windowed per key, which gives them their true
neighbours.  The result equals the plain window for any data, while the
largest task holds one bucket of one key plus the edge rows of that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.ids import epoch_seconds


def sequence_neighbours(df: DataFrame, partition_by: list[str], order_by: list[str], time_col: str,
                        lags: dict[str, tuple[str, int]], leads: dict[str, tuple[str, int]],
                        bucket_seconds: int = 60) -> DataFrame:
    """Add lag/lead columns computed over ``partition_by`` ordered by ``order_by``.

    ``lags`` and ``leads`` map an output column to (source column, offset).
    ``order_by`` must give a total order within a partition and start with
    ``time_col``, so buckets of ``time_col`` are contiguous runs of the order.
    An empty ``partition_by`` means one sequence over all rows.
    """
    max_lag = max([n for _, n in lags.values()], default=0)
    max_lead = max([n for _, n in leads.values()], default=0)
    depth = max(max_lag, max_lead, 1)
    bucket = F.floor(epoch_seconds(time_col) / F.lit(bucket_seconds))
    rows = df.withColumn("_bucket", bucket)

    in_bucket = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
    whole_bucket = Window.partitionBy(*partition_by, "_bucket")
    local = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_pos"),
        F.count(F.lit(1)).over(whole_bucket).alias("_size"),
        *[F.lag(src, n).over(in_bucket).alias(name) for name, (src, n) in lags.items()],
        *[F.lead(src, n).over(in_bucket).alias(name) for name, (src, n) in leads.items()],
    )
    from_end = F.col("_size") - F.col("_pos") + 1
    is_edge = (F.col("_pos") <= depth) | (from_end <= depth)
    outputs = list(lags) + list(leads)
    base_cols = [c for c in local.columns if c not in outputs and not c.startswith("_")]

    inner = local.filter(~is_edge).select(*base_cols, *outputs)

    edge = local.filter(is_edge)
    across = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by \
        else Window.orderBy(*order_by)
    fixed = []
    for name, (src, n) in lags.items():
        fixed.append(F.when(F.col("_pos") <= n, F.lag(src, n).over(across))
                     .otherwise(F.col(name)).alias(name))
    for name, (src, n) in leads.items():
        fixed.append(F.when(from_end <= n, F.lead(src, n).over(across))
                     .otherwise(F.col(name)).alias(name))
    edges = edge.select(*base_cols, *fixed)
    return inner.unionByName(edges)
