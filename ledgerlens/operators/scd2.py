"""Type-2 slowly changing dimensions.

Two ways to the same history:

* ``history_from_batches`` builds the whole history from all daily snapshots
  at once: one shuffle by business key and two windows that see at most one
  row per key and load date.  It is what a backfill or an audit uses.
* ``merge_batch`` applies one day's snapshot to a stored dimension with one
  full outer join of the current versions and the batch; the daily load uses
  it, writing each merged dimension as a new snapshot.

Rules shared by both: a key new to the dimension opens a version at the batch
time ``b`` ending at 2300-12-31; a tracked value that differs (null-safe,
exact) closes the current version at ``b`` with deleted_flg 1 and opens a new
one; unchanged and absent keys change nothing; intervals are ``[from, to)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.ids import stable_uuid
from ledgerlens.schemas import OPEN_END, Dimension


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def batch_time(batch_date: Column | str) -> Column:
    """Batch time of a load date: the following midnight."""
    d = F.col(batch_date) if isinstance(batch_date, str) else batch_date
    return F.date_add(d, 1).cast("timestamp_ntz")


def _unchanged(tracked: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in tracked:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def _guard_unique(df: DataFrame, key: str, partition: list[str], message: str) -> DataFrame:
    """Fail the job when a batch holds a key twice, whichever columns are read later."""
    repeated = F.raise_error(F.concat(F.lit(message), F.col(key).cast("string"))).cast("boolean")
    return (df.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*partition)))
            .filter(F.when(F.col("_rows") > 1, repeated).otherwise(F.lit(True))).drop("_rows"))


def history_from_batches(batches: DataFrame, dim: Dimension, batch_col: str = "batch_date") -> DataFrame:
    """Full type-2 history from snapshot rows ``(key, batch_date, tracked...)``.

    ``batches`` holds, per key, the snapshot row of every load date on which the
    key was present (dates on which it is unchanged may be left out).  A batch
    holding the same key twice fails the job.
    """
    key, tracked = dim.key, dim.tracked
    rows = _guard_unique(batches.select(key, batch_col, *tracked), key, [key, batch_col],
                         f"{dim.table}: batch holds a key twice: ")
    by_key = Window.partitionBy(key).orderBy(batch_col)
    prev = rows.select(key, batch_col, *tracked,
                       F.lag(F.lit(1)).over(by_key).alias("_has_prev"),
                       *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in tracked])
    changed = F.col("_has_prev").isNull() | ~_unchanged(tracked, "", "_prev_")
    versions = prev.filter(changed).withColumn("effective_from", batch_time(batch_col))
    nxt = F.lead("effective_from").over(Window.partitionBy(key).orderBy("effective_from"))
    out = (versions
           .withColumn("effective_to", F.coalesce(nxt, open_end()))
           .withColumn("deleted_flg", F.when(nxt.isNull(), F.lit(0)).otherwise(F.lit(1)).cast("int")))
    return out.select(stable_uuid(dim.table, key, "effective_from").alias("uuid"), key, *tracked,
                      "effective_from", "effective_to", "deleted_flg").select(*dim.columns)


def merge_batch(stored: DataFrame, batch: DataFrame, dim: Dimension, batch_ts: dt.datetime) -> DataFrame:
    """Apply one snapshot batch (one row per key) to a stored dimension.

    Returns the complete new dimension: history rows unchanged, current rows
    kept or closed, and new versions opened at ``batch_ts``.  A batch with a
    repeated key, or a change whose ``batch_ts`` is not after the current
    version's ``effective_from``, fails the job.
    """
    key, tracked = dim.key, dim.tracked
    ts = F.lit(batch_ts).cast("timestamp_ntz")
    incoming = _guard_unique(batch.select(key, *tracked), key, [key],
                             f"{dim.table}: batch holds a key twice: ")
    history = stored.filter(F.col("deleted_flg") != 0)
    current = stored.filter(F.col("deleted_flg") == 0)

    c = current.select(*[F.col(x).alias(f"c_{x}") for x in current.columns], F.lit(True).alias("c_in"))
    b = incoming.select(*[F.col(x).alias(f"b_{x}") for x in incoming.columns], F.lit(True).alias("b_in"))
    joined = c.join(b, F.col(f"c_{key}") == F.col(f"b_{key}"), "full_outer")
    c_in = F.col("c_in").isNotNull()
    b_in = F.col("b_in").isNotNull()
    changed = c_in & b_in & ~_unchanged(tracked, "c_", "b_")
    too_early = changed & (ts <= F.col("c_effective_from"))
    close_to = F.when(too_early, F.raise_error(F.concat(
        F.lit(f"{dim.table}: batch time not after current version of "), F.col(f"c_{key}").cast("string")))
        .cast("timestamp_ntz")).when(changed, ts).otherwise(F.col("c_effective_to"))

    kept = F.struct(F.col("c_uuid").alias("uuid"), F.col(f"c_{key}").alias(key),
                    *[F.col(f"c_{t}").alias(t) for t in tracked],
                    F.col("c_effective_from").alias("effective_from"), close_to.alias("effective_to"),
                    F.when(changed, F.lit(1)).otherwise(F.col("c_deleted_flg")).cast("int").alias("deleted_flg"))
    opened = F.struct(stable_uuid(dim.table, F.col(f"b_{key}"), ts).alias("uuid"),
                      F.col(f"b_{key}").alias(key), *[F.col(f"b_{t}").alias(t) for t in tracked],
                      ts.alias("effective_from"), open_end().alias("effective_to"),
                      F.lit(0).cast("int").alias("deleted_flg"))
    rows = F.array(F.when(c_in, kept), F.when(b_in & (~c_in | changed), opened))
    merged = (joined.select(F.explode(rows).alias("v")).filter(F.col("v").isNotNull()).select("v.*"))
    return history.select(*dim.columns).unionByName(merged.select(*dim.columns))


def insert_batches(stored: DataFrame, batches: DataFrame, dim: Dimension, before: dt.datetime) -> DataFrame:
    """Correct a history for a batch that comes between those already applied to it.

    ``batches`` holds, for the keys that the late batch changes and for no others,
    their rows ``(key, batch_date, tracked...)`` in that batch and in every applied
    one after it.  Each of these keys keeps its history up to ``before``, the time of
    the batch ahead of the late one, and gets the rest from its rows.
    """
    key, tracked = dim.key, dim.tracked
    changed = batches.select(key).distinct()
    known = as_loaded(stored.join(changed, key, "left_semi"), before)
    last = current_versions(known).select(key, F.date_sub(F.to_date("effective_from"), 1).alias("batch_date"), *tracked)
    rebuilt = history_from_batches(last.unionByName(batches.select(key, "batch_date", *tracked)), dim)
    kept = stored.join(changed, key, "left_anti").unionByName(known.filter(F.col("deleted_flg") != 0))
    return kept.select(*dim.columns).unionByName(rebuilt)


def current_versions(dim_df: DataFrame) -> DataFrame:
    """Versions still in force (deleted_flg 0)."""
    return dim_df.filter(F.col("deleted_flg") == 0)


def versions_as_of(dim_df: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each key valid at ``moment`` (half-open intervals)."""
    m = F.lit(moment).cast("timestamp_ntz")
    return dim_df.filter((F.col("effective_from") <= m) & (m < F.col("effective_to")))


def as_loaded(dim_df: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """The dimension as it stood once the batch of ``batch_ts`` was applied."""
    ts = F.lit(batch_ts).cast("timestamp_ntz")
    closed = F.col("effective_to") <= ts
    return (dim_df.filter(F.col("effective_from") <= ts)
            .withColumn("deleted_flg", F.when(closed, F.col("deleted_flg")).otherwise(F.lit(0)).cast("int"))
            .withColumn("effective_to", F.when(closed, F.col("effective_to")).otherwise(open_end())))


def consecutive_versions(dim_df: DataFrame, dim: Dimension) -> DataFrame:
    """Each version next to its predecessor's tracked values (``prev_*``), ordered by effective_from."""
    w = Window.partitionBy(dim.key).orderBy("effective_from")
    return dim_df.select("*", F.lag(F.lit(1)).over(w).alias("has_prev"),
                         *[F.lag(c).over(w).alias(f"prev_{c}") for c in dim.tracked])
