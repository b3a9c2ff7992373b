"""Deterministic surrogate keys and time arithmetic on timestamps without zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def stable_uuid(namespace: str, *parts: Column | str) -> Column:
    """UUID-shaped md5 of a namespace and key parts.

    Unlike ``uuid()`` the value is the same when a task is retried or a load is
    re-run, so rewritten rows keep their ids.  Null parts are encoded
    distinctly from empty strings.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    encoded = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]
    h = F.md5(F.concat_ws("\u0001", F.lit(namespace), *encoded))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 for a TIMESTAMP_NTZ value.

    ``unix_micros`` and casts to long reject TIMESTAMP_NTZ, so the difference
    is taken with ``timestampdiff``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def epoch_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 for a TIMESTAMP_NTZ column."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
