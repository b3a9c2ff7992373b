"""Name formatting used by the fraud report."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def short_name(last: str = "last_name", first: str = "first_name") -> Column:
    """'last first'; null when either part is null."""
    return F.concat(F.col(last), F.lit(" "), F.col(first))


def full_name(last: str = "last_name", first: str = "first_name",
              middle: str = "patronymic") -> Column:
    """Three parts, nulls as '', always joined by two single spaces, never trimmed."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in (last, first, middle)])
