"""Parsing of drop text into typed values, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerlens.schemas import AMOUNT_STAGE

# Leading/trailing white space as Python's str.strip() sees it: Unicode
# white space plus the ASCII file/group/record/unit separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_date_from_file_name(file_name: Column | str) -> Column:
    """The ddMMyyyy stamp before the extension of a drop file name, as a date."""
    stamp = F.regexp_extract(_col(file_name), r"_(\d{8})\.[^._]+$", 1)
    iso = F.concat_ws("-", F.substring(stamp, 5, 4), F.substring(stamp, 3, 2), F.substring(stamp, 1, 2))
    return F.when(F.length(stamp) == 8, iso.try_cast("date"))


def parse_transaction_time(text: Column | str) -> Column:
    """Timestamp without time zone for text of exactly ``yyyy-MM-dd HH:mm:ss``.

    Other shapes give null, and so do impossible dates such as 30 February:
    the shape is checked first, then ``try_cast`` validates the calendar.
    No session time zone is involved.
    """
    s = _col(text)
    return F.when(s.rlike(_TS_SHAPE), s.try_cast("timestamp_ntz"))


def parse_amount(text: Column | str) -> Column:
    """Decimal-comma amount to ``decimal(10,2)``, rounded half up; null when invalid.

    The first comma becomes a point.  The result must be a plain decimal
    (optional minus, digits, optional point and digits) whose value rounded to
    cents has at most 8 integer digits.  Only the first three fraction digits
    decide half-up rounding to two places, so the fraction is cut to three
    digits before the cast; this keeps arbitrarily long inputs exact.
    """
    s = F.regexp_replace(_col(text), r"^([^,]*),", "$1.")
    cut = F.regexp_replace(s, r"(\.\d{3})\d+\z", "$1")
    cents = F.round(cut.try_cast("decimal(38,3)"), 2)
    ok = s.rlike(_PLAIN_DECIMAL) & (F.abs(cents) < F.lit(100000000))
    return F.when(ok, cents.cast(AMOUNT_STAGE))


def strip_text(text: Column | str) -> Column:
    """Null or '' gives null; otherwise edge white space is removed ('  ' gives '')."""
    s = _col(text)
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(s, _EDGE_SPACE, ""))
