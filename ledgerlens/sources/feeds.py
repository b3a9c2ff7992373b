"""Typed views of the daily drops and loading of the six raw tables.

The drops arrive as rows that still carry their file name and line number;
the load date is always taken from the file name, never from the contents.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.parsing import load_date_from_file_name, parse_amount, parse_transaction_time
from ledgerlens.schemas import FEED_TEMPLATES, FIRST_LOAD_DATE, LAST_LOAD_DATE, STAMP_FORMAT, TXN_LINES

RAW_TABLES = ("txn_feed", "terminal_feed", "blacklist_feed", "info_clients", "info_accounts", "info_cards")


@dataclass(frozen=True)
class RawTables:
    """The six inputs of the warehouse as DataFrames."""

    txn_feed: DataFrame
    terminal_feed: DataFrame
    blacklist_feed: DataFrame
    info_clients: DataFrame
    info_accounts: DataFrame
    info_cards: DataFrame


def load_raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """Read the six raw tables stored as ``<base_dir>/<name>.parquet``."""
    base = base_dir.rstrip("/")
    return RawTables(**{name: spark.read.parquet(f"{base}/{name}.parquet") for name in RAW_TABLES})


def load_dates(first: dt.date = FIRST_LOAD_DATE, last: dt.date = LAST_LOAD_DATE) -> list[dt.date]:
    """Every date from ``first`` to ``last`` inclusive."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def as_date(value: dt.date | str) -> dt.date:
    """Accept an ISO date string or a date; a malformed string raises."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def drop_file_name(feed: str, load_date: dt.date | str) -> str:
    """File name of one feed's drop for a load date, from the feed's template."""
    return FEED_TEMPLATES[feed].format(stamp=as_date(load_date).strftime(STAMP_FORMAT))


def read_transaction_lines(txn_feed: DataFrame) -> DataFrame:
    """One typed row per drop line; unparsable values become null, no line is dropped."""
    return txn_feed.select(
        load_date_from_file_name("file_name").alias("load_date"),
        F.col("file_name"),
        F.col("line_no").cast("bigint"),
        F.col("transaction_id").cast("bigint"),
        parse_transaction_time("transaction_date").alias("transaction_date"),
        parse_amount("amount").alias("amount"),
        F.col("card_num"),
        F.col("oper_type"),
        F.col("oper_result"),
        F.col("terminal").alias("terminal_id"),
    )


def read_terminal_rows(terminal_feed: DataFrame) -> DataFrame:
    """Terminal snapshot rows with their load date; values copied unchanged."""
    return terminal_feed.select(
        load_date_from_file_name("file_name").alias("load_date"),
        "file_name", F.col("line_no").cast("bigint"),
        "terminal_id", "terminal_type", "terminal_city", "terminal_address")


def read_blacklist_rows(blacklist_feed: DataFrame) -> DataFrame:
    """Blacklist rows with their load date; the listing date becomes blacklist_date."""
    return blacklist_feed.select(
        load_date_from_file_name("file_name").alias("load_date"),
        "file_name", F.col("line_no").cast("bigint"),
        F.col("date").cast("date").alias("blacklist_date"), "passport")


def rows_of_date(rows: DataFrame, load_date: dt.date | str, feed: str) -> DataFrame:
    """Rows of one date's drop, selected by file name so the filter reaches the scan."""
    return rows.filter(F.col("file_name") == drop_file_name(feed, load_date))


def dated_drop_counts(spark: SparkSession, feeds: dict[str, DataFrame],
                      dates: Iterable[dt.date | str] | None = None) -> DataFrame:
    """Line count of each requested date's three drops, failing on a missing one.

    ``feeds`` maps feed name ('transactions', 'terminals', 'passport_blacklist')
    to its raw rows.  Only the requested files are scanned: the file-name
    predicate is pushed into the scan.  A requested file without rows makes the
    job fail with an error naming the feed and the date when it runs.
    """
    wanted = sorted({as_date(d) for d in (dates if dates is not None else load_dates())})
    expected = spark.createDataFrame(
        [(feed, d, drop_file_name(feed, d)) for feed in FEED_TEMPLATES for d in wanted],
        "feed string, load_date date, file_name string")
    counted = None
    for feed, rows in feeds.items():
        names = [drop_file_name(feed, d) for d in wanted]
        part = (rows.filter(F.col("file_name").isin(names))
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
        counted = part if counted is None else counted.unionByName(part)
    joined = expected.join(counted, "file_name", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    absent = F.when(lines == 0, F.concat(F.lit("feed "), F.col("feed"), F.lit(" for load date "),
                                         F.col("load_date").cast("string"), F.lit(" ("), F.col("file_name"), F.lit(")")))
    # Three rows per date: each learns of all missing drops, so that the error names them all.
    checked = joined.withColumn("absent", F.sort_array(F.collect_list(absent).over(Window.partitionBy())))
    error = F.raise_error(F.concat(F.lit("missing drop: "), F.array_join("absent", ", "))).cast("boolean")
    # In a filter, the check also runs when nobody reads the counts.
    present = F.when(F.size("absent") > 0, error).otherwise(F.lit(True))
    return checked.filter(present).select("feed", "load_date", lines.alias("lines"))


__all__ = [
    "RawTables", "load_raw_tables", "load_dates", "as_date", "drop_file_name",
    "read_transaction_lines", "read_terminal_rows", "read_blacklist_rows",
    "rows_of_date", "dated_drop_counts", "TXN_LINES",
]
