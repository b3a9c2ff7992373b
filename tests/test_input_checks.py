"""Errors in the inputs stop a job even when only its rows are counted; values must match their form exactly."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_transaction_time
from ledgerlens.operators import scd2
from ledgerlens.operators.components import connected_components
from ledgerlens.plans.model import Warehouse
from ledgerlens.schemas import CARDS
from ledgerlens.sources.feeds import RawTables, dated_drop_counts


def test_trailing_line_breaks_are_invalid(spark):
    row = spark.createDataFrame([("1500\n", "2021-03-01 10:00:00\n")], "a string, t string").select(
        parse_amount("a").alias("a"), parse_transaction_time("t").alias("t")).first()
    assert row.a is None and row.t is None


def test_missing_drop_fails_a_count(spark):
    none = spark.createDataFrame([], "file_name string")
    feeds = {"transactions": none, "terminals": none, "passport_blacklist": none}
    with pytest.raises(Exception, match="missing drop"):
        dated_drop_counts(spark, feeds, ["2021-03-01"]).count()


def test_repeated_key_in_a_batch_fails_a_count(spark):
    batch = spark.createDataFrame([("K1", dt.date(2021, 3, 1), "A"), ("K1", dt.date(2021, 3, 1), "B")],
                                  "card_num string, batch_date date, account_id string")
    with pytest.raises(Exception, match="holds a key twice"):
        scd2.history_from_batches(batch, CARDS).count()


def test_blacklist_takes_later_months(spark):
    feed = spark.createDataFrame([("passport_blacklist_05042021.xlsx", 2, dt.date(2021, 4, 1), "1234 567890")],
                                 "file_name string, line_no bigint, date date, passport string")
    raw = RawTables(None, None, feed, None, None, None)
    assert [r.passport for r in Warehouse(raw).fact_blacklist.collect()] == ["1234 567890"]
    assert Warehouse(raw, dt.date(2021, 3, 1), dt.date(2021, 3, 30)).fact_blacklist.count() == 0


def test_connected_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
