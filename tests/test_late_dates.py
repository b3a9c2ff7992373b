"""Loading a date after later ones, undoing loads and earlier states of the warehouse."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import daily
from ledgerlens.plans.model import card_batches
from ledgerlens.operators import scd2
from ledgerlens.plans.store import Store
from ledgerlens.schemas import CARDS, REP_FRAUD
from ledgerlens.sources.feeds import load_raw_tables
from test_daily_load import bag, contents

DATES = [dt.date(2021, 3, d) for d in (1, 2, 3, 4)]
SIDE_TABLES = {"quarantine_transactions": daily.QUARANTINE, "constraint_findings": daily.FINDINGS,
               "unknown_card_transactions": daily.UNKNOWN_CARD_TRANSACTIONS}


def everything(store):
    side = {t: bag(store.read_partitions(t, "load_date", schema)) for t, schema in SIDE_TABLES.items()}
    return contents(store) | side


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return load_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def in_order(spark, raw, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("in-order")))
    daily.initial_load(spark, raw, store, DATES[0], DATES[-1])
    return store


def test_earlier_reports_follow_from_the_newest_history(in_order):
    for d in DATES:
        stored = in_order.read_partition("rep_fraud", "report_dt", d.isoformat(), REP_FRAUD)
        assert bag(daily.report_for(in_order, d)[0].drop("report_id")) == bag(stored.drop("report_id"))


@pytest.mark.parametrize("missed", [DATES[1], DATES[0]])
def test_missed_date_reaches_the_state_of_loading_in_order(spark, raw, in_order, tmp_path, missed):
    store = Store(spark, str(tmp_path))
    for d in DATES:
        if d != missed:
            daily.daily_load(spark, raw, store, d)
    assert contents(store) != contents(in_order)
    daily.daily_load(spark, raw, store, missed)
    assert everything(store) == everything(in_order)
    daily.daily_load(spark, raw, store, missed)
    assert everything(store) == everything(in_order)


def test_roll_back_and_go_on(spark, raw, in_order, tmp_path):
    store, short = Store(spark, str(tmp_path / "all")), Store(spark, str(tmp_path / "short"))
    daily.initial_load(spark, raw, store, DATES[0], DATES[-1])
    daily.initial_load(spark, raw, short, DATES[0], DATES[2])
    for _ in range(2):
        daily.roll_back(store, DATES[2])
        assert everything(store) == everything(short)
    daily.daily_load(spark, raw, store, DATES[3])
    assert everything(store) == everything(in_order)


def test_inserted_batch_equals_history_of_all(spark):
    # Made-up snapshots: key a changes back, b is absent for a while, c is new in the late batch, d never changes.
    values = {"a": ["1", "2", "1", "1"], "b": ["1", "2", None, "1"], "c": [None, "5", None, "5"], "d": ["7"] * 4}
    rows = [(k, d, v) for k, found in values.items() for d, v in zip(DATES, found) if v]
    batches = spark.createDataFrame(rows, "card_num string, batch_date date, account_id string")
    late = F.col("batch_date") == F.lit(DATES[1])
    stored = scd2.history_from_batches(batches.filter(~late), CARDS)
    changed = batches.filter((F.col("batch_date") >= F.lit(DATES[1])) & (F.col("card_num") != "d"))
    fixed = scd2.insert_batches(stored, changed, CARDS, dt.datetime(2021, 3, 2))
    assert bag(fixed) == bag(scd2.history_from_batches(batches, CARDS))


def test_card_number_stored_twice_fails(spark):
    # A made-up card whose number comes with and without padding, from different days.
    rows = [("K1 ", "A1", dt.datetime(2021, 2, 1), None), ("K1", "A2", dt.datetime(2021, 3, 5), None)]
    cards = spark.createDataFrame(rows, "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz")
    batches = card_batches(cards, dt.date(2021, 3, 1), dt.date(2021, 3, 30))
    with pytest.raises(Exception, match="holds a key twice"):
        scd2.history_from_batches(batches, CARDS).collect()
