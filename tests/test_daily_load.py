"""The daily load: incremental dates equal the bulk jobs, re-runs and restarts change nothing."""
import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import facts
from ledgerlens.plans import daily
from ledgerlens.plans.model import Warehouse
from ledgerlens.plans.store import Store
from ledgerlens.sources.feeds import load_raw_tables

DATES = [dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)]


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def contents(store):
    tables = daily.warehouse_tables(store)
    return {name: bag(df.drop("report_id") if name == "rep_fraud" else df) for name, df in tables.items()}


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    raw = load_raw_tables(spark, sf001)
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    for d in DATES:
        daily.daily_load(spark, raw, store, d)
    return raw, store


def test_dates_equal_bulk_history(spark, loaded):
    raw, store = loaded
    bulk = Warehouse(raw, DATES[0], DATES[-1])
    tables = daily.warehouse_tables(store)
    for name, want in [("dim_terminals", bulk.dim_terminals), ("dim_clients", bulk.dim_clients),
                       ("dim_accounts", bulk.dim_accounts), ("dim_cards", bulk.dim_cards),
                       ("fact_passport_blacklist", bulk.fact_blacklist)]:
        assert bag(tables[name].select(*want.columns)) == bag(want), name
    staged = bulk.staged_transactions.filter(F.col("load_date") <= F.lit(DATES[-1]))
    assert bag(tables["fact_transactions"]) == bag(facts.fact_transactions(staged, bulk.dim_cards))
    counts = {r["table_name"]: r["row_count"] for r in daily.table_counts(store).collect()}
    assert counts == {name: df.count() for name, df in tables.items()}


def test_rerun_changes_nothing(spark, loaded):
    raw, store = loaded
    before = contents(store)
    daily.daily_load(spark, raw, store, DATES[-1])
    assert contents(store) == before


@pytest.mark.parametrize("step", ["staging", "dim_clients", "facts", "report"])
def test_restart_after_stop_reaches_same_state(spark, loaded, step):
    raw, store = loaded
    before = contents(store)
    with pytest.raises(daily.StoppedAfter):
        daily.daily_load(spark, raw, store, DATES[-1], stop_after=step)
    daily.daily_load(spark, raw, store, DATES[-1])
    assert contents(store) == before


def test_missing_drop_fails_naming_feed(spark, sf001, tmp_path):
    raw = load_raw_tables(spark, sf001)
    store = Store(spark, str(tmp_path))
    with pytest.raises(Exception, match="transactions"):
        daily.daily_load(spark, raw, store, dt.date(2021, 4, 2))


def test_initial_load_equals_dates_one_by_one(spark, loaded, tmp_path_factory):
    raw, store = loaded
    at_once = Store(spark, str(tmp_path_factory.mktemp("at-once")))
    daily.initial_load(spark, raw, at_once, DATES[0], DATES[-1])
    assert contents(at_once) == contents(store)
    one_by_one, together = (bag(s.read_partitions("constraint_findings", "load_date", daily.FINDINGS)) for s in (store, at_once))
    assert {row[-1] for row in together} == set(DATES) and together == one_by_one


def test_partitions_written_together(spark, tmp_path):
    store, schema = Store(spark, str(tmp_path)), "n int, load_date date"
    rows = spark.createDataFrame([(1, DATES[0]), (2, DATES[2]), (3, dt.date(2021, 4, 1))], schema)
    store.write_partition("t", "load_date", "2021-03-02", rows)
    store.write_partitions("t", "load_date", [d.isoformat() for d in DATES], rows)
    assert store.partitions("t", "load_date") == [d.isoformat() for d in DATES]
    assert bag(store.read_partitions("t", "load_date", rows.schema)) == {(1, DATES[0]): 1, (2, DATES[2]): 1}
