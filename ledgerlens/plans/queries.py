"""Named jobs over a directory of raw tables.

Each function takes a session and the directory holding the six raw tables
(``txn_feed``, ``terminal_feed``, ``blacklist_feed``, ``info_clients``,
``info_accounts``, ``info_cards`` as ``<name>.parquet``) and returns the
result DataFrame.  Parameters default to the shipped configuration: load
dates 2021-03-01 to 2021-03-30, run date 2021-03-30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.ids import stable_uuid
from ledgerlens.operators import  checks, facts, rules, scd2, staging
from ledgerlens.plans import daily
from ledgerlens.plans.model import Warehouse, valid_account_rows
from ledgerlens.plans.store import Store
from ledgerlens.schemas import (ACCOUNTS, CARDS, CLIENTS, DIM_ACCOUNTS, FIRST_LOAD_DATE, LAST_LOAD_DATE, QUARANTINE,
                                STG_ACCOUNTS, TERMINALS)
from ledgerlens.session import materialize, shared_scratch_dir
from ledgerlens.sources.feeds import (as_date, dated_drop_counts, load_dates, load_raw_tables, read_blacklist_rows,
                                      read_terminal_rows, read_transaction_lines, rows_of_date)

RUN_DATE = LAST_LOAD_DATE
AS_OF_MOMENT = dt.datetime(2021, 3, 15, 12, 0, 0)


def warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    return Warehouse(load_raw_tables(spark, sf_dir))


def warehouse_for_rules(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse with its transactions written once, as each of several rules would otherwise stage them again."""
    w = warehouse(spark, sf_dir)
    w.fact_transactions = materialize(w.fact_transactions.select(*rules.FACT_COLUMNS), "fact")
    return w


# Drops ----------------------------------------------------------------------

def read_transaction_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every transaction drop line, typed, with its load date."""
    return warehouse(spark, sf_dir).txn_lines


def read_terminal_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every terminal snapshot row with its load date."""
    return warehouse(spark, sf_dir).terminal_rows


def read_blacklist_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passport blacklist row with its load date."""
    return warehouse(spark, sf_dir).blacklist_rows


def read_dated_drops(spark: SparkSession, sf_dir: str, dates=None) -> DataFrame:
    """Line counts of the three drops of each requested date; a missing drop fails the job."""
    raw = load_raw_tables(spark, sf_dir)
    feeds = {"transactions": raw.txn_feed, "terminals": raw.terminal_feed,
             "passport_blacklist": raw.blacklist_feed}
    return dated_drop_counts(spark, feeds, dates)


# Staging ----------------------------------------------------------------------

def stage_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One staged row per transaction id over all drops, first valid line winning."""
    return warehouse(spark, sf_dir).staged_transactions


def quarantine_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected transaction line with the first reason that applies."""
    return warehouse(spark, sf_dir).quarantined_transactions


def stage_terminals(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """One date's terminal snapshot, one valid row per terminal."""
    raw = load_raw_tables(spark, sf_dir)
    rows = read_terminal_rows(rows_of_date(raw.terminal_feed, load_date, "terminals"))
    return staging.stage_terminals(rows)


def stage_blacklist(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """One date's passport blacklist, one valid row per passport text."""
    raw = load_raw_tables(spark, sf_dir)
    rows = read_blacklist_rows(rows_of_date(raw.blacklist_feed, load_date, "passport_blacklist"))
    return staging.stage_blacklist(rows)


def stage_clients(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """The client snapshot of a load date with stripped passports."""
    return staging.stage_clients(load_raw_tables(spark, sf_dir).info_clients, load_date)


def stage_accounts(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """The account snapshot of a load date under warehouse names."""
    return staging.stage_accounts(load_raw_tables(spark, sf_dir).info_accounts, load_date)


def stage_cards(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """The card snapshot of a load date with stripped card numbers."""
    return staging.stage_cards(load_raw_tables(spark, sf_dir).info_cards, load_date)


# History ----------------------------------------------------------------------

def scd2_terminals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of terminals over the daily snapshots."""
    return warehouse(spark, sf_dir).dim_terminals


def scd2_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of clients over the daily operational snapshots."""
    return warehouse(spark, sf_dir).dim_clients


def scd2_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of accounts over the daily operational snapshots."""
    return warehouse(spark, sf_dir).dim_accounts


def scd2_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of cards over the daily operational snapshots."""
    return warehouse(spark, sf_dir).dim_cards


def dim_clients_as_of(spark: SparkSession, sf_dir: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """The client version valid at ``moment``."""
    v = scd2.versions_as_of(warehouse(spark, sf_dir).dim_clients, moment)
    return v.select("client_id", *CLIENTS.tracked, "effective_from")


def _dims(w: Warehouse) -> dict:
    return {"dim_terminals": (w.dim_terminals, TERMINALS), "dim_clients": (w.dim_clients, CLIENTS),
            "dim_accounts": (w.dim_accounts, ACCOUNTS), "dim_cards": (w.dim_cards, CARDS)}


def check_dimension_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consistency problems of the four histories; none for a correct load."""
    return checks.history_findings(_dims(warehouse(spark, sf_dir)))


def check_flag_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions with a deleted flag outside 0/1; none for a correct load."""
    return checks.flag_domain_findings(_dims(warehouse(spark, sf_dir)))


# Facts ----------------------------------------------------------------------

def fact_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged transactions with a card known by their load date; no staged rows or no cards at all is an error."""
    w = warehouse(spark, sf_dir)
    for name, rows in {"staging": w.txn_lines, "the card dimension": w.dim_cards}.items():
        if rows.isEmpty():
            raise RuntimeError(f"{name} is empty")
    return w.fact_transactions


def unknown_card_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged transactions left out of the fact because the card was unknown."""
    return warehouse(spark, sf_dir).unknown_card_transactions


def fact_blacklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blacklisted passports, first listing winning."""
    return warehouse(spark, sf_dir).fact_blacklist


def upsert_blacklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blacklisted passports, last listing's date winning, with first and last load dates."""
    return facts.blacklist_upserts(warehouse(spark, sf_dir).staged_blacklists)


def enrich_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact transactions with current card, account and client details."""
    e = warehouse(spark, sf_dir).enriched
    return e.select("transaction_id", "transaction_date", "amount", "card_num", "terminal_id", "oper_type",
                    "oper_result", "account_id", "account_valid_to", "client_id", *rules.CLIENT_COLUMNS)


# Rules ----------------------------------------------------------------------

def fraud_passport(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Transactions of clients with a blacklisted or expired passport."""
    return rules.event_columns(warehouse(spark, sf_dir).passport_hits(as_date(as_of)))


def fraud_passport_literal(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The passport rule as originally written: any passport flags, all versions joined."""
    return rules.event_columns(warehouse(spark, sf_dir).passport_hits(as_date(as_of), literal=True))


def fraud_contract(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Transactions on accounts whose contract ended before the run date."""
    return rules.event_columns(warehouse(spark, sf_dir).contract_hits(as_date(as_of)))


def fraud_contract_literal(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The contract rule over every dimension version."""
    return rules.event_columns(warehouse(spark, sf_dir).contract_hits(as_date(as_of), literal=True))


def fraud_guessing(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Third of three falling amounts on a card, followed by a success."""
    return rules.event_columns(warehouse(spark, sf_dir).guessing_hits(as_date(as_of)))


def fraud_guessing_literal(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The guessing rule as originally written: one sequence across cards."""
    return rules.event_columns(warehouse(spark, sf_dir).guessing_hits(as_date(as_of), literal=True))


def fraud_cities(spark: SparkSession, sf_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Pairs of a client's operations in different cities within an hour."""
    return warehouse(spark, sf_dir).cities_hits(as_date(as_of)).select(*rules.CITIES_COLUMNS)


def _default_rules(w: Warehouse, as_of: dt.date) -> list[DataFrame]:
    return [rules.passport_and_contract(w.enriched, as_of), w.guessing_hits(as_of)]


# Card, terminal and client activity ---------------------------------------------


# Feed analyses ----------------------------------------------------------------


# Constraint checks for one load date ------------------------------------------------

class DayInputs:
    """The inputs of one load date as the checks see them."""

    def __init__(self, spark: SparkSession, sf_dir: str, load_date):
        raw = load_raw_tables(spark, sf_dir)
        d = as_date(load_date)
        self.txn_lines = read_transaction_lines(rows_of_date(raw.txn_feed, d, "transactions"))
        self.terminal_rows = read_terminal_rows(rows_of_date(raw.terminal_feed, d, "terminals"))
        self.blacklist_rows = read_blacklist_rows(rows_of_date(raw.blacklist_feed, d, "passport_blacklist"))
        self.clients = staging.stage_clients(raw.info_clients, d)
        self.accounts = staging.stage_accounts(raw.info_accounts, d)
        self.cards = staging.stage_cards(raw.info_cards, d, keep_stored=True)

    def not_null(self) -> DataFrame:
        return checks.not_null_findings(self.txn_lines, self.terminal_rows, self.blacklist_rows,
                                        self.accounts, self.cards)

    def unique(self) -> DataFrame:
        return checks.unique_key_findings(self.txn_lines, self.terminal_rows, self.blacklist_rows,
                                          self.clients, self.cards)

    def lengths(self) -> DataFrame:
        return checks.length_limit_findings(self.txn_lines, self.terminal_rows, self.blacklist_rows,
                                            self.clients, self.accounts, self.cards)

    def references(self) -> DataFrame:
        return checks.reference_findings(self.cards, self.accounts)

    def summary(self) -> DataFrame:
        return checks.constraint_summary(self.not_null(), self.unique(), self.lengths(), self.references())


def check_not_null(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """Missing required values in one date's inputs."""
    return DayInputs(spark, sf_dir, load_date).not_null()


def check_unique_keys(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """Repeated key or unique values in one date's inputs."""
    return DayInputs(spark, sf_dir, load_date).unique()


def check_references(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """Staged cards pointing at an account that is not staged."""
    return DayInputs(spark, sf_dir, load_date).references()


def check_lengths(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """Text longer than the declared limits in one date's inputs."""
    return DayInputs(spark, sf_dir, load_date).lengths()


def check_constraints(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """Finding counts per table, rule and column for one date."""
    return DayInputs(spark, sf_dir, load_date).summary()


def check_stored_keys(spark: SparkSession, sf_dir: str, load_date=RUN_DATE) -> DataFrame:
    """Transaction ids and passports in one date's files that earlier loads have stored.

    Only lines that share an id with the date's files are staged for this.
    """
    raw, day = load_raw_tables(spark, sf_dir), DayInputs(spark, sf_dir, load_date)
    earlier = F.col("load_date") < F.lit(as_date(load_date))
    ids, passports = day.txn_lines.select("transaction_id").distinct(), day.blacklist_rows.select("passport").distinct()
    lines = read_transaction_lines(raw.txn_feed).filter(earlier).join(ids, "transaction_id", "left_semi")
    listed = read_blacklist_rows(raw.blacklist_feed).filter(earlier).join(passports, "passport", "left_semi")
    return checks.stored_key_findings(
        day.txn_lines, staging.stage_transactions(lines), "txn_feed", "transaction_id", "transaction_id").unionByName(
        checks.stored_key_findings(day.blacklist_rows, facts.first_listings(staging.stage_blacklist(listed)),
                                   "blacklist_feed", "passport", "passport"))


# Daily load ------------------------------------------------------------------

FIRST_DATE = FIRST_LOAD_DATE


def _fresh_store(spark: SparkSession) -> Store:
    return Store(spark, shared_scratch_dir(spark, "warehouse"))


def _load_through(spark: SparkSession, raw, store: Store, last: dt.date) -> None:
    """Bring an empty warehouse to the state after ``last``."""
    if last >= FIRST_LOAD_DATE:
        daily.initial_load(spark, raw, store, FIRST_LOAD_DATE, last)


def daily_load(spark: SparkSession, sf_dir: str, load_date=FIRST_DATE) -> DataFrame:
    """Load every date before ``load_date`` in order, then ``load_date``; warehouse row counts."""
    raw, store, d = load_raw_tables(spark, sf_dir), _fresh_store(spark), as_date(load_date)
    _load_through(spark, raw, store, d - dt.timedelta(days=1))
    daily.daily_load(spark, raw, store, d)
    return daily.table_counts(store)


def backfill_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all thirty dates in order from an empty warehouse; warehouse row counts."""
    raw, store = load_raw_tables(spark, sf_dir), _fresh_store(spark)
    _load_through(spark, raw, store, LAST_LOAD_DATE)
    return daily.table_counts(store)


def rerun_load_date(spark: SparkSession, sf_dir: str, load_date=LAST_LOAD_DATE) -> DataFrame:
    """Backfill, then load the last date again; the counts do not change."""
    raw, store = load_raw_tables(spark, sf_dir), _fresh_store(spark)
    _load_through(spark, raw, store, LAST_LOAD_DATE)
    daily.daily_load(spark, raw, store, as_date(load_date))
    return daily.table_counts(store)


def restart_after_stop(spark: SparkSession, sf_dir: str, load_date=LAST_LOAD_DATE,
                       stop_after: str = "dim_accounts") -> DataFrame:
    """Load up to the date before, stop the date's load after one step, start it again."""
    raw, store, d = load_raw_tables(spark, sf_dir), _fresh_store(spark), as_date(load_date)
    _load_through(spark, raw, store, d - dt.timedelta(days=1))
    try:
        daily.daily_load(spark, raw, store, d, stop_after=stop_after)
    except daily.StoppedAfter:
        pass
    daily.daily_load(spark, raw, store, d)
    return daily.table_counts(store)


def _counts_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.withColumnRenamed("row_count", "rows_after"), "table_name")


def load_missed_date(spark: SparkSession, sf_dir: str, missed=LAST_LOAD_DATE - dt.timedelta(days=1)) -> DataFrame:
    """Load all dates but one, then that one; row counts per warehouse table before and after its load."""
    raw, store, m = load_raw_tables(spark, sf_dir), _fresh_store(spark), as_date(missed)
    _load_through(spark, raw, store, m - dt.timedelta(days=1))
    for d in load_dates(m + dt.timedelta(days=1), LAST_LOAD_DATE) if m < LAST_LOAD_DATE else []:
        daily.daily_load(spark, raw, store, d)
    before = daily.table_counts(store)
    daily.daily_load(spark, raw, store, m)
    return _counts_before_and_after(before, daily.table_counts(store))


def roll_back_loads(spark: SparkSession, sf_dir: str, last_kept="2021-03-15") -> DataFrame:
    """Load all dates, then undo those after ``last_kept``; row counts per warehouse table before and after."""
    raw, store = load_raw_tables(spark, sf_dir), _fresh_store(spark)
    _load_through(spark, raw, store, LAST_LOAD_DATE)
    before = daily.table_counts(store)
    daily.roll_back(store, as_date(last_kept))
    return _counts_before_and_after(before, daily.table_counts(store))


def _staging_counts(store: Store, tables: list[str], extra: dict[str, DataFrame]) -> DataFrame:
    frames = {t: store.read_snapshot(t, daily.STAGING_TABLES[t]) for t in tables}
    frames.update(extra)
    out = None
    for name, df in frames.items():
        part = df.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def stage_daily_drops(spark: SparkSession, sf_dir: str, load_date=FIRST_DATE) -> DataFrame:
    """Stage one date's three drops after loading every earlier date; staging row counts."""
    raw, store, d = load_raw_tables(spark, sf_dir), _fresh_store(spark), as_date(load_date)
    _load_through(spark, raw, store, d - dt.timedelta(days=1))
    daily.create_tables(store)
    daily.stage_drops(spark, raw, store, d)
    quarantine = store.read_partitions("quarantine_transactions", "load_date", QUARANTINE,
                                       upto=d.isoformat(), before=(d + dt.timedelta(days=1)).isoformat()) \
        .filter(F.col("load_date") == F.lit(d))
    return _staging_counts(store, ["stg_transactions", "stg_terminals", "stg_passport_blacklist"],
                           {"quarantine": quarantine})


def stage_operational_tables(spark: SparkSession, sf_dir: str, load_date=FIRST_DATE) -> DataFrame:
    """Stage one date's client, account and card snapshots; staging row counts."""
    raw, store, d = load_raw_tables(spark, sf_dir), _fresh_store(spark), as_date(load_date)
    daily.create_tables(store)
    drops = {
        "lines": read_transaction_lines(rows_of_date(raw.txn_feed, d, "transactions")),
        "terminals": read_terminal_rows(rows_of_date(raw.terminal_feed, d, "terminals")),
        "blacklist": read_blacklist_rows(rows_of_date(raw.blacklist_feed, d, "passport_blacklist")),
    }
    daily.stage_operational(raw, store, d, drops)
    return _staging_counts(store, ["stg_clients", "stg_accounts", "stg_cards"], {})


def load_accounts_with_defaults(spark: SparkSession, sf_dir: str, load_date=RUN_DATE,
                                run_time: dt.datetime | None = None) -> DataFrame:
    """Load accounts that lack audit or validity columns; the tables' defaults fill them, explicit nulls stay."""
    store, d = _fresh_store(spark), as_date(load_date)
    run_time = run_time or dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
    accounts = stage_accounts(spark, sf_dir, d)
    version = valid_account_rows(accounts).select(
        stable_uuid("dim_accounts", "account_id", F.lit(run_time).cast("timestamp_ntz")).alias("uuid"),
        "account_id", "valid_to", "client_id")
    store.write_snapshot("stg_accounts", staging.fill_defaults(accounts.drop("create_dt"), STG_ACCOUNTS, run_time))
    store.write_snapshot("dim_accounts", staging.fill_defaults(version, DIM_ACCOUNTS, run_time))
    staged = store.read_snapshot("stg_accounts", STG_ACCOUNTS).withColumn("table_name", F.lit("stg_accounts"))
    stored = store.read_snapshot("dim_accounts", DIM_ACCOUNTS).withColumn("table_name", F.lit("dim_accounts"))
    return staged.unionByName(stored, allowMissingColumns=True).select(
        "table_name", "account_id", "valid_to", "client_id", "create_dt", "update_dt", "effective_from",
        "effective_to", "deleted_flg")


# Database round trip ----------------------------------------------------------------

ACCOUNT_TABLE_COLUMNS = ('"account_id" VARCHAR(20) NOT NULL, "valid_to" DATE, "client_id" VARCHAR(1000), '
                         '"create_dt" TIMESTAMP, "update_dt" TIMESTAMP')
ACCOUNT_LOAD_COLUMNS = ('"account_id" CLOB, "valid_to" DATE, "client_id" CLOB, '
                        '"create_dt" TIMESTAMP, "update_dt" TIMESTAMP')
ACCOUNT_LOAD_SELECT = ('CAST("account_id" AS VARCHAR(20)), "valid_to", CAST("client_id" AS VARCHAR(1000)), '
                       '"create_dt", "update_dt"')


CLIENT_TEXTS = ["client_id", "last_name", "first_name", "patronymic", "passport_num", "phone"]
CLIENT_DATES = '"date_of_birth" DATE, "passport_valid_to" DATE, "create_dt" TIMESTAMP, "update_dt" TIMESTAMP'
CONTACT_COLUMNS = ["phone", "passport_num", "passport_valid_to", "update_dt"]
