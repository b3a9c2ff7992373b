"""The warehouse after loading a range of dates, built lazily from the raw tables.

Every attribute is a DataFrame plan; nothing runs until a result is used.
The dimensions come from ``history_from_batches`` (all daily snapshots in one
pass), which gives the same rows as merging the dates one by one.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.parsing import strip_text
from ledgerlens.operators import checks, facts, rules, scd2, staging
from ledgerlens.schemas import (ACCOUNT_LIMITS, ACCOUNTS, CARD_LIMITS, CARDS, CLIENT_LIMITS, CLIENTS,
                                FIRST_LOAD_DATE, LAST_LOAD_DATE, TERMINALS, Dimension)
from ledgerlens.sources.feeds import (RawTables, drop_file_name, read_blacklist_rows, read_terminal_rows,
                                      read_transaction_lines)


def within_limits(limits: dict[str, int]) -> Column:
    ok = F.lit(True)
    for c, n in limits.items():
        ok = ok & F.coalesce(F.length(c) <= n, F.lit(True))
    return ok


def valid_client_rows(staged: DataFrame) -> DataFrame:
    """Client snapshot rows a dimension batch accepts: within every length limit."""
    return staged.filter(within_limits(CLIENT_LIMITS))


def valid_account_rows(staged: DataFrame) -> DataFrame:
    """Account snapshot rows a dimension batch accepts: an owner and within limits."""
    return staged.filter(F.col("client_id").isNotNull() & within_limits(ACCOUNT_LIMITS))


def valid_card_rows(staged: DataFrame) -> DataFrame:
    """Card snapshot rows a dimension batch accepts: a number, an account and within limits."""
    return staged.filter(F.col("card_num").isNotNull() & F.col("account_id").isNotNull()
                         & within_limits(CARD_LIMITS))


def client_batches(info_clients: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Client snapshot rows per change date, as the daily batches see them."""
    return valid_client_rows(staging.clients_staged(
        staging.operational_states_by_date(info_clients, "client_id", first, last)))


def account_batches(info_accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Account snapshot rows per change date, as the daily batches see them."""
    return valid_account_rows(staging.accounts_staged(
        staging.operational_states_by_date(info_accounts, "account", first, last)))


def card_batches(info_cards: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Card snapshot rows per change date, as the daily batches see them.

    A number stored in two spellings has its rows of every date, not only those of
    change dates, so that two rows of one date are noticed.
    """
    number = strip_text("card_num")
    repeated = (info_cards.groupBy(number.alias("number")).agg(F.min("card_num").alias("a"), F.max("card_num").alias("b"))
                .filter("a <> b").select("number"))
    once = info_cards.join(repeated, number == F.col("number"), "left_anti")
    often = info_cards.join(repeated, number == F.col("number"), "left_semi")
    return valid_card_rows(staging.cards_staged(
        staging.operational_states_by_date(once, "card_num", first, last).unionByName(
            staging.operational_snapshots(often, "card_num", first, last))))


def batches_of_keys(raw: RawTables, dim: Dimension, keys: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows ``(key, batch_date, tracked...)`` that the batches of some dates hold for the given keys."""
    if dim is TERMINALS:
        names = [drop_file_name("terminals", d) for d in dates]
        rows = read_terminal_rows(raw.terminal_feed.filter(F.col("file_name").isin(names)))
        return staging.stage_terminals(rows.join(keys, dim.key, "left_semi")).withColumnRenamed("load_date", "batch_date")
    rows, key, number, staged, valid = {
        CLIENTS.table: (raw.info_clients, "client_id", F.col("client_id"), staging.clients_staged, valid_client_rows),
        ACCOUNTS.table: (raw.info_accounts, "account", F.col("account"), staging.accounts_staged, valid_account_rows),
        CARDS.table: (raw.info_cards, "card_num", strip_text("card_num"), staging.cards_staged, valid_card_rows)}[dim.table]
    wanted = keys.select(F.col(dim.key).alias("wanted"))
    rows = rows.join(wanted, number == F.col("wanted"), "left_semi")
    daily = staging.operational_snapshots(rows, key, min(dates), max(dates)).filter(F.col("batch_date").isin(dates))
    return valid(staged(daily))


class Warehouse:
    """Staging, dimensions and facts after loading ``first``..``last`` in order.

    Without a range, facts and staging cover every load date in the feeds, and
    the dimensions the configured one.
    """

    def __init__(self, raw: RawTables, first: dt.date | None = None, last: dt.date | None = None):
        self.raw = raw
        self.bounded = first is not None or last is not None
        self.first = first or FIRST_LOAD_DATE
        self.last = last or LAST_LOAD_DATE

    # Drops and staging -------------------------------------------------
    @cached_property
    def txn_lines(self) -> DataFrame:
        return self._loaded(read_transaction_lines(self.raw.txn_feed))

    @cached_property
    def terminal_rows(self) -> DataFrame:
        return read_terminal_rows(self.raw.terminal_feed)

    @cached_property
    def blacklist_rows(self) -> DataFrame:
        return read_blacklist_rows(self.raw.blacklist_feed)

    @cached_property
    def staged_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.txn_lines)

    @cached_property
    def quarantined_transactions(self) -> DataFrame:
        return staging.quarantine_transactions(self.txn_lines)

    @cached_property
    def staged_blacklists(self) -> DataFrame:
        """stage_blacklist of every date, one row per (passport, load_date)."""
        return self._loaded(staging.stage_blacklist(self.blacklist_rows))

    @cached_property
    def constraint_findings(self) -> DataFrame:
        """Finding counts per load date, table, rule and column, each date's inputs checked by themselves."""
        by = ["load_date"]
        drops = [self.txn_lines, *[self._in_range(rows, "load_date") for rows in (self.terminal_rows, self.blacklist_rows)]]
        clients, accounts, cards = (
            staged(staging.operational_snapshots(rows, key, self.first, self.last)).withColumnRenamed("batch_date", "load_date")
            for staged, rows, key in [(staging.clients_staged, self.raw.info_clients, "client_id"),
                                      (staging.accounts_staged, self.raw.info_accounts, "account"),
                                      (staging.cards_staged, self.raw.info_cards, "card_num")])
        return checks.constraint_summary(
            checks.not_null_findings(*drops, accounts, cards, by), checks.unique_key_findings(*drops, clients, cards, by),
            checks.length_limit_findings(*drops, clients, accounts, cards, by),
            checks.reference_findings(cards, accounts, by), by).select("table_name", "rule", "column_name", "findings", "load_date")

    def _loaded(self, rows: DataFrame) -> DataFrame:
        return self._in_range(rows, "load_date") if self.bounded else rows

    # Dimensions ----------------------------------------------------------
    def _in_range(self, df: DataFrame, col: str) -> DataFrame:
        return df.filter(F.col(col).between(F.lit(self.first), F.lit(self.last)))

    @cached_property
    def dim_terminals(self) -> DataFrame:
        batches = self._in_range(staging.stage_terminals(self.terminal_rows), "load_date") \
            .withColumnRenamed("load_date", "batch_date")
        return scd2.history_from_batches(batches, TERMINALS)

    @cached_property
    def dim_clients(self) -> DataFrame:
        return scd2.history_from_batches(client_batches(self.raw.info_clients, self.first, self.last), CLIENTS)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return scd2.history_from_batches(account_batches(self.raw.info_accounts, self.first, self.last), ACCOUNTS)

    @cached_property
    def dim_cards(self) -> DataFrame:
        return scd2.history_from_batches(card_batches(self.raw.info_cards, self.first, self.last), CARDS)

    # Facts ---------------------------------------------------------------
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(self.staged_transactions, self.dim_cards)

    @cached_property
    def unknown_card_transactions(self) -> DataFrame:
        return facts.unknown_card_transactions(self.staged_transactions, self.dim_cards)

    @cached_property
    def fact_blacklist(self) -> DataFrame:
        return facts.first_listings(self.staged_blacklists)

    # Rule inputs ---------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return rules.card_lookup(self.dim_cards, self.dim_accounts, self.dim_clients, self.fact_blacklist)

    @cached_property
    def lookup_all_versions(self) -> DataFrame:
        return rules.card_lookup(self.dim_cards, self.dim_accounts, self.dim_clients, all_versions=True)

    @cached_property
    def enriched(self) -> DataFrame:
        return rules.enrich_transactions(self.fact_transactions, self.lookup)

    @cached_property
    def enriched_all_versions(self) -> DataFrame:
        return rules.enrich_transactions(self.fact_transactions, self.lookup_all_versions)

    # Rules ---------------------------------------------------------------
    def passport_hits(self, as_of: dt.date, literal: bool = False) -> DataFrame:
        src = self.enriched_all_versions if literal else self.enriched
        return rules.passport_rule(src, as_of, literal=literal)

    def contract_hits(self, as_of: dt.date, literal: bool = False) -> DataFrame:
        src = self.enriched_all_versions if literal else self.enriched
        return rules.contract_rule(src, as_of)

    def guessing_hits(self, as_of: dt.date, literal: bool = False) -> DataFrame:
        lookup = self.lookup_all_versions if literal else self.lookup
        return rules.guessing_rule(self.fact_transactions, lookup, as_of, literal=literal)

    def cities_hits(self, as_of: dt.date) -> DataFrame:
        return rules.cities_rule(self.enriched, self.dim_terminals, as_of, clients=scd2.current_versions(self.dim_clients))
