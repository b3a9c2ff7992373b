"""The four fraud rules.

All rules read the transaction fact and the dimensions.  The card -> account
-> client chain is joined once, at dimension size, into a per-card lookup;
the fact is then joined to that lookup once on card_num.  Passport-blacklist
membership is resolved inside the lookup too, so no rule joins the fact with
the blacklist.  Adaptive execution decides at runtime whether the lookup is
small enough to broadcast and splits join partitions of very busy cards.

Each rule returns an internal frame with ``transaction_id``, ``client_id``,
``terminal_id`` and the report columns; ``event_columns`` projects it to
the report shape.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.ids import epoch_micros, stable_uuid
from ledgerlens.functions.text import full_name, short_name
from ledgerlens.operators.scd2 import current_versions
from ledgerlens.operators.sequence import sequence_neighbours
from ledgerlens.schemas import (EVENT_CITIES, EVENT_CONTRACT, EVENT_GUESSING, EVENT_PASSPORT,
                                RULE_CITIES, RULE_CONTRACT, RULE_GUESSING, RULE_PASSPORT, SUCCESS)

EVENT_COLUMNS = ["transaction_id", "event_dt", "passport", "fio", "phone", "event_type", "report_dt"]
FACT_COLUMNS = ["transaction_id", "transaction_date", "amount", "card_num", "terminal_id", "oper_result"]
CLIENT_COLUMNS = ["last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]


def card_lookup(dim_cards: DataFrame, dim_accounts: DataFrame, dim_clients: DataFrame,
                blacklist: DataFrame | None = None, all_versions: bool = False) -> DataFrame:
    """Per card the account and client details, joined inner on exact text.

    With ``all_versions`` every version of each dimension takes part, so a card
    yields one row per combination of matching versions.  Otherwise only
    current versions are used and each card has at most one row.  When a
    blacklist (``passport`` column, one row per passport) is given, the column
    ``blacklisted`` tells whether the client's passport is on it.
    """
    pick = (lambda d: d) if all_versions else current_versions
    cards = pick(dim_cards).select("card_num", "account_id", F.col("uuid").alias("card_version"))
    accounts = pick(dim_accounts).select("account_id", F.col("valid_to").alias("account_valid_to"),
                                         "client_id", F.col("uuid").alias("account_version"))
    clients = pick(dim_clients).select("client_id", *CLIENT_COLUMNS, F.col("uuid").alias("client_version"))
    lookup = cards.join(accounts, "account_id").join(clients, "client_id")
    if blacklist is not None:
        listed = blacklist.select(F.col("passport").alias("passport_num")).distinct() \
            .withColumn("blacklisted", F.lit(True))
        lookup = lookup.join(listed, "passport_num", "left") \
            .withColumn("blacklisted", F.coalesce(F.col("blacklisted"), F.lit(False)))
    return lookup


def enrich_transactions(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact rows with card, account and client attached; rows without a full link drop."""
    return fact.join(lookup, "card_num", "inner")


def _events(df: DataFrame, event_type: str, fio: Column, as_of: dt.date, rule: str) -> DataFrame:
    return df.select(
        "transaction_id", F.col("transaction_date").alias("event_dt"),
        F.col("passport_num").alias("passport"), fio.alias("fio"), "phone",
        F.lit(event_type).alias("event_type"), F.lit(as_of).cast("date").alias("report_dt"),
        "client_id", "terminal_id", F.lit(rule).alias("rule"),
        stable_uuid("rep_fraud", F.lit(rule), F.lit(as_of).cast("string"), "transaction_id",
                    *[F.col(c) for c in ("card_version", "account_version", "client_version")
                      if c in df.columns]).alias("report_id"))


def passport_rule(enriched: DataFrame, as_of: dt.date, literal: bool = False) -> DataFrame:
    """Blacklisted or expired passports.

    Default: the passport is on the blacklist (exact text) or its validity ended
    before ``as_of``.  ``literal``: any passport present flags, as the original
    rule's null test on the joined key does.
    """
    expired = F.col("passport_valid_to") < F.lit(as_of)
    hit = (F.col("passport_num").isNotNull() | expired) if literal else (F.col("blacklisted") | expired)
    return _events(enriched.filter(hit), EVENT_PASSPORT, short_name(), as_of, RULE_PASSPORT)


def contract_rule(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts whose contract ended before ``as_of``; a null end never matches."""
    return _events(enriched.filter(F.col("account_valid_to") < F.lit(as_of)),
                   EVENT_CONTRACT, full_name(), as_of, RULE_CONTRACT)


def passport_and_contract(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """The default passport and contract rules evaluated in one pass over the enriched fact.

    Same rows as ``passport_rule`` followed by ``contract_rule``: each enriched
    row yields a hit per rule it meets, so the fact is scanned and joined once.
    """
    expired = F.col("passport_valid_to") < F.lit(as_of)
    hits = F.array(
        F.when(F.col("blacklisted") | expired,
               F.struct(F.lit(RULE_PASSPORT).alias("rule"), F.lit(EVENT_PASSPORT).alias("event_type"),
                        short_name().alias("fio"))),
        F.when(F.col("account_valid_to") < F.lit(as_of),
               F.struct(F.lit(RULE_CONTRACT).alias("rule"), F.lit(EVENT_CONTRACT).alias("event_type"),
                        full_name().alias("fio"))))
    exploded = enriched.select("*", F.explode(hits).alias("hit")).filter(F.col("hit").isNotNull())
    return exploded.select(
        "transaction_id", F.col("transaction_date").alias("event_dt"),
        F.col("passport_num").alias("passport"), F.col("hit.fio").alias("fio"), "phone",
        F.col("hit.event_type").alias("event_type"), F.lit(as_of).cast("date").alias("report_dt"),
        "client_id", "terminal_id", F.col("hit.rule").alias("rule"),
        stable_uuid("rep_fraud", F.col("hit.rule"), F.lit(as_of).cast("string"), "transaction_id",
                    "card_version", "account_version", "client_version").alias("report_id"))


def guessing_flags(fact: DataFrame, per_card: bool = True, gap_minutes: int = 20,
                   success: str = SUCCESS, bucket_seconds: int | None = None, per: Sequence[str] = (),
                   next_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Fact rows that end three falling amounts and are followed by a success.

    Per card (default) the sequence is ordered by (transaction_date,
    transaction_id); row i is flagged when amount(i-2) > amount(i-1) > amount(i),
    row i is at most ``gap_minutes`` after row i-1 and row i+1 has oper_result
    ``success``.  With ``per_card=False`` all cards form one sequence and the
    time test is the original's ``t(i) >= t(i-1) - gap``.  Columns ``per`` divide
    the rows into further sequences; ``next_columns`` maps new columns to those of
    the next operation.
    """
    parts = [*(["card_num"] if per_card else []), *per]
    following = dict(next_columns or {})
    # A card has few operations a month, so most rows find their neighbours in their own month.
    bucket_seconds = bucket_seconds or (30 * 86_400 if per_card else 60)
    seq = sequence_neighbours(
        fact.select("transaction_id", "transaction_date", "amount", "card_num", "terminal_id", "oper_result",
                    *per, *following.values()),
        parts, ["transaction_date", "transaction_id"], "transaction_date",
        lags={"amount_1": ("amount", 1), "amount_2": ("amount", 2), "time_1": ("transaction_date", 1)},
        leads={"next_result": ("oper_result", 1), **{name: (c, 1) for name, c in following.items()}},
        bucket_seconds=bucket_seconds)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    if per_card:
        timely = F.col("transaction_date") <= F.col("time_1") + gap
    else:
        timely = F.col("transaction_date") >= F.col("time_1") - gap
    falling = (F.col("amount_2") > F.col("amount_1")) & (F.col("amount_1") > F.col("amount"))
    flagged = seq.filter(falling & timely & (F.col("next_result") == F.lit(success)))
    return flagged.select("transaction_id", "transaction_date", "card_num", "terminal_id", *per, *following)


def guessing_rule(fact: DataFrame, lookup: DataFrame, as_of: dt.date, literal: bool = False,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Amount guessing with client details; rows without a client link drop."""
    flagged = guessing_flags(fact, per_card=not literal, bucket_seconds=bucket_seconds)
    return _events(flagged.join(lookup, "card_num", "inner"), EVENT_GUESSING, full_name(), as_of,
                   RULE_GUESSING)


def with_terminal_city(enriched: DataFrame, dim_terminals: DataFrame) -> DataFrame:
    """Attach the current terminal's city and address; unknown terminals drop."""
    terms = current_versions(dim_terminals).select("terminal_id", "terminal_city", "terminal_address")
    return enriched.join(terms, "terminal_id", "inner")


def pairs_within(df: DataFrame, key: str, time_col: str, window_seconds: int, bucket_windows: int = 24) -> DataFrame:
    """All ordered pairs (a, b) of rows with the same key and a.t < b.t <= a.t + window.

    Rows are dealt out once, by key and stretch of ``bucket_windows`` windows;
    those of a stretch's last window also go to the next one, where they are
    only ever ``a``.  In a stretch, each ``b`` gathers the rows up to a window
    before it.  So no task holds a whole key, and few rows are sent twice.
    Columns come back prefixed ``a_`` and ``b_``.
    """
    window, micros = window_seconds * 1_000_000, epoch_micros(time_col)
    stretch_of = lambda t: F.floor(t / F.lit(window * bucket_windows))
    rows = df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        F.struct(*df.columns).alias("_b"), F.col(key).alias(f"b_{key}"), micros.alias("_micros"),
        F.explode(F.array_distinct(F.array(stretch_of(micros), stretch_of(micros + window)))).alias("_stretch"))
    before = Window.partitionBy(f"b_{key}", "_stretch").orderBy("_micros").rangeBetween(-window, -1)
    pairs = (rows.withColumn("_before", F.collect_list("_b").over(before))
             .filter(stretch_of(F.col("_micros")) == F.col("_stretch")).select("_b", F.explode("_before").alias("_a")))
    return pairs.select(*[F.col("_a")[c].alias(f"a_{c}") for c in df.columns], *[F.col("_b")[c].alias(f"b_{c}") for c in df.columns])


def cities_rule(enriched: DataFrame, dim_terminals: DataFrame, as_of: dt.date,
                window_minutes: int = 60, clients: DataFrame | None = None) -> DataFrame:
    """Pairs of one client's operations in different cities within ``window_minutes``.

    Cards do not matter, all pairs count (not only neighbours), equal times
    never pair and exactly the window length does.  Few operations pair, so only
    what decides on it is compared; addresses and the client's details are
    attached to the pairs.  ``clients`` has these details, one row per client;
    without it they are gathered from ``enriched``.
    """
    located = with_terminal_city(enriched, dim_terminals).select(
        "transaction_id", "transaction_date", "client_id", "terminal_id", "terminal_city")
    pairs = pairs_within(located, "client_id", "transaction_date", window_minutes * 60) \
        .filter(F.col("a_terminal_city") != F.col("b_terminal_city"))
    addresses = current_versions(dim_terminals)
    for side in ("a", "b"):
        pairs = pairs.join(addresses.select(F.col("terminal_id").alias(f"{side}_terminal_id"),
                                            F.col("terminal_address").alias(f"{side}_terminal_address")), f"{side}_terminal_id")
    details = enriched.select("client_id", *CLIENT_COLUMNS).distinct() if clients is None else clients
    pairs = pairs.join(details.select(F.col("client_id").alias("a_client_id"), *CLIENT_COLUMNS), "a_client_id")
    return pairs.select(
        F.col("a_transaction_id").alias("transaction_id"),
        F.col("b_transaction_id").alias("next_transaction_id"),
        F.col("a_transaction_date").alias("event_dt"),
        F.col("passport_num").alias("passport"), full_name().alias("fio"), "phone",
        F.lit(EVENT_CITIES).alias("event_type"), F.lit(as_of).cast("date").alias("report_dt"),
        F.col("a_terminal_address").alias("source_terminal_address"),
        F.col("b_terminal_address").alias("destination_terminal_address"),
        F.col("a_client_id").alias("client_id"), F.col("a_terminal_id").alias("terminal_id"),
        F.col("a_terminal_city").alias("source_city"), F.col("b_terminal_city").alias("destination_city"),
        F.lit(RULE_CITIES).alias("rule"),
        stable_uuid("rep_fraud", F.lit(RULE_CITIES), F.lit(as_of).cast("string"),
                    "a_transaction_id", "b_transaction_id").alias("report_id"))


CITIES_COLUMNS = ["transaction_id", "next_transaction_id", "event_dt", "passport", "fio", "phone",
                  "event_type", "report_dt", "source_terminal_address", "destination_terminal_address"]


def event_columns(rule_rows: DataFrame) -> DataFrame:
    """Project a rule's internal rows to the per-transaction event shape."""
    return rule_rows.select(*EVENT_COLUMNS)
