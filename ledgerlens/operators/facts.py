"""Fact loads: transactions with a known card, and the passport blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.ids import stable_uuid
from ledgerlens.schemas import AMOUNT_FACT, BLACKLIST_FACT_LIMIT


def card_known_from(dim_cards: DataFrame) -> DataFrame:
    """When each card number first had a version: one row per card."""
    return dim_cards.groupBy("card_num").agg(F.min("effective_from").alias("known_from"))


def _known_condition(staged: DataFrame, known: DataFrame):
    return ((staged["card_num"] == known["card_num"])
            & (known["known_from"] <= F.date_add(staged["load_date"], 1).cast("timestamp_ntz")))


def with_known_card(staged: DataFrame, dim_cards: DataFrame) -> DataFrame:
    """Rows of ``staged`` whose card had a version by the end of their load date."""
    known = card_known_from(dim_cards)
    return staged.join(known, _known_condition(staged, known), "left_semi")


def fact_transactions(staged: DataFrame, dim_cards: DataFrame) -> DataFrame:
    """Staged transactions whose card had a version by the end of their load date.

    A semi-join against one row per card, so card versions never multiply
    transactions.  The amount widens to decimal(12,2).
    """
    return with_known_card(staged, dim_cards).select(
        stable_uuid("fact_transactions", "transaction_id").alias("uuid"),
        "transaction_id", "transaction_date", F.col("amount").cast(AMOUNT_FACT).alias("amount"),
        "card_num", "terminal_id", "oper_type", "oper_result", "load_date")


def unknown_card_transactions(staged: DataFrame, dim_cards: DataFrame) -> DataFrame:
    """Staged transactions left out of the fact table: their card was unknown by then."""
    known = card_known_from(dim_cards)
    return (staged.join(known, _known_condition(staged, known), "left_anti")
            .select("transaction_id", "card_num", "load_date"))


def first_listings(staged_blacklist: DataFrame) -> DataFrame:
    """Insert-if-absent applied over all dates at once: per passport the first staged row wins.

    ``staged_blacklist`` holds ``stage_blacklist`` rows of any number of dates.
    Passports longer than the fact column are not stored.
    """
    fits = staged_blacklist.filter(F.length("passport") <= BLACKLIST_FACT_LIMIT)
    first = (fits.groupBy("passport")
             .agg(F.min_by(F.struct("blacklist_date", "load_date"), F.col("load_date")).alias("f")))
    return first.select(stable_uuid("fact_passport_blacklist", "passport").alias("id"),
                        "passport", "f.blacklist_date", "f.load_date")


def insert_if_absent(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet; the stored row always wins."""
    return incoming.join(stored.select(*keys), keys, "left_anti")


def blacklist_upserts(staged_blacklist: DataFrame) -> DataFrame:
    """Upsert of every date's staged blacklist in date order, computed in one aggregation.

    Per passport: the blacklist_date of the last load date that staged it, the
    date it was first inserted and the date it was last updated.
    """
    fits = staged_blacklist.filter(F.length("passport") <= BLACKLIST_FACT_LIMIT)
    return (fits.groupBy("passport")
            .agg(F.max_by("blacklist_date", F.col("load_date")).alias("blacklist_date"),
                 F.min("load_date").alias("first_load_date"),
                 F.max("load_date").alias("last_load_date")))
