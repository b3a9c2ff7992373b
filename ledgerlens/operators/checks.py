"""Declared-constraint checks as Spark jobs.

Parquet tables do not enforce keys, NOT NULL or lengths, so every staging
write is preceded by these jobs.  Each returns one row per finding; a clean
input returns no rows.  ``row_ref`` is ``file_name:line_no`` for drop rows
and the stored key for operational rows.

The inputs are those of one load date.  With ``by``, the names of columns that all
of them have, such as the load date, they are those of many: rows are checked
within each value of these columns, which the findings keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.schemas import (ACCOUNT_LIMITS, BLACKLIST_FACT_LIMIT, BLACKLIST_STAGE_LIMIT, CARD_LIMITS,
                                CLIENT_LIMITS, OPEN_END, TERMINAL_LIMITS, TXN_TEXT_LIMIT, Dimension)

NOT_NULL_COLUMNS = ["table_name", "column_name", "row_ref"]
LENGTH_COLUMNS = ["table_name", "column_name", "row_ref", "length"]
UNIQUE_COLUMNS = ["table_name", "column_name", "key_value", "occurrences"]


def feed_ref() -> Column:
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))


def null_findings(df: DataFrame, table: str, row_ref: Column, columns: dict[str, Column],
                  by: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) whose required value is null; one pass over ``df``."""
    names = F.array(*[F.when(c.isNull(), F.lit(name)) for name, c in columns.items()])
    return (df.select(*by, row_ref.alias("row_ref"), F.explode(names).alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .select(*by, F.lit(table).alias("table_name"), "column_name", "row_ref"))


def length_findings(df: DataFrame, table: str, row_ref: Column,
                    columns: dict[str, tuple[Column, int]], by: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit, in characters."""
    over = F.array(*[F.when(F.length(c) > limit, F.struct(F.lit(name).alias("n"), F.length(c).alias("l")))
                     for name, (c, limit) in columns.items()])
    return (df.select(*by, row_ref.alias("row_ref"), F.explode(over).alias("f"))
            .filter(F.col("f").isNotNull())
            .select(*by, F.lit(table).alias("table_name"), F.col("f.n").alias("column_name"), "row_ref",
                    F.col("f.l").cast("int").alias("length")))


def repeated_values(df: DataFrame, table: str, column_name: str, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Values held by two or more rows; nulls never conflict."""
    return (df.select(*by, value.alias("v")).filter(F.col("v").isNotNull())
            .groupBy(*by, "v").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(*by, F.lit(table).alias("table_name"), F.lit(column_name).alias("column_name"),
                    F.col("v").cast("string").alias("key_value"), F.col("occurrences").cast("bigint")))


def stored_key_findings(rows: DataFrame, stored: DataFrame, table: str, column_name: str, value: str) -> DataFrame:
    """Values of a date's rows that ``stored``, one row per value with its ``load_date``, holds already."""
    found = rows.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").cast("bigint").alias("occurrences"))
    return found.join(stored.select(value, F.col("load_date").alias("stored_load_date")), value).select(
        F.lit(table).alias("table_name"), F.lit(column_name).alias("column_name"),
        F.col(value).cast("string").alias("key_value"), "occurrences", "stored_load_date")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_findings(txn_lines: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame,
                      staged_accounts: DataFrame, staged_cards: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing required values in one date's drops and operational snapshots.

    ``staged_cards`` must carry ``stored_card_num``.
    """
    txn = null_findings(txn_lines, "txn_feed", feed_ref(), {
        "transaction_id": F.col("transaction_id"), "transaction_date": F.col("transaction_date"),
        "amount": F.col("amount"), "card_num": F.col("card_num"), "oper_type": F.col("oper_type"),
        "oper_result": F.col("oper_result"), "terminal": F.col("terminal_id")}, by)
    term = null_findings(terminal_rows, "terminal_feed", feed_ref(),
                         {c: F.col(c) for c in TERMINAL_LIMITS}, by)
    bl = null_findings(blacklist_rows, "blacklist_feed", feed_ref(),
                       {"date": F.col("blacklist_date"), "passport": F.col("passport")}, by)
    acc = null_findings(staged_accounts, "info_accounts", F.col("account_id"), {"client": F.col("client_id")}, by)
    cards = null_findings(staged_cards, "info_cards", F.col("stored_card_num"), {"account": F.col("account_id")}, by)
    return _union([txn, term, bl, acc, cards])


def length_limit_findings(txn_lines: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame,
                          staged_clients: DataFrame, staged_accounts: DataFrame,
                          staged_cards: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Text longer than the declared column limits in one date's inputs."""
    txn = length_findings(txn_lines, "txn_feed", feed_ref(), {
        "card_num": (F.col("card_num"), TXN_TEXT_LIMIT), "oper_type": (F.col("oper_type"), TXN_TEXT_LIMIT),
        "oper_result": (F.col("oper_result"), TXN_TEXT_LIMIT), "terminal": (F.col("terminal_id"), TXN_TEXT_LIMIT)}, by)
    term = length_findings(terminal_rows, "terminal_feed", feed_ref(),
                           {c: (F.col(c), n) for c, n in TERMINAL_LIMITS.items()}, by)
    bl = length_findings(blacklist_rows, "blacklist_feed", feed_ref(), {
        "passport": (F.col("passport"), BLACKLIST_STAGE_LIMIT),
        "passport_fact": (F.col("passport"), BLACKLIST_FACT_LIMIT)}, by)
    cl = length_findings(staged_clients, "info_clients", F.col("client_id"),
                         {c: (F.col(c), n) for c, n in CLIENT_LIMITS.items()}, by)
    source = {"account_id": "account", "client_id": "client"}  # findings name the source's columns
    acc = length_findings(staged_accounts, "info_accounts", F.col("account_id"),
                          {source[c]: (F.col(c), n) for c, n in ACCOUNT_LIMITS.items()}, by)
    cards = length_findings(staged_cards, "info_cards", F.col("stored_card_num"),
                            {source.get(c, c): (F.col(c), n) for c, n in CARD_LIMITS.items()}, by)
    return _union([txn, term, bl, cl, acc, cards])


def unique_key_findings(txn_lines: DataFrame, terminal_rows: DataFrame, blacklist_rows: DataFrame,
                        staged_clients: DataFrame, staged_cards: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Values repeated where a key or unique column forbids it, in one date's inputs."""
    return _union([
        repeated_values(txn_lines, "txn_feed", "transaction_id", F.col("transaction_id"), by),
        repeated_values(terminal_rows, "terminal_feed", "terminal_id", F.col("terminal_id"), by),
        repeated_values(blacklist_rows, "blacklist_feed", "passport", F.col("passport"), by),
        repeated_values(staged_clients, "info_clients", "passport_num", F.col("passport_num"), by),
        repeated_values(staged_cards, "info_cards", "card_num", F.col("card_num"), by),
    ])


def reference_findings(staged_cards: DataFrame, staged_accounts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Staged cards whose account is not among the staged accounts."""
    return (staged_cards.filter(F.col("account_id").isNotNull())
            .join(staged_accounts.select(*by, "account_id"), [*by, "account_id"], "left_anti")
            .select(*by, "card_num", "account_id"))


def constraint_summary(not_null: DataFrame, unique: DataFrame, lengths: DataFrame,
                       references: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finding counts per (table, rule, column)."""
    parts = [
        not_null.select(*by, "table_name", F.lit("not_null").alias("rule"), "column_name"),
        unique.select(*by, "table_name", F.lit("unique").alias("rule"), "column_name"),
        lengths.select(*by, "table_name", F.lit("length").alias("rule"), "column_name"),
        references.select(*by, F.lit("info_cards").alias("table_name"), F.lit("references").alias("rule"),
                          F.lit("account").alias("column_name")),
    ]
    return (_union(parts).groupBy(*by, "table_name", "rule", "column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("findings")))


def flag_domain_findings(dims: dict[str, tuple[DataFrame, Dimension]]) -> DataFrame:
    """Versions whose deleted_flg is neither 0 nor 1 (null passes)."""
    parts = []
    for table, (df, dim) in dims.items():
        parts.append(df.filter(F.col("deleted_flg").isNotNull() & ~F.col("deleted_flg").isin(0, 1)).select(
            F.lit(table).alias("table_name"), F.col(dim.key).cast("string").alias("business_key"),
            "effective_from", F.col("deleted_flg").cast("int")))
    return _union(parts)


def history_findings(dims: dict[str, tuple[DataFrame, Dimension]]) -> DataFrame:
    """Keys whose history is inconsistent.

    Problems: 'current_count' (not exactly one open version with flag 0),
    'gap_or_overlap' (a version does not end where the next begins),
    'empty_interval' (ends at or before it starts), 'same_as_previous'
    (tracked values repeat the previous version).
    """
    end = F.lit(OPEN_END).cast("timestamp_ntz")
    parts = []
    for table, (df, dim) in dims.items():
        w = Window.partitionBy(dim.key).orderBy("effective_from")
        same = F.lit(True)
        for c in dim.tracked:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
        v = df.select(
            F.col(dim.key).cast("string").alias("business_key"),
            ((F.col("deleted_flg") == 0) & (F.col("effective_to") == end)).alias("is_current"),
            F.coalesce(F.lead("effective_from").over(w) != F.col("effective_to"), F.lit(False)).alias("gap"),
            (F.col("effective_to") <= F.col("effective_from")).alias("empty"),
            (F.lag(F.lit(1)).over(w).isNotNull() & same).alias("same_prev"))
        per_key = v.groupBy("business_key").agg(
            F.count(F.when(F.col("is_current"), F.lit(1))).alias("current"),
            F.max(F.col("gap").cast("int")).alias("gap"),
            F.max(F.col("empty").cast("int")).alias("empty"),
            F.max(F.col("same_prev").cast("int")).alias("same_prev"))
        problems = F.array(
            F.when(F.col("current") != 1, F.lit("current_count")),
            F.when(F.col("gap") == 1, F.lit("gap_or_overlap")),
            F.when(F.col("empty") == 1, F.lit("empty_interval")),
            F.when(F.col("same_prev") == 1, F.lit("same_as_previous")))
        parts.append(per_key.select(F.lit(table).alias("table_name"), "business_key",
                                    F.explode(problems).alias("problem")).filter(F.col("problem").isNotNull()))
    return _union(parts)
