"""Staging: validate drop lines, pick one row per key, snapshot operational tables.

First-wins selection of terminals, passports and snapshots is an aggregation
(``min_by`` / ``max_by``), as a key repeats often there.  Transaction ids hardly
repeat, so combining their lines before the shuffle would only sort each input
split whole; a window sorts them once, after the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F, types as T

from ledgerlens.functions.parsing import strip_text
from ledgerlens.schemas import BLACKLIST_STAGE_LIMIT, OPEN_END, TERMINAL_LIMITS, TXN_TEXT_LIMIT
from ledgerlens.sources.feeds import as_date

TXN_FIELDS = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type",
              "oper_result", "terminal_id"]
TXN_TEXT = ["card_num", "oper_type", "oper_result", "terminal_id"]
STAGED_TXN_COLUMNS = TXN_FIELDS + ["load_date"]


def rejection_reason(limit: int = TXN_TEXT_LIMIT) -> Column:
    """First reason a parsed transaction line cannot be staged, or null when valid."""
    missing_text = F.lit(False)
    too_long = F.lit(False)
    for c in TXN_TEXT:
        missing_text = missing_text | F.col(c).isNull()
        too_long = too_long | (F.length(c) > limit)
    return (F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
            .when(F.col("transaction_date").isNull(), F.lit("bad_date"))
            .when(F.col("amount").isNull(), F.lit("bad_amount"))
            .when(missing_text, F.lit("missing_field"))
            .when(too_long, F.lit("too_long")))


def _with_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", rejection_reason())


def _by_id(tagged: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """The lines, and a window over the valid ones of each transaction_id by (load_date, line_no).

    Rejected lines never win, so each is spread by its own number: many lacking an id don't meet in one task.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.coalesce("line_no", F.lit(0)))
    return (tagged.withColumn("rejected", rejected),
            Window.partitionBy("transaction_id", "rejected").orderBy("load_date", "line_no"))


def stage_transactions(lines: DataFrame, earlier_ids: DataFrame | None = None) -> DataFrame:
    """One row per transaction id: the first valid line wins, repeats and conflicts lose.

    ``lines`` are parsed drop lines (``read_transaction_lines``).  For a daily
    run pass that day's lines and ``earlier_ids`` (a ``transaction_id`` column of
    everything staged on earlier dates): ids staged before are then not staged
    again.
    """
    tagged, in_order = _by_id(_with_reason(lines))
    first = F.lag(F.lit(True)).over(in_order).isNull()
    winners = tagged.withColumn("first", first).filter(F.col("first") & F.col("reason").isNull())
    if earlier_ids is not None:
        winners = winners.join(earlier_ids.select("transaction_id"), "transaction_id", "left_anti")
    return winners.select(*STAGED_TXN_COLUMNS)


def quarantine_transactions(lines: DataFrame, earlier_ids: DataFrame | None = None) -> DataFrame:
    """Every line staging rejects, with the first reason that applies.

    Invalid lines keep their validation reason; valid lines that lost to an
    earlier valid line with the same id are 'duplicate_id'.  Copies of the
    winning line, which have its file name and line number, are not.
    """
    tagged, in_order = _by_id(_with_reason(lines))
    marked = tagged.withColumn("kept", _is_winner(in_order))
    if earlier_ids is not None:
        marked = _without_stored(
            marked.select("file_name", "line_no", "transaction_id", "load_date", "reason", "kept"), earlier_ids, "kept")
    return (marked.select("file_name", "line_no", "transaction_id", "load_date", _final_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _is_winner(in_order: WindowSpec) -> Column:
    """Whether a line is the first of its window, or a copy of it."""
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.coalesce((F.first("file_name").over(so_far) == F.col("file_name"))
                      & (F.first("line_no").over(so_far) == F.col("line_no")), F.lit(False))


def _without_stored(lines: DataFrame, earlier_ids: DataFrame, *flags: str) -> DataFrame:
    """The lines with their flags cleared where the transaction id was staged earlier."""
    stored = earlier_ids.select("transaction_id").distinct().withColumn("stored", F.lit(True))
    joined = lines.join(stored, "transaction_id", "left")
    return joined.withColumns({c: F.col(c) & F.col("stored").isNull() for c in flags}).drop("stored")


def _final_reason() -> Column:
    return F.coalesce(F.col("reason"), F.when(~F.col("kept"), F.lit("duplicate_id")))


def sort_out_transactions(lines: DataFrame, earlier_ids: DataFrame) -> DataFrame:
    """All lines, those that ``stage_transactions`` picks marked ``staged``, those of the quarantine with their ``reason``.

    For callers that need both results: lines are then sorted and compared with earlier ids once.
    """
    tagged, in_order = _by_id(_with_reason(lines))
    first = F.lag(F.lit(True)).over(in_order).isNull() & F.col("reason").isNull()
    marked = tagged.withColumns({"staged": first, "kept": _is_winner(in_order)}).drop("rejected")
    return _without_stored(marked, earlier_ids, "staged", "kept").withColumn("reason", _final_reason()).drop("kept")


def stage_terminals(rows: DataFrame) -> DataFrame:
    """One row per terminal and load date: the valid row with the smallest line_no.

    Valid means all four fields present and within their character limits.
    Text is neither trimmed nor case-folded.
    """
    ok = F.lit(True)
    for c, limit in TERMINAL_LIMITS.items():
        ok = ok & F.col(c).isNotNull() & (F.length(c) <= limit)
    payload = F.struct("terminal_type", "terminal_city", "terminal_address")
    return (rows.filter(ok)
            .groupBy("terminal_id", "load_date")
            .agg(F.min_by(payload, F.col("line_no")).alias("w"))
            .select("terminal_id", "w.*", "load_date"))


def stage_blacklist(rows: DataFrame) -> DataFrame:
    """One row per passport text and load date: the valid row with the smallest line_no."""
    ok = (F.col("blacklist_date").isNotNull() & F.col("passport").isNotNull()
          & (F.length("passport") <= BLACKLIST_STAGE_LIMIT))
    return (rows.filter(ok)
            .groupBy("passport", "load_date")
            .agg(F.min_by("blacklist_date", F.col("line_no")).alias("blacklist_date"))
            .select("passport", "blacklist_date", "load_date"))


def state_time() -> Column:
    """When an operational row's state was written: update_dt, else create_dt."""
    return F.coalesce(F.col("update_dt"), F.col("create_dt"))


def _latest_state_order() -> Column:
    # Later state time wins; on a tie the row that carries an update_dt wins.
    return F.struct(state_time().alias("t"), F.col("update_dt").isNotNull().alias("u"))


def operational_snapshot(rows: DataFrame, key: str, load_date: dt.date | str) -> DataFrame:
    """Per key, the row in force at the end of ``load_date`` (state time before d + 1 day)."""
    cutoff = F.lit(as_date(load_date) + dt.timedelta(days=1)).cast("timestamp_ntz")
    payload = F.struct(*[F.col(c) for c in rows.columns if c != key])
    return (rows.filter(state_time() < cutoff)
            .groupBy(key)
            .agg(F.max_by(payload, _latest_state_order()).alias("s"))
            .select(key, "s.*"))


def operational_states_by_date(rows: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """The snapshot of every load date from ``first`` to ``last``, compressed to change points.

    A row written on day t is in force from load date max(t, first) until a
    later row replaces it, so the daily snapshots differ only at those dates.
    The result has one row per (key, batch_date): the last state written up to
    that date; on the dates in between the snapshot is unchanged.  Grouping is
    by (key, date), so a key has at most one row per load date.
    """
    written = F.to_date(state_time())
    batch = F.greatest(written, F.lit(first))
    payload = F.struct(*[F.col(c) for c in rows.columns if c != key])
    return (rows.filter(written <= F.lit(last))
            .withColumn("batch_date", batch)
            .groupBy(key, "batch_date")
            .agg(F.max_by(payload, _latest_state_order()).alias("s"))
            .select(key, "batch_date", "s.*"))


def operational_snapshots(rows: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """``operational_snapshot`` of every load date from ``first`` to ``last``, one after another, by ``batch_date``."""
    states = operational_states_by_date(rows, key, first, last)
    following = F.lead("batch_date").over(Window.partitionBy(key).orderBy("batch_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last))
    return (states.withColumn("until", until)
            .withColumn("batch_date", F.explode(F.sequence("batch_date", "until"))).drop("until"))


def clients_staged(snapshot: DataFrame) -> DataFrame:
    """Client snapshot rows with the passport number stripped."""
    return snapshot.withColumn("passport_num", strip_text("passport_num"))


def accounts_staged(snapshot: DataFrame) -> DataFrame:
    """Account snapshot rows under warehouse column names."""
    extra = [F.col("batch_date")] if "batch_date" in snapshot.columns else []
    return snapshot.select(F.col("account").alias("account_id"), *extra, "valid_to",
                           F.col("client").alias("client_id"), "create_dt", "update_dt")


def cards_staged(snapshot: DataFrame) -> DataFrame:
    """Card snapshot rows: card number stripped (stored spelling kept), account renamed."""
    extra = [F.col("batch_date")] if "batch_date" in snapshot.columns else []
    return snapshot.select(strip_text("card_num").alias("card_num"), *extra,
                           F.col("account").alias("account_id"), "create_dt", "update_dt",
                           F.col("card_num").alias("stored_card_num"))


def stage_clients(info_clients: DataFrame, load_date: dt.date | str) -> DataFrame:
    """The client snapshot of a load date with stripped passport numbers."""
    return clients_staged(operational_snapshot(info_clients, "client_id", load_date)).select(
        "client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
        "passport_valid_to", "phone", "create_dt", "update_dt")


def stage_accounts(info_accounts: DataFrame, load_date: dt.date | str) -> DataFrame:
    """The account snapshot of a load date under warehouse column names."""
    return accounts_staged(operational_snapshot(info_accounts, "account", load_date))


def stage_cards(info_cards: DataFrame, load_date: dt.date | str, keep_stored: bool = False) -> DataFrame:
    """The card snapshot of a load date; card numbers stripped, one row per stored spelling."""
    staged = cards_staged(operational_snapshot(info_cards, "card_num", load_date))
    return staged if keep_stored else staged.drop("stored_card_num")


def fill_defaults(rows: DataFrame, schema: T.StructType, run_time: dt.datetime) -> DataFrame:
    """Rows in the columns of ``schema``; a column they lack takes its declared default.

    Creation and start of validity default to the run time, the end of validity
    to the open end and the deleted flag to 0; other columns to null.  Columns
    that are present keep their values, nulls included.
    """
    defaults = {"create_dt": run_time, "effective_from": run_time, "effective_to": OPEN_END, "deleted_flg": 0}
    return rows.select(*[F.col(f.name) if f.name in rows.columns
                         else F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in schema])
