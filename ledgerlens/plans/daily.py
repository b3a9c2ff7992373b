"""The daily load: one date from drops and operational tables to the fraud report.

Steps for load date d, each reading what the previous one wrote:

1. create missing tables; fail naming the feed if one of d's three drops is absent;
2. stage the drops (invalid and repeated transaction lines go to quarantine)
   and the operational snapshots, recording the constraint findings of d;
3. merge each dimension: the state before d plus d's batch at d + 1 day;
4. append d's facts (unknown cards to a side table); fail on empty input;
5. insert passports not stored yet into the blacklist fact;
6. write the fraud report partition report_dt = d (and its contact warnings);
7. clear staging.

Every write is a new attempt read back only once committed, and every step
recomputes from the state before d, so re-running a date changes nothing
and a run stopped after any step can simply be started again.

A date can be loaded after later ones, when its files were late.  Its snapshots
then go between the stored versions, transactions and passports that it lists
first move to it, and the reports of all later dates are written again.  The
drops of later dates are staged again only where they share such rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.ids import stable_uuid
from ledgerlens.operators import checks, facts, hit_history, report, rules, scd2, staging
from ledgerlens.plans.model import Warehouse, batches_of_keys, valid_account_rows, valid_card_rows, valid_client_rows
from ledgerlens.plans.store import Store
from ledgerlens.schemas import (ACCOUNTS, BLACKLIST_FACT_LIMIT, CARDS, CLIENTS, DIMENSIONS, FACT_BLACKLIST,
                                FACT_TRANSACTIONS, QUARANTINE, REP_FRAUD, STG_ACCOUNTS, STG_BLACKLIST,
                                STG_CARDS, STG_CLIENTS, STG_TERMINALS, STG_TRANSACTIONS, TERMINALS,
                                UNKNOWN_CARD_TRANSACTIONS, Dimension, parse_schema)
from ledgerlens.session import materialize
from ledgerlens.sources.feeds import (RawTables, as_date, dated_drop_counts, load_dates, read_blacklist_rows,
                                      read_terminal_rows, read_transaction_lines, rows_of_date)

STAGING_TABLES = {
    "stg_transactions": STG_TRANSACTIONS, "stg_terminals": STG_TERMINALS,
    "stg_passport_blacklist": STG_BLACKLIST, "stg_clients": STG_CLIENTS,
    "stg_accounts": STG_ACCOUNTS, "stg_cards": STG_CARDS,
}
FINDINGS = parse_schema("table_name string, rule string, column_name string, findings bigint, load_date date")
NULL_CONTACTS = parse_schema("event_dt timestamp_ntz, event_type string, passport string, fio string, phone string, "
                        "missing string, report_dt date")
WAREHOUSE_TABLES = ["dim_terminals", "dim_clients", "dim_accounts", "dim_cards", "fact_transactions",
                    "fact_passport_blacklist", "rep_fraud"]
OTHER_TABLES = ["quarantine_transactions", "unknown_card_transactions", "constraint_findings",
                "report_null_contacts"]
STEPS = ["staging", "dim_terminals", "dim_clients", "dim_accounts", "dim_cards", "facts", "blacklist", "report"]


class StoppedAfter(RuntimeError):
    """Raised when a load is told to stop after a step (used to exercise restarts)."""


def _key(d: dt.date) -> str:
    return d.isoformat()


def _batch_time(d: dt.date) -> dt.datetime:
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time())


def loaded_dates(store: Store) -> list[dt.date]:
    """The dates whose load has been finished, ascending."""
    return [dt.date.fromisoformat(v) for v in store.partitions("rep_fraud", "report_dt")]


def run_together(*jobs: Callable[[], object]) -> None:
    """Submit independent Spark jobs from parallel threads; they share the executors.

    Each job is one table write of the same step, so none reads another's output.
    The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
    for f in futures:
        f.result()


def create_tables(store: Store) -> None:
    """Create the directories of every warehouse, staging and side table."""
    for table in [*STAGING_TABLES, *WAREHOUSE_TABLES, *OTHER_TABLES]:
        store.ensure_table(table)


def read_dimension(store: Store, dim: Dimension, through: dt.date | None = None) -> DataFrame:
    """A dimension as it stands, or as it stood once the batch of ``through`` was applied.

    The newest snapshot holds the whole history, from which every earlier state follows.
    """
    newest = store.latest_partition(dim.table, "batch", dim.schema)
    return newest if through is None else scd2.as_loaded(newest, _batch_time(through))


def staged_ids_before(store: Store, d: dt.date) -> DataFrame:
    """Transaction ids staged on earlier dates: the facts plus the unknown-card side table."""
    f = store.read_partitions("fact_transactions", "load_date", FACT_TRANSACTIONS, before=_key(d))
    u = store.read_partitions("unknown_card_transactions", "load_date", UNKNOWN_CARD_TRANSACTIONS, before=_key(d))
    return f.select("transaction_id").unionByName(u.select("transaction_id"))


def check_drops(spark: SparkSession, raw: RawTables, d: dt.date) -> None:
    """Fail, naming the feed and the date, when one of d's three drops has no rows."""
    feeds = {"transactions": raw.txn_feed, "terminals": raw.terminal_feed, "passport_blacklist": raw.blacklist_feed}
    dated_drop_counts(spark, feeds, [d]).collect()


def stage_drops(spark: SparkSession, raw: RawTables, store: Store, d: dt.date) -> dict[str, DataFrame]:
    """Stage d's three drops, quarantine rejected lines and record d's constraint findings."""
    check_drops(spark, raw, d)
    lines = read_transaction_lines(rows_of_date(raw.txn_feed, d, "transactions"))
    terms = read_terminal_rows(rows_of_date(raw.terminal_feed, d, "terminals"))
    bl = read_blacklist_rows(rows_of_date(raw.blacklist_feed, d, "passport_blacklist"))
    earlier = staged_ids_before(store, d)
    run_together(
        lambda: store.write_partition("quarantine_transactions", "load_date", _key(d),
                                      staging.quarantine_transactions(lines, earlier)),
        lambda: store.write_snapshot("stg_transactions", staging.stage_transactions(lines, earlier)),
        lambda: store.write_snapshot("stg_terminals", staging.stage_terminals(terms)),
        lambda: store.write_snapshot("stg_passport_blacklist", staging.stage_blacklist(bl)))
    return {"lines": lines, "terminals": terms, "blacklist": bl}


def stage_operational(raw: RawTables, store: Store, d: dt.date, drops: dict[str, DataFrame]) -> None:
    """Stage d's client, account and card snapshots (accounts before cards) and their findings.

    If any of the three writes fails, every staging table is emptied and the
    error is raised again.
    """
    clients = staging.stage_clients(raw.info_clients, d)
    accounts = staging.stage_accounts(raw.info_accounts, d)
    cards = staging.stage_cards(raw.info_cards, d, keep_stored=True)
    summary = checks.constraint_summary(
        checks.not_null_findings(drops["lines"], drops["terminals"], drops["blacklist"], accounts, cards),
        checks.unique_key_findings(drops["lines"], drops["terminals"], drops["blacklist"], clients, cards),
        checks.length_limit_findings(drops["lines"], drops["terminals"], drops["blacklist"], clients, accounts,
                                     cards),
        checks.reference_findings(cards, accounts))
    try:
        run_together(
            lambda: store.write_partition("constraint_findings", "load_date", _key(d),
                                          summary.withColumn("load_date", F.lit(d))),
            lambda: store.write_snapshot("stg_clients", clients),
            lambda: store.write_snapshot("stg_accounts", accounts))
        store.write_snapshot("stg_cards", cards.drop("stored_card_num"))
    except Exception:
        clear_staging(store)
        raise


def clear_staging(store: Store) -> None:
    """Replace every staging table with an empty one."""
    for table in STAGING_TABLES:
        store.write_empty_snapshot(table)


def _dimension_batch(store: Store, dim: Dimension) -> DataFrame:
    if dim is TERMINALS:
        return store.read_snapshot("stg_terminals", STG_TERMINALS)
    if dim is CLIENTS:
        return valid_client_rows(store.read_snapshot("stg_clients", STG_CLIENTS))
    if dim is ACCOUNTS:
        return valid_account_rows(store.read_snapshot("stg_accounts", STG_ACCOUNTS))
    return valid_card_rows(store.read_snapshot("stg_cards", STG_CARDS))


def merge_dimension(raw: RawTables, store: Store, dim: Dimension, d: dt.date) -> None:
    """Apply d's staged batch to the dimension, also between batches applied before."""
    batch, before = _dimension_batch(store, dim), d - dt.timedelta(days=1)
    last = max(store.partitions(dim.table, "batch"), default="")
    if _key(d) >= last:
        merged = scd2.merge_batch(read_dimension(store, dim, before), batch, dim, _batch_time(d))
        store.write_partition(dim.table, "batch", _key(d), merged)
        return
    values = [dim.key, *dim.tracked]
    stored = scd2.current_versions(read_dimension(store, dim, d))
    keys = materialize(batch.select(*values).exceptAll(stored.select(*values)).select(dim.key).distinct(), "changed-keys")
    if not keys.isEmpty():
        dates = [d, *[later for later in loaded_dates(store) if later > d]]
        rows = batches_of_keys(raw, dim, keys, dates)
        merged = scd2.insert_batches(read_dimension(store, dim), rows, dim, _batch_time(before))
        store.write_partition(dim.table, "batch", last, merged)


def load_facts(store: Store, d: dt.date) -> None:
    """Append d's staged transactions with a known card; the rest go to the side table."""
    staged = store.read_snapshot("stg_transactions", STG_TRANSACTIONS)
    cards = read_dimension(store, CARDS, d)
    if staged.isEmpty():
        raise RuntimeError(f"no staged transactions for {d}")
    if cards.isEmpty():
        raise RuntimeError(f"card dimension is empty when loading {d}")
    run_together(
        lambda: store.write_partition("fact_transactions", "load_date", _key(d),
                                      facts.fact_transactions(staged, cards)),
        lambda: store.write_partition("unknown_card_transactions", "load_date", _key(d),
                                      facts.unknown_card_transactions(staged, cards)))


def load_blacklist(store: Store, d: dt.date) -> None:
    """Insert d's staged passports that are not stored yet; stored ones keep their first listing."""
    stored = store.read_partitions("fact_passport_blacklist", "load_date", FACT_BLACKLIST, before=_key(d))
    incoming = (store.read_snapshot("stg_passport_blacklist", STG_BLACKLIST)
                .filter(F.length("passport") <= BLACKLIST_FACT_LIMIT))
    new = facts.insert_if_absent(stored, incoming, ["passport"]).select(
        stable_uuid("fact_passport_blacklist", "passport").alias("id"), "passport", "blacklist_date",
        F.lit(d).alias("load_date"))
    store.write_partition("fact_passport_blacklist", "load_date", _key(d), new)


def _dates_to_stage_again(store: Store, d: dt.date) -> list[dt.date]:
    """Later dates holding transactions or passports that d lists first, or whose cards are known only now."""
    def rows(table: str, schema, **span) -> DataFrame:
        return store.read_partitions(table, "load_date", schema, **span)

    own, later = {"upto": _key(d), "after": _key(d - dt.timedelta(days=1))}, {"after": _key(d)}
    unknown = rows("unknown_card_transactions", UNKNOWN_CARD_TRANSACTIONS, **later)
    ids = [rows("fact_transactions", FACT_TRANSACTIONS, **span).select("transaction_id", "load_date").unionByName(
        rows("unknown_card_transactions", UNKNOWN_CARD_TRANSACTIONS, **span).select("transaction_id", "load_date"))
        for span in (later, own)]
    listed = [rows("fact_passport_blacklist", FACT_BLACKLIST, **span) for span in (later, own)]
    found = (ids[0].join(ids[1], "transaction_id", "left_semi").select("load_date")
             .unionByName(listed[0].join(listed[1], "passport", "left_semi").select("load_date"))
             .unionByName(facts.with_known_card(unknown, read_dimension(store, CARDS)).select("load_date")))
    return sorted(row.load_date for row in found.distinct().collect())  # a row for each load date at most


def _report(fact: DataFrame, listed: DataFrame, dims: dict[str, DataFrame], d: dt.date,
            include_cities: bool = False) -> tuple[DataFrame, DataFrame]:
    lookup = rules.card_lookup(dims["dim_cards"], dims["dim_accounts"], dims["dim_clients"], listed)
    enriched = rules.enrich_transactions(fact, lookup)
    parts = [rules.passport_and_contract(enriched, d), rules.guessing_rule(fact, lookup, d)]
    if include_cities:
        parts.append(rules.cities_rule(enriched, dims["dim_terminals"], d, clients=scd2.current_versions(dims["dim_clients"])))
    rep = report.fraud_report(*parts)
    return rep, report.null_contacts(rep).withColumn("report_dt", F.lit(d))


def report_for(store: Store, d: dt.date, include_cities: bool = False) -> tuple[DataFrame, DataFrame]:
    """The fraud report rows for as_of = d over everything loaded through d, and its warnings."""
    fact = store.read_partitions("fact_transactions", "load_date", FACT_TRANSACTIONS, upto=_key(d))
    listed = store.read_partitions("fact_passport_blacklist", "load_date", FACT_BLACKLIST, upto=_key(d))
    return _report(fact, listed, {dim.table: read_dimension(store, dim, d) for dim in DIMENSIONS}, d, include_cities)


def write_report(store: Store, d: dt.date) -> None:
    """Write partition report_dt = d of the report and of its contact warnings."""
    rep, warnings = report_for(store, d)
    run_together(lambda: store.write_partition("rep_fraud", "report_dt", _key(d), rep),
                 lambda: store.write_partition("report_null_contacts", "report_dt", _key(d), warnings))


def daily_load(spark: SparkSession, raw: RawTables, store: Store, load_date, stop_after: str | None = None) -> None:
    """Run the whole load of one date; ``stop_after`` names a step to stop after (see ``STEPS``).

    To load a date after later ones, ``raw`` must hold the drops of those as well.
    """
    d = as_date(load_date)

    def done(step: str) -> None:
        if stop_after == step:
            raise StoppedAfter(f"stopped after {step} while loading {d}")

    create_tables(store)
    drops = stage_drops(spark, raw, store, d)
    stage_operational(raw, store, d, drops)
    done("staging")
    if stop_after in {dim.table for dim in DIMENSIONS}:
        # one at a time, so the load can stop between two dimensions
        for dim in DIMENSIONS:
            merge_dimension(raw, store, dim, d)
            done(dim.table)
    else:
        run_together(*[lambda dim=dim: merge_dimension(raw, store, dim, d) for dim in DIMENSIONS])
    load_facts(store, d)
    done("facts")
    load_blacklist(store, d)
    later = [other for other in loaded_dates(store) if other > d]
    for other in _dates_to_stage_again(store, d) if later else []:
        stage_drops(spark, raw, store, other)
        load_facts(store, other)
        load_blacklist(store, other)
    done("blacklist")
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda other: write_report(store, other), [d, *later]))
    done("report")
    clear_staging(store)


def roll_back(store: Store, last_kept: dt.date) -> None:
    """Undo every load after ``last_kept``, from the stored tables alone; loading can go on with the next date."""
    key = _key(last_kept)
    for dim in DIMENSIONS:
        if max(store.partitions(dim.table, "batch"), default="") > key:
            store.write_partition(dim.table, "batch", key, read_dimension(store, dim, last_kept))
    dated = dict.fromkeys(["fact_transactions", "fact_passport_blacklist", "quarantine_transactions",
                           "unknown_card_transactions", "constraint_findings"], "load_date")
    batches = {dim.table: "batch" for dim in DIMENSIONS}
    for table, column in {"rep_fraud": "report_dt", "report_null_contacts": "report_dt", **dated, **batches}.items():
        for value in store.partitions(table, column):
            if value > key:
                store.withdraw_partition(table, column, value)


def initial_load(spark: SparkSession, raw: RawTables, store: Store, first: dt.date, last: dt.date) -> None:
    """Fill an empty warehouse with a range of dates, as loading them one by one would leave it.

    Histories and facts of all dates are built in one pass, in which windows
    apply each key's dates in order; so are the reports, from the days on which
    each version stood.  One job writes a table's partitions of all dates, so the
    number of jobs and broadcast tables does not grow with the dates.
    """
    dates = load_dates(first, last)
    feeds = {"transactions": raw.txn_feed, "terminals": raw.terminal_feed, "passport_blacklist": raw.blacklist_feed}
    dated_drop_counts(spark, feeds, dates).collect()  # three rows per date
    create_tables(store)
    w = Warehouse(raw, first, last)
    built = {"dim_terminals": w.dim_terminals, "dim_clients": w.dim_clients, "dim_accounts": w.dim_accounts,
             "dim_cards": w.dim_cards}
    run_together(*[lambda t=t, df=df: store.write_partition(t, "batch", _key(last), df) for t, df in built.items()])
    dims = {dim.table: read_dimension(store, dim, last) for dim in DIMENSIONS}
    staged = materialize(w.staged_transactions, "staged")
    by_date = {"fact_transactions": facts.fact_transactions(staged, dims["dim_cards"]),
               "unknown_card_transactions": facts.unknown_card_transactions(staged, dims["dim_cards"]),
               "fact_passport_blacklist": w.fact_blacklist, "quarantine_transactions": w.quarantined_transactions,
               "constraint_findings": w.constraint_findings}
    keys = [_key(d) for d in dates]
    for table, df in by_date.items():
        store.write_partitions(table, "load_date", keys, df)
    fact = store.read_partitions("fact_transactions", "load_date", FACT_TRANSACTIONS)
    listed = store.read_partitions("fact_passport_blacklist", "load_date", FACT_BLACKLIST)
    flagged = hit_history.flagged_days(dims["dim_cards"], dims["dim_accounts"], dims["dim_clients"], listed, last,
                                       hit_history.REPORT_DETAILS)
    store.write_partitions("rep_fraud", "report_dt", keys, hit_history.daily_reports(fact, flagged, last))
    reports = store.read_partitions("rep_fraud", "report_dt", REP_FRAUD)
    store.write_partitions("report_null_contacts", "report_dt", keys, report.null_contacts(reports, ["report_dt"]))


def warehouse_tables(store: Store) -> dict[str, DataFrame]:
    """The seven warehouse tables as they stand."""
    out = {dim.table: read_dimension(store, dim) for dim in DIMENSIONS}
    out["fact_transactions"] = store.read_partitions("fact_transactions", "load_date", FACT_TRANSACTIONS)
    out["fact_passport_blacklist"] = store.read_partitions("fact_passport_blacklist", "load_date", FACT_BLACKLIST)
    out["rep_fraud"] = store.read_partitions("rep_fraud", "report_dt", REP_FRAUD)
    return out


def table_counts(store: Store) -> DataFrame:
    """One row per warehouse table with its row count, computed by Spark."""
    out = None
    for name, df in warehouse_tables(store).items():
        part = df.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


__all__ = ["daily_load", "initial_load", "roll_back", "loaded_dates", "table_counts", "warehouse_tables", "report_for", "create_tables", "clear_staging",
           "stage_drops", "stage_operational", "merge_dimension", "load_facts", "load_blacklist",
           "write_report", "StoppedAfter", "STEPS", "QUARANTINE"]
