"""Operational client, account and card changes applied to the history as a stream.

Rows of an operational table arrive as files in the order of the day they
were written.  Each micro-batch appends its rows to the stored change log
and, for every load date it completes, takes that date's snapshot from the
log and merges it into the dimension at the date's batch time, exactly as
the daily load does.  Dimension states are written per load date and a
replayed micro-batch rewrites only what it had not committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from ledgerlens.operators import scd2, staging
from ledgerlens.plans.model import valid_account_rows, valid_card_rows, valid_client_rows
from ledgerlens.plans.store import Store
from ledgerlens.schemas import ACCOUNTS, CARDS, CLIENTS, Dimension

SOURCES = {
    "info_clients": ("client_id", CLIENTS,
                     lambda rows, d: valid_client_rows(staging.stage_clients(rows, d))),
    "info_accounts": ("account", ACCOUNTS,
                      lambda rows, d: valid_account_rows(staging.stage_accounts(rows, d))),
    "info_cards": ("card_num", CARDS,
                   lambda rows, d: valid_card_rows(staging.stage_cards(rows, d))),
}


def change_batch(store: Store, table: str, schema: T.StructType, first: dt.date):
    """The ``foreachBatch`` function for one operational table's change stream."""
    key, dim, stage = SOURCES[table]

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = f"{table}_changes"
        if f"{batch_id:012d}" not in store.partitions(log, "batch"):
            store.write_partition(log, "batch", f"{batch_id:012d}", batch)
        rows = store.read_partitions(log, "batch", schema, upto=f"{batch_id:012d}")
        written = F.greatest(F.to_date(staging.state_time()), F.lit(first))
        dates = sorted(r[0] for r in batch.select(written.alias("d")).distinct().collect())
        for d in dates:
            before = store.latest_partition_before(dim.table, "batch", d.isoformat(), dim.schema)
            batch_ts = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
            store.write_partition(dim.table, "batch", d.isoformat(),
                                  scd2.merge_batch(before, stage(rows, d), dim, batch_ts))

    return handle


def start_change_stream(spark: SparkSession, table: str, source_dir: str, schema: T.StructType, store: Store,
                        checkpoint_dir: str, first: dt.date, files_per_batch: int = 4) -> StreamingQuery:
    """Apply every available change file of ``table`` (``availableNow``)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (stream.writeStream.foreachBatch(change_batch(store, table, schema, first))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def final_dimension(store: Store, dim: Dimension) -> DataFrame:
    return store.latest_partition(dim.table, "batch", dim.schema)
