"""Token files: one long array of ids with Elias-Fano document boundaries.

A corpus is written as shards in ascending ``doc_id`` order; each shard holds
segments.  A segment is one file row: the ids of its documents (16 bits each),
their ``doc_id`` values and the encoded positions where documents end.
A training job reads any document by selecting its boundary, without a table of
64-bit offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.common import map_batches, texts
from ledgerlens.llm.elias_fano import EliasFano
from ledgerlens.llm.word_tokens import word_tokens

SEGMENT = ("shard int, start long, n_tokens long, doc_ids array<long>, low_bits int, "
           "low binary, high binary, samples binary, ids binary")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode whole texts, end each with ``end_id`` and write them in ascending ``doc_id`` order.

    Null texts are empty documents of one id.  Rows that repeat a ``doc_id``
    follow each other, ordered by text; rows without one come first.  An empty
    table gives a folder that reads as an empty table.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, start = word_tokens(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = tokens.encode(batch["text"])
            ends = ids.offsets.to_numpy()[1:]
            flat = np.insert(ids.values.to_numpy(), ends, end_id)
            bounds = EliasFano.encode(ends + np.arange(1, len(ends) + 1))
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "start": start, "n_tokens": len(flat), "doc_ids": batch["doc_id"].to_pylist(),
                "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high,
                "samples": bounds.samples, "ids": flat.astype("<u2").tobytes()}], schema=_ARROW)
            start += len(flat)

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, SEGMENT).write.option("compression", "zstd").parquet(path)


_ARROW = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()),
                    ("high", pa.binary()), ("samples", pa.binary()), ("ids", pa.binary())])


def boundaries(segment: dict) -> EliasFano:
    """The document ends of a segment row."""
    return EliasFano(len(segment["doc_ids"]), segment["low_bits"], segment["low"], segment["high"],
                     segment["samples"])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a corpus; ``start`` counts the ids of all segments before each.

    Only the shard totals, one row per shard, are summed in one task and broadcast.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))
    return (segments.join(F.broadcast(starts), "shard")
            .withColumn("start", F.col("start") + F.col("shard_start")).drop("shard_start"))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: where its ids start, how many there are, and their checksum.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit numbers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                ends = boundaries(segment).decode()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(segment["ids"], "<u2").astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment["doc_ids"], pa.int64()), pa.array(starts + segment["start"]),
                    pa.array(ends - starts), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(read_segments(spark, path), decode,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")
