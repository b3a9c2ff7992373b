"""Helpers shared by the text operators: streaming Arrow maps, document rows, vocabulary files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BATCH_BYTES = "16m"
# Spark already runs a task per core; the tokenizer's own threads would compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes, so that very long texts never pile up in one.

    Workers live on between tasks, so each task hands the memory it no longer uses back.
    """
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(released, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled_sample(labels: DataFrame, label: str, learn_from: Column, limit: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of at most ``limit`` labelled rows, the same on every run."""
    rows = labels.filter(learn_from & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    return (rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``divisor``: which fold a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
