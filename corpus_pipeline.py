"""From raw documents to packed training windows, in five stages.

Each stage takes all documents that the one before it kept.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerlens.llm import mixing, packing, quality_classifier, quality_rules, simhash
from ledgerlens.llm.common import id_remainder, read_documents, tokenizer_file
from ledgerlens.session import materialize


def _free_name(docs: DataFrame) -> str:
    key = "row_number"
    while key in docs.columns:
        key += "_"
    return key


def _numbered(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame, str]:
    """``docs`` with a number for each row, the same with that number as ``doc_id``, and the number's column.

    Decisions are then made on rows, whether or not a ``doc_id`` is known or its own.
    """
    key = _free_name(docs)
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()), name)
    return rows, rows.withColumn("doc_id", F.col(key)).drop(key), key


def _identified(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame, str]:
    """Like ``_numbered``, but where every row has a ``doc_id`` of its own, that is its number and nothing is written.

    For decisions that don't depend on the order of the numbers.  ``docs`` is read more than once.
    """
    shared = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if docs.schema["doc_id"].dataType != T.LongType() or not shared.isEmpty():
        return _numbered(docs, name)
    key = _free_name(docs)
    return docs.withColumn(key, F.col("doc_id")), docs, key


def _chosen(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose number is a ``doc_id`` of ``ids``, without the number."""
    return rows.join(ids.select(F.col("doc_id").alias(key)), key, "left_semi").drop(key).select(
        *[c for c in rows.columns if c != key])


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or don't look like any language; null and empty texts go too."""
    rows, by_row, key = _identified(docs, "documents-for-rules")
    return _chosen(rows, quality_rules.quality_verdicts(by_row).filter("kept"), key)


def reject_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from two thirds of the labels, finds likelier bad than good."""
    rows, by_row, key = _identified(docs, "documents-for-classifier")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(id_remainder(3) != 1)
    labels = rows.select("doc_id", key).join(labels, "doc_id").select(F.col(key).alias("doc_id"), "quality")
    scores = quality_classifier.quality_scores(by_row, labels, learn_from=F.lit(True))
    return _chosen(rows, scores.filter("score >= 0.5"), key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group, the first in the table."""
    rows, by_row, key = _numbered(docs, "documents-for-groups")
    groups = simhash.near_duplicate_groups(by_row.select("doc_id", "text"), words_each=3, distance=3)
    return _chosen(rows, groups.filter("doc_id = component_id"), key)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their target weights."""
    rows, by_row, key = _numbered(docs, "documents-for-mix")
    copies = mixing.mix_sources(by_row, weights=[5, 2, 1], share=1.5, limit=2).filter("copies > 0")
    chosen = copies.select(F.col("doc_id").alias(key), F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.join(chosen.select(key), key).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into windows of 2,048 tokens, next to similar documents."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, window=2048)


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
