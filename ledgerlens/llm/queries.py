"""Corpus jobs over the documents table, each a function of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import (jaccard_join, mixing, packing, quality_classifier, quality_rules, simhash, spot_signatures,
                            token_alignment, token_counts as counts, token_files, toxicity)
from ledgerlens.llm.common import id_remainder, read_documents, tokenizer_file
from ledgerlens.session import shared_scratch_dir


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the corpus into token files and list where each document lies in them."""
    path = shared_scratch_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, sf_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.document_index(spark, path)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens per document, to find those over a 512-token window."""
    return counts.token_counts(read_documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), limit=512)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in at most 3 bits."""
    return simhash.near_duplicate_groups(read_documents(spark, sf_dir), words_each=3, distance=3)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"),
                                    end_id=1, window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighed 5, 2 and 1 in turn, takes from each document."""
    mix = mixing.mix_sources(read_documents(spark, sf_dir), weights=[5, 2, 1], share=1.5, limit=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and the quality rules' verdict on each document."""
    return quality_rules.quality_verdicts(read_documents(spark, sf_dir))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance of good quality per document; a third of the documents is held out from learning."""
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    scores = quality_classifier.quality_scores(
        read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance of toxicity and toxic passages per document; a quarter is held out from learning."""
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    docs = read_documents(spark, sf_dir)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), learn_from=~held_out)
    return toxicity.toxic_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spot-signature fingerprints per document, and how alike they stay when half the text is replaced."""
    return spot_signatures.fingerprint_edits(read_documents(spark, sf_dir))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 80% of their distinct five-word shingles."""
    return jaccard_join.similar_document_groups(read_documents(spark, sf_dir), words_each=5, percent=80)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document, and how usual their token pairs are."""
    return token_alignment.align_tokens(read_documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))
