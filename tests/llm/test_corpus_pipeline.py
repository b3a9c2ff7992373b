"""The corpus pipeline on odd tables: rows decide, not their identifiers."""
import collections

import corpus_pipeline
from ledgerlens.llm import quality_classifier
from ledgerlens.session import materialize
from pyspark.sql import functions as F

# Sentences and junk made up for this test.
GOOD = "The old harbour town was quiet that morning, and number {} of the boats had left before the sun came up over the hills."


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_number long")


def test_rejected_rows_go_whatever_their_id(spark):
    good = [(i % 3 or None, GOOD.format(i), "en", "a", 1, i) for i in range(12)]
    junk = [(i % 3 or None, "spam spam " * 40 + str(i), "en", "a", 1, i) for i in range(6)] + [(None, None, None, None, None, None)]
    kept = corpus_pipeline.reject_by_rules(spark, table(spark, good + junk), "")
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[-1]) == good


def test_rows_with_ids_of_their_own_are_not_copied(spark, monkeypatch, tmp_path):
    written = []
    keep = lambda df, name: written.append(name) or materialize(df, name)
    monkeypatch.setattr(corpus_pipeline, "materialize", keep)
    good = [(i, GOOD.format(i), "en", "a", 1, -i) for i in range(12)]
    junk = [(i, "spam spam " * 40 + str(i), "en", "a", 1, -i) for i in range(12, 18)]
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.reject_by_rules(spark, table(spark, good + junk), "")
    assert sorted(map(tuple, kept.collect())) == good
    assert corpus_pipeline.reject_by_classifier(spark, kept, str(tmp_path)).columns == kept.columns
    assert written == []
    assert corpus_pipeline.reject_by_rules(spark, table(spark, good + good[:1]), "").count() == 13 and len(written) == 1


def test_mix_counts_rows_of_one_id_apart(spark):
    rows = [(7, " ".join(["word"] * n), "en", s, n, n) for n in range(1, 40) for s in ("a", "b")]
    mixed = corpus_pipeline.mix(spark, table(spark, rows), "")
    assert max(collections.Counter(map(tuple, mixed.collect())).values()) <= 2 and mixed.columns[-1] == "row_number"


def test_all_stages(spark, tmp_path):
    rows = [(i if i % 9 else None, GOOD.format(i) + f" It was day {i * 7}." * (i % 4), "en", "ab"[i % 2], 1, i) for i in range(80)]
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    spark.read.parquet(f"{tmp_path}/documents.parquet").filter("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_mixture_takes_every_unlabelled_document_first(spark):
    features = spark.range(40_000).select(F.col("id").alias("doc_id"), F.array(F.col("id").cast("double")).alias("features"))
    labels = spark.range(400, 40_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    for limit in (400, 5000):
        found = [r.features[0] for r in quality_classifier.mixture_sample(features, labels, F.lit(True), limit).collect()]
        assert len(found) == min(limit, quality_classifier.MIN_MIXTURE) and sum(v < 400 for v in found) == 400
