"""A quality classifier learned from trusted positives and unlabelled text.

Clean documents are easy to trust; junk comes in kinds nobody has listed.  So
the classifier sees trusted positives and a mixture, documents that nobody has
labelled, and minimises the non-negative unbiased risk: the mixture's loss as
negatives, less what its positives contribute, never below zero.  Their share is
estimated by comparing the scores of both.  Inputs are counts over whole texts;
nothing but the text is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.common import labelled_sample, map_batches, texts
from ledgerlens.session import materialize

MAX_LABELLED = 20_000
MAX_MIXTURE = 20_000
MIN_MIXTURE = 1_000
SIGNS = b"#$%&*!|<>@=_~^/\\+{}[]().,;:'\"?-"


def text_features(text: bytes) -> list[float]:
    """Square roots of shares of kinds of characters, words and lines in a text, and its length."""
    if not text:
        return [0.0] * (len(SIGNS) + 12)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n, n_words = len(text), max(1, len(words))
    upper, lower, digits = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum()
    signs = seen[list(SIGNS)]
    shares = [*signs / n, signs[:12].sum() / n, upper / n, lower / n, digits / n, seen[128:].sum() / n,
              seen[:32].sum() / n, len(set(words)) / n_words, len(set(lines)) / len(lines),
              min(1.0, n_words / n * 2), 1 / n_words]
    return [*np.sqrt(shares), min(1.0, np.log1p(n_words) / 10), 1.0]


def feature_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every whole text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float32()))],
                                             names=["doc_id", "features"])

    return map_batches(texts(docs), counted, "doc_id long, features array<float>")


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                            rate: float = 0.05, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model by non-negative positive-unlabelled risk (Adam, from zero)."""
    w = np.zeros(positive.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = sigmoid(positive @ w), sigmoid(unlabelled @ w)
        as_negative = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        negative = unlabelled.T @ u / len(u) - prior * (positive.T @ p) / len(p)
        if as_negative >= 0:
            gradient = negative - prior * positive.T @ (1 - p) / len(p)
        else:  # the estimate of a loss can't be negative: the model has fitted the sample, so step back
            gradient = -negative
        gradient += penalty * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def positive_share(positive: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """The share of positives in a mixture, from the scores of known positives and of the mixture.

    Above any score lies at least that share of what lies there of the positives,
    so the least ratio of both tails bounds it.  It is taken where it is least
    after adding what chance may do to tails of these sizes, with probability
    ``doubt``.  Without scores of both it is a half.
    """
    if not len(positive) or not len(unlabelled):
        return 0.5
    cuts = np.unique(positive)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    p, u = above(positive), above(unlabelled)
    chance = sum(np.sqrt(np.log(4 / doubt) / 2 / len(scores)) for scores in (positive, unlabelled))
    best = int(np.argmin((u + chance) / p))
    return float(min(1.0, u[best] / p[best]))


def mixture_sample(features: DataFrame, labels: DataFrame, learn_from: Column, limit: int) -> DataFrame:
    """``features`` of at most ``limit`` documents without a label, drawn by hash.

    Where fewer than ``MIN_MIXTURE`` lack one, all of them count and labelled
    documents make up the rest, their labels unseen.
    """
    known = labels.filter("quality in (0, 1)").select("doc_id").distinct()
    rows = features.filter(learn_from | F.col("doc_id").isNull())

    def drawn(how: str, n: int, wanted: int) -> DataFrame:
        """``wanted`` of the n rows with a label (left_semi) or without (left_anti); the join sees few more than these."""
        share = int(min(1.0, 8 * wanted / max(1, n)) * (1 << 30))
        few = rows.filter(F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 30)) < share)
        return few.join(known, "doc_id", how).select("features").orderBy(F.xxhash64("features"), "features").limit(wanted)

    total, n = rows.count(), rows.select("doc_id").join(known, "doc_id", "left_anti").count()
    found = drawn("left_anti", n, limit)
    missing = min(limit, MIN_MIXTURE) - n
    return found.unionByName(drawn("left_semi", total - n, missing)) if missing > 0 else found


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column,
                   max_labelled: int = MAX_LABELLED, max_mixture: int = MAX_MIXTURE) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a text is of good quality, for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; only documents for which
    ``learn_from`` holds are learned from.  At most ``max_labelled`` positives are
    the trusted ones; negative labels aren't used.  The mixture is a sample of at
    most ``max_mixture`` documents without a label.  If fewer than ``MIN_MIXTURE``
    lack one, labelled documents fill it up, labels hidden.  Without positives every
    score is a half.  A null text is empty.
    """
    features = materialize(feature_rows(docs), "quality-features")
    sample = labelled_sample(labels.filter("quality = 1"), "quality", learn_from, max_labelled)
    table = lambda rows: np.array(rows["features"].tolist(), np.float64)
    trusted = features.join(F.broadcast(sample), "doc_id").orderBy("doc_id").limit(2 * max_labelled) \
        .select("features").toPandas()
    mixture = mixture_sample(features, labels, learn_from, max_mixture).toPandas() if len(trusted) else trusted
    weights = mean = spread = None
    if len(trusted) and len(mixture):
        x = table(mixture)
        mean, spread = x.mean(0), x.std(0) + 1e-3
        mean[-1], spread[-1] = 0.0, 1.0
        x, positive = (np.clip((rows - mean) / spread, -8, 8) for rows in (x, table(trusted)))
        # Any share ranks documents well enough to estimate it, on those not fitted.
        first = fit_positive_unlabelled(positive[::2], x[::2], 0.5)
        weights = fit_positive_unlabelled(positive, x, positive_share(positive[1::2] @ first, x[1::2] @ first))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, 0.5)
            if weights is not None and batch.num_rows:
                x = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
                found = 1 / (1 + np.exp(-np.clip(np.clip((x - mean) / spread, -8, 8) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

    return map_batches(features, score, "doc_id long, score double")
