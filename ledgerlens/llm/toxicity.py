"""Toxic passages: segments of a text whose words speak for toxicity far more than chance allows.

Every word has a log-odds score from labelled documents, drawn by a Dirichlet
prior towards the score of its first letters, and that towards zero; the less
sure a score is, the more of it is taken off.  A small drift lowers all scores, so
that sums fall in clean text.  One linear scan finds
all maximal-scoring segments of a text.  Extreme-value theory says how many
segments of a score chance would leave in a clean text that long; what exceeds it
is summed per document and turned into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.common import labelled_sample, map_batches, texts
from ledgerlens.session import materialize

MAX_LABELLED = 20_000
STEM = 5
PRIOR = 10.0  # weight of the prior, in documents
DRIFT = 0.3  # taken off every word's log-odds
ERRORS = 2.0  # standard errors by which log-odds are drawn towards zero
TAIL = 0.05  # share of clean segments, the highest, that chance is fitted to


def letter_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters of each text."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^a-z\x{aa}-\x{10ffff}]+", " ")
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a row of word scores, as (first word, last word, score), in one pass."""
    turns = np.flatnonzero(np.diff(np.concatenate([[False], scores > 0, [False]])))
    starts, ends = turns[::2], turns[1::2]  # neighbouring words above zero always belong together
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list[float]] = []  # first, last, sum before, sum after, nearest earlier one with less before
    for first, end, before, after in zip(starts.tolist(), ends.tolist(), sums[starts].tolist(), sums[ends].tolist()):
        new = [first, end - 1, before, after, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], end - 1, found[j][2], after, -1]
            del found[j:]
    return [(int(a), int(b), after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words and stems, and the constants that calibrate segments and documents."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0
    density: float = 1e-4
    bias: float = -3.0
    slope: float = 0.5
    _known: dict[str, float] = field(default_factory=dict)

    def _score(self, word: str) -> float:
        score = self.words.get(word)
        if score is None:
            score = self.stems.get(word[:STEM], 0.0)
        self._known[word] = score
        return score

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text: its number of words and its maximal segments."""
        if len(self._known) > 500_000:
            self._known.clear()
        words = letter_words(texts)
        units = words.values.dictionary_encode()
        known = self._known.get
        scores = np.array([s if (s := known(w)) is not None else self._score(w)
                           for w in units.dictionary.to_pylist()] or [0.0]) - DRIFT
        places, bounds = units.indices.to_numpy(), words.offsets.to_numpy()
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield end - start, maximal_segments(scores[places[start:end]])

    def calibrate(self, chance: np.ndarray, n_words: int) -> None:
        """Fit the tail of the segment scores that ``n_words`` of clean text hold, which falls off exponentially.

        Two segments and 2,000 words are added for small samples.
        """
        least = float(np.quantile(chance, 1 - TAIL)) if len(chance) else 0.0
        tail = chance[chance >= least]
        self.decay = float(np.clip((len(tail) + 2) / ((tail - least).sum() + 2), 0.3, 3.0))
        self.density = (len(tail) + 2) / (n_words + 2000) * math.exp(self.decay * least)

    def expected(self, n_words: int, score: float) -> float:
        """How many segments of at least this score chance leaves in a clean text."""
        return self.density * max(n_words, 1) * math.exp(-self.decay * score)

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """How far segment scores exceed chance: minus the logarithm of their expected number, summed."""
        chance = math.log(self.density * max(n_words, 1))
        return sum(over for s in scores if (over := self.decay * s - chance) > 0)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -30, 30))))


def _word_scores(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> tuple[dict[str, float], dict[str, float]]:
    """Log-odds of words and stems from the labelled documents that have them."""
    base = toxic / (toxic + clean)

    def log_odds(t: int, c: int, share: float) -> float:
        t, c = t + PRIOR * share, c + PRIOR * (1 - share)
        found = math.log(t / c) - math.log(base / (1 - base))
        return math.copysign(max(0.0, abs(found) - ERRORS * math.sqrt(1 / t + 1 / c)), found)

    by_stem = {w[1:]: (t, c) for w, t, c in counts if w[0] == "s"}
    stems = {s: log_odds(t, c, base) for s, (t, c) in by_stem.items()}
    words = {}
    for word, t, c in counts:
        if word[0] == "w":
            stem_t, stem_c = by_stem[word[1:1 + STEM]]
            share = (stem_t + PRIOR * base) / (stem_t + stem_c + PRIOR)
            words[word[1:]] = log_odds(t, c, share)
    return words, stems


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope by damped Newton steps, lightly held towards a mild slope."""
    start, pull = np.array([-2.0, 0.3]), np.array([0.01, 1.0])
    w, rows = start, np.stack([np.ones(len(x)), x], 1)
    loss = lambda w: np.logaddexp(0, rows @ w).sum() - y @ (rows @ w) + pull @ (w - start) ** 2 / 2
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + np.diag(pull),
                               rows.T @ (p - y) + pull * (w - start))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column,
                 max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents where ``learn_from`` holds.

    Two thirds of them give the word scores, the others the calibration.
    """
    sample = labelled_sample(labels, "toxic", learn_from, max_labelled)
    rows = materialize(texts(docs).join(F.broadcast(sample), "doc_id")
                       .withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-texts")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, label in zip(letter_words(batch["text"]), batch["label"].to_pylist()):
                own = {w for w in words.as_py() if w}
                units = ["w" + w for w in own] + ["s" + w for w in {w[:STEM] for w in own}]
                yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array([label] * len(units), pa.int32())],
                                                 names=["unit", "label"])

    learned = rows.filter(~F.col("calibrates"))
    per_label = dict(learned.groupBy("label").count().collect())
    toxic, clean = per_label.get(1, 0), per_label.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, {})
    counts = (map_batches(learned.select("text", "label"), words_of, "unit string, label int").groupBy("unit")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    stem = F.concat(F.lit("s"), F.substring("unit", 2, STEM))
    seen = counts.filter(F.col("toxic") > 0).select(stem.alias("stem")).distinct()
    # Words whose stem no toxic document has share the score of that stem.
    kept = (counts.withColumn("stem", stem).join(seen.withColumn("seen", F.lit(True)), "stem", "left")
            .filter(F.col("seen") | F.col("unit").startswith("s")).select("unit", "toxic", "clean"))
    model = ToxicityModel(*_word_scores([tuple(r) for r in kept.collect()], toxic, clean))  # words of the sample

    def segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.segments(batch["text"]))
            yield pa.RecordBatch.from_arrays([
                batch["label"], pa.array([n for n, _ in found], pa.int64()),
                pa.array([[s for _, _, s in parts] for _, parts in found], pa.list_(pa.float64()))],
                names=["label", "n_words", "scores"])

    held = map_batches(rows.filter("calibrates").select("text", "label"), segments_of,
                       "label int, n_words long, scores array<double>").collect()  # numbers of the sample
    clean_words = sum(r["n_words"] for r in held if r["label"] == 0)
    chance = np.array([s for r in held if r["label"] == 0 for s in r["scores"]])
    model.calibrate(chance, clean_words)
    x = np.array([model.evidence(r["n_words"], r["scores"]) for r in held])
    y = np.array([r["label"] for r in held], float)
    if len(y):
        model.bias, model.slope = _fit_logistic(x, y)
    return model


def toxic_passages(docs: DataFrame, model: ToxicityModel, significant: float = 0.01) -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` of every row of ``docs``.

    ``score`` is the document's chance of being toxic.  ``passages`` lists the
    segments that chance would leave in fewer than ``significant`` of such
    texts: first and last word (counted from 0), score and that expectation.
    Null and empty texts have no passages and the score of clean text.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for n, segments in model.segments(batch["text"]):
                scores.append(model.probability(model.evidence(n, [s for _, _, s in segments])))
                passages.append([{"first": a, "last": b, "score": s, "expected": e} for a, b, s in segments
                                 if (e := model.expected(n, s)) <= significant])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()),
                                              pa.array(passages, _PASSAGES)], names=["doc_id", "score", "passages"])

    return map_batches(texts(docs), scan, "doc_id long, score double, "
                       "passages array<struct<first: int, last: int, score: double, expected: double>>")


_PASSAGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64()),
                                ("expected", pa.float64())]))
