"""Runs of repeated words against trying every period of every text."""
import hashlib
import random

import pytest

from ledgerlens.llm import word_runs


def every_run(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            i = max(i, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(rng.randrange(80))]
    while words and rng.random() < 0.6:
        at, period = rng.randrange(len(words)), rng.randrange(1, 30)
        again = [words[at + i % min(period, len(words) - at)] for i in range(rng.randrange(60))]
        words = words[:at] + again + words[at + rng.randrange(3):]
    return words


def fibonacci_words(n):
    a, b = ["a"], ["a", "b"]
    while len(b) < n:
        a, b = b, b + a
    return b


def test_runs_equal_brute_force():
    rng = random.Random(7)
    split = [repetitive_text(rng) for _ in range(600)] + [fibonacci_words(300), ["same"] * 500, []]
    assert [list(map(tuple, runs.tolist())) for runs in word_runs.text_runs(split)] == [every_run(w) for w in split]


@pytest.mark.parametrize("at_once", [1, 1 << 18])
def test_rows(spark, docs, no_docs, monkeypatch, at_once):
    monkeypatch.setattr(word_runs, "AT_ONCE", at_once)
    rng = random.Random(8)
    split = [repetitive_text(rng) for _ in range(60)]
    rows = [(i, " \n".join(w) + " ") for i, w in enumerate(split)]
    found = word_runs.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = split[row.doc_id]
        runs = every_run(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert word_runs.repeated_runs(docs).count() == docs.count()
    assert word_runs.repeated_runs(no_docs).count() == 0
