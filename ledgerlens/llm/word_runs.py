"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that is at least two periods and ``shortest`` words long and
that no neighbouring word extends.  All runs of a text are found, whatever
their period.

Texts are searched many at a time, as one sequence of word numbers in which a
number of its own ends each text.  The search asks, for blocks of 4, 8, 16, ...
words, where in the window to their right the same block occurs again:

* prefix doubling gives the suffix array and, on the way, a number for each
  block, so that two stretches are compared in a few steps;
* all occurrences of a block lie side by side in the suffix array, and a wavelet
  tree over it returns the next one behind a given word;
* occurrences that overlap form a progression.  The distances to its members
  are the candidate periods, except where block and progression lie in one run
  of the progression's own, smaller period.

Each candidate is extended to both sides, which settles whether it is a run.
A block of ``b`` words is tried at every ``b/2``-th word and finds the periods
from ``1.5 b - 1`` to ``3 b - 2``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.common import map_batches, texts

AT_ONCE = 1 << 18  # words searched together; memory is about 200 bytes for each


class Suffixes:
    """Suffix array of a sequence, and the equality of its stretches of 1, 2, 4, ... words.

    ``levels[k][i]`` is the place in ``order`` of the first suffix that begins with
    the same ``2 ** k`` words as suffix ``i``.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        self.levels = [self._places(np.arange(n), self.order, codes[self.order], np.zeros(n, np.int64))]
        width = 1
        while True:
            last = self.levels[-1]
            shared = np.bincount(last, minlength=n)[last[self.order]] > 1
            slots = np.flatnonzero(shared)
            if not len(slots):
                break
            rows = self.order[slots]
            after = last[np.minimum(rows + width, n - 1)]
            by = np.lexsort((after, last[rows]))
            rows, after = rows[by], after[by]
            self.order[slots] = rows
            self.levels.append(self._places(slots, rows, last[rows], after, last))
            width *= 2

    @staticmethod
    def _places(slots: np.ndarray, rows: np.ndarray, first: np.ndarray, second: np.ndarray,
                before: np.ndarray | None = None) -> np.ndarray:
        """Number each row by the slot where its group of equal (first, second) starts."""
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[:len(rows)]
        out = np.empty(len(rows), np.int32) if before is None else before.copy()
        out[rows] = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        return out

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words are equal from positions i and j on, or before them."""
        i, j, total = i.copy(), j.copy(), np.zeros(len(i), np.int64)
        n = len(self.order)
        for k in reversed(range(len(self.levels))):
            width, level = 1 << k, self.levels[k]
            if back:
                inside = (i >= width) & (j >= width)
                same = inside & (level[np.maximum(i - width, 0)] == level[np.maximum(j - width, 0)])
                i, j = i - width * same, j - width * same
            else:
                same = (i < n) & (j < n) & (level[np.minimum(i, n - 1)] == level[np.minimum(j, n - 1)])
                i, j = i + width * same, j + width * same
            total += width * same
        return total


class WaveletTree:
    """Finds the least value from ``x`` on in any slice of an array of numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = int(max(values, default=0)).bit_length()
        self.zeros: list[np.ndarray] = []
        for bit in reversed(range(self.bits)):
            one = values >> bit & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Per slice ``low:high`` the least value that is at least ``x``, or -1."""
        low, high, start, end, smaller = low, high, low, high, np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b, one = zeros[start], zeros[end], x >> bit & 1 == 1
            smaller += np.where(one, b - a, 0)
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
        found = (smaller < high - low) & (x >> self.bits == 0)
        start, end, rank, value = low, high, smaller, np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[start], zeros[end]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value += one.astype(np.int64) << bit
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
            start, end = np.minimum(start, len(zeros) - 1), np.minimum(end, len(zeros) - 1)
        return np.where(found, value, -1)


def _candidates(suffixes: Suffixes, tree: WaveletTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``2 ** k`` words and distances at which they occur again, that may be periods."""
    width, level, n = 1 << k, suffixes.levels[k], len(suffixes.order)
    low = 1 if k == 2 else 3 * width // 2 - 1
    high = 3 * width - 2
    members = np.bincount(level, minlength=n)
    block = np.arange(0, n, width // 2)
    block = block[members[level[block]] > 1]
    first, size = level[block].astype(np.int64), members[level[block]]
    at, blocks, distances = block + low, [], []
    while len(block):
        found = tree.successor(first, first + size, at)
        near = (found >= 0) & (found <= block + high)
        block, first, size, found = block[near], first[near], size[near], found[near]
        after = tree.successor(first, first + size, found + 1)
        step = after - found
        chain = (after >= 0) & (step <= width // 2)
        step = np.where(chain, step, 1)
        # a progression goes on for as long as the words repeat with its step
        reach = np.where(chain, suffixes.common(found, found + step), 0)
        more = np.where(chain, np.minimum(step + reach - width, block + high - found) // step, 0)
        inside = chain & (suffixes.common(block, block + step) + step >= found - block + width)
        more_kept = np.where(inside, 0, more)
        kept = ~inside | (found - block == step)
        rows = np.repeat(np.flatnonzero(kept), more_kept[kept] + 1)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(more_kept[kept] + 1) - more_kept[kept] - 1, more_kept[kept] + 1)
        blocks.append(block[rows])
        distances.append((found - block)[rows] + nth * step[rows])
        at = found + more * step + 1
    return np.concatenate([np.zeros(0, np.int64), *blocks]), np.concatenate([np.zeros(0, np.int64), *distances])


def find_runs(codes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of a sequence of word numbers: rows (start, length, period) by start, then period.

    ``shortest`` must be 10 or more.  The last number must occur nowhere else.
    """
    suffixes = Suffixes(codes)
    if len(suffixes.levels) < 3:
        return np.zeros((0, 3), np.int64)
    tree = WaveletTree(suffixes.order)
    found = []
    for k in range(2, len(suffixes.levels)):
        block, period = _candidates(suffixes, tree, k)
        before = suffixes.common(block, block + period, back=True)
        length = before + period + suffixes.common(block, block + period)
        keep = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([block - before, length, period], axis=1)[keep])
    runs = np.unique(np.concatenate(found), axis=0)
    least = np.ones(len(runs), bool)  # of one stretch, the smallest period comes first
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _summary(words: list[str], runs: np.ndarray) -> tuple:
    """The columns of one text after ``doc_id``."""
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist())
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = " ".join([w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]) if len(runs) else " ".join(words)
    longest = (None,) * 4
    if len(runs):
        start, length, period = runs[np.argmax(runs[:, 1])].tolist()
        longest = start, length, period, 1000 * length // period
    return len(runs), *longest, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()


_COLUMNS = pa.schema([("doc_id", pa.int64()), ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                      ("period", pa.int64()), ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()),
                      ("collapsed_sha256", pa.string())])


def text_runs(split: list[list[str]], shortest: int = 12) -> list[np.ndarray]:
    """The runs of each of some texts, given as lists of words."""
    numbers: dict[str, int] = {}
    codes = np.fromiter((c for i, words in enumerate(split)
                         for c in (*[numbers.setdefault(w, len(numbers)) for w in words], -1 - i)), np.int64)
    ends = np.cumsum([len(words) + 1 for words in split])
    runs = find_runs(codes, shortest)
    cuts = np.searchsorted(runs[:, 0], ends)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip([0, *cuts], cuts, [0, *ends])]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_runs``, its longest run, digests of all runs and of the text without the repeats.

    The longest run has ``start`` (a word number from 0), ``length``, ``period`` and
    ``exponent_milli``, 1,000 times its length in periods; among equals the first
    counts, then the shorter period.  A text without a run has nulls there.
    ``runs_sha256`` digests a line ``start,length,period`` for each run;
    ``collapsed_sha256`` digests the words, joined by spaces, without those that
    come after the first period of a run.  A null text is empty, rows that repeat
    stay rows of their own, and other columns are not read.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                split, total, start = [], 0, at
                while at < len(batch) and (not split or total < AT_ONCE):
                    split.append([w.decode() for w in batch["text"][at].as_py().encode().split()])
                    total, at = total + len(split[-1]), at + 1
                rows = zip(*[_summary(w, r) for w, r in zip(split, text_runs(split))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:at], *[pa.array(c, f.type) for c, f in zip(rows, list(_COLUMNS)[1:])]],
                    schema=_COLUMNS)

    return map_batches(texts(docs), searched, "doc_id long, n_runs long, start long, length long, period long, "
                                              "exponent_milli long, runs_sha256 string, collapsed_sha256 string")
