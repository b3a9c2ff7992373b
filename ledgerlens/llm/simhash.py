"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at most
``distance`` bits are linked, and linked texts form groups.  Links are searched
among distinct fingerprints, so copies cost nothing.

The search rests on a general pigeonhole rule: cut the 64 bits into parts and
give part ``i`` a threshold ``t_i``, with all ``t_i + 1`` adding up to
``distance + 1``; two fingerprints within ``distance`` then differ in at most
``t_i`` bits of some part.  Correlated bits share a part, and the thresholds are
those with the least estimated work for the number of fingerprints at hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.common import map_batches, texts
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize

BITS = 64
CROWDED = 4096  # members of a bucket beyond which it is cut finer
KEY_COST = 20.0  # of writing and sorting one bucket row, in comparisons of two fingerprints


def fingerprint(text: str, words_each: int) -> int:
    """The majority of each bit over the hashes of a text's word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - words_each + 1)
    last = ends[words_each - 1:] if len(words) >= words_each else ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        some = zip(starts[at:min(n, at + (1 << 16))].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every whole text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_each) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return map_batches(texts(docs), hashed, "doc_id long, fingerprint long")


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set (64 x 64)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)),
                                          pa.array([*both.ravel().astype(np.int64), n], pa.int64())],
                                         names=["cell", "n"])

    cells = map_batches(distinct.select("fingerprint"), counted, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():  # 4,097 rows
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of nearly equal width, putting correlated bits together."""
    share = both / max(n, 1)
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts):
        width = len(left) // (parts - k)
        part = [max(sorted(left), key=lambda b: alike[b, sorted(left)].sum())]
        left.remove(part[0])
        while len(part) < width:
            part.append(max(sorted(left), key=lambda b: alike[b, part].sum()))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def part_costs(n: int, both: np.ndarray, part: list[int], distance: int) -> list[float]:
    """Estimated work for thresholds -1 (part unused) to ``distance``: bucket rows plus candidate pairs."""
    p = both.diagonal()[part] / max(n, 1)
    differ = 2 * p * (1 - p)
    chance = np.zeros(distance + 2)
    chance[0] = 1.0
    for q in differ:  # distribution of the number of differing bits
        chance[1:] = chance[1:] * (1 - q) + chance[:-1] * q
        chance[0] *= 1 - q
    within = np.cumsum(chance)
    return [0.0] + [n * math.comb(len(part), t) * KEY_COST + n * n / 2 * within[t] for t in range(distance + 1)]


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost whose ``t + 1`` add up to ``distance + 1`` (dynamic programming)."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for units in range(distance + 2 - used):
                found = (total + cost[units], [*chosen, units - 1])
                if used + units not in step or found < step[used + units]:
                    step[used + units] = found
        best = step
    return best[distance + 1]


def plan_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under one of them."""
    plans = []
    for parts in range(2, distance + 2) if distance else [1]:
        groups = group_bits(n, both, parts)
        cost, thresholds = allocate([part_costs(n, both, g, distance) for g in groups], distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return [sum(1 << b for b in group if b not in free)
            for group, t in min(plans)[1] for free in combinations(group, t)]


def finer_masks(mask: int, distance: int) -> list[int]:
    """For fingerprints that agree under ``mask``: masks with a share of the other bits added."""
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in rest[k::distance + 1]) for k in range(distance + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index linked to each of n elements."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linked(prints: np.ndarray, same: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links inside buckets; ``same[i]``: rows of i's bucket that follow it."""
    n, at, step = len(prints), np.arange(len(prints)), 1
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(at := at[same[at] >= step]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance]
        a, b = np.concatenate([a, near]), np.concatenate([b, near + step])
        if len(a) > 2_000_000:
            roots = _roots(n, a, b)
            a = np.flatnonzero(roots != np.arange(n))
            b = roots[a]
        step += 1
    roots = _roots(n, a, b)
    a = np.flatnonzero(roots != np.arange(n))
    return prints[a], prints[roots[a]]


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Within a bucket only a spanning set of the verified links is returned, which
    leaves groups as they are.  Buckets over ``CROWDED`` members are cut finer
    by the same pigeonhole rule until none is.
    """
    n, both = bit_counts(distinct)
    masks = plan_masks(n, both, distance)

    def spread(rows: DataFrame, finer: dict[int, list[int]]) -> DataFrame:
        """One bucket row per fingerprint and finer mask of its present mask."""
        choice = F.lit(None).cast("array<bigint>")
        for mask, into in finer.items():
            choice = F.when(F.col("mask") == mask, F.array(*[F.lit(_signed(m)) for m in into])).otherwise(choice)
        return (rows.select("fingerprint", F.explode(choice).alias("mask"))
                .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            mask, value, prints = (rows[c].to_numpy() for c in ("mask", "value", "fingerprint"))
            new = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]))
            ends = np.repeat(np.append(new[1:], len(mask)), np.diff(np.append(new, len(mask))))
            a, b = _linked(prints, ends - 1 - np.arange(len(mask)), distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < 1 << 18:
                continue
            rows = pa.Table.from_batches(held)
            mask, value = rows["mask"].to_numpy(), rows["value"].to_numpy()
            last = int(np.argmax((mask == mask[-1]) & (value == value[-1])))  # the open bucket waits
            if last:
                yield links(rows.slice(0, last))
            held = rows.slice(last).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    rows = spread(distinct.select("fingerprint", F.lit(0).cast("bigint").alias("mask")), {0: masks})
    found = None
    while True:
        sizes = rows.groupBy("mask", "value").agg(F.count("*").alias("size"))
        crowded = materialize(sizes.filter(F.col("size") > CROWDED).select("mask", "value"), "crowded-buckets")
        present = [mask for mask, in crowded.select("mask").distinct().collect()]  # at most one for each mask
        calm = rows.join(crowded, ["mask", "value"], "left_anti") if present else rows
        links = map_batches(calm.repartition("mask", "value").sortWithinPartitions("mask", "value"), compare,
                            "a long, b long")
        found = links if found is None else found.unionByName(links)
        if not present:
            return found
        rows = materialize(spread(rows.join(crowded, ["mask", "value"], "left_semi"),
                                  {m: finer_masks(m % (1 << BITS), distance) for m in present}), "finer-buckets")


def near_duplicate_groups(docs: DataFrame, words_each: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words have fingerprint zero and are linked like any other; shorter
    texts than a shingle are one shingle; a null text is empty.
    """
    hashed = materialize(fingerprints(docs, words_each), "fingerprints")
    classes = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    linked = connected_components(fingerprint_links(classes, distance)).withColumnRenamed("node", "fingerprint")
    joined = classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(least, "component").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
