"""The set similarity join against comparing every pair of texts."""
import random
import re

import numpy as np
import pytest

from ledgerlens.llm import jaccard_join


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets, group = [word_sets(t) for _, t in rows], [i for i, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


@pytest.mark.parametrize("long_list, block", [(64, 1 << 20), (3, 1 << 20), (3, 700)])
def test_groups_equal_brute_force(spark, monkeypatch, long_list, block):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", long_list)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng, texts = random.Random(3), ["", None, " \t\n", "Same", "same", "one two", "ONE two", "é È", "É È", "a b c d e"]
    for base in range(6):  # one text edited ever further, and others that share half of it
        words = [f"w{rng.randrange(300)}" for _ in range(100)]
        texts += [" ".join(edited(rng, words, k % 9)) for k in range(25)]
        texts += [" ".join(words[:50] + [f"own{rng.randrange(10 ** 6)}" for _ in range(50)]) for _ in range(5)]
    texts += texts[20:60] + [" ".join(f"x{k}" for k in range(20_000))] * 2
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = jaccard_join.similar_document_groups(docs, 5, 80).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_odd_tables(docs, no_docs):
    found = jaccard_join.similar_document_groups(docs, 5, 80).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found}[2] == 1
    assert all(r.n_shingles == 0 and r.component_id == r.doc_id for r in found if r.doc_id in (3, 4, 5))
    assert jaccard_join.similar_document_groups(no_docs, 5, 80).count() == 0


def test_bit_maps_leave_few_sets_of_a_long_list():
    rng, limit = np.random.default_rng(5), 80
    base = rng.integers(0, 1 << 48, 400)
    sets = [np.concatenate([base[:keep], rng.integers(0, 1 << 48, 400 - keep)]) for keep in [390, 385, *[150] * 200]]
    sets.append(sets[0][:330])  # its map is as long, its size is not
    sets.append(np.concatenate([sets[0], rng.integers(0, 1 << 48, 90)[:60], base[390:]])[:520])
    size, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    found = jaccard_join.possible_partners([jaccard_join.parity_bits(s) for s in sets], size, np.zeros(len(sets), int), group, limit)
    linked = [any(i != j and 100 * len(both := np.intersect1d(a, b)) >= limit * (len(a) + len(b) - len(both))
                  for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    assert 3 <= sum(linked) and found[linked].all()
    assert found.sum() == sum(linked)
