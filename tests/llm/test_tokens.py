"""Token files, counts and packing against the tokenizer itself."""
import collections
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import packing, token_counts, token_files
from ledgerlens.llm.elias_fano import EliasFano


def encoded(path, texts, end_id):
    return [e.ids + [end_id] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=300))
def test_elias_fano_round_trip(steps):
    values = np.cumsum(np.array(steps, np.int64))
    coded = EliasFano.encode(values)
    assert (coded.decode() == values).all()
    assert [coded.select(k) for k in range(len(values))] == values.tolist()


def test_token_files_round_trip(spark, docs, no_docs, vocabularies, tmp_path):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    token_files.write_token_files(docs, str(tmp_path / "some"), path, end_id=2)
    want, start = [], 0
    for (known, doc_id, _), ids in zip(rows, encoded(path, [t for _, _, t in rows], 2)):
        want.append((doc_id if known else None, start, len(ids), crc(ids)))
        start += len(ids)
    found = token_files.document_index(spark, str(tmp_path / "some")).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == want
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path, end_id=2)
    assert token_files.document_index(spark, str(tmp_path / "none")).count() == 0


def test_token_counts_equal_the_tokenizer(docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = collections.Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "").ids))
                               for r in docs.collect())
    found = token_counts.token_counts(docs, path, limit=20).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
    assert all(r.over_limit == (r.n_tokens > 20) for r in found)
    assert token_counts.token_counts(no_docs, path, limit=20).count() == 0


def test_packing_loses_and_repeats_nothing(docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    pieces = packing.pack_documents(docs, path, end_id=1, window=256).collect()
    by_window, by_doc = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        by_window[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id, p.doc_tokens].append((p.start, ids))
    for parts in by_window.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    want = collections.Counter()
    for (doc_id, _), ids in zip(texts, encoded(path, [t for _, t in texts], 1)):
        want[doc_id, tuple(ids)] += 1
    for (doc_id, ids), n in want.items():
        parts = sorted(by_doc[doc_id, len(ids)])
        assert sum(len(part) for _, part in parts) == n * len(ids)
        assert all(ids[start:start + len(part)] == tuple(part) for start, part in parts)
    assert packing.pack_documents(no_docs, path, end_id=1, window=256).count() == 0


def test_packing_prefers_similar_documents():
    # Documents 0 and 3 share their rare terms; 1 and 2 don't.
    terms = np.array([5, 6, 7, 8, 9, 10, 5, 6])
    weights = np.ones(packing.VOCABULARY)
    order = packing.packing_order(np.full(4, 10), terms, np.ones(8), np.full(4, 2), weights, 10.0, 100)
    assert order[:2] == [0, 3] and sorted(order) == [0, 1, 2, 3]


def test_packing_finds_similar_documents_anywhere(spark, vocabularies, monkeypatch):
    # Made-up texts on 20 subjects, dealt in turn, so that file neighbours never share one.
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 10)
    monkeypatch.setattr(packing, "GROUP_TOKENS", 1 << 12)
    subjects = ["river", "engine", "garden", "doctor", "music", "winter", "market", "castle", "planet", "horse",
                "bread", "school", "window", "silver", "forest", "camera", "island", "letter", "bridge", "tiger"]
    rows = [(k, " ".join([subjects[k % 20]] * 9 + [str(k)] * 20)) for k in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(table, os.path.join(vocabularies, "word_bpe_49k.json"), end_id=1, window=256)
    windows = collections.defaultdict(list)
    for p in pieces.drop("ids").collect():
        windows[p.sequence_id].append(p.doc_id % 20)
    same = [max(collections.Counter(w).values()) / len(w) for w in windows.values() if len(w) > 2]
    assert np.mean(same) > 0.8
    assert {p.doc_id for p in pieces.select("doc_id").collect()} == set(range(1200))


@pytest.mark.parametrize("total", [0, 1, 100, 256, 700])
def test_window_bounds(total):
    lengths = np.diff(packing.window_bounds(total, 256))
    assert lengths.sum() == total and all(n & (n - 1) == 0 for n in lengths.tolist())
