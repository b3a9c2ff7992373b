"""Pack tokenised documents into fixed windows, next to lexically similar ones.

Documents are first dealt out by their words: each gets a key, its most telling
terms among those that many documents share, and the whole corpus is cut along
the order of keys into groups of bounded size.  So similar documents meet
wherever they stood in the input, and terms too frequent for one group are
divided by the next term of the key.

A group is packed in shards.  Each shard is an inverted index over token ids: a
window's first document asks it, by BM25, for the unused documents closest to
it, which fill the window in turn.  Document frequencies are those of the whole
corpus; the index of a shard lives in one task.

A document that outgrows its window goes on in the next one and is its seed, so
windows are always full.  What is left at the end of a shard is cut into windows
whose lengths are powers of two.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.common import map_batches, texts
from ledgerlens.llm.word_tokens import word_tokens
from ledgerlens.session import materialize

VOCABULARY = 1 << 16
SHARD_TOKENS = 1 << 20
GROUP_TOKENS = 1 << 22
KEY_TERMS = 6
SHARED_BY = 32  # documents that a term of a key is in at least: rarer ones bring too few together
SAMPLED = 64  # keys looked at for each group, to find where groups begin
K1, B = 1.2, 0.75


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """One row per document: a number of its own, ``doc_id``, its ``ids`` (16-bit numbers) and how many they are."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, row = word_tokens(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = tokens.encode(batch["text"])
            ends = ids.offsets.to_numpy()
            flat = np.insert(ids.values.to_numpy(), ends[1:], end_id).astype("<u2")
            ends = ends + np.arange(len(ends))
            packed = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], pa.array(np.diff(ends).astype(np.int64)), packed],
                names=["row", "doc_id", "size", "ids"])
            row += batch.num_rows

    return map_batches(texts(docs), encode, "row long, doc_id long, size long, ids binary")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in turn, about ``SHARD_TOKENS`` ids at a time, with their sizes and joined ids."""
    held: list[pa.RecordBatch] = []
    total, shard = 0, 0

    def joined() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows = held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        _, ends, ids = rows["ids"].buffers()
        ends = np.frombuffer(ends, "<i4")[rows["ids"].offset:][:rows.num_rows + 1]
        return rows, np.diff(ends) // 2, np.frombuffer(ids, "<u2", (ends[-1] - ends[0]) // 2, ends[0])

    for batch in batches:
        ends = total + np.cumsum(batch["size"].to_numpy())
        if not len(ends):
            continue
        of = np.concatenate([[total], ends[:-1]]) // SHARD_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(of)) + 1), len(of)]
        for first, last in zip(cuts, cuts[1:]):
            if held and of[first] != shard:
                yield joined()
                held = []
            shard = of[first]
            held.append(batch.slice(first, last - first))
        total = int(ends[-1])
    if held:
        yield joined()


def document_terms(sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each document: its index, the id, and how often it occurs."""
    kind = np.uint32 if len(sizes) <= 1 << 16 else np.int64
    pairs, times = np.unique(np.repeat(np.arange(len(sizes), dtype=kind) << 16, sizes) | ids, return_counts=True)
    return (pairs >> 16).astype(np.int64), (pairs & 0xffff).astype(np.int64), times


def document_frequencies(encoded: DataFrame) -> np.ndarray:
    """How many documents each token id occurs in."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY, np.int64)
        for _, sizes, ids in shards(batches):
            total += np.bincount(document_terms(sizes, ids)[1], minlength=VOCABULARY)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    found = np.zeros(VOCABULARY)
    per_token = map_batches(encoded.select("size", "ids"), counted, "token long, n long").groupBy("token").agg(F.sum("n"))
    for token, n in per_token.collect():  # at most one row per id of the vocabulary
        found[token] = n
    return found


def lexical_keys(rows: np.ndarray, sizes: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A sortable key per document: its heaviest terms, then its row number, which tells copies apart."""
    doc, terms, times = document_terms(sizes, ids)
    kept = weights[terms] > 0
    doc, terms, times = doc[kept], terms[kept], times[kept]
    order = np.lexsort((-weights[terms] * np.log1p(times), doc))
    doc, terms = doc[order], terms[order]
    rank = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(sizes)))[doc]
    keys = np.zeros(len(sizes), [("terms", ">u2", KEY_TERMS), ("row", ">u8")])
    keys["terms"], keys["row"] = VOCABULARY - 1, rows
    keys["terms"][doc[rank < KEY_TERMS], rank[rank < KEY_TERMS]] = terms[rank < KEY_TERMS]
    return keys.view(f"V{keys.itemsize}")


def with_keys(encoded: DataFrame, weights: np.ndarray, bounds: list[bytes]) -> DataFrame:
    """Encoded documents with their ``key`` and the number of the ``bounds`` up to it, their ``part``."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, ids in shards(batches):
            keys = lexical_keys(rows["row"].to_numpy(), sizes, ids, weights).tolist()
            part = [bisect_right(bounds, key) for key in keys]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys, pa.binary()), pa.array(part, pa.int32())],
                                             names=[*rows.schema.names, "key", "part"])

    return map_batches(encoded, keyed, "row long, doc_id long, size long, ids binary, key binary, part int")


def group_similar(encoded: DataFrame, weights: np.ndarray, n: int, tokens: int) -> DataFrame:
    """Encoded documents dealt out by key, a partition for each group of about ``GROUP_TOKENS`` ids, in order of keys.

    Groups begin at keys found in a sample that grows with their number, so they
    are the same whenever the result is computed.
    """
    groups, bounds = max(1, round(tokens / GROUP_TOKENS)), []
    if groups > 1:
        every = max(1, n // (groups * SAMPLED))
        sample = with_keys(encoded.filter(F.pmod(F.xxhash64("row"), F.lit(every)) == 0), weights, [])
        found = sorted((bytes(key), size) for key, size in sample.select("key", "size").collect())
        ends = np.cumsum([size for _, size in found])
        if len(found):
            at = np.searchsorted(ends, ends[-1] * np.arange(1, groups) / groups)
            bounds = [found[k][0] for k in np.unique(at)]
    return with_keys(encoded, weights, bounds).repartitionById(len(bounds) + 1, "part").sortWithinPartitions("key")


def packing_order(sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: np.ndarray,
                  weights: np.ndarray, mean_size: float, window: int) -> list[int]:
    """Order in which a shard's documents follow each other; windows are cut from that sequence."""
    n = len(sizes)
    doc = np.repeat(np.arange(n), n_terms)
    kept = weights[terms] > 0
    doc, terms, times = doc[kept], terms[kept], times[kept].astype(np.float64)
    score = weights[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[doc] / mean_size))
    by_term = np.argsort(terms, kind="stable")
    posting_doc, posting_score = doc[by_term], score[by_term]
    postings = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=VOCABULARY))])
    own = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))])

    used, order, position, next_free = np.zeros(n, bool), [], 0, 0
    scores: np.ndarray | None = None
    seed = 0
    while len(order) < n:
        best = -1
        if position % window:
            if scores is None:
                asked = terms[own[seed]:own[seed + 1]]
                first, count = postings[asked], postings[asked + 1] - postings[asked]
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                scores = np.bincount(posting_doc[at], posting_score[at], n)
                scores[used] = 0
            best = int(scores.argmax())
            if scores[best] <= 0:
                best = -1
        if best < 0:
            while used[next_free]:
                next_free += 1
            best = next_free
        used[best] = True
        if scores is not None:
            scores[best] = 0
        order.append(best)
        if position % window + sizes[best] >= window or not position % window:
            seed, scores = best, None
        position += int(sizes[best])
    return order


def window_bounds(total: int, window: int) -> np.ndarray:
    """Where windows start and end in a sequence: full ones, then powers of two for the rest."""
    bounds = list(range(0, total + 1, window))
    for bit in reversed(range(window.bit_length())):
        if (total - bounds[-1]) >> bit:
            bounds.append(bounds[-1] + (1 << bit))
    return np.array(bounds)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int) -> DataFrame:
    """Pieces of documents in windows of at most ``window`` (a power of two) tokens.

    Columns: ``doc_id``, ``start`` and ``length`` of the piece in its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that window, and ``ids``
    (little-endian 32-bit numbers).  Every id of every row lies in exactly one
    piece.  Null texts are documents of the end id alone; repeated rows are
    packed each for itself; an empty table gives no pieces.
    """
    encoded = materialize(encode_documents(docs, vocabulary, end_id), "encoded-documents")
    n, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    found, mean_size = document_frequencies(encoded), tokens / max(n, 1)
    weights = np.log(np.maximum((n - found + 0.5) / (found + 0.5), 1.0))  # zero for terms in half of the documents
    grouped = group_similar(encoded, np.where(found >= SHARED_BY, weights, 0.0), n, tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 20
        for shard, (rows, sizes, ids) in enumerate(shards(batches), first):
            doc, terms, times = document_terms(sizes, ids)
            order = np.array(packing_order(sizes, terms, times, np.bincount(doc, minlength=len(sizes)),
                                           weights, mean_size, window))
            own, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes[order])
            bounds = window_bounds(int(ends[-1]), window)
            cuts = np.union1d(bounds, ends)
            starts, lengths = cuts[:-1], np.diff(cuts)
            place = np.searchsorted(ends, starts, "right")
            sequence = np.searchsorted(bounds, starts, "right") - 1
            doc = order[place]
            start = starts - (ends - sizes[order])[place]
            at = np.repeat(own[doc] + start - starts, lengths) + np.arange(len(ids))
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
                None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids[at].astype("<u4"))])
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(lengths),
                pa.array(sizes[doc].astype(np.int64)), pa.array((shard << 20) + sequence),
                pa.array(starts - bounds[sequence]), pieces],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return map_batches(grouped.select("doc_id", "size", "ids"), pack,
                       "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
