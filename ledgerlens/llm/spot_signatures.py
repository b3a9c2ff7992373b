"""Document fingerprints from spot signatures.

A spot signature is the chain of content words that follows a common word, such
as "the" or "und".  Boilerplate has few of them and running text many, so the set
of a text's signatures tells its content.  The content words themselves are
signatures too: short texts, and languages without these common words, have few
chains or none.  Sets are compared by Jaccard likeness; sets of very different
length can't be alike and aren't compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.common import map_batches

ANCHORS = frozenset(
    "the a an of and to in is that it for was with as on be by at this are from or "
    "der die das und den von zu mit des für ist im dem ein eine auf als es "
    "de la le les et des un une que est pour dans du sur par "
    "el en y los las se del por con una su al lo".encode().split())
CHAIN = 3
RANGE_CHARS = 1 << 25  # of text that one range of documents holds on average
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def signatures(text: str) -> np.ndarray:
    """The sorted distinct 32-bit signatures of a text.

    A text without content words has one signature, of all its characters, and an
    empty text has none.
    """
    words = text.encode().translate(_PLAIN).split()
    content = [w for w in words if w not in ANCHORS]
    places = np.flatnonzero(np.fromiter((w in ANCHORS for w in words), bool, len(words)))
    starts = np.unique(places - np.arange(len(places)))  # the content word after each common one
    starts = starts[starts <= len(content) - CHAIN]
    crc32 = zlib.crc32
    found = [crc32(w) for w in set(content)] + [crc32(b" ".join(content[s:s + CHAIN])) for s in starts.tolist()]
    if not found and text:
        found = [crc32(text.encode())]
    return np.unique(np.array(found, np.uint32))


def as_text(found: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each signature, ascending."""
    return found.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 without a look if their lengths rule out ``least``."""
    shorter, longer = sorted((len(a), len(b)))
    if not longer:
        return 1.0
    if shorter < least * longer or not shorter:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a`` < ``b`` of representatives of equal fingerprints whose ``likeness`` is at least ``least``.

    Sets are dealt to length classes in which the longest is ``1 / least`` times
    the shortest, so alike ones share a class or are in neighbouring ones.  In
    each, only a set's rarest signatures are looked up: two sets that are alike
    enough must share one of them.  Null and empty texts are left out.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(t.as_py()).astype(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "signatures"])

    sets = (map_batches(docs.filter("length(text) > 0 and doc_id is not null").select("doc_id", "text"), signed,
                        "doc_id long, signatures array<long>")
            .groupBy("signatures").agg(F.min("doc_id").alias("doc_id")).withColumn("size", F.size("signatures")))
    spots = sets.select("doc_id", "size", F.explode("signatures").alias("signature"))
    rarity = spots.groupBy("signature").agg(F.count("*").alias("docs")).filter("docs > 1")
    # A signature of one document alone can't link it, yet takes a place among its rarest.
    shared = spots.join(rarity, "signature").groupBy("doc_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("docs", "signature"))).alias("ranked"))
    looked_up = F.col("size") - F.ceil(F.col("size") * least) + 1 - (F.col("size") - F.size("ranked"))
    length_class = F.floor(F.log("size") / np.log(1 / least))
    keys = shared.filter(looked_up > 0).select(
        "doc_id", "size", length_class.alias("class"),
        F.explode(F.slice("ranked", F.lit(1), looked_up.cast("int"))["signature"]).alias("signature"))
    left = keys.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), "signature",
                       F.explode(F.array(F.col("class"), F.col("class") + 1)).alias("class"))
    right = keys.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), "signature", "class")
    near = left.join(right, ["class", "signature"]).filter(
        (F.col("a") != F.col("b")) & (F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b")))
    pairs = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    own = lambda name: sets.select(F.col("doc_id").alias(name), F.col("signatures").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(own("a"), "a").join(own("b"), "b")
            .withColumn("likeness", both / (F.size("set_a") + F.size("set_b") - both))
            .filter(F.col("likeness") >= least).select("a", "b", "likeness"))


def _order_buckets(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Existing ``doc_id`` values, ascending and ending with the largest, that cut the table evenly."""
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 4 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chars // RANGE_CHARS // 4))
    cuts, most = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 20 * n), F.max("doc_id")).first()
    return np.unique(np.array([*(cuts or []), *([most] if most is not None else [])], np.int64)), n


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How a fingerprint bears an edit: each text against itself half rewritten, and against its neighbour.

    The next document is that with the next lower ``doc_id`` (after the lowest,
    the highest; repeated ones by text; rows without one come last).  The edited
    text has its last half replaced by as many first characters of the next.
    Null texts are empty.

    Documents are dealt to ranges of ``doc_id`` whose upper ends are documents
    themselves; each of these also goes, as a neighbour only, to the range above.
    """
    bounds, n = _order_buckets(docs)
    last = max(len(bounds) - 1, 0)

    @F.pandas_udf("array<int>")
    def ranges(ids):
        own = np.searchsorted(bounds, ids.fillna(bounds[0] if len(bounds) else 0).astype("int64"))
        edge = ids.isin(bounds)
        return ids.index.to_series().map(
            {i: [2 * k, 2 * ((k + 1) % (last + 1)) + 1] if e else [2 * k] for i, k, e in zip(ids.index, own, edge)})

    place = F.col("place")
    dealt = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("place", F.explode(ranges("doc_id")))
             .withColumn("range", F.floor(place / 2)).withColumn("borrowed", place % 2)
             .repartition(n // 4, "range")
             .sortWithinPartitions("range", "borrowed", F.col("doc_id").desc_nulls_last(), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its next one

        def finish(row: tuple, text: str, own: np.ndarray) -> dict:
            _, _, doc_id, before, found = row
            half = len(before) // 2
            edited = before[:len(before) - half] + text[:half]
            changed = signatures(edited)
            return {"doc_id": doc_id, "n_chars": len(before), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                    "fingerprint": as_text(found), "edited_fingerprint": as_text(changed),
                    "near_edited": likeness(found, changed), "near_next": likeness(found, own)}

        nothing = np.array([], np.uint32)
        for batch in batches:
            out = []
            for where, borrowed, doc_id, text in zip(*(batch[c].to_pylist() for c in ("range", "borrowed", "doc_id", "text"))):
                found = signatures(text)
                if held and not held[1]:
                    out.append(finish(held, text, found) if held[0] == where else finish(held, "", nothing))
                held = (where, borrowed, doc_id, text, found)
            yield pa.RecordBatch.from_pylist(out, schema=_EDITS)
        if held and not held[1]:  # only in a table without any doc_id
            yield pa.RecordBatch.from_pylist([finish(held, "", nothing)], schema=_EDITS)

    return map_batches(dealt.select("range", "borrowed", "doc_id", "text"), compare,
                       "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")


_EDITS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])
