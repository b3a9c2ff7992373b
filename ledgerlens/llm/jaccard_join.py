"""Documents whose word n-gram sets are alike, found by an exact set similarity join.

Every text is the set of its distinct word n-grams, held as 48-bit hashes.  Two
sets link when their intersection is at least ``percent`` of their union.

Rare n-grams come first in each set, so two linked sets share one among the
first ``(1 - percent) n + 1``.  An index lists the sets holding each of those,
ordered by the n-gram's position in the set.  A set's search of a list ends at
the first position too late to leave enough shared n-grams, which skips the
rest of the list.

Many sets can share their rare n-grams: the near copies of one text.  So each
set is first compared with the one ahead of it in most lists, usually a less
changed copy.  After that only sets not yet connected are compared.  In a long
list this happens block by block.  There a set's overlaps with all others derive
from those of the foremost set: n-grams that one has and the other lacks are
added or taken off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.common import map_batches, texts
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize

LEVELS = 1 << 14  # n-grams are counted by the last 14 bits of their hash, which only decides their order
LONG_LIST = 64  # sets sharing an n-gram beyond which not all pairs are tried at once
BLOCK = 1 << 20  # n-grams of the sets compared at once in a long list
HASH_BYTES = 6
_FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_FACTORS[1])
    return (h ^ (h >> np.uint64(29))) & np.uint64((1 << 8 * HASH_BYTES) - 1)


def ngram_sets(column: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending; a shorter text is one n-gram, one without words none."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(column))
    coded = words.values.dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    real = pc.greater(pc.binary_length(words.values), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])[words.offsets.to_numpy()]
    hashes = known[coded.indices.to_numpy()[real]] if len(known) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashes) - words_each + 1), np.uint64)
    for k in range(words_each):
        rolled = (rolled + hashes[k:k + len(rolled)]) * np.uint64(_FACTORS[0])
    for start, end in zip(ends[:-1], ends[1:]):
        if 0 < end - start < words_each:
            whole = np.uint64(end - start)
            for h in hashes[start:end].reshape(-1, 1):
                whole = (whole + h) * np.uint64(_FACTORS[2])
            yield _mixed(whole)
        else:
            yield np.unique(_mixed(rolled[start:max(start, end - words_each + 1)]))


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column of packed sets, and where each set starts and ends among them."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // HASH_BYTES
    wide = np.zeros((ends[-1] - ends[0], 8), np.uint8)
    if len(wide):
        data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] * HASH_BYTES:ends[-1] * HASH_BYTES]
        wide[:, :HASH_BYTES] = data.reshape(-1, HASH_BYTES)
    return wide.reshape(-1).view("<i8"), ends - ends[0]


def ngram_levels(docs: DataFrame, words_each: int) -> np.ndarray:
    """How many documents hold n-grams of each level, over the whole corpus."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for found in ngram_sets(batch["text"], words_each):
                np.add.at(total, (found % LEVELS).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    out = np.zeros(LEVELS, np.int64)
    for level, n in map_batches(docs.select("text"), counted, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        out[level] = n  # one row for each of the levels
    return out


def sets_by_rarity(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``size``, ``set_id`` (equal for equal sets) and ``ngrams``, the packed set, rare ones first."""
    docs = texts(docs)
    level = ngram_levels(docs, words_each)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, packed = [], [], []
            for found in ngram_sets(batch["text"], words_each):
                ordered = found[np.argsort(level[(found % LEVELS).astype(np.int64)], kind="stable")]
                sizes.append(len(found))
                packed.append(_packed(ordered))
                ids.append(xxhash.xxh64_intdigest(packed[-1]) - (1 << 63))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "size", "set_id", "ngrams"])

    return map_batches(docs, hashed, "doc_id long, size long, set_id long, ngrams binary")


def index_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Per set and n-gram of its prefix: ``ngram``, ``position``, ``size`` and ``set_id``."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ends = _unpacked(batch["ngrams"])
            size = np.diff(ends)
            prefix = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
            row = np.repeat(np.arange(len(size)), prefix)
            position = np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[ends[row] + position]), pa.array(position.astype(np.int32)),
                 pa.array(size[row].astype(np.int32)), batch["set_id"].take(pa.array(row))],
                names=["ngram", "position", "size", "set_id"])

    return map_batches(sets.select("set_id", "ngrams"), entries, "ngram long, position int, size int, set_id long")


def _pairs(position: np.ndarray, size: np.ndarray, left: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries of one list that can link; ``left[i]`` entries of i's list follow it, by position."""
    reach = ((100 - percent) * size - 100 * position) // percent  # a partner's last possible position
    at, step, a, b = np.arange(len(size)), 1, [], []
    while len(at := at[left[at] >= step]):
        at = at[position[at + step] <= reach[at]]
        other = at + step
        most = np.minimum(size[at] - position[at], size[other] - position[other])
        near = (100 + percent) * most >= percent * (size[at] + size[other])
        a.append(at[near])
        b.append(other[near])
        step += 1
    return np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])


def search_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Sets with an ``other`` ahead of them in a list, and the entries of long lists, whose ``other`` is null.

    Lists are dealt out by n-gram and position, so one that fills many tasks is
    split among them.  The lists at a task's ends may go on elsewhere; they are
    treated as long ones.
    """
    names = ["ngram", "position", "size", "set_id", "other"]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        foremost: tuple[int, int] | None = None  # n-gram of the task's last long list, and its first set

        def found(rows: pa.Table, ends_task: bool) -> Iterator[pa.RecordBatch]:
            nonlocal foremost
            ngram, position, size, ids = (rows[c].to_numpy() for c in ("ngram", "position", "size", "set_id"))
            new = np.concatenate([[True], (ngram[1:] != ngram[:-1]) | (ids[1:] != ids[:-1])])  # copies have one entry
            ngram, position, size, ids = ngram[new], position[new].astype(np.int64), size[new].astype(np.int64), ids[new]
            starts = np.flatnonzero(np.concatenate([[True], ngram[1:] != ngram[:-1]]))
            lengths = np.diff(np.append(starts, len(ngram)))
            long = lengths > LONG_LIST
            long[0] |= foremost is None or foremost[0] == ngram[0]
            long[-1] |= ends_task
            every = np.repeat(long, lengths)
            left = np.repeat(starts + lengths, lengths) - 1 - np.arange(len(ngram))
            a, b = _pairs(position, size, np.where(every, 0, left), percent)
            first = ids[np.repeat(starts, lengths)]
            if foremost is not None and foremost[0] == ngram[0]:
                first[:lengths[0]] = foremost[1]
            foremost = int(ngram[-1]), int(first[-1])
            star = every & (first != ids)
            pairs = np.concatenate([ids[b], ids[star]]), np.concatenate([ids[a], first[star]])
            nothing = np.zeros(len(pairs[0]), np.int64)
            yield pa.RecordBatch.from_arrays([*[pa.array(nothing)] * 3, *map(pa.array, pairs)], names=names)
            yield pa.RecordBatch.from_arrays([*[pa.array(c[every]) for c in (ngram, position, size, ids)],
                                              pa.nulls(int(every.sum()), pa.int64())], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= 1 << 18:
                rows = pa.Table.from_batches(held)
                ngram = rows["ngram"].to_numpy()
                cut = int(np.argmax(ngram == ngram[-1]))  # the last list may go on
                if not cut and len(rows) >= 1 << 20:
                    cut = len(rows)  # it is long by itself
                if cut:
                    yield from found(rows.slice(0, cut), False)
                held = rows.slice(cut).to_batches()
        if held:
            yield from found(pa.Table.from_batches(held), True)

    dealt = entries.repartitionByRange("ngram", "position", "set_id").sortWithinPartitions("ngram", "position", "set_id")
    return map_batches(dealt, searched, "ngram long, position long, size long, set_id long, other long")


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def contents_of(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_id`` and ``ngrams`` of the sets in ``ids``, once each."""
    ids = materialize(ids.distinct(), "compared-ids")  # its size is then known, and a small one is broadcast
    return materialize(sets.select("set_id", "ngrams").join(ids, "set_id", "left_semi")
                       .groupBy("set_id").agg(F.first("ngrams").alias("ngrams")), "compared-sets")


def parity_bits(hashes: np.ndarray) -> bytes:
    """A bit map of 4 to 8 bits an n-gram; a bit tells whether an odd number of n-grams falls on it."""
    width = 1 << max(3, (4 * len(hashes) - 1).bit_length())
    return np.packbits(np.bincount(hashes % width, minlength=width) & 1).tobytes()


def least_difference(left: bytes, right: bytes) -> int:
    """At least how many n-grams only one of two sets has, by their bit maps; a longer map is folded onto the shorter."""
    a, b = sorted([np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)], key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def bit_maps(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_id``, ``size`` and ``bits`` of the sets in ``ids``, once each; a bit map takes a tenth of its set."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ends = _unpacked(batch["ngrams"])
            bits = [parity_bits(hashes[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(np.diff(ends).astype(np.int64)), pa.array(bits, pa.binary())],
                                             names=["set_id", "size", "bits"])

    ids = materialize(ids.distinct(), "compared-ids")
    maps = map_batches(sets.select("set_id", "ngrams").join(ids, "set_id", "left_semi"), mapped, "set_id long, size long, bits binary")
    return materialize(maps.groupBy("set_id").agg(F.first("size").alias("size"), F.first("bits").alias("bits")), "bit-maps")


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, those that bit maps don't rule out."""
    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            apart = np.array([least_difference(x, y) for x, y in zip(batch["bits_a"].to_pylist(), batch["bits_b"].to_pylist())], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (total - apart) >= 2 * percent * total))

    maps = bit_maps(sets, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")))
    for key in ("a", "b"):
        pairs = pairs.join(maps.select(F.col("set_id").alias(key), F.col("size").alias(f"size_{key}"), F.col("bits").alias(f"bits_{key}")), key)
    return materialize(map_batches(pairs.select("a", "b", "size_a", "size_b", "bits_a", "bits_b"), tested, "a long, b long"), "pairs")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs ``a``, ``b``, those whose sets link."""
    pairs = possible_pairs(pairs, sets, percent)
    contents = contents_of(sets, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, i), (right, j) = _unpacked(batch["left"]), _unpacked(batch["right"])
            both = np.array([_overlap(left[i[k]:i[k + 1]], right[j[k]:j[k + 1]]) for k in range(len(batch))], np.int64)
            near = (100 + percent) * both >= percent * (np.diff(i) + np.diff(j))
            yield batch.select(["a", "b"]).filter(pa.array(near))

    side = [contents.select(F.col("set_id").alias(key), F.col("ngrams").alias(name)) for key, name in [("a", "left"), ("b", "right")]]
    return map_batches(pairs.join(side[0], "a").join(side[1], "b").select("a", "b", "left", "right"), checked, "a long, b long")


def block_links(hashes: np.ndarray, ends: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) among the sets of a block that join different groups, one for each set and group at least.

    Overlaps of a set come from those of the first one, corrected for the
    n-grams that only one of the two has, where these are fewer than its own.
    """
    size, n = np.diff(ends), len(ends) - 1
    names, code = np.unique(hashes, return_inverse=True)
    holders = np.repeat(np.arange(n), size)[np.argsort(code, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(names)))])

    def held_by(codes: np.ndarray) -> np.ndarray:
        """For each set of the block, how many of these n-grams it has."""
        parts = [holders[lists[c]:lists[c + 1]] for c in codes]
        return np.bincount(np.concatenate(parts), minlength=n) if parts else np.zeros(n, np.int64)

    leader = np.unique(code[ends[0]:ends[1]])
    of_leader = held_by(leader)
    labels, count = np.unique(group, return_counts=True)
    out = []
    for i in np.flatnonzero(group != labels[np.argmax(count)]):  # the largest group answers, all others ask
        own = np.unique(code[ends[i]:ends[i + 1]])
        lacks, adds = np.setdiff1d(leader, own, assume_unique=True), np.setdiff1d(own, leader, assume_unique=True)
        both = of_leader - held_by(lacks) + held_by(adds) if len(lacks) + len(adds) < len(own) else held_by(own)
        near = np.flatnonzero(((100 + percent) * both >= percent * (size + size[i])) & (group != group[i]))
        out += [(int(i), int(j)) for j in near[np.unique(group[near], return_index=True)[1]]]
    return out


def possible_partners(bits: list[bytes], size: np.ndarray, position: np.ndarray, group: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a block may link with one of another group, by their bit maps and places in the list.

    Maps of one length are compared at once, and with those twice as long,
    folded; sets whose maps differ more in length are too unlike in size.
    """
    out, rest, width = np.zeros(len(bits), bool), size - position, np.array([len(b) for b in bits])
    labels, count = np.unique(group, return_counts=True)
    asks = group != labels[np.argmax(count)]  # the largest group answers, all others ask
    for w in np.unique(width):
        own, longer = np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        at = np.concatenate([own, longer])
        maps = np.frombuffer(b"".join([bits[i] for i in own]), np.uint8).reshape(-1, w)
        if len(longer):
            folded = np.bitwise_xor.reduce(np.frombuffer(b"".join([bits[i] for i in longer]), np.uint8).reshape(-1, 2, w), axis=1)
            maps = np.concatenate([maps, folded])
        maps = maps.view(np.uint64) if w % 8 == 0 else maps
        for k in np.flatnonzero(asks[at]):
            i, total = at[k], size[at] + size[at[k]]
            near = ((100 + percent) * np.minimum(rest[at], rest[i]) >= percent * total) & (group[at] != group[i])
            near = np.flatnonzero(near)
            apart = np.bitwise_count(maps[near] ^ maps[k]).sum(axis=1, dtype=np.int64)
            near = at[near[(100 + percent) * (total[near] - apart) >= 2 * percent * total[near]]]
            out[near] = True
            out[i] |= len(near) > 0
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches in which they follow one another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = [batch[c].to_numpy() for c in ("ngram", "low", "high")]
        new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for start, end in zip([0, *new], [*new, len(batch)]):
            if held and [held[0][c][0] for c in ("ngram", "low", "high")] != [batch[c][start] for c in ("ngram", "low", "high")]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def with_component(rows: DataFrame, components: DataFrame, key: str, name: str = "component") -> DataFrame:
    """``rows`` with the component of the set in column ``key``, which is itself where it has no links."""
    known = components.select(F.col("node").alias(key), F.col("component").alias("known"))
    return rows.join(known, key, "left").withColumn(name, F.coalesce("known", key)).drop("known")


def long_list_links(entries: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets of one long list that are not connected yet."""
    labelled = with_component(entries, components, "set_id")
    open_lists = labelled.groupBy("ngram").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.sum("size") / BLOCK).cast("int").alias("parts")).filter("least < most").select("ngram", "parts")
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    rows = materialize(labelled.join(open_lists, "ngram").withColumn("part", part), "open-lists")
    blocks = (rows
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("ngram", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "position", "set_id", "component"))
    columns = "ngram long, low int, high int, position long, set_id long, component long"

    def dealt(found: DataFrame) -> DataFrame:
        return found.repartition("ngram", "low", "high").sortWithinPartitions("ngram", "low", "high", "position")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            size, position, group = (block[c].to_numpy() for c in ("size", "position", "component"))
            keep = possible_partners(block["bits"].to_pylist(), size, position, group, percent)
            yield from block.drop_columns(["size", "bits"]).filter(pa.array(keep)).to_batches()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            hashes, ends = _unpacked(block["ngrams"].chunk(0))
            ids = block["set_id"].to_numpy()
            found = np.array(block_links(hashes, ends, block["component"].to_numpy(), percent), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

    # Whole sets are ten times larger than their bit maps, and few are left to compare after these.
    mapped = dealt(blocks.join(bit_maps(sets, rows.select("set_id")), "set_id"))
    left = materialize(map_batches(mapped.select("ngram", "low", "high", "position", "set_id", "component", "size", "bits"),
                                   possible, columns), "possible-links")
    whole = dealt(left.join(contents_of(sets, left.select("set_id")), "set_id"))
    return map_batches(whole.select("ngram", "low", "high", "set_id", "component", "ngrams"), compared, "a long, b long")


def similar_document_groups(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  A text
    shorter than an n-gram is one n-gram; a text that is null or has no words
    is linked with nothing.  Rows that share a ``doc_id`` stay separate rows; a
    row without one gets the smallest known in its group.  An empty table gives
    no rows, and other columns of ``docs`` are not read.
    """
    sets = materialize(sets_by_rarity(docs, words_each), "ngram-sets")
    searched = materialize(search_lists(index_entries(sets, percent), percent), "candidates")
    entries = searched.filter("other IS NULL").drop("other")
    pairs = materialize(searched.filter("other IS NOT NULL").groupBy(F.col("set_id").alias("a"), F.col("other").alias("b"))
                        .agg(F.count("*").alias("lists")), "pairs")
    nearest = pairs.groupBy("a").agg(F.max_by("b", F.struct("lists", "b")).alias("b"))
    links = materialize(linked_pairs(nearest, sets, percent), "links")
    components = connected_components(links)
    apart = with_component(with_component(pairs, components, "a", "of_a"), components, "b", "of_b").filter("of_a <> of_b")
    apart = materialize(apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    more = materialize(linked_pairs(apart, sets, percent).unionByName(
        long_list_links(entries, sets, components, percent)), "links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    classes = sets.filter("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    labelled = with_component(classes, components, "set_id")
    least = labelled.groupBy("component").agg(F.min("first").alias("least"))
    groups = labelled.join(least, "component").select("set_id", "least")
    return sets.join(groups, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
