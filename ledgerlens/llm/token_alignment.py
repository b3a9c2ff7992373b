"""How two tokenizers cut the same texts, and which of their tokens go together.

``A`` is a byte-level vocabulary, given each text with a space before it; ``B`` is
a SentencePiece model, which adds that space itself.  Both cut the same bytes.
Where a token of A and one of B end together, a group of tokens ends; a link is a
pair of tokens whose bytes overlap.

The work is done on Arrow tables, a block of documents at a time.  A block's texts
are flattened into words, which neither tokenizer joins, and each distinct word is
encoded once.  Running sums of token bytes give the place where each token ends,
and a hash join of both tokenizers' ends, sorted by place, gives one row for each
link.  Blocks count their pairs of token ids, Spark adds the counts up, and each
block gets the totals of its own pairs back, as the table of all pairs may not fit
one machine.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import map_batches, texts
from ledgerlens.llm.word_tokens import byte_letters
from ledgerlens.session import materialize

BLOCK_BYTES = 4 << 20  # of text; the tables made from it take about 50 times as much
SPACE = "▁"  # SentencePiece's sign for a space, which no text can hold and be given back unchanged
_VISIBLE = r"[^\x{01}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# The split pattern published with this kind of byte-level vocabulary.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """Vocabulary A: ids of words with a space before them, and the bytes of each id."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        signs = {c: b for b, c in byte_letters().items()}
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        ranks = {bytes([signs[c] for c in token]): i for token, i in vocabulary.items() if all(c in signs for c in token)}
        self.fast = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: token for token, i in ranks.items()}
        self.bytes = pa.array([by_id.get(i, b"") for i in range(self.exact.get_vocab_size())], pa.binary())

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; only those beyond Latin letters need the slower exact tokenizer."""
        return [self.fast.encode_ordinary(" " + w) if w.isascii() or max(w) < "ƀ"
                else self.exact.encode(" " + w, add_special_tokens=False).ids for w in words]


class PieceTokens:
    """Model B: ids of words, which get their space from the model, and the bytes of each id."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("this model has pieces that join words")
        self.bytes = pa.array([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                               for i, p in enumerate(pieces)], pa.binary())

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


@cache
def _tokenizers(byte_file: str, piece_file: str) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers, loaded once per worker."""
    return ByteTokens(byte_file), PieceTokens(piece_file)


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def _summed(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches; ``ends`` starts with 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into rows of about ``BLOCK_BYTES`` of text."""
    size = pc.binary_length(pc.fill_null(batch["text"], "")).to_numpy().astype(np.int64)
    block = (np.cumsum(size) - size) // BLOCK_BYTES
    cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(batch)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


class Block:
    """The words of some texts and their links.

    ``words`` holds, per text, numbers of distinct words.  ``links`` has the columns
    ``word``, ``pair`` (A's id times 65,536, plus B's) and ``shared`` (whether both tokens
    end there), in text order.  ``sizes`` are tokens of A and of B per distinct word.
    """

    def __init__(self, column: pa.Array, files: tuple[str, str]):
        tokenizers = _tokenizers(*files)
        column = pc.fill_null(column, "")
        whole = column
        for _ in range(2):  # twice, as a word of one letter is both the end of a match and the start of the next
            whole = pc.replace_substring_regex(whole, f"({_VISIBLE}) ({_VISIBLE})", rf"\1{SPACE}\2")
        lists = pc.split_pattern(whole, SPACE)
        coded = pc.list_flatten(lists).dictionary_encode()
        distinct = coded.dictionary
        ids, good, self.sizes = [], np.ones(len(distinct), bool), []
        spaced = pc.binary_join_element_wise(pa.scalar(""), distinct, " ").cast(pa.binary())
        for tokenizer in tokenizers:
            found = pa.array(tokenizer.encode(distinct.to_pylist()), pa.list_(pa.int32()))
            sizes = pc.list_value_length(found).to_numpy()
            back = pc.binary_join(_lists(sizes, tokenizer.bytes.take(found.flatten())), b"")
            good &= pc.equal(back, spaced).to_numpy(zero_copy_only=False)
            self.sizes.append(sizes.astype(np.int64))
            ids.append(found)
        usable = pc.and_(pc.not_equal(column, ""), pc.invert(pc.match_substring(column, SPACE))).to_numpy(zero_copy_only=False)
        self.ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.words = coded.indices.to_numpy()
        self.usable = usable & (_summed(~good[self.words], self.ends) == 0)
        sides = []
        for tokenizer, found, name in zip(tokenizers, ids, ("a", "b")):
            found = found.filter(pa.array(good))
            flat = found.flatten()
            # both tokenizers give a word the same bytes, so one running sum over all words places its tokens
            end = np.cumsum(pc.binary_length(tokenizer.bytes.take(flat)).to_numpy().astype(np.int64))
            word = np.flatnonzero(good)[pc.list_parent_indices(found).to_numpy()]
            sides.append(pa.table({"end": end, name: flat, f"word_{name}": word}))
        joined = sides[0].join(sides[1], "end", join_type="full outer").sort_by("end").combine_chunks()
        shared = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"]))
        a, b = (pc.fill_null_backward(joined[c]).cast(pa.int64()) for c in ("a", "b"))
        self.links = pa.table({"word": pc.coalesce(joined["word_a"], joined["word_b"]), "shared": shared,
                               "pair": pc.add(pc.multiply(a, 1 << 16), b)})
        self.ids = [found.filter(pa.array(good)).flatten() for found in ids]
        self.new = [pc.is_valid(joined[c]).to_numpy(zero_copy_only=False) for c in ("a", "b")]

    def per_text(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a number of each distinct word over the words of each text; 0 for texts without tokens."""
        return np.where(self.usable, _summed(per_word[self.words], self.ends), 0)

    def count_words(self, weight: np.ndarray | None = None) -> np.ndarray:
        """Per distinct word its number of links, or their summed weight."""
        return np.bincount(self.links["word"].to_numpy(), weight, minlength=len(self.sizes[0])).astype(np.int64)

    def pair_counts(self) -> pa.Table:
        """Links of each pair of ids in this block: ``pair``, ``n_sum``."""
        used = np.repeat(self.usable, np.diff(self.ends))
        often = np.bincount(self.words[used], minlength=len(self.sizes[0]))
        table = pa.table({"pair": self.links["pair"], "n": often[self.links["word"].to_numpy()]})
        counts = table.group_by("pair", use_threads=False).aggregate([("n", "sum")])
        return counts.filter(pc.greater(counts["n_sum"], 0))

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        at = np.flatnonzero(self.links["shared"].to_numpy(zero_copy_only=False))
        stops = np.concatenate([[0], at + 1])
        sides = [pc.binary_join(_lists(_summed(new, stops), ids.cast(pa.string())), ",") for ids, new in zip(self.ids, self.new)]
        groups = pc.binary_join_element_wise(*sides, "|")
        of_word = np.bincount(self.links["word"].to_numpy()[at], minlength=len(self.sizes[0]))
        of_words = pc.binary_join(_lists(of_word, groups), ";").to_pylist()
        out = []
        for usable, start, end in zip(self.usable, self.ends[:-1], self.ends[1:]):
            text = ";".join([of_words[w] for w in self.words[start:end].tolist()]) if usable else ""
            out.append(hashlib.sha256(text.encode()).hexdigest() if usable else "")
        return out


_FIELDS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()), ("n_a", pa.int64()),
                     ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                     ("pair", pa.int64()), ("n", pa.int64())])
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _rows(length: int, **columns) -> pa.RecordBatch:
    """Rows of the given columns, the others null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns
                                       else pa.nulls(length, f.type) for f in _FIELDS], schema=_FIELDS)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per row of ``docs``: tokens, groups and links of both tokenizers, and how usual its links are.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` links.  A pair of
    ids counts as often as it is linked in the whole corpus: ``count_sum`` adds up the
    counts of the text's links, and ``n_best`` tells how many of them have the highest
    count of their B id.  A text that is null, empty or changed by a tokenizer has no
    tokens and zeros.  Rows that repeat stay rows of their own, each counting in the
    corpus; other columns are not read.
    """
    files = byte_file, piece_file

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in _blocks(whole)):
            block, number = Block(batch["text"], files), number + 1
            links, shared = block.count_words(), block.count_words(block.links["shared"].to_numpy(zero_copy_only=False))
            yield _rows(len(batch), block=np.full(len(batch), number), doc_id=batch["doc_id"], text=batch["text"],
                        n_a=block.per_text(block.sizes[0]), n_b=block.per_text(block.sizes[1]),
                        n_groups=block.per_text(shared), n_links=block.per_text(links), groups_sha256=block.group_digests())
            counts = block.pair_counts().combine_chunks()
            if len(counts):
                yield _rows(len(counts), block=np.full(len(counts), number), pair=counts["pair"].chunk(0), n=counts["n_sum"].chunk(0))

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.sort_by("pair")
        columns = {f: left[f] for f in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        best = total = np.zeros(len(left), np.int64)
        if len(right):
            block = Block(left["text"].chunk(0), files)
            pairs, counts = right["pair"].to_numpy(), right["total"].to_numpy()
            at = np.minimum(np.searchsorted(pairs, block.links["pair"].to_numpy()), len(pairs) - 1)
            total = block.per_text(block.count_words(counts[at]))
            best = block.per_text(block.count_words(right["best"].to_numpy()[at]))
        return pa.table({**columns, "n_best": best, "count_sum": total, "groups_sha256": left["groups_sha256"]})

    schema = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _FIELDS)
    rows = materialize(map_batches(texts(docs), aligned, schema), "aligned-documents")
    partial = rows.filter("pair IS NOT NULL").select("block", "pair", "n")
    totals = partial.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % (1 << 16))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # a row for each id of B at most
    counts = totals.join(F.broadcast(highest), "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    known = partial.select("block", "pair").join(counts, "pair").select(F.col("block").alias("of_block"), "pair", "total", "best")
    return (rows.filter("pair IS NULL").drop("pair", "n").groupBy("block").cogroup(known.groupBy("of_block"))
            .applyInArrow(scored, _RESULT))
