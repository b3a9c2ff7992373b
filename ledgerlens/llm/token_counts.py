"""Token counts without token ids: each distinct pre-token is counted once.

A byte-level vocabulary splits a text into pre-tokens, a word with the space
before it being the usual one, and no token crosses their borders.  So a text's
count is the sum, over its distinct pre-tokens, of frequency times pieces.
Documents are turned into pre-token frequencies a block at a time.  Pre-tokens
that many documents of a block share are counted in place; the others, nearly
all of the vocabulary, are shuffled so that every occurrence of one meets in
one task, which counts its pieces once and returns sums per document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import map_batches, texts
from ledgerlens.llm.word_tokens import byte_letters

COMMON_DOCS = 8
MAX_KNOWN = 400_000

_LOADED: dict[str, "PieceCounts"] = {}
_IRREGULAR = r"[\t-\r ][\t-\r ]|[\t\v-\r\x01]|^[\t-\r ]|[\t-\r ]$|[^\x01-~\x{a1}-\x{17f}]"
# Where a new pre-token starts for certain: at a single space between other signs.
_BORDER = re.compile(r"(?<=\S)(?= \S)")
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_DIGITS = "0-9²³¹¼-¾"
_PLAIN = re.compile(r" ?[!-~¡-ÿ]+")
_SPLIT = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+")


def pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Cut each text where pre-tokens end; joined again, the parts give the text.

    Some parts hold more than one pre-token, such as a word with its full stop.
    """
    odd = pc.match_substring_regex(texts, _IRREGULAR)
    marked = pc.replace_substring(pc.replace_substring(texts, "\n", "\1\n\1"), " ", "\1 ")
    if not pc.any(odd).as_py():
        return pc.split_pattern(marked, "\1")
    by_hand = [_BORDER.split(t) for t in texts.filter(odd).to_pylist()]
    order = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
    return pa.concat_arrays([pc.split_pattern(marked.filter(pc.invert(odd)), "\1"),
                             pa.array(by_hand, pa.list_(pa.string()))]).take(pa.array(order))


class PieceCounts:
    """How many tokens a vocabulary needs for a pre-token."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._letters = str.maketrans({chr(b): c for b, c in byte_letters().items() if b < 128})
        self._bytes = byte_letters()
        self._known: dict[str, int] = {"": 0}

    def _new(self, unit: str) -> int:
        if _PLAIN.fullmatch(unit) and "<|" not in unit:
            tokenize, n = self.tokenizer.model.tokenize, 0
            for piece in _SPLIT.findall(unit):
                n += len(tokenize(piece.translate(self._letters) if piece.isascii()
                                  else "".join([self._bytes[b] for b in piece.encode()])))
        else:
            n = len(self.tokenizer.encode(unit, add_special_tokens=False))
        self._known[unit] = n
        return n

    def count(self, units: pa.Array) -> np.ndarray:
        """Tokens of each unit; a worker keeps those it has counted."""
        if len(self._known) > MAX_KNOWN:
            self._known = {"": 0}
        known, new = self._known.get, self._new
        return np.array([n if (n := known(u)) is not None else new(u) for u in units.to_pylist()], np.int64)


def piece_counts(path: str) -> PieceCounts:
    """The counter of a vocabulary file, loaded once per worker."""
    if path not in _LOADED:
        _LOADED[path] = PieceCounts(path)
    return _LOADED[path]


_ROW = "row long, doc_id long, n_bytes long, n_tokens long, pre_token string, frequency int"
_ARROW = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                    ("pre_token", pa.string()), ("frequency", pa.int32())])


def _rows(n: int, **columns) -> pa.RecordBatch:
    """Rows of the given columns, the others null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns
                                       else pa.nulls(n, f.type) for f in _ARROW], schema=_ARROW)


def token_counts(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    One row per row of ``docs``, repeated ones included; a null text is empty
    and has no tokens.  Special strings inside texts count as the tokenizer
    counts them by default.
    """
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, row = piece_counts(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = pre_tokens(batch["text"])
            units = parts.values.dictionary_encode()
            vocab = max(1, len(units.dictionary))
            doc = np.repeat(np.arange(n), np.diff(parts.offsets.to_numpy()))
            pairs, times = np.unique(doc * vocab + units.indices.to_numpy(), return_counts=True)
            doc, unit = np.divmod(pairs, vocab)
            common = np.bincount(unit, minlength=vocab) >= COMMON_DOCS
            pieces = np.zeros(vocab, np.int64)
            shared = np.flatnonzero(common)
            pieces[shared] = counter.count(units.dictionary.take(pa.array(shared)))
            tokens = np.bincount(doc, pieces[unit] * times, n).astype(np.int64)
            yield _rows(n, row=row + np.arange(n), doc_id=batch["doc_id"], n_tokens=tokens,
                        n_bytes=pc.binary_length(batch["text"].cast(pa.binary())))
            rest = np.flatnonzero(~common[unit])
            for at in range(0, len(rest), 200_000):
                some = rest[at:at + 200_000]
                yield _rows(len(some), row=row + doc[some], frequency=times[some].astype(np.int32),
                            pre_token=units.dictionary.take(pa.array(unit[some])))
            row += n

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counts(vocabulary)
        for batch in batches:
            whole = batch.filter(pc.is_null(batch["pre_token"]))
            yield whole.select(["row", "doc_id", "n_bytes", "n_tokens"])
            rest = batch.filter(pc.is_valid(batch["pre_token"]))
            if rest.num_rows:
                units = rest["pre_token"].dictionary_encode()
                tokens = counter.count(units.dictionary)[units.indices.to_numpy()] * rest["frequency"].to_numpy()
                nulls = pa.nulls(rest.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([rest["row"], nulls, nulls, pa.array(tokens)],
                                                 names=["row", "doc_id", "n_bytes", "n_tokens"])

    met = map_batches(texts(docs), frequencies, _ROW).repartition(F.coalesce("pre_token", F.col("row").cast("string")))
    summed = (map_batches(met, pieces, "row long, doc_id long, n_bytes long, n_tokens long")
              .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                  F.sum("n_tokens").alias("n_tokens")))
    return summed.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
