"""Fast exact token ids for a BPE vocabulary that drops white space.

Such a vocabulary splits a lower-cased text into runs of letters, single digits
and runs of other signs, and encodes each piece by itself.  A batch of texts is
cut into pieces by Arrow, each distinct piece gets its ids once (a worker keeps
those it has met), and the ids are gathered back into text order.
Texts with characters outside Latin-1 go through the tokenizer itself.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_PIECES = 200_000
PART_BYTES = 2 << 20

_LOADED: dict[str, "WordTokens"] = {}
_PLAIN = r"^[\t-\r -~\x{a1}-\x{ff}]*$"
_LETTERS = r"a-z\x{aa}\x{b5}\x{ba}\x{df}-\x{f6}\x{f8}-\x{ff}"
_DIGITS = r"0-9\x{b2}\x{b3}\x{b9}\x{bc}-\x{be}"
# Everything but runs of letters: contractions, single digits, runs of other signs.
_CUT = rf"'(?:[stmd]|re|ve|ll)|[{_DIGITS}]|[^\t-\r {_LETTERS}{_DIGITS}]+"


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _lists(parts: list[bytes]) -> pa.ListArray:
    """One list of 16-bit ids for each element."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int64) // 2
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                    pa.array(np.frombuffer(b"".join(parts), "<u2")))


class WordTokens:
    """Token ids of whole texts, as 16-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this vocabulary don't fit 16 bits")
        self._letters = byte_letters()
        self._known: dict[str, bytes] = {"": b""}

    def _new(self, piece: str) -> bytes:
        """Ids of a piece that needs no further splitting or lower-casing."""
        letters = piece if piece.isascii() else "".join([self._letters[b] for b in piece.encode()])
        ids = self._known[piece] = array("H", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return ids

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        cut = pc.replace_substring_regex(pc.utf8_lower(texts), _CUT, r" \0 ")
        words = pc.ascii_split_whitespace(cut)
        pieces = words.values.dictionary_encode()
        if len(self._known) > MAX_PIECES:
            self._known = {"": b""}
        known, new = self._known.get, self._new
        ids = _lists([i if (i := known(p)) is not None else new(p) for p in pieces.dictionary.to_pylist()])
        sizes = np.diff(ids.offsets.to_numpy())
        if len(pieces):
            ends = np.concatenate([[0], np.cumsum(sizes[pieces.indices.to_numpy()])])
            flat = ids.take(pieces.indices).flatten()
        else:
            ends, flat = np.zeros(1, np.int64), pa.array([], pa.uint16())
        return pa.ListArray.from_arrays(pa.array(ends[words.offsets.to_numpy()].astype(np.int32)), flat)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text counts as empty."""
        if texts.nbytes > PART_BYTES and len(texts) > 1:  # the steps below take many times a text's size
            half = len(texts) // 2
            return pa.concat_arrays([self.encode(texts[:half]), self.encode(texts[half:])])
        texts = pc.fill_null(texts, "")
        plain = pc.and_(pc.match_substring_regex(texts, _PLAIN), pc.invert(pc.match_substring(texts, "<|")))
        if pc.all(plain).as_py() or not len(texts):
            return self._encode_plain(texts)
        others = texts.filter(pc.invert(plain)).to_pylist()
        exact = _lists([np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u2").tobytes()
                        for t in others])
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays([self._encode_plain(texts.filter(plain)), exact]).take(pa.array(order))


def word_tokens(path: str) -> WordTokens:
    """The encoder of a vocabulary file, loaded once per worker."""
    if path not in _LOADED:
        _LOADED[path] = WordTokens(path)
    return _LOADED[path]
