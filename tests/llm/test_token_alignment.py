"""Aligned tokens against encoding whole texts and comparing all pairs of tokens."""
import collections
import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.word_tokens import byte_letters

SIGNS = [*"abcdeté½ﬁ漢字😀0123 's.,-", " ", " ", "  ", "\n", "\t", "\xa0", "\x85", "　", "\x1c", "word", "The ", " of", "<s>", "<|endoftext|>"]


def spans(text, a, b):
    """Tokens (id, start, end) of both tokenizers, or none."""
    signs = {c: i for i, c in byte_letters().items()}
    out = []
    for ids, token in [(a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(signs[c] for c in a.id_to_token(i))),
                       (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode())]:
        end, found, joined = 0, [], b""
        for i in ids:
            joined += token(i)
            found.append((i, end, len(joined)))
            end = len(joined)
        if not text or joined != (" " + text).encode():
            return [], []
        out.append(found)
    return out


def test_equals_brute_force(spark, vocabularies):
    files = [os.path.join(vocabularies, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(4)
    texts = ["".join(rng.choices(SIGNS, k=rng.randrange(1, 40))) for _ in range(300)]
    texts += ["", None, " ", "a b c d e", "a▁b", "x ▁", "The The The", "The The The"]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    cut = [spans(t or "", a, b) for t in texts]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in cut]
    counts = collections.Counter(p for found in links for p in found)
    best = collections.defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in token_alignment.align_tokens(docs, *files).collect()}
    assert len(found) == len(texts)
    for k, ((a, b), pairs) in enumerate(zip(cut, links)):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)]
                  for low, high in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if a else ""
        want = (k, len(a), len(b), len(ends), len(pairs), sum(counts[p] == best[p[1]] for p in pairs),
                sum(counts[p] for p in pairs), digest)
        assert tuple(found[k]) == want, repr(texts[k])


def test_odd_tables(docs, no_docs, vocabularies):
    files = [os.path.join(vocabularies, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.align_tokens(docs, *files).count() == docs.count()
    assert token_alignment.align_tokens(no_docs, *files).count() == 0
