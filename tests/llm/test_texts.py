"""Near duplicates, fingerprints, quality and mixing against plain versions of the same definitions."""
import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import mixing, quality_classifier, quality_rules, simhash, spot_signatures, toxicity


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_planned_masks_find_every_close_pair():
    rng = random.Random(1)
    both = np.full((64, 64), 25.0) + np.eye(64) * 25
    for n in (100, 10 ** 6, 10 ** 10):
        masks = simhash.plan_masks(n, both * n / 100, 3)
        for _ in range(300):
            flips = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(not mask & flips for mask in masks)
    assert all(any(not m & f for m in simhash.finer_masks(0xffff, 3))
               for f in [sum(1 << b for b in rng.sample(range(16, 64), 3)) for _ in range(100)])


@pytest.mark.parametrize("crowded", [4096, 3])
def test_groups_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng, texts = random.Random(2), []
    for base in range(12):
        text = [f"w{rng.randrange(500)}" for _ in range(150)]
        for _ in range(6):
            text = [*text]
            text[rng.randrange(150)] = "changed"
            texts.append(" ".join(text))
    texts += ["", None, "Same", "same", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t or "", 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    found = simhash.near_duplicate_groups(docs, 3, 3).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert simhash.near_duplicate_groups(docs.filter("false"), 3, 3).count() == 0


def test_fingerprint_edits(docs, no_docs):
    rows = sorted([(r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()],
                  key=lambda r: (not r[0], -r[1], r[2]))
    want = collections.Counter()
    for k, (known, doc_id, text) in enumerate(rows[:-1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + rows[k + 1][2][:half]
        want[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    found = spot_signatures.fingerprint_edits(docs).collect()
    assert collections.Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found if r.doc_id is not None) == want
    same = {r.doc_id: r.fingerprint for r in found}
    assert same[1] == same[2] and len(found) == len(rows)
    assert spot_signatures.fingerprint_edits(no_docs).count() == 0


@pytest.mark.parametrize("chains", [1, 5, 6, 8, 12])
def test_short_texts_stay_alike_when_half_is_kept(chains):
    text = " ".join(f"the red{k} green{k} blue{k}" for k in range(chains))
    other = " ".join(f"the one{k} two{k} three{k}" for k in range(chains))
    edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
    own, changed, far = (spot_signatures.signatures(t) for t in (text, edited, other))
    assert spot_signatures.likeness(own, changed) > 0.1 > spot_signatures.likeness(own, far)


def test_similar_documents(spark):
    text = [f"the w{k}" for k in range(60)]
    changed = text[:57] + ["the other"] * 3
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text)), (3, " ".join(changed)), (4, "the end of it all")],
                                 "doc_id long, text string")
    a, b = (spot_signatures.signatures(" ".join(t)) for t in (text, changed))
    pairs = spot_signatures.similar_documents(docs).collect()
    assert [(r.a, r.b) for r in pairs] == [(1, 3)] and abs(pairs[0].likeness - spot_signatures.likeness(a, b)) < 1e-9


def test_quality_counts_equal_brute_force(docs, no_docs):
    want = collections.Counter()
    for r in docs.collect():
        found, lines = words(r.text), [x for x in (r.text or "").split("\n") if words(x)]
        grams = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        times = collections.Counter(grams)
        inside = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(5)}
        want[r.doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
             len(lines) - len(set(lines)), len(inside)] += 1
    found = quality_rules.quality_verdicts(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert collections.Counter(map(tuple, found.select(*columns).collect())) == want
    assert found.filter("kept and base_failed").count() == 0
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_clean_text_of_other_scripts_is_kept(spark):
    # Made-up sentences; the junk is made up of signs.
    rng = random.Random(6)
    speech = {"en": "The house of the old man was on a hill and it had not been sold for years",
              "hi": "यह पुराना घर एक पहाड़ी पर था और इसे कई सालों से बेचा नहीं गया था।",
              "zh": "这座 老房子 在 山上， 多年 来 一直 没有 卖掉。 我们 昨天 去 看了 它， 天气 很 好。"}
    rows = []
    for lang, sentence in speech.items():
        for _ in range(100):
            rows.append((len(rows), " ".join(w for _ in range(5) for w in rng.sample(sentence.split(), 12)), lang))
    junk = [(1000 + k, " ".join(rng.choice("{}<>=/|~^") * rng.randrange(2, 6) + str(rng.random()) for _ in range(60)), lang)
            for k, lang in enumerate(["en", "hi", "zh", None])]
    one = [(2000, " ".join(f"слово{k}" for k in range(60)), "ru")]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows + junk + one, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.filter("not kept").collect()} == {1000, 1001, 1002, 1003}


def test_mix_meets_targets(spark, docs, no_docs):
    rows = [(k, " ".join(["w"] * (1 + k * 7 % 90)), f"s{k % 4}" if k % 9 else None) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (sorted(map(tuple, mixing.mix_sources(table, [5, 2, 1]).collect())) for _ in range(2))
    assert first == second
    taken, target = collections.Counter(), {}
    for _, source, size, source_size, goal, copies in first:
        assert 0 <= copies <= 2
        taken[source] += size * copies
        target[source] = goal
    assert abs(sum(target.values()) - 1.5 * sum(len(words(t)) for _, t, _ in rows)) < 1e-6
    assert all(abs(taken[s] - goal) <= 0.01 * goal for s, goal in target.items())
    assert mixing.mix_sources(docs, [5, 2, 1]).count() == docs.count() and mixing.mix_sources(no_docs, [5, 2, 1]).count() == 0


def heaviest_segments(scores, start=0):
    """The segment with the greatest sum, then the same on either side of it."""
    sums = [(sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, length, first = max(sums, default=(0, 0, 0))
    if total <= 0:
        return []
    a, b = -first, -first - length
    return [*heaviest_segments(scores[:a], start), (start + a, start + b - 1, total),
            *heaviest_segments(scores[b:], start + b)]


def test_segments_equal_brute_force():
    rng = random.Random(7)
    for _ in range(400):
        # Powers of two make every sum different.
        scores = [rng.choice([-1, 1]) * rng.randrange(1, 9) + 2.0 ** -k for k in range(3, 3 + rng.randrange(14))]
        assert toxicity.maximal_segments(np.array(scores)) == heaviest_segments(scores)


def test_passage_of_moderately_telling_words_is_found(spark):
    # Made-up words: the "sly" ones are about three times likelier in toxic texts, where they stand together.
    rng, rows, labels = random.Random(8), [], []
    word = lambda kind, n: f"{''.join(rng.choice('abcdefgh') for _ in range(n))}{kind}"
    for k in range(900):
        text = [word("neutral", 4) for _ in range(120)]
        places = range(40, 52) if k % 4 == 0 else rng.sample(range(120), 3)
        for p in places:
            text[p] = word("sly", 2)
        rows.append((k, " ".join(text)))
        labels.append((k, int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 600)
    held = [r for r in toxicity.toxic_passages(table, model).collect() if r.doc_id >= 600]
    assert max(model.words.values()) < 2
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in held]) > 0.95
    assert np.mean([any(p.first < 52 and p.last >= 40 for p in r.passages) for r in held if r.doc_id % 4 == 0]) > 0.9


def test_classifiers_learn_from_labels(spark, docs, no_docs):
    rng = random.Random(3)
    rows, labels = [], []
    for k in range(400):
        bad, toxic = k % 5 == 0, k % 4 == 1
        text = [rng.choice(["alpha", "beta", "gamma", "delta", "omega"]) + ("###" if bad else "") for _ in range(60)]
        if toxic:  # "zonk" stands for an insult
            text[10] = text[14] = "zonk"
        rows.append((k, " ".join(text)))
        labels.append((k, int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") < 250
    good = {r.doc_id: r.score for r in quality_classifier.quality_scores(table, marks, learn).collect()}
    model = toxicity.fit_toxicity(table, marks, learn)
    rude = {r.doc_id: r for r in toxicity.toxic_passages(table, model).collect()}
    held = range(250, 400)
    assert np.mean([(good[k] >= 0.5) == (k % 5 != 0) for k in held]) > 0.95
    assert np.mean([(rude[k].score >= 0.3) == (k % 4 == 1) for k in held]) > 0.95
    assert all(p.first == 10 and p.last == 14 for p in rude[253].passages)
    for rows_of in (docs, no_docs):
        assert quality_classifier.quality_scores(rows_of, marks.filter("false"), learn).count() == rows_of.count()
        assert toxicity.toxic_passages(rows_of, model).count() == rows_of.count()


def test_quality_is_learned_from_positives_and_unlabelled_text(spark):
    # Made-up texts: a fifth is junk of a kind that no label mentions.
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + ("=>" if k % 5 == 0 else "")
                         for _ in range(rng.randrange(40, 80)))) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(k, 1) for k in range(1000) if k % 5], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.quality_scores(table, marks, F.lit(True)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 5 != 0) for k in range(3000)]) > 0.97


@pytest.mark.parametrize("share", [0.2, 0.6, 0.95])
def test_positive_share_of_a_mixture(share):
    rng = np.random.default_rng(5)
    scores = np.concatenate([rng.normal(3, 1, int(8000 * share)), rng.normal(-2, 1, 8000 - int(8000 * share))])
    assert abs(quality_classifier.positive_share(rng.normal(3, 1, 5000), scores) - share) < 0.04


def test_near_duplicates_keep_one_row_of_each_group(spark):
    # Made-up texts, some without an id and two that share one.
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("red", "green", "blue", "grey", "pink")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (None, texts[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns and sorted(r.text for r in kept.collect()) == sorted(texts)
