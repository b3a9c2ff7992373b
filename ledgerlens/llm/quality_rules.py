"""Quality rules: repetition counts, and how far a text's make-up is from its language's.

Each text has two histograms: its characters by class, and its words by common
word.  Both are compared, by Jensen-Shannon distance, with those of whole
languages, which the corpus itself supplies.  A text is judged by the language
it is closest to, and only once it is long enough for its histogram to mean
something.  Languages without a list of common words are known by the characters
of their own documents alone.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.session import materialize

SPACES = " \t\n\v\f\r"
SPACE = r"[\x20\x09-\x0D]+"

# Frequent words of each language that the references are built for.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was with as on be by at this are from or an which not have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
}
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "mark": r"[.,;:'\"!?()-]",
           "sign": r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D.,;:'\"!?()-]"}

CLASS_DISTANCE = 0.25
WORD_DISTANCE = 0.6
BOTH_DISTANCES = 0.115, 0.275  # a text this far in both ways is rejected too
MIN_CHARS = 100
MIN_WORDS = 50


def _with_repeated_words(rows: DataFrame, width: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of ``grams`` that occur twice or more.

    Each step is a column of its own, as a lambda would compute an inlined
    expression anew for every element.
    """
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.array_sort(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed))
    by_hash = F.col("placed")
    twice = F.filter(by_hash, lambda x, k: F.coalesce(F.get(by_hash, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(by_hash, k + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["i"])))
    starts = F.col("starts")
    steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(width)), F.lit(width)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))


def text_features(docs: DataFrame) -> DataFrame:
    """Counts of each whole text (null: none) and the common words in it, sorted."""
    common = sorted({w for words in COMMON_WORDS.values() for w in words})
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", "lang", text.alias("text"), F.split(F.btrim(text, F.lit(SPACES)), SPACE).alias("parts"))
    words = base.withColumn("words", F.when(F.col("parts")[0] == "", F.array().cast("array<string>"))
                            .otherwise(F.col("parts"))).withColumn("n_words", F.size("words").cast("long"))
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    h = F.col("hashes")
    windows = hashed.withColumn("grams", F.when(F.col("n_words") >= 5, F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.col("n_words").cast("int") - 4, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2), F.get(h, i + 3), F.get(h, i + 4)))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return _with_repeated_words(windows.withColumn("lines", lines), 5).select(
        "doc_id", "lang", "n_words", F.length("text").cast("long").alias("n_chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long"),
        *[F.regexp_count("text", F.lit(p)).cast("long").alias(c) for c, p in CLASSES.items()],
        F.array_sort(F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(common))).alias("common"))


def _bin(p: Column, q: float | Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence, in bits."""
    q = F.lit(q)
    m = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2


def _shares(rows: DataFrame) -> dict[str, Column]:
    n = F.greatest(F.col("n_chars"), F.lit(1))
    space = F.col("n_chars") - F.col("word_chars")
    lower = F.greatest(F.col("word_chars") - sum(F.col(c) for c in CLASSES), F.lit(0))
    return {**{c: F.col(c) / n for c in CLASSES}, "space": space / n, "lower": lower / n}


def _class_sums(rows: DataFrame) -> DataFrame:
    """Per language: words, characters, and characters of each class over all its documents."""
    return rows.groupBy("lang").agg(F.sum("n_words").alias("n_words"), F.sum("n_chars").alias("n_chars"),
                                    *[F.sum(s * F.col("n_chars")).alias(c) for c, s in _shares(rows).items()])


def with_own_language(features: DataFrame) -> DataFrame:
    """Add ``own``: the character classes of the text's language, if that has no list of common words.

    The text itself doesn't count towards it, so junk can't vouch for itself;
    a language's only document has none.
    """
    shares, n = _shares(features), F.col("n_chars")
    sums = materialize(_class_sums(features.filter(~F.col("lang").isin(list(COMMON_WORDS)))), "language-classes")
    others = sums.select("lang", F.struct("n_chars", *shares).alias("all"))
    rest = F.col("all")["n_chars"] - n
    return features.join(others, "lang", "left").withColumn("own", F.when(rest > 0, F.struct(
        *[F.greatest((F.col("all")[c] - s * n) / rest, F.lit(0.0)).alias(c) for c, s in shares.items()]))).drop("all")


def language_references(features: DataFrame) -> dict[str, tuple[dict[str, float], dict[str, float]]]:
    """Per language with common words: the shares of character classes and of these words over all its documents."""
    rows = features.filter(F.col("lang").isin(list(COMMON_WORDS)))
    shares, classes = _shares(rows), _class_sums(rows)
    counts = rows.select("lang", F.explode("common").alias("word")).groupBy("lang", "word").count()
    found = {r["lang"]: r for r in classes.collect() if r["n_words"]}  # one row per language
    out = {lang: ({c: round(r[c] / r["n_chars"], 9) for c in shares}, {}) for lang, r in found.items()}
    for lang, word, n in counts.collect():  # one row per language and common word
        out[lang][1][word] = n / found[lang]["n_words"]
    return out


def _word_distance(counted: Column, n_words: Column, words: dict[str, float]) -> Column:
    """Distance between a text's common words, as (word, n) structs, and a language's."""
    share = F.create_map(*[F.lit(x) for w, q in words.items() for x in (w, q)]) if words else F.lit(None).cast("map<string,double>")

    def add(total: Column, x: Column) -> Column:
        p, q = x["n"] / n_words, F.coalesce(F.element_at(share, x["word"]), F.lit(0.0))
        m = (p + q) / 2
        # A word missing from the text adds q / 2, so that start value loses it here.
        return total + (p * F.log2(p / m) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2 - q / 2

    seen = F.aggregate(counted, F.lit(0.0), lambda total, x: total + x["n"])
    rest = _bin(F.greatest(1 - seen / n_words, F.lit(0.0)), max(1 - sum(words.values()), 0.0))
    return F.sqrt(F.greatest(F.aggregate(counted, F.lit(sum(words.values()) / 2), add) + rest, F.lit(0.0)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in five-word
    windows that repeat.  Otherwise a text is rejected if its character classes,
    from ``MIN_CHARS`` on, or its common words, from ``MIN_WORDS`` on, are too
    far from every language, or both are rather far.  A text in a language without
    common words is judged by its characters alone, also against the other texts of
    its language, and not at all if it is the only one.  A corpus without known
    languages rejects none by distance.  Null texts have no words.
    """
    features = with_own_language(materialize(text_features(docs), "text-features"))
    references = language_references(features)
    sorted_words = F.col("common")
    distinct = features.withColumn("seen", F.array_distinct("common"))
    seen = F.col("seen")
    counted = distinct.withColumn("counted", F.transform("seen", lambda w, i: F.struct(w.alias("word"), (
        F.coalesce(F.array_position(sorted_words, F.get(seen, i + 1)), F.size(sorted_words) + 1)
        - F.array_position(sorted_words, w)).cast("double").alias("n"))))
    shares, n_words = _shares(features), F.greatest(F.col("n_words"), F.lit(1))
    least = lambda found: F.least(*found, F.lit(math.inf)) if found else F.lit(0.0)
    listed = F.col("lang").isNull() | F.col("lang").isin(list(COMMON_WORDS))
    distance = lambda classes: F.sqrt(F.greatest(sum(_bin(shares[c], q) for c, q in classes.items()), F.lit(0.0)))
    class_distance = least([distance(classes) for classes, _ in references.values()])
    to_own = distance({c: F.col("own")[c] for c in shares})
    class_distance = F.when(listed, class_distance).when(F.col("own").isNull(), 0.0).otherwise(F.least(class_distance, to_own))
    word_distance = F.when(listed, least([_word_distance(F.col("counted"), n_words, words)
                                          for _, words in references.values()])).otherwise(0.0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = (((F.col("n_chars") >= MIN_CHARS) & (F.col("class_distance") > CLASS_DISTANCE))
           | ((F.col("n_words") >= MIN_WORDS) & (
               (F.col("word_distance") > WORD_DISTANCE)
               | (F.col("class_distance") > BOTH_DISTANCES[0]) & (F.col("word_distance") > BOTH_DISTANCES[1]))))
    # Written out, as a filter on the verdict would otherwise compute the distances again inside it.
    return materialize(
        counted.withColumn("class_distance", class_distance).withColumn("word_distance", word_distance)
        .withColumn("base_failed", failed)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance"), "quality-verdicts")
