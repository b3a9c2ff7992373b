import os

import pytest

# Documents made up for these tests: repeats, ties, nulls, empty and long texts.
LONG = " ".join(f"word{k % 977} the" for k in range(30_000))
ROWS = [
    (1, "The cat sat on the mat. It was happy.", "en", "a", 1),
    (2, "The cat sat on the mat. It was happy.", "en", "a", 2),
    (3, None, None, None, 3),
    (4, "", "de", "b", 4),
    (5, "  \n\t ", "de", "b", 5),
    (6, LONG, "en", "c", 6),
    (6, LONG, "en", "c", 6),
    (7, "Don't STOP <|endoftext|> naïve 12½ — Σας\x85漢字\n\nx  y", "fr", None, 7),
    (None, "no id at all", "en", "a", 8),
]


@pytest.fixture(scope="session")
def docs(spark):
    """A small documents table with an extra column whose name an operator also uses."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, score long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
