"""Small documents with the odd rows every operator has to handle."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string"


def made_up_words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice(["n", "r", "s", "", "t"])
            + rng.choice(["ta", "lo", "mi", "re", ""]) for _ in range(n)]


@pytest.fixture(scope="session")
def documents():
    """Rows of ``SCHEMA``: copies, near copies, shared passages, nulls, and one long text."""
    base, passage = made_up_words(1, 200), made_up_words(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        " ".join(base), " ".join(base), " ".join(near), None, "", " \n\t", "one two three", "one two three",
        " ".join(made_up_words(3, 80) + passage), " ".join(passage + made_up_words(4, 80)),
        " ".join(["word"] * 500), "Üben wir: çà et là 😀 — naïve text", "x" * 5000,
        " ".join(made_up_words(5, 30_000)), " ".join(passage), " ".join(passage[:30] * 3),
    ]
    rows = [(i, t, "en", "s", len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, texts[8], None, None, None, None, None), (5, "same id, other text",
                                                                          "en", "s", 19, None, None)]


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
