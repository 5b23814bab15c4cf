"""Small documents with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "ko", "ri", "tu", "se", "mo", "la", "ni", "é", "ßa"]


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = made_up_words(rng, 1)[0]
    return words


@pytest.fixture(scope="session")
def documents(spark):
    """Originals, exact and near copies, and odd texts; columns clash with names that operators return."""
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = made_up_words(rng, rng.choice([1, 2, 3, 7, 12, 60, 300]))
        texts.append(" ".join(words))
        texts += [" ".join(edited(rng, words, rng.randint(0, max(1, len(words) // 12)))) for _ in range(rng.randint(0, 4))]
    texts += [None, None, "", "  \t\n", "7", "!?", "A", "a", "x" * 50_000, "lang " * 20_000]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", None]), -1, "size") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_words long, size string"
    return spark.createDataFrame(rows, schema).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("doc_id < 0")
