"""Repeated passages are found inside other text; clean documents are left alone."""

from __future__ import annotations

import random
import time

import numpy as np

from ledgerlake.llm.repeated_passages import _chained, _describe, _link_within, _prints, paragraphs, repeated_passages
from ledgerlake.llm.shingles import similar_groups
from tests.llm.conftest import edited, made_up_words


def sentences(rng, n):
    words = made_up_words(rng, n)
    for i in range(5, n, rng.randint(6, 10)):
        words[i] += "."
    return words


def test_small_groups_are_chained_as_large_ones():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 9, 200)
    starts = np.cumsum(sizes) - sizes
    # sets that drift: each is like the next, while the last is not like the first
    sets = [np.unique(np.append(np.arange(i * 2, i * 2 + 30), rng.integers(0, 1000, rng.integers(0, 6)))).astype(np.uint64) for n in sizes for i in rng.permutation(n)]
    places, first = _chained(sets, starts, sizes, 80)
    assert places.tolist() == list(range(len(sets)))
    expected = [b + similar_groups(sets[b : b + n], 80, lambda i, others: slice(None)) for b, n in zip(starts, sizes)]
    assert first.tolist() == np.concatenate(expected).tolist()
    assert len(set(first.tolist())) > len(sizes)


def test_passages_are_found(spark, documents, no_documents):
    rng = random.Random(11)
    passages = [sentences(rng, 70) for _ in range(20)]
    rows, expected = [], {}
    for i in range(300):
        words = sentences(rng, rng.choice([0, 30, 200]))
        words.append("End.")
        if i % 3 == 0:
            passage = edited(rng, passages[i // 3 % 20], i % 2)
            expected[i] = (len(words), len(words) + 70)
            words += [*passage, "stop.", *sentences(rng, 40)]
        rows.append((i, " ".join(words), "clashes"))
    table = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = repeated_passages(table).collect()
    assert {r["id"] for r in got} <= set(expected)
    assert len({r["id"] for r in got}) >= 0.97 * len(expected)
    for r in got:
        start, end = expected[r["id"]]
        # a few words around a passage may count as changed words of it
        assert r["first_word"] >= start - 8 and r["last_word"] <= end + 8
    # the first document with a passage keeps it, and most others lose theirs
    assert len({r["id"] for r in got if not r["removed"]} & {3 * i for i in range(20)}) >= 18
    assert len({r["id"] for r in got if r["removed"]}) >= 70
    assert repeated_passages(documents).count() > 0
    assert repeated_passages(no_documents).count() == 0


def test_short_passages_are_found_wherever_they_are_cut(spark):
    rng = random.Random(12)
    rows = []
    for i in range(300):
        words = made_up_words(rng, 110)
        if i % 3:  # without punctuation in every third pair
            for k in range(rng.randrange(20), 110, rng.randint(17, 20)):
                words[k] += "."
        cut = rng.randrange(59)
        for copy in range(2):
            around = [made_up_words(rng, rng.randint(0, 80)) for _ in range(2)]
            rows.append((2 * i + copy, " ".join([*around[0], *words[cut : cut + 51], *around[1]])))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["id"], r["removed"]) for r in got} == {(i, i % 2 == 1) for i in range(600)}


def test_repeats_within_a_document(spark):
    rng = random.Random(13)
    passage = made_up_words(rng, 60)
    texts, expected = [], []
    for i, copies in enumerate([30, 3, 0]):
        words = made_up_words(rng, 100)
        for _ in range(copies):
            expected.append((i, len(words)))
            words += [*passage, *made_up_words(rng, 40)]
        texts.append((i, " ".join(words)))
    texts.append((3, "again " * 500))
    got = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).where("removed")
    removed = sorted((r["id"], r["first_word"], r["last_word"]) for r in got.collect())
    # only the very first place keeps the passage
    assert [i for i, *_ in removed] == [i for i, _ in expected[1:]] + [3]
    # a few words around a passage may count as changed words of it
    assert all(start - 8 <= first and last < start + 68 for (_, first, last), (_, start) in zip(removed, expected[1:]))
    assert removed[-1] == (3, 25, 475)


def test_links_within_a_text_are_complete():
    rng = random.Random(14)
    passages = [made_up_words(rng, 60) for _ in range(3)]
    words = [w for i in range(90) for w in edited(rng, passages[i % 3], 2)]
    texts = [None, " ".join(words).encode(), b"", " ".join(made_up_words(rng, 500)).encode()]
    linked = {(r["print"], r["first"]) for row in _link_within(80)(texts)[0].to_pylist() for r in row}
    for text in texts:
        starts, ends, shingles = paragraphs(text)
        prints = _prints(starts, ends, shingles).tolist()
        sets = [set(shingles[a : b - 3].tolist()) for a, b in zip(starts, ends)]
        alike = {(p, q) for p, s in zip(prints, sets) for q, t in zip(prints, sets) if p != q and len(s & t) >= 0.8 * len(s | t)}
        # MinHash values may miss a pair now and then, others link it
        assert len({p for p, _ in alike} - {p for p, _ in linked}) <= 0.02 * len(prints)
    everything = {p for t in texts for p in _prints(*paragraphs(t)).tolist()}
    assert linked and {p for link in linked for p in link} <= everything


def test_texts_read_together_have_their_own_paragraphs():
    rng = random.Random(15)
    texts = [None, b"", *(" ".join(made_up_words(rng, n)).encode() for n in (24, 25, 26, 48, 49, 50, 300, 3, 80)), b" \n", None]
    together = _describe(texts)[0].to_pylist()
    assert together == [_describe([t])[0].to_pylist()[0] for t in texts]
    assert [bool(p) for p in together] == [len((t or b"").split()) >= 25 for t in texts]


def test_shuffles_of_ended_jobs_are_removed(spark, documents):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().endswith(".data")}

    documents.count()  # the table's own shuffle stays
    before = shuffled()
    found = repeated_passages(documents)
    for _ in range(50):  # they are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert found.count() > 0
