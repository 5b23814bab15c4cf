"""Operators with one right answer, against plain versions of the same rules."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, license_scan, near_dup, source_mix, topk_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


# near duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts: dict, size: int, percent: int) -> dict:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    label = {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            label[high] = low
    return {i: top(i) for i in texts}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(documents, size, percent):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    got = rows(near_dup.near_duplicates(documents, shingle_size=size, percent=percent))
    assert {r["id"]: r["component"] for r in got} == components(texts, size, percent)
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(shingles(t, size)) for i, t in texts.items()}


def test_near_duplicates_in_tiles(documents, monkeypatch):
    monkeypatch.setattr(near_dup, "TILE_SHINGLES", 50)
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    got = rows(near_dup.near_duplicates(documents))
    assert {r["id"]: r["component"] for r in got} == components(texts, 3, 85)


def test_estimate_is_close():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 30_000, dtype=np.uint64) * np.uint64(2)
    for shared in (0, 5_000, 9_000):
        a, b = np.unique(values[:10_000]), np.unique(values[10_000 - shared : 20_000 - shared])
        agree = (near_dup.registers(a)[0] == near_dup.registers(b)[0]).sum()
        estimate = near_dup.estimated_similarity(np.array([agree]), len(a), np.array([len(b)]))[0]
        assert abs(estimate - shared / (20_000 - shared)) < 0.15


# benchmark passages


@pytest.mark.parametrize("slice_chars", [20_000_000, 300])
def test_benchmark_text(spark, documents, slice_chars):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    long = sorted((t for t in texts.values() if t and len(t.split()) == 60), key=len)
    items = [("b", long[0]), ("a", "Zu! " + " ".join(long[1].upper().split()[20:45])), ("short", "A"), (None, long[2]), ("none", None), ("empty", " !")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = rows(decontamination.find_benchmark_text(documents, benchmark, slice_chars=slice_chars))
    assert len(got) == len(texts)
    hits = 0
    for r in got:
        text = texts[r["row"]["doc_id"]] or ""
        words = WORD.findall(lower(text))
        hit, found = set(), set()
        for item, t in items:
            own = WORD.findall(lower(t))
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k : k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item or "")
        assert r["n_words"] == len(words)
        assert {w for p in r["places"] for w in range(p["first"], p["last"] + 1)} == hit
        assert r["items"] == sorted(found)
        for p in r["places"]:
            assert WORD.findall(lower(text[p["start"] : p["end"]])) == words[p["first"] : p["last"] + 1]
        hits += bool(hit)
    assert hits >= 4


@pytest.mark.parametrize("slice_chars", [10, 10_000])
def test_short_answers_in_a_row_are_no_passage(spark, slice_chars):
    documents = spark.createDataFrame([("ha " * 30,), ("ha " + " ".join(map(str, range(12))),)], "text string")
    benchmark = spark.createDataFrame([("a", "Ha!"), ("b", " ".join(map(str, range(11))))], "item_id string, text string")
    found = decontamination.find_benchmark_text(documents, benchmark, slice_chars=slice_chars)
    got = {r["n_words"]: [(p["first"], p["last"], p["longest"]) for p in r["places"]] for r in rows(found)}
    assert got == {30: [(0, 29, 1)], 13: [(0, 11, 10)]}


def test_benchmark_automaton_stays_small():
    words = np.random.default_rng(1).integers(0, 20_000, 40_000)
    text = " ".join(f"word{w}" for w in words).encode()
    _, automaton = decontamination._automaton((("a", text),), 10)
    assert automaton.get_stats()["total_size"] < 100 * len(text)


def test_benchmark_without_rows(documents, no_documents):
    nothing = no_documents.select(F.col("doc_id").alias("item_id"), "text")
    assert not [r for r in rows(decontamination.find_benchmark_text(documents, nothing)) if r["places"]]
    assert rows(decontamination.find_benchmark_text(no_documents, nothing)) == []


# licenses


def test_license_scan(spark):
    texts = [
        "Released under the MIT License. mit license MIT-LICENSE",
        "The library is released under an MIT license",
        "Licensed under CC BY-NC 4.0.\nApache license",
        "all rights\nreserved",
        "All rights reserved",
        "gnu general public license" * 2,
        None,
        "",
        "word " * 500 + "this work is licensed under the GNU General Public License, version 3 " + "word " * 500,
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["row"]["doc_id"]: r for r in rows(license_scan.scan_licenses(documents))}
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        places = [
            (k, label) for k in range(len(words)) for phrase, label in license_scan.PHRASES.items()
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert [(p["word"], p["label"]) for p in got[i]["phrases"]] == places
        assert got[i]["n_words"] == len(words)
        expected = {}
        index = license_scan.TemplateIndex(license_scan.TEMPLATES, {}, 0.8)
        for block in index.blocks((text or "").encode()):
            for label, template, name in license_scan.TEMPLATES:
                wanted = {w.encode() for w in WORD.findall(lower(template))}
                share = len(wanted & set(block)) / len(wanted)
                named = " ".join(WORD.findall(lower(name))).encode()
                if share >= 0.8 and b" " + named + b" " in b" " + b" ".join(block) + b" ":
                    expected[label] = max(share, expected.get(label, 0))
        assert {t["label"]: t["containment"] for t in got[i]["templates"]} == expected
    assert got[8]["templates"] and got[0]["templates"] and got[4]["templates"] and got[3]["templates"]


def test_each_notice_gets_its_own_label_only(spark):
    texts = {notice: {label} for label, notice, _ in license_scan.TEMPLATES}
    texts |= {
        "Released under the Apache License": {"apache"},
        "Licensed under CC BY 4.0": set(),
        "Licensed under the Creative Commons Attribution License": {"cc-by"},
        "All kinds of users have reserved their rights": set(),
        "The doctor has a license to practise in all of the country": set(),
    }
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["row"]["text"]: {t["label"] for t in r["templates"]} for r in rows(license_scan.scan_licenses(documents))}
    # the words "Apache License" are a fixed phrase, so the short notice needs no template
    texts["Released under the Apache License"] = set()
    assert got == texts


def test_wrapped_notices(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    texts = [f"{'before ' * n}\n{notice}\n{'after ' * 40}" for notice in (bsd, mpl) for n in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["row"]["doc_id"]: {t["label"]: t["containment"] for t in r["templates"]} for r in rows(license_scan.scan_licenses(documents))}
    assert [got[i].get("bsd") for i in range(40)] == [1.0] * 40
    assert [got[i].get("mpl") for i in range(40, 80)] == [1.0] * 40


# vectors


def test_search(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 6)).round(1)]
    vectors[7:60] = [vectors[7]] * 53
    vectors += [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = rows(topk_search.search(table.where("vec_id % 5 = 0"), table, k=4))
    usable = {
        i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)
        for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()
    }
    expected = []
    for q in (i for i in usable if i % 5 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:4]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got) == sorted(expected)
    assert topk_search.search(table.where("vec_id < 0"), table).count() == 0


# source mixture


def test_targets_fill_up(spark):
    sizes = {"a": 10, "b": 500, "c": 40, "d": 900, None: 30}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    table = table.withColumn("weight", source_mix.repeating_weights(F.col("source"), [3, 1, 2]))
    got = {r["source"]: r["target"] for r in source_mix.source_targets(table).collect()}
    targets = dict.fromkeys(sizes, 0.0)
    left = 1.5 * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if targets[s] < 2 * sizes[s]]
        shares = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        left = 0.0
        for s, share in shares.items():
            over = max(0.0, targets[s] + share - 2 * sizes[s])
            targets[s] += share - over
            left += over
    assert got == pytest.approx(targets)


def test_mix_meets_targets(spark, documents, no_documents):
    many = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") * 37 % 90).cast("int")).alias("text"),
    )
    got = rows(source_mix.mix_sources(many, [3, 1, 2]))
    assert sorted(map(str, got)) == sorted(map(str, rows(source_mix.mix_sources(many.repartition(3), [3, 1, 2]))))
    for source in {r["row"]["source"] for r in got}:
        own = [r for r in got if r["row"]["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=90)
        assert sum(r["size"] for r in own) == own[0]["source_size"]
    assert max(r["copies"] for r in got) <= 2
    assert source_mix.mix_sources(documents, [3, 1, 2]).count() == documents.count()
    assert source_mix.mix_sources(no_documents, [3, 1, 2]).count() == 0


def test_preferred_documents_are_taken_more_often(spark):
    many = spark.range(6_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("one word").alias("text"))
    mixed = source_mix.mix_sources(many, [1], share=0.5, preference=F.when(F.col("doc_id") < 3_000, 4).otherwise(1))
    taken = {r[0]: r[1] for r in mixed.groupBy(F.col("row.doc_id") < 3_000).agg(F.sum("copies")).collect()}
    assert taken[True] + taken[False] == 3_000 and taken[True] > 1.5 * taken[False]
