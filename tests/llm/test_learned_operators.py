"""Operators with learned parts, dialogue renderings and the whole pipeline."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import chat_perspectives, language_id, personal_data, url_filter


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}

# Identifiers that are made up for this test.
TEXTS = [
    "write to a.b@mail.example.com or to x@y, x@y.z@w.v and +@-.-",
    "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.0255 1..2.3.4 9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 5",
    "+1 (386) 555-3733 and +49 30 1234567 (x) +1 2 +12345678901234567 ++1 555 555 5555).",
    "é +1 (386) 555-3733 ß 10.0.0.1@example.org.",
    "7" * 30_000 + ".1.1.1 " + "a" * 30_000 + "@" + " 1" * 30_000,
    "", None, "no data here", "+", "@", "@a.b",
]


def test_patterns_are_exact():
    for text in filter(None, TEXTS):
        text = text[:3000]
        expected = sorted(
            (m.start(), k, m.end())
            for k, kind in enumerate(personal_data.KINDS)
            for m in re.finditer(PATTERNS[kind][0], text)
            if PATTERNS[kind][1](m[0])
        )
        assert personal_data.exact_spans(text) == expected, text[:80]


def test_personal_data_is_found_and_redacted(spark):
    again = "Call +1 (386) 555-3733 now. " + "word " * 200 + "Again: (386) 555-3733. Order 5550001234 is ready."
    documents = spark.createDataFrame(list(enumerate([*TEXTS, again])), "doc_id int, text string")
    found = personal_data.find_personal_data(documents, personal_data.train(documents)).cache()
    spans = {r["row"]["doc_id"]: r["spans"] for r in found.collect()}
    assert [(s["kind"], s["exact"]) for s in spans[len(TEXTS)]] == [("phone", True), ("phone", False)]
    assert spans[6] == spans[7] == spans[8] == []
    clean = {r[0]: r[1] for r in found.select("row.doc_id", personal_data.redact(F.col("row.text"), F.col("spans"))).collect()}
    assert clean[len(TEXTS)] == "Call [PHONE] now. " + "word " * 200 + "Again: [PHONE]. Order 5550001234 is ready."
    assert clean[4] == "é [PHONE] ß [EMAIL]." and clean[7] is None and clean[8] == TEXTS[8]


# Sentences that are made up for this test, from word lists of three invented languages.
WORDS = {"aa": "the with from this that edge", "bb": "der und nicht für mit schön", "cc": "que los para señor muy año"}


def test_language(spark, documents, no_documents):
    rows = [(i, " ".join(WORDS[l].split()[(i * k) % 6] for k in range(1, 9)), l) for i in range(120) for l in WORDS]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 90"))
    found = language_id.identify_language(table.where("doc_id >= 90"), model).collect()
    assert sum(r["language"] == r["row"]["lang"] for r in found) >= 0.97 * len(found)
    assert (model.weights == 0).mean() > 0.5
    odd = {r["row"]["text"]: (r["language"], r["probability"]) for r in language_id.identify_language(documents, model).collect()}
    assert odd[None] == odd[""] == odd["7"] == odd["!?"] == ("und", 0.0)
    assert all(0 <= p <= 1 for _, p in odd.values()) and odd["A"][0] in WORDS
    assert language_id.train(no_documents).predict("text") == ("und", 0.0)


URLS = [
    None, "", "example.net/x", "HTTP://A.Example.NET/en/1?x=/fr/", "http://example.net", "https://net/", "x://a.ORG/fr/?#",
    "http://sub.example.com/de/9", "http://myexample.com/de/9", "http://www.cheap-pills.example.com/en/1", "http://www.rivers.example.com/en/1",
    "a://b://c/d", "http://x.com/a\nb?c",
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    judged = url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark)))
    got = {r["row"]["page_id"]: r for r in judged.collect()}
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        assert (got[i]["host"], got[i]["path"]) == (host.lower(), path)
        fits = [r for r in url_filter.RULES if ("." + host.lower()).endswith("." + r[0]) and path.startswith(r[1])]
        longest = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert got[i]["rule"] == (longest and longest[0] + longest[1])
        assert longest is None or got[i]["verdict"] == longest[2]
    assert got[9]["verdict"] == "block" and got[10]["verdict"] == "allow"


def test_url_model_on_names_it_has_not_seen(spark):
    # names made up for this test; none stands in the table that the model learns from
    unwanted = [
        "casinoroyal", "mega-slots", "pokerstar", "bet-viagra", "xxxtube", "hot-porn", "payday4u", "cheap-cialis",
        "spam-mail", "adtracker", "lottery-king", "warez-bay", "bestescorts", "roulettewin", "jackpots", "bingo-hall", "replicas24",
        "sexcams", "keygens", "nudepics", "popunders", "gambling-den", "malwarehost",
    ]
    ordinary = [
        "violin", "swimming", "newspaper", "botany", "castle", "chemistry", "pottery", "football", "airport", "village",
        "parliament", "sailing", "bookshop", "chess", "theorem", "tailor", "rowing", "puppets", "insurance", "elections",
        "butterflies", "vineyard", "carpenter", "stadium", "bakers-guild", "handball", "glacier", "opera", "tramway", "beekeeping",
    ]
    names = {r["url"].split("://")[1] for r in url_filter.labelled_urls(spark).collect()}
    assert not [n for n in unwanted + ordinary for host in names if f"{n}." in host]
    pages = spark.createDataFrame([(f"http://www.{n}.example.com/en/7",) for n in unwanted + ordinary], "url string")
    judged = url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark)))
    blocked = {r["host"].split(".")[1] for r in judged.where("verdict = 'block'").collect()}
    assert len(blocked.intersection(unwanted)) >= 0.8 * len(unwanted)
    assert len(blocked.intersection(ordinary)) <= 0.1 * len(ordinary)


def test_long_text_without_spaces_is_read_once():
    # a search that starts anew at every character would take minutes here
    assert personal_data.exact_spans("a" * 300_000 + " at") == []
    assert not list(personal_data._SPELLED.finditer("a" * 300_000 + " at home"))


def test_perspectives(spark):
    # a dialogue made up for this test
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi é"), (1, 2, "Bob", None), (1, 3, "Cem", "Yo"), (1, 3, "Cem", "Yo"), (1, None, None, "late"),
        (2, 0, "system", "alone"), (None, 0, "Ann", "?"),
    ] + [(3, i, "AB"[i % 2], str(i)) for i in range(100)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = chat_perspectives.rotate_perspectives(table, turns_per_part=30).collect()
    assert {(r["conversation"], r["participant"]) for r in got} == {(1, "Ann"), (1, "Bob"), (1, "Cem"), (1, "unknown"), (None, "Ann"), (3, "A"), (3, "B")}
    for r in got:
        said = "".join(m["content"] + "<|end|>\n" for m in r["messages"] if m["train"])
        assert "".join(r["rendered"][s["start"] : s["end"]] for s in r["mask"]) == said
        assert all((m["role"] == "assistant") == m["train"] for m in r["messages"])
        assert all((m["name"] is not None) == (m["role"] == "user") for m in r["messages"])
    ann = next(r for r in got if r["participant"] == "Ann" and r["conversation"] == 1)
    assert [(m["role"], m["name"], m["content"]) for m in ann["messages"]] == [
        ("system", None, "Be kind."), ("assistant", None, "Hi é"), ("user", "Bob", ""), ("user", "Cem", "Yo"), ("user", "unknown", "late"),
    ]
    parts = sorted((r["part"], r["messages"]) for r in got if (r["conversation"], r["participant"]) == (3, "A"))
    assert [m["content"] for _, messages in parts for m in messages] == [str(i) for i in range(100)]


def test_pipeline(spark, sf001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf001)
    assert set(documents.columns) < set(mixed.columns)
    kept = mixed.select("doc_id").distinct().count()
    assert 0.4 * documents.count() < kept < documents.count()
    assert not mixed.where("text rlike '[a-z0-9]@[a-z0-9]+[.][a-z]'").count()


def test_language_stage(spark, monkeypatch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, " ".join(WORDS[l].split()[(i * k) % 6] for k in range(1, 9)), l if i % 4 else None) for i in range(80) for l in WORDS]
    table = spark.createDataFrame([*rows, (80, "12 34", "aa"), (81, "!?", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, table, "").collect()
    right = {text: l for l in WORDS for text in (r[1] for r in rows) if set(text.split()) <= set(WORDS[l].split())}
    assert len(kept) >= 0.97 * len(rows) and not {80, 81} & {r["doc_id"] for r in kept}
    assert sum(r["lang"] == right[r["text"]] for r in kept) >= 0.97 * len(kept)
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(rows)
    unsure = language_id.LanguageModel(["aa", "bb"], np.zeros((language_id.BUCKETS, 2), np.float32))
    monkeypatch.setattr(language_id, "train", lambda docs: unsure)
    # a model that cannot tell decides nothing about documents whose language is given
    left = corpus_pipeline.known_language(spark, table, "").collect()
    assert {r["doc_id"] for r in left} == {r[0] for r in rows if r[2]} and all(r["lang"] for r in left)


def test_short_answers_do_not_drop_documents(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", "Paris"), ("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "We went to Paris."), (2, f"Count: {passage}!"), (3, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.without_benchmark_text(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_near_copies_with_odd_ids(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two + " end"), (2, three), (3, three), (3, "another text"), (4, None), (4, None)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"] or "")[:3] for r in kept) == ["", "a0 ", "ano", "b0 ", "c0 "]


def test_samples_hold_different_texts(spark, monkeypatch):
    copies = spark.range(60_000).selectExpr("concat('der und nicht ', id % 3) text", "'bb' lang")
    others = spark.range(50).selectExpr("concat('the with from ', id) text", "'aa' lang")
    assert language_id.train(copies.union(others), per_language=3).languages == ["aa", "bb"]
    # made-up numbers: one text with a telephone number many times, and others with an address each
    texts = spark.range(2_000).selectExpr("if(id < 1950, 'call 555-010-0199', concat('from 10.0.0.', id - 1800)) text")
    monkeypatch.setattr(personal_data, "SAMPLE_DOCUMENTS", 51)
    seen = []
    monkeypatch.setattr(personal_data, "learn_shapes", lambda shapes, kinds: seen.extend(kinds))
    personal_data.train(texts)
    assert len(seen) == 51
