"""Tokenizers against their own libraries, and conversation repair against all possible edits."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import chunked_bpe, conversation_repair, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_files = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR holds no tokenizer files")


@pytest.fixture(scope="module")
def texts(documents):
    """The made-up documents, passages shared between texts, and text that tokenizers split in odd places."""
    rng = random.Random(3)
    given = [r["text"] for r in documents.select("text").collect()]
    shared = [t for t in given if t and 1000 < len(t) < 5000]
    parts = ["'", " ", "\n", "\t", "re", "ll", "a", "Bé", "日本", "1", "23", ".", "\x1c", " ", "<|endoftext|>", "▁", "🙂"]
    odd = ["".join(rng.choices(parts, k=rng.choice([3, 30, 900]))) for _ in range(40)]
    joined = [rng.choice(odd) + rng.choice(shared) + rng.choice(odd) for _ in range(30)]
    return given + odd + joined + [" " * 5000 + "x", "<|endoftext|>", "日" * 4000]


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame([(i, t, 0, "row") for i, t in enumerate(texts)], "id long, text string, ids int, row string").repartition(3)


@needs_files
def test_chunked_encoding_is_that_of_the_whole_text(table, texts):
    library = Tokenizer.from_file(BYTES)
    encoded = chunked_bpe.encode(table, BYTES)
    rows = chunked_bpe.decode(encoded.select("row.id", "ids"), BYTES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["row"]["id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["row"]["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == text


def test_equal_passages_are_cut_into_equal_chunks():
    rng = random.Random(4)
    passage = bytes(rng.choices(b"abcdefgh \n", k=20_000))
    first, second = (chunked_bpe.cut_chunks(start + passage) for start in (b"one start ", b"another start " * 50))
    assert b"".join(first) == b"one start " + passage
    assert len(set(first) & set(second)) >= len(first) - 3 > 5


@needs_files
def test_cut_ids_decode_with_replacement_characters(spark):
    ids = Tokenizer.from_file(BYTES).encode("日本🙂").ids[:-1]
    df = spark.createDataFrame([(ids,), (None,), ([],)], "ids array<int>")
    decoded = {r["decoded"] for r in chunked_bpe.decode(df, BYTES).collect()}
    assert decoded == {Tokenizer.from_file(BYTES).decode(ids), ""}


def plainly_aligned(text, first, first_tokens, second, second_tokens):
    """Groups of one text as lists of ids, by walking over both token sequences."""
    wanted = b" " + (text or "").encode()
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    if b"".join(first_tokens[i] for i in a) != wanted or b"".join(second_tokens[i] for i in b) != wanted:
        return []
    ends = [0, 0]
    cuts = []
    for side, (ids, tokens) in enumerate(((a, first_tokens), (b, second_tokens))):
        at = {}
        for n, i in enumerate(ids, 1):
            ends[side] += len(tokens[i])
            at[ends[side]] = n
        cuts.append(at)
    both = sorted(cuts[0].keys() & cuts[1].keys())
    places = [(0, 0)] + [(cuts[0][e], cuts[1][e]) for e in both]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(places, places[1:])]


@needs_files
def test_alignment_and_support_match_a_plain_walk(spark, table, texts, tmp_path):
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    tokens = token_alignment.byte_bpe(BYTES).tokens, token_alignment.piece_bpe(PIECES).tokens
    groups = [plainly_aligned(t, first, tokens[0], second, tokens[1]) for t in texts]
    count = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    aligned = token_alignment.align(table, BYTES, PIECES)
    aligned.select("row.id", "n_a", "n_b", "groups", "links").write.parquet(str(tmp_path / "aligned"))
    rows = token_alignment.link_support(spark.read.parquet(str(tmp_path / "aligned"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found, wanted = row["row"], groups[row["row"]["id"]]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in wanted)
        assert found["groups"] == written
        assert (found["n_a"], found["n_b"]) == (sum(len(a) for a, _ in wanted), sum(len(b) for _, b in wanted))
        links = [(a[-1], b[-1]) for a, b in wanted]
        assert found["links"] == [a * token_alignment.SECOND_IDS + b for a, b in links]
        assert row["count_sum"] == sum(count[x] for x in links)
        assert row["n_best"] == sum(count[x] == best[x[1]] for x in links)


@needs_files
def test_tables_without_rows_give_none(table, tmp_path, spark):
    none = table.where("id < 0")
    assert chunked_bpe.decode(chunked_bpe.encode(none, BYTES).select("ids"), BYTES).collect() == []
    token_alignment.align(none, BYTES, PIECES).write.parquet(str(tmp_path / "none"))
    assert token_alignment.link_support(spark.read.parquet(str(tmp_path / "none"))).collect() == []


def all_repairs(turns):
    """The cheapest (cost, audit) by trying every edit at every turn, with up to three insertions in a row."""
    def written(roles):
        rest = roles[1:] if roles[:1] == "s" else roles
        return not roles or (rest != "" and rest == "ua" * (len(rest) // 2))

    def extend(ways, edits):
        return {(roles + r, cost + c, audit + a) for roles, cost, audit in ways for r, c, a in edits}

    def with_inserts(ways):
        every = set(ways)
        for _ in range(3):
            ways = extend(ways, [("u", 5, "I"), ("a", 5, "I")])
            every |= ways
        return {w for w in every if w[1] <= 2 * len(turns)}

    ways = with_inserts({("", 0, "")})
    for initial, must_go, cut_off in turns:
        edits = [("", 2, "D")]
        if not must_go:
            edits += [(initial, 5 * cut_off, "K"), ("u", 1 + 5 * cut_off, "R"), ("a", 1 + 5 * cut_off, "R")]
        ways = with_inserts(extend(ways, edits))
    return min((cost, audit) for roles, cost, audit in ways if written(roles))


def test_cheapest_audit_matches_all_repairs(monkeypatch):
    rng = random.Random(6)
    for _ in range(120):
        turns = [(rng.choice("suaz"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 4))]
        kinds = "".join("x" if gone else ("_" if i == "z" else i.upper()) if cut else i.replace("z", "-") for i, gone, cut in turns)
        assert conversation_repair.cheapest_audit(kinds) == all_repairs(turns), turns
    long = ["".join(rng.choices("suaUA-x_", k=rng.randint(8, 20))) for _ in range(60)]
    whole = [conversation_repair.cheapest_audit(k) for k in long]
    monkeypatch.setattr(conversation_repair, "STRETCH", 3)
    assert [conversation_repair.cheapest_audit(k) for k in long] == whole


def test_conversations_are_repaired(spark):
    # turns made up for this test
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 5, "assistant", " "), (2, 7, "assistant", "Yes."),
        (3, None, "assistant", "First."), (3, 3, "user", "Then."),
        (4, None, None, None),
        (None, 1, "user", "Alone?"), (None, 2, "bot", "Not now, I am"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("row", F.lit("another column"))
    found = {r["conv_id"]: r for r in conversation_repair.repair_conversations(df.repartition(4)).collect()}
    assert set(found) == {1, 2, 3, 4, None}

    def summary(i):
        r = found[i]
        return (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"])

    assert summary(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert summary(2) == (4, 1, 2, 0, 3, 6, "KDDDK")
    assert summary(3) == (0, 0, 0, 0, 0, 2, "RR")
    assert summary(4) == (0, 1, 0, 0, 0, 2, "D")
    assert summary(None) == (0, 0, 0, 1, 1, 4, "DD")
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", "Hi!"), ("assistant", "Yes.")]
    assert [tuple(t) for t in found[3]["repaired"]] == [("user", "First."), ("assistant", "Then.")]
    assert found[4]["repaired"] == []
    assert conversation_repair.repair_conversations(df.where("false")).collect() == []
