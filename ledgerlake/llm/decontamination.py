"""Benchmark passages in a corpus, found with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words and cut into
windows of consecutive words.  All windows form one automaton, so each document
is scanned once however many items there are.  Places found are mapped back to
the original text.

The items travel to the executors.  Their size is measured first; a benchmark
beyond ``slice_chars`` is dealt into slices, and the documents pass one
automaton after the other, so memory stays bounded and nothing is left out.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat
from math import ceil

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results
from ledgerlake.llm.words import word_spans, words_of
from ledgerlake.session import checkpoint_root

#: Places: first and last word from 0, the same place in code points, end exclusive, and the
#: words of the longest single window in it.
FOUND = "n_words long, places array<struct<first:long,last:long,start:long,end:long,longest:long>>, items array<string>"


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...], window: int):
    """Numbers of the items' words, and the automaton of all windows as sequences of them.

    Each window leads to its length and its items.  Words that no item has share
    number 0, which no window holds.  Numbers instead of characters keep the
    automaton at no more than ``window`` nodes for each word of the items.
    """
    number: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [number.setdefault(w, len(number) + 1) for w in words_of(text)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, of in owners.items():
        automaton.add_word(key, (len(key), of))
    automaton.make_automaton()
    return number, automaton


def _merged(ranges: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Ranges of words, joined where they overlap or touch, with the longest window of each."""
    out: list[tuple[int, int, int]] = []
    for first, last, longest in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]), max(longest, out[-1][2]))
        else:
            out.append((first, last, longest))
    return out


def _scan(text: bytes | None, before: dict | None, number: dict[bytes, int], automaton) -> tuple[int, list[dict], list[str]]:
    """Number of words, places and items of one document, with those found before."""
    words = words_of(text)
    places, items = (before["places"], set(before["items"])) if before else ([], set())
    if not words or not number:
        return len(words), places, sorted(items)
    ends = list(automaton.iter(tuple(map(number.get, words, repeat(0)))))
    if ends:
        items = items.union(*{id(of): of for _, (_, of) in ends}.values())
        found = {(end - size + 1, end, size) for end, (size, _) in ends}
        ranges = _merged([*found, *((p["first"], p["last"], p["longest"]) for p in places)])
        spans = word_spans(text)
        places = [
            {"first": a, "last": b, "start": int(spans[a][0]), "end": int(spans[b][1]), "longest": n} for a, b, n in ranges
        ]
    return len(words), places, sorted(items)


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    keep: list[str] | None = None,
    slice_chars: int = 2_000_000,
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    An item with fewer words is one window.  Returns per document: ``row`` (its
    columns, or those in ``keep``), ``n_words``, ``places`` (disjoint runs of hit
    words, with their offsets in the original text and their longest window) and ``items`` (ids of the
    items found).  A missing or empty text has no words; items without words
    match nothing; a missing item id is returned as an empty string.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("t")
    ).where("t is not null")
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    slices = max(1, ceil(chars / slice_chars))
    result = None
    for s in range(slices):
        chosen = items.where(F.pmod(F.xxhash64("t"), F.lit(slices)) == s).collect()
        shared = spark.sparkContext.broadcast(tuple(sorted({(r["id"], r["t"].encode()) for r in chosen})))

        def scan(texts, before=None, shared=shared):
            automaton = _automaton(shared.value, window)
            rows = [_scan(t, b, *automaton) for t, b in zip(texts, before or [None] * len(texts))]
            return tuple(zip(*rows)) if rows else ((), (), ())

        if result is None:
            whole = documents if slices == 1 else documents.withColumn("__text", F.col(text))
            kept = keep if keep is None or slices == 1 else [*keep, "__text"]
            result = with_results(whole, [F.col(text).cast("binary")], scan, FOUND, kept)
        else:
            checkpoint_root(spark)
            done = result.checkpoint().select("row", F.struct("places", "items").alias("before"))
            result = with_results(
                done, [F.col("row.__text").cast("binary"), F.col("before")], scan, FOUND, ["row"]
            ).select("row.row", "n_words", "places", "items")
    return result if slices == 1 else result.withColumn("row", F.col("row").dropFields("__text"))


def n_hit_words() -> F.Column:
    """Number of words inside the places found."""
    return F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
