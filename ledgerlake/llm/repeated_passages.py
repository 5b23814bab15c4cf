"""Passages that repeat within or across documents, by MinHash banding of paragraphs.

Copied passages rarely begin where a line or a sentence begins, so paragraphs are
not taken from the layout.  A paragraph is a run of ``PARAGRAPH_WORDS`` words.  Of
any ``PARAGRAPH_WORDS`` words in a row, the one with the smallest hash starts one,
which is the same word wherever the passage stands.  So every run of 49 words holds
a whole paragraph, wherever it is cut, and paragraphs leave no gaps.

1. Each paragraph is a set of word shingles with one hash that identifies it and
   a few MinHash values.  One equal value makes two paragraphs candidates, so the
   bands are as wide as can be and recall is high.
2. Paragraphs of the same document are compared where the document is read.
3. Of all paragraphs with a value that several documents hold, the one of smallest
   hash is the others' hub.  Equal paragraphs count once.
4. At each hub, similarity is decided on the full shingle sets, and paragraphs
   chained by links, within or across documents, become one component.
5. A component found in more than one place is repeated text.  The first place, by
   document id and word, keeps it; it can be removed from the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results
from ledgerlake.llm.shingles import mixed, sequence_hashes, similar_groups, words_in_a_row
from ledgerlake.operators.components import connected_components
from ledgerlake.session import checkpoint_root, scratch_dir, shuffles_removed

PARAGRAPH_WORDS = 25
SHINGLE = 5
SHINGLES = PARAGRAPH_WORDS - SHINGLE + 1

#: Repeated runs of fewer words are everyday phrases and headings, and are left alone.
LEAST_WORDS = 25

#: Paragraphs that one tile of a large group holds at most, about.
TILE_PARAGRAPHS = 4_000

#: Paragraphs compared in one call, about.
PARAGRAPHS_PER_CALL = 4_000

#: Bytes of text read as one: calls are few, and what they work on stays in the processor's cache.
BYTES_AT_ONCE = 60_000

#: Pairs of paragraphs of the same text that are compared at once.
PAIRS_AT_ONCE = 10_000

#: Groups of up to so many paragraphs are compared together, larger ones one by one.
FEW = 16

_VALUES = ["value1", "value2", "value3"]
_PLACE = ["first", "last", "print"]
_LARGEST = np.uint64(2**64 - 1)
_PLACE_BITS = np.uint64(2**32 - 1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def paragraphs(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each paragraph, and the hashes of the text's shingles."""
    found = _paragraphs_in_a_row([text])
    return found.starts, found.ends, found.shingles


class _Found(NamedTuple):
    """Paragraphs of several texts read as one: their words, the text that each is in, and that text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    shingles: np.ndarray
    text: np.ndarray
    begins: np.ndarray


def _paragraphs_in_a_row(texts: list[bytes | None]) -> _Found:
    words, bounds = words_in_a_row(texts)
    lengths = np.diff(bounds)
    if not (lengths >= PARAGRAPH_WORDS).any():
        none = np.zeros(0, np.int64)
        return _Found(none, none, np.zeros(0, np.uint64), none, none)
    place = np.arange(len(words))
    # the place in the lower half tells where the smallest hash stands, and lets the first of equal ones win
    order = np.append(mixed(words[:-1] * np.uint64(3) + words[1:]), _LARGEST) & ~_PLACE_BITS | place.astype(np.uint64)
    final = bounds[1:] - PARAGRAPH_WORDS  # no paragraph starts later in its text
    order[place > np.repeat(final, lengths)] = _LARGEST
    width = 1
    while width < PARAGRAPH_WORDS:
        step = min(width, PARAGRAPH_WORDS - width)
        order = np.minimum(order[:-step], order[step:])
        width += step
    last_run = np.where(lengths >= PARAGRAPH_WORDS, np.maximum(final - PARAGRAPH_WORDS + 1, bounds[:-1]), -1)
    starts = (order[place[: len(order)] <= np.repeat(last_run, lengths)[: len(order)]] & _PLACE_BITS).astype(np.int64)
    starts = starts[np.append(True, starts[1:] != starts[:-1])]
    text = np.searchsorted(bounds, starts, "right") - 1
    return _Found(starts, starts + PARAGRAPH_WORDS - 1, sequence_hashes(words, SHINGLE), text, bounds[text])


def _few_at_once(texts: list[bytes | None]) -> Iterator[slice]:
    """Runs of texts that are short enough together to be read as one; a longer text is one of its own."""
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield slice(start, stop)
        start = stop


def _prints(starts: np.ndarray, ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One hash per paragraph, equal for equal shingles."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    return mixed(total[ends - SHINGLE + 2] - total[starts]).view(np.int64)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """One list per text, of the given sizes."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def _structs(columns: np.ndarray, names: list[str]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)


def _minima(starts: np.ndarray, ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of every paragraph, one row per value."""
    if not len(starts):
        return np.zeros((len(_FACTORS), 0), np.int64)
    bounds = np.stack([starts, ends - SHINGLE + 2], axis=1).ravel()
    return np.stack([np.minimum.reduceat(np.append(shingles * f, _LARGEST), bounds)[::2].view(np.int64) for f in _FACTORS])


def _of_all(texts: list[bytes | None], describe: Callable[[_Found], list[np.ndarray]], names: list[str]) -> pa.ListArray:
    """For every text a list of structs, one per paragraph."""
    columns, sizes = [np.zeros((len(names), 0), np.int64)], []
    for some in _few_at_once(texts):
        found = _paragraphs_in_a_row(texts[some])
        columns.append(np.stack(describe(found)))
        sizes.append(np.bincount(found.text, minlength=some.stop - some.start))
    return _lists(_structs(np.concatenate(columns, axis=1), names), np.concatenate(sizes))


def _describe(texts):
    """The hash, the first word and the MinHash values of every paragraph."""

    def describe(found: _Found) -> list[np.ndarray]:
        return [_prints(*found[:3]), found.starts - found.begins, *_minima(*found[:3])]

    return (_of_all(texts, describe, ["print", "first", *_VALUES]),)


def _distinct(rows: np.ndarray) -> np.ndarray:
    """How many different numbers each row holds."""
    rows = np.sort(rows, axis=1)
    return 1 + (rows[:, 1:] != rows[:, :-1]).sum(axis=1)


def _alike(rows: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of rows ``a`` and ``b`` are similar as sets."""
    own = _distinct(rows)
    alike = [np.zeros(0, bool)]
    for start in range(0, len(a), PAIRS_AT_ONCE):
        p, q = (x[start : start + PAIRS_AT_ONCE] for x in (a, b))
        either = _distinct(np.concatenate([rows[p], rows[q]], axis=1))
        alike.append(100 * (own[p] + own[q] - either) >= percent * either)
    return np.concatenate(alike)


def _link_within(percent: int):
    """Links between paragraphs of the same text, as pairs of a paragraph and the smaller hash of the two."""

    def link(texts):
        runs = list(_few_at_once(texts))
        found = [_paragraphs_in_a_row(texts[some]) for some in runs]
        lengths = np.array([len(f.shingles) for f in found])
        text = np.concatenate([f.text + some.start for f, some in zip(found, runs)])
        if not len(text):
            return ([[] for _ in texts],)
        at = np.concatenate([f.starts + before for f, before in zip(found, np.cumsum(lengths) - lengths)])
        prints = np.concatenate([_prints(*f[:3]) for f in found])
        own = mixed(text.astype(np.uint64) + np.uint64(1)).view(np.int64)
        once = np.unique(prints ^ own, return_index=True)[1]
        minima = np.concatenate([_minima(*f[:3]) for f in found], axis=1)[:, once] ^ own[once]
        prints = prints[once]
        sets = np.lib.stride_tricks.sliding_window_view(np.concatenate([f.shingles for f in found]), SHINGLES)[at[once]]
        pairs, linked = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
        for value in minima:
            order = np.argsort(value)
            value = value[order]
            begins = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
            sizes = np.diff(np.append(begins, len(value)))
            for k in np.flatnonzero(sizes > FEW):
                group = order[begins[k] : begins[k] + sizes[k]]
                first = similar_groups(_as_sets(sets[group]), percent, lambda i, others: slice(None))
                linked.append(np.stack([group, group[first]])[:, first != np.arange(len(group))])
            few = np.repeat(sizes <= FEW, sizes)
            for step in range(1, min(FEW, sizes.max())):
                left = np.flatnonzero(few[step:] & (value[step:] == value[:-step]))
                a, b = order[left], order[left + step]
                pairs.append(np.minimum(a, b) * len(sets) + np.maximum(a, b))
        pairs = np.stack(np.divmod(np.unique(np.concatenate(pairs)), len(sets)))
        linked.append(pairs[:, _alike(sets, *pairs, percent)])
        both = prints[np.concatenate(linked, axis=1)]
        both = np.stack([both.ravel(), np.tile(both.min(axis=0), 2)])
        return (_lists(_structs(both, ["print", "first"]), np.append(both.shape[1], np.zeros(len(texts) - 1, int))),)

    return link


def _place(texts):
    """The words and the hash of every paragraph."""

    def describe(found: _Found) -> list[np.ndarray]:
        return [found.starts - found.begins, found.ends - found.begins, _prints(*found[:3])]

    return (_of_all(texts, describe, _PLACE),)


def _sets(texts, wanted):
    """The shingles of the paragraphs asked for by their hash, in the order asked."""
    out = []
    for some in _few_at_once(texts):
        found = _paragraphs_in_a_row(texts[some])
        asked = wanted[some]
        # a hash is looked up together with its text, since other texts can hold the same paragraph
        own = mixed(np.arange(1, len(asked) + 1, dtype=np.uint64)).view(np.int64)
        prints = _prints(*found[:3]) ^ own[found.text]
        order = np.argsort(prints)
        looked_up = np.concatenate([np.array(a, np.int64) for a in asked]) ^ np.repeat(own, [len(a) for a in asked])
        at = found.starts[order[np.searchsorted(prints, looked_up, sorter=order)]]
        out.append(np.lib.stride_tricks.sliding_window_view(found.shingles, SHINGLES)[at])
    shingles = np.concatenate(out)
    stored = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * SHINGLES), len(shingles), [None, pa.py_buffer(shingles)])
    return (_lists(stored.cast(pa.binary()), np.array([len(a) for a in wanted])),)


def _as_sets(shingles: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each row, sorted."""
    rows = np.sort(shingles, axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    return np.split(rows[new], np.cumsum(new.sum(axis=1))[:-1])


def _chained(sets: Sequence[np.ndarray], starts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of small groups, and for each the first set that links connect it with."""
    most = sizes.max()
    lengths = np.array([len(s) for s in sets])
    # as rows of the same length; shorter sets repeat their last element
    place = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1) + (np.cumsum(lengths) - lengths)[:, None]
    rows = np.concatenate(sets)[place]
    linked = np.zeros((len(starts), most, most), bool)
    linked[:, range(most), range(most)] = True
    first, second = np.triu_indices(most, 1)
    group, pair = np.nonzero(second < sizes[:, None])
    i, j = first[pair], second[pair]
    linked[group, i, j] = linked[group, j, i] = _alike(rows, starts[group] + i, starts[group] + j, percent)
    for _ in range(int(most).bit_length()):  # each time, chains of twice the length are closed
        linked = linked @ linked
    group, place = np.nonzero(np.arange(most) < sizes[:, None])
    return starts[group] + place, starts[group] + linked.argmax(axis=2)[group, place]


def _compare(percent: int):
    """Groups at each of several hubs, as pairs of a paragraph and its group's smallest hash."""

    def compare(table: pa.Table) -> pa.Table:
        hub = [table[c].to_numpy() for c in ("print", "b", "a", "hub")]
        order = np.lexsort(hub)
        changed = np.any([c[order][1:] != c[order][:-1] for c in hub[1:]], axis=0)
        prints = hub[0][order]
        shingles = b"".join(table["shingles"].take(order).to_pylist())
        sets = np.frombuffer(shingles, np.uint64).reshape(-1, SHINGLES)
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        sizes = np.diff(np.append(starts, len(prints)))
        alike = _alike(sets, np.arange(len(sets)), np.repeat(starts, sizes), percent)
        first = np.where(alike, np.repeat(prints[starts], sizes), prints)
        # where the first is not like all others, those may still be like each other
        open_groups = (np.add.reduceat(alike, starts, dtype=int) < sizes) & (sizes > 2)
        few = np.flatnonzero(open_groups & (sizes <= FEW))
        if len(few):
            places, of_first = _chained(sets, starts[few], sizes[few], percent)
            first[places] = prints[of_first]
        for k in np.flatnonzero(open_groups & (sizes > FEW)):
            group = slice(starts[k], starts[k] + sizes[k])
            first[group] = prints[group][similar_groups(_as_sets(sets[group]), percent, lambda i, others: slice(None))]
        linked = first != prints
        both = np.unique(first[linked])
        return pa.table({"print": np.append(prints[linked], both), "first": np.append(first[linked], both)})

    return compare


def _paragraphs_of(texts: DataFrame, describe, names: list[str]) -> DataFrame:
    """One row per paragraph: its text's ``id`` and what ``describe`` says of it."""
    fields = ",".join(f"{c}:long" for c in names)
    return with_results(texts, [F.col("text")], describe, f"p array<struct<{fields}>>", ["id"]).select("row.id", F.inline("p"))


def _classes_and_components(spark: SparkSession, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every different paragraph with its first and last places, and the component of each that is like another."""
    # equal paragraphs have equal values, so one row stands for all of them
    stored = scratch_dir(spark, "paragraphs")
    _paragraphs_of(texts, _describe, ["print", "first", *_VALUES]).groupBy("print").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("first").alias("from_word"),
        F.max("first").alias("to_word"),
        *[F.min(v).alias(v) for v in _VALUES],
    ).write.parquet(stored)
    classes = spark.read.parquet(stored)
    keys = classes.select("print", "first_id", "last_id", F.explode(F.array(*_VALUES)).alias("value"))
    # paragraphs of a single document overlap and often share a value, but those are compared where it is read;
    # most values end here, after the only shuffle of all keys
    holders = Window.partitionBy("value")
    held = keys.select(
        F.min("print").over(holders).alias("hub"),
        (F.min("print").over(holders) < F.max("print").over(holders)).alias("differ"),
        (F.min("first_id").over(holders) < F.max("last_id").over(holders)).alias("shared"),
        "print",
        "first_id",
    )
    members = held.where("differ and shared").select("hub", "print", "first_id").distinct().checkpoint()

    tiles = members.groupBy("hub").agg(F.ceil(F.count("*") / TILE_PARAGRAPHS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least(other, F.col("tile")).alias("a"), F.greatest(other, F.col("tile")).alias("b")),
    )
    dealt = members.join(tiles, "hub").withColumn("tile", tile).select("hub", "print", "first_id", F.inline(pairs))
    asked = dealt.groupBy(F.col("first_id").alias("id"))
    wanted = asked.agg(F.collect_list(F.struct("hub", "a", "b", "print")).alias("wanted")).join(texts, "id")
    sets = with_results(wanted, [F.col("text"), F.col("wanted.print")], _sets, "shingles array<binary>", ["wanted"])
    found = sets.select(F.inline(F.arrays_zip("row.wanted", "shingles"))).select("wanted.*", "shingles")
    # many small hubs share a task's call; a hub's rows are never parted
    calls = F.pmod(F.xxhash64("hub", "a", "b"), F.lit(max(1, members.count() // PARAGRAPHS_PER_CALL)))
    groups = found.groupBy(calls.alias("call")).applyInArrow(_compare(percent), "print long, first long")
    within = with_results(texts, [F.col("text")], _link_within(percent), "l array<struct<print:long,first:long>>", [])
    components = connected_components(groups.union(within.select(F.inline("l"))), "print", "first")
    return classes, components


def repeated_passages(
    documents: DataFrame, document_id: str = "doc_id", text: str = "text", percent: int = 80, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Runs of words that stand in several places, exactly or with few changes.

    Returns one row per run: ``id`` (the document's, long), ``first_word`` and
    ``last_word`` (counted from 0 between spaces and line breaks), ``component``
    (the smallest of its paragraphs' components) and ``removed``, false for the
    first place of the text, by document and word, which keeps it.  Texts that are missing or shorter
    than a paragraph, and rows without an id, have no runs.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(document_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    texts = texts.where("id is not null and text is not null")
    with shuffles_removed(spark):
        classes, components = _classes_and_components(spark, texts, percent)

    known = classes.drop(*_VALUES).join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    places = known.groupBy("component").agg(
        F.min("first_id").alias("keeper"), F.max("last_id").alias("other"), (F.max("to_word") - F.min("from_word")).alias("apart")
    )
    # places that overlap are one; words are only compared where all places are in one document
    several = places.where((F.col("keeper") < F.col("other")) | (F.col("apart") >= PARAGRAPH_WORDS))
    repeated = known.join(several, "component").select("print", "component", "keeper")

    # finding the paragraphs' places again takes less than keeping them all
    hits = _paragraphs_of(texts, _place, _PLACE).join(repeated, "print")
    kept_to = F.min("last").over(Window.partitionBy("id", "component"))
    hits = hits.withColumn("removed", (F.col("id") != F.col("keeper")) | (F.col("first") > kept_to))
    order = Window.partitionBy("id", "removed").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = hits.withColumn("new", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("id", "removed", "run")
        .agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.min("component").alias("component"))
        .where(F.col("last_word") - F.col("first_word") + 1 >= least_words)
        .select("id", "first_word", "last_word", "component", "removed")
    )
