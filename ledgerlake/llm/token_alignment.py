"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte they
are linked, and the text can be cut there into groups that hold whole tokens of
both.  The links are found in lockstep: one vector holds a pointer pair for every
lane, a lane being a short stretch of a text, and each step moves all of them at
once; lanes that have ended leave the vector.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results
from ledgerlake.llm.vocabularies import byte_bpe, lengths, piece_bpe

#: Bytes of a lane.  Long texts have many lanes, so no text keeps a batch waiting.
LANE = 512

#: A link's number is the first tokenizer's id times this, plus the second's.
SECOND_IDS = 1 << 15


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both arrays, in order, of the ends they share.

    Both hold ascending byte positions over all texts of a batch, one after the
    other, and end at the same byte; ``starts`` holds the first byte of every lane.
    """
    beyond = np.iinfo(np.int64).max
    stops = np.append(starts[1:], beyond - 1)
    ends_a, ends_b = np.append(ends_a, beyond), np.append(ends_b, beyond)
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    found = [(a[:0], b[:0])]
    while True:
        end_a, end_b = ends_a[a], ends_b[b]
        live = (end_a <= stops) & (end_b <= stops)
        if not live.all():
            a, b, stops, end_a, end_b = a[live], b[live], stops[live], end_a[live], end_b[live]
            if not len(a):
                break
        meet = end_a == end_b
        found.append((a[meet], b[meet]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    return tuple(np.sort(np.concatenate(side)) for side in zip(*found))


@lru_cache(maxsize=1)
def _id_texts(n_a: int, n_b: int) -> list[str]:
    """Every id with what follows it inside and at the end of its side of a group: two texts for each id of either side."""
    return [f"{i}{c}" for i in range(n_a) for c in ",|"] + [f"{i}{c}" for i in range(n_b) for c in ",;"]


def align_texts(texts: list[str | None], byte_vocabulary: str, piece_vocabulary: str) -> list:
    """Numbers of tokens, the groups as text, and the links of every text (see :func:`align`)."""
    first, second = byte_bpe(byte_vocabulary), piece_bpe(piece_vocabulary)
    if len(second.tokens) > SECOND_IDS:
        raise ValueError(f"the second vocabulary has more than {SECOND_IDS} ids")
    texts = [t or "" for t in texts]
    ids_a, ids_b = [first.encode(" " + t) if t else [] for t in texts], second.encode(texts)
    for i, text in enumerate(texts):
        joined = [b"".join([v.tokens[k] for k in ids[i]]) for v, ids in ((first, ids_a), (second, ids_b))]
        if not text or joined != [b" " + text.encode()] * 2:
            ids_a[i], ids_b[i] = [], []
    n_a, n_b = np.array([len(ids) for ids in ids_a]), np.array([len(ids) for ids in ids_b])
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
    ends_a, ends_b = np.cumsum(lengths(first.tokens)[a]), np.cumsum(lengths(second.tokens)[b])
    links_a, links_b = linked_tokens(ends_a, ends_b, np.arange(0, ends_a[-1] if len(a) else 0, LANE))

    # each group's tokens of the first tokenizer, then those of the second
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[links_a], last_b[links_b] = 1, 1
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.append(0, links_b + 1)[np.cumsum(last_a) - last_a]] = 2 * a + last_a
    written[np.arange(len(b)) + (links_a + 1)[np.cumsum(last_b) - last_b]] = 2 * (b + len(first.tokens)) + last_b
    table = _id_texts(len(first.tokens), len(second.tokens))
    ends = np.cumsum(n_a + n_b)
    groups = ["".join([table[k] for k in written[end - n : end].tolist()])[:-1] for end, n in zip(ends, n_a + n_b)]
    cuts = np.searchsorted(links_a, np.append(0, np.cumsum(n_a))).astype(np.int32)
    links = pa.ListArray.from_arrays(cuts, (a[links_a] * SECOND_IDS + b[links_b]).astype(np.int32))
    return [n_a, n_b, groups, links]


def align(
    df: DataFrame, byte_vocabulary: str, piece_vocabulary: str, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``df``'s rows as struct ``row`` with the tokens of a byte-level BPE (a) and a sentencepiece BPE (b) aligned.

    The second puts a space before each text, so the first gets the text with one.
    ``n_a`` and ``n_b`` count the tokens.  ``groups`` holds their decimal ids as
    ``a1,a2|b1;a3|b2,b3``, cut wherever tokens of both end.  ``links`` numbers the
    pairs that end together, each as ``a * 32768 + b``.  Strings of special tokens
    are plain text.  A text that is missing or empty, or that either tokenizer does not
    give back byte for byte, has no tokens.  Both files have to be on every machine.
    """

    def run(texts):
        return align_texts(texts, byte_vocabulary, piece_vocabulary)

    return with_results(df, [F.col(text)], run, "n_a long, n_b long, groups string, links array<int>", keep)


def link_support(df: DataFrame, links: str = "links", keep: list[str] | None = None) -> DataFrame:
    """``df``'s rows as struct ``row`` with the corpus-wide support of their links.

    A link's count is how often its pair of ids is linked in all rows.  ``count_sum``
    adds up the counts of a row's links.  ``n_best`` is the number of links whose count is
    the highest that their second id has with any first id, ties included.  Rows without
    links have zeros.  ``df`` is read twice, so give it as a written table.

    Of two tokens that end at the same byte, the shorter is the end of the longer.  That
    leaves a few hundred thousand pairs between two vocabularies of usual size,
    however large the corpus is, so all counts fit every worker.
    """
    counted = df.select(F.explode(links).alias("link")).groupBy("link").count()
    second = F.pmod("link", F.lit(SECOND_IDS))
    best = F.max("count").over(Window.partitionBy(second))
    table = counted.select("link", "count", (F.col("count") == best).cast("long").alias("best")).orderBy("link").toArrow()
    known = df.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])

    def sums(rows):
        link, count, best = known.value
        sizes = np.array([len(r or ()) for r in rows])
        place = np.searchsorted(link, np.fromiter(chain.from_iterable(r or () for r in rows), np.int64, sizes.sum()))
        ends = np.cumsum(sizes)
        totals = [np.append(0, np.cumsum(values[place])) for values in (best, count)]
        return [t[ends] - t[ends - sizes] for t in totals]

    return with_results(df, [F.col(links)], sums, "n_best long, count_sum long", keep)
