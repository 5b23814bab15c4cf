"""Exact top-k search by inner product: exhaustive term-at-a-time accumulation.

Vectors are turned into integer weights per dimension (term).  Candidates are
held as postings: for every term, the candidates that have it and their weights.
A query walks through its own terms and adds each term's weighted postings to a
dense array of scores.  The best scores are selected by partitioning, per block
of candidates, and the blocks' winners are merged.

Queries and candidates are dealt into blocks of bounded size; every pair of
blocks is one group of a shuffle.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of queries and in a block of candidates.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192

_HITS = "query_id long, vec_id long, score long"


def integer_weights(vector: F.Column, scale: int = 256) -> F.Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or has null or non-finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates (rows) for each query, term after term.

    Sums are exact: in floating point where they stay below 2**53, else as integers.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2.0**53 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    postings = candidates.T.astype(kind)
    for term in range(queries.shape[1]):
        holders = np.flatnonzero(postings[term])
        weights = postings[term][holders]
        dense = len(holders) > len(candidates) // 2
        for q in np.flatnonzero(queries[:, term]):
            if dense:  # most candidates have the term, so the whole array is added at once
                scores[q] += queries[q, term] * postings[term]
            else:
                scores[q, holders] += queries[q, term] * weights
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the smaller id first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        wanted = k - len(above)
        if len(level) > wanted:
            level = level[np.argpartition(ids[level], wanted - 1)[:wanted]]
        places = np.concatenate([above, level])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    hits = []
    if len(queries) and len(candidates):
        ids = candidates["id"].to_numpy()
        postings = np.stack(candidates["weights"].to_numpy())
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            scores = accumulate(np.stack(part["weights"].to_numpy()), postings)
            for query, row in zip(part["id"], scores):
                # one place more than asked for, since the query itself may be among them
                places = best(row, ids, k + int((ids == query).sum()))
                places = places[ids[places] != query][:k]
                hits.append(pd.DataFrame({"query_id": query, "vec_id": ids[places], "score": row[places].astype(np.int64)}))
    return pd.concat(hits) if hits else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})


def search(queries: DataFrame, candidates: DataFrame, k: int = 5, vector: str = "embedding", id: str = "vec_id") -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A query is never its own candidate.  Equal scores are ordered by the smaller
    id.  Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part.  Only vectors of equal length are compared.
    """
    def usable(rows):
        rows = rows.select(F.col(id).cast("long").alias("id"), integer_weights(F.col(vector)).alias("weights"))
        return rows.where("id is not null and weights is not null").withColumn("length", F.size("weights"))

    asked, held = usable(queries), usable(candidates)
    query_blocks = max(1, ceil(asked.count() / QUERY_BLOCK))
    candidate_blocks = max(1, ceil(held.count() / CANDIDATE_BLOCK))

    def dealt(rows, own, blocks, other, others):
        """Each row in a block of its own table, once for every block of the other."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        ).withColumns({own: F.col(own).cast("int"), other: F.col(other).cast("int")})

    left = dealt(asked, "query_block", query_blocks, "block", candidate_blocks)
    right = dealt(held, "block", candidate_blocks, "query_block", query_blocks)
    keys = ["length", "query_block", "block"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda q, c: _search(q, c, k), _HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
