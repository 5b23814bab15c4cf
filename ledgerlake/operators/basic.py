"""Small general-purpose operators: last-wins dedup, bounded broadcast, count maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that sorts last by ``order``.

    Spark plans the rank-1 filter as a window group limit, which also trims
    each map task's output before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged so the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def count_map(key: Column, count: Column) -> Column:
    """Aggregate ``(key, count)`` pairs into a map sorted by key; NULL keys are skipped."""
    entries = F.collect_list(F.when(key.isNotNull(), F.struct(key.alias("k"), count.alias("v"))))
    return F.map_from_entries(F.array_sort(entries))

