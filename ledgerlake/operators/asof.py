"""Backward as-of lookup: the newest version of a key on or before a date.

Spark has no as-of join.  Instead of a range join (which compares every
query row with every version of its key) both sides are stacked and one
running window per key carries the newest version forward.  That is a single
shuffle by key, and each window partition holds only one key's versions and
query dates.

When the query side is a large fact table with hot keys, :func:`asof_attach`
first reduces it to its distinct ``(key, date)`` pairs (map-side combined),
resolves those, and joins the answer back on both columns, so a hot key is
spread over its dates instead of landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDE = "__asof_side"
_DATE = "__asof_date"
_VERSION = "__asof_version"


def asof_lookup(
    queries: DataFrame,
    versions: DataFrame,
    key: str,
    query_date: Column,
    version_date: Column,
    payload: dict[str, Column],
) -> DataFrame:
    """Add ``payload`` columns from the version in force at ``query_date``.

    ``payload`` maps output names to expressions over ``versions``.  A
    version with a NULL key or date never qualifies; a query with a NULL key
    or date gets NULLs.  A NULL value in the chosen version stays NULL: the
    whole version travels as one struct, so nothing falls back to an older
    version.  On equal dates the version is in force on that date.
    """
    names = list(payload)
    version_rows = versions.where(F.col(key).isNotNull() & version_date.isNotNull()).select(
        F.col(key),
        version_date.alias(_DATE),
        F.lit(0).alias(_SIDE),
        F.struct(*[payload[n].alias(n) for n in names]).alias(_VERSION),
    )
    query_rows = queries.withColumn(_DATE, query_date).withColumn(_SIDE, F.lit(1))
    stacked = query_rows.unionByName(version_rows, allowMissingColumns=True)
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(_DATE).asc_nulls_first(), F.col(_SIDE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = F.last(F.col(_VERSION), ignorenulls=True).over(w)
    resolved = stacked.withColumn(_VERSION, F.when(F.col(_DATE).isNotNull(), found)).where(F.col(_SIDE) == 1)
    return resolved.select(
        *[c for c in queries.columns],
        *[F.col(f"{_VERSION}.{n}").alias(n) for n in names],
    )


def asof_attach(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_date: str,
    version_date: Column,
    payload: dict[str, Column],
) -> DataFrame:
    """:func:`asof_lookup` for a large fact table, keeping every fact row.

    The lookup runs on the distinct ``(key, date)`` pairs and is joined back
    with a left equi-join, so rows with a NULL key or date keep NULL payload.
    """
    pairs = facts.select(key, fact_date).where(F.col(key).isNotNull() & F.col(fact_date).isNotNull()).distinct()
    resolved = asof_lookup(pairs, versions, key, F.col(fact_date), version_date, payload)
    return facts.join(resolved, on=[key, fact_date], how="left")
