"""Reports over the landing manifest: file gaps, late arrivals and header drift.

The manifest has one row per landed file, so it grows with feeds and days,
not with records.  Record tables are only ever aggregated to one row per file
before they meet it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import delivery_date_of, feed_of

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2024, 3, 31)


def file_delivery_gaps(
    landing_files: DataFrame,
    txn_records: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Feed and calendar days with no transaction file ('missing') or only a header ('empty')."""
    files = landing_files.where(F.col("entity") == "transactions").select(
        "file_name",
        feed_of("file_name").alias("feed"),
        delivery_date_of("file_name").alias("delivery_date"),
    )
    with_records = txn_records.groupBy(F.col("delivery_file").alias("file_name")).agg(F.count(F.lit(1)).alias("__n"))
    per_day = (
        files.join(with_records, "file_name", "left")
        .groupBy("feed", "delivery_date")
        .agg(F.max(F.coalesce("__n", F.lit(0))).alias("__records"))
    )
    calendar = files.select("feed").distinct().select(
        "feed", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("delivery_date")
    )
    issue = F.when(F.col("__records").isNull(), "missing").when(F.col("__records") == 0, "empty")
    return (
        calendar.join(per_day, ["feed", "delivery_date"], "left")
        .select("feed", "delivery_date", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def late_file_arrivals(landing_files: DataFrame) -> DataFrame:
    """Dated files that landed after a later-dated file of the same entity and feed.

    ``overtaken_by`` counts those later-dated files.  Files are compared within
    one entity and feed, whose number of files the delivery calendar bounds.
    Names without a real date are left out.
    """
    dated = landing_files.where(F.col("entity").isin("transactions", "accounts")).select(
        "file_name",
        "entity",
        delivery_date_of("file_name").alias("delivery_date"),
        "arrived_at",
        feed_of("file_name").alias("feed"),
    )
    later = dated.select("entity", "feed", F.col("delivery_date").alias("__date"), F.col("arrived_at").alias("__arrived"))
    return (
        dated.join(later, ["entity", "feed"])
        .where((F.col("__date") > F.col("delivery_date")) & (F.col("__arrived") < F.col("arrived_at")))
        .groupBy("file_name", "entity", "delivery_date", "arrived_at")
        .agg(F.count(F.lit(1)).alias("overtaken_by"))
    )


def header_drift_check(landing_files: DataFrame) -> DataFrame:
    """Each landed file's header against its entity's expected columns."""
    expected = F.lit(None).cast("array<string>")
    for entity, cols in schemas.EXPECTED_HEADERS.items():
        expected = F.when(F.col("entity") == entity, F.array(*[F.lit(c) for c in cols])).otherwise(expected)
    header = F.split(F.col("header"), ",", -1)
    framed = landing_files.select("file_name", "entity", header.alias("__h"), expected.alias("__e"))
    h, e = F.col("__h"), F.col("__e")
    missing = F.filter(e, lambda x: ~F.array_contains(h, x))
    extra = F.filter(h, lambda x: ~F.array_contains(e, x))
    present_in_header_order = F.filter(h, lambda x: F.array_contains(e, x))
    present_in_expected_order = F.filter(e, lambda x: F.array_contains(h, x))
    reordered = present_in_header_order != present_in_expected_order
    return framed.select(
        "file_name",
        "entity",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        reordered.alias("reordered"),
        ((F.size(missing) == 0) & ~reordered).alias("ok"),
    )
