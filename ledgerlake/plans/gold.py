"""Gold layer: the daily summary and the weekly account summary.

Both regroup all of silver by **transaction date** on every build, so late
records restate earlier days automatically.  Money is summed exactly as
4-place decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import exact_money
from ledgerlake.operators.asof import asof_lookup
from ledgerlake.operators.basic import count_map


def _stamp(run_id: str, computed_at: dt.datetime) -> list:
    return [
        F.lit(computed_at).cast("timestamp").alias("_computed_at"),
        F.lit(run_id).alias("_pipeline_run_id"),
    ]


FINE_KEYS = ["transaction_date", "_is_resolvable", "transaction_type"]


def daily_fine(silver: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Silver reduced to one row per (date, resolvable, type): counts, exact sums, channel counts.

    This is the mergeable state of the daily summary: two of these add up
    key by key, which is what the streaming summary keeps between batches
    and what the lake keeps per delivery date (``by=["date"]``).
    """
    return silver.groupBy(*(by or []), *FINE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact_money("_signed_amount")).alias("signed"),
        F.count_if(F.col("channel") == "ONLINE").alias("online"),
        F.count_if(F.col("channel") == "IN_STORE").alias("instore"),
    )


def combine_fine(fine: DataFrame) -> DataFrame:
    """Add up :func:`daily_fine` rows that share a (date, resolvable, type) key."""
    return fine.groupBy(*FINE_KEYS).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("signed").cast("decimal(38,4)").alias("signed"),
        F.sum("online").cast("bigint").alias("online"),
        F.sum("instore").cast("bigint").alias("instore"),
    )


def merge_fine(a: DataFrame, b: DataFrame) -> DataFrame:
    """Add two :func:`daily_fine` tables key by key."""
    return combine_fine(a.unionByName(b))


def daily_summary(silver: DataFrame, run_id: str, computed_at: dt.datetime, by: list[str] | None = None) -> DataFrame:
    """One row per transaction date that has a resolvable row.

    Resolvable rows with a NULL date form one more row, whose type map is
    NULL and whose unresolvable count is 0.  A date with only unresolvable
    rows has no row.  The covered period is the min and max date over the
    output rows.

    Plan: one partial+final aggregate by (date, resolvable, type) shrinks
    silver to a handful of rows per day, then a second tiny aggregate rolls
    them up by date; the period bounds are a window over that result.
    With ``by``, each value of those columns has days of its own.
    """
    return daily_from_fine(daily_fine(silver, by), run_id, computed_at, by)


def daily_from_fine(fine: DataFrame, run_id: str, computed_at: dt.datetime, by: list[str] | None = None) -> DataFrame:
    """The daily summary rolled up from its (date, resolvable, type) state."""
    resolvable = F.col("_is_resolvable")
    zero = F.lit(0).cast("bigint")
    daily = (
        fine.groupBy(*(by or []), "transaction_date")
        .agg(
            F.sum(F.when(resolvable, F.col("n"))).alias("total_transactions"),
            F.sum(F.when(resolvable, F.col("signed"))).cast("decimal(38,4)").alias("total_signed_amount"),
            count_map(F.when(resolvable, F.col("transaction_type")), F.col("n").cast("bigint")).alias("by_type"),
            F.sum(F.when(resolvable, F.col("online"))).alias("online_transactions"),
            F.sum(F.when(resolvable, F.col("instore"))).alias("instore_transactions"),
            F.coalesce(F.sum(F.when(~resolvable, F.col("n"))), zero).alias("unresolvable"),
        )
        .where(F.col("total_transactions") > 0)
    )
    dated = F.col("transaction_date").isNotNull()
    everything = Window.partitionBy()
    return daily.select(
        *(by or []),
        "transaction_date",
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        "total_signed_amount",
        F.when(dated, F.col("by_type")).alias("transactions_by_type"),
        F.col("online_transactions").cast("bigint").alias("online_transactions"),
        F.col("instore_transactions").cast("bigint").alias("instore_transactions"),
        F.when(dated, F.col("unresolvable")).otherwise(zero).cast("bigint").alias("unresolvable_count"),
        *_stamp(run_id, computed_at),
        F.min("transaction_date").over(everything).alias("_source_period_start"),
        F.max("transaction_date").over(everything).alias("_source_period_end"),
    )


def week_start(date_col) -> "F.Column":
    """Monday of the date's week."""
    return F.trunc(date_col, "week")


WEEK_KEYS = ["account_id", "week_start_date"]

_DEC_ZERO = "decimal(38,4)"


def _weekly_measures() -> list:
    typ = F.col("transaction_type")
    money = exact_money("_signed_amount")
    zero = F.lit(0).cast(_DEC_ZERO)
    return [
        F.count_if(typ == "PURCHASE").alias("__purchases"),
        F.sum(F.when(typ == "PURCHASE", money)).alias("__purchase_sum"),
        F.count(F.when(typ == "PURCHASE", money)).alias("__purchase_n"),
        F.sum(F.when(typ == "PAYMENT", money).otherwise(zero)).alias("__payments"),
        F.sum(F.when(typ == "FEE", money).otherwise(zero)).alias("__fees"),
        F.sum(F.when(typ == "INTEREST", money).otherwise(zero)).alias("__interest"),
        F.sum(money).alias("__net"),
    ]


def weekly_activity(silver: DataFrame, with_net_flow: bool = False) -> DataFrame:
    """Per account and Monday-to-Sunday week of resolvable rows: the weekly measures.

    NULL dates form one row per account with NULL week dates.  With
    ``with_net_flow`` the net of all types (NULL/NaN skipped, 0 if none) is
    added as ``net_flow``.  Grouping is
    partially aggregated on the map side, so a hot account costs one row per
    map task and week, not a hot partition.
    """
    weekly = (
        silver.where(F.col("_is_resolvable"))
        .withColumn("week_start_date", week_start(F.col("transaction_date")))
        .groupBy(*WEEK_KEYS)
        .agg(*_weekly_measures())
    )
    zero = F.lit(0).cast(_DEC_ZERO)
    extra = [F.coalesce(F.col("__net"), zero).cast("double").alias("net_flow")] if with_net_flow else []
    return weekly.select(
        "account_id",
        "week_start_date",
        F.date_add("week_start_date", 6).alias("week_end_date"),
        F.col("__purchases").cast("bigint").alias("total_purchases"),
        F.when(
            F.col("__purchase_n") > 0,
            F.col("__purchase_sum").cast("double") / F.col("__purchase_n"),
        ).alias("avg_purchase_amount"),
        F.col("__payments").cast("double").alias("total_payments"),
        F.col("__fees").cast("double").alias("total_fees"),
        F.col("__interest").cast("double").alias("total_interest"),
        *extra,
    )


def balance_as_of(queries: DataFrame, accounts: DataFrame, date_col, name: str) -> DataFrame:
    """Add ``name``: the current balance of the newest account version on or before ``date_col``."""
    return asof_lookup(
        queries,
        accounts,
        "account_id",
        date_col,
        F.col("_record_valid_from"),
        {name: F.col("current_balance")},
    )


def weekly_account_summary(
    silver: DataFrame, accounts: DataFrame, run_id: str, computed_at: dt.datetime
) -> DataFrame:
    """Weekly account measures with the balance in force at the week's Sunday.

    ``closing_balance`` is the balance of the newest version effective on or
    before ``week_end_date``; NULL when none qualifies or that version's
    balance is NULL (no fallback to an older one).
    """
    with_balance = balance_as_of(weekly_activity(silver), accounts, F.col("week_end_date"), "closing_balance")
    return with_balance.select(
        *schemas.WEEKLY_SUMMARY_COLUMNS[:-2],
        *_stamp(run_id, computed_at),
    )
