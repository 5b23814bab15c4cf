"""Account linkage: accounts sharing a holder name or a transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import normalize_name
from ledgerlake.operators.components import connected_components


def link_edges(account_records: DataFrame, txn_records: DataFrame) -> DataFrame:
    """``(node, hub)`` pairs for hubs that join two or more distinct accounts.

    Hubs touching a single account cannot link anything, so they are dropped
    before the component search (most transaction ids are such hubs).
    """
    names = account_records.select(
        F.col("account_id").alias("node"), normalize_name(F.col("customer_name")).alias("__name")
    ).where(F.col("__name").isNotNull() & (F.col("__name") != "") & F.col("node").isNotNull())
    name_hubs = names.select("node", F.concat(F.lit("name:"), F.col("__name")).alias("hub"))
    txn_hubs = txn_records.where(F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("node"), F.concat(F.lit("txn:"), F.col("transaction_id")).alias("hub")
    )
    pairs = name_hubs.unionByName(txn_hubs)
    ends = pairs.groupBy("hub").agg(F.min("node").alias("__least"), F.max("node").alias("__greatest"))
    return pairs.join(ends.where(F.col("__least") < F.col("__greatest")).select("hub"), "hub", "left_semi").distinct()


def linked_account_groups(account_records: DataFrame, txn_records: DataFrame) -> DataFrame:
    """One row per account in a linked group of two or more accounts."""
    comps = connected_components(link_edges(account_records, txn_records), node="node", hub="hub")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select(F.col("node").alias("account_id"), F.col("component").alias("group_id"), "group_size")
    )
