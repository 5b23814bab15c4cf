"""Connected components of a bipartite node-hub graph.

Nodes (accounts) link through hubs (a shared name, a shared transaction id).
In every round each node is merged into the first node that it shares a hub with,
in an order that is as good as random, so about half of the linked nodes or more are
gone, even from long chains.  Only hubs that still link different nodes go on to the next
round, so all rounds together take little more than the first.  At the end each node
follows its merges from the last round back to the first.  Aggregates are partial, so
a hub with very many nodes is combined on the map side.  Each round's results are
checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlake.session import checkpoint_root


def _in_mixed_order(edges: DataFrame, node: str) -> Column:
    """A value per node, different for different nodes, whose order has nothing to do with the nodes' own."""
    mixed = F.xxhash64(node)  # one to one for a single long
    return mixed if edges.schema[node].dataType == LongType() else F.concat(F.hex(mixed), F.lit(":"), F.col(node).cast("string"))


def connected_components(edges: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node."""
    checkpoint_root(edges.sparkSession)
    linked = edges.select(F.col(node).alias("node"), F.col(hub).alias("h")).where("node is not null and h is not null")
    linked = linked.withColumn("n", _in_mixed_order(linked, "node")).distinct().checkpoint()
    nodes, merges = linked.select("node", "n").distinct(), []
    while True:
        hubs = linked.groupBy("h").agg(F.min("n").alias("to"), F.max("n").alias("other")).where("to < other")
        linked = linked.join(hubs, "h").select("n", "h", "to").checkpoint()
        if linked.isEmpty():
            break
        merges.append(linked.groupBy("n").agg(F.min("to").alias("to")).checkpoint())
        linked = linked.select("n", "h").join(merges[-1], "n").select(F.col("to").alias("n"), "h").distinct()
    merged = nodes.withColumn("to", F.col("n"))
    if merges:
        last = merges.pop()
        while merges:
            then = last.select(F.col("n").alias("to"), F.col("to").alias("then"))
            last = merges.pop().join(then, "to", "left").select("n", F.coalesce("then", "to").alias("to"))
        merged = nodes.join(last, "n", "left").withColumn("to", F.coalesce("to", "n"))
    merged = merged.select("node", "to").checkpoint()
    smallest = merged.groupBy("to").agg(F.min("node").alias("component"))
    return merged.join(smallest, "to").select(F.col("node").alias(node), "component").checkpoint()
