"""Mix sources to target weights by Pareto order sampling.

Every source gets a target, in words.  A document of a source whose target is
``r`` times its size is due ``r`` copies: the whole part of ``r`` is certain, the
rest ``p`` is its chance of one more copy.  To draw those, each document gets a
random number ``u`` and the rank ``(u / (1 - u)) / (p / (1 - p))``, its random
odds over its inclusion odds.  The documents of lowest rank are taken until the
source's remaining words are reached, so the sample's size is fixed while each
document keeps its chance.  A document's chance can be weighted, for instance
by quality.

Only DataFrame functions are used.  No task sorts a whole source: sizes are
summed in narrow bins of rank first, and only the documents of the one bin in
which a source's target falls are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

#: Bins that a source's ranks are summed in.
BINS = 4096

#: Sources up to this many go to every executor; beyond, the join shuffles.
BROADCAST_SOURCES = 100_000


def small_side(of_source: DataFrame) -> DataFrame:
    """A checkpointed table with a row per source, broadcast if it has few rows."""
    return F.broadcast(of_source) if of_source.count() <= BROADCAST_SOURCES else of_source


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(source: Column, weights: list[int]) -> Column:
    """Weights dealt out over the sources in the order of their names, missing names last."""
    place = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size, weight) with ``target``.

    The targets share ``share`` times all words by weight.  None exceeds ``most``
    times its source's size; what is over goes to the others by weight.  The
    sources are put in the order in which they reach that limit, so that running
    sums give the share per weight at which the rest settles.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole)
    return (
        sizes.withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("settled", settled)
        .withColumn("target", F.least("limit", F.coalesce(F.col("settled") * F.col("weight"), F.col("limit"))))
        .drop("limit", "level", "settled")
    )


def mix_sources(
    documents: DataFrame,
    weights: list[int],
    share: float = 1.5,
    most: float = 2.0,
    text: str = "text",
    source: str = "source",
    document_id: str = "doc_id",
    preference: Column | None = None,
    keep: list[str] | None = None,
    seed: int = 7,
) -> DataFrame:
    """How often each document enters a mix with the given weights per source.

    ``preference`` (above 0, else taken as 1) raises or lowers a document's odds
    of an additional copy within its source.  Returns ``row`` (the document's
    columns, or those in ``keep``), ``size`` in words, ``source_size``,
    ``target`` (both its source's) and ``copies``.  Documents without a source
    form one of their own.  Texts without words have size 0; a source of such
    texts has target 0.  The random numbers come from the id and the text, so
    reruns agree, and rows with the same id and text get the same copies.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    weight = F.lit(1.0) if preference is None else F.when(preference > 0, preference.cast("double")).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(document_id), F.col(text)), F.lit(2**52)) + 0.5) / 2.0**52
    odds = uniform / (1 - uniform) / weight
    # The inclusion odds of a source divide all its ranks alike, so the order is known before the targets are.
    ranked = documents.select(
        F.struct(*(documents.columns if keep is None else keep)).alias("row"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        (odds / (1 + odds)).alias("rank"),
    ).withColumn("bin", F.floor(F.col("rank") * BINS))

    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("held")).checkpoint()
    sizes = bins.groupBy("source").agg(F.sum("held").alias("source_size"))
    targets = source_targets(sizes.withColumn("weight", repeating_weights(F.col("source"), weights)), share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    due = targets.select(
        F.col("source").alias("of"), "source_size", "target", F.floor(ratio + 1e-12).alias("certain"),
        ((ratio - F.floor(ratio + 1e-12)) * F.col("source_size")).alias("rest"),
    )
    so_far = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    edges = (
        bins.join(due, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("upto", F.sum("held").over(so_far))
        .where("upto > rest")
        .groupBy("of", "source_size", "target", "certain", "rest")
        .agg(F.min("bin").alias("edge"), F.min_by(F.col("upto") - F.col("held"), "bin").alias("before"))
    )
    due = due.join(edges.select(F.col("of").alias("o"), "edge", "before"), F.col("of").eqNullSafe(F.col("o")), "left")
    due = due.drop("o").checkpoint()

    def beside_source(rows: DataFrame, of_source: DataFrame) -> DataFrame:
        return rows.join(small_side(of_source), F.col("source").eqNullSafe(F.col("of")))

    order = Window.partitionBy("of").orderBy("rank")
    cuts = (
        beside_source(ranked.drop("row"), due.select("of", "edge", "before", "rest"))
        .where(F.col("bin") == F.col("edge"))
        .withColumn("upto", F.col("before") + F.sum("size").over(order))
        # a document is taken if that brings the sum nearer to what the source is due
        .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy(F.col("of").alias("o"))
        .agg(F.max("rank").alias("cut"))
    )
    due = due.join(cuts, F.col("of").eqNullSafe(F.col("o")), "left").drop("o").checkpoint()
    one_more = (F.col("bin") < F.col("edge")) | ((F.col("bin") == F.col("edge")) & (F.col("rank") <= F.col("cut")))
    copies = F.col("certain") + F.when(one_more, 1).otherwise(0)
    return beside_source(ranked, due).select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))
