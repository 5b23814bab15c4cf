"""Near-duplicate documents by HyperMinHash sketches and exact verification.

A document is a set of word shingles.  Its sketch deals the shingles' hashes
into buckets and keeps of each bucket's smallest hash the number of leading
zeros and a few bits after them.  Buckets that stay empty borrow from others, so
short texts have full sketches too.  Bands of registers are hashed; documents
that agree in a band are candidates.

1. Documents with equal sets form a class, and one of each class stands for it.
2. For each band value, the smallest id that has it becomes the others' hub.
   Candidates always meet at a hub, and most near copies share one hub in all
   bands, so each text travels to few places.
3. At each hub the sketches rule out pairs whose estimated similarity is far too
   low.  All others are decided on their full sets.  Only the resulting groups
   are returned, never all pairs.  A large hub is dealt into tiles, and every
   pair of tiles is compared.
4. Groups that share documents are joined to components.

With 25 bands of 5 registers, a pair at 85 % similarity is missed about once in
two million cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results
from ledgerlake.llm.shingles import mixed, shingle_set, similar_groups
from ledgerlake.operators.components import connected_components
from ledgerlake.session import checkpoint_root

#: Buckets (registers), bits kept after the leading one, and how registers form bands.
BUCKETS = 128
MANTISSA_BITS = 10
BANDS, BAND_SIZE = 25, 5

#: Shingles that one tile of a large group holds at most, about.
TILE_SHINGLES = 1_000_000

_RNG = np.random.default_rng(20240501)
_BORROW_FROM = np.argsort(_RNG.random((BUCKETS, BUCKETS)), axis=1)
_BAND_FACTORS = _RNG.integers(1, 2**63, (BANDS, BAND_SIZE), dtype=np.uint64) | np.uint64(1)
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)


def registers(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The sketch of a sorted, non-empty set of hashes, and how many buckets were filled by it."""
    at = np.searchsorted(shingles, _BUCKET_STARTS)
    filled = at < np.append(at[1:], len(shingles))
    least = shingles[np.minimum(at, len(shingles) - 1)] << np.uint64(7) | np.uint64(1)
    zeros = 64 - np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    after = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    packed = (zeros << np.uint64(MANTISSA_BITS) | after).astype(np.uint16)
    n = int(filled.sum())
    if n < BUCKETS:
        lender = _BORROW_FROM[np.arange(BUCKETS), filled[_BORROW_FROM].argmax(axis=1)]
        packed = np.where(filled, packed, packed[lender])
    return packed, n


def bands(packed: np.ndarray) -> np.ndarray:
    """One hash per band of registers."""
    rows = packed[: BANDS * BAND_SIZE].reshape(BANDS, BAND_SIZE).astype(np.uint64) + np.uint64(1)
    return mixed((mixed(rows * _BAND_FACTORS)).sum(axis=1, dtype=np.uint64)).view(np.int64)


def estimated_similarity(agreeing: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the number of agreeing registers, less those that agree by chance.

    Smallest hashes of unlike buckets agree if they have the same leading zeros
    and the same bits after; how often depends on the sizes of both sets.
    """
    chance = 0.72 * size * sizes / (size + sizes) ** 2.0 / 2**MANTISSA_BITS
    return (agreeing / BUCKETS - chance) / (1 - chance)


def _sketch(shingle_size: int):
    def sketch(texts):
        sizes, prints, keys = [], [], []
        for t in texts:
            s = shingle_set(t, shingle_size)
            sizes.append(len(s))
            prints.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
            keys.append(bands(registers(s)[0]) if len(s) else None)
        return sizes, prints, keys

    return sketch


def _compare(shingle_size: int, percent: int):
    """Groups among the documents of one hub, as pairs of a document and its group's smallest id."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        sets = [shingle_set(t, shingle_size) for t in table["text"].cast(pa.binary()).to_pylist()]
        sketches = [registers(s) for s in sets]
        packed = np.stack([p for p, _ in sketches])
        sizes = np.array([len(s) for s in sets], float)
        share = percent / 100

        def may_match(i, others):
            estimate = estimated_similarity((packed[others] == packed[i]).sum(axis=1), sizes[i], sizes[others])
            # six standard errors below the threshold, as wide as the buckets filled allow
            return estimate >= share - 6 * np.sqrt(share * (1 - share) / sketches[i][1])

        first = ids[similar_groups(sets, percent, may_match)]
        linked = np.isin(first, first[first != ids])
        return pa.table({"id": ids[linked], "first": first[linked]})

    return compare


def near_duplicates(
    documents: DataFrame, document_id: str = "doc_id", text: str = "text", shingle_size: int = 3, percent: int = 85
) -> DataFrame:
    """Components of documents whose shingle sets are at least ``percent`` similar.

    Returns per document: ``id`` (long), ``n_shingles`` (size of its set) and
    ``component``, the smallest id reachable over links.  A text of fewer words
    than a shingle is one shingle; a missing text, or one without words, has
    none and is linked with nothing.  Rows without an id are left out of the
    comparison and have no component.
    """
    checkpoint_root(documents.sparkSession)
    ids = F.col(document_id).cast("long")
    sketched = with_results(
        documents.select(ids.alias("id"), F.col(text).alias("text")),
        [F.col("text").cast("binary")],
        _sketch(shingle_size),
        "n_shingles long, print binary, bands array<long>",
        ["id"],
    ).select("row.id", "n_shingles", "print", "bands").checkpoint()

    filled = sketched.where("print is not null and id is not null")
    classes = filled.groupBy("print").agg(F.min("id").alias("first"))
    stands = filled.join(classes, "print").where("id = first")
    keys = stands.select("id", "n_shingles", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = keys.join(hubs, "key").select("hub", "id", "n_shingles").distinct().checkpoint()

    tiles = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least(other, F.col("tile")).alias("a"), F.greatest(other, F.col("tile")).alias("b")),
    )
    placed = members.join(tiles, "hub").withColumn("tile", own).select("hub", "id", F.inline(pairs))
    texts = documents.select(ids.alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    groups = (
        placed.join(texts, "id")
        .groupBy("hub", "a", "b")
        .applyInArrow(_compare(shingle_size, percent), "id long, first long")
    )
    components = connected_components(groups, "id", "first").withColumnRenamed("id", "first")
    return (
        sketched.join(classes, "print", "left")
        .join(components, "first", "left")
        .select("id", "n_shingles", F.coalesce("component", "first", "id").alias("component"))
    )
