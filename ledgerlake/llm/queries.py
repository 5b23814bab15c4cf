"""The operators of this package applied to whole tables, ready to run.

Each function takes ``(spark, tables_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    chat_perspectives,
    chunked_bpe,
    decontamination,
    language_id,
    license_scan,
    near_dup,
    personal_data,
    repeated_passages,
    source_mix,
    token_alignment,
    topk_search,
    url_filter,
)
from ledgerlake.session import scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the benchmark items whose passages they repeat."""
    found = decontamination.find_benchmark_text(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    hit = decontamination.n_hit_words()
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "places",
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and templates in every document."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"), keep=["doc_id"])

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    at, named = F.col("phrases.word"), F.col("phrases.label")
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.col("templates.label"))).alias("labels"),
        F.coalesce(F.array_max("templates.containment"), F.lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 3, 1, 2 over the sources takes."""
    mixed = source_mix.mix_sources(_table(spark, tables_dir, "documents"), weights=[3, 1, 2], keep=["doc_id"])
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is to be blocked or allowed."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages"), model, keep=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "unwanted")


def held_out(doc_id) -> F.Column:
    """Documents that the language model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, tables_dir, "documents")
    model = language_id.train(documents.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_language(documents, model, keep=["doc_id"])
    return found.select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("probability").alias("score"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk_search.search(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def chat_perspectives_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the view of each participant."""
    return chat_perspectives.rotate_perspectives(_table(spark, tables_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    found = near_dup.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data."""
    documents = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train(documents), keep=["doc_id"])
    exact = F.filter("spans", lambda s: s["exact"])

    def joined(spans):
        place = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(place, ",")

    def number(kind):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "row.doc_id",
        *[number(kind) for kind in personal_data.KINDS],
        F.sha2(joined(exact), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def repeated_passages_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that more than one document holds."""
    found = repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a byte-level BPE, and decoded again."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    encoded = chunked_bpe.encode(_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    decoded = chunked_bpe.decode(encoded.select("row.doc_id", "ids"), vocabulary)
    return decoded.select(
        "row.doc_id",
        F.size("row.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("row.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens of two tokenizers aligned, with the corpus-wide support of the links."""
    aligned = token_alignment.align(
        _table(spark, tables_dir, "documents"),
        _vocabulary("byte_bpe_50k.json"),
        _vocabulary("piece_bpe_32k.model"),
        keep=["doc_id"],
    )
    folder = scratch_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.select("row.doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links").write.parquet(folder)
    supported = token_alignment.link_support(
        spark.read.parquet(folder).withColumn("n_links", F.size("links").cast("long")),
        keep=["doc_id", "n_a", "n_b", "groups_sha256", "n_links"],
    )
    n_links = F.col("row.n_links")
    return supported.select(
        "row.doc_id", "row.n_a", "row.n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "row.groups_sha256"
    )
