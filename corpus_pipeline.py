"""Prepare a corpus for training: the stages in order, each written before the next reads it.

``run(spark, tables_dir)`` takes the ``documents`` table through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, language_id, near_dup, personal_data, source_mix
from ledgerlake.session import scratch_dir


#: How far from mere chance (0) to certainty (1) a language must be told.
LEAST_CERTAINTY = 0.1


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is given or can be told, and fill in where it is missing.

    Missing and empty texts and others without a letter go.  Where no document has a language to learn from, all texts with a letter stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    chance = 1 / len(model.languages)
    found = language_id.identify_language(docs, model).where(F.col("language") != language_id.UNKNOWN)
    certain = F.col("probability") >= chance + LEAST_CERTAINTY * (1 - chance)
    told = found.where(F.col("row.lang").isNotNull() | certain)
    return told.select(F.col("row").withField("lang", F.coalesce("row.lang", "language")).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 % alike or more.

    Rows are told apart by all their columns, since a ``doc_id`` may be missing or used twice.
    """
    # the hash passes over missing values, so it is told where they are
    own = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns], *[F.col(f"`{c}`").isNull() for c in docs.columns])
    rows = docs.select(own.alias("id"), "text", F.struct("*").alias("row"))
    found = near_dup.near_duplicates(rows, document_id="id", shingle_size=5, percent=80)
    return rows.join(found.where("id != component").select("id"), "id", "left_anti").select("row.*").distinct()


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words or more of a benchmark item.

    Short answers stand in clean texts, too, even several in a row.  Missing and empty texts stay.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")

    def passage(place):
        return place["longest"] >= 10

    return decontamination.find_benchmark_text(docs, benchmark).where(~F.exists("places", passage)).select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; missing and empty texts stay as they are."""
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    text = personal_data.redact(F.col("row.text"), F.col("spans"))
    changed = found.select(F.col("row").withField("text", text).alias("row"))
    return changed.select(F.col("row").withField("n_chars", F.length("row.text").cast("long")).alias("row")).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, with its copy's number.

    Missing and empty texts add no words; they are taken like others of their source.
    """
    mixed = source_mix.mix_sources(docs, weights=[3, 1, 2]).where("copies > 0")
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_text),
    ("personal data removal", without_personal_data),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus after all stages; what each stage returns is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
