"""Landed record tables as bronze.

Some senders hand over deliveries already split into records: one row per
CSV record with the file name (``delivery_file``), the 1-based record
position (``record_no``) and every field as the text that was sent, NULL
where a short record lacked the field.  These helpers give such tables the
exact shape of the bronze layer that the CSV loader writes, so every silver
and gold job can run on either source.  All work is a narrow projection: no
shuffle, and predicates on the result push down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import delivery_date_of


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _lineage(run_id: str, ingested_at: dt.datetime) -> list:
    return [
        F.col("delivery_file").alias("_source_file"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
        F.lit(run_id).alias("_pipeline_run_id"),
    ]


def _payload(fields: list[str]) -> list:
    # An absent field of a short record reads back from CSV as an empty field.
    return [F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields]


def bronze_transactions(records: DataFrame, run_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Transaction records in the bronze shape, partition column ``date`` included."""
    return records.select(
        F.col("record_no").cast("bigint").alias(schemas.ROW_NUMBER),
        *_payload(schemas.TRANSACTION_FIELDS),
        *_lineage(run_id, ingested_at),
        delivery_date_of("delivery_file").alias(schemas.PARTITION),
    )


def bronze_accounts(records: DataFrame, run_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Account records in the bronze shape.

    ``segment`` is NULL for files that do not carry the column, which is
    what a by-name read of several bronze partitions gives.
    """
    segment = [F.col("segment")] if "segment" in records.columns else [F.lit(None).cast("string").alias("segment")]
    return records.select(
        F.col("record_no").cast("bigint").alias(schemas.ROW_NUMBER),
        *segment,
        *_payload(schemas.ACCOUNT_FIELDS),
        *_lineage(run_id, ingested_at),
        delivery_date_of("delivery_file").alias(schemas.PARTITION),
    )


def bronze_codes(records: DataFrame, run_id: str, ingested_at: dt.datetime) -> DataFrame:
    """The code list records in the bronze shape (no partition column)."""
    return records.select(
        F.col("record_no").cast("bigint").alias(schemas.ROW_NUMBER),
        *_payload(schemas.CODE_FIELDS),
        *_lineage(run_id, ingested_at),
    )
