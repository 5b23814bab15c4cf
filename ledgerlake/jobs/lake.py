"""Lake layout, table readers and the append-only run log."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlake import schemas
from ledgerlake.sinks import storage

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("model", StringType()),
        StructField("layer", StringType()),
        StructField("target_date", DateType()),
        StructField("started_at", TimestampType()),
        StructField("completed_at", TimestampType()),
        StructField("status", StringType()),
        StructField("records_written", LongType()),
        StructField("error_message", StringType()),
    ]
)

ERROR_TAIL = 500


@dataclass(frozen=True)
class Lake:
    """Where each layer lives under one root, and where deliveries land."""

    root: str
    landing: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_transactions(self) -> str:
        return self._p("bronze", "transactions")

    @property
    def bronze_accounts(self) -> str:
        return self._p("bronze", "accounts")

    @property
    def bronze_codes(self) -> str:
        return self._p("bronze", "transaction_codes")

    @property
    def silver_transactions(self) -> str:
        return self._p("silver", "transactions")

    @property
    def silver_accounts(self) -> str:
        return self._p("silver", "accounts")

    @property
    def silver_codes(self) -> str:
        return self._p("silver", "transaction_codes")

    @property
    def silver_clean(self) -> str:
        return self._p("silver", "transactions_clean")

    @property
    def quarantine(self) -> str:
        return self._p("silver", "quarantine")

    @property
    def gold_daily(self) -> str:
        return self._p("gold", "daily_summary")

    @property
    def gold_daily_state(self) -> str:
        """Per delivery date: that date's silver rows reduced to the daily summary's mergeable state."""
        return self._p("gold", "daily_state")

    @property
    def gold_weekly(self) -> str:
        return self._p("gold", "weekly_account_summary")

    @property
    def run_log(self) -> str:
        return self._p("control", "run_log")

    @property
    def watermark(self) -> str:
        return self._p("control", "watermark.json")

    @property
    def processed_dates(self) -> str:
        return self._p("control", "processed_dates")

    @property
    def loaded_files(self) -> str:
        return self._p("control", "loaded_files")

    @property
    def file_audit(self) -> str:
        return self._p("control", "file_audit")

    def landing_file(self, name: str) -> str:
        return f"{self.landing.rstrip('/')}/{name}"


def read_partitioned(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """A date-partitioned table with its ``date`` column; None if absent.

    With a ``schema`` (the table's full column set, ``date`` last) no file
    footers are read to find the columns, and columns a partition lacks read
    as NULL.  Without one, the partitions' schemas are merged by name.
    """
    if not storage.exists(spark, table) or not storage.list_names(spark, table, f"{schemas.PARTITION}=*"):
        return None
    if schema is not None:
        return spark.read.schema(schema).parquet(table)
    return spark.read.option("mergeSchema", True).parquet(table)


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    if not storage.exists(spark, table):
        return None
    return spark.read.parquet(table)


def read_published(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The current version of a table that is replaced as a whole; None before it is first published.

    With a ``schema`` no job is needed to find the columns.
    """
    folder = storage.current(spark, table)
    if folder is None:
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(folder)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def trim_error(text: str | None) -> str:
    """The last 500 characters of an error text, outer white space removed."""
    return (text or "").strip()[-ERROR_TAIL:]


def log_step(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    model: str,
    layer: str,
    target_date: dt.date | None,
    started_at: dt.datetime,
    completed_at: dt.datetime,
    status: str,
    records_written: int | None = None,
    error_message: str | None = None,
) -> None:
    """Append one audit row; earlier rows are never rewritten."""
    log_steps(
        spark,
        lake,
        [log_entry(run_id, model, layer, target_date, started_at, completed_at, status, records_written, error_message)],
    )


def log_entry(
    run_id: str,
    model: str,
    layer: str,
    target_date: dt.date | None,
    started_at: dt.datetime,
    completed_at: dt.datetime,
    status: str,
    records_written: int | None = None,
    error_message: str | None = None,
) -> tuple:
    """One run log row (records only on success, a trimmed error only on failure)."""
    return (
        run_id,
        model,
        layer,
        target_date,
        started_at,
        completed_at,
        status,
        records_written if status == "SUCCESS" else None,
        None if status == "SUCCESS" else trim_error(error_message),
    )


def append_record_file(spark: SparkSession, folder: str, name: str, records: list[dict]) -> None:
    """Store control records as one small JSON file, whole as soon as this returns; no Spark job is needed."""
    lines = "".join(json.dumps(r, default=str) + "\n" for r in records)
    staged = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    storage.write_text(spark, staged, lines)
    storage.swap_in(spark, staged, f"{folder}/{name}.json")


def log_steps(spark: SparkSession, lake: Lake, entries: list[tuple]) -> None:
    """Append audit rows as soon as their step has ended; earlier rows are never rewritten."""
    if entries:
        rows = [dict(zip(RUN_LOG_SCHEMA.names, e)) for e in entries]
        append_record_file(spark, lake.run_log, f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", rows)


def run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """The run log table (empty if no step ran yet)."""
    if not storage.exists(spark, lake.run_log):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).json(lake.run_log)


def recover_lake(spark: SparkSession, lake: Lake) -> None:
    """Finish table swaps that a stopped job left half done."""
    accounts = storage.current(spark, lake.silver_accounts)
    for folder in (lake.bronze_transactions, lake.bronze_accounts, lake.silver_transactions, accounts, lake._p("control"), lake.processed_dates):
        if folder is not None:
            storage.recover(spark, folder)
