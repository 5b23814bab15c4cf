"""Streaming jobs: bronze ingest, daily summary, record dedup, account upsert, late-record counts.

Each job is a handler for :func:`ledgerlake.streaming.files.start_file_stream`
plus a reader for its result.  Handlers first check whether their batch was
already committed, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import file_date, parse_date, parse_number, parse_rounded_int
from ledgerlake.jobs import pipeline
from ledgerlake.jobs.lake import Lake, utc_now
from ledgerlake.operators.basic import keep_last
from ledgerlake.plans import gold, silver
from ledgerlake.sinks import storage
from ledgerlake.sources.csv_files import read_csv_records, with_lineage
from ledgerlake.streaming.state import BatchState


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


# --- bronze ingest ---------------------------------------------------------------

class BronzeIngest:
    """Land each arriving transaction file into its delivery date's bronze partition, once."""

    SCHEMA = "file_name string, delivery_date date, records bigint, batch bigint"

    def __init__(self, spark: SparkSession, lake: Lake, run_id: str, state_root: str):
        self.spark, self.lake, self.run_id = spark, lake, run_id
        self.state = BatchState(spark, state_root, self.SCHEMA)

    def __call__(self, paths: list[str], batch_id: int) -> None:
        if self.state.done(batch_id):
            return
        spark, lake = self.spark, self.lake
        instant = utc_now()
        done = {r["file_name"] for r in self.state.read().select("file_name").collect()}
        days = {name: pipeline.delivery_date(name) for name in map(_name, paths)}
        names = [name for name, day in days.items() if day is not None and name not in done]
        added = pipeline.add_files(spark, lake, "transactions", names, self.run_id, instant) if names else {}
        rows = [(name, days[name], n, batch_id) for name, n in added.items()]
        new = spark.createDataFrame(rows, self.SCHEMA)
        self.state.commit(self.state.read().unionByName(new).coalesce(1), batch_id)

    def files(self) -> DataFrame:
        return self.state.read()


# --- daily summary -----------------------------------------------------------------

class DailySummaryStream:
    """Keep the daily summary's (date, resolvable, type) state current as files arrive."""

    SCHEMA = (
        "transaction_date date, _is_resolvable boolean, transaction_type string, "
        "n bigint, signed decimal(38,4), online bigint, instore bigint"
    )

    def __init__(self, spark: SparkSession, codes: DataFrame, state_root: str):
        self.spark, self.codes = spark, codes
        self.state = BatchState(spark, state_root, self.SCHEMA)

    def __call__(self, paths: list[str], batch_id: int) -> None:
        if self.state.done(batch_id):
            return
        records = read_csv_records(self.spark, paths, fields=schemas.TRANSACTION_FIELDS)
        bronze = with_lineage(records, "stream", utc_now()).withColumn(schemas.PARTITION, file_date("_source_file"))
        fine = gold.daily_fine(silver.silver_transactions(bronze, self.codes))
        merged = gold.merge_fine(self.state.read(), fine)
        self.state.commit(merged.coalesce(1), batch_id)

    def summary(self, run_id: str, computed_at: dt.datetime) -> DataFrame:
        return gold.daily_from_fine(self.state.read(), run_id, computed_at)


# --- record dedup --------------------------------------------------------------------

class TransactionDedupStream:
    """Pass each distinct transaction record on once, from its first arrival.

    Seen keys are kept as 128-bit fingerprints (two independent 64-bit
    hashes of the seven raw fields), appended per batch; each batch's passed
    records go to their own output folder, rewritten whole on a replay.
    """

    KEY = schemas.TRANSACTION_FIELDS
    OUT = [*schemas.TRANSACTION_FIELDS, "_source_file", schemas.ROW_NUMBER]

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.state = BatchState(spark, f"{self.root}/state", "batch bigint")

    def _fingerprint(self, df: DataFrame) -> DataFrame:
        cols = [F.col(c) for c in self.KEY]
        return df.withColumn("__h1", F.xxhash64(F.lit(1), *cols)).withColumn("__h2", F.xxhash64(F.lit(2), *cols))

    def __call__(self, paths: list[str], batch_id: int) -> None:
        if self.state.done(batch_id):
            return
        spark = self.spark
        order = {_name(p): i for i, p in enumerate(paths)}
        records = read_csv_records(spark, paths, fields=schemas.TRANSACTION_FIELDS)
        arrival = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
        records = self._fingerprint(records.withColumn("__arrival", arrival[F.col("_source_file")]))
        w = Window.partitionBy("__h1", "__h2").orderBy("__arrival", schemas.ROW_NUMBER)
        first = records.withColumn("__k", F.row_number().over(w)).where(F.col("__k") == 1)
        keys_dir = f"{self.root}/keys"
        if storage.list_names(spark, keys_dir, "batch=*"):
            # a batch that stopped before its commit may have left keys; they are not yet seen
            seen = spark.read.parquet(keys_dir).where(F.col("batch") <= self.state.last_batch())
            first = first.join(seen, ["__h1", "__h2"], "left_anti")
        passed, folder = first.select(*self.OUT), f"{self.root}/output/batch={batch_id}"
        passed.write.mode("overwrite").parquet(folder)
        # the keys of what was written, so the files are parsed and compared only once
        written = self._fingerprint(spark.read.schema(passed.schema).parquet(folder))
        written.select("__h1", "__h2").write.mode("overwrite").parquet(f"{keys_dir}/batch={batch_id}")
        self.state.commit(spark.createDataFrame([(batch_id,)], "batch bigint"), batch_id)

    def output(self) -> DataFrame:
        """Records passed by committed batches only."""
        last = self.state.last_batch()
        folder = f"{self.root}/output"
        if last < 0 or not storage.list_names(self.spark, folder, "batch=*"):
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in self.OUT[:-1]) + f", {schemas.ROW_NUMBER} bigint")
        return self.spark.read.parquet(folder).where(F.col("batch") <= last).select(*self.OUT)


# --- account upsert -------------------------------------------------------------------

UPSERT_COLUMNS = [
    "account_id",
    "valid_from",
    "customer_name",
    "account_status",
    "credit_limit",
    "current_balance",
    "open_date",
    "billing_cycle_start",
    "billing_cycle_end",
]


class AccountUpsertStream:
    """Current state per account; a record replaces it only if newer by (effective date, record number)."""

    SCHEMA = (
        "account_id string, valid_from date, record_no bigint, customer_name string, account_status string, "
        "credit_limit double, current_balance double, open_date date, billing_cycle_start int, billing_cycle_end int"
    )

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = BatchState(spark, state_root, self.SCHEMA)

    def __call__(self, paths: list[str], batch_id: int) -> None:
        if self.state.done(batch_id):
            return
        raw = read_csv_records(
            self.spark, paths, fields=schemas.ACCOUNT_FIELDS, optional_leading=schemas.OPTIONAL_ACCOUNT_FIELDS
        )
        typed = raw.select(
            "account_id",
            file_date("_source_file").alias("valid_from"),
            F.col(schemas.ROW_NUMBER).alias("record_no"),
            "customer_name",
            "account_status",
            parse_number("credit_limit").alias("credit_limit"),
            parse_number("current_balance").alias("current_balance"),
            parse_date("open_date").alias("open_date"),
            parse_rounded_int("billing_cycle_start").alias("billing_cycle_start"),
            parse_rounded_int("billing_cycle_end").alias("billing_cycle_end"),
        ).where(F.col("valid_from").isNotNull())
        merged = keep_last(self.state.read().unionByName(typed), ["account_id"], [F.col("valid_from"), F.col("record_no")])
        self.state.commit(merged, batch_id)

    def current(self) -> DataFrame:
        return self.state.read().select(*UPSERT_COLUMNS)


# --- late-record counts ---------------------------------------------------------------

class LateDropCounter:
    """Per event date: records accepted and records dropped as later than the watermark.

    Files count one after the other in arrival order, however many a batch has.  Before each
    file the watermark is the latest event date of all earlier files minus the allowed
    lateness; records with no parsable event date are dropped uncounted.
    """

    SCHEMA = "transaction_date date, accepted bigint, dropped_late bigint"

    def __init__(self, spark: SparkSession, state_root: str, lateness_days: int = 3):
        self.spark, self.lateness = spark, lateness_days
        self.state = BatchState(spark, state_root, self.SCHEMA)

    def __call__(self, paths: list[str], batch_id: int) -> None:
        if self.state.done(batch_id):
            return
        stored = self.state.meta().get("latest")
        latest = dt.date.fromisoformat(stored) if stored else None
        day = F.col("transaction_date")
        events = read_csv_records(self.spark, paths, fields=schemas.TRANSACTION_FIELDS).select(
            "_source_file", parse_date("transaction_date").alias("transaction_date")
        )
        per_file = events.where(day.isNotNull()).groupBy("_source_file", "transaction_date").count().checkpoint(eager=True)
        latest_of = dict(map(tuple, per_file.groupBy("_source_file").agg(F.max(day)).collect()))
        marks = {}
        for name in map(_name, paths):
            marks[name] = latest - dt.timedelta(days=self.lateness) if latest else None
            latest = max(filter(None, (latest, latest_of.get(name))), default=None)
        mark = F.create_map(*[x for name, m in marks.items() for x in (F.lit(name), F.lit(m).cast("date"))])[F.col("_source_file")]
        late = F.coalesce(day < mark, F.lit(False))
        new = per_file.select(
            "transaction_date", F.when(late, 0).otherwise(F.col("count")).alias("accepted"), F.when(late, F.col("count")).otherwise(0).alias("dropped_late")
        )
        counts = self.state.read().unionByName(new).groupBy("transaction_date").agg(
            F.sum("accepted").cast("bigint").alias("accepted"), F.sum("dropped_late").cast("bigint").alias("dropped_late")
        )
        self.state.commit(counts.coalesce(1), batch_id, {"latest": latest.isoformat() if latest else None})

    def counts(self) -> DataFrame:
        return self.state.read().where((F.col("accepted") > 0) | (F.col("dropped_late") > 0))
