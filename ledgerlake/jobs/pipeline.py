"""The lake's jobs: bronze loads, silver rebuilds, gold publishing, full builds,
backfills, incremental runs with a watermark, scheduled arrival runs and the
incremental weekly merge.

Jobs load many delivery dates with one scan and one partitioned write, then
move each ``date=`` directory into place on its own, so a large backfill is
a handful of Spark jobs rather than one job per day.  Every step appends a
row to the run log.  Only file names, dates and counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import schemas
from ledgerlake.jobs import weeks
from ledgerlake.jobs.lake import (
    Lake,
    append_record_file,
    log_entry,
    log_step,
    log_steps,
    read_partitioned,
    read_published,
    read_table,
    recover_lake,
    utc_now,
)
from ledgerlake.plans import gold, quality, silver
from ledgerlake.session import checkpoint_root
from ledgerlake.sinks import storage
from ledgerlake.sources.csv_files import headers_of, read_csv_records, with_lineage

FILE_DATE = re.compile(r"(\d{4}-\d{2}-\d{2})")

ENTITIES = {
    "transactions": {
        "fields": schemas.TRANSACTION_FIELDS,
        "optional": [],
        "table": "bronze_transactions",
        "model": "bronze_transactions",
    },
    "accounts": {
        "fields": schemas.ACCOUNT_FIELDS,
        "optional": schemas.OPTIONAL_ACCOUNT_FIELDS,
        "table": "bronze_accounts",
        "model": "bronze_accounts",
    },
}


def delivery_date(name: str) -> dt.date | None:
    """The date in a file's or partition's name; None without one."""
    m = FILE_DATE.search(name)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def landed_files(spark: SparkSession, lake: Lake, entity: str) -> dict[dt.date, list[str]]:
    """Landed CSV file names of an entity, grouped by the delivery date in their name."""
    out: dict[dt.date, list[str]] = {}
    for name in storage.list_names(spark, lake.landing, f"{entity}_*.csv"):
        d = delivery_date(name)
        if d is not None:
            out.setdefault(d, []).append(name)
    return out


def logged(spark, lake, run_id, model, layer, target_date, fn: Callable[[], int]) -> int:
    started = utc_now()
    try:
        n = fn()
    except Exception as exc:
        log_step(spark, lake, run_id, model, layer, target_date, started, utc_now(), "FAILED", error_message=f"{type(exc).__name__}: {exc}")
        raise
    log_step(spark, lake, run_id, model, layer, target_date, started, utc_now(), "SUCCESS", records_written=n)
    return n


# --- bronze ----------------------------------------------------------------

def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows; made by Spark itself, so that writing it starts no Python worker."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


_SCHEMAS: dict[str, StructType] = {}


def _schema_of(name: str, build: Callable[[], DataFrame]) -> StructType:
    """The columns of the plan ``build``, derived once."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = build().schema
    return StructType(list(_SCHEMAS[name].fields))


def _bronze_table(lake: Lake, entity: str) -> str:
    return getattr(lake, ENTITIES[entity]["table"])


def load_bronze_dates(
    spark: SparkSession,
    lake: Lake,
    entity: str,
    files_by_date: dict[dt.date, list[str]],
    run_id: str,
    ingested_at: dt.datetime | None = None,
) -> dict[dt.date, int]:
    """Land the given files into write-once ``date=`` partitions with one scan.

    Raises if any target partition exists, before anything is written.  The
    records are written once, partitioned by delivery date, to a hidden
    staging folder; each date's folder is then moved into place.  A date
    whose files are header-only gets an empty partition.  Returns rows per date.
    """
    table = _bronze_table(lake, entity)
    instant = ingested_at or utc_now()
    for d in sorted(files_by_date):
        leaf = storage.partition_path(table, schemas.PARTITION, d.isoformat())
        if storage.exists(spark, leaf):
            raise storage.TargetExists(f"{leaf} is written only once and is already there")
    if not files_by_date:
        return {}
    # A partition has an optional column only if one of its files does, so dates are written in up to two groups.
    wide = _dates_with_optional_columns(spark, lake, entity, files_by_date)
    counts: dict[dt.date, int] = {}
    for dates in ([d for d in files_by_date if d not in wide], [d for d in files_by_date if d in wide]):
        if dates:
            counts |= _load_date_group(spark, lake, entity, {d: files_by_date[d] for d in dates}, run_id, instant)
    return counts


def _dates_with_optional_columns(spark: SparkSession, lake: Lake, entity: str, files_by_date: dict[dt.date, list[str]]) -> set[dt.date]:
    optional = set(ENTITIES[entity]["optional"])
    if not optional:
        return set()
    headers = headers_of(spark, [lake.landing_file(n) for names in files_by_date.values() for n in names])
    return {delivery_date(path.rpartition("/")[2]) for header, paths in headers.items() if optional & set(header.split(",")) for path in paths}


def _load_date_group(
    spark: SparkSession, lake: Lake, entity: str, files_by_date: dict[dt.date, list[str]], run_id: str, instant: dt.datetime
) -> dict[dt.date, int]:
    """Write the files' records once, partitioned by date, check them, and move each date into place."""
    spec, table, dates = ENTITIES[entity], _bronze_table(lake, entity), sorted(files_by_date)
    paths = [lake.landing_file(n) for d in dates for n in files_by_date[d]]
    rows = _with_delivery_date(with_lineage(read_csv_records(spark, paths, spec["fields"], spec["optional"]), run_id, instant))
    staging = f"{table.rstrip('/')}/.load-{uuid.uuid4().hex[:12]}"
    try:
        ingested = storage.write_counted(rows, staging, partition_by=[schemas.PARTITION])
        counts = dict.fromkeys(dates, 0)
        if storage.list_names(spark, staging, f"{schemas.PARTITION}=*"):
            staged = spark.read.schema(rows.schema).parquet(staging)
            counts |= {r[0]: r[1] for r in staged.groupBy(schemas.PARTITION).count().collect()}
        storage.check_count(staging, sum(counts.values()), ingested)
        for d in dates:
            leaf = storage.partition_path(table, schemas.PARTITION, d.isoformat())
            src = storage.partition_path(staging, schemas.PARTITION, d.isoformat())
            if storage.exists(spark, src):
                storage.rename(spark, src, leaf)
            else:
                storage.write_once(_empty(spark, rows.drop(schemas.PARTITION).schema), leaf)
        return counts
    finally:
        storage.delete(spark, staging)


def _with_delivery_date(rows: DataFrame) -> DataFrame:
    """Add the partition column, the date in each record's own file name."""
    return rows.withColumn(schemas.PARTITION, F.to_date(F.regexp_extract("_source_file", r"(\d{4}-\d{2}-\d{2})", 1)))


def load_bronze_day(
    spark: SparkSession, lake: Lake, entity: str, target_date: dt.date, run_id: str, ingested_at: dt.datetime | None = None
) -> int:
    """Land every ``<entity>_<date>*.csv`` of one delivery date; no file is an error."""
    names = landed_files(spark, lake, entity).get(target_date, [])
    if not names:
        raise FileNotFoundError(f"nothing was delivered under {lake.landing_file(f'{entity}_{target_date.isoformat()}_*.csv')}")
    model = ENTITIES[entity]["model"]
    return logged(
        spark, lake, run_id, model, "bronze", target_date,
        lambda: load_bronze_dates(spark, lake, entity, {target_date: names}, run_id, ingested_at)[target_date],
    )


def add_files(
    spark: SparkSession, lake: Lake, entity: str, names: list[str], run_id: str, ingested_at: dt.datetime | None = None
) -> dict[str, int]:
    """Add landed files to the bronze partitions of their delivery dates; rows added per file.

    Partitions can hold files of other feeds already: their rows stay as they are.
    Missing partitions are created.  A file that bronze holds is not added again (its
    rows carry its name), and counts 0.  All files are read in one scan.  A file's rows lie
    in one part file, which one rename moves into its partition, so a stop leaves
    each file there in full or not at all.  Every added file is counted again in bronze.
    """
    table = _bronze_table(lake, entity)
    started, model = utc_now(), ENTITIES[entity]["model"]
    of_date: dict[dt.date, list[str]] = {}
    for name in names:
        of_date.setdefault(delivery_date(name), []).append(name)
    try:
        filled = sorted(_bronze_dates(spark, table) & set(of_date))
        there = set(_rows_of_files(spark, table, filled, names))
        new = [n for n in names if n not in there]
        if not new:
            return dict.fromkeys(names, 0)
        spec = ENTITIES[entity]
        records = read_csv_records(spark, [lake.landing_file(n) for n in new], spec["fields"], spec["optional"])
        rows = _with_delivery_date(with_lineage(records, run_id, ingested_at or utc_now()))
        staging = f"{table.rstrip('/')}/.add-{uuid.uuid4().hex[:12]}"
        try:
            written = storage.write_counted(rows, staging, partition_by=[schemas.PARTITION])
            staged = _rows_of_files(spark, staging, sorted(_bronze_dates(spark, staging)), new)
            storage.check_count(staging, sum(staged.values()), written)
            for d in sorted(of_date):
                leaf, src = (storage.partition_path(t, schemas.PARTITION, d.isoformat()) for t in (table, staging))
                storage.make_dir(spark, leaf)
                for part in storage.list_names(spark, src, "part-*"):
                    storage.rename(spark, f"{src}/{part}", f"{leaf}/{part}")
        finally:
            storage.delete(spark, staging)
        found = _rows_of_files(spark, table, sorted(of_date), new)
        for name in new:
            storage.check_count(f"{table}, from {name},", found.get(name, 0), staged.get(name, 0))
    except Exception as exc:
        log_step(spark, lake, run_id, model, "bronze", None, started, utc_now(), "FAILED", error_message=f"{type(exc).__name__}: {exc}")
        raise
    done = utc_now()
    counts = {n: staged.get(n, 0) for n in names}
    log_steps(
        spark,
        lake,
        [log_entry(run_id, model, "bronze", d, started, done, "SUCCESS", sum(counts[n] for n in group)) for d, group in sorted(of_date.items())],
    )
    return counts


def _rows_of_files(spark: SparkSession, table: str, dates: list[dt.date], names: list[str]) -> dict[str, int]:
    """Rows per source file, for those of ``names`` that the partitions of ``dates`` hold."""
    if not dates:
        return {}
    stored = spark.read.schema("_source_file string, date date").parquet(table).where(F.col(schemas.PARTITION).isin(dates))
    return {r[0]: r[1] for r in stored.where(F.col("_source_file").isin(names)).groupBy("_source_file").count().collect()}


def load_bronze_codes(spark: SparkSession, lake: Lake, run_id: str, ingested_at: dt.datetime | None = None, name: str = "transaction_codes.csv") -> int:
    """Land the undated code list once; a second load raises and leaves the first intact."""

    def run() -> int:
        path = lake.landing_file(name)
        records = read_csv_records(spark, [path], fields=schemas.CODE_FIELDS)
        if storage.current(spark, lake.bronze_codes) is not None:
            raise storage.TargetExists(f"{lake.bronze_codes} is written only once and is already there")
        return storage.publish(with_lineage(records, run_id, ingested_at or utc_now()), lake.bronze_codes)

    return logged(spark, lake, run_id, "bronze_transaction_codes", "bronze", None, run)


BRONZE_TXN_SCHEMA = schemas.bronze_schema(schemas.TRANSACTION_FIELDS)
BRONZE_ACCOUNT_SCHEMA = schemas.bronze_schema(schemas.ACCOUNT_FIELDS, optional_leading=schemas.OPTIONAL_ACCOUNT_FIELDS)


def bronze_transactions(spark: SparkSession, lake: Lake) -> DataFrame:
    found = read_partitioned(spark, lake.bronze_transactions, BRONZE_TXN_SCHEMA)
    return found if found is not None else _empty(spark, BRONZE_TXN_SCHEMA)


def bronze_accounts(spark: SparkSession, lake: Lake) -> DataFrame:
    found = read_partitioned(spark, lake.bronze_accounts, BRONZE_ACCOUNT_SCHEMA)
    return found if found is not None else _empty(spark, BRONZE_ACCOUNT_SCHEMA)


def bronze_codes(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = schemas.bronze_schema(schemas.CODE_FIELDS, partitioned=False)
    found = read_published(spark, lake.bronze_codes, schema)
    return found if found is not None else _empty(spark, schema)


# --- silver ----------------------------------------------------------------

def run_silver_static(spark: SparkSession, lake: Lake, run_id: str, on_violation: str = "raise") -> dict:
    """Rebuild silver codes and accounts from bronze, then check the code indicators.

    As in the layer's contract the check runs after the write, so a failing
    code list is still published; with ``on_violation='raise'`` the error
    follows.
    """
    codes_rows = logged(
        spark, lake, run_id, "silver_transaction_codes", "silver", None,
        lambda: storage.publish(silver.silver_transaction_codes(bronze_codes(spark, lake)), lake.silver_codes),
    )
    accounts_rows = logged(
        spark, lake, run_id, "silver_accounts", "silver", None,
        lambda: storage.publish(
            silver.silver_accounts(bronze_accounts(spark, lake)), lake.silver_accounts, partition_by=[ACCOUNT_VERSION]
        ),
    )
    violations = quality.indicator_violations(read_published(spark, lake.silver_codes)).first()["violations"]
    quality.enforce("silver_transaction_codes", violations, on_violation, "with invalid debit_credit_indicator")
    return {
        "codes_rows": codes_rows,
        "accounts_rows": accounts_rows,
        "indicator_violations": violations,
        "passed": violations == 0,
    }


ACCOUNT_VERSION = "_record_valid_from"


def silver_accounts(spark: SparkSession, lake: Lake) -> DataFrame:
    """The silver account history (stored with one folder per effective date)."""
    schema = _schema_of("silver_accounts", lambda: silver.silver_accounts(_empty(spark, BRONZE_ACCOUNT_SCHEMA)))
    found = read_published(spark, lake.silver_accounts, schema)
    return _empty(spark, schema) if found is None else found.select(*schemas.SILVER_ACCOUNT_COLUMNS)


def update_silver_accounts(spark: SparkSession, lake: Lake, run_id: str, restate: Iterable[dt.date] = ()) -> int:
    """Bring silver accounts up to date with bronze, one effective date at a time.

    Built are the dates that silver lacks, and those in ``restate``, whose
    bronze partition received more files; versions of other dates are never
    rewritten.  Each date's folder is written to a hidden staging folder, then
    moved into place on its own, so a stopped run leaves whole dates only and
    the next run completes the rest.
    """
    table = storage.current(spark, lake.silver_accounts)
    have = {delivery_date(n) for n in storage.list_names(spark, table, f"{ACCOUNT_VERSION}=*")} if table else set()
    landed = _bronze_dates(spark, lake.bronze_accounts)
    new_dates = sorted((landed - have) | (landed & set(restate)))
    if not new_dates:
        return 0

    def build() -> int:
        source = bronze_accounts(spark, lake).where(F.col(schemas.PARTITION).isin(new_dates))
        if table is None:
            return storage.publish(silver.silver_accounts(source), lake.silver_accounts, partition_by=[ACCOUNT_VERSION])
        staging = f"{table}/.add-{uuid.uuid4().hex[:12]}"
        try:
            written = storage.write_counted(silver.silver_accounts(source), staging, partition_by=[ACCOUNT_VERSION])
            for d in new_dates:
                name = f"{ACCOUNT_VERSION}={d.isoformat()}"
                storage.make_dir(spark, f"{staging}/{name}")  # stays empty for a date without records
                storage.swap_in(spark, f"{staging}/{name}", f"{table}/{name}")
        finally:
            storage.delete(spark, staging)
        return written

    return logged(spark, lake, run_id, "silver_accounts", "silver", None, build)


def _silver_schema(spark: SparkSession) -> StructType:
    """The silver transaction schema without ``date``."""

    def build() -> DataFrame:
        empty_codes = _empty(spark, schemas.bronze_schema(schemas.CODE_FIELDS, partitioned=False))
        return silver.silver_transactions(_empty(spark, BRONZE_TXN_SCHEMA), empty_codes).drop(schemas.PARTITION)

    return _schema_of("silver_transactions", build)


def run_silver_dates(
    spark: SparkSession, lake: Lake, dates: Iterable[dt.date], run_id: str, on_violation: str = "raise", staged: StagedSilver | None = None
) -> dict[dt.date, dict]:
    """Rebuild the silver partitions of ``dates`` and log each, or one failure for the whole job.

    With ``staged``, their rows are built already and are only moved into place.
    """
    started = utc_now()
    try:
        results = _build_silver_dates(spark, lake, dates, staged)
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        log_step(spark, lake, run_id, "silver_transactions", "silver", None, started, utc_now(), "FAILED", error_message=message)
        raise
    done = utc_now()
    log_steps(
        spark,
        lake,
        [log_entry(run_id, "silver_transactions", "silver", d, started, done, "SUCCESS", r["rows"]) for d, r in results.items()],
    )
    failing = {d: r["violations"] for d, r in results.items() if r["violations"]}
    if failing:
        total = sum(failing.values())
        quality.enforce("silver_transactions", total, on_violation, f"with NULL _signed_amount over {len(failing)} date(s)")
    return results


def _build_silver_dates(spark: SparkSession, lake: Lake, dates: Iterable[dt.date], staged: StagedSilver | None = None) -> dict[dt.date, dict]:
    """Rebuild the silver partitions of ``dates`` from bronze with one job, replacing only those.

    Each date's partition is swapped in on its own; a date without bronze
    rows gets an empty partition.  Returns rows and NULL signed amounts per date.
    """
    dates = sorted(set(dates))
    if not dates:
        return {}
    with nullcontext(staged) if staged else staged_silver(spark, lake, dates) as built:
        return {d: _place_silver_date(spark, lake, built, d) for d in dates}


@dataclass
class StagedSilver:
    """Silver rows and gold states of some dates in hidden folders, with rows and NULL signed amounts per date."""

    rows: str
    states: dict[str, str]
    stats: dict[dt.date, tuple[int, int]] = field(default_factory=dict)


@contextmanager
def staged_silver(spark: SparkSession, lake: Lake, dates: list[dt.date]) -> Iterator[StagedSilver]:
    """Build the silver rows of ``dates`` from bronze where readers do not look; what is not placed is dropped at the end."""
    source = bronze_transactions(spark, lake).where(F.col(schemas.PARTITION).isin(dates))
    rows = silver.silver_transactions(source, bronze_codes(spark, lake))
    name = f".build-{uuid.uuid4().hex[:12]}"
    staged = StagedSilver(f"{lake.silver_transactions.rstrip('/')}/{name}", {table: f"{table.rstrip('/')}/{name}" for table in _state_tables(lake)})
    try:
        obs = Observation()
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_signed_amount").isNull()).alias("bad"))
        observed.write.partitionBy(schemas.PARTITION).parquet(staged.rows)
        written = spark.read.schema(_silver_schema(spark).add(schemas.PARTITION, "date"))
        if len(dates) == 1:
            # One date: the counts observed during the write are that date's counts.
            staged.stats = {dates[0]: (int(obs.get["rows"]), int(obs.get["bad"]))}
        elif storage.list_names(spark, staged.rows, f"{schemas.PARTITION}=*"):
            bad = F.count_if(F.col("_signed_amount").isNull())
            counts = written.parquet(staged.rows).groupBy(schemas.PARTITION).agg(F.count(F.lit(1)), bad).collect()
            staged.stats = {r[0]: (r[1], r[2]) for r in counts}
        if staged.stats:
            for table, build in _state_tables(lake).items():
                build(written.parquet(staged.rows)).write.partitionBy(schemas.PARTITION).parquet(staged.states[table])
        yield staged
    finally:
        for folder in (staged.rows, *staged.states.values()):
            storage.delete(spark, folder)


@contextmanager
def _silver_ahead(spark: SparkSession, lake: Lake, dates: list[dt.date], run_id: str) -> Iterator[StagedSilver]:
    """Silver rows of several runs' dates, which each run then moves into place; a failed build is logged."""
    started = utc_now()
    with ExitStack() as stack:
        try:
            staged = stack.enter_context(staged_silver(spark, lake, dates))
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            log_step(spark, lake, run_id, "silver_transactions", "silver", None, started, utc_now(), "FAILED", error_message=message)
            raise
        yield staged


def _place_silver_date(spark: SparkSession, lake: Lake, staged: StagedSilver, d: dt.date) -> dict:
    """Swap one date's staged silver partition and gold states in."""
    leaf = storage.partition_path(lake.silver_transactions, schemas.PARTITION, d.isoformat())
    src = storage.partition_path(staged.rows, schemas.PARTITION, d.isoformat())
    # The date's gold states are moved aside before its silver changes and put back after,
    # so a stop in between leaves them missing (recomputed by gold), never stale.
    aside = [storage.set_aside(spark, storage.partition_path(t, schemas.PARTITION, d.isoformat())) for t in staged.states]
    if not storage.exists(spark, src):
        storage.write_counted(_empty(spark, _silver_schema(spark)), src)
    storage.swap_in(spark, src, leaf)
    for table, table_staging in staged.states.items():
        _place_state(spark, table_staging, table, d)
    for old in aside:
        if old is not None:
            storage.delete(spark, old)
    n, bad = staged.stats.get(d, (0, 0))
    return {"rows": n, "violations": bad}


def run_silver_day(spark: SparkSession, lake: Lake, target_date: dt.date, run_id: str, on_violation: str = "raise") -> DataFrame:
    """Rebuild one delivery date's silver partition and return its rows."""
    run_silver_dates(spark, lake, [target_date], run_id, on_violation)
    leaf = storage.partition_path(lake.silver_transactions, schemas.PARTITION, target_date.isoformat())
    return spark.read.schema(_silver_schema(spark)).parquet(leaf).withColumn(schemas.PARTITION, F.lit(target_date))


def silver_transactions(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = _silver_schema(spark).add(schemas.PARTITION, "date")
    found = read_partitioned(spark, lake.silver_transactions, schema)
    return found if found is not None else _empty(spark, schema)


# --- gold ------------------------------------------------------------------

GOLD_MODELS = ["gold_daily_summary", "gold_weekly_account_summary"]


def _state_tables(lake: Lake) -> dict:
    """Gold's kept states: table path -> builder from silver rows carrying ``date``."""
    return {
        lake.gold_daily_state: lambda rows: gold.daily_fine(rows, by=[schemas.PARTITION]),
    }


def _place_state(spark: SparkSession, staging: str, table: str, d: dt.date) -> None:
    """Move one date's staged state into place; a date without rows gets an empty folder."""
    leaf = storage.partition_path(table, schemas.PARTITION, d.isoformat())
    src = storage.partition_path(staging, schemas.PARTITION, d.isoformat())
    if storage.exists(spark, src):
        storage.rename(spark, src, leaf)
    else:
        storage.make_dir(spark, leaf)


def gold_state(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """One of gold's kept states over every silver delivery date.

    Silver rebuilds keep one small state partition per delivery date for
    each report.  Any delivery date whose state is missing (a new lake, or a
    rebuild stopped half way) is computed here from just those silver
    partitions, in one job.  Gold then reads the state, not all of silver.
    """
    build = _state_tables(lake)[table]
    silver_dates = sorted({d for d in (delivery_date(n) for n in storage.list_names(spark, lake.silver_transactions, f"{schemas.PARTITION}=*")) if d})
    have = {d for d in (delivery_date(n) for n in storage.list_names(spark, table, f"{schemas.PARTITION}=*")) if d}
    missing = [d for d in silver_dates if d not in have]
    if missing:
        staging = f"{table.rstrip('/')}/.fill-{uuid.uuid4().hex[:12]}"
        try:
            rows = silver_transactions(spark, lake).where(F.col(schemas.PARTITION).isin(missing))
            build(rows).write.partitionBy(schemas.PARTITION).parquet(staging)
            for d in missing:
                if not storage.exists(spark, storage.partition_path(table, schemas.PARTITION, d.isoformat())):
                    _place_state(spark, staging, table, d)
        finally:
            storage.delete(spark, staging)
    name = table.rpartition("/")[2]
    schema = _schema_of(name, lambda: build(_empty(spark, _silver_schema(spark).add(schemas.PARTITION, "date"))))
    if not silver_dates:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(table).where(F.col(schemas.PARTITION).isin(silver_dates))


def daily_state(spark: SparkSession, lake: Lake) -> DataFrame:
    """The daily summary's mergeable state over every silver delivery date."""
    return gold_state(spark, lake, lake.gold_daily_state)


def _report_stages(spark: SparkSession, lake: Lake, run_id: str, computed_at: dt.datetime, changed_only: bool, state: Future) -> dict:
    """Per report, a function that writes its next version unseen and returns the rows written and what makes them current."""

    def daily():
        return _stage_whole(spark, lambda: gold.daily_from_fine(gold.combine_fine(state.result()), run_id, computed_at), lake.gold_daily)

    def weekly():
        accounts = silver_accounts(spark, lake)
        change = weeks.find_change(weeks.current(spark, lake), state.result(), accounts, everything=not changed_only)
        rows = change.rows_of_weeks(silver_transactions(spark, lake))
        written = weeks.stage(lake, gold.weekly_account_summary(rows, accounts, run_id, computed_at), change)
        return written, lambda: weeks.promote(spark, lake, change)

    return {"gold_daily_summary": daily, "gold_weekly_account_summary": weekly}


def _stage_whole(spark: SparkSession, build: Callable[[], DataFrame], target: str) -> tuple[int, Callable[[], None]]:
    written, marker = storage.stage(build(), target)
    return written, lambda: storage.promote(spark, marker)


def run_gold(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    computed_at: dt.datetime | None = None,
    builders: dict | None = None,
    models: Iterable[str] = GOLD_MODELS,
    changed_only: bool = False,
) -> list[dict]:
    """Publish the daily, then the weekly report; stop at the first failure.

    Each report is written beside the published one and promoted only when
    finished; after a failure the published version stays.  ``models`` can name
    just one of them.  With ``changed_only``, the weekly report keeps all weeks that no
    delivery has touched since it was published.  Returns this run's log entries.
    """
    instant = computed_at or utc_now()
    entries = []
    started = utc_now()
    # The reports are written side by side and promoted in order.
    with ThreadPoolExecutor(len(GOLD_MODELS)) as writers:
        if builders:
            stages = {m: partial(_stage_whole, spark, *plan) for m, plan in builders.items()}
        else:
            stages = _report_stages(spark, lake, run_id, instant, changed_only, writers.submit(daily_state, spark, lake))
        staged = {m: writers.submit(stages[m]) for m in models}
    for model in models:
        try:
            n, promote = staged[model].result()
            promote()
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            log_step(spark, lake, run_id, model, "gold", None, started, utc_now(), "FAILED", error_message=message)
            entries.append({"run_id": run_id, "model": model, "layer": "gold", "status": "FAILED",
                            "records_written": None, "error_message": message[-500:].strip()})
            raise RuntimeError(f"{model} failed: {message[-500:]}") from exc
        log_step(spark, lake, run_id, model, "gold", None, started, utc_now(), "SUCCESS", records_written=n)
        entries.append({"run_id": run_id, "model": model, "layer": "gold", "status": "SUCCESS",
                        "records_written": n, "error_message": None})
    return entries


# --- whole-lake runs --------------------------------------------------------

def load_and_log(
    spark: SparkSession, lake: Lake, entity: str, files: dict[dt.date, list[str]], run_id: str, ingested_at: dt.datetime | None = None
) -> dict[dt.date, int]:
    """Load many dates at once, with a log row for each, or one for the whole load if it fails."""
    started, model = utc_now(), ENTITIES[entity]["model"]
    try:
        counts = load_bronze_dates(spark, lake, entity, files, run_id, ingested_at)
    except Exception as exc:
        log_step(spark, lake, run_id, model, "bronze", None, started, utc_now(), "FAILED", error_message=f"{type(exc).__name__}: {exc}")
        raise
    done = utc_now()
    log_steps(spark, lake, [log_entry(run_id, model, "bronze", d, started, done, "SUCCESS", n) for d, n in sorted(counts.items())])
    return counts


def full_lake_build(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    computed_at: dt.datetime | None = None,
    ingested_at: dt.datetime | None = None,
    dates_at_once: int | None = None,
) -> DataFrame:
    """Take every landed file through bronze, silver and gold; return the published daily report.

    A build that stopped can be run again: the code list and the delivery dates that it
    loaded stay as they are, and what it had only half written was never visible.
    Transaction files are loaded ``dates_at_once`` delivery dates at a time, oldest first
    (all at once by default); a stop loses no more than one such group.
    """
    recover_lake(spark, lake)
    instant = computed_at or utc_now()
    if storage.current(spark, lake.bronze_codes) is None:
        load_bronze_codes(spark, lake, run_id, ingested_at)
    for entity, size in (("accounts", None), ("transactions", dates_at_once)):
        loaded = _bronze_dates(spark, _bronze_table(lake, entity))
        files = {d: n for d, n in sorted(landed_files(spark, lake, entity).items()) if d not in loaded}
        dates = list(files)
        for i in range(0, len(dates), size or len(dates) or 1):
            load_and_log(spark, lake, entity, {d: files[d] for d in dates[i : i + (size or len(dates))]}, run_id, ingested_at)
    run_silver_static(spark, lake, run_id, on_violation="report")
    run_silver_dates(spark, lake, landed_files(spark, lake, "transactions"), run_id, on_violation="report")
    run_gold(spark, lake, run_id, instant)
    return read_published(spark, lake.gold_daily)


def bronze_dates(spark: SparkSession, lake: Lake, entity: str) -> set[dt.date]:
    """Delivery dates that have a bronze partition."""
    return _bronze_dates(spark, _bronze_table(lake, entity))


def _bronze_dates(spark: SparkSession, table: str) -> set[dt.date]:
    return {d for d in (delivery_date(n) for n in storage.list_names(spark, table, f"{schemas.PARTITION}=*")) if d}


def historical_backfill(
    spark: SparkSession,
    lake: Lake,
    start: dt.date,
    end: dt.date,
    run_id: str,
    computed_at: dt.datetime | None = None,
    ingested_at: dt.datetime | None = None,
) -> list[dict]:
    """Process delivery dates ``start``..``end`` (inclusive) end to end, resumably.

    Bronze partitions that already exist are skipped, so a failed attempt
    can simply be run again.  All missing files in the range are read in one
    scan per entity; silver partitions of the range are rebuilt in one job;
    silver accounts and gold are rebuilt once at the end.
    """
    recover_lake(spark, lake)
    if storage.current(spark, lake.bronze_codes) is None:
        load_bronze_codes(spark, lake, run_id, ingested_at)
    status = {}
    for entity in ("transactions", "accounts"):
        files = {d: n for d, n in landed_files(spark, lake, entity).items() if start <= d <= end}
        existing = _bronze_dates(spark, _bronze_table(lake, entity))
        todo = {d: n for d, n in files.items() if d not in existing}
        load_and_log(spark, lake, entity, todo, run_id, ingested_at)
        status[entity] = (set(files), set(todo))
    txn_files, txn_loaded = status["transactions"]
    run_silver_static(spark, lake, run_id, on_violation="report")
    run_silver_dates(spark, lake, txn_files, run_id, on_violation="report")
    run_gold(spark, lake, run_id, computed_at)
    counts = {
        entity: _partition_counts(spark, _bronze_table(lake, entity), start, end) for entity in ("transactions", "accounts")
    }
    out = []
    day = start
    while day <= end:
        state = "no_file" if day not in txn_files else ("loaded" if day in txn_loaded else "already_loaded")
        out.append(
            {
                "delivery_date": day,
                "transaction_rows": counts["transactions"].get(day, 0),
                "account_rows": counts["accounts"].get(day, 0),
                "status": state,
            }
        )
        day += dt.timedelta(days=1)
    return out


def _partition_counts(spark: SparkSession, table: str, start: dt.date, end: dt.date) -> dict[dt.date, int]:
    found = read_partitioned(spark, table)
    if found is None:
        return {}
    rows = found.where(F.col(schemas.PARTITION).between(start, end)).groupBy(schemas.PARTITION).count().collect()
    return {r[0]: r[1] for r in rows}


# --- incremental runs with a watermark ---------------------------------------

CONTROL_SCHEMA = "delivery_date date, transaction_rows bigint, run_order bigint, replayed boolean, run_id string"


def read_watermark(spark: SparkSession, lake: Lake, initial: dt.date | None = None) -> dt.date | None:
    """The stored watermark, or ``initial`` (by default the day before the first delivery)."""
    if storage.exists(spark, lake.watermark):
        return dt.date.fromisoformat(json.loads(storage.read_first_line(spark, lake.watermark))["watermark"])
    if initial is not None:
        return initial
    dates = landed_files(spark, lake, "transactions")
    return (min(dates) - dt.timedelta(days=1)) if dates else None


def _store_watermark(spark: SparkSession, lake: Lake, day: dt.date) -> None:
    """Replace the watermark record (a one-line JSON file) with a write and a rename."""
    record = json.dumps({"watermark": day.isoformat(), "set_at": utc_now().isoformat()})
    staged = f"{lake.watermark}.{uuid.uuid4().hex[:12]}.tmp"
    storage.write_text(spark, staged, record + "\n")
    storage.swap_in(spark, staged, lake.watermark)


def run_incremental(
    spark: SparkSession, lake: Lake, run_id: str, computed_at: dt.datetime | None = None, ingested_at: dt.datetime | None = None
) -> dt.date | None:
    """Process the earliest delivery date after the watermark that has a transaction file.

    Loads its transaction files, and the account files delivered up to then,
    into bronze unless already there (a replay never reloads), rebuilds that silver partition and silver
    accounts, republishes gold and only then advances the watermark and the
    control table.  Returns the processed date, or None when nothing is new.
    """
    done = _run_next_dates(spark, lake, run_id, computed_at, ingested_at, dates_at_once=1)
    return done[0] if done else None


def catch_up(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    computed_at: dt.datetime | None = None,
    ingested_at: dt.datetime | None = None,
    dates_at_once: int = 7,
) -> list[dt.date]:
    """Process every waiting delivery date, oldest first, each as :func:`run_incremental` does.

    The transaction files of ``dates_at_once`` dates are read with one scan, and their silver
    rows built with one job.  Each date still enters silver, gold, the control table
    and the watermark on its own, so a stop leaves the same state as between two runs.
    """
    done: list[dt.date] = []
    while dates := _run_next_dates(spark, lake, run_id, computed_at, ingested_at, dates_at_once):
        done += dates
    return done


def _run_next_dates(
    spark: SparkSession, lake: Lake, run_id: str, computed_at: dt.datetime | None, ingested_at: dt.datetime | None, dates_at_once: int
) -> list[dt.date]:
    """Process the next ``dates_at_once`` delivery dates one after the other; returns them."""
    recover_lake(spark, lake)
    mark = read_watermark(spark, lake)
    txn_files = landed_files(spark, lake, "transactions")
    pending = sorted(d for d in txn_files if mark is None or d > mark)
    days = pending[:dates_at_once]
    if not days:
        return []
    if storage.current(spark, lake.bronze_codes) is None:
        load_bronze_codes(spark, lake, run_id, ingested_at)
    there = _bronze_dates(spark, lake.bronze_transactions)
    bronze_rows = _partition_counts(spark, lake.bronze_transactions, days[0], days[-1]) if there.intersection(days) else {}
    if missing := {d: txn_files[d] for d in days if d not in there}:
        bronze_rows |= load_and_log(spark, lake, "transactions", missing, run_id, ingested_at)
    account_files = landed_files(spark, lake, "accounts")
    with _silver_ahead(spark, lake, days, run_id) as staged:
        for day in days:
            # Account files come on days of their own, too: those up to this date belong to this run, and those
            # after the last transaction delivery to the last one.
            loaded = _bronze_dates(spark, lake.bronze_accounts)
            due = {d: n for d, n in account_files.items() if d not in loaded and (d <= day or day == pending[-1])}
            if due:
                load_and_log(spark, lake, "accounts", due, run_id, ingested_at)
            run_silver_dates(spark, lake, [day], run_id, on_violation="report", staged=staged)
            update_silver_accounts(spark, lake, run_id)
            run_gold(spark, lake, run_id, computed_at, changed_only=True)
            _record_processed(spark, lake, run_id, day, bronze_rows.get(day, 0))
    return days


def _record_processed(spark: SparkSession, lake: Lake, run_id: str, day: dt.date, bronze_rows: int) -> None:
    """Write a date's row of the control table, then advance the watermark to it."""
    record = f"{lake.processed_dates}/{day}.json"
    replayed = storage.exists(spark, record)
    if replayed:
        order = json.loads(storage.read_first_line(spark, record))["run_order"]
    else:
        order = len(storage.list_names(spark, lake.processed_dates, "*.json")) + 1
    row = {"delivery_date": day, "transaction_rows": bronze_rows, "run_order": order, "replayed": replayed, "run_id": run_id}
    append_record_file(spark, lake.processed_dates, str(day), [row])
    _store_watermark(spark, lake, day)


def reset_watermark(spark: SparkSession, lake: Lake, reset_date: dt.date, confirm: bool = False) -> None:
    """Move the watermark back to ``reset_date``; refuses without explicit confirmation."""
    if not confirm:
        raise PermissionError("resetting the watermark needs confirm=True")
    _store_watermark(spark, lake, reset_date)


def processed_dates(spark: SparkSession, lake: Lake) -> DataFrame:
    """The control table: one row per processed delivery date."""
    if not storage.exists(spark, lake.processed_dates):
        return spark.createDataFrame([], CONTROL_SCHEMA)
    return spark.read.schema(CONTROL_SCHEMA).json(lake.processed_dates)


# --- scheduled arrival runs ---------------------------------------------------

LOADED_SCHEMA = "file_name string, run_date date, delivery_date date, late boolean"
LOADED_TYPES = {"file_name": pa.string(), "run_date": pa.date32(), "delivery_date": pa.date32(), "late": pa.bool_()}


def scheduled_run(
    spark: SparkSession,
    lake: Lake,
    run_at: dt.datetime,
    arrivals: DataFrame,
    run_id: str,
    first_run_on_or_after: Callable[[dt.date], dt.date] | None = None,
    computed_at: dt.datetime | None = None,
) -> list[str]:
    """Load every file that arrived by ``run_at`` and no earlier run loaded; restate what it touches.

    ``arrivals`` lists landed files with ``file_name``, ``entity`` and
    ``arrived_at``.  New transaction files go to their own delivery date's
    partition (added beside files already there), that date's silver
    partition is rebuilt, silver accounts are extended when account files
    came in, and gold is republished if anything was loaded.  Returns the
    names loaded by this run.
    """
    return scheduled_runs(spark, lake, [run_at], arrivals, run_id, first_run_on_or_after, computed_at)[0]


def scheduled_runs(
    spark: SparkSession,
    lake: Lake,
    run_times: list[dt.datetime],
    arrivals: DataFrame,
    run_id: str,
    first_run_on_or_after: Callable[[dt.date], dt.date] | None = None,
    computed_at: dt.datetime | None = None,
    runs_at_once: int = 7,
) -> list[list[str]]:
    """Make up for the runs due at ``run_times``, oldest first, each as :func:`scheduled_run` does.

    The transaction files of up to ``runs_at_once`` runs are read with one scan, and their
    silver rows built with one job.  A run that brings the code list, or more files for a
    delivery date of the runs before it, starts anew, so each run restates its dates on its own.
    Gold is published after every run that has files.  Returns the names loaded by each run.
    """
    recover_lake(spark, lake)
    run_times = sorted(run_times)
    new = _files_of_runs(spark, lake, run_times, arrivals)
    for group in _runs_together(new, runs_at_once):
        for name in [n for n, entity in new[group[0]] if entity == "transaction_codes"][:1]:
            if storage.current(spark, lake.bronze_codes) is None:
                load_bronze_codes(spark, lake, run_id, name=name)
        touched = {i: {entity: _by_delivery_date(new[i], entity) for entity in ENTITIES} for i in group}
        names = [n for i in group for of_date in touched[i]["transactions"].values() for n in of_date]
        if names:
            add_files(spark, lake, "transactions", names, run_id)
        dates = sorted({d for i in group for d in touched[i]["transactions"]})
        with _silver_ahead(spark, lake, dates, run_id) if dates else nullcontext() as staged:
            for i in group:
                _finish_scheduled_run(spark, lake, touched[i], run_id, computed_at, staged)
                _record_loaded(spark, lake, new[i], run_times[i].date(), first_run_on_or_after)
    return [[n for n, _ in files] for files in new]


def _files_of_runs(spark: SparkSession, lake: Lake, run_times: list[dt.datetime], arrivals: DataFrame) -> list[list[tuple[str, str]]]:
    """Per run, name and entity of the files that arrived by then and that no run before it loads."""
    arrived_at = F.col("arrived_at")
    missed = F.size(F.filter(F.array(*[F.lit(t) for t in run_times]), lambda t: t < arrived_at))
    arrived = arrivals.where(arrived_at <= F.lit(run_times[-1])).select("file_name", "entity", missed.alias("run"))
    loaded = read_table(spark, lake.loaded_files)
    if loaded is not None:
        arrived = arrived.join(loaded.select("file_name"), "file_name", "left_anti")
    new: list[list[tuple[str, str]]] = [[] for _ in run_times]
    run_of: dict[str, int] = {}
    for run, name, entity in sorted((r["run"], r["file_name"], r["entity"]) for r in arrived.collect()):
        if run_of.setdefault(name, run) == run:
            new[run].append((name, entity))
    return new


def _by_delivery_date(files: list[tuple[str, str]], entity: str) -> dict[dt.date, list[str]]:
    out: dict[dt.date, list[str]] = {}
    for name, of in files:
        d = delivery_date(name)
        if of == entity and d is not None:
            out.setdefault(d, []).append(name)
    return out


def _runs_together(new: list[list[tuple[str, str]]], runs_at_once: int) -> list[list[int]]:
    """Runs that have files, in groups whose transaction files can be read together."""
    groups: list[list[int]] = []
    dates: set[dt.date] = set()
    for i, files in enumerate(new):
        own = set(_by_delivery_date(files, "transactions"))
        if files:
            if not groups or len(groups[-1]) == runs_at_once or own & dates or any(entity == "transaction_codes" for _, entity in files):
                groups.append([])
                dates = set()
            groups[-1].append(i)
            dates |= own
    return groups


def _finish_scheduled_run(
    spark: SparkSession, lake: Lake, touched: dict[str, dict], run_id: str, computed_at: dt.datetime | None, staged: StagedSilver | None
) -> None:
    """Bring account bronze, silver and gold up to date with one run's files."""
    if touched["accounts"]:
        add_files(spark, lake, "accounts", [n for group in touched["accounts"].values() for n in group], run_id)
    if touched["transactions"]:
        run_silver_dates(spark, lake, touched["transactions"], run_id, on_violation="report", staged=staged)
    if touched["accounts"]:
        update_silver_accounts(spark, lake, run_id, restate=touched["accounts"])
    run_gold(spark, lake, run_id, computed_at, changed_only=True)


def _record_loaded(
    spark: SparkSession, lake: Lake, files: list[tuple[str, str]], run_date: dt.date, first_run_on_or_after: Callable[[dt.date], dt.date] | None
) -> None:
    """Note the run that loaded the files; an Arrow table needs no Python worker."""
    rows = []
    for name, _ in files:
        d = delivery_date(name)
        first = first_run_on_or_after(d) if (first_run_on_or_after and d) else d
        rows.append((name, run_date, d, bool(d is not None and first is not None and run_date > first)))
    columns = zip(*rows)
    table = pa.table({name: pa.array(next(columns), kind) for name, kind in LOADED_TYPES.items()})
    storage.append(spark.createDataFrame(table).coalesce(1), lake.loaded_files)


def loaded_files(spark: SparkSession, lake: Lake) -> DataFrame:
    found = read_table(spark, lake.loaded_files)
    return found if found is not None else spark.createDataFrame([], LOADED_SCHEMA)


# --- incremental weekly report ----------------------------------------------------

def merge_weekly_report(spark: SparkSession, lake: Lake, run_id: str, computed_at: dt.datetime | None = None) -> int:
    """Recompute and upsert only the account-weeks that deliveries since the last publish affect.

    Affected: every account-week with a resolvable row of a changed delivery date, and
    every published week of an account that ends on or after a changed version of
    the account.  Those rows are rebuilt from all their silver data and replace
    their old rows; every other row keeps its values and stamps.  Only weeks with an
    affected row are read and written.  Returns the rows written.
    """
    instant = computed_at or utc_now()
    checkpoint_root(spark)

    def merge() -> int:
        accounts = silver_accounts(spark, lake)
        change = weeks.find_change(weeks.current(spark, lake), daily_state(spark, lake), accounts)
        rows = change.rows_of_weeks(silver_transactions(spark, lake)).withColumn("__week", gold.week_start(F.col("transaction_date")))
        published = weeks.weekly_report(spark, lake, change.weeks)
        week = F.col("week_start_date").alias("__week")
        versions = accounts.where(F.col(ACCOUNT_VERSION).isin(change.accounts)).groupBy("account_id").agg(F.min(ACCOUNT_VERSION).alias("__from"))
        rebalanced = published.join(versions, "account_id").where(F.col("week_end_date") >= F.col("__from"))
        # a delivery date that was rebuilt may have lost rows, so all that its weeks held is affected
        restated = published.where(weeks.week_name(F.col("week_start_date")).isin(sorted(change.restated_weeks)))
        delivered = rows.where(F.col(schemas.PARTITION).isin(change.deliveries) & F.col("_is_resolvable")).select("account_id", "__week")
        affected = delivered.union(rebalanced.select("account_id", week)).union(restated.select("account_id", week)).distinct()
        affected = affected.withColumnsRenamed({"account_id": "__account", "__week": "__affected"}).checkpoint()

        def is_affected(week_column: str) -> Column:
            return (F.col("account_id") == F.col("__account")) & F.col(week_column).eqNullSafe(F.col("__affected"))

        scope = rows.join(affected, is_affected("__week"), "left_semi")
        histories = accounts.join(affected, F.col("account_id") == F.col("__account"), "left_semi")
        fresh = gold.weekly_account_summary(scope, histories, run_id, instant)
        kept = published.join(affected, is_affected("week_start_date"), "left_anti")
        written = weeks.stage(lake, kept.unionByName(fresh), change)
        weeks.promote(spark, lake, change)
        return written

    return logged(spark, lake, run_id, "gold_weekly_account_summary", "gold", None, merge)


# --- quarantine ---------------------------------------------------------------------

def run_quarantine(spark: SparkSession, lake: Lake, run_id: str) -> dict:
    """Split silver into a clean table and a quarantine table with reasons, both published whole.

    Reasons are derived per bronze record with a broadcast per-code summary,
    then the clean silver rows are those of records without any reason
    (a left-anti join on the record key).  Clean plus quarantined records
    equal all records.
    """
    bronze = bronze_transactions(spark, lake)
    codes = bronze_codes(spark, lake)
    bad = quality.quarantine_bad_transactions(bronze, codes)
    q_rows = storage.publish(bad, lake.quarantine)
    keys = read_published(spark, lake.quarantine).select("_source_file", schemas.ROW_NUMBER)
    numbered = silver.silver_transactions(bronze, codes, keep_row_number=True)
    clean = numbered.join(keys, ["_source_file", schemas.ROW_NUMBER], "left_anti").drop(schemas.ROW_NUMBER)
    c_rows = storage.publish(clean, lake.silver_clean, partition_by=[schemas.PARTITION])
    log_steps(
        spark,
        lake,
        [
            log_entry(run_id, "quarantine_bad_transactions", "silver", None, utc_now(), utc_now(), "SUCCESS", q_rows),
            log_entry(run_id, "silver_transactions_clean", "silver", None, utc_now(), utc_now(), "SUCCESS", c_rows),
        ],
    )
    return {"quarantined_records": q_rows, "clean_rows": c_rows}
