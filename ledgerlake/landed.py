"""The lake's layers computed directly over landed record tables.

``LandedTables`` wires a folder of record tables (``txn_records``,
``account_records``, ``code_records``, ``landing_files`` as Parquet) through
bronze and silver lazily, so every report is one Spark plan from the Parquet
scans to its result.  Nothing is materialized unless a caller asks for it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import silver
from ledgerlake.sources import records

# Reproducible stamps for report builds: a rerun over the same input gives
# identical rows.  Scheduled jobs pass their own run id and clock instead.
DEFAULT_RUN_ID = "ledgerlake-report"
DEFAULT_INSTANT = dt.datetime(2024, 4, 1, 0, 0, tzinfo=dt.timezone.utc)


class LandedTables:
    """Bronze and silver views over one folder of landed record tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        run_id: str = DEFAULT_RUN_ID,
        instant: dt.datetime = DEFAULT_INSTANT,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.run_id = run_id
        self.instant = instant

    def table(self, name: str) -> DataFrame:
        return records.read_table(self.spark, self.tables_dir, name)

    @property
    def txn_records(self) -> DataFrame:
        return self.table("txn_records")

    @property
    def account_records(self) -> DataFrame:
        return self.table("account_records")

    @property
    def code_records(self) -> DataFrame:
        return self.table("code_records")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return records.bronze_transactions(self.txn_records, self.run_id, self.instant)

    @cached_property
    def bronze_accounts(self) -> DataFrame:
        return records.bronze_accounts(self.account_records, self.run_id, self.instant)

    @cached_property
    def bronze_codes(self) -> DataFrame:
        return records.bronze_codes(self.code_records, self.run_id, self.instant)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.silver_transactions(self.bronze_transactions, self.bronze_codes)

    @cached_property
    def silver_transactions_numbered(self) -> DataFrame:
        """Silver transactions that also keep the bronze ``_source_row_number``."""
        return silver.silver_transactions(self.bronze_transactions, self.bronze_codes, keep_row_number=True)

    @cached_property
    def silver_accounts(self) -> DataFrame:
        return silver.silver_accounts(self.bronze_accounts)

    @cached_property
    def silver_codes(self) -> DataFrame:
        return silver.silver_transaction_codes(self.bronze_codes)
