"""Ready-to-run reports over a folder of landed record tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Reports stamp the reproducible run id and instant of
:mod:`ledgerlake.landed`, so two runs over the same input give equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import delivery_date_of, feed_of, normalize_name
from ledgerlake.jobs.lake import read_published
from ledgerlake.landed import LandedTables
from ledgerlake.operators import sketches
from ledgerlake.plans import accounts, activity, delivery, gold, links, models, quality, silver
from ledgerlake.session import scratch_dir
from ledgerlake.sinks import storage
from ledgerlake.sources import records


def silver_transaction_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed code list."""
    return LandedTables(spark, tables_dir).silver_codes


def silver_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned account history."""
    return LandedTables(spark, tables_dir).silver_accounts


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction typed, looked up, signed and flagged."""
    return LandedTables(spark, tables_dir).silver_transactions


def gold_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary per transaction date."""
    t = LandedTables(spark, tables_dir)
    return gold.daily_summary(t.silver_transactions, t.run_id, t.instant)


def gold_weekly_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly account summary with closing balances."""
    t = LandedTables(spark, tables_dir)
    return gold.weekly_account_summary(t.silver_transactions, t.silver_accounts, t.run_id, t.instant)


def gold_daily_summary_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary split by sending feed, partner feeds included, as published."""
    t = LandedTables(spark, tables_dir)
    partners = records.bronze_transactions(t.table("partner_txn_records"), t.run_id, t.instant)
    rows = silver.silver_transactions(t.bronze_transactions.unionByName(partners), t.bronze_codes)
    by_feed = rows.withColumn("feed", feed_of("_source_file"))
    target = scratch_dir(spark, "gold_daily_summary_by_feed")
    storage.publish(gold.daily_summary(by_feed, t.run_id, t.instant, by=["feed"]), target)
    return read_published(spark, target)


# --- account history -------------------------------------------------------

def credit_utilization_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilization of each account's current version."""
    return accounts.credit_utilization_snapshot(LandedTables(spark, tables_dir).silver_accounts)


def account_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status moves between consecutive versions."""
    return accounts.account_status_transitions(LandedTables(spark, tables_dir).silver_accounts)


def account_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed fields per version."""
    return accounts.account_version_changes(LandedTables(spark, tables_dir).silver_accounts)


def account_version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions as validity intervals."""
    return accounts.account_version_intervals(LandedTables(spark, tables_dir).silver_accounts)


def point_in_time_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account state as of the default reporting date."""
    return accounts.point_in_time_balances(LandedTables(spark, tables_dir).silver_accounts)


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits and balances per normalized holder name."""
    return accounts.customer_exposure(LandedTables(spark, tables_dir).silver_accounts)


def account_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts repeated within one account file."""
    return accounts.account_record_conflicts(LandedTables(spark, tables_dir).account_records)


def account_activation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from opening to first transaction for recently opened accounts."""
    t = LandedTables(spark, tables_dir)
    return accounts.account_activation_lag(t.silver_accounts, t.silver_transactions)


def average_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily balance per account and month."""
    return accounts.average_daily_balances(LandedTables(spark, tables_dir).silver_accounts)


def delinquency_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delinquent share by opening month and age."""
    return accounts.delinquency_vintages(LandedTables(spark, tables_dir).silver_accounts)


# --- transaction activity --------------------------------------------------

def common_point_of_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose customers often file chargebacks soon after."""
    return activity.common_point_of_purchase(LandedTables(spark, tables_dir).silver_transactions)


def account_running_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running net per account."""
    return activity.account_running_net(LandedTables(spark, tables_dir).silver_transactions)


def account_inactivity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest idle run per account."""
    return activity.account_inactivity_gaps(LandedTables(spark, tables_dir).silver_transactions)


def account_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime activity per account."""
    return activity.account_activity_profile(LandedTables(spark, tables_dir).silver_transactions)


def rolling_7day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day volume per date."""
    return activity.rolling_7day_volume(LandedTables(spark, tables_dir).silver_transactions)


def type_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly type and channel rollup."""
    return activity.type_channel_rollup(LandedTables(spark, tables_dir).silver_transactions)


def merchant_monthly_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten merchants by purchase spend per month."""
    return activity.merchant_monthly_top10(LandedTables(spark, tables_dir).silver_transactions)


def merchant_refund_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded share of purchase value per merchant."""
    return activity.merchant_refund_ratio(LandedTables(spark, tables_dir).silver_transactions)


def monthly_fee_interest_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fee and interest income."""
    return activity.monthly_fee_interest_income(LandedTables(spark, tables_dir).silver_transactions)


def merchant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant spellings differing only in case or white space."""
    return activity.merchant_name_variants(LandedTables(spark, tables_dir).txn_records)


def daily_summary_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each day's figures get restated."""
    return activity.daily_summary_restatements(LandedTables(spark, tables_dir).silver_transactions)


def monthly_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per account with opening and closing balances."""
    t = LandedTables(spark, tables_dir)
    return activity.monthly_account_statement(t.silver_transactions, t.silver_accounts)


def weekly_balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly balance movement against net flow."""
    t = LandedTables(spark, tables_dir)
    return activity.weekly_balance_reconciliation(t.silver_transactions, t.silver_accounts)


def statement_cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per billing statement."""
    t = LandedTables(spark, tables_dir)
    return activity.statement_cycle_summary(t.silver_transactions, t.silver_accounts)


def transactions_with_account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with the account version in force."""
    t = LandedTables(spark, tables_dir)
    return activity.transactions_with_account_state(t.silver_transactions, t.silver_accounts)


# --- data quality ----------------------------------------------------------

def _transaction_delivery_dates(t: LandedTables) -> DataFrame:
    return (
        t.landing_files.where(F.col("entity") == "transactions")
        .select(delivery_date_of("file_name").alias("delivery_date"))
        .distinct()
    )


def silver_fanout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze against silver row counts per delivery date."""
    t = LandedTables(spark, tables_dir)
    return quality.silver_fanout_check(
        t.bronze_transactions, t.silver_transactions, t.bronze_codes, _transaction_delivery_dates(t)
    )


def code_list_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes defined more than once."""
    return quality.code_list_conflicts(LandedTables(spark, tables_dir).bronze_codes)


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered in more than one record."""
    return quality.duplicate_transaction_ids(LandedTables(spark, tables_dir).txn_records)


def late_transactions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of transaction dates behind delivery dates."""
    return quality.late_transactions_report(LandedTables(spark, tables_dir).txn_records)


def unresolved_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that match no code-list entry."""
    t = LandedTables(spark, tables_dir)
    return quality.unresolved_codes_report(t.txn_records, t.code_records)


def orphan_account_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with transactions but no account record."""
    t = LandedTables(spark, tables_dir)
    return quality.orphan_account_transactions(t.txn_records, t.account_records)


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores per delivered transaction file."""
    t = LandedTables(spark, tables_dir)
    files = t.landing_files.where(F.col("entity") == "transactions").select("file_name")
    return quality.data_quality_scorecard(t.txn_records, t.code_records, files)


def deduplicated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent copies collapsed to their first delivery."""
    return quality.deduplicated_transactions(LandedTables(spark, tables_dir).silver_transactions_numbered)


def quarantine_bad_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be typed, signed or resolved, with reasons."""
    t = LandedTables(spark, tables_dir)
    return quality.quarantine_bad_transactions(t.bronze_transactions, t.bronze_codes)


# --- deliveries ------------------------------------------------------------

def file_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and header-only transaction files per feed and day."""
    t = LandedTables(spark, tables_dir)
    return delivery.file_delivery_gaps(t.landing_files, t.txn_records)


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files overtaken by later-dated files."""
    return delivery.late_file_arrivals(LandedTables(spark, tables_dir).landing_files)


def header_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed headers against expected columns."""
    return delivery.header_drift_check(LandedTables(spark, tables_dir).landing_files)


# --- approximate, sampled and learned --------------------------------------

def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active accounts per transaction date (1% relative error)."""
    s = LandedTables(spark, tables_dir).silver_transactions
    return (
        s.where(F.col("_is_resolvable") & F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(sketches.approx_distinct(F.col("account_id"), 0.01).alias("active_accounts"))
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of parsed amounts per transaction type."""
    s = LandedTables(spark, tables_dir).silver_transactions
    finite = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    q = sketches.approx_quantiles(F.col("amount"), [0.5, 0.9, 0.99], rank_error=0.001)
    return (
        s.where(F.col("_is_resolvable") & finite)
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select("transaction_type", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
    )


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants holding at least one percent of purchase records, counted in one pass."""
    s = LandedTables(spark, tables_dir).silver_transactions
    purchases = s.where(F.col("_is_resolvable") & (F.col("transaction_type") == "PURCHASE")).select(
        normalize_name(F.col("merchant_name")).alias("merchant")
    )
    purchases = purchases.where(F.col("merchant").isNotNull() & (F.col("merchant") != ""))
    hits = sketches.heavy_hitters(purchases, "merchant", min_share=0.01)
    return hits.select(F.col("item").alias("merchant"), F.col("estimate").alias("estimated_rows"))


AUDIT_SAMPLE_RATE = 0.01
AUDIT_SAMPLE_SEED = 20240101


def stratified_sample_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the records of every delivery file."""
    records = LandedTables(spark, tables_dir).txn_records
    sample = sketches.bernoulli_sample(records, ["delivery_file", "record_no"], AUDIT_SAMPLE_RATE, AUDIT_SAMPLE_SEED)
    return sample.dropDuplicates(["delivery_file", "record_no"])


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked through a shared holder name or a shared transaction id."""
    t = LandedTables(spark, tables_dir)
    return links.linked_account_groups(t.account_records, t.txn_records)


def delinquency_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelled risk that each account's next version is delinquent or suspended."""
    t = LandedTables(spark, tables_dir)
    return models.delinquency_risk_scores(t.silver_transactions, t.silver_accounts)


def spending_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-days with unusual purchase spend."""
    return models.spending_anomaly_flags(LandedTables(spark, tables_dir).silver_transactions)
