"""Column lists of the delivered files and of the lake's tables."""

TRANSACTION_FIELDS = [
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_code",
    "merchant_name",
    "channel",
]

ACCOUNT_FIELDS = [
    "account_id",
    "customer_name",
    "account_status",
    "credit_limit",
    "current_balance",
    "open_date",
    "billing_cycle_start",
    "billing_cycle_end",
]

CODE_FIELDS = [
    "transaction_code",
    "description",
    "debit_credit_indicator",
    "transaction_type",
    "affects_balance",
]

# Expected header of each delivered entity, in file order.
EXPECTED_HEADERS = {
    "transactions": TRANSACTION_FIELDS,
    "accounts": ACCOUNT_FIELDS,
    "transaction_codes": CODE_FIELDS,
}

# Optional leading column some account files carry.
OPTIONAL_ACCOUNT_FIELDS = ["segment"]

LINEAGE = ["_source_file", "_ingested_at", "_pipeline_run_id"]
ROW_NUMBER = "_source_row_number"
PARTITION = "date"

SILVER_CODE_COLUMNS = CODE_FIELDS + LINEAGE

SILVER_ACCOUNT_COLUMNS = ACCOUNT_FIELDS + ["_record_valid_from"] + LINEAGE

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_code",
    "transaction_type",
    "merchant_name",
    "channel",
    "_signed_amount",
    "_is_resolvable",
] + LINEAGE + [PARTITION]

DAILY_SUMMARY_COLUMNS = [
    "transaction_date",
    "total_transactions",
    "total_signed_amount",
    "transactions_by_type",
    "online_transactions",
    "instore_transactions",
    "unresolvable_count",
    "_computed_at",
    "_pipeline_run_id",
    "_source_period_start",
    "_source_period_end",
]

WEEKLY_SUMMARY_COLUMNS = [
    "account_id",
    "week_start_date",
    "week_end_date",
    "total_purchases",
    "avg_purchase_amount",
    "total_payments",
    "total_fees",
    "total_interest",
    "closing_balance",
    "_computed_at",
    "_pipeline_run_id",
]

RUN_LOG_COLUMNS = [
    "run_id",
    "model",
    "layer",
    "target_date",
    "started_at",
    "completed_at",
    "status",
    "records_written",
    "error_message",
]


def _strings(names):
    from pyspark.sql.types import StringType, StructField

    return [StructField(n, StringType(), True) for n in names]


def bronze_schema(fields: list[str], partitioned: bool = True, optional_leading: list[str] | None = None):
    """The bronze table schema for an entity's payload fields."""
    from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

    cols = [StructField(ROW_NUMBER, LongType(), True)]
    cols += _strings((optional_leading or []) + fields)
    cols += _strings(["_source_file"])
    cols += [StructField("_ingested_at", TimestampType(), True)]
    cols += _strings(["_pipeline_run_id"])
    if partitioned:
        cols += [StructField(PARTITION, DateType(), True)]
    return StructType(cols)
