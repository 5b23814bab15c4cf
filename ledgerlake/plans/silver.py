"""Silver layer: typed, enriched tables built from bronze.

* codes: the code list with a strictly parsed ``affects_balance`` flag;
* accounts: a versioned account history, one version per account and
  effective date (the date in the delivery file's name), the last record of
  a file winning;
* transactions: every bronze record typed, looked up against the bronze code
  list, signed and flagged when its code is unknown.

Silver keeps the lineage columns of the bronze rows it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import file_date, parse_amount, parse_date, parse_number, parse_rounded_int, parse_strict_bool
from ledgerlake.operators.basic import keep_last


def silver_transaction_codes(bronze_codes: DataFrame) -> DataFrame:
    """Codes passed through; ``affects_balance`` is true/false in any case, else NULL."""
    return bronze_codes.select(
        "transaction_code",
        "description",
        "debit_credit_indicator",
        "transaction_type",
        parse_strict_bool("affects_balance").alias("affects_balance"),
        *schemas.LINEAGE,
    )


def silver_accounts(bronze_accounts: DataFrame) -> DataFrame:
    """Typed account versions keyed by ``(account_id, _record_valid_from)``.

    An unchanged account delivered again is still a new version.  Values
    that fail to parse become NULL; ``segment`` and other extra columns drop.
    """
    dated = bronze_accounts.withColumn("_record_valid_from", file_date("_source_file"))
    latest = keep_last(
        dated,
        ["account_id", "_record_valid_from"],
        [F.col(schemas.ROW_NUMBER), F.col("_source_file")],
    )
    return latest.select(
        "account_id",
        "customer_name",
        "account_status",
        parse_number("credit_limit").alias("credit_limit"),
        parse_number("current_balance").alias("current_balance"),
        parse_date("open_date").alias("open_date"),
        parse_rounded_int("billing_cycle_start").alias("billing_cycle_start"),
        parse_rounded_int("billing_cycle_end").alias("billing_cycle_end"),
        "_record_valid_from",
        *schemas.LINEAGE,
    )


def code_lookup(bronze_codes: DataFrame) -> DataFrame:
    """The columns of the bronze code list that transactions look up; Spark broadcasts its file when it is small."""
    return bronze_codes.select(
        F.col("transaction_code").alias("__code"),
        F.col("debit_credit_indicator").alias("__indicator"),
        F.col("transaction_type").alias("__type"),
    )


def silver_transactions(
    bronze_transactions: DataFrame, bronze_codes: DataFrame, keep_row_number: bool = False
) -> DataFrame:
    """Typed and signed transactions, one row per bronze row and matching code row.

    The lookup is an exact left join on the code text, so a code listed
    twice doubles its transactions and an unknown code keeps one row with
    NULL code fields.  Credits are positive and debits negative; any other
    indicator leaves the signed amount NULL.  Nothing is dropped.  With
    ``keep_row_number`` the bronze ``_source_row_number`` is kept as well.
    """
    codes = code_lookup(bronze_codes)
    joined = bronze_transactions.join(codes, bronze_transactions["transaction_code"] == codes["__code"], "left")
    amount = parse_amount("amount")
    indicator = F.col("__indicator")
    return joined.select(
        "transaction_id",
        "account_id",
        parse_date("transaction_date").alias("transaction_date"),
        amount.alias("amount"),
        "transaction_code",
        F.col("__type").alias("transaction_type"),
        "merchant_name",
        "channel",
        F.when(indicator == "CR", amount).when(indicator == "DR", -amount).alias("_signed_amount"),
        F.col("__code").isNotNull().alias("_is_resolvable"),
        *schemas.LINEAGE,
        schemas.PARTITION,
        *([schemas.ROW_NUMBER] if keep_row_number else []),
    )
