"""Data-quality reports and checks over deliveries, bronze and silver.

Checks return violation counts as DataFrames; :func:`enforce` turns a count
into an error when the caller asks for it.  Reports that need the code list
broadcast it behind a size check; everything else aggregates with map-side
combining before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import delivery_date_of, parse_amount, parse_date
from ledgerlake.operators.basic import bounded_broadcast

CODE_LIST_ROWS = 100_000
KNOWN_CHANNELS = ["ONLINE", "IN_STORE", "PHONE", "ATM"]


class CheckFailed(AssertionError):
    """A data-quality check found violations."""


def enforce(name: str, violations: int, on_violation: str = "raise", detail: str = "") -> int:
    """Raise :class:`CheckFailed` for a non-zero count unless reporting is asked for."""
    if on_violation not in ("raise", "report"):
        raise ValueError(f"on_violation must be 'raise' or 'report', not {on_violation!r}")
    if violations and on_violation == "raise":
        raise CheckFailed(f"{name}: {violations} row(s) {detail}".strip())
    return violations


def code_multiplicity(codes: DataFrame) -> DataFrame:
    """Entries per exact code text in the code list (small; broadcast when bounded)."""
    counts = codes.groupBy(F.col("transaction_code").alias("__code")).agg(F.count(F.lit(1)).alias("__entries"))
    return bounded_broadcast(counts, CODE_LIST_ROWS)


def indicator_violations(silver_codes: DataFrame) -> DataFrame:
    """Code rows whose indicator is present but not exactly DR or CR (one count)."""
    ind = F.col("debit_credit_indicator")
    return silver_codes.agg(F.count_if(ind.isNotNull() & ~ind.isin("DR", "CR")).alias("violations"))


def silver_fanout_check(bronze: DataFrame, silver: DataFrame, codes: DataFrame, delivery_dates: DataFrame) -> DataFrame:
    """Bronze against silver row counts per delivery date, with records multiplied by repeated codes.

    ``delivery_dates`` lists every date with a bronze partition (including
    partitions of header-only files, which have no rows).
    """
    mult = code_multiplicity(codes)
    b = (
        bronze.join(mult, bronze["transaction_code"] == mult["__code"], "left")
        .groupBy(F.col(schemas.PARTITION).alias("delivery_date"))
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(F.col("__entries") >= 2).alias("multiplied_records"),
        )
    )
    s = silver.groupBy(F.col(schemas.PARTITION).alias("delivery_date")).agg(F.count(F.lit(1)).alias("silver_rows"))
    zero = F.lit(0).cast("bigint")
    out = delivery_dates.join(b, "delivery_date", "left").join(s, "delivery_date", "left")
    bronze_rows = F.coalesce("bronze_rows", zero)
    silver_rows = F.coalesce("silver_rows", zero)
    return out.select(
        "delivery_date",
        bronze_rows.alias("bronze_rows"),
        silver_rows.alias("silver_rows"),
        (silver_rows - bronze_rows).alias("extra_rows"),
        F.coalesce("multiplied_records", zero).alias("multiplied_records"),
        (silver_rows == bronze_rows).alias("ok"),
    )


def code_list_conflicts(codes: DataFrame) -> DataFrame:
    """Codes defined more than once, and whether their entries disagree."""
    return (
        codes.groupBy("transaction_code")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_sort(F.collect_set("debit_credit_indicator")).alias("indicators"),
            F.array_sort(F.collect_set("transaction_type")).alias("types"),
        )
        .where(F.col("entries") >= 2)
        .withColumn("conflicting", (F.size("indicators") > 1) | (F.size("types") > 1))
    )


def _raw(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def duplicate_transaction_ids(txn_records: DataFrame) -> DataFrame:
    """Transaction ids delivered in several records: plain re-sends or reused ids.

    Few ids repeat, so they are found by a count of ids alone; whole records are
    only compared for those.
    """
    payload = [_raw(c) for c in schemas.TRANSACTION_FIELDS[1:]]
    file_order = F.struct(delivery_date_of("delivery_file").alias("d"), F.col("delivery_file").alias("f"))
    repeated = txn_records.groupBy("transaction_id").count().where("count > 1").select("transaction_id")
    return (
        txn_records.join(repeated, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(*payload).alias("distinct_payloads"),
            F.count_distinct("delivery_file").alias("files"),
            F.min(file_order).alias("__first"),
            F.max(file_order).alias("__last"),
        )
        .select(
            "transaction_id",
            "records",
            "distinct_payloads",
            "files",
            F.col("__first.f").alias("first_file"),
            F.col("__last.f").alias("last_file"),
            F.when(F.col("distinct_payloads") == 1, "resent").otherwise("conflict").alias("kind"),
        )
    )


def late_transactions_report(txn_records: DataFrame) -> DataFrame:
    """How far transaction dates lag their delivery date, bucketed per delivery date."""
    delivered = delivery_date_of("delivery_file")
    lag = F.datediff(delivered, parse_date("transaction_date"))
    bucket = (
        F.when(lag.isNull(), "unparsable")
        .when(lag < 0, "future")
        .when(lag == 0, "0")
        .when(lag == 1, "1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .otherwise("31+")
    )
    return txn_records.groupBy(delivered.alias("delivery_date"), bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )


def unresolved_codes_report(txn_records: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes matching no code-list entry, with volumes and the likely intended code."""
    known = bounded_broadcast(codes.select(F.col("transaction_code").alias("__code")).distinct(), CODE_LIST_ROWS)
    unresolved = txn_records.join(known, txn_records["transaction_code"] == known["__code"], "left_anti")
    per_code = unresolved.groupBy("transaction_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("account_id").alias("accounts"),
        F.min(delivery_date_of("delivery_file")).alias("first_delivery_date"),
        F.max(delivery_date_of("delivery_file")).alias("last_delivery_date"),
    )
    near = codes.select(F.col("transaction_code").alias("near_match")).distinct()
    near = bounded_broadcast(near, CODE_LIST_ROWS)
    cleaned = F.upper(F.trim(per_code["transaction_code"]))
    return per_code.join(near, cleaned == near["near_match"], "left").select(
        "transaction_code", "records", "accounts", "first_delivery_date", "last_delivery_date", "near_match"
    )


def orphan_account_transactions(txn_records: DataFrame, account_records: DataFrame) -> DataFrame:
    """Accounts with transactions that no account delivery ever lists.

    Records are added up per account and transaction id, then per account, and only
    these totals are compared with the listed accounts. So the records of an account
    with very many of them are never gathered in one task.
    """
    amount = parse_amount("amount")
    delivered = delivery_date_of("delivery_file")
    per_id = txn_records.where(F.col("account_id").isNotNull()).groupBy("account_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(delivered).alias("first"),
        F.max(delivered).alias("last"),
        F.sum(F.when(~F.isnan(amount), amount)).alias("amount"),
    )
    totals = per_id.groupBy("account_id").agg(
        F.sum("records").alias("records"),
        F.count("transaction_id").alias("transaction_ids"),
        F.min("first").alias("first_delivery_date"),
        F.max("last").alias("last_delivery_date"),
        F.sum("amount").alias("amount_total"),
    )
    return totals.join(account_records.select("account_id").distinct(), "account_id", "left_anti")


def data_quality_scorecard(txn_records: DataFrame, codes: DataFrame, transaction_files: DataFrame) -> DataFrame:
    """Per delivered transaction file: parse failures, unknown codes, odd channels, short and repeated records.

    ``transaction_files`` has one row per transaction file (``file_name``);
    files without records score zeros.  Records are first combined per file
    and transaction id, which is also what counting repeated ids needs.
    """
    known = bounded_broadcast(codes.select(F.col("transaction_code").alias("__code")).distinct(), CODE_LIST_ROWS)
    flagged = txn_records.join(known, txn_records["transaction_code"] == known["__code"], "left").select(
        "delivery_file",
        "transaction_id",
        parse_date("transaction_date").isNull().alias("bad_date"),
        parse_amount("amount").isNull().alias("bad_amount"),
        F.col("__code").isNull().alias("unknown_code"),
        (~F.coalesce(F.col("channel").isin(*KNOWN_CHANNELS), F.lit(False))).alias("odd_channel"),
        (F.col("merchant_name").isNull() | F.col("channel").isNull()).alias("short"),
    )
    flags = ["bad_date", "bad_amount", "unknown_code", "odd_channel", "short"]
    clean = ~(F.col("bad_date") | F.col("bad_amount") | F.col("unknown_code") | F.col("odd_channel") | F.col("short"))
    per_id = flagged.groupBy("delivery_file", "transaction_id").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(f)).alias(f) for f in flags],
        F.count_if(clean).alias("clean"),
    )
    per_file = per_id.groupBy(F.col("delivery_file").alias("file_name")).agg(
        F.sum("__n").alias("records"),
        *[F.sum(f).alias(f) for f in flags],
        F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(0)).alias("repeated_ids"),
        F.sum("clean").alias("clean"),
    )
    zero = F.lit(0).cast("bigint")
    out = transaction_files.select("file_name").join(per_file, "file_name", "left")
    cols = ["records", "bad_date", "bad_amount", "unknown_code", "odd_channel", "short", "repeated_ids", "clean"]
    names = {"short": "short_records"}
    return out.select(
        "file_name", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(names.get(c, c)) for c in cols]
    )


def deduplicated_transactions(silver_numbered: DataFrame) -> DataFrame:
    """One row per group of exact copies, from the first delivered copy, with the copy count.

    Few rows have copies, so grouping before the shuffle would hold nearly all rows of
    a task and save nothing: rows are brought together first.
    """
    # as text, amounts need no rounding off of -0.0 within the grouping, which would sort all rows twice
    amount = (F.col("amount") + 0.0).cast("string")
    keys = [k if k != "amount" else "__amount" for k in schemas.TRANSACTION_FIELDS]
    together = silver_numbered.withColumn("__amount", amount).repartition(*keys)
    first = F.min(
        F.struct(
            F.col(schemas.PARTITION).alias("d"),
            F.col("_source_file").alias("f"),
            F.col(schemas.ROW_NUMBER).alias("r"),
            F.col("transaction_type").alias("t"),
            F.col("_signed_amount").alias("s"),
            F.col("_is_resolvable").alias("v"),
        )
    )
    return together.groupBy(*keys).agg(first.alias("__k"), F.count(F.lit(1)).alias("copies")).select(
        *[F.col(k) if k != "__amount" else F.col(k).cast("double").alias("amount") for k in keys],
        F.col("__k.t").alias("transaction_type"),
        F.col("__k.s").alias("_signed_amount"),
        F.col("__k.v").alias("_is_resolvable"),
        F.col("__k.f").alias("first_source_file"),
        F.col("__k.r").alias("first_source_row_number"),
        "copies",
    )


REASONS = ["bad_date", "bad_amount", "unknown_code", "no_sign"]


def _code_signs(codes: DataFrame) -> DataFrame:
    """Per code text: whether any entry lacks a usable DR/CR indicator."""
    ind = F.col("debit_credit_indicator")
    per = codes.groupBy(F.col("transaction_code").alias("__code")).agg(
        F.max(~F.coalesce(ind.isin("DR", "CR"), F.lit(False))).alias("__unsigned")
    )
    return bounded_broadcast(per, CODE_LIST_ROWS)


def quarantine_reasons(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Bronze records with the distinct reasons their silver rows would fail, in fixed order.

    A record's silver rows differ only in the code entry they matched, so
    the reasons are derived per bronze record from a per-code summary: a
    narrow pass with a broadcast lookup, and no shuffle of the records.
    """
    signs = _code_signs(codes)
    joined = bronze.join(signs, bronze["transaction_code"] == signs["__code"], "left")
    amount = parse_amount("amount")
    resolvable = F.col("__code").isNotNull()
    flags = {
        "bad_date": parse_date("transaction_date").isNull(),
        "bad_amount": amount.isNull() | F.isnan(amount),
        "unknown_code": ~resolvable,
        "no_sign": resolvable & amount.isNotNull() & F.col("__unsigned"),
    }
    reasons = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in REASONS]))
    return joined.withColumn("reasons", reasons)


def quarantine_bad_transactions(bronze: DataFrame, codes: DataFrame) -> DataFrame:
    """Records that cannot be typed, signed or resolved, one row each with its reasons."""
    return (
        quarantine_reasons(bronze, codes)
        .where(F.size("reasons") > 0)
        .select(
            "_source_file",
            schemas.ROW_NUMBER,
            "transaction_id",
            "transaction_code",
            F.col("transaction_date").alias("raw_transaction_date"),
            F.col("amount").alias("raw_amount"),
            "reasons",
        )
        .dropDuplicates(["_source_file", schemas.ROW_NUMBER])
    )


def bronze_row_count_check(bronze_files: DataFrame, expected: DataFrame) -> DataFrame:
    """Per delivered file: records the sender delivered against rows found in bronze.

    ``bronze_files`` has a ``_source_file`` column (the union of the bronze
    tables); ``expected`` has ``file_name`` and ``source_records`` (0 for a
    header-only file).  A file never loaded has ``bronze_rows`` 0.
    """
    got = bronze_files.groupBy(F.col("_source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("bronze_rows"))
    zero = F.lit(0).cast("bigint")
    return expected.join(got, "file_name", "left").select(
        "file_name",
        F.col("source_records").cast("bigint").alias("source_records"),
        F.coalesce("bronze_rows", zero).alias("bronze_rows"),
        (F.col("source_records") == F.coalesce("bronze_rows", zero)).alias("ok"),
    )


#: Files that an error names.
NAMED_FILES = 5


def enforce_row_counts(report: DataFrame, on_violation: str = "raise") -> int:
    """The number of files whose counts differ; with 'raise' any of them is an error that names the first."""
    bad = report.where(~F.col("ok"))
    found = bad.count()
    if found and on_violation == "raise":
        shown = bad.orderBy("file_name").limit(NAMED_FILES).collect()
        detail = "; ".join(f"{r['file_name']}: {r['source_records']} delivered, {r['bronze_rows']} in bronze" for r in shown)
        raise CheckFailed(f"{found} delivered file(s) are not whole in bronze: {detail}")
    return found
