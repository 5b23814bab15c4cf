"""Learned reports: delinquency risk per account and spending anomalies per account-day.

Both train and score on Spark: features come from DataFrame aggregates, the
risk model is MLlib logistic regression (distributed gradient steps over
the partitions), and anomaly baselines are per-account sketch aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.fitted import without_summary
from ledgerlake.functions import exact_money
from ledgerlake.operators.asof import asof_attach
from ledgerlake.plans.accounts import clean_status
from ledgerlake.schemas import PARTITION
from ledgerlake.session import scratch_dir

RISKY_STATUSES = ["DELINQUENT", "SUSPENDED"]

RISK_FEATURES = [
    "is_delinquent",
    "is_suspended",
    "utilization",
    "log_limit",
    "weeks",
    "purchases_per_week",
    "purchase_spend_per_week",
    "payments_per_week",
    "fees_per_week",
    "interest_per_week",
    "payment_cover",
]


def _zero_if_missing(c: "F.Column") -> "F.Column":
    """Null or NaN feature values become 0.0 so the assembler accepts every row."""
    return F.when(F.isnan(c) | c.isNull(), F.lit(0.0)).otherwise(c)


def version_behaviour(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account version: its state and the behaviour while it was in force.

    Each resolvable transaction is attributed to the version in force on its
    date (as-of lookup on distinct account-days), then aggregated per version.
    The label is whether the account's next version is delinquent or suspended
    (NULL for the current version).  A current version counts as in force up to
    the last delivery, so its weekly figures compare with those of versions that
    have ended.
    """
    typ = F.col("transaction_type")
    money = exact_money("_signed_amount").cast("double")
    attributed = asof_attach(
        silver.where(F.col("_is_resolvable") & F.col("transaction_date").isNotNull()),
        accounts,
        "account_id",
        "transaction_date",
        F.col("_record_valid_from"),
        {"valid_from": F.col("_record_valid_from")},
    ).where(F.col("valid_from").isNotNull())
    activity = attributed.groupBy("account_id", "valid_from").agg(
        F.count_if(typ == "PURCHASE").alias("purchases"),
        F.coalesce(-F.sum(F.when(typ == "PURCHASE", money)), F.lit(0.0)).alias("purchase_spend"),
        F.coalesce(F.sum(F.when(typ == "PAYMENT", money)), F.lit(0.0)).alias("payments"),
        F.coalesce(-F.sum(F.when(typ == "FEE", money)), F.lit(0.0)).alias("fees"),
        F.coalesce(-F.sum(F.when(typ == "INTEREST", money)), F.lit(0.0)).alias("interest"),
    )
    w = Window.partitionBy("account_id").orderBy("_record_valid_from")
    status = clean_status(F.col("account_status"))
    versions = accounts.where(F.col("_record_valid_from").isNotNull()).select(
        "account_id",
        F.col("_record_valid_from").alias("valid_from"),
        status.alias("status"),
        "credit_limit",
        "current_balance",
        F.lead(status).over(w).alias("next_status"),
        F.lead("_record_valid_from").over(w).alias("next_valid_from"),
    )
    joined = versions.join(activity, ["account_id", "valid_from"], "left").fillna(
        0, subset=["purchases", "purchase_spend", "payments", "fees", "interest"]
    )
    deliveries = silver.agg(F.max(PARTITION)).first()[0], accounts.agg(F.max("_record_valid_from")).first()[0]
    last_delivery = F.lit(max((day for day in deliveries if day), default=None)).cast("date")
    span_end = F.coalesce(F.col("next_valid_from"), last_delivery)
    weeks = F.greatest(F.datediff(span_end, "valid_from") / 7.0, F.lit(1.0))
    limit = F.col("credit_limit")
    return joined.select(
        "account_id",
        "valid_from",
        "status",
        (F.col("status") == "DELINQUENT").cast("double").alias("is_delinquent"),
        (F.col("status") == "SUSPENDED").cast("double").alias("is_suspended"),
        _zero_if_missing(F.when(limit > 0, F.col("current_balance") / limit)).alias("utilization"),
        _zero_if_missing(F.log1p(F.greatest(limit, F.lit(0.0)))).alias("log_limit"),
        weeks.alias("weeks"),
        (F.col("purchases") / weeks).alias("purchases_per_week"),
        (F.col("purchase_spend") / weeks).alias("purchase_spend_per_week"),
        (F.col("payments") / weeks).alias("payments_per_week"),
        (F.col("fees") / weeks).alias("fees_per_week"),
        (F.col("interest") / weeks).alias("interest_per_week"),
        (F.col("payments") / F.greatest(F.col("purchase_spend"), F.lit(1.0))).alias("payment_cover"),
        F.when(F.col("next_status").isNotNull(), F.col("next_status").isin(*RISKY_STATUSES).cast("double")).alias("label"),
    )


def _stored(behaviour: DataFrame) -> DataFrame:
    """The behaviour written and read again: training passes over it several times, and scoring once more."""
    folder = scratch_dir(behaviour.sparkSession, "behaviour")
    behaviour.write.parquet(folder)
    return behaviour.sparkSession.read.schema(behaviour.schema).parquet(folder)


def _holdout(df: DataFrame, share: float = 0.2) -> "F.Column":
    """A stable split by account: the same account always falls on the same side."""
    return (F.pmod(F.xxhash64("account_id"), F.lit(1000)) < int(share * 1000))


def train_risk_model(behaviour: DataFrame, max_iter: int = 50):
    """Fit scaled logistic regression on versions that have a next version (training side)."""
    labelled = behaviour.where(F.col("label").isNotNull() & ~_holdout(behaviour))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=0.01),
        ]
    )
    return without_summary(behaviour.sparkSession, pipeline.fit(labelled))


def delinquency_risk_scores(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: the current version and the modelled chance its next version is delinquent or suspended."""
    behaviour = _stored(version_behaviour(silver, accounts))
    model = train_risk_model(behaviour)
    w = Window.partitionBy("account_id").orderBy(F.col("valid_from").desc())
    current = behaviour.withColumn("__k", F.row_number().over(w)).where(F.col("__k") == 1).drop("__k")
    scored = model.transform(current)
    risk = vector_to_array("probability")[1]
    return scored.select(
        "account_id",
        "valid_from",
        F.col("status").alias("account_status"),
        risk.alias("risk_score"),
        F.when(risk >= 0.5, "high").when(risk >= 0.2, "medium").otherwise("low").alias("risk_band"),
    )


def holdout_accuracy(silver: DataFrame, accounts: DataFrame) -> tuple[float, float, int]:
    """(model accuracy, majority-class accuracy, rows) on the held-out accounts."""
    behaviour = _stored(version_behaviour(silver, accounts))
    model = train_risk_model(behaviour)
    test = behaviour.where(F.col("label").isNotNull() & _holdout(behaviour))
    scored = model.transform(test)
    row = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("rate"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if not row["n"]:
        return 0.0, 0.0, 0
    return row["acc"], max(row["rate"], 1 - row["rate"]), row["n"]


#: Least deviation, in units of log spend, that counts as an account's usual spread (about 28 %).
LEAST_DEVIATION = 0.25


def spending_anomaly_flags(silver: DataFrame, threshold: float = 3.5, min_days: int = 5) -> DataFrame:
    """Account-days whose purchase spend is far above the account's usual day.

    Spend is compared on a log scale, since its usual spread grows with its
    size.  The baseline is the account's median day (``baseline_median``, in
    money) and the median absolute deviation from it (``baseline_deviation``, in
    log units; approximate percentiles, mergeable across partitions).  The
    score is the robust z-score 0.6745 * difference / deviation, where the
    deviation is at least ``LEAST_DEVIATION``, so an account that always spends
    the same can have anomalies, too.  With fewer than ``min_days`` purchase
    days, ``enough_history`` is false and ``is_anomaly`` NULL.
    """
    money = exact_money("_signed_amount")
    purchases = silver.where(
        F.col("_is_resolvable") & F.col("transaction_date").isNotNull() & (F.col("transaction_type") == "PURCHASE")
    )
    daily = purchases.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(-F.sum(money), F.lit(0).cast("decimal(38,4)")).cast("double").alias("spend"),
    )
    daily = daily.withColumn("log_spend", F.log1p(F.greatest("spend", F.lit(0.0))))
    base = daily.groupBy("account_id").agg(
        F.percentile_approx("log_spend", 0.5, 10000).alias("log_median"), F.count(F.lit(1)).alias("days")
    )
    compared = daily.join(base, "account_id").withColumn("difference", F.col("log_spend") - F.col("log_median"))
    spread = compared.groupBy("account_id").agg(F.percentile_approx(F.abs("difference"), 0.5, 10000).alias("baseline_deviation"))
    score = 0.6745 * F.col("difference") / F.greatest("baseline_deviation", F.lit(LEAST_DEVIATION))
    enough = F.col("days") >= min_days
    return compared.join(spread, "account_id").select(
        "account_id",
        "transaction_date",
        "purchases",
        "spend",
        F.expm1("log_median").alias("baseline_median"),
        "baseline_deviation",
        score.alias("score"),
        enough.alias("enough_history"),
        F.when(enough, score > threshold).alias("is_anomaly"),
    )
