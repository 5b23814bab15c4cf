"""Every report with reference SQL equals it on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import reports
from ledgerlake.landed import LandedTables
from ledgerlake.plans import gold, silver
from ledgerlake.plans.sql import available, reference_sql
from ledgerlake.sources import records
from tests.compare import assert_same, duck

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), reference_sql(name))


def test_daily_summary_of_feeds_adds_up(spark, sf01):
    """Over a date's feeds, the counts and sums are those of all their records together."""
    main, partners = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("txn_records", "partner_txn_records"))
    t = LandedTables(spark, sf01)
    bronze = records.bronze_transactions(main.unionByName(partners), t.run_id, t.instant)
    together = gold.daily_summary(silver.silver_transactions(bronze, t.bronze_codes), t.run_id, t.instant)
    measures = ["total_transactions", "total_signed_amount", "online_transactions", "instore_transactions"]
    expected = {r[0]: tuple(r[1:]) for r in together.select("transaction_date", *measures).collect()}
    feeds = reports.gold_daily_summary_by_feed(spark, sf01)
    assert feeds.groupBy("feed", "transaction_date").count().where("count > 1").isEmpty()
    summed = feeds.groupBy("transaction_date").agg(*[F.sum(m).alias(m) for m in measures])
    assert {r[0]: tuple(r[1:]) for r in summed.collect()} == expected
    assert feeds.select("feed").distinct().count() >= 4
