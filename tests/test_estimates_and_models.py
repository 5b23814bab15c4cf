"""Approximate, sampled, graph and learned reports against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake import reports
from ledgerlake.functions import normalize_name
from ledgerlake.landed import LandedTables
from ledgerlake.plans import models


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_daily_active_accounts_within_five_percent(spark, tables):
    s = LandedTables(spark, tables).silver_transactions
    exact = {
        r[0]: r[1]
        for r in s.where("_is_resolvable AND transaction_date IS NOT NULL")
        .groupBy("transaction_date")
        .agg(F.count_distinct("account_id"))
        .collect()
    }
    got = {r[0]: r[1] for r in reports.approx_daily_active_accounts(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_approx_amount_quantiles_rank_error(spark, tables):
    s = LandedTables(spark, tables).silver_transactions
    pdf = s.where("_is_resolvable AND amount IS NOT NULL AND NOT isnan(amount)").select("transaction_type", "amount").toPandas()
    got = reports.approx_amount_quantiles(spark, tables).collect()
    assert {r["transaction_type"] for r in got} == set(pdf["transaction_type"].unique())
    for r in got:
        values = sorted(pdf[pdf["transaction_type"] == r["transaction_type"]]["amount"])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert hi >= (q - 0.01) * n and lo <= (q + 0.01) * n, (r["transaction_type"], q, v, lo, hi, n)


def test_approx_top_merchants_bounds(spark, tables):
    s = LandedTables(spark, tables).silver_transactions
    m = (
        s.where("_is_resolvable AND transaction_type = 'PURCHASE'")
        .select(normalize_name(F.col("merchant_name")).alias("m"))
        .where("m IS NOT NULL AND m <> ''")
    )
    exact = {r[0]: r[1] for r in m.groupBy("m").count().collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in reports.approx_top_merchants(spark, tables).collect()}
    for name, n in exact.items():
        if n >= 0.011 * total:
            assert name in got
    for name, est in got.items():
        assert exact[name] >= 0.009 * total
        assert abs(est - exact[name]) <= 0.001 * total


def test_stratified_sample_bounds_and_reproducible(spark, tables):
    records = LandedTables(spark, tables).txn_records
    sizes = {r[0]: r[1] for r in records.groupBy("delivery_file").count().collect()}
    first = reports.stratified_sample_audit(spark, tables)
    rows = first.collect()
    again = reports.stratified_sample_audit(spark, tables).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    keys = [(r["delivery_file"], r["record_no"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert first.columns == records.columns
    per_file = {}
    for f, _ in keys:
        per_file[f] = per_file.get(f, 0) + 1
    for f, n in sizes.items():
        k = per_file.get(f, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, (f, k, n)


def _union_find_groups(spark, tables):
    t = LandedTables(spark, tables)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_name, by_txn = {}, {}
    for r in t.account_records.select("account_id", normalize_name(F.col("customer_name")).alias("n")).collect():
        find(r[0])
        if r[1]:
            by_name.setdefault(r[1], []).append(r[0])
    for r in t.txn_records.select("account_id", "transaction_id").collect():
        find(r[0])
        by_txn.setdefault(r[1], []).append(r[0])
    for members in list(by_name.values()) + list(by_txn.values()):
        for other in members[1:]:
            union(members[0], other)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_linked_account_groups_match_union_find(spark, tables):
    want = _union_find_groups(spark, tables)
    got = {r[0]: (r[1], r[2]) for r in reports.linked_account_groups(spark, tables).collect()}
    assert got == want


def test_risk_model_beats_or_ties_majority_on_held_out_accounts(spark, sf01):
    t = LandedTables(spark, sf01)
    acc, majority, n = models.holdout_accuracy(t.silver_transactions, t.silver_accounts)
    assert n > 0
    assert acc >= majority - 0.01


def test_risk_scores_rank_accounts_by_what_drives_their_risk(spark):
    rng = random.Random(3)
    start = dt.date(2024, 1, 1)
    versions, purchases, strained = [], [], {}
    # accounts made up for this test: those that use most of their limit fall behind next
    for a in range(300):
        name, high = f"A{a}", a % 3 == 0
        strained[name] = high
        for k in range(4):
            used = rng.uniform(0.7, 1.0) if high else rng.uniform(0.0, 0.5)
            status = "DELINQUENT" if high and k and rng.random() < 0.8 else "ACTIVE"
            versions.append((name, start + dt.timedelta(28 * k), status, 1000.0, 1000.0 * used))
        days = [start + dt.timedelta(7 * week) for week in range(16)]
        purchases += [(name, day, day, "PURCHASE", -20.0, True) for day in days]
    accounts = spark.createDataFrame(
        versions, "account_id string, _record_valid_from date, account_status string, credit_limit double, current_balance double"
    )
    silver = spark.createDataFrame(
        purchases,
        "account_id string, transaction_date date, date date, transaction_type string, _signed_amount double, _is_resolvable boolean",
    )
    scores = {r["account_id"]: r["risk_score"] for r in models.delinquency_risk_scores(silver, accounts).collect()}
    pairs = [(scores[a], scores[b]) for a in scores if strained[a] for b in scores if not strained[b]]
    assert sum(x > y for x, y in pairs) > 0.95 * len(pairs)
    # a purchase a week in every version, the current one included
    weekly = models.version_behaviour(silver, accounts).groupBy(F.col("label").isNull()).agg(F.avg("purchases_per_week"))
    assert all(0.9 < r[1] < 1.4 for r in weekly.collect())


def test_risk_scores_cover_every_account_once(spark, sf01):
    t = LandedTables(spark, sf01)
    scores = reports.delinquency_risk_scores(spark, sf01)
    accounts = t.silver_accounts.select("account_id").distinct().count()
    assert scores.count() == accounts == scores.select("account_id").distinct().count()
    bad = scores.where("risk_score < 0 OR risk_score > 1 OR risk_score IS NULL").count()
    assert bad == 0


def test_unusual_spending_is_flagged_and_usual_days_are_not(spark, sf01):
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    rows = []
    # spending made up for this test: day 20 of every account is far above its others
    for a in range(60):
        usual, spread = rng.uniform(10, 500), rng.choice([0, 0.3, 0.6])
        for day in range(40):
            spend = usual * math.exp(rng.gauss(0, spread)) * (100 if day == 20 else 1)
            rows.append((f"A{a}", start + dt.timedelta(day), "PURCHASE", -round(spend, 2), True))
    rows += [("new", start + dt.timedelta(day), "PURCHASE", -(10.0**day), True) for day in range(4)]
    silver = spark.createDataFrame(
        rows, "account_id string, transaction_date date, transaction_type string, _signed_amount double, _is_resolvable boolean"
    )
    flags = models.spending_anomaly_flags(silver).toPandas()
    new = flags[flags["account_id"] == "new"]
    assert len(new) == 4 and new["is_anomaly"].isna().all() and not new["enough_history"].any()
    known = flags[flags["account_id"] != "new"]
    planted = known["transaction_date"] == start + dt.timedelta(20)
    assert known[planted]["is_anomaly"].all()
    assert known[~planted]["is_anomaly"].mean() < 0.01
    share = reports.spending_anomaly_flags(spark, sf01).agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert share < 0.03


def test_behaviour_is_worked_out_once_for_training_and_scoring(spark, sf01, monkeypatch):
    plans = []
    train = models.train_risk_model
    monkeypatch.setattr(models, "train_risk_model", lambda b: plans.append(b._jdf.queryExecution().optimizedPlan().toString()) or train(b))
    scores = reports.delinquency_risk_scores(spark, sf01)
    plans.append(scores._jdf.queryExecution().optimizedPlan().toString())
    assert len(plans) == 2
    assert not any("Join" in p for p in plans)
