"""Parsing expressions on odd text, and operators against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import (
    feed_of,
    file_date,
    normalize_name,
    parse_amount,
    parse_date,
    parse_rounded_int,
    parse_strict_bool,
)
from ledgerlake.operators.asof import asof_attach, asof_lookup
from ledgerlake.plans import quality

AMOUNTS = [
    ("123.45", 123.45), ("12", 12.0), (" 7.50 ", 7.5), ("-3", -3.0), ("+4.5", 4.5), ("1e2", 100.0),
    (".5", 0.5), ("", None), ("n/a", None), ("1,234.50", None), ("12.50d", None), ("1.5f", None),
    ("NULL", None), ("abc", None), (None, None), ("1_000", None), ("--1", None),
]
DATES = [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2024/01/05", dt.date(2024, 1, 5)), ("2024-02-30", None),
    ("2024-01", None), ("bad", None), ("", None), ("01/05/2024", None), ("2024-01/05", None),
    (" 2024-01-05", None), (None, None), ("2024-02-29", dt.date(2024, 2, 29)),
]
INTS = [("12", 12), ("12.0", 12), (" 31", 31), ("x", None), ("", None), ("12.5", 13), ("-12.5", -13), ("1e2", 100), ("99999999999", None)]
BOOLS = [("true", True), ("TRUE", True), ("tRuE", True), ("false", False), ("False", False), ("false ", None), ("yes", None), ("", None), ("1", None)]


def _apply(spark, fn, cases, typ="string"):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], f"i int, v {typ}")
    got = {r[0]: r[1] for r in df.select("i", fn(F.col("v")).alias("o")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


@pytest.mark.parametrize("fn,cases", [(parse_amount, AMOUNTS), (parse_date, DATES), (parse_rounded_int, INTS), (parse_strict_bool, BOOLS)])
def test_parsers_on_odd_text(spark, fn, cases):
    for raw, got, want in _apply(spark, fn, cases):
        assert got == want, (raw, got, want)


def test_nan_parses_and_names_normalize(spark):
    nan = _apply(spark, parse_amount, [("NaN", None), (" nan ", None)])
    assert all(isinstance(g, float) and math.isnan(g) for _, g, _ in nan)
    names = [("  Cafe\tDu  Monde\n", "CAFE DU MONDE"), ("café", "CAFÉ"), ("", ""), ("   ", ""), (None, None)]
    for raw, got, want in _apply(spark, normalize_name, names):
        assert got == want, (raw, got, want)
    files = [("transactions_2024-01-06_000.csv", dt.date(2024, 1, 6)), ("transaction_codes.csv", None), ("accounts_2024-13-01_001.csv", None)]
    for raw, got, want in _apply(spark, file_date, files):
        assert got == want
    feeds = [("transactions_2024-01-06_007.csv", "007"), ("transaction_codes.csv", "")]
    for raw, got, want in _apply(spark, feed_of, feeds):
        assert got == want


def _brute(queries, versions):
    out = []
    for key, d in queries:
        best = None
        for vk, vd, val in versions:
            if key is not None and vk == key and d is not None and vd is not None and vd <= d:
                if best is None or vd > best[0]:
                    best = (vd, val)
        out.append((key, d, None if best is None else best[1], None if best is None else best[0]))
    return sorted(out, key=repr)


keys = st.sampled_from(["A", "B", "C", None])
days = st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 1, 20)))
vals = st.one_of(st.none(), st.integers(-5, 5))


@settings(max_examples=15, deadline=None)
@given(
    q=st.lists(st.tuples(keys, days), min_size=1, max_size=25),
    v=st.lists(st.tuples(keys, days, vals), max_size=12, unique_by=lambda t: (t[0], t[1])),
)
def test_asof_lookup_equals_brute_force(spark, q, v):
    qdf = spark.createDataFrame(q, "k string, d date")
    vdf = spark.createDataFrame(v, "k string, vd date, val int")
    got = asof_lookup(qdf, vdf, "k", F.col("d"), F.col("vd"), {"val": F.col("val"), "from": F.col("vd")})
    rows = sorted(((r["k"], r["d"], r["val"], r["from"]) for r in got.collect()), key=repr)
    assert rows == _brute(q, v)


def test_asof_attach_keeps_every_fact_row(spark):
    rnd = random.Random(7)
    facts = [(f"T{i}", rnd.choice(["A", "B", "HOT", "HOT", "HOT"]), dt.date(2024, 1, rnd.randint(1, 20)) if rnd.random() > 0.1 else None) for i in range(300)]
    versions = [(k, dt.date(2024, 1, d), d * 10) for k in ("A", "HOT") for d in (3, 9, 15)]
    fdf = spark.createDataFrame(facts, "id string, k string, d date")
    vdf = spark.createDataFrame(versions, "k string, vd date, val int")
    got = asof_attach(fdf, vdf, "k", "d", F.col("vd"), {"val": F.col("val")})
    rows = {r["id"]: r["val"] for r in got.collect()}
    assert len(rows) == 300 and got.count() == 300
    for i, k, d in facts:
        exp = None
        for vk, vd, val in versions:
            if vk == k and d is not None and vd <= d and (exp is None or vd > exp[0]):
                exp = (vd, val)
        assert rows[i] == (None if exp is None else exp[1]), (i, k, d)


def test_orphans_are_totals_before_they_are_joined(spark):
    """Joining the records themselves would gather a busy account's in one task."""
    rows = [("A", "t1", "1.50"), ("A", "t1", "1.50"), ("A", None, "n/a"), ("B", "t2", "4"), (None, "t3", "5")]
    records = spark.createDataFrame([("transactions_2024-01-02_000.csv", *r) for r in rows], "delivery_file string, account_id string, transaction_id string, amount string")
    orphans = quality.orphan_account_transactions(records, spark.createDataFrame([("B",), (None,)], "account_id string"))
    day = dt.date(2024, 1, 2)
    assert [tuple(r) for r in orphans.collect()] == [("A", 3, 1, day, day, 3.0)]
    joined = orphans._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in joined and "LeftSemi" not in joined


def test_exact_copies_are_grouped_after_the_shuffle_only(spark):
    # Made-up records for the test; 0.0 and -0.0 are the same amount.
    rows = [("T1", 0.0, "b.csv", 1), ("T1", -0.0, "a.csv", 2), ("T2", 1.0, "a.csv", 3), (None, None, "a.csv", 4), (None, None, "a.csv", 5)]
    silver = spark.createDataFrame(rows, "transaction_id string, amount double, _source_file string, _source_row_number bigint").selectExpr(
        "*", "'A1' account_id", "date'2024-01-01' transaction_date", "'PUR' transaction_code", "'M' merchant_name", "'ATM' channel",
        "'PURCHASE' transaction_type", "amount _signed_amount", "true _is_resolvable", "date'2024-01-02' date",
    )
    found = quality.deduplicated_transactions(silver)
    got = {(r["transaction_id"], r["first_source_file"], r["first_source_row_number"], r["copies"]) for r in found.collect()}
    assert got == {("T1", "a.csv", 2, 2), ("T2", "a.csv", 3, 1), (None, "a.csv", 4, 2)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")
