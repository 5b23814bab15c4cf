"""A small hand-written delivery set taken from CSV files to gold, checked against worked results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from ledgerlake.jobs import pipeline
from ledgerlake.jobs.lake import Lake, read_published, run_log

D = dt.date
RUN = "golden-run"
AT = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)

# Made-up deliveries for the test: names, ids and amounts are invented.
FILES = {
    "transaction_codes.csv": """transaction_code,description,debit_credit_indicator,transaction_type,affects_balance
PUR,Purchase,DR,PURCHASE,true
PAY,Payment,CR,PAYMENT,TRUE
FEE,"Fee, late",DR,FEE,True
INT,Interest,DR,INTEREST,false
REF,Refund,CR,REFUND,yes
""",
    "accounts_2024-01-01.csv": """account_id,customer_name,account_status,credit_limit,current_balance,open_date,billing_cycle_start,billing_cycle_end
A1,Ada,ACTIVE,5000,100.00,2020-05-01,1,28
A2,NA,ACTIVE,,200.00,not-a-date,x,28
A1,Ada,ACTIVE,5000,150.00,2020-05-01,1,28
""",
    "accounts_2024-01-07.csv": """segment,account_id,customer_name,account_status,credit_limit,current_balance,open_date,billing_cycle_start,billing_cycle_end
retail,A1,Ada,ACTIVE,5000,175.00,2020-05-01,1,28
""",
    "accounts_2024-01-08.csv": """account_id,customer_name,account_status,credit_limit,current_balance,open_date,billing_cycle_start,billing_cycle_end
A2,NA,SUSPENDED,3000,,2021-02-03,5,4
A3,Cy,ACTIVE,1000,30.00,2024-01-08,8,7
""",
    "transactions_2024-01-01.csv": """transaction_id,account_id,transaction_date,amount,transaction_code,merchant_name,channel
T01,A1,2024-01-01,10.10,PUR,"Shop, Inc",ONLINE
T02,A1,2024-01-01,20.20,PUR,Cafe,IN_STORE
T03,A2,2024-01-01,50.00,PAY,,ONLINE
""",
    "transactions_2024-01-07.csv": """transaction_id,account_id,transaction_date,amount,transaction_code,merchant_name,channel
T04,A1,2024-01-07,5.00,FEE,,PHONE
T05,A3,2024-01-07,7.50,REF,Cafe,IN_STORE
T06,A1,2024-01-07,9.00,ZZZ,Cafe,ONLINE
""",
    "transactions_2024-01-08.csv": """transaction_id,account_id,transaction_date,amount,transaction_code,merchant_name,channel
T07,A2,2024-01-08,1.25,INT,,ONLINE
T08,A9,2024-01-08,abc,PAY,,ONLINE
T09,A2,2024-01-01,4.00,PUR,Cafe,online
T10,A1,2024-01-09,3.00,ZZZ,Cafe,ONLINE
T11,A1,bad,2.00,PUR,Cafe,ONLINE
T12,A1,bad,6.00,ZZZ,Cafe,ONLINE
""",
}


@pytest.fixture(scope="module")
def lake(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-golden-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for name, text in FILES.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    lk = Lake(root=os.path.join(root, "lake"), landing=landing)
    pipeline.full_lake_build(spark, lk, RUN, AT, AT)
    return lk


def test_silver_accounts_versions(spark, lake):
    rows = {
        (r["account_id"], r["_record_valid_from"]): r
        for r in pipeline.silver_accounts(spark, lake).collect()
    }
    assert {k: v["current_balance"] for k, v in rows.items()} == {
        ("A1", D(2024, 1, 1)): 150.0,
        ("A1", D(2024, 1, 7)): 175.0,
        ("A2", D(2024, 1, 1)): 200.0,
        ("A2", D(2024, 1, 8)): None,
        ("A3", D(2024, 1, 8)): 30.0,
    }
    first_a2 = rows[("A2", D(2024, 1, 1))]
    assert first_a2["customer_name"] == "NA"
    assert first_a2["credit_limit"] is None and first_a2["open_date"] is None and first_a2["billing_cycle_start"] is None


def test_silver_codes_flag(spark, lake):
    rows = read_published(spark, lake.silver_codes).orderBy("transaction_code").collect()
    flags = {r["transaction_code"]: r["affects_balance"] for r in rows}
    assert flags == {"PUR": True, "PAY": True, "FEE": True, "INT": False, "REF": None}


def test_silver_transactions(spark, lake):
    s = {r["transaction_id"]: r for r in pipeline.silver_transactions(spark, lake).collect()}
    assert len(s) == 12
    assert {t for t, r in s.items() if not r["_is_resolvable"]} == {"T06", "T10", "T12"}
    assert s["T08"]["_is_resolvable"] and s["T08"]["_signed_amount"] is None
    assert s["T03"]["merchant_name"] == ""
    assert s["T01"]["merchant_name"] == "Shop, Inc"
    assert s["T05"]["_signed_amount"] == 7.5 and s["T04"]["_signed_amount"] == -5.0
    assert s["T01"]["_pipeline_run_id"] == RUN


def test_daily_summary(spark, lake):
    rows = {r["transaction_date"]: r for r in read_published(spark, lake.gold_daily).collect()}
    assert set(rows) == {D(2024, 1, 1), D(2024, 1, 7), D(2024, 1, 8), None}
    got = {
        d: (
            r["total_transactions"],
            float(r["total_signed_amount"]),
            dict(r["transactions_by_type"]) if r["transactions_by_type"] is not None else None,
            r["online_transactions"],
            r["instore_transactions"],
            r["unresolvable_count"],
        )
        for d, r in rows.items()
    }
    assert got == {
        D(2024, 1, 1): (4, 15.7, {"PAYMENT": 1, "PURCHASE": 3}, 2, 1, 0),
        D(2024, 1, 7): (2, 2.5, {"FEE": 1, "REFUND": 1}, 0, 1, 1),
        D(2024, 1, 8): (2, -1.25, {"INTEREST": 1, "PAYMENT": 1}, 2, 0, 0),
        None: (1, -2.0, None, 1, 0, 0),
    }
    for r in rows.values():
        assert (r["_source_period_start"], r["_source_period_end"]) == (D(2024, 1, 1), D(2024, 1, 8))


def test_bronze_is_write_once(spark, lake):
    before = pipeline.bronze_transactions(spark, lake).count()
    with pytest.raises(RuntimeError):
        pipeline.load_bronze_day(spark, lake, "transactions", D(2024, 1, 1), "again")
    with pytest.raises(RuntimeError):
        pipeline.load_bronze_codes(spark, lake, "again")
    assert pipeline.bronze_transactions(spark, lake).count() == before
    failed = [r for r in run_log(spark, lake).collect() if r["run_id"] == "again"]
    assert failed and all(r["status"] == "FAILED" and r["records_written"] is None for r in failed)


def test_missing_source_file_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        pipeline.load_bronze_day(spark, lake, "transactions", D(2024, 2, 1), RUN)


def _daily_rows(df):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=lambda r: (r["transaction_date"] is None, r["transaction_date"] or D(1, 1, 1)))


def _weekly_rows(df):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=lambda r: (r["account_id"], r["week_start_date"] is None, r["week_start_date"] or D(1, 1, 1)))
