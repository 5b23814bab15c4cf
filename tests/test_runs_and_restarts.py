"""Incremental, scheduled and streaming runs on a few small files, with stops and late files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlake.jobs import pipeline
from ledgerlake.jobs.lake import Lake, run_log
from ledgerlake.streaming.jobs import TransactionDedupStream

D = dt.date
AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
TXN = "transaction_id,account_id,transaction_date,amount,transaction_code,merchant_name,channel\n"
ACC = "account_id,customer_name,account_status,credit_limit,current_balance,open_date,billing_cycle_start,billing_cycle_end\n"

# Made-up deliveries of two feeds; one account file comes on a day without transactions, one comes late.
FILES = {
    "transaction_codes.csv": "transaction_code,description,debit_credit_indicator,transaction_type,affects_balance\nPUR,Buy,DR,PURCHASE,true\n",
    "accounts_2024-01-01_000.csv": ACC + "A1,Ada,ACTIVE,10,1.00,2020-05-01,1,28\n",
    "accounts_2024-01-01_001.csv": "segment," + ACC + "retail,B1,Bo,ACTIVE,10,2.00,2020-05-01,1,28\n",
    "accounts_2024-01-03_000.csv": ACC + "A1,Ada,ACTIVE,10,3.00,2020-05-01,1,28\n",
    "accounts_2024-01-09_000.csv": ACC + "A1,Ada,CLOSED,10,0.00,2020-05-01,1,28\n",
    "transactions_2024-01-02_000.csv": TXN + "T1,A1,2024-01-01,5.00,PUR,Cafe,ONLINE\nT1,A1,2024-01-01,5.00,PUR,Cafe,ONLINE\n",
    "transactions_2024-01-04_000.csv": TXN + "T2,A1,2024-01-04,7.00,PUR,Cafe,ONLINE\nT1,A1,2024-01-01,5.00,PUR,Cafe,ONLINE\n",
    "transactions_2024-01-04_001.csv": TXN + "T3,B1,2024-01-04,9.00,PUR,Cafe,ONLINE\n",
}
LATE = {"accounts_2024-01-01_001.csv", "transactions_2024-01-04_001.csv"}


def new_lake(files=FILES) -> Lake:
    root = tempfile.mkdtemp(prefix="ledgerlake-runs-")
    os.makedirs(f"{root}/landing")
    for name, text in files.items():
        with open(f"{root}/landing/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    return Lake(root=f"{root}/lake", landing=f"{root}/landing")


# Made-up deliveries of later weeks: new weeks, and a late purchase of B1 in the first week.
WEEKS = {
    "transactions_2024-01-10_000.csv": TXN + "T4,A1,2024-01-10,4.00,PUR,Cafe,ONLINE\nT5,A1,,4.00,PUR,Cafe,ONLINE\n",
    "transactions_2024-01-17_000.csv": TXN + "T6,A1,2024-01-17,6.00,PUR,Cafe,ONLINE\nT7,B1,2024-01-03,6.00,PUR,Cafe,ONLINE\n",
}


def test_segment_is_null_for_files_without_it(spark):
    lake = new_lake()
    pipeline.load_and_log(spark, lake, "accounts", pipeline.landed_files(spark, lake, "accounts"), "r")
    segments = {(r["account_id"], r["segment"]) for r in pipeline.bronze_accounts(spark, lake).collect()}
    assert segments == {("A1", None), ("B1", "retail")}


def test_a_record_with_too_many_fields_stops_the_load(spark):
    lake = new_lake({"transactions_2024-01-02_000.csv": TXN + "T1,A1,2024-01-01,1,234.50,PUR,Cafe,ONLINE\n"})
    with pytest.raises(Exception, match="more fields than its header"):
        pipeline.load_and_log(spark, lake, "transactions", pipeline.landed_files(spark, lake, "transactions"), "r")
    assert [r["status"] for r in run_log(spark, lake).collect()] == ["FAILED"]
    assert pipeline.bronze_transactions(spark, lake).count() == 0


def test_dedup_stream_replays_a_batch_that_stopped_before_its_commit(spark, monkeypatch):
    lake = new_lake()
    stream = TransactionDedupStream(spark, f"{lake.root}/dedup")
    paths = [lake.landing_file(n) for n in sorted(FILES) if n.startswith("transactions_2")]
    with monkeypatch.context() as stopped:
        stopped.setattr(stream.state, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream(paths[:1], 0)
    stream(paths[:1], 0)
    stream(paths[1:], 1)
    stream(paths[1:], 1)
    assert sorted(r["transaction_id"] for r in stream.output().collect()) == ["T1", "T2", "T3"]
