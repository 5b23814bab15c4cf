"""CSV landing edge cases, write-once and staged publishing, and run failures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest

from ledgerlake.jobs import pipeline
from ledgerlake.jobs.lake import Lake, read_published, run_log
from ledgerlake.session import checkpoint_root
from ledgerlake.sinks import storage
from ledgerlake.sources.csv_files import LineageCollision, read_csv_records

D = dt.date


def _landing(files: dict[str, str]) -> Lake:
    root = tempfile.mkdtemp(prefix="ledgerlake-edge-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for name, text in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return Lake(root=os.path.join(root, "lake"), landing=landing)


HEADER = "transaction_id,account_id,transaction_date,amount,transaction_code,merchant_name,channel\n"
# Made-up records for the test.
TRICKY = (
    HEADER
    + 'T1,A1,2024-01-01,1.00,PUR,"Line one\nline two",ONLINE\n'
    + 'T2,A1,2024-01-01,2.00,PUR,"Say ""hi""",ONLINE\n'
    + "\n"
    + "T3,A1,2024-01-01, 3.00 ,PUR,NA,\n"
    + "T4,A1,2024-01-01,4.00,PUR\n"
)
REORDERED = "transaction_id,account_id,transaction_date,amount,transaction_code,channel,merchant_name\nT5,A2,2024-01-01,5.00,PAY,PHONE,Shop\n"


def test_csv_fields_are_kept_as_text(spark):
    lake = _landing({"transactions_2024-01-01_000.csv": TRICKY, "transactions_2024-01-01_001.csv": REORDERED})
    n = pipeline.load_bronze_day(spark, lake, "transactions", D(2024, 1, 1), "r1")
    assert n == 5
    rows = {r["transaction_id"]: r for r in pipeline.bronze_transactions(spark, lake).collect()}
    assert rows["T1"]["merchant_name"] == "Line one\nline two"
    assert rows["T2"]["merchant_name"] == 'Say "hi"'
    assert rows["T3"]["amount"] == " 3.00 " and rows["T3"]["merchant_name"] == "NA" and rows["T3"]["channel"] == ""
    assert rows["T4"]["merchant_name"] == "" and rows["T4"]["channel"] == ""
    assert rows["T5"]["channel"] == "PHONE" and rows["T5"]["merchant_name"] == "Shop"
    ordinals = {r["transaction_id"]: r["_source_row_number"] for r in rows.values()}
    assert ordinals == {"T1": 1, "T2": 2, "T3": 3, "T4": 4, "T5": 1}
    assert {r["_source_file"] for r in rows.values()} == {
        "transactions_2024-01-01_000.csv",
        "transactions_2024-01-01_001.csv",
    }


def test_header_only_file_gives_an_empty_partition(spark):
    lake = _landing({"transactions_2024-01-02_000.csv": HEADER})
    assert pipeline.load_bronze_day(spark, lake, "transactions", D(2024, 1, 2), "r1") == 0
    assert storage.exists(spark, f"{lake.bronze_transactions}/date=2024-01-02")
    assert pipeline.bronze_transactions(spark, lake).count() == 0


def test_lineage_names_in_a_header_are_refused(spark):
    lake = _landing({"transactions_2024-01-03_000.csv": "transaction_id,_source_file\nT1,x\n"})
    with pytest.raises(LineageCollision):
        read_csv_records(spark, [lake.landing_file("transactions_2024-01-03_000.csv")])
    with pytest.raises(ValueError):
        pipeline.load_bronze_day(spark, lake, "transactions", D(2024, 1, 3), "r1")
    assert not storage.exists(spark, f"{lake.bronze_transactions}/date=2024-01-03")


def test_publish_keeps_old_table_when_check_fails(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-pub-")
    target = os.path.join(root, "t")
    storage.publish(spark.range(3), target)

    def reject(df):
        raise AssertionError("no")

    with pytest.raises(AssertionError):
        storage.publish(spark.range(10), target, check=reject)
    assert read_published(spark, target).count() == 3
    before = read_published(spark, target)
    storage.publish(before.unionByName(spark.range(1)), target)
    assert (before.count(), read_published(spark, target).count()) == (3, 4)


def test_write_once_refuses_existing_target(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-once-")
    target = os.path.join(root, "t")
    assert storage.write_once(spark.range(4), target) == 4
    with pytest.raises(storage.TargetExists):
        storage.write_once(spark.range(9), target)
    assert spark.read.parquet(target).count() == 4


def test_silver_day_rebuild_touches_only_its_partition(spark):
    lake = _landing(
        {
            "transaction_codes.csv": "transaction_code,description,debit_credit_indicator,transaction_type,affects_balance\nPUR,P,DR,PURCHASE,true\n",
            "transactions_2024-01-01_000.csv": HEADER + "T1,A1,2024-01-01,1.00,PUR,M,ONLINE\n",
            "transactions_2024-01-02_000.csv": HEADER + "T2,A1,2024-01-02,2.00,XXX,M,ONLINE\n",
        }
    )
    pipeline.load_bronze_codes(spark, lake, "r")
    for d in (1, 2):
        pipeline.load_bronze_day(spark, lake, "transactions", D(2024, 1, d), "r")
    pipeline.run_silver_dates(spark, lake, [D(2024, 1, 1), D(2024, 1, 2)], "r", on_violation="report")
    first = sorted(os.listdir(f"{lake.silver_transactions}/date=2024-01-01"))
    with pytest.raises(AssertionError):
        pipeline.run_silver_day(spark, lake, D(2024, 1, 2), "r2", on_violation="raise")
    assert sorted(os.listdir(f"{lake.silver_transactions}/date=2024-01-01")) == first
    day = pipeline.run_silver_day(spark, lake, D(2024, 1, 5), "r3", on_violation="raise")
    assert day.count() == 0
    assert pipeline.silver_transactions(spark, lake).count() == 2


def test_local_sessions_take_a_checkpoint_folder_of_their_own():
    """Spark refuses to change its checkpoint setting in a running session, so the folder alone is set."""
    folders = []

    def refuse(key, value):
        raise AssertionError(f"{key} cannot be changed")

    def session(master):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: folders[-1] if folders else None, setCheckpointDir=folders.append
        )
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default, set=refuse))

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077"))
    assert os.path.isdir(checkpoint_root(session("local[2]"))) and len(folders) == 1


def test_records_are_numbered_where_their_file_is_read(spark):
    # Made-up records for the test; the third file has a header of its own.
    sizes = {"transactions_2024-01-01_000.csv": 7, "transactions_2024-01-01_001.csv": 1, "transactions_2024-01-02_000.csv": 5}
    files = {name: HEADER + "".join(f"T{i},A1,2024-01-01,1.00,PUR,M,ONLINE\n" for i in range(1, n + 1)) for name, n in sizes.items()}
    lake = _landing({**files, "transactions_2024-01-03_000.csv": REORDERED})
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        records = read_csv_records(spark, [lake.landing_file(n) for n in [*sizes, "transactions_2024-01-03_000.csv"]])
        rows = [(r["_source_file"], r["_source_row_number"], r["transaction_id"]) for r in records.collect()]
    finally:
        spark.conf.set(batch, usual)
    expected = [(name, i, f"T{i}") for name, n in sizes.items() for i in range(1, n + 1)]
    assert sorted(rows) == sorted([*expected, ("transactions_2024-01-03_000.csv", 1, "T5")])
    assert "Exchange" not in records._jdf.queryExecution().executedPlan().toString()
