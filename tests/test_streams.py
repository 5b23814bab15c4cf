"""Streams that find many files waiting."""

from __future__ import annotations

import pytest

from ledgerlake.jobs import pipeline
from ledgerlake.sinks import storage
from ledgerlake.sources.csv_files import read_csv_records
from ledgerlake.streaming import jobs
from ledgerlake.streaming.jobs import BronzeIngest, LateDropCounter, TransactionDedupStream
from tests.test_runs_and_restarts import FILES, WEEKS, D, new_lake


def waiting_files(lake) -> list[str]:
    return [lake.landing_file(n) for n in sorted(FILES | WEEKS) if n.startswith("transactions")]


def test_late_records_are_counted_alike_in_one_batch_and_in_many(spark, monkeypatch):
    lake = new_lake(FILES | WEEKS)
    paths = waiting_files(lake)
    single, together = (LateDropCounter(spark, f"{lake.root}/{name}") for name in ("single", "together"))
    for i, path in enumerate(paths):
        single([path], i)
    reads = []
    monkeypatch.setattr(jobs, "read_csv_records", lambda *a, **k: reads.append(a[1]) or read_csv_records(*a, **k))
    together(paths, 0)
    assert reads == [paths]
    counts = sorted(map(tuple, together.counts().collect()))
    assert counts == sorted(map(tuple, single.counts().collect()))
    assert (D(2024, 1, 3), 0, 1) in counts


def test_ingest_adds_the_files_of_a_batch_together_and_once(spark):
    lake = new_lake(FILES | WEEKS)
    paths = waiting_files(lake)
    ingest = BronzeIngest(spark, lake, "r", f"{lake.root}/ingest")
    ingest(paths[:3], 0)
    assert len(storage.list_names(spark, lake.run_log, "*.json")) == 1
    ingest(paths, 1)
    rows = {r["file_name"]: r["records"] for r in ingest.files().collect()}
    assert rows == {p.rpartition("/")[2]: n for p, n in zip(paths, (2, 2, 1, 2, 2))}
    assert pipeline.bronze_transactions(spark, lake).count() == 9


def test_dedup_passes_the_first_copy_of_a_batch_with_many_files(spark):
    lake = new_lake(FILES | WEEKS)
    stream = TransactionDedupStream(spark, f"{lake.root}/dedup")
    stream(waiting_files(lake), 0)
    passed = {r["transaction_id"]: (r["_source_file"], r["_source_row_number"]) for r in stream.output().collect()}
    assert sorted(passed) == ["T1", "T2", "T3", "T4", "T5", "T6", "T7"]
    assert passed["T1"] == ("transactions_2024-01-02_000.csv", 1)


def test_dedup_keeps_the_keys_of_what_it_wrote_without_a_copy_of_the_records(spark, monkeypatch):
    lake = new_lake(FILES | WEEKS)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda *a, **k: pytest.fail("the records were stored once more"))
    stream = TransactionDedupStream(spark, f"{lake.root}/dedup")
    for i, path in enumerate(waiting_files(lake) * 2):
        stream([path], i)
    assert sorted(r["transaction_id"] for r in stream.output().collect()) == ["T1", "T2", "T3", "T4", "T5", "T6", "T7"]
