"""Jobs that change a running lake, on a few small files: stops, refusals, further feeds, code lists and erasure."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from ledgerlake.jobs import pipeline
from ledgerlake.jobs.lake import read_published, run_log
from ledgerlake.sinks import storage
from tests.test_runs_and_restarts import  TXN

SHIFTED = TXN + 'T8,A1,2024-01-04,2.00,PUR,"Tea, cakes",ONLINE\nT9,A1,2024-01-04,1,234.50,PUR,Cafe,\n'


class Killed(BaseException):
    """Stands for a process that ends without warning."""


def test_readers_keep_a_whole_report_while_the_next_is_written(spark, tmp_path):
    table = str(tmp_path / "report")
    storage.publish(spark.range(5), table)
    reader = read_published(spark, table)
    storage.write_counted(spark.range(1), f"{table}/b")  # stopped before its marker
    assert read_published(spark, table).count() == 5
    storage.publish(spark.range(7), table)
    assert (reader.count(), read_published(spark, table).count()) == (5, 7)


def contents_of_bronze(spark, lake):
    return sorted(map(str, pipeline.bronze_transactions(spark, lake).collect()))
