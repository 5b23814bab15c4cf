"""Versioned state tables committed atomically with a micro-batch id."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sinks import storage


class BatchState:
    """A table with a version per micro-batch; the commit file of the highest batch names the current one.

    ``commit`` writes the new version, then its commit file with one rename.
    Nothing that an earlier commit needs is touched before that, so a stop at
    any point leaves a whole version.  ``done(batch)`` tells whether a batch was
    already applied, which makes replays no-ops.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def meta(self) -> dict:
        """The current commit's record; empty before the first."""
        commits = storage.list_names(self.spark, self.root, "commit-*.json")
        return json.loads(storage.read_first_line(self.spark, f"{self.root}/{commits[-1]}")) if commits else {}

    def last_batch(self) -> int:
        return int(self.meta().get("batch", -1))

    def done(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def read(self) -> DataFrame:
        current = self.meta()
        if not current:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{current['version']}")

    def commit(self, df: DataFrame, batch_id: int, extra: dict | None = None) -> None:
        old = self.meta()
        version = f"v{batch_id:012d}-{uuid.uuid4().hex[:6]}"
        df.write.parquet(f"{self.root}/{version}")
        staged = f"{self.root}/.commit-{uuid.uuid4().hex[:8]}"
        storage.write_text(self.spark, staged, json.dumps({"batch": batch_id, "version": version, **(extra or {})}) + "\n")
        storage.rename(self.spark, staged, f"{self.root}/commit-{batch_id:012d}.json")
        if old:
            storage.delete(self.spark, f"{self.root}/{old['version']}")
            storage.delete(self.spark, f"{self.root}/commit-{old['batch']:012d}.json")
