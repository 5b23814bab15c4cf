"""The file-arrival stream and the per-batch file list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def file_arrivals(spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of newly landed files matching ``pattern``: ``path`` and ``arrived_at``.

    Only file metadata is selected, so Spark never reads file contents here.
    Files are offered oldest first; with ``files_per_batch=1`` each
    micro-batch holds exactly one file.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .load(folder)
        .select("path", F.col("modificationTime").alias("arrived_at"))
    )


def batch_files(batch: DataFrame) -> list[str]:
    """Paths of one micro-batch in arrival order, ties by name (bounded by files per batch)."""
    rows = batch.select("path", "arrived_at").collect()
    return [r["path"] for r in sorted(rows, key=lambda r: (r["arrived_at"], r["path"].rsplit("/", 1)[-1]))]


def start_file_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    checkpoint: str,
    handle: Callable[[list[str], int], None],
    name: str | None = None,
    files_per_batch: int = 1,
    trigger_seconds: float = 0.5,
) -> StreamingQuery:
    """Start a query calling ``handle(paths, batch_id)`` for every micro-batch of new files."""

    def run(batch: DataFrame, batch_id: int) -> None:
        paths = batch_files(batch)
        if paths:
            handle(paths, batch_id)

    writer = (
        file_arrivals(spark, folder, pattern, files_per_batch)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
