"""Parquet writes with publish semantics, through Hadoop's FileSystem API.

A table is a directory of Parquet part files.  Writers never expose a
half-written directory.  Write-once tables and single partitions go to a hidden
sibling (a name starting with '.', which Spark's partition discovery skips), are
verified there, and are then moved into place with directory renames.  Tables that
are replaced as a whole have two slots and a marker that says which one is
current (:func:`publish`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class TargetExists(RuntimeError):
    """A write-once target is already present."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library created (staging or backup directories)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, _path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def set_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, by which streams order the files that wait."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, millis, -1)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory (and its parents); an empty partition directory holds no rows."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """File names (not paths) in ``folder`` matching a glob, sorted."""
    fs, p = _fs(spark, folder)
    statuses = fs.globStatus(_path(spark, f"{folder.rstrip('/')}/{pattern}"))
    if statuses is None:
        return []
    return sorted(s.getPath().getName() for s in statuses)


def read_first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (a CSV header), read without starting a job."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    line = line or ""
    return line[1:] if line.startswith("﻿") else line


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (e.g. a header-only CSV) through the file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _sibling(path: str, tag: str) -> str:
    head, _, leaf = path.rstrip("/").rpartition("/")
    return f"{head}/.{leaf}.{tag}-{uuid.uuid4().hex[:12]}"


def write_counted(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None, replace: str = "static"
) -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write.

    Overwriting replaces the whole table, or with ``replace="dynamic"`` only the partitions that ``df`` has rows for.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("partitionOverwriteMode", replace)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def check_count(path: str, found: int, written: int) -> None:
    """Stop a load whose files do not hold the rows that were written to them."""
    if found != written:
        raise AssertionError(f"{path} holds {found} rows, but {written} were written to it")


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Move ``staged`` to ``target``, replacing any previous version."""
    backup = None
    if exists(spark, target):
        backup = _sibling(target, "previous")
        rename(spark, target, backup)
    try:
        rename(spark, staged, target)
    except Exception:
        if backup is not None:
            rename(spark, backup, target)
        raise
    if backup is not None:
        delete(spark, backup)


def recover(spark: SparkSession, folder: str) -> None:
    """Finish swaps that stopped half way in ``folder``: put back a version without a successor, drop others.

    Only one job may write to the folder at a time.
    """
    for hidden in list_names(spark, folder, ".*.previous-*"):
        target = f"{folder.rstrip('/')}/{hidden[1:].rpartition('.previous-')[0]}"
        if exists(spark, target):
            delete(spark, f"{folder.rstrip('/')}/{hidden}")
        else:
            rename(spark, f"{folder.rstrip('/')}/{hidden}", target)


def set_aside(spark: SparkSession, path: str) -> str | None:
    """Move ``path`` to a hidden sibling and return that name (None if absent).

    The caller deletes the sibling once the replacement is in place.
    """
    if not exists(spark, path):
        return None
    hidden = _sibling(path, "previous")
    rename(spark, path, hidden)
    return hidden


def write_once(df: DataFrame, target: str, verify: bool = True) -> int:
    """Write a new table or partition directory; raise :class:`TargetExists` if it is there.

    The data is written to a hidden sibling, read back and counted, then
    moved into place.  An existing target is left untouched.
    """
    spark = df.sparkSession
    if exists(spark, target):
        raise TargetExists(f"{target} is written only once and is already there")
    staged = _sibling(target, "staging")
    try:
        written = write_counted(df, staged)
        if verify:
            found = spark.read.schema(df.schema).parquet(staged).count()
            check_count(staged, found, written)
        if exists(spark, target):
            raise TargetExists(f"{target} is written only once and is already there")
        rename(spark, staged, target)
    finally:
        delete(spark, staged)
    return written


#: Markers of a published table, one per version: ``_version-<number>-<slot>``.
_MARKER = "_version-"


def current(spark: SparkSession, table: str) -> str | None:
    """The folder with the newest whole version of a published table; None before the first."""
    markers = list_names(spark, table, f"{_MARKER}*")
    return f"{table.rstrip('/')}/{markers[-1][-1]}" if markers else None


def stage(df: DataFrame, target: str, partition_by: list[str] | None = None) -> tuple[int, str]:
    """Write ``df`` as the next version of the table ``target``, which readers do not see yet.

    Returns the rows written and the marker that :func:`promote` needs.
    """
    spark, root = df.sparkSession, target.rstrip("/")
    markers = list_names(spark, target, f"{_MARKER}*")
    number, slot = (int(markers[-1][len(_MARKER) : -2]) + 1, "ab"[markers[-1][-1] == "a"]) if markers else (1, "a")
    written = write_counted(df, f"{root}/{slot}", mode="overwrite", partition_by=partition_by)
    return written, f"{root}/{_MARKER}{number:010d}-{slot}"


def promote(spark: SparkSession, marker: str) -> None:
    """Make a staged version current, in one step."""
    write_text(spark, marker, "")


def publish(
    df: DataFrame,
    target: str,
    check: Callable[[DataFrame], None] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Make ``df`` the newest version of the table ``target``; returns the rows written.

    A table has two slots, ``a`` and ``b``.  The new version is written to the slot
    that is not current and read back by ``check``.  An empty marker file, created in
    one step, then makes it current.  Readers who ask :func:`current` therefore find a
    whole version at any time, and those still reading the previous one keep it until
    the publish after this.  A stop or a failed check leaves the current version alone.
    ``df`` may read the current version.
    """
    written, marker = stage(df, target, partition_by)
    if check is not None:
        check(df.sparkSession.read.schema(df.schema).parquet(f"{target.rstrip('/')}/{marker[-1]}"))
    promote(df.sparkSession, marker)
    return written


def empty_out(spark: SparkSession, folder: str) -> None:
    """Overwrite a folder of table files with no rows, so that nothing it held can be read again."""
    if exists(spark, folder):
        spark.range(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def outdated(spark: SparkSession, table: str) -> list[str]:
    """Folders of a table that readers no longer see: the slot that is not current, and what stopped jobs left."""
    root, now = table.rstrip("/"), current(spark, table)
    slots = [f"{root}/{slot}" for slot in "ab" if now is not None and f"{root}/{slot}" != now]
    inside = [f"{folder}/{name}" for folder in {root, now or root} for name in list_names(spark, folder, ".*-*")]
    return [folder for folder in slots + inside if exists(spark, folder) and not folder.endswith(".crc")]


def append(df: DataFrame, target: str) -> int:
    """Append rows to a table (new part files; earlier files are never changed)."""
    return write_counted(df, target, mode="append")


def partition_path(table: str, column: str, value) -> str:
    return f"{table.rstrip('/')}/{column}={value}"
