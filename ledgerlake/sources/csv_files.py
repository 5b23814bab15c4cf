"""Delivered CSV files read as bronze rows.

Every field stays text: no type inference, no trimming, and an empty or
absent field becomes ''.  Files are parsed with quoted multi-line records
(doubled quotes escape a quote), so each file is read whole by one task, in
record order.  Files with different headers are read per header and stacked
by column name, so a reordered or added column binds to the right name.  An
optional column reads as NULL for files that do not carry it.

A record with fewer fields than its header is filled up with ''.  One with more
would shift its values into the wrong columns, so it stops the load.
:func:`audit_records` finds such records beforehand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.sinks import storage


#: Headers read at the same time.
HEADER_READERS = 16

#: Receives the text of a record whose number of fields is not the header's.
UNEVEN = "__uneven"

#: A quoted field, from one separator to the next; its commas separate nothing.
_QUOTED = r'(?<=^|,)"(?:[^"]|"")*+"(?=,|$)'


class LineageCollision(ValueError):
    """A delivered header already uses a lineage column name."""


def _header(spark: SparkSession, path: str) -> str:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"there is no delivered file at {path}")
    return storage.read_first_line(spark, path)


def headers_of(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Header line -> files that have it; raises FileNotFoundError for a missing path and for no paths at all."""
    if not paths:
        raise FileNotFoundError("no source files given")
    by_header: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for path, header in zip(paths, readers.map(lambda p: _header(spark, p), paths)):
            by_header.setdefault(header, []).append(path)
    return by_header


def _parsed(spark: SparkSession, columns: list[str], paths: list[str]) -> DataFrame:
    """Records of files with one header, their file, order, and whether they have too many fields.

    The parser marks records with another number of fields than the header.  Only
    those few are counted again, since a missing last field and an empty extra one
    both read as NULL.
    """
    schema = StructType([StructField(c, StringType(), True) for c in [*columns, UNEVEN]])
    separators = F.length(F.regexp_replace(F.regexp_replace(UNEVEN, _QUOTED, ""), "[^,]", ""))
    # Spark refuses to read the mark alone, so a column that is always read stands in where it is missing.
    even = F.length(F.col(columns[0])) < 0
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", UNEVEN)
        .csv(paths)
        .withColumn("_source_file", F.col("_metadata.file_name"))
        .withColumn("__order", F.monotonically_increasing_id())
        .withColumn("__long", F.coalesce(separators >= len(columns), even, F.lit(False)))
    )


def _places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The 1-based place of each record in its file, from the file names and running numbers of one task's records."""
    file, start = None, 0
    for files, order in batches:
        order = order.to_numpy()
        if len(order):
            begins = np.append(0, np.flatnonzero(pc.not_equal(files[1:], files[:-1])) + 1)
            starts = order[begins]
            if files[0].as_py() == file:
                starts[0] = start
            file, start = files[-1].as_py(), starts[-1]
            order = order - np.repeat(starts, np.diff(np.append(begins, len(order)))) + 1
        yield pa.array(order, pa.int64())


def _numbered(records: DataFrame) -> DataFrame:
    """Records with their 1-based place in their file.

    One task reads all of a file in order, so places are counted there and no record moves.
    """
    place = F.arrow_udf(_places, "bigint").asNondeterministic()
    return records.withColumn(schemas.ROW_NUMBER, place("_source_file", "__order"))


def audit_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Per file with records: ``file_name``, ``records``, ``long_records`` and ``first_long_record``.

    Long records have more fields than the file's header; the first one's place is NULL without any.
    """
    parts = [_parsed(spark, header.split(","), group) for header, group in headers_of(spark, paths).items()]
    flags = reduce(DataFrame.unionByName, [p.select("_source_file", "__order", "__long") for p in parts])
    return _numbered(flags).groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("__long").alias("long_records"),
        F.min(F.when(F.col("__long"), F.col(schemas.ROW_NUMBER))).alias("first_long_record"),
    )


def read_csv_records(
    spark: SparkSession,
    paths: list[str],
    fields: list[str] | None = None,
    optional_leading: list[str] | None = None,
) -> DataFrame:
    """The records of ``paths`` with ``_source_row_number``, text payload and ``_source_file``.

    Payload columns: ``optional_leading`` ones that some header carries,
    then ``fields`` (always present, '' where a file lacks them), then any
    other header column in first-seen order.  Without ``fields`` the union of
    the headers is used.  Optional columns are NULL for files without them.
    Raises FileNotFoundError for a missing path before reading anything.
    """
    by_header = {tuple(header.split(",")): group for header, group in headers_of(spark, paths).items()}
    seen = list(dict.fromkeys(c for columns in by_header for c in columns))
    taken = [c for c in seen if c in schemas.LINEAGE or c == schemas.ROW_NUMBER]
    if taken:
        raise LineageCollision(f"the file's header uses the name of a lineage column: {taken[0]}")
    if fields is None:
        payload = seen
    else:
        lead = [c for c in (optional_leading or []) if c in seen]
        payload = lead + list(fields) + [c for c in seen if c not in lead and c not in fields]
    filled = set(payload) - set(optional_leading or [])
    too_long = F.raise_error(F.concat(F.lit("a record has more fields than its header in "), F.col("_source_file")))
    parts = []
    for columns, group in by_header.items():
        values = [
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in columns else F.lit("" if c in filled else None).cast("string").alias(c)
            for c in payload
        ]
        source = F.when(F.col("__long"), too_long).otherwise(F.col("_source_file")).alias("_source_file")
        parts.append(_parsed(spark, list(columns), group).select(*values, source, "__order"))
    return _numbered(reduce(DataFrame.unionByName, parts)).select(schemas.ROW_NUMBER, *payload, "_source_file")


def with_lineage(records: DataFrame, run_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Add the load instant and run id after the source file name."""
    return records.withColumn("_ingested_at", F.lit(ingested_at).cast("timestamp")).withColumn(
        "_pipeline_run_id", F.lit(run_id)
    )
