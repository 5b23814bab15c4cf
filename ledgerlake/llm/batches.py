"""Run a Python function over columns of a DataFrame, a batch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Rows and bytes of text handed to the function at once; only a single longer text exceeds the latter.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1024, 2 << 20


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts that keep to both bounds."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        elif pa.types.is_list(column.type):
            sizes += 4 * pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        fitting = np.searchsorted(ends, ends[start] - sizes[start] + BYTES_AT_ONCE, "right")
        stop = max(start + 1, min(int(fitting), start + ROWS_AT_ONCE))
        yield batch.slice(start, stop - start)
        start = stop


def with_results(
    df: DataFrame,
    inputs: Sequence[Column],
    function: Callable[..., Sequence[Sequence]],
    fields: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df``'s rows as struct ``row``, followed by what ``function`` returns for them.

    ``function`` gets one list of values per input column and returns one list
    (or Arrow array) per field of the DDL ``fields``.  The input's own columns (those named in
    ``keep``, or all) stay inside ``row``, so no name of theirs can clash.
    """
    kept = df.columns if keep is None else list(keep)
    row = F.struct(*[df[c].alias(c) for c in kept]) if kept else F.struct(F.lit(0).alias("_"))
    packed = df.select(row.alias("row"), *[c.alias(f"in{i}") for i, c in enumerate(inputs)])
    schema = StructType([StructField("row", packed.schema["row"].dataType), *StructType.fromDDL(fields)])
    types = [f.type for f in to_arrow_schema(schema)][1:]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                results = function(*[part.column(i).to_pylist() for i in range(1, part.num_columns)])
                arrays = [values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind) for values, kind in zip(results, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=names)

    return packed.mapInArrow(run, schema)
