"""Arrow-batched work on a few columns, in small slices so that long texts don't pile up in a worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()), "array<double>": pa.list_(pa.float64()),
}
SLICE_ROWS = 256
SLICE_BYTES = 4 << 20


def cut(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows whose texts have at most ``size`` bytes, or of one row with a longer text."""
    for batch in batches:
        upto = np.zeros(batch.num_rows + 1, np.int64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
                upto[1:] += np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            fits = int(np.searchsorted(upto, upto[at] + size, side="right")) - 1
            end = min(at + rows, max(at + 1, fits))
            yield batch.slice(at, end - at)
            at = end


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[list[list]]:
    """The columns of each slice (see :func:`cut`) as Python lists."""
    for part in cut(batches, rows, size):
        yield [column.to_pylist() for column in part.columns]


def to_batch(columns: Iterable, schema: Mapping[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[t]) for c, t in zip(columns, schema.values())],
                                      names=list(schema))


def map_slices(df: DataFrame, work: Callable[..., Iterator[Iterable]], schema: Mapping[str, str],
               rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> DataFrame:
    """Stream the rows of ``df`` through ``work``.

    ``work`` gets an iterator of column lists and yields lists of output
    columns in the order of ``schema`` (name to Spark type, see ``TYPES``).
    """
    def run(batches):
        for columns in work(slices(batches, rows, size)):
            yield to_batch(columns, schema)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in schema.items()))


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column (names don't depend on case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
