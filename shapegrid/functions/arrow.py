"""Convert fixed-length array columns between Spark, Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Chunk size limits, which bound the memory a task uses for temporary matrices.
CHUNK_ROWS = 4096
CHUNK_BYTES = 8 << 20

Columns = Mapping[str, np.ndarray | pa.Array]


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert each array to a matrix row. Raise ``ValueError`` on null arrays, null elements or unequal lengths."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten()
    lengths = np.diff(column.offsets.to_numpy())
    width = lengths.max(initial=0)
    if column.null_count or values.null_count or (lengths != width).any():
        raise ValueError(
            "series must have one common length and no null points; validate them first"
        )
    return values.to_numpy().astype(dtype, copy=False).reshape(len(column), width)


def sparse_to_dense(column: pa.ChunkedArray, field: str, width: int) -> np.ndarray:
    """Convert each array of structs to a dense matrix row, summing ``field`` by ``pos``."""
    lists = column.combine_chunks()
    entries = lists.flatten()
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    flat_idx = row_idx * width + entries.field("pos").to_numpy()
    return np.bincount(
        flat_idx, entries.field(field).to_numpy(), len(lists) * width
    ).reshape(len(lists), width)


def to_arrow_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array with one list per row."""
    if not isinstance(values, np.ndarray):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def append_columns(table: pa.Table, new_columns: Columns) -> pa.Table:
    return pa.table(
        [*table.columns, *map(to_arrow_array, new_columns.values())],
        names=[*table.column_names, *new_columns],
    )


def get_ddl_fields(df: DataFrame, names: Iterable[str], prefix: str = "") -> list[str]:
    """Return the DDL field definitions of the named columns."""
    return [
        f"`{prefix}{name}` {df.schema[name].dataType.simpleString()}" for name in names
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Yield a task's input in non-empty chunks of ``max_rows`` rows, or fewer if that would exceed ``CHUNK_BYTES``."""
    buffer = None
    for batch in filter(len, batches):
        chunk_size = min(
            max_rows, max(1, CHUNK_BYTES * batch.num_rows // max(batch.nbytes, 1))
        )
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def derive_columns(
    df: DataFrame,
    compute_fn: Callable[[pa.Table], Columns],
    derived_schema: str,
    keep_cols: Sequence[str],
    reads: Sequence[str] = ("points",),
) -> DataFrame:
    """Return ``keep_cols``, followed by the ``derived_schema`` columns that ``compute_fn`` derives from ``reads``.

    Only the columns named here are sent to Python, so column pruning still applies to the underlying scan.
    """
    keep_cols = list(keep_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from append_columns(
                chunk.select(keep_cols), compute_fn(chunk)
            ).to_batches()

    input_cols = [f"`{name}`" for name in dict.fromkeys([*keep_cols, *reads])]
    return df.selectExpr(*input_cols).mapInArrow(
        process_partition, ", ".join([*get_ddl_fields(df, keep_cols), derived_schema])
    )
