"""Helpers for processing a task's text in size-bounded chunks and converting it between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per chunk. This is a soft limit: a chunk ends with the first document that crosses it.
PIECE_BYTES = 2 << 20


def pieces(column: pa.Array, target_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Split a text or binary column into consecutive row slices of about ``target_bytes`` each."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or merge a task's input into batches with about ``target_bytes`` of data in ``column``."""
    buffered: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        for row_slice in pieces(batch[column], target_bytes // 8):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1][column].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's input so that no key spans two batches. The input must be sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_values(column: pa.Array) -> Iterator[str | bytes]:
    """Yield the values of a text or binary column without materializing them all as Python objects at once."""
    for row_slice in pieces(column):
        yield from column[row_slice].to_pylist()


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a text or binary column and its row offsets, including the end offset."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets like :func:`flatten_bytes`, with a newline appended to each text."""
    joined = "".join(f"{text}\n" for text in texts).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat data and byte offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``n`` repeated ``counts[n]`` times, and each entry's zero-based position in its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
