"""Extend the intervals that the stack scan finds within segments to maximal repeats over full texts.

A maximal repeat starts at a *head*, a left-diverse window (its occurrences are preceded by different bytes).
From there, occurrences can only diverge at a right-diverse window. The most frequent next byte is the default
edge, and any other is a *branch*. The text after a head is therefore determined by its branches alone, up to the
first that no other occurrence takes; there are usually only one or two, regardless of the repeat's length.

Occurrences of a head that have taken the same branches lie on the same *path* of the interval tree. The
interval at each length along a path contains the occurrences that have not branched off earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.llm.batches import to_binary_column, flatten_bytes
from shapegrid.llm.corpus import KEY_TYPE
from shapegrid.llm.suffix_array import LEFT_DIVERSE, RepeatOccurrences

# A head mark stores its preceding byte and the 128-bit hash of its initial path. A branch mark stores its next byte.
_MARK_DTYPE = np.dtype(
    [("offset", "<i4"), ("byte", "<i2"), ("is_head", "<i2"), ("path", "<u8", 2)]
)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0x2545F4914F6CDD1D], np.uint64)

PATH_COLUMNS = ["path_high", "path_low"]


def mark_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    context_bytes: list[np.ndarray],
    counts: np.ndarray,
    repeats: RepeatOccurrences,
    window_size: int,
) -> pa.Array:
    """Return packed head and branch marks for each distinct segment, from the first and last windows of ``repeats``.

    ``context_bytes`` holds the bytes before and after each segment, and ``counts`` its number of occurrences.
    """
    repeat_starts = bounds[repeats.row] + repeats.offset
    padded = np.pad(data, (0, window_size))

    segment_idx, starts, window_ids, windows = _dictionary_encode_windows(
        padded, bounds, repeat_starts, window_size
    )
    left_bytes = np.where(
        starts > bounds[segment_idx], padded[starts - 1], context_bytes[0][segment_idx]
    )
    left_by_window = np.empty(len(windows), left_bytes.dtype)
    left_by_window[window_ids] = left_bytes
    is_head = np.isin(
        window_ids,
        window_ids[
            (left_bytes == LEFT_DIVERSE) | (left_bytes != left_by_window[window_ids])
        ],
        kind="table",
    )
    head_window_ids, hash_idx = np.unique(window_ids[is_head], return_inverse=True)
    path_hashes = np.frombuffer(
        b"".join(
            map(xxhash.xxh3_128_digest, windows.take(head_window_ids).to_pylist())
        ),
        "<u8",
    )
    head_segments = segment_idx[is_head]
    heads = _build_marks((starts - bounds[segment_idx])[is_head], left_bytes[is_head])
    heads["is_head"], heads["path"] = True, path_hashes.reshape(-1, 2)[hash_idx]

    segment_idx, starts, window_ids, _ = _dictionary_encode_windows(
        padded, bounds, repeat_starts + repeats.length - window_size, window_size
    )
    right_bytes = np.where(
        starts + window_size < bounds[segment_idx + 1],
        padded[starts + window_size],
        context_bytes[1][segment_idx],
    )
    edges, edge_idx = np.unique(window_ids * 257 + right_bytes + 1, return_inverse=True)
    edge_weights = np.bincount(
        edge_idx, counts[segment_idx] * (right_bytes != LEFT_DIVERSE), len(edges)
    )
    edge_order = np.lexsort((-edge_weights, edges // 257))
    default_edges = edge_order[np.diff(edges[edge_order] // 257, prepend=-1) > 0]
    branch_bytes = np.where(edge_weights[edge_idx] > 1, right_bytes, LEFT_DIVERSE)
    is_branch = (branch_bytes == LEFT_DIVERSE) | ~np.isin(
        edge_idx, default_edges, kind="table"
    )

    mark_segments = np.concatenate([head_segments, segment_idx[is_branch]])
    marks = np.concatenate(
        [
            heads,
            _build_marks(
                (starts - bounds[segment_idx])[is_branch], branch_bytes[is_branch]
            ),
        ]
    )
    order = mark_segments.argsort(kind="stable")
    return to_binary_column(
        marks[order].view(np.uint8),
        _MARK_DTYPE.itemsize
        * mark_segments[order].searchsorted(np.arange(len(bounds))),
    )


def expand_paths(marked_docs: DataFrame, window_size: int) -> DataFrame:
    """Expand each document's ``key`` and list of ``start, marks`` into one row per head and path that it follows.

    Each row has the head's ``key``, ``start`` and ``left`` byte, and the ``length`` at which it branches on ``byte``.
    """

    def traverse_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_starts, packed_marks = batch["stretches"].flatten().flatten()
            data, bounds = flatten_bytes(packed_marks)
            marks = data.view(_MARK_DTYPE)
            segment_positions = (
                batch["stretches"].value_parent_indices().to_numpy() << 32
                | segment_starts.to_numpy()
            )
            positions = (
                np.repeat(segment_positions, np.diff(bounds) // _MARK_DTYPE.itemsize)
                + marks["offset"]
            )
            heads = np.flatnonzero(marks["is_head"])
            branches = np.flatnonzero(marks["is_head"] == 0)
            branches = branches[positions[branches].argsort()]
            path_hashes = marks["path"][heads]
            next_branch = positions[branches].searchsorted(positions[heads])
            while len(heads):
                length = (
                    positions[branches[next_branch]] - positions[heads] + window_size
                )
                byte = marks["byte"][branches[next_branch]]
                key = batch["key"].take(positions[heads] >> 32)
                start = positions[heads].astype(np.int32)
                columns = [
                    *path_hashes.view(np.int64).T,
                    key,
                    start,
                    marks["byte"][heads],
                    length.astype(np.int32),
                    byte,
                ]
                yield pa.record_batch(
                    columns,
                    names=[*PATH_COLUMNS, "key", "start", "left", "length", "byte"],
                )
                active = byte != LEFT_DIVERSE
                path_hashes = _extend_path_hashes(path_hashes, length << 8 | byte)[
                    active
                ]
                heads = heads[active]
                next_branch = next_branch[active] + 1

    schema = f"path_high bigint, path_low bigint, key {KEY_TYPE}, start int, left smallint, length int, byte smallint"
    return marked_docs.select("key", "stretches").mapInArrow(traverse_paths, schema)


def find_maximal_intervals(paths_df: DataFrame) -> DataFrame:
    """Return the path, ``length``, number of ``occurrences`` and ``first`` occurrence of every maximal repeat.

    Occurrences are pre-aggregated by path and length before the shuffle, so a path has at most one row per byte
    of its longest repeat. An interval is maximal if its occurrences differ in both their preceding and next bytes.
    """
    branch_stats_df = paths_df.groupBy(*PATH_COLUMNS, "length").agg(
        F.count("*").alias("leavers"),
        F.min(F.struct("key", "start")).alias("first"),
        F.min("left").alias("lowest"),
        F.max("left").alias("highest"),
        F.expr(f"min(byte) = {LEFT_DIVERSE} OR min(byte) != max(byte) AS scatters"),
    )
    cumulative_window = (
        Window.partitionBy(*PATH_COLUMNS)
        .orderBy(F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregations = {
        "occurrences": F.sum("leavers"),
        "first": F.min("first"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    intervals_df = branch_stats_df.withColumns(
        {name: agg.over(cumulative_window) for name, agg in aggregations.items()}
    )
    is_maximal = f"occurrences > 1 AND (scatters OR occurrences > leavers) AND (lowest = {LEFT_DIVERSE} OR lowest != highest)"
    return intervals_df.where(is_maximal).select(
        *PATH_COLUMNS, "length", "occurrences", "first"
    )


def _dictionary_encode_windows(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, window_size: int
) -> tuple:
    """Return the segment index, offset and window id of each distinct start, plus the dictionary of window bytes."""
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    starts = np.flatnonzero(is_start)
    windows = to_binary_column(
        sliding_window_view(data, window_size)[starts],
        window_size * np.arange(len(starts) + 1),
    )
    encoded = windows.dictionary_encode()
    return (
        bounds.searchsorted(starts, "right") - 1,
        starts,
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
    )


def _build_marks(offsets: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
    marks = np.zeros(len(offsets), _MARK_DTYPE)
    marks["offset"], marks["byte"] = offsets, byte_values
    return marks


def _extend_path_hashes(
    path_hashes: np.ndarray, branch_codes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the child paths reached by taking the given branches."""
    mixed = (path_hashes ^ branch_codes.view(np.uint64)[:, None]) * _MULTIPLIERS
    return (mixed ^ mixed[:, ::-1] >> 29) * _MULTIPLIERS
