"""Split texts into short segments such that identical byte windows always get the same anchor.

A window's anchor is its minimizer: the smallest hash among its n-grams. A segment is a run of
consecutive windows with the same anchor, so each anchor can be searched for repeats independently.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shapegrid.llm.batches import expand_counts

# Windows per chunk, sized so that their hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Per-segment arrays: text index, offset in the text, window count, anchor, and whether the anchor may recur in it."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-byte substring at each position."""

    def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> np.uint64(29)
        mixed ^= left
        mixed += right
        mixed *= _MULTIPLIER
        return mixed

    return _sliding_reduce((data + np.uint64(1)) * _MULTIPLIER, width, mix)


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> Segments:
    """Split concatenated texts into segments, using ``gram``-byte n-grams as anchors.

    Every window belongs to exactly one segment, which is shorter than ``2 * window - gram + 1`` bytes.
    A text's segments do not depend on neighboring texts.
    """
    change_positions, anchors, recurrences = _find_anchor_changes(data, window, gram)
    window_counts = np.maximum(np.diff(bounds) - window + 1, 0)
    split_points = np.sort(
        np.concatenate([change_positions, bounds[:-1], bounds[:-1] + window_counts])
    )
    run_starts = split_points[:-1]
    run_lengths = np.diff(split_points)
    run_starts = run_starts[run_lengths > 0]
    run_lengths = run_lengths[run_lengths > 0]
    row = bounds.searchsorted(run_starts, "right") - 1
    run_lengths[run_starts - bounds[row] >= window_counts[row]] = 0
    is_periodic = recurrences.searchsorted(
        run_starts + run_lengths
    ) > recurrences.searchsorted(run_starts, "right")

    max_windows = window - gram + 1
    run, segment_index = expand_counts(-(-run_lengths // max_windows))
    return Segments(
        row[run],
        (run_starts[run] + segment_index * max_windows - bounds[row[run]]).astype(
            np.int32
        ),
        np.minimum(run_lengths[run] - segment_index * max_windows, max_windows).astype(
            np.int32
        ),
        anchors[change_positions.searchsorted(run_starts[run], "right") - 1].view(
            np.int64
        ),
        is_periodic[run],
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, the new anchors, and the positions where its hash recurs."""
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        # Consecutive chunks overlap by one window to detect anchor changes at chunk boundaries.
        hashes = hash_substrings(data[start : start + _CHUNK_SIZE + window], gram)
        minimizers = _sliding_reduce(hashes, window - gram + 1, np.minimum)
        changed = np.append(start == 0, minimizers[1:] != minimizers[:-1])
        recurs = np.append(False, hashes[window - gram + 1 :] == minimizers[:-1])
        chunk_results.append(
            (
                start + np.flatnonzero(changed),
                minimizers[changed],
                start + np.flatnonzero(recurs),
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*chunk_results, strict=True))


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
