"""Find maximal repeats within a single task's texts using an enhanced suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval, and these intervals form a
tree (Abouelhoda et al., "Replacing Suffix Trees with Enhanced Suffix Arrays"). Every LCP interval is
right-maximal; it is a maximal repeat if it is also left-diverse, i.e. its preceding bytes differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shapegrid.llm.batches import expand_counts
from shapegrid.llm.stretches import hash_substrings

# Sentinel used when there is no preceding byte, or when the preceding bytes differ.
LEFT_DIVERSE = -1


class RepeatOccurrences(NamedTuple):
    """One entry per occurrence of a maximal repeat, ordered by text, with the repeat's earliest occurrence."""

    row: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first_row: np.ndarray
    first_offset: np.ndarray


def find_maximal_repeats(
    data: np.ndarray, bounds: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> RepeatOccurrences:
    """Find every occurrence of every maximal repeat of at least ``min_length`` bytes in short, concatenated texts.

    A text flagged in ``has_duplicates`` represents several identical texts, and is reported once for all of them.
    """
    row, starts, left_bytes = _find_branching_suffixes(
        data, bounds, has_duplicates, min_length
    )
    order, lcp = _sort_suffixes(data, starts, bounds[row + 1] - starts)
    row, starts = row[order], starts[order]
    lcp[lcp < min_length] = 0
    intervals = np.array(
        list(
            iter_left_diverse_intervals(
                lcp.tolist(), left_bytes[order].tolist(), starts.tolist()
            )
        ),
        np.int64,
    )
    low, high, length, first_start = intervals.reshape(-1, 4).T

    interval, position = expand_counts(high - low)
    suffix = low[interval] + position
    selected = np.flatnonzero(np.diff(starts, prepend=-1)[suffix])
    selected = selected[np.argsort(starts[suffix[selected]], kind="stable")]
    interval = interval[selected]
    suffix = suffix[selected]
    first_row = bounds.searchsorted(first_start, "right") - 1
    offset = starts - bounds[row]
    first_offset = first_start - bounds[first_row]
    columns = (
        row[suffix],
        offset[suffix],
        length[interval],
        first_row[interval],
        first_offset[interval],
    )
    return RepeatOccurrences(*(column.astype(np.int32) for column in columns))


def iter_left_diverse_intervals(
    lcp: list[int], left_bytes: list[int], starts: list[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``low, high, length, first_start`` for each left-diverse LCP interval, in post-order.

    ``lcp[n]`` is the length of the prefix that suffix ``n`` shares with the next, or 0 for the last
    suffix. The stack holds the open intervals, each with its common preceding byte and earliest start.
    """
    stack = [[0, 0, LEFT_DIVERSE, 0]]
    for suffix, (prefix_length, left_byte, first_start) in enumerate(
        zip(lcp, left_bytes, starts, strict=True)
    ):
        low = suffix
        while prefix_length <= stack[-1][0]:
            parent = stack[-1]
            parent[2] = left_byte if left_byte == parent[2] else LEFT_DIVERSE
            parent[3] = min(first_start, parent[3])
            if prefix_length == parent[0]:
                break
            length, low, left_byte, first_start = stack.pop()
            if left_byte == LEFT_DIVERSE:
                yield low, suffix + 1, length, first_start
        else:
            stack.append([prefix_length, low, left_byte, first_start])


def _find_branching_suffixes(
    data: np.ndarray, bounds: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and preceding byte of each suffix that could begin a maximal repeat.

    Suffixes are grouped by the hash of their first ``min_length`` bytes. A group is pruned if it has
    only one suffix or all of its suffixes follow the same byte, since no maximal repeat can start there.
    The longest suffix of a text with duplicates is included twice.
    """
    row, offset = expand_counts(np.maximum(np.diff(bounds) - min_length + 1, 0))
    duplicate_indices = np.flatnonzero((offset == 0) & has_duplicates[row])
    row = np.append(row, row[duplicate_indices])
    offset = np.append(offset, offset[duplicate_indices])
    starts = bounds[row] + offset
    left_bytes = np.where(offset > 0, data[starts - 1].astype(np.int16), LEFT_DIVERSE)

    prefix_hashes = hash_substrings(data, min_length)[starts]
    order = prefix_hashes.argsort()
    prefix_hashes = prefix_hashes[order]
    sorted_left = left_bytes[order]
    same_hash = prefix_hashes[1:] == prefix_hashes[:-1]
    group_ids = np.cumsum(np.append(False, ~same_hash))[: len(order)]
    is_left_diverse = np.zeros(len(order), bool)
    is_left_diverse[
        group_ids[1:][
            same_hash
            & (
                (sorted_left[1:] != sorted_left[:-1])
                | (sorted_left[1:] == LEFT_DIVERSE)
            )
        ]
    ] = True
    selected = order[is_left_diverse[group_ids]]
    selected = selected[starts[selected].argsort()]
    return row[selected], starts[selected], left_bytes[selected]


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as a stable sort order of the given suffixes, and each one's LCP length with the next."""
    text = data.tobytes()
    suffixes = [
        text[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    ]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    width, lengths = lengths.max(initial=0) + 1, lengths[order]
    suffix_bytes = sliding_window_view(np.pad(data, (0, width)), width)[starts[order]]
    mismatches = suffix_bytes[1:] != suffix_bytes[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return order, np.append(mismatches.argmax(axis=1), 0)[: len(order)]
