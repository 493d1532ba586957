"""Periodic run detection for the texts in one task, using a dictionary of basic factors.

A basic factor is a substring whose length is a power of two, and the dictionary assigns equal factors
the same id (Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns"). If a run has
period q, and ``size <= q < 2 * size``, its first factors of that size repeat q positions later.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sentinel id for factors that occur only once in their text. It never counts as a match, even with itself.
_UNIQUE_FACTOR_ID = 0


class PeriodicRuns(NamedTuple):
    """Maximal runs with their smallest period, ordered by start and then by period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _FactorLevel(NamedTuple):
    """Factor ids by position for one factor size, and the positions of repeated factors sorted by (id, position)."""

    size: int
    names: np.ndarray
    occurrences: np.ndarray


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> PeriodicRuns:
    """Find runs spanning at least ``min_length`` symbols and two periods in concatenated texts."""
    levels = []
    candidates = [np.empty((2, 0), np.int64)]
    for level in _iter_factor_levels(symbols, offsets):
        levels.append(level.names)
        candidates.append(_find_candidate_periods(level))
    position, period = np.hstack(candidates)
    start = position - _longest_common_extension(
        levels, position, period, backwards=True
    )
    length = (
        position
        + period
        + _longest_common_extension(levels, position, period, backwards=False)
        - start
    )

    runs = np.stack([start, length, period])[
        :, length >= np.maximum(min_length, 2 * period)
    ]
    runs = runs[:, np.lexsort(runs[::-1])]
    # Deduplicate: the same run is found many times, including with multiples of its period.
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return PeriodicRuns(*runs[:, np.lexsort((runs[2], runs[0]))])


def _iter_factor_levels(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_FactorLevel]:
    """Yield factor ids for sizes 1, 2, 4 and so on, until no factor repeats.

    A factor can repeat only if both its halves do, so ordinary text is pruned after a few levels.
    Ids are never shared between texts, so matches cannot cross text boundaries.
    """
    positions, size = np.arange(len(symbols)), 1
    keys = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32 | symbols
    while len(positions):
        order = keys.argsort(kind="stable")
        is_group_start = np.diff(keys[order], prepend=-1) > 0
        is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
        occurrences = positions[order[is_repeated]]
        factor_ids = np.full(len(symbols) + 1, _UNIQUE_FACTOR_ID, np.int32)
        factor_ids[occurrences] = np.cumsum(is_group_start[is_repeated])
        yield _FactorLevel(size, factor_ids, occurrences)

        positions = np.flatnonzero(
            (factor_ids[:-size] != _UNIQUE_FACTOR_ID)
            & (factor_ids[size:] != _UNIQUE_FACTOR_ID)
        )
        keys = (
            factor_ids[positions].astype(np.int64) << 32 | factor_ids[positions + size]
        )
        size *= 2


def _find_candidate_periods(level: _FactorLevel) -> np.ndarray:
    """Return ``position, period`` for factors that repeat at a distance in ``[size, 2 * size)``.

    Occurrences at most half a factor apart form an arithmetic progression, inside a run with a shorter
    period that a lower level finds. A longer period leads to the first element of a later progression,
    and at most three of those are in range.
    """
    size, factor_ids, positions = level
    ids = factor_ids[positions]
    is_start = (np.diff(ids, prepend=_UNIQUE_FACTOR_ID) != 0) | (
        2 * np.diff(positions, prepend=0) > size
    )
    start_positions = np.append(positions[is_start], 0)
    start_ids = np.append(ids[is_start], _UNIQUE_FACTOR_ID)

    candidates = [np.empty((2, 0), np.int64)]
    successor = np.cumsum(is_start)
    while len(positions):
        distance = start_positions[successor] - positions
        in_range = (start_ids[successor] == ids) & (distance < 2 * size)
        positions = positions[in_range]
        ids = ids[in_range]
        distance = distance[in_range]
        successor = successor[in_range] + 1
        candidates.append(np.stack([positions, distance])[:, distance >= size])

    candidates = np.hstack(candidates)
    candidates = candidates[:, np.lexsort(candidates)]
    # Adjacent or overlapping factors with the same period extend to the same run, so keep only the first.
    gap, period_diff = np.diff(candidates, prepend=-1)
    return candidates[:, (period_diff != 0) | (gap > size)]


def _longest_common_extension(
    levels: list[np.ndarray], position: np.ndarray, period: np.ndarray, backwards: bool
) -> np.ndarray:
    """Return the match length between ``position`` and ``position + period``, extending forwards or backwards."""
    length = np.zeros_like(position)
    for power, factor_ids in reversed(list(enumerate(levels))):
        start = position - length - (1 << power) if backwards else position + length
        # Out-of-bounds positions are clipped to the trailing sentinel, which never matches.
        left_ids, right_ids = (
            factor_ids[index.clip(-1, len(factor_ids) - 1)]
            for index in (start, start + period)
        )
        length[(left_ids == right_ids) & (left_ids != _UNIQUE_FACTOR_ID)] += 1 << power
    return length
