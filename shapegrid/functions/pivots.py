"""Nearest-pivot search for a block of series, for pivot sets small enough to fit in one task's memory."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from shapegrid.functions.blocks import SeriesBlock, BlockComparison
from shapegrid.functions.numeric import to_distance

_PAIRS_PER_STEP = 1 << 20


class PivotHierarchy:
    """Pivot levels, top down. Each pivot is in the inverted lists of its ``lists`` nearest pivots one level up."""

    def __init__(self, levels: Iterable[SeriesBlock], lists: int) -> None:
        self._lists = lists
        self._levels: list[tuple[SeriesBlock, dict[int, np.ndarray]]] = []
        for pivots in levels:
            self._levels.append(
                (pivots, _group_by_inverted_list(*self.nearest(pivots)))
            )

    def nearest(self, series: SeriesBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel index arrays of the series, ascending, and their nearest pivots on the lowest level."""
        i = np.arange(len(series))
        j = np.zeros(len(series), int)
        for pivots, inverted_lists in self._levels:
            candidates = []
            for list_id, series_indices in _group_by_inverted_list(i, j).items():
                list_pivots = pivots.take(inverted_lists[list_id])
                for chunk in np.array_split(
                    series_indices,
                    len(series_indices) * len(list_pivots) // _PAIRS_PER_STEP + 1,
                ):
                    pairs = BlockComparison(
                        series.take(chunk),
                        list_pivots,
                        np.ones((len(chunk), len(list_pivots)), bool),
                        None,
                    )
                    left, right, sq_distances = pairs.measure(pairs.open, self._lists)
                    candidates.append(
                        (
                            chunk[left] * len(pivots) + inverted_lists[list_id][right],
                            to_distance(sq_distances),
                        )
                    )
            pair_keys, distances = map(np.concatenate, zip(*candidates, strict=True))
            pair_keys, unique_indices = np.unique(pair_keys, return_index=True)
            i, j = np.divmod(pair_keys, len(pivots))
            top_indices = np.lexsort((distances[unique_indices], i))[
                np.arange(len(i)) - np.searchsorted(i, i) < self._lists
            ]
            i, j = i[top_indices], j[top_indices]
        return i, j


def _group_by_inverted_list(
    members: np.ndarray, lists: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(lists, kind="stable")
    list_ids, offsets = np.unique(lists[order], return_index=True)
    return dict(
        zip(list_ids.tolist(), np.split(members[order], offsets[1:]), strict=True)
    )
