"""Task-local lookup of the broadcast queries that may reach the vote threshold with a series.

Queries are indexed by their cells in each band of grids. Each series then needs only a few lookups,
regardless of batch size, whereas counting votes for every pair is linear in the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from shapegrid.functions.packed_cells import PackedCells

_SERIES_PER_BLOCK = 512
# Key groups with more queries than this are compared as a block instead of being expanded per series.
_MAX_LISTED = 16
_PAIRS_PER_STEP = 1 << 16
_MULTIPLIER = 0x2545F4914F6CDD1D


class BandLookup:
    """Hash index of queries by their key in each of ``bands``. Queries are given as one array per packed word."""

    def __init__(
        self,
        packing: PackedCells,
        bands: list[list[int]],
        min_votes: int,
        words: np.ndarray,
    ) -> None:
        self._packing = packing
        self._min_votes = min_votes
        self._words = words
        self._masks = np.array([packing.word_masks(band) for band in bands])
        group_ids, keys = pd.factorize(self._keys(words).ravel())
        self._groups = pd.Index(keys)
        self._members = group_ids.argsort() % max(words.shape[1], 1)
        self._sizes = np.bincount(group_ids)
        self._firsts = np.cumsum(self._sizes) - self._sizes

    def blocks(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of sorted query and series indices. Each pair that reaches ``min_votes`` is in one block.

        Nearly all series without such a pair are pruned, and duplicates are grouped into the same block.
        """
        group_ids = self._groups.get_indexer(self._keys(words).ravel()).reshape(
            len(self._masks), -1
        )
        matched_idx = np.flatnonzero((group_ids >= 0).any(axis=0))
        matched_idx = matched_idx[np.lexsort(words[:, matched_idx])]
        for start in range(0, len(matched_idx), _SERIES_PER_BLOCK):
            batch = matched_idx[start : start + _SERIES_PER_BLOCK]
            band_idx, offsets = np.nonzero(group_ids[:, batch] >= 0)
            query_idx, series_idx = self._narrow(
                group_ids[band_idx, batch[offsets]], batch[offsets], words
            )
            if len(series_idx):
                yield query_idx, series_idx

    def voted_pairs(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and ``words`` indices, one pair per key match that reaches ``min_votes``."""
        group_ids = self._groups.get_indexer(self._keys(words).ravel())
        hits = np.flatnonzero(group_ids >= 0)
        batch_ids = np.cumsum(self._sizes[group_ids[hits]]) // _PAIRS_PER_STEP
        for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            query_idx, hit_idx = self._members_of(group_ids[batch])
            series_idx = (batch % max(words.shape[1], 1))[hit_idx]
            votes = self._packing.count_votes(
                self._words.take(query_idx, axis=1), words.take(series_idx, axis=1)
            )
            yield query_idx[votes >= self._min_votes], series_idx[
                votes >= self._min_votes
            ]

    def _narrow(
        self, group_ids: np.ndarray, series: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter hits on small groups by vote count, since most are false positives."""
        is_large = self._sizes[group_ids] > _MAX_LISTED
        query_idx, hit_idx = self._members_of(group_ids[~is_large])
        series_idx = series[~is_large][hit_idx]
        is_candidate = (
            self._packing.count_votes(self._words[:, query_idx], words[:, series_idx])
            >= self._min_votes
        )
        hot_key_queries, _ = self._members_of(np.unique(group_ids[is_large]))
        return np.union1d(query_idx[is_candidate], hot_key_queries), np.union1d(
            series_idx[is_candidate], series[is_large]
        )

    def _members_of(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices in the given groups, and for each the position of its group in ``group_ids``."""
        sizes = self._sizes[group_ids]
        group_pos = np.repeat(np.arange(len(group_ids)), sizes)
        return (
            self._members[
                np.arange(len(group_pos))
                + (self._firsts[group_ids] - np.cumsum(sizes) + sizes)[group_pos]
            ],
            group_pos,
        )

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """Compute a hash key per band and series. A hash collision only adds an extra pair to check."""
        keys = np.arange(len(self._masks))[:, None]
        for word, mask in zip(words, self._masks.T, strict=True):
            keys = keys * _MULTIPLIER
            keys = (keys ^ keys >> 29) + (word & mask[:, None])
        return keys * _MULTIPLIER


def find_first_band_candidates(
    packing: PackedCells,
    earlier: list[list[int]],
    min_votes: int,
    keys: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return the indices of series in pairs that share a key, reach ``min_votes`` and match in no ``earlier`` band.

    Series are sorted by key, most frequent key first. Each is compared with the series at offset 1,
    2 and so on, over the shrinking prefix whose key groups are larger than the offset.
    """
    _, key_ids, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(key_ids - key_counts[key_ids] * len(key_counts))
    key_ids = key_ids[order]
    words = words.take(order, axis=1)
    cells = packing.comparable(words)
    max_misses = packing.model.spec.grids - min_votes
    masks = np.array([packing.word_masks(band) for band in earlier], np.int64).reshape(
        -1, len(words), 1
    )
    prefix_ends = np.searchsorted(-key_counts[key_ids], -np.arange(1, key_counts.max()))
    matched = np.zeros(len(keys), bool)
    for offset, end in enumerate(prefix_ends.tolist(), start=1):
        i = np.flatnonzero(
            packing.count_misses(cells[:, : end - offset], cells[:, offset:end])
            <= max_misses
        )
        i = i[(key_ids[i] == key_ids[i + offset]) & ~(matched[i] & matched[i + offset])]
        i = i[((words[:, i] ^ words[:, i + offset]) & masks).any(axis=1).all(axis=0)]
        matched[i] = matched[i + offset] = True
    return order[matched]


def iter_candidate_masks_by_band(
    packing: PackedCells,
    bands: list[list[int]],
    min_votes: int,
    left: np.ndarray,
    right: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band, yield left and right row masks for the pairs that first collide in it and reach ``min_votes``.

    The right side is indexed one band at a time, which limits memory use to a few values per row.
    """
    masks = np.array([packing.word_masks(band) for band in bands])[:, :, None]
    for band_idx, band in enumerate(bands):
        left_matched = np.zeros(left.shape[1], bool)
        right_matched = np.zeros(right.shape[1], bool)
        for j, i in BandLookup(packing, [band], min_votes, right).voted_pairs(left):
            for earlier_mask in masks[:band_idx] if len(i) else ():
                differs = ((left[:, i] ^ right[:, j]) & earlier_mask).any(axis=0)
                i, j = i[differs], j[differs]
            left_matched[i] = right_matched[j] = True
        yield left_matched, right_matched
