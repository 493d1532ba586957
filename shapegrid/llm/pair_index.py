"""Vectorised BPE merging over many words, using an inverted index from symbol pairs to their positions."""

from __future__ import annotations

import heapq

import numpy as np

# Sentinel for both a word boundary and a symbol that was merged into its left neighbour.
_NONE = -1

# Looking up a pair takes ten times the memory of indexing it, so the initial index is built in batches.
_PAIRS_AT_ONCE = 1 << 17


class MergeTable:
    """BPE merge rules as rows of ``left, right, merged`` token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray) -> None:
        self.merges = merges
        ranks = np.arange(len(merges), dtype=np.int32)
        rank_by_token = np.full(merges.max(initial=0) + 1, -1)
        rank_by_token[merges[:, 2]] = ranks
        if (rank_by_token[merges[:, 2]] != ranks).any() or (
            rank_by_token[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "every merge must make a token of its own, after the merges that make its two parts"
            )
        pairs = np.append(
            _pack_pair(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def ranks(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable symbol pairs and the ranks of those pairs."""
        pairs = _pack_pair(left, right)
        indices = self._pairs.searchsorted(pairs)
        is_mergeable = self._pairs[indices] == pairs
        return is_mergeable, self._ranks[indices[is_mergeable]]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class PairIndex:
    """Words stored as linked lists of symbols, with an index from each merge rank to its pair's start positions.

    A merge only indexes the pairs it creates. Entries it invalidates are deleted lazily: they are
    detected and skipped when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, table: MergeTable
    ) -> None:
        """Index the non-empty words concatenated in ``symbols``; ``bounds`` holds their starts and the end offset."""
        self._bounds, self._table = bounds, table
        # Append a sentinel entry for _NONE (-1) links to point to.
        self._symbols = np.append(symbols, np.int32(_NONE))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[bounds[:-1]] = self._after[bounds[1:] - 1] = self._after[-1] = (
            _NONE
        )
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for batch_start in range(0, len(symbols), _PAIRS_AT_ONCE):
            self._enter(positions[batch_start : batch_start + _PAIRS_AT_ONCE])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order and return the flattened tokens and the word offsets."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(
                np.concatenate(self._positions.pop(rank)),
                *self._table.merges[rank].tolist(),
            )
        remaining = np.flatnonzero(self._symbols != _NONE)
        return self._symbols[remaining], remaining.searchsorted(self._bounds)

    def _merge(self, starts: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        starts = starts[
            (symbols[starts] == left) & (symbols[next_pos[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = next_pos[starts]
        successors = next_pos[right_positions]
        symbols[starts], symbols[right_positions] = merged, _NONE
        next_pos[starts], prev_pos[successors] = successors, starts
        predecessors = prev_pos[starts]
        self._enter(
            np.concatenate([starts, predecessors[symbols[predecessors] != merged]])
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in a run of identical symbols by keeping every other pair from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self._after[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs starting at these positions by rank."""
        is_mergeable, ranks = self._table.ranks(
            self._symbols[starts], self._symbols[self._after[starts]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        starts = starts[is_mergeable][order]
        ranks = ranks[order]
        offsets = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[offsets].tolist(), offsets, [*offsets[1:], len(ranks)], strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(starts[start:end])
