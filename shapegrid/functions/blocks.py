"""Pairwise comparison of two bounded blocks of series within one task.

Spark determines which blocks are compared (see ``operators.scanning`` and ``operators.tiles``). A job
then filters a boolean matrix of candidate pairs by votes and distance, and returns only the matching
pairs, or an aggregate of them, to Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shapegrid.functions.arrow import to_matrix, append_columns
from shapegrid.functions.numeric import (
    DISTANCE_DECIMALS,
    to_target_matrix,
    approx_error_bound,
    approx_squared_distances,
    rounded_distance_range,
    squared_distances,
    squared_distances_to,
    to_distance,
    znormalize,
)
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.model import GridModel

# Above this fraction of candidate pairs, prefiltering with a matrix product is faster than per-pair distances.
_DENSITY_THRESHOLD = 0.02
_GROUPS_PER_MATCH = 12
_ROUNDING_STEP = 10.0**-DISTANCE_DECIMALS


@dataclass(frozen=True)
class ComparisonSide:
    """The columns of one side of a comparison and their prefix in the output.

    If ``placed`` is true, the side has precomputed ``buckets``, so a scan can skip the projection. If
    ``content`` is ``packed_cells``, the side has no points, so it supports vote counts but not distances.
    """

    key: Sequence[str] = ("series_id",)
    carry: Sequence[str] = ()
    prefix: str = ""
    placed: bool = False
    content: str = "points"

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.carry]


@dataclass(frozen=True)
class SeriesBlock:
    """Normalised series, deduplicated and sorted by key, so a lower index means a lower key."""

    side: ComparisonSide
    rows: pa.Table
    z: np.ndarray
    flat: np.ndarray
    buckets: np.ndarray | None

    @classmethod
    def read(
        cls,
        rows: pa.Table,
        side: ComparisonSide,
        model: GridModel | None,
        skip_flat: bool,
    ) -> SeriesBlock:
        rows = _deduplicate_and_sort(rows, side.key)
        if side.content == "packed_cells":
            buckets = PackedCells(model).buckets(
                [word.to_numpy() for word in rows["packed_cells"].flatten()]
            )
            return cls(
                side,
                rows,
                np.empty((rows.num_rows, 0)),
                np.zeros(rows.num_rows, bool),
                buckets,
            )
        z, is_flat = znormalize(to_matrix(rows["points"]))
        buckets = None
        if model is not None:
            buckets = (
                to_matrix(rows["buckets"], np.int32)
                if "buckets" in rows.column_names
                else model.buckets(z)
            )
        block = cls(side, rows, z, is_flat, buckets)
        return block.take(np.flatnonzero(~is_flat)) if skip_flat else block

    def __len__(self) -> int:
        return len(self.z)

    @cached_property
    def coarse(self) -> np.ndarray:
        """Float32 target matrix for pruning distant pairs at half the cost. Never used for reported distances."""
        return to_target_matrix(self.z, np.float32)

    def take(self, indices: np.ndarray) -> SeriesBlock:
        """Return the series at ``indices``, which must be in ascending order."""
        if len(indices) == len(self):
            return self
        is_contiguous = len(indices) and (np.diff(indices) == 1).all()
        indexer = (
            slice(int(indices[0]), int(indices[-1]) + 1) if is_contiguous else indices
        )
        rows = self.rows[indexer] if is_contiguous else self.rows.take(indices)
        buckets = None if self.buckets is None else self.buckets[indexer]
        return SeriesBlock(
            self.side, rows, self.z[indexer], self.flat[indexer], buckets
        )

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def output(self, indices: np.ndarray) -> pa.Table:
        """Return the key and passthrough columns of the series at ``indices``."""
        return self.rows.select(self.side.columns).take(indices)


@dataclass
class BlockComparison:
    """A comparison of two blocks, where ``open`` masks the pairs assigned to this task."""

    left: SeriesBlock
    right: SeriesBlock
    open: np.ndarray
    model: GridModel | None
    reach: int = 0

    @cached_property
    def votes(self) -> np.ndarray:
        """Number of grids in which each pair's cells are at most ``reach`` buckets apart (Manhattan distance)."""
        return count_votes(
            self.model, self.left.buckets, self.right.buckets, self.reach
        )

    @cached_property
    def rough_squares(self) -> np.ndarray:
        return approx_squared_distances(self.left.z, self.right.z)

    def voted(self, min_votes: int) -> np.ndarray:
        """Return a mask of the ``open`` pairs with at least ``min_votes`` votes."""
        return self.open & (self.votes >= min_votes) if min_votes else self.open

    def within(self, mask: np.ndarray, radius: float) -> np.ndarray:
        """Filter ``mask`` to the pairs whose rounded distance is at most ``radius``."""
        in_radius = np.zeros_like(mask)
        if _is_dense(mask):
            max_sq_dist = (radius + _ROUNDING_STEP) ** 2 + approx_error_bound(
                self.left.z.shape[1], np.float32
            )
            mask = mask & (
                squared_distances_to(self.left.z, self.right.coarse) <= max_sq_dist
            )
        if _is_dense(mask):
            error_bound = approx_error_bound(self.left.z.shape[1])
            in_radius = mask & (
                self.rough_squares
                < max(radius - _ROUNDING_STEP, 0.0) ** 2 - error_bound
            )
            mask = (
                mask
                & ~in_radius
                & (self.rough_squares <= (radius + _ROUNDING_STEP) ** 2 + error_bound)
            )
        i, j = _positions(mask)
        in_radius[i, j] = self.distances(i, j) <= radius
        return in_radius

    def distances(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return to_distance(squared_distances(self.left.z, self.right.z, i, j))

    def measure(
        self, mask: np.ndarray, k: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices and exact squared distances for the pairs in ``mask``, or each left row's ``k`` nearest."""
        if k is not None and k < len(self.right) and _is_dense(mask):
            mask = self._contenders(mask, k)
        i, j = _positions(mask)
        sq_dists = squared_distances(self.left.z, self.right.z, i, j)
        if k is None:
            return i, j, sq_dists
        order = np.lexsort((to_distance(sq_dists), i))
        top_k = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
        return i[top_k], j[top_k], sq_dists[top_k]

    def matches(self, mask: np.ndarray, k: int | None = None) -> pa.Table:
        """Return :meth:`measure` as a table of both sides' columns, votes (with a model), distance and correlation."""
        i, j, sq_dists = self.measure(mask, k)
        right_rows = self.right.output(j)
        columns = {
            self.right.side.prefix + name: right_rows[name]
            for name in right_rows.column_names
        }
        if self.model is not None:
            columns["votes"] = self.votes[i, j].astype(np.int64)
        columns["distance"] = to_distance(sq_dists)
        correlation = np.maximum(1.0 - sq_dists / (2 * self.left.z.shape[1]), -1.0)
        columns["correlation"] = pa.array(
            correlation, mask=self.left.flat[i] | self.right.flat[j]
        )
        return append_columns(self.left.output(i), columns)

    def _contenders(self, mask: np.ndarray, k: int) -> np.ndarray:
        """Prune the pairs that cannot be among a left row's ``k`` nearest, even after rounding."""
        length = self.left.z.shape[1]
        num_groups = min(_GROUPS_PER_MATCH * k, len(self.right))
        coarse_sq_dists = squared_distances_to(self.left.z, self.right.coarse)
        mask = _top_k_candidate_mask(
            mask, coarse_sq_dists, approx_error_bound(length, np.float32), k, num_groups
        )
        if np.count_nonzero(mask) <= len(self.left) * num_groups:
            return mask
        mask = _top_k_candidate_mask(
            mask, self.rough_squares.copy(), approx_error_bound(length), k, num_groups
        )
        prev_count = 2 * mask.size
        while (
            len(self.left) * num_groups
            < (candidate_count := np.count_nonzero(mask))
            < 0.9 * prev_count
        ):
            mask = self._break_ties(mask, k)
            prev_count = candidate_count
        return mask

    def _break_ties(self, mask: np.ndarray, k: int) -> np.ndarray:
        """Prune the tied candidates produced by a group of exact or rescaled duplicates.

        Centring on one duplicate makes the others near-zero vectors, so a matrix product tightly bounds
        their rounded distances, and ties are broken by index without computing exact distances.
        """
        origin = self.right.z[np.count_nonzero(mask, axis=0).argmax()]
        lower, upper = rounded_distance_range(
            self.left.z - origin, self.right.z - origin
        )
        tiebreaker = np.arange(len(self.right)) / len(self.right)
        upper += tiebreaker
        upper[~mask] = np.inf
        upper.partition(k - 1, axis=1)
        lower += tiebreaker
        return mask & (lower <= upper[:, k - 1, None])


def count_pairwise_votes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count votes for every left-right pair of series. Each side is one array of cell codes per grid."""
    votes = np.zeros((len(left[0]), len(right[0])), np.min_scalar_type(len(left)))
    for left_codes, right_codes in zip(left, right, strict=True):
        votes += (left_codes[:, None] == right_codes).view(np.uint8)
    return votes


def count_votes(
    model: GridModel, left: np.ndarray, right: np.ndarray, reach: int = 0
) -> np.ndarray:
    """Count votes for every pair of rows from two bucket matrices."""
    if reach == 0:
        return count_pairwise_votes(model.cell_codes(left), model.cell_codes(right))
    votes = np.zeros((len(left), len(right)), np.min_scalar_type(model.spec.grids))
    min_dtype = np.min_scalar_type(-model.axis_size * model.spec.grid_dim)
    left, right = (
        np.ascontiguousarray(buckets.T, dtype=min_dtype) for buckets in (left, right)
    )
    for axes in np.arange(model.spec.sketch_size).reshape(model.spec.grids, -1):
        votes += (
            sum(np.abs(left[axis][:, None] - right[axis]) for axis in axes) <= reach
        )
    return votes


def first_collision_mask(left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Return a mask of the row pairs from two key matrices that match in column ``band`` and no earlier column."""
    mask = left[:, band, None] == np.ascontiguousarray(right[:, band])
    earlier_band = 0
    while earlier_band < band and _is_dense(mask):
        mask &= left[:, earlier_band, None] != np.ascontiguousarray(
            right[:, earlier_band]
        )
        earlier_band += 1
    if earlier_band < band:
        i, j = _positions(mask)
        mask[i, j] = (left[i, earlier_band:band] != right[j, earlier_band:band]).all(
            axis=1
        )
    return mask


def _top_k_candidate_mask(
    mask: np.ndarray, sq_dists: np.ndarray, error_bound: float, k: int, num_groups: int
) -> np.ndarray:
    """Filter ``mask`` to pairs that may be among a row's ``k`` nearest. Overwrites ``sq_dists`` outside ``mask``."""
    np.copyto(sq_dists, np.inf, where=~mask)
    # The k-th smallest group minimum is an upper bound on the k-th smallest value, and is cheaper to compute.
    grouped = sq_dists[:, : sq_dists.shape[1] // num_groups * num_groups].reshape(
        len(sq_dists), -1, num_groups
    )
    kth_bound = (
        sq_dists.min(axis=1)
        if k == 1
        else np.partition(grouped.min(axis=1), k - 1, axis=1)[:, k - 1]
    )
    max_sq_dist = (
        np.square(np.sqrt(kth_bound + error_bound) + _ROUNDING_STEP) + error_bound
    )
    return mask & (sq_dists <= max_sq_dist[:, None])


def _is_dense(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size


def _positions(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _deduplicate_and_sort(rows: pa.Table, key_cols: Sequence[str]) -> pa.Table:
    order = pc.sort_indices(rows, [(name, "ascending") for name in key_cols]).to_numpy()
    is_first = np.zeros(len(order), dtype=bool)
    is_first[0] = True
    for name in key_cols:
        values = rows[name].to_numpy()[order]
        is_first[1:] |= values[1:] != values[:-1]
    return rows.take(order[is_first])
