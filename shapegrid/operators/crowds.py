"""Semi-join for skewed bins that are too large for a regular join, using only packed cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import BooleanType, StructField, StructType

from shapegrid.functions.packed_cells import PackedCells
from shapegrid.operators.tiles import BIN, with_shared_slice_counts
from shapegrid.runtime import release, write_and_read

_OTHERS_PER_STEP = 1024
_ROWS_PER_STEP = 32
# Cells are much smaller than points, so tiles hold this many times more rows, which reduces shuffle replication.
_TILE_SCALE = 8


@dataclass(frozen=True)
class MatchCondition:
    """Rows match if they share a ``meeting_key``, reach ``min_votes``, and differ in an ``apart`` column (if any)."""

    packing: PackedCells
    min_votes: int
    apart: Sequence[str] = ()

    def __call__(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Return a mask of the ``left`` rows with a match in ``right``. Matched rows skip later batches."""
        names = ["meeting_key", *self.apart, *self.packing.columns]
        a, b = (
            {name: np.asarray(side.field(name)) for name in names}
            for side in (left, right)
        )
        cells_a, cells_b = (
            self.packing.comparable(
                np.array([side[name] for name in self.packing.columns])
            )
            for side in (a, b)
        )
        matched = np.zeros(len(left), bool)
        max_misses = self.packing.model.spec.grids - self.min_votes
        for start in range(0, len(right), _OTHERS_PER_STEP):
            unmatched, j = np.flatnonzero(~matched), slice(
                start, start + _OTHERS_PER_STEP
            )
            for i in np.array_split(unmatched, len(unmatched) // _ROWS_PER_STEP + 1):
                pair_mask = (
                    self.packing.count_misses(
                        cells_a.take(i, axis=1)[:, :, None], cells_b[:, None, j]
                    )
                    <= max_misses
                )
                has_candidate = pair_mask.any(axis=1)
                i, pair_mask = i[has_candidate], pair_mask[has_candidate]
                pair_mask &= a["meeting_key"][i, None] == b["meeting_key"][j]
                if self.apart:
                    pair_mask &= np.logical_or.reduce(
                        [a[name][i, None] != b[name][j] for name in self.apart]
                    )
                matched[i] = pair_mask.any(axis=1)
        return matched


def semi_join_skewed_bins(
    left: DataFrame, right: DataFrame, slices_expr: str, condition: MatchCondition
) -> DataFrame:
    """Return the binned ``left`` rows with a match in ``right``. ``slices_expr`` is SQL for a bin's tile count.

    The first pass probes a half-tile sample of ``right``, which resolves a dense family in linear time.
    The second pass compares the unmatched rows with their entire bin.
    """
    right_sample = right.where(f"pmod(xxhash64(struct(*)), 2 * {slices_expr}) = 0")
    first_pass = write_and_read(_flag_matched_rows(left, right_sample, condition))
    second_pass = _flag_matched_rows(
        first_pass.where("NOT partnered").select("row.*"), right, condition
    )
    matched = write_and_read(
        first_pass.union(second_pass).where("partnered").select("row.*").distinct()
    )
    release(first_pass)
    return matched


def _flag_matched_rows(
    left_df: DataFrame, right_df: DataFrame, condition: MatchCondition
) -> DataFrame:
    """Return each left ``row`` with a ``partnered`` match flag, once per tile that contains it."""

    def group_by_tile(side: DataFrame, prefix: str, other_prefix: str) -> GroupedData:
        return side.selectExpr(
            *(f"{name} AS {name}" for name in (*BIN, "row")),
            f"pmod(hash(row), {prefix}_slices) AS {prefix}_slice",
            f"explode(sequence(0, {other_prefix}_slices - 1)) AS {other_prefix}_slice",
        ).groupBy(*BIN, "left_slice", "right_slice")

    def match_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        matched = condition(
            left_table["row"].combine_chunks(), right_table["row"].combine_chunks()
        )
        return pa.table({"row": left_table["row"], "partnered": matched})

    sides = (side.selectExpr(*BIN, "struct(*) AS row") for side in (left_df, right_df))
    left, right = with_shared_slice_counts(*sides, scale=_TILE_SCALE)
    schema = StructType([left.schema["row"], StructField("partnered", BooleanType())])
    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(match_tile, schema)
    )
