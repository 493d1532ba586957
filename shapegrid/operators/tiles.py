"""Pairwise comparison of series that share a key, in tasks of bounded size.

Every row has an array of keys, one per *band*, and two rows *collide* if their keys match in any
band. Rows are shuffled by those keys: infrequent keys share a *bin*, while a skewed bin is split into
slices and each pair of slices becomes its own *tile*. A pair is a candidate only in the first band in
which it collides, so it is compared exactly once. A job reduces a tile's candidate pairs within the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shapegrid.functions.arrow import get_ddl_fields, to_matrix
from shapegrid.functions.blocks import (
    SeriesBlock,
    BlockComparison,
    ComparisonSide,
    first_collision_mask,
)
from shapegrid.model import GridModel
from shapegrid.operators.skew import find_skewed_keys, with_slice_counts
from shapegrid.runtime import StrategyThresholds

Reducer = Callable[[BlockComparison], Iterable[pa.Table]]

BIN = ("band", "bin")

_LEFT_ROWS_PER_STEP = 256
_BINS_PER_TILE = 4
_TILES_PER_TASK = 8


@dataclass(frozen=True)
class PairJob:
    """A computation over colliding pairs of series. ``reduce`` yields tables with the given ``schema``.

    A job that only needs each left row's top-k neighbours sets ``nearest`` to k, so that additional
    duplicates of a series can be skipped.
    """

    reduce: Reducer
    schema: str
    left: ComparisonSide
    right: ComparisonSide
    model: GridModel | None = None
    skip_flat: bool = False
    reach: int = 0
    nearest: int | None = None

    def read(self, table: pa.Table, side: ComparisonSide) -> SeriesBlock:
        return SeriesBlock.read(table, side, self.model, self.skip_flat)

    def run(
        self,
        left: SeriesBlock,
        right: SeriesBlock,
        pair_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Reduce two blocks in chunks of left rows. ``pair_filter`` returns a chunk's candidate pair mask."""
        if not len(right):
            return
        for start in range(0, len(left), _LEFT_ROWS_PER_STEP):
            left_idx = np.arange(start, min(start + _LEFT_ROWS_PER_STEP, len(left)))
            mask = (
                pair_filter(left_idx)
                if pair_filter
                else np.ones((len(left_idx), len(right)), dtype=bool)
            )
            right_idx = np.flatnonzero(mask.any(axis=0))
            if len(right_idx):
                # A contiguous range of rows can be selected without copying.
                if 2 * len(right_idx) > right_idx[-1] - right_idx[0]:
                    right_idx = np.arange(right_idx[0], right_idx[-1] + 1)
                mask = (
                    mask
                    if len(right_idx) == len(right)
                    else mask.take(right_idx, axis=1)
                )
                for table in self.reduce(
                    BlockComparison(
                        left.take(left_idx),
                        right.take(right_idx),
                        mask,
                        self.model,
                        self.reach,
                    )
                ):
                    yield from table.to_batches()


@dataclass(frozen=True)
class Waves:
    """Sequential passes over the bins: one SQL predicate per wave in ``shares``, each run in ``tasks`` tasks."""

    shares: list[str]
    tasks: int

    @classmethod
    def of(cls, spark: SparkSession, row_count: int, series_count: int) -> Waves:
        """Split ``row_count`` replicated rows into waves, so that each shuffle holds about one row per series."""
        thresholds = StrategyThresholds.of(spark)
        cores = spark.sparkContext.defaultParallelism
        num_waves = max(
            1, math.ceil(row_count / max(series_count, thresholds.wave_rows))
        )
        tasks_per_core = (
            row_count // (num_waves * cores * _TILES_PER_TASK * thresholds.tile_rows)
            + 1
        )
        return cls(
            [
                f"pmod(xxhash64({', '.join(BIN)}), {num_waves}) = {i}"
                for i in range(num_waves)
            ],
            tasks_per_core * cores,
        )

    @classmethod
    def within(
        cls, binned: DataFrame, series_count: int, first_look: bool = False
    ) -> Waves:
        """Plan the waves for :func:`compare_within`, which replicates a row to every tile it belongs to."""
        tiles_per_row = "least(slices, 3)" if first_look else "slices"
        return cls.of(
            binned.sparkSession,
            binned.selectExpr(f"sum({tiles_per_row})").first()[0] or 0,
            series_count,
        )


def match_schema(
    left: DataFrame,
    left_side: ComparisonSide,
    right: DataFrame,
    right_side: ComparisonSide,
    voting: bool,
) -> str:
    """Return the DDL schema of :meth:`BlockComparison.matches`."""
    side_fields = [
        *get_ddl_fields(left, left_side.columns),
        *get_ddl_fields(right, right_side.columns, right_side.prefix),
    ]
    return ", ".join(
        [
            *side_fields,
            *(["votes bigint"] if voting else []),
            "distance double",
            "correlation double",
        ]
    )


def explode_bands(df: DataFrame, keys: str) -> DataFrame:
    """Explode the SQL array ``keys`` into one row per element, adding ``band`` and ``meeting_key``."""
    return df.selectExpr("*", f"posexplode({keys}) AS (band, meeting_key)")


def with_bins(df: DataFrame, count: int, per_tile: int = _BINS_PER_TILE) -> DataFrame:
    """Add the ``bin`` of each ``meeting_key``, assuming about ``count`` rows per band."""
    num_bins = per_tile * count // StrategyThresholds.of(df.sparkSession).tile_rows + 1
    return df.selectExpr("*", f"pmod(meeting_key, {num_bins}) AS bin")


def assign_bins(
    df: DataFrame, keys: str, count: int, per_tile: int = _BINS_PER_TILE
) -> DataFrame:
    """Explode about ``count`` rows on the SQL array ``keys`` and bin them for :func:`compare_within`.

    Adds ``band``, ``meeting_key``, ``bin`` and the bin's number of ``slices``, which requires a pass over the data.
    On average ``per_tile`` bins would fill one tile, so only bins with a hot key need splitting.
    """
    binned = with_bins(explode_bands(df, keys), count, per_tile)
    return with_slice_counts(
        binned,
        find_skewed_keys(binned, BIN, StrategyThresholds.of(df.sparkSession).tile_rows),
        BIN,
    )


def assign_shared_bins(
    left: DataFrame, right: DataFrame, keys: str, count: int
) -> list[DataFrame]:
    """Bin two DataFrames for :func:`compare_across`, as :func:`assign_bins` does for one."""
    return with_shared_slice_counts(
        *(with_bins(explode_bands(df, keys), count) for df in (left, right))
    )


def with_shared_slice_counts(
    left: DataFrame, right: DataFrame, scale: int = 1
) -> list[DataFrame]:
    """Add each bin's ``left_slices`` and ``right_slices`` to two DataFrames that use the same bins.

    A slice holds ``scale`` times the usual number of rows.
    """
    sliced = [left, right]
    for side_df, slices_col in ((left, "left_slices"), (right, "right_slices")):
        skewed_bins = find_skewed_keys(
            side_df,
            BIN,
            scale * StrategyThresholds.of(side_df.sparkSession).tile_rows,
            slices_col,
        )
        sliced = [with_slice_counts(df, skewed_bins, BIN, slices_col) for df in sliced]
    return sliced


def recount_slices(**sides: DataFrame) -> list[DataFrame]:
    """Recompute the slice counts of skewed bins after filtering. Each keyword names its side's slice count column."""
    sliced = list(sides.values())
    for slices_col, side_df in sides.items():
        skewed_bins = find_skewed_keys(
            side_df.where(f"{slices_col} > 1"),
            BIN,
            StrategyThresholds.of(side_df.sparkSession).tile_rows,
            slices_col,
        )
        sliced = [
            with_slice_counts(df.drop(slices_col), skewed_bins, BIN, slices_col)
            for df in sliced
        ]
    return sliced


def compare_within(
    binned: DataFrame,
    keys: str,
    job: PairJob,
    both_orders: bool,
    first_look: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run ``job`` on the colliding pairs within one DataFrame, excluding self-pairs.

    Each pair has its lower key on the left; ``both_orders`` also includes the reversed pair.
    ``first_look`` pairs each slice only with itself and the next, which is linear even in a
    skewed bin. Callers can use those partial results to resolve the remaining pairs more cheaply.
    """
    schema = _arrow_schema(job.schema)
    order_filter = np.not_equal if both_orders else np.less

    def compare_slices(
        block: SeriesBlock, band: int, i: np.ndarray, j: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        left = replace(block.take(i), side=job.left)
        right = block.take(j)
        collision_filter = _first_collision_filter(left, right, band)
        i, j = (indices.astype(np.min_scalar_type(len(block))) for indices in (i, j))
        return job.run(
            left,
            right,
            lambda left_idx: collision_filter(left_idx)
            & order_filter(i[left_idx, None], j),
        )

    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band, _, low, high = (scalar.as_py() for scalar in key)
        block = job.read(pa.Table.from_batches(batches), job.right)
        indices = {
            slice_id: np.flatnonzero(block.column("slice") == slice_id)
            for slice_id in (low, high)
        }
        for left_slice, right_slice in sorted({(low, high), (high, low)}):
            yield from (
                batch.cast(schema)
                for batch in compare_slices(
                    block, band, indices[left_slice], indices[right_slice]
                )
            )

    partner_range = (
        "greatest(slice - 1, 0), least(slice + 1, slices - 1)"
        if first_look
        else "0, slices - 1"
    )
    sliced = binned.selectExpr(
        *dict.fromkeys([*job.left.columns, *job.right.columns, "points", *BIN]),
        f"slice({keys}, 1, band + 1) AS meeting_keys",
        f"pmod(hash({', '.join(job.right.key)}), slices) AS slice",
        "slices",
    )
    paired = sliced.selectExpr("*", f"explode(sequence({partner_range})) AS partner")
    tiles = paired.selectExpr(
        "*", "least(slice, partner) AS low", "greatest(slice, partner) AS high"
    )
    tiles = tiles.drop("slices", "partner")
    if tasks:
        tiles = tiles.repartition(tasks, *BIN, "low", "high")
    return tiles.groupBy(*BIN, "low", "high").applyInArrow(process_tile, job.schema)


def compare_across(
    left: DataFrame, right: DataFrame, keys: str, job: PairJob
) -> DataFrame:
    """Run ``job`` on the colliding pairs between ``left`` and ``right``."""
    schema = _arrow_schema(job.schema)

    def process_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not (left_table.num_rows and right_table.num_rows):
            return schema.empty_table()
        left_block = job.read(left_table, job.left)
        right_block = job.read(right_table, job.right)
        batches = job.run(
            left_block,
            right_block,
            _first_collision_filter(
                left_block, right_block, left_table["band"][0].as_py()
            ),
        )
        return pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)

    def group_by_tile(
        binned: DataFrame, side: ComparisonSide, side_name: str, other_name: str
    ) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return binned.selectExpr(
            *(
                f"{name} AS {name}"
                for name in dict.fromkeys([*side.columns, side.content, *BIN])
            ),
            f"slice({keys}, 1, band + 1) AS meeting_keys",
            f"pmod(hash({', '.join(side.key)}), {side_name}_slices) AS {side_name}_slice",
            f"explode(sequence(0, {other_name}_slices - 1)) AS {other_name}_slice",
        ).groupBy(*BIN, "left_slice", "right_slice")

    tiles = group_by_tile(left, job.left, "left", "right").cogroup(
        group_by_tile(right, job.right, "right", "left")
    )
    return tiles.applyInArrow(process_tile, job.schema)


def _first_collision_filter(
    left: SeriesBlock, right: SeriesBlock, band: int
) -> Callable[[np.ndarray], np.ndarray]:
    # Replace keys with their dense ranks within the tile, which fit a smaller dtype and compare faster.
    keys = np.vstack(
        [
            to_matrix(block.rows["meeting_keys"], np.int64).reshape(-1, band + 1)
            for block in (left, right)
        ]
    )
    ranks = np.array(
        [np.unique(column, return_inverse=True)[1] for column in keys.T],
        np.min_scalar_type(len(keys)),
    )
    left_ranks, right_ranks = np.split(ranks.T, [len(left)])
    return lambda left_idx: first_collision_mask(
        left_ranks[left_idx], right_ranks, band
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
