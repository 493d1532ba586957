"""Multi-probe join of two large inputs: find all pairs with enough votes when neighbouring cells also vote.

A pair missing at most ``m`` votes is within reach in every grid of at least one of ``m + 1`` bands. Each
series is therefore indexed by its own cells in every band, and each query probes all cells within its reach.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shapegrid.functions.blocks import BlockComparison
from shapegrid.model import GridModel
from shapegrid.operators.sketching import buckets_column
from shapegrid.operators.tiles import (
    BIN,
    PairJob,
    compare_across,
    with_shared_slice_counts,
)
from shapegrid.runtime import broadcast_if_small, write_and_read

# Band width is limited to keep a query's probes within this number. Narrowing a band does not reduce recall.
_PROBES_PER_BAND = 32


def compare_multi_probe(
    left: DataFrame, right: DataFrame, job: PairJob, min_votes: int
) -> DataFrame:
    """Run ``job`` once per candidate pair, covering every left-right pair with ``min_votes`` at ``job.reach``."""
    spec = job.model.spec
    band_width = max(
        1,
        int(math.log(_PROBES_PER_BAND, len(_probe_offsets(spec.grid_dim, job.reach)))),
    )
    components = np.arange(spec.sketch_size).reshape(spec.grids, spec.grid_dim)
    bands = [
        grids[:band_width]
        for grids in np.array_split(components, spec.grids - min_votes + 1)
    ]

    def reduce_first_matches(pairs: BlockComparison) -> Iterable[pa.Table]:
        band = int(pairs.left.column("band")[0])
        is_first_match = pairs.open & _within_reach(pairs, bands[band])
        for earlier_band in bands[:band]:
            is_first_match &= ~_within_reach(pairs, earlier_band)
        return job.reduce(replace(pairs, open=is_first_match))

    def filter_shared_bins(df: DataFrame, other: DataFrame, side: int) -> DataFrame:
        other_bins = broadcast_if_small(other.select(*BIN).distinct())
        return df.join(other_bins, list(BIN), "left_semi").selectExpr(
            "*", f"{side}L AS side"
        )

    probes = _explode_probe_bins(left, job.model, bands, job.reach)
    indexed = _explode_probe_bins(right, job.model, bands, reach=0)
    sides = with_shared_slice_counts(
        filter_shared_bins(probes, indexed, 0), filter_shared_bins(indexed, probes, 1)
    )
    # Join keys cannot detect a match in an earlier band, so the two sides get different keys for those bands.
    return compare_across(
        *sides,
        "array_append(array_repeat(side, band), bin)",
        replace(job, reduce=reduce_first_matches),
    )


def _probe_offsets(grid_dim: int, reach: int) -> list[tuple[int, ...]]:
    """Return the offsets to all cells within Manhattan distance ``reach``, including the zero offset."""
    offsets = itertools.product(range(-reach, reach + 1), repeat=grid_dim)
    return [offset for offset in offsets if sum(map(abs, offset)) <= reach]


def _explode_probe_bins(
    series: DataFrame, model: GridModel, bands: list[np.ndarray], reach: int
) -> DataFrame:
    """Emit one row per series, ``band`` and combination of cells within ``reach``, hashing the cells into ``bin``."""

    def to_sql_array(values: Iterable[int]) -> str:
        return f"array({', '.join(map(str, values))})"

    probes = [
        f"struct({band} AS band, {to_sql_array(grids.ravel())} AS components, {to_sql_array(itertools.chain(*offsets))} AS moves)"
        for band, grids in enumerate(bands)
        for offsets in itertools.product(
            _probe_offsets(model.spec.grid_dim, reach), repeat=len(grids)
        )
    ]
    bucketed = write_and_read(
        series.withColumn("buckets", buckets_column(model, "points"))
    )
    cells_expr = (
        "zip_with(components, moves, (component, move) -> buckets[component] + move)"
    )
    exploded = bucketed.selectExpr("*", f"inline(array({', '.join(probes)}))")
    return exploded.selectExpr("*", f"xxhash64({cells_expr}) AS bin").drop(
        "buckets", "components", "moves"
    )


def _within_reach(pairs: BlockComparison, grids: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs within reach in all ``grids``, each given by its component indices."""
    left_buckets = pairs.left.buckets.astype(np.int32)
    right_buckets = pairs.right.buckets.astype(np.int32)
    distances = (
        sum(
            np.abs(left_buckets[:, axis, None] - right_buckets[:, axis])
            for axis in axes
        )
        for axes in grids
    )
    return np.logical_and.reduce([distance <= pairs.reach for distance in distances])
