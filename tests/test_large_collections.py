"""Tests that self-joins scale to large collections."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shapegrid.functions.blocks import ComparisonSide
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import banding, neighbours, selfjoin
from shapegrid.operators.banding import (
    Bands,
    BandedCollection,
    materialize_packed_cells,
)
from shapegrid.operators.crowds import MatchCondition
from shapegrid.operators.neighbours import PivotLists
from shapegrid.operators.search import Criteria
from tests.brute_force import normalize
from tests.frames import rows, make_series_df, walks
from tests.patching import forbid_calls, replaced


def create_session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(f"spark.shapegrid.{name}", value)
    return session


def test_knn_graph_is_built_once_with_bounded_replication_per_shuffle(spark):
    points = np.random.default_rng(0).standard_normal((800, 8))
    series_df = make_series_df(create_session_with_limits(spark, waveRows=1), points)
    row_counts = []
    original_compare = neighbours.compare_within

    def spy_compare_within(binned_df, *args, **kwargs):
        row_counts.append(binned_df.count())
        return original_compare(binned_df, *args, **kwargs)

    with forbid_calls(neighbours, "compare_across"), replaced(
        neighbours, "compare_within", spy_compare_within
    ):
        graph_df = neighbours.knn_graph(series_df, 8, k=3, pivots=PivotLists(1, 16))
    num_lists = len(row_counts)
    assert (
        num_lists > 2
        and sum(row_counts) == num_lists * len(points)
        and max(row_counts) < 2 * len(points)
    )
    assert rows(graph_df) == rows(
        neighbours.knn_graph(
            make_series_df(spark, points), 8, k=3, pivots=PivotLists(num_lists, 16)
        )
    )


@pytest.mark.parametrize("budget", [1, 2000])
def test_pivots_over_broadcast_budget_return_same_neighbours(spark, budget):
    broadcast_df, tiled_df = (
        PivotLists(2, 8).neighbours(
            make_series_df(session, walks(600, length=12)), 12, 600, k=3
        )
        for session in (
            spark,
            create_session_with_limits(spark, broadcastBytes=budget, waveRows=1),
        )
    )
    assert broadcast_df.count() == 600 and rows(broadcast_df) == rows(tiled_df)


@pytest.mark.parametrize("size", [100, 10**6, 10**7, 10**9])
def test_self_join_bands_have_no_false_negatives(size):
    for min_votes in range(1, 16):
        bands = [
            set(band)
            for band in Bands.for_self_join(
                GridModel.unfitted(GridSpec(8)), min_votes, size
            ).grids
        ]
        grid_subsets = map(set, itertools.combinations(range(15), min_votes))
        assert all(
            any(band <= matching_grids for band in bands)
            for matching_grids in grid_subsets
        )


def test_large_self_join_uses_few_bands_and_shuffles_points_only_to_first_matching_band(
    spark,
):
    points = (
        (np.repeat(walks(30), 10, axis=0) + 0.1 * walks(300, seed=1))
        .astype(np.float32)
        .astype(float)
    )
    model = GridModel.unfitted(GridSpec(96, cell_width=4.0))
    series_df = make_series_df(spark, points)
    cells_df = materialize_packed_cells(
        series_df, ComparisonSide(), model, skip_flat=False
    )
    bands = Bands(
        model, 9, Bands.for_self_join(GridModel.unfitted(GridSpec(96)), 9, 10**7).grids
    )
    assert len(bands.grids) == 13

    codes = model.cell_codes(model.buckets(normalize(points)))
    same_cell = codes[:, :, None] == codes[:, None]
    i, j = np.nonzero((same_cell.sum(axis=0) >= 9) & ~np.eye(len(points), dtype=bool))
    first_band = np.argmax(
        [same_cell[band].all(axis=0)[i, j] for band in bands.grids], axis=0
    )
    collection = BandedCollection.in_bands(cells_df, series_df, bands, len(points))
    assert sorted(rows(collection.involved.select("series_id", "band"))) == sorted(
        set(zip(i, first_band, strict=True))
    )

    job = Criteria(96, model, 9).matching(
        cells_df, ComparisonSide(), cells_df, ComparisonSide(prefix="other_")
    )
    pairs_df = collection.compare(job, both_orders=True).select(
        "series_id", "other_series_id"
    )
    assert len(set(first_band)) > 7 and sorted(rows(pairs_df)) == list(
        zip(i, j, strict=True)
    )


def test_match_condition_counts_votes_without_unpacking_words():
    packer = PackedCells(GridModel.unfitted(GridSpec(96, 200, grid_dim=1, grid_size=2)))
    bits = np.random.default_rng(0).integers(0, 2, (1100, 200))
    ids = np.arange(len(bits))
    records = pa.StructArray.from_arrays(
        [ids, ids % 2, *packer.words(bits)], ["id", "meeting_key", *packer.columns]
    )
    with forbid_calls(packer, "unpack"):
        has_match = MatchCondition(packer, 122, apart=["id"])(records, records)
    votes = bits @ bits.T + (1 - bits) @ (1 - bits).T
    candidate_mask = (
        (votes >= 122) & (ids[:, None] != ids) & (ids[:, None] % 2 == ids % 2)
    )
    assert (
        0.2 < has_match.mean() < 0.8 and (has_match == candidate_mask.any(axis=1)).all()
    )


def test_skewed_correlation_join_runs_in_batches_without_dropping_pairs(spark):
    points = np.repeat(walks(2), 150, axis=0) + np.random.default_rng(0).normal(
        0, 0.3, (300, 96)
    )
    session = create_session_with_limits(spark, waveRows=1500, tileRows=100)
    row_counts = []
    original_compare = banding.compare_within

    def spy_compare_within(binned_df, *args):
        row_counts.append(binned_df.count())
        return original_compare(binned_df, *args)

    with replaced(banding, "compare_within", spy_compare_within):
        batched_pairs = rows(
            selfjoin.correlated_pairs(make_series_df(session, points), 96, 0.99)
        )
    assert max(row_counts) < sum(row_counts) and len(batched_pairs) > 1000
    assert batched_pairs == rows(
        selfjoin.correlated_pairs(make_series_df(spark, points), 96, 0.99)
    )
