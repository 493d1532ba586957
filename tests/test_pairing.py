"""Tests that block, band and tile comparisons produce each pair exactly once."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.functions.blocks import (
    SeriesBlock,
    BlockComparison,
    ComparisonSide,
    count_votes,
)
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import scanning, voting
from shapegrid.operators.banding import (
    Bands,
    BandedCollection,
    materialize_packed_cells,
)
from shapegrid.operators.fitting import fit
from shapegrid.operators.scanning import compare_with_queries
from shapegrid.operators.search import (
    QUERY_SIDE,
    Criteria,
    all_matches,
    best_per_group,
    relaxed_search,
    search,
)
from shapegrid.operators.sketching import build_postings
from shapegrid.operators.skew import join_skewed
from shapegrid.operators.tiles import PairJob, compare_within, assign_bins
from shapegrid.operators.topk import merge_top_k
from tests.brute_force import distances, normalize
from tests.frames import make_queries_df, rows, make_series_df, walks
from tests.patching import forbid_calls


def make_comparison(left: np.ndarray, right: np.ndarray) -> BlockComparison:
    tables = (
        pa.table({"series_id": range(len(points)), "points": points.tolist()})
        for points in (left, right)
    )
    blocks = [
        SeriesBlock.read(table, ComparisonSide(), None, skip_flat=False)
        for table in tables
    ]
    return BlockComparison(*blocks, np.ones((len(left), len(right)), dtype=bool), None)


@pytest.mark.parametrize("noise", [0, 1e-7, 1e-6, 1e-4, 1])
@pytest.mark.parametrize("copies", [20, 700])
def test_nearest_pairs_break_rounded_ties_by_id(noise, copies):
    rng = np.random.default_rng(1)
    points = np.tile(walks(3), (copies, 1))
    points += noise * rng.random((len(points), 1)) * rng.standard_normal(points.shape)
    comparison = make_comparison(np.vstack([points[:4], np.ones(96)]), points)
    _, nearest, _ = comparison.measure(comparison.open, k=7)
    expected = np.argsort(
        distances(comparison.left.z, comparison.right.z), axis=1, kind="stable"
    )[:, :7]
    assert (nearest.reshape(5, 7) == expected).all()


def test_top_k_respects_per_row_mask_with_many_duplicates():
    points = np.vstack([walks(20), np.repeat(walks(2), 300, axis=0)])
    comparison = make_comparison(walks(2), points)
    mask = np.random.default_rng(2).random(comparison.open.shape) < 0.5
    _, nearest, _ = comparison.measure(mask, k=3)
    expected = np.argsort(
        np.where(mask, distances(comparison.left.z, comparison.right.z), np.inf),
        axis=1,
        kind="stable",
    )
    assert (nearest.reshape(2, 3) == expected[:, :3]).all()


def test_radius_filter_is_inclusive_after_rounding():
    comparison = make_comparison(walks(10), walks(40))
    expected = distances(comparison.left.z, comparison.right.z)
    for radius in [0, *expected[3, :10]]:
        assert (
            comparison.within(comparison.open, radius) == (expected <= radius)
        ).all()


def test_votes_include_adjacent_cells_and_exclude_diagonal_cells():
    model = GridModel.unfitted(GridSpec(8, sketch_size=2))
    other_buckets = np.array([[0, 3], [1, 3], [0, 2], [1, 2], [7, 3], [2, 3]])
    assert count_votes(model, np.array([[0, 3]]), other_buckets, reach=1).tolist() == [
        [1, 1, 1, 0, 0, 0]
    ]


@pytest.mark.parametrize("size", [100, 10**7, 10**12])
@pytest.mark.parametrize("min_votes", [1, 3, 9, 12, 15])
def test_every_grid_subset_reaching_min_votes_contains_a_band(min_votes, size):
    bands = [
        set(band)
        for band in Bands.covering(
            GridModel.unfitted(GridSpec(8)), min_votes, size
        ).grids
    ]
    assert all(
        any(band.issubset(matching_grids) for band in bands)
        for matching_grids in itertools.combinations(range(15), min_votes)
    )


def test_band_width_increases_with_collection_size():
    small_collection_bands, large_collection_bands = (
        Bands.covering(GridModel.unfitted(GridSpec(8)), 12, size).grids
        for size in (10**4, 10**12)
    )
    assert min(map(len, large_collection_bands)) > min(map(len, small_collection_bands))


def test_hot_key_is_split_into_bounded_tiles_that_compare_each_pair_once(cramped):
    keys_expr = "array(series_id % 2, series_id % 3)"
    binned_df = assign_bins(
        make_series_df(cramped, walks(600, length=4)), keys_expr, 600
    )

    def summarize_tile(comparison: BlockComparison):
        yield pa.table(
            {"width": [len(comparison.right)], "pairs": [int(comparison.open.sum())]}
        )

    tile_stats_df = compare_within(
        binned_df,
        keys_expr,
        PairJob(
            summarize_tile,
            "width bigint, pairs bigint",
            ComparisonSide(),
            ComparisonSide(),
        ),
        both_orders=False,
    )
    max_width, pair_count = tile_stats_df.selectExpr("max(width)", "sum(pairs)").first()
    assert max_width < 150
    assert pair_count == sum(
        (a - b) % 2 == 0 or (a - b) % 3 == 0
        for a, b in itertools.combinations(range(600), 2)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(cramped, how):
    skewed_df = cramped.range(300).selectExpr("id", "if(id % 3 = 0, 0, id % 40) AS key")
    small_df = cramped.range(60).selectExpr("id % 30 AS key", "id AS value")
    assert rows(join_skewed(skewed_df, small_df, ["key"], "id", how)) == rows(
        skewed_df.join(small_df, "key", how)
    )


@pytest.mark.parametrize(
    "spec",
    [
        GridSpec(32, sketch_size=140, grid_dim=2, grid_size=3),
        GridSpec(32, sketch_size=12, grid_dim=3, grid_size=2),
        GridSpec(32, sketch_size=20, grid_dim=1, cell_width=3.0),
    ],
)
def test_scan_tile_and_join_strategies_return_same_candidates(spark, cramped, spec):
    points = walks(200, length=32)
    model = fit(make_series_df(spark, points), spec)
    results = []
    for session in (spark, cramped):
        series_df = make_series_df(session, points)
        queries_df = make_queries_df(session, points[:20])
        results.append(
            rows(
                all_matches(series_df, queries_df, Criteria.voting(model, 0.4)).select(
                    "query_id", "series_id", "votes"
                )
            )
        )
        results.append(
            rows(
                voting.candidates(
                    build_postings(series_df, model), queries_df, model, 0.4
                )
            )
        )
    assert len(results[0]) > 20 and (7, 7, spec.grids) in results[0]
    assert all(result == results[0] for result in results)


def test_search_handles_multiple_chunks_and_duplicates_across_partitions(spark):
    points = walks(9000, length=16)
    series_df = make_series_df(spark, points)
    matches_pdf = search(
        series_df.union(series_df),
        make_queries_df(spark, points[:300]),
        Criteria(16),
        k=3,
    ).toPandas()
    expected = np.argsort(
        distances(normalize(points[:300]), normalize(points)), axis=1, kind="stable"
    )[:, :3]
    assert (
        matches_pdf.sort_values(["query_id", "rank"]).series_id.tolist()
        == expected.ravel().tolist()
    )


def test_batch_over_broadcast_budget_uses_one_scan_per_sub_batch(spark, capsys):
    limited_session = spark.newSession()
    limited_session.conf.set("spark.shapegrid.broadcastBytes", "10240")
    single_scan_df, multi_scan_df = (
        search(
            make_series_df(session, walks(100)),
            make_queries_df(session, walks(25, seed=1)),
            Criteria(96),
        )
        for session in (spark, limited_session)
    )
    multi_scan_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 3
    assert rows(multi_scan_df) == rows(single_scan_df)


def test_merging_overlapping_top_k_results_matches_global_top_k(spark):
    series_df = make_series_df(spark, walks(60))
    queries_df = make_queries_df(spark, walks(3, seed=1))
    partial_results = [
        search(series_df.where(expr), queries_df, Criteria(96), k=5)
        for expr in ("series_id < 40", "series_id > 20", "false")
    ]
    assert rows(merge_top_k(partial_results, 5)) == rows(
        search(series_df, queries_df, Criteria(96), k=5)
    )


def test_relaxed_search_falls_back_to_zero_votes_for_small_collection(spark):
    model = GridModel.unfitted(GridSpec(96, cell_width=2))
    matches_df = relaxed_search(
        make_series_df(spark, walks(4)),
        make_queries_df(spark, walks(1)),
        Criteria.voting(model, 0.6),
    )
    assert rows(matches_df.select("rank", "min_votes")) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_relaxed_search_uses_banding_until_remaining_queries_fit_broadcast_scan(
    spark, cramped
):
    points = np.vstack([walks(60), walks(1) + 0.01 * walks(12, seed=3)])
    criteria = Criteria.voting(
        fit(make_series_df(spark, walks(400)), GridSpec(96, sample_fraction=1.0)), 0.6
    )
    with forbid_calls(scanning, "compare_across"):
        broadcast_df, banded_df = (
            relaxed_search(
                make_series_df(session, points),
                make_queries_df(session, walks(40)),
                criteria,
            )
            for session in (spark, cramped)
        )
    final_thresholds = [
        row.min_votes for row in broadcast_df.where("rank = 1").collect()
    ]
    assert rows(banded_df) == rows(broadcast_df) and {0, 1, 9} <= set(final_thresholds)


@pytest.mark.parametrize(("grid_dim", "reach", "min_votes"), [(2, 1, 9), (3, 2, 7)])
def test_large_batch_probes_each_candidate_once_with_few_false_positives(
    spark, cramped, grid_dim, reach, min_votes
):
    points = walks(150)
    model = fit(
        make_series_df(spark, points),
        GridSpec(96, grid_dim=grid_dim, sample_fraction=1.0),
    )
    query_points = points[:12] + 0.3 * walks(12, seed=5)

    def emit_pair_ids(comparison: BlockComparison):
        yield comparison.matches(comparison.open).select(["query_id", "series_id"])

    job = PairJob(
        emit_pair_ids,
        "query_id bigint, series_id bigint",
        QUERY_SIDE,
        ComparisonSide(),
        model,
        reach=reach,
    )
    compared = rows(
        compare_with_queries(
            make_queries_df(cramped, query_points),
            make_series_df(cramped, points),
            96,
            job,
            min_votes,
        )
    )
    votes = count_votes(
        model,
        model.buckets(normalize(query_points)),
        model.buckets(normalize(points)),
        reach,
    )
    candidates = set(map(tuple, np.argwhere(votes >= min_votes).tolist()))
    assert (
        candidates
        and candidates <= set(compared)
        and len(compared) == len(set(compared)) < votes.size / 4
    )


def test_skewed_bin_fetches_only_candidate_points(cramped):
    points = np.vstack([walks(500), walks(3)])
    series_df = make_series_df(cramped, points)
    model = GridModel.unfitted(GridSpec(96, 120, grid_dim=1, grid_size=2)).with_bounds(
        np.zeros((120, 2))
    )
    cells_df = materialize_packed_cells(
        series_df, ComparisonSide(), model, skip_flat=False
    )
    collection = BandedCollection.in_bands(
        cells_df, series_df, Bands(model, min_votes=120, grids=[[0]]), len(points)
    )
    assert collection.binned.where("slices = 1").isEmpty()
    assert rows(collection.involved.select("series_id", "slices")) == [
        (n, 1) for n in (0, 1, 2, 500, 501, 502)
    ]


def test_best_per_group_handles_multiple_chunks_and_duplicates_across_partitions(spark):
    points = walks(9000, length=16)
    series_df = make_series_df(spark, points).selectExpr(
        "*", "series_id % 3 AS source_id"
    )
    queries_df = make_queries_df(spark, points[:1])
    result_df = best_per_group(
        series_df.union(series_df.where("series_id < 50")),
        queries_df,
        Criteria(16),
        "source_id",
    )
    dists = distances(normalize(points[:1]), normalize(points))[0]
    assert rows(result_df) == [
        (0, n, 3000, 3 * dists[n::3].argmin() + n, dists[n::3].min()) for n in range(3)
    ]


def test_empty_query_batch_returns_no_matches(spark):
    assert (
        search(
            make_series_df(spark, walks(5)), make_queries_df(spark, []), Criteria(96)
        ).count()
        == 0
    )
