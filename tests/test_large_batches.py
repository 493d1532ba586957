"""Tests that large query batches join to stored series on grid cells and fetch points only for candidates."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.functions import band_lookup
from shapegrid.functions.band_lookup import BandLookup, iter_candidate_masks_by_band
from shapegrid.functions.blocks import count_votes
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.index import tuned
from shapegrid.index.building import build_index
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import partners, voting
from shapegrid.operators.banding import Bands
from shapegrid.operators.fitting import fit
from shapegrid.operators.search import Criteria, all_matches, search
from shapegrid.runtime import write_and_read
from tests.brute_force import distances, normalize, votes
from tests.frames import make_queries_df, rows, make_series_df, walks
from tests.patching import forbid_calls, replaced

# Independent random walks, a cluster of near-duplicates, and many constant series that are exact duplicates.
SERIES = np.vstack(
    [walks(3000), walks(1, seed=1) + 0.02 * walks(150, seed=2), np.ones((400, 96))]
).astype(np.float32)
QUERY_POINTS = np.vstack(
    [
        SERIES[2800:3040] + 0.02 * walks(240, seed=3),
        walks(900, seed=4),
        np.zeros((30, 96)),
    ]
)
QUERY_POINTS = QUERY_POINTS.astype(np.float32)


@pytest.fixture(scope="module")
def model(spark):
    return fit(make_series_df(spark, walks(3000, seed=7)), GridSpec(96))


@pytest.fixture(scope="module")
def true_votes(model):
    return votes(
        normalize(QUERY_POINTS.astype(float)),
        normalize(SERIES.astype(float)),
        model.weights,
        model.bounds,
    )


@pytest.fixture(scope="module")
def true_matches(true_votes):
    matches = []
    series_z = normalize(SERIES.astype(float))
    for query_id, query_z in enumerate(normalize(QUERY_POINTS.astype(float))):
        candidates = np.flatnonzero(true_votes[query_id] >= 9)
        nearest = candidates[
            np.argsort(
                distances(query_z[None], series_z[candidates])[0], kind="stable"
            )[:10]
        ]
        matches += [
            (query_id, rank, int(n), int(true_votes[query_id, n]))
            for rank, n in enumerate(nearest, 1)
        ]
    return sorted(matches, key=repr)


def create_session_with_limits(spark, **limits):
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(f"spark.shapegrid.{name}", value)
    return session


@pytest.mark.parametrize(
    "spec",
    [
        GridSpec(8),
        GridSpec(8, 140, grid_dim=2, grid_size=3),
        GridSpec(8, 21, grid_dim=3, cell_width=2.0),
    ],
)
def test_bit_packing_preserves_buckets_and_vote_counts(spec):
    model = GridModel.unfitted(spec)
    rng = np.random.default_rng(0)
    min_bucket = -(model.axis_size // 2) if spec.cell_width else 0
    left, replacements = min_bucket + rng.integers(
        0, model.axis_size, (2, 200, spec.sketch_size)
    )
    right = np.where(rng.random(left.shape) < 0.7, left, replacements)
    packer = PackedCells(model)
    assert (packer.buckets(packer.words(left)) == left).all()
    vote_counts = packer.count_votes(packer.words(left), packer.words(right))
    assert (vote_counts == count_votes(model, left, right).diagonal()).all()


@pytest.mark.parametrize("min_votes", [7, 9, 15])
def test_band_lookup_emits_each_candidate_pair_once_with_few_false_positives(
    model, true_votes, min_votes
):
    packer = PackedCells(model)
    pair_counts = np.zeros_like(true_votes)
    query_words, series_words = (
        packer.words(model.buckets(normalize(points.astype(float))))
        for points in (QUERY_POINTS, SERIES)
    )
    bands = Bands.covering(model, min_votes, len(QUERY_POINTS), band_cost=1).grids
    for i, j in BandLookup(packer, bands, min_votes, query_words).blocks(series_words):
        pair_counts[np.ix_(i, j)] += 1
    assert (
        (pair_counts[true_votes >= min_votes] == 1).all()
        and pair_counts.max() == 1
        and pair_counts.mean() < 0.1
    )


@pytest.mark.parametrize("min_votes", [3, 9, 15])
def test_candidate_masks_flag_each_pair_only_in_its_first_matching_band(
    model, true_votes, min_votes
):
    packer = PackedCells(model)
    bands = Bands.covering(model, min_votes, 10**6).grids
    query_buckets, series_buckets = (
        model.buckets(normalize(points.astype(float)))
        for points in (QUERY_POINTS, SERIES)
    )
    i, j = np.nonzero(true_votes >= min_votes)
    same_cell = (query_buckets[i] == series_buckets[j]).reshape(-1, 15, 2).all(axis=2)
    first_band = np.argmax([same_cell[:, band].all(axis=1) for band in bands], axis=0)
    with mock.patch.object(band_lookup, "_PAIRS_PER_STEP", 300):
        masks_by_band = list(
            iter_candidate_masks_by_band(
                packer,
                bands,
                min_votes,
                packer.words(query_buckets),
                packer.words(series_buckets),
            )
        )
    assert [
        [set(np.flatnonzero(mask)) for mask in masks] for masks in masks_by_band
    ] == [
        [set(i[first_band == band]), set(j[first_band == band])]
        for band in range(len(bands))
    ]


def test_broadcast_signature_join_matches_shuffle_join(spark, model):
    packer = PackedCells(model)
    bands = Bands.covering(model, 9, len(QUERY_POINTS))
    signature_tables = [
        pa.table(packer.pack(normalize(points.astype(float))))
        for points in (QUERY_POINTS, SERIES)
    ]

    def collect_matching_signatures(budget: int) -> list[list[tuple]]:
        signature_dfs = map(
            create_session_with_limits(spark, broadcastBytes=budget).createDataFrame,
            signature_tables,
        )
        return [rows(df) for df in partners.matching_signatures(*signature_dfs, bands)]

    with forbid_calls(partners, "_join_by_shuffle"):
        broadcast_result = collect_matching_signatures(200_000)
    with forbid_calls(partners, "_join_in_scan"):
        assert broadcast_result == collect_matching_signatures(30_000) and all(
            broadcast_result
        )


def test_broadcast_band_lookup_matches_brute_force_with_and_without_index(
    spark, model, true_matches, tmp_path
):
    series_df = make_series_df(spark, SERIES)
    queries_df = make_queries_df(spark, QUERY_POINTS)
    index_matches_df = build_index(series_df, str(tmp_path), model).search(
        queries_df.union(queries_df.limit(5)), 0.6
    )
    for matches_df in (
        index_matches_df,
        search(series_df, queries_df, Criteria.voting(model, 0.6)),
    ):
        assert (
            rows(matches_df.select("query_id", "rank", "series_id", "votes"))
            == true_matches
        )


@pytest.mark.parametrize(("budget", "surplus"), [(200_000, 0), (30_000, 0), (2000, 30)])
def test_batch_over_broadcast_budget_fetches_only_candidate_points(
    spark, model, true_votes, true_matches, tmp_path, budget, surplus
):
    session = create_session_with_limits(
        spark, broadcastBytes=budget, tileRows=100, taskRows=25
    )
    index = build_index(make_series_df(session, SERIES), str(tmp_path), model)
    materialized_ids = []

    def spy_write_and_read(df):
        materialized_df = write_and_read(df)
        if {"series_id", "points"} <= set(df.columns):
            materialized_ids.append(
                {row.series_id for row in materialized_df.select("series_id").collect()}
            )
        return materialized_df

    with replaced(partners, "write_and_read", spy_write_and_read):
        matches_df = index.search(make_queries_df(session, QUERY_POINTS), 0.6)
    assert (
        rows(matches_df.select("query_id", "rank", "series_id", "votes"))
        == true_matches
    )
    assert not set(matches_df.inputFiles()) & set(index.series().inputFiles())

    (fetched_ids, retained_ids), candidate_ids = materialized_ids, set(
        np.flatnonzero((true_votes >= 9).any(axis=0))
    )
    assert (
        candidate_ids <= fetched_ids
        and len(fetched_ids) <= len(candidate_ids) + surplus < len(SERIES) / 4
    )
    assert {n for n in retained_ids if n >= 3150} == set(range(3150, 3160))


def test_all_matches_keeps_duplicate_series(spark, model, true_votes, tmp_path):
    session = create_session_with_limits(spark, broadcastBytes=200_000)
    index = build_index(make_series_df(session, SERIES), str(tmp_path), model)
    matches_df = all_matches(
        index.series(),
        make_queries_df(session, QUERY_POINTS),
        Criteria.voting(model, 0.6, placed=True),
    )
    assert (
        sorted(map(list, matches_df.select("query_id", "series_id").collect()))
        == np.argwhere(true_votes >= 9).tolist()
    )


def test_large_batch_without_candidates_returns_no_matches(cramped, model, tmp_path):
    index = build_index(make_series_df(cramped, SERIES[:50]), str(tmp_path), model)
    assert index.search(make_queries_df(cramped, walks(5, seed=9)), 1.0).collect() == []


def test_tuned_search_fetches_only_series_needed_for_distances(spark, tmp_path):
    index = tuned.build_tuned_index(
        make_series_df(spark, SERIES), str(tmp_path), 96, recall=0.9
    )
    fetched_dfs = []
    original_only_ids = tuned.only_ids

    def spy_only_ids(series_df, ids_df):
        fetched_dfs.append(original_only_ids(series_df, ids_df))
        return fetched_dfs[-1]

    with replaced(tuned, "only_ids", spy_only_ids), replaced(
        voting, "only_ids", spy_only_ids
    ):
        matches_df, distance_count = tuned.search_tuned(
            index, make_queries_df(spark, QUERY_POINTS[210:212])
        )
    assert matches_df.count() == 20 and len(fetched_dfs) == 2
    assert sum(df.count() for df in fetched_dfs) <= distance_count < len(SERIES) / 5
