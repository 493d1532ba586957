from __future__ import annotations

import logging

import numpy as np
import pytest

from shapegrid.model import GridModel, GridSpec, generate_random_weights
from shapegrid.operators.fitting import (
    InsufficientSeriesError,
    fit,
    random_matrix,
    sample_series,
)
from shapegrid.operators.oneshot import fit_and_search
from shapegrid.operators.ranks import Bracket, values_at_ranks
from shapegrid.operators.validation import validate_and_deduplicate
from tests.brute_force import normalize
from tests.frames import make_queries_df, make_series_df, walks


def test_fit_trims_sample_by_id_before_sorting(spark):
    points = walks(9, length=8)
    spec = GridSpec(8, sketch_size=4, grid_size=2, sample_fraction=1.0)
    sorted_sketches = np.sort(
        normalize(points[:8]) @ generate_random_weights(spec).T, axis=0
    )
    assert fit(
        make_series_df(spark, points).repartition(3), spec
    ).bounds == pytest.approx(sorted_sketches[[3, 7]].T)


def test_insufficient_series_error_mentions_sample_fraction(spark):
    with pytest.raises(InsufficientSeriesError, match="sample_fraction"):
        fit(make_series_df(spark, walks(7)), GridSpec(96))


def test_fit_returns_fitted_model_unchanged(spark):
    model = GridModel.unfitted(GridSpec(96, cell_width=2))
    assert fit(make_series_df(spark, walks(1)), model) is model


def test_larger_sample_fraction_returns_superset(spark):
    ids = spark.range(2000).toDF("series_id")
    small_sample, large_sample = (
        set(sample_series(ids, fraction, 42).collect()) for fraction in (0.1, 0.3)
    )
    assert small_sample < large_sample and 150 < len(small_sample) < 250


def test_random_matrix_matches_model_weights(spark):
    weights = [
        row.weight
        for row in sorted(
            random_matrix(
                make_series_df(spark, walks(3, length=5)), 4, seed=9
            ).collect()
        )
    ]
    assert (
        weights
        == generate_random_weights(GridSpec(5, sketch_size=4, seed=9)).ravel().tolist()
    )


def test_ranks_are_exact_for_duplicate_and_nearly_equal_values(cramped):
    rng = np.random.default_rng(3)
    values = np.concatenate(
        [rng.standard_normal(400), np.zeros(400), 1 + 1e-13 * rng.standard_normal(400)]
    )
    df = cramped.createDataFrame(
        [(7, value) for value in values.tolist()], "group int, value double"
    )
    ranks = [1, 150, 400, 800, 1000, 1200]
    actual = values_at_ranks(df, [Bracket(7, -100.0, 100.0, 0, len(values), ranks)])
    assert [actual[7, rank] for rank in ranks] == [
        np.sort(values)[rank - 1] for rank in ranks
    ]


def test_validation_removes_duplicates_and_rejects_conflicts(spark):
    nan = float("nan")
    rows = [
        (1, [nan, 2.0]),
        (1, [nan, 2.0]),
        (2, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (3, [0.0, 1.0]),
        (3, [-0.0, 1.0]),
    ]
    rows += [
        (4, [1.0, 2.0]),
        (4, [1.0]),
        (4, [2.0]),
        (5, None),
        (6, [0.0, None]),
        (None, [1.0, 2.0]),
    ]
    validated_df = validate_and_deduplicate(
        spark.createDataFrame(rows, "series_id bigint, points array<float>"), length=2
    )
    assert sorted(
        (row.series_id or 0, row.reason or "") for row in validated_df.collect()
    ) == [
        (0, "missing_id"),
        (1, ""),
        (2, "conflicting_id"),
        (3, ""),
        (4, ""),
        (4, "wrong_length"),
        (4, "wrong_length"),
        (5, "missing"),
        (6, "null_point"),
    ]


def test_fit_and_search_reports_rejected_rows(spark, caplog):
    points = walks(20).tolist()
    with caplog.at_level(logging.WARNING, "shapegrid"):
        matches, rejected_df = fit_and_search(
            make_series_df(spark, [*points, None]),
            make_queries_df(spark, [points[3], [1.0]]),
            GridSpec(96),
            1.0,
        )
    assert [
        (row.query_id, row.series_id, row.votes, row.distance)
        for row in matches.collect()
    ] == [(0, 3, 15, 0)]
    assert sorted(rejected_df.collect()) == [
        ("queries", 1, "wrong_length"),
        ("series", 20, "missing"),
    ]
    assert "rejected 1 rows of the series: missing" in caplog.text
