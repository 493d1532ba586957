"""Test boundary conditions and tie-breaking on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from shapegrid.model import GridSpec
from shapegrid.operators import (
    analogues,
    evaluation,
    search,
    sensors,
    topk,
    validation,
    voting,
)
from shapegrid.runtime import create_local_df
from tests.frames import make_queries_df, rows, make_series_df

# These series are already z-normalised. All pairwise distances are sqrt(8), except STEP to FALL, which is 4.
STEP = [-1, -1, 1, 1]
ZIGZAG = [-1, 1, -1, 1]
HUMP = [-1, 1, 1, -1]
FALL = [1, 1, -1, -1]
ORTHOGONAL_DISTANCE = 2.828427
EXACT_CRITERIA = search.Criteria(length=4)
MONDAY = datetime(2025, 4, 21)


def make_days_df(spark, days):
    data = [(sensor_id, date(2025, 4, day), points) for sensor_id, day, points in days]
    return create_local_df(
        spark, data, "sensor_id bigint, series_day date, points array<double>"
    )


def test_lookback_window_includes_start_and_excludes_query_time(spark):
    tick = timedelta(microseconds=1)
    start = MONDAY - timedelta(days=14)
    timestamps = [start - tick, start, MONDAY - tick, MONDAY, None]
    series_data = [(n, STEP, timestamp) for n, timestamp in enumerate(timestamps)]
    series = create_local_df(
        spark,
        series_data,
        "series_id bigint, points array<float>, recorded_at timestamp_ntz",
    )
    query_data = [
        (0, STEP, MONDAY),
        (1, STEP, start),
        (2, STEP, MONDAY + tick),
        (3, STEP, None),
    ]
    queries = create_local_df(
        spark,
        query_data,
        "query_id bigint, points array<float>, asked_at timestamp_ntz",
    )
    actual = search.search_as_of(series, queries, EXACT_CRITERIA, days=14).select(
        "query_id", "series_id"
    )
    assert rows(actual) == [(0, 1), (0, 2), (1, 0), (2, 2), (2, 3)]


def test_sensor_days_requires_80_slots_and_deduplicates_readings(spark):
    data = [
        (100 * n + slot, n, MONDAY + timedelta(minutes=15 * slot), slot)
        for n in (79, 80)
        for slot in range(n)
    ]
    data += [(1, 80, MONDAY + timedelta(minutes=14, seconds=59), 3)] * 2 + [
        (2, 79, MONDAY, 1)
    ]
    readings = create_local_df(
        spark,
        data,
        "reading_id long, sensor_id long, measured_at timestamp_ntz, reading float",
    )
    sparse_day, valid_day = (
        sensors.sensor_days(sensors.assign_slots(readings))
        .orderBy("sensor_id")
        .collect()
    )
    assert (sparse_day.slots, sparse_day.points) == (79, None)
    assert (valid_day.slots, valid_day.points) == (80, [1.5, *range(1, 80), *[79] * 16])


def test_windows_span_midnight_but_not_missing_days(spark):
    days = make_days_df(
        spark,
        [(1, 21, list(range(96))), (1, 22, list(range(96, 192))), (1, 24, [0] * 96)],
    )
    actual = {row.window_start: row.points for row in sensors.windows(days).collect()}
    assert len(actual) == 96 + 1 + 1
    assert actual[datetime(2025, 4, 21, 23, 45)] == list(range(95, 191))


def test_subsequence_search_breaks_ties_by_earliest_window(spark):
    zigzag = [0, 1] * 48
    days = make_days_df(
        spark,
        [
            (2, 21, zigzag),
            (2, 22, zigzag),
            (1, 21, zigzag[::-1]),
            (1, 22, zigzag[::-1]),
        ],
    )
    actual = sensors.subsequence_search(
        days, make_queries_df(spark, [zigzag]), search.Criteria(96)
    )
    assert rows(actual.select("rank", "sensor_id", "window_start", "distance")) == [
        (1, 1, MONDAY + timedelta(minutes=15), 0),
        (2, 2, MONDAY, 0),
    ]


def test_rank_unusual_days_breaks_nearest_day_ties_by_earliest_date(spark):
    days = make_days_df(
        spark,
        [(1, 21, STEP), (1, 22, STEP), (1, 23, FALL), (1, 24, [5] * 4), (2, 23, FALL)],
    )
    actual = sensors.rank_unusual_days(days).selectExpr(
        "rank", "day(series_day)", "day(nearest_day)", "distance"
    )
    assert rows(actual) == [(1, 23, 21, 4), (2, 21, 22, 0), (3, 22, 21, 0)]


def test_distance_ignores_offset_and_scale_and_is_null_for_missing_series(spark):
    series = make_series_df(spark, [STEP, [10, 10, 30, 30], FALL, ZIGZAG, [7] * 4])
    pairs = create_local_df(
        spark,
        [(0, n) for n in (1, 1, 2, 3, 4, 9, None)],
        "left_id bigint, right_id bigint",
    )
    assert rows(evaluation.score_pairs(pairs, series)) == [
        (0, 1, 0),
        (0, 2, 4),
        (0, 3, ORTHOGONAL_DISTANCE),
        (0, 4, 2),
        (0, 9, None),
    ]


def test_best_per_group_deduplicates_series_and_breaks_ties_by_lowest_id(spark):
    data = [
        (5, HUMP, 1),
        (4, ZIGZAG, 1),
        (4, ZIGZAG, 1),
        (3, FALL, 1),
        (2, STEP, None),
        (1, FALL, 2),
    ]
    series = create_local_df(
        spark, data, "series_id bigint, points array<float>, source_id bigint"
    )
    actual = search.best_per_group(
        series, make_queries_df(spark, [STEP]), EXACT_CRITERIA, "source_id"
    )
    assert rows(actual) == [(0, 1, 3, 4, ORTHOGONAL_DISTANCE), (0, 2, 1, 1, 4)]


def test_classify_breaks_ties_by_distance_and_ignores_unlabelled_series(spark):
    series = make_series_df(spark, [STEP, ZIGZAG, STEP, FALL])
    labels = create_local_df(
        spark, [(1, "a"), (2, "b"), (3, "a")], "series_id bigint, label string"
    )
    assert rows(
        analogues.classify(
            series, labels, make_queries_df(spark, [STEP]), EXACT_CRITERIA, k=2
        )
    ) == [(0, "b", 1, 2)]


def test_opposite_search_ranks_negated_series_first(spark):
    actual = search.opposite_search(
        make_series_df(spark, [STEP, HUMP, FALL]),
        make_queries_df(spark, [STEP]),
        EXACT_CRITERIA,
    )
    assert rows(actual.select("rank", "series_id", "distance", "correlation")) == [
        (1, 2, 0, -1),
        (2, 1, ORTHOGONAL_DISTANCE, 0),
        (3, 0, 4, 1),
    ]


def test_forecast_is_rescaled_to_query(spark):
    series = make_series_df(spark, [[*STEP, 3], [*FALL, 9]])
    queries = make_queries_df(spark, [[10, 10, 30, 30, 0]])
    assert rows(analogues.forecast(series, queries, history=4, k=1)) == [
        (0, 4, pytest.approx(20 + 3 * 10), 0)
    ]


def test_series_is_flat_below_stddev_threshold(spark):
    points = [[value * scale for value in STEP] for scale in (0.99e-6, 1.01e-6)] + [
        [float("nan"), 0, 0, 0],
        [1, 2],
    ]
    status_df = validation.report_series_status(
        make_series_df(spark, points), 4
    ).select("series_id", "status", "accepted")
    assert rows(status_df) == [
        (0, "flat", True),
        (1, "ok", True),
        (2, "not_finite", True),
        (3, "wrong_length", False),
    ]


def test_candidate_stats_include_queries_without_candidates(spark):
    pairs = create_local_df(
        spark,
        [(1, 7, 3), (0, 7, 5), (0, 8, 4)],
        "query_id bigint, series_id bigint, votes bigint",
    )
    assert rows(
        voting.candidate_stats(pairs, make_queries_df(spark, [STEP] * 3), 4)
    ) == [
        (0, 2, 5, 0.5),
        (1, 1, 3, 0.25),
        (2, 0, 0, 0),
    ]
    assert rows(voting.queries_per_candidate(pairs)) == [(7, 2, [0, 1]), (8, 1, [0])]


def test_vote_bitmasks_support_more_than_64_grids(spark):
    collisions = create_local_df(
        spark,
        [(0, 0, grid) for grid in (1, 64, 69)],
        "query_id long, series_id long, grid_id int",
    )
    assert rows(voting.count_votes(collisions, GridSpec(4, 70, grid_dim=1))) == [
        (0, 0, 3, [2, 33])
    ]


def test_match_with_same_rank_and_changed_distance_is_marked_moved(spark):
    schema = "query_id bigint, series_id bigint, rank int, distance double"
    old_df = create_local_df(
        spark, [(0, 1, 1, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 2.0)], schema
    )
    new_df = create_local_df(
        spark, [(0, 1, 1, 0.0), (0, 2, 2, 1.5), (0, 4, 3, 2.0)], schema
    )
    actual = topk.compare_rankings(old_df, new_df).select("series_id", "status")
    assert rows(actual) == [(1, "same"), (2, "moved"), (3, "left"), (4, "entered")]
