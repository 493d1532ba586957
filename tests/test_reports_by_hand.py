"""Tests for self-joins, index reports and derived series, using a model small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import analogues, evaluation, health, selfjoin
from shapegrid.operators.search import Criteria
from shapegrid.operators.sketching import build_postings
from shapegrid.plans import files, measurements
from shapegrid.plans.tables import SCHEMAS
from shapegrid.runtime import create_local_df
from tests.frames import make_queries_df, rows, make_series_df, walks

STEP = [-1, -1, 1, 1]
ZIGZAG = [-1, 1, -1, 1]
HUMP = [-1, 1, 1, -1]
FALL = [1, 1, -1, -1]
FLAT = [7] * 4
# The buckets are 100 for STEP, 010 for ZIGZAG, 001 for HUMP, and 000 for FALL and FLAT, since bounds are inclusive.
MODEL = GridModel(
    GridSpec(4, 3, 1, 2),
    np.array([STEP, ZIGZAG, HUMP], float),
    np.array([[0.0, 4.0]] * 3),
)
NAN = float("nan")


def store(spark, base_dir, table, data, schema):
    create_local_df(spark, data, schema).write.parquet(f"{base_dir}/{table}.parquet")


def test_self_search_ranks_lower_id_duplicates_above_self_match(spark):
    result_df = selfjoin.self_search(
        make_series_df(spark, [STEP, STEP, STEP, ZIGZAG]), Criteria(4, MODEL, 2), k=2
    )
    duplicate_matches = [
        (query_id, match_id + 1, match_id)
        for query_id in range(3)
        for match_id in range(2)
    ]
    assert rows(result_df.select("query_id", "rank", "series_id")) == [
        *duplicate_matches,
        (3, 1, 3),
    ]


def test_earlier_copies_excludes_duplicates_in_same_batch(spark):
    data = [
        (0, STEP, 2),
        (1, STEP, 1),
        (2, STEP, 1),
        (2, STEP, 1),
        (3, STEP, 3),
        (4, FALL, 3),
    ]
    series_df = create_local_df(
        spark, data, "series_id bigint, points array<float>, batch_no int"
    )
    assert rows(
        selfjoin.earlier_copies(series_df, Criteria(4, MODEL, 2, radius=1), "batch_no")
    ) == [
        (0, 2, 2, 1, 0),
        (1, 1, 0, None, None),
        (2, 1, 0, None, None),
        (3, 3, 3, 0, 0),
        (4, 3, 0, None, None),
    ]


def test_signature_groups_require_two_members_and_use_lowest_id_as_reference(spark):
    result_df = selfjoin.signature_groups(
        make_series_df(spark, [STEP, FLAT, FALL, FLAT]), MODEL
    )
    assert rows(result_df) == [("000", 3, 2, 1, 2)]


def test_similar_pairs_matches_within_day_and_skips_flat_series(spark):
    sensor_days = [
        (2, 21, STEP),
        (1, 21, [0, 0, 9, 9]),
        (3, 22, STEP),
        (4, 21, FLAT),
        (5, 21, FLAT),
    ]
    data = [
        (sensor_id, date(2025, 4, day), points)
        for sensor_id, day, points in sensor_days
    ]
    series_df = create_local_df(
        spark, data, "sensor_id bigint, series_day date, points array<double>"
    )
    result_df = selfjoin.similar_pairs(
        series_df, Criteria(4, MODEL, 3, skip_flat=True), ["sensor_id"], ["series_day"]
    )
    assert rows(
        result_df.select("sensor_id", "other_sensor_id", "votes", "correlation")
    ) == [(1, 2, 3, 1)]


def test_distortion_bands_include_lower_bound_and_skip_flat_or_identical_pairs(spark):
    pairs_df = create_local_df(
        spark, [(0, n) for n in (0, 1, 1, 2, 3)], "left_id bigint, right_id bigint"
    )
    result_df = evaluation.sketch_distortion(
        pairs_df, make_series_df(spark, [STEP, ZIGZAG, FALL, FLAT]), MODEL
    )
    ratio = pytest.approx((4 / 3) ** 0.5)
    assert rows(result_df.select("band", "pairs", "mean_ratio", "mean_votes")) == [
        (2, 1, ratio, 1),
        (4, 1, ratio, 2),
    ]


def test_recall_curves_vote_threshold_is_inclusive(spark):
    series_df = make_series_df(spark, [STEP, ZIGZAG, FALL])
    queries_df = make_queries_df(spark, [STEP])
    single_cell_model = MODEL.with_bounds(np.full((3, 2), 4.0))
    curves_df = evaluation.recall_curves(
        series_df.union(series_df), queries_df, [MODEL, single_cell_model], k=2
    )
    assert rows(
        curves_df.select("model_no", "min_votes", "candidate_pairs", "recall")
    ) == [
        (0, 0, 3, 1),
        (0, 1, 3, 1),
        (0, 2, 2, 0.5),
        (0, 3, 1, 0.5),
        *((1, votes, 3, 1) for votes in range(4)),
    ]


def test_occupancy_ties_resolve_to_lowest_cell_and_empty_bucket_counts_as_drift(spark):
    postings_df = build_postings(
        make_series_df(spark, [STEP, STEP, ZIGZAG, FALL]), MODEL
    )
    occupancy_df = health.cell_occupancy(postings_df, MODEL.spec)
    assert rows(occupancy_df) == [
        (0, 4, 2, 0, 2, 0.5),
        (1, 4, 2, 0, 3, 0.625),
        (2, 4, 1, 0, 4, 1),
    ]
    assert rows(health.bucket_drift(postings_df, MODEL.spec)) == [
        (0, 4, 0, 0),
        (1, 4, 0.25, 0),
        (2, 4, 0.5, 0),
    ]


def test_each_refinement_pass_starts_from_original_query(spark):
    series_df = make_series_df(spark, [ZIGZAG, FALL])
    queries_df = make_queries_df(spark, [[0, 0, 50, 50]])
    result_df = analogues.refine_queries(
        series_df, queries_df, Criteria(4), passes=3, k=1
    )
    midpoint_dist = round((2 * (2**0.5 - 1) ** 2 + 2) ** 0.5, 6)
    assert rows(result_df.select("round_no", "distance")) == [
        (1, 2.828427),
        (2, midpoint_dist),
        (3, midpoint_dist),
    ]


def test_user_activity_search_sums_by_calendar_day_and_skips_non_finite_values(
    spark, tmp_path
):
    start = datetime(2025, 1, 1, 23, 59, 59)
    end = datetime(2025, 1, 3)
    events = [
        (1, start, 1),
        (1, end, 1),
        (1, end, 1),
        (2, start, 1),
        (3, end, 2),
        (4, start, 2),
        (4, end, 4),
    ]
    data = [
        (*event, "view")
        for event in [*events, (1, start, NAN), (None, start, 9), (4, None, 9)]
    ]
    store(
        spark,
        tmp_path,
        "events",
        data,
        "user_id bigint, ts timestamp_ntz, value double, event_type string",
    )
    result_df = measurements.user_activity_search(spark, str(tmp_path)).where(
        "distance = 0"
    )
    assert rows(result_df) == [("view", 1, 1, 15, 0), ("view", 2, 4, 15, 0)]


def test_part_demand_search_matches_across_brands_and_year_boundary(spark, tmp_path):
    start, end = date(2024, 12, 31), date(2025, 2, 1)
    line_items = [
        (1, start, 2),
        (2, end, 4),
        (3, start, 1),
        (3, end, 2),
        (4, start, 5),
        (4, end, 1),
    ]
    store(
        spark,
        tmp_path,
        "lineitem",
        line_items,
        "l_partkey bigint, l_shipdate date, l_quantity double",
    )
    store(
        spark,
        tmp_path,
        "part",
        [(1, "a"), (2, "a"), (3, None), (4, "b")],
        "p_partkey bigint, p_brand string",
    )
    result_df = measurements.part_demand_search(spark, str(tmp_path)).where(
        "distance = 0"
    )
    assert rows(result_df) == [("a", 1, 3, 15, 0), ("b", 1, 4, 15, 0)]


def test_embedding_search_averages_finite_vectors_per_label_and_matches_unlabelled(
    spark, tmp_path
):
    labelled_shapes = [
        (STEP, 0),
        ([-3, -3, 3, 3], 0),
        ([NAN, 0, 0, 1], 0),
        (ZIGZAG, 1),
        (ZIGZAG, None),
        (HUMP, None),
    ]
    data = [
        (vec_id, shape * 16, label)
        for vec_id, (shape, label) in enumerate(labelled_shapes)
    ]
    store(
        spark,
        tmp_path,
        "embeddings",
        data,
        "vec_id bigint, embedding array<float>, label int",
    )
    result_df = measurements.embedding_search(spark, str(tmp_path)).where(
        "distance = 0"
    )
    assert rows(result_df.select("query_label", "rank", "vec_id")) == [
        (0, 1, 0),
        (0, 2, 1),
        (1, 1, 3),
        (1, 2, 4),
    ]


def test_text_search_deduplicates_lines_and_skips_conflicting_ids(spark, tmp_path):
    values = [",".join(map(str, walk)) for walk in walks(12)]
    lines = [f"{series_id},{walk}" for series_id, walk in enumerate(values)]
    lines += [
        lines[0],
        f"+0020,{values[0]},",
        f"21,{values[0]}",
        f"21,{values[1]}",
        f"22;{values[0]}",
    ]
    for table, table_lines in (
        ("series_lines", lines),
        ("query_lines", [f"5,{values[0]}"]),
    ):
        store(
            spark,
            tmp_path,
            table,
            [("a.csv", *line) for line in enumerate(table_lines, 1)],
            SCHEMAS[table],
        )
    result_df = files.text_files_search(spark, str(tmp_path)).where("distance = 0")
    assert rows(result_df.select("query_id", "rank", "series_id")) == [
        (5, 1, 0),
        (5, 2, 20),
    ]
