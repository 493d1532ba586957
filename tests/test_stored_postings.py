"""Tests for search efficiency on an optimised index and for searches over a caller-supplied collection."""

from __future__ import annotations

from collections import defaultdict
from contextlib import suppress
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from shapegrid.functions.blocks import count_votes
from shapegrid.functions.numeric import znormalize
from shapegrid.index.batches import probe_batches
from shapegrid.index.building import build_index
from shapegrid.index.stored import GridIndex
from shapegrid.model import GridSpec
from shapegrid.operators import voting
from shapegrid.operators.fitting import fit
from shapegrid.plans import files, files_sql, probing
from shapegrid.sources import store
from shapegrid.sources.java_records import CorruptRecordError, decode_record
from tests import brute_force as brute
from tests.frames import make_queries_df, rows, make_series_df, walks
from tests.patching import replaced
from tests.plans import get_metric, find_scans
from tests.sql_check import run_sql

POINTS = walks(6200)
MATCH_COLUMNS = ["query_id", "rank", "series_id", "votes", "distance"]


def search_and_count_scanned_postings(index, queries_df):
    candidates_df = index.candidates(queries_df, 0.2)
    candidate_rows = rows(candidates_df)
    assert not find_scans(candidates_df, "points")
    return candidate_rows, sum(
        get_metric(scan, "numOutputRows")
        for scan in find_scans(candidates_df, "grid_id")
    )


def test_probe_times_each_batch_and_returns_no_rows_for_empty_input(
    spark, data_dir, tmp_path
):
    weeks = {
        row.asked_week
        for row in probing.probe_optimized_index(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    timings = store.Store(spark, f"{tmp_path}/results").notes["seconds"]
    assert (
        set(timings) == {"index creation", *(f"batch {week}" for week in weeks)}
        and min(timings.values()) > 0
    )

    empty_df = make_queries_df(spark, []).selectExpr("*", "query_id % 2 AS batch")
    assert (
        probe_batches(
            GridIndex.open(spark, f"{tmp_path}/index"), empty_df, "batch", 0.2
        )[0].collect()
        == []
    )


def test_probe_batches_looks_up_cells_per_batch_and_scans_series_once(spark, tmp_path):
    index = build_index(
        make_series_df(spark, POINTS[:300]), str(tmp_path), GridSpec(96)
    )
    queries_df = make_queries_df(spark, POINTS[:6]).selectExpr(
        "*", "query_id % 3 AS batch"
    )
    lookup_spy = mock.Mock(wraps=voting.collisions)
    fetch_spy = mock.Mock(wraps=voting.only_ids)
    with replaced(voting, "collisions", lookup_spy), replaced(
        voting, "only_ids", fetch_spy
    ):
        probe_batches(index, queries_df, "batch", 0.2)
    assert (lookup_spy.call_count, fetch_spy.call_count) == (3, 1)


def test_probe_batches_ranking_plan_excludes_points_join(spark, tmp_path):
    index = build_index(
        make_series_df(spark, POINTS[:300]), str(tmp_path), GridSpec(96)
    )
    queries_df = make_queries_df(spark, POINTS[:6]).selectExpr(
        "*", "query_id % 3 AS batch"
    )
    top_k_spy = mock.Mock(wraps=voting.top_k)
    with replaced(voting, "top_k", top_k_spy):
        result_df, _ = probe_batches(index, queries_df, "batch", 0.2)
    assert (
        "Join"
        not in top_k_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    columns = ["query_id", "rank", "series_id", "votes", "distance"]
    assert rows(result_df.select(*columns)) == rows(
        index.probe(queries_df, 0.2).select(*columns)
    )


def test_batches_are_isolated_with_null_labels_and_null_or_duplicate_ids(
    spark, tmp_path
):
    index = build_index(
        make_series_df(spark, POINTS[:300]), str(tmp_path), GridSpec(96)
    )
    data = [
        (1, 10, "a"),
        (1, 10, "a"),
        (1, 20, None),
        (2, 5000, None),
        (None, 30, "a"),
        (3, 10, "a"),
        (4, 20, None),
    ]
    queries_df = spark.createDataFrame(
        [(query_id, POINTS[n].tolist(), batch) for query_id, n, batch in data],
        "query_id bigint, points array<float>, batch string",
    )
    num_a, num_null = (
        index.postings_for(queries_df.where(f"batch <=> {batch}")).count()
        for batch in ("'a'", "NULL")
    )
    expected = [
        (1, 1, 10, 15, 0.0, "a", num_a),
        (None, 0, None, None, None, "a", num_a),
    ]
    expected += [
        (1, 1, 20, 15, 0.0, None, num_null),
        (2, 0, None, None, None, None, num_null),
    ]
    expected += [(3, 1, 10, 15, 0.0, "a", num_a), (4, 1, 20, 15, 0.0, None, num_null)]
    assert rows(probe_batches(index, queries_df, "batch", 1.0)[0]) == sorted(
        expected, key=repr
    )


def get_non_conflicting_points(pairs):
    """Map series IDs to points, ignoring null or wrong-length rows and dropping IDs with conflicting points."""
    variants_by_id = defaultdict(dict)
    for series_id, points in pairs:
        if points is not None and len(points) == 96:
            variants_by_id[series_id][str(list(map(float, points)))] = np.array(
                points, float
            )
    return {
        series_id: next(iter(unique.values()))
        for series_id, unique in variants_by_id.items()
        if len(unique) == 1
    }


def test_file_collection_searches_match_brute_force(spark, data_dir, tmp_path):
    def parse_table(table):
        parsed = run_sql(
            f"WITH {files_sql.parsed_lines_cte('typed', table)} SELECT series_id, points FROM typed",
            data_dir,
        )
        return get_non_conflicting_points(row.values() for row in parsed.to_pylist())

    def normalize(collection):
        return znormalize(np.array(list(collection.values())))[0]

    decoded = []
    for record in brute.read_rows(data_dir, "series_blobs"):
        with suppress(CorruptRecordError):
            decoded += [
                (n, np.frombuffer(points, ">f4"))
                for n, points in decode_record(record["payload"])
            ]
    text_series = parse_table("series_lines")
    object_series = get_non_conflicting_points(decoded)
    queries = parse_table("query_lines")
    data = [(series_id, points.tolist()) for series_id, points in text_series.items()]
    model = fit(
        spark.createDataFrame(data, "series_id bigint, points array<float>"),
        GridSpec(96),
    )
    indexed, expected = object_series | text_series, []
    # Sampled series lie exactly on the bucket bounds, so all their sums must be accumulated in position order.
    votes = count_votes(
        model,
        *(model.quantize(model.sketch(normalize(side))) for side in (queries, indexed)),
    )
    for run_no, collection in enumerate([text_series, object_series, indexed], start=4):
        for query_id, counts, dists in zip(
            queries, votes, brute.distances(normalize(queries), normalize(collection))
        ):
            votes_by_id = dict(zip(indexed, counts.tolist(), strict=True))
            nearest = sorted(
                (dist, n)
                for n, dist in zip(collection, dists.tolist())
                if votes_by_id[n] >= 3
            )[:10]
            matches = [
                (rank, n, votes_by_id[n], dist)
                for rank, (dist, n) in enumerate(nearest, 1)
            ]
            expected += [
                (run_no, query_id, *match)
                for match in matches or [(0, None, None, None)]
            ]

    assert rows(
        files.staged_file_collections(spark, data_dir, str(tmp_path))
    ) == sorted(expected, key=repr)
    assert {row[0] for row in expected if row[2]} == {4, 5, 6}
