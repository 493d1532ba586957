"""End-to-end example with eight four-point series, small enough to verify each stage by hand."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from shapegrid.index.answering import publish_search_results
from shapegrid.index.building import build_index
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import voting
from shapegrid.operators.sketching import with_sketch
from shapegrid.sources.readers import read_queries, read_series
from shapegrid.sources.result_lines import read_result_lines

MATRIX = np.array(
    [[1, 1, -1, -1], [1, -1, 1, -1], [1, -1, -1, 1], [1, 1, 1, -1]], dtype=float
)
SERIES = "1,1,1,3,3\n2,10,10,30,30\n3,3,3,1,1\n4,1,3,1,3\n5,3,1,3,1\n6,1,3,3,1\n7,3,1,1,3\n8,5,5,5,5\n"
QUERIES = "101,0,0,2,2\n102,7,7,7,7\n103,4,0,0,0\n"


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    (base_dir / "series.csv").write_text(SERIES)
    spec = GridSpec(
        length=4, sketch_size=4, grid_dim=2, grid_size=2, sample_fraction=1.0
    )
    return build_index(
        read_series(spark, f"{base_dir}/series.csv"),
        f"{base_dir}/index",
        GridModel(spec, MATRIX),
    )


@pytest.fixture(scope="module")
def queries(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "queries.txt"
    path.write_text(QUERIES)
    return read_queries(spark, str(path))


def test_sketches(index):
    sketches = dict(with_sketch(index.series(), index.model).collect())
    assert sketches[1] == sketches[2] == [-4, 0, 0, -2]
    assert (sketches[6], sketches[8]) == ([0, 0, -4, 2], [0, 0, 0, 0])


def test_bounds(index):
    assert index.model.bounds.tolist() == [[0, 4], [0, 4], [0, 4], [-2, 2]]


def test_postings(index):
    cells = [f"{row.dim_1}{row.dim_2}" for row in sorted(index.postings().collect())]
    assert " ".join(cells) == "00 00 00 00 10 01 00 00 01 01 00 01 00 10 00 01"


def test_votes(index, queries):
    votes = {
        (row.query_id, row.series_id): row.votes
        for row in index.candidates(queries, 0.5).collect()
    }
    vote_matrix = [
        [votes.get((query_id, series_id), 0) for series_id in range(1, 9)]
        for query_id in (101, 102, 103)
    ]
    assert vote_matrix == [[2, 2, 0, 2, 0, 1, 1, 1], [1, 1, 1, 1, 1, 2, 1, 2], [0] * 8]


def test_single_lookup_matches_batch_candidates(index):
    assert sorted(index.lookup([0, 0, 2, 2], 1.0).collect()) == [(1, 2), (2, 2), (4, 2)]


def test_result_lines(spark, index, queries, tmp_path):
    publish_search_results(
        queries, 4, partial(index.search, threshold=0.5, k=3), str(tmp_path)
    )
    assert [
        row.line for row in sorted(read_result_lines(spark, str(tmp_path)).collect())
    ] == [
        "((101,[0.0,0.0,2.0,2.0]),[((1,[1.0,1.0,3.0,3.0]),0.0),"
        "((2,[10.0,10.0,30.0,30.0]),0.0),((8,[5.0,5.0,5.0,5.0]),2.0)])",
        "((102,[7.0,7.0,7.0,7.0]),[((8,[5.0,5.0,5.0,5.0]),0.0),"
        "((1,[1.0,1.0,3.0,3.0]),2.0),((2,[10.0,10.0,30.0,30.0]),2.0)])",
        "((103,[4.0,0.0,0.0,0.0]),[])",
    ]


def test_strict_threshold_misses_closer_series_in_scan_and_join_search(index, queries):
    scan_result_df = index.search(queries, 1.0, k=3)
    join_result_df = voting.refine(
        index.candidates(queries, 1.0), index.series(), queries, length=4, k=3
    )
    expected = [
        (101, 1, 1, 0),
        (101, 2, 2, 0),
        (101, 3, 4, 2.828427),
        (102, 1, 8, 0),
        (102, 2, 6, 2),
    ]
    for result_df in (scan_result_df, join_result_df):
        assert (
            sorted(
                result_df.select("query_id", "rank", "series_id", "distance").collect()
            )
            == expected
        )
