"""Test the jobs that read the change feed, using a collection small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from shutil import copy

import pytest

from shapegrid.plans import probing, searching
from shapegrid.plans.tables import SCHEMAS
from shapegrid.runtime import create_local_df
from tests.frames import rows, walks

POINTS = walks(4).tolist()
DOUBLED_POINTS = [2 * point for point in POINTS[2]]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory) -> str:
    """Write a dataset where series 0 is upserted then deleted, series 1 is unchanged, and series 2 is scaled by 2."""
    path = tmp_path_factory.mktemp("corrections")
    change_feed = [
        (10, 0, "upsert", POINTS[1], 1),
        (11, 0, "delete", None, 2),
        (12, 2, "upsert", DOUBLED_POINTS, 1),
    ]
    tables = {
        "time_series": [(n, POINTS[n], None, None, 1) for n in range(3)],
        "query_series": [(n, POINTS[n], None) for n in range(4)],
        "series_changes": [
            (*change, datetime(2025, 5, day)) for *change, day in change_feed
        ],
    }
    for name, data in tables.items():
        create_local_df(spark, data, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    copy(f"{data_dir}/grid_model.parquet", path)
    return str(path)


def test_bulk_feed_search_includes_superseded_upserts(spark, folder):
    assert rows(searching.bulk_feed_search(spark, folder)) == [
        (10, 1, 1, 15, 0.0),
        (12, 1, 2, 15, 0.0),
    ]


def test_deleted_candidate_is_counted_but_not_scored(spark, folder):
    assert rows(probing.search_external_collection(spark, folder)) == [
        (0, 0, None, None, None, 1, 0),
        (1, 1, 1, 15, 0.0, 1, 1),
        (2, 1, 2, 15, 0.0, 1, 1),
        (3, 0, None, None, None, 0, 0),
    ]


def test_upsert_with_same_cells_leaves_shards_unchanged(spark, folder):
    merge_df = probing.sync_database_shards(spark, folder).where("step_kind = 'merge'")
    assert rows(merge_df.selectExpr("sum(postings)", "sum(added)", "sum(removed)")) == [
        (30, 0, 15)
    ]
