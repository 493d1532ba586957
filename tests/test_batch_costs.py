"""Check that the I/O cost of a small batch does not grow with the stored history."""

from __future__ import annotations

from unittest import mock

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shapegrid.operators.skew import find_existing_keys, covering_ranges
from shapegrid.runtime import create_local_df
from shapegrid.sources.store import Store
from tests.frames import rows


@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1), st.integers(1, 6))
def test_ranges_cover_all_ids_and_skip_widest_gaps(ids, max_ranges):
    ranges = covering_ranges(np.array(ids, np.int64), max_ranges)
    sorted_ids = sorted(set(ids))
    assert len(ranges) == min(max_ranges, len(sorted_ids))
    assert all(any(low <= value <= high for low, high in ranges) for value in ids)
    gaps = sorted(np.diff(np.array(sorted_ids, object)), reverse=True)
    assert sum(high - low for low, high in ranges) == sum(gaps[max_ranges - 1 :])


def test_late_arriving_ids_read_one_page_each_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(session, str(tmp_path))
    (history,) = store.stage_by(
        session.range(0, 300_000, 1, 1), "ids", "'all'", order=["id"]
    ).values()
    batch_df = create_local_df(
        session, zip([None, 7, 7, 150_000, *range(299_999, 302_000)]), "id bigint"
    )
    with mock.patch(
        "shapegrid.operators.skew.broadcast_if_small", lambda df, row_bytes: df
    ):
        existing_df = find_existing_keys(batch_df, store.read(history), ["id"])
    assert rows(existing_df) == [(150_000,), (299_999,), (7,)]
    plan = existing_df._jdf.queryExecution().executedPlan()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() < 4000
    assert "hashpartitioning" not in plan.toString()


def test_large_metadata_is_written_once_and_reused_by_later_commits(spark, tmp_path):
    old_model = list(range(1000))
    new_model = list(range(1000, 2000))
    steps = [
        ({"notes": {"model": old_model, "batch": 0}}, {"model": old_model, "batch": 0}),
        ({"notes": {"batch": 1}}, {"model": old_model, "batch": 1}),
        ({"notes": {"model": new_model}}, {"model": new_model, "batch": 1}),
        ({}, {"model": new_model, "batch": 1}),
        ({"start_over": True}, {}),
    ]
    for commit_kwargs, expected in steps:
        writer = Store(spark, str(tmp_path))
        writer.commit(**commit_kwargs)
        assert writer.notes == Store(spark, str(tmp_path)).notes == expected
    sizes = [path.stat().st_size for path in sorted(tmp_path.glob("_commits/0*.json"))]
    assert [size > 1000 for size in sizes] == [True, False, True, False, False]
