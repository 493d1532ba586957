"""Tests that a persisted index stays consistent across builds, appends, changes and failures."""

from __future__ import annotations

import json
from contextlib import contextmanager
from datetime import datetime
from itertools import islice
from threading import current_thread, main_thread
from unittest import mock

import pyarrow.parquet as pq
import pytest

from shapegrid.index.building import (
    begin_build,
    build_index,
    iter_build_steps,
    finish_build,
)
from shapegrid.index.stored import GridIndex, IndexNotReadyError, ShardedIndex
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.fitting import fit
from shapegrid.operators.health import audit_postings
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.sketching import place, build_postings
from shapegrid.operators.tiles import PairJob
from shapegrid.sources.models import load_model, save_model
from shapegrid.sources.store import Store
from tests.frames import make_queries_df, rows, make_series_df, walks

SPEC = GridSpec(16, sketch_size=8, grid_size=4, sample_fraction=0.5)
POINTS = walks(60, length=16)
CHANGES_SCHEMA = "change_id bigint, series_id bigint, change_kind string, points array<float>, changed_at timestamp_ntz"


@pytest.fixture(scope="module")
def series(spark):
    return make_series_df(spark, POINTS)


@pytest.fixture(scope="module")
def model(series):
    return fit(series, SPEC)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "index")


@contextmanager
def failing_commit(path: str):
    """Make commits to ``path`` fail, and assert that the enclosed block raises the injected error."""
    original_commit = Store.commit

    def commit_or_fail(store: Store, **kwargs) -> None:
        if store.folder.path == path:
            raise OSError("lost")
        original_commit(store, **kwargs)

    with mock.patch.object(Store, "commit", commit_or_fail), pytest.raises(
        OSError, match="lost"
    ):
        yield


def changes(spark, *records: tuple):
    """Build a change feed from (change ID, series ID, kind, index into ``POINTS`` or None, day of month) tuples."""
    return spark.createDataFrame(
        [
            (
                *fields,
                None if idx is None else POINTS[idx].tolist(),
                datetime(2025, 5, day),
            )
            for *fields, idx, day in records
        ],
        CHANGES_SCHEMA,
    ).coalesce(1)


def test_model_round_trip_is_bit_exact(spark, model, path):
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert loaded == model and loaded.bounds.tobytes() == model.bounds.tobytes()


@pytest.mark.parametrize(
    "damage",
    [
        lambda model_dict: model_dict.pop("weights"),
        lambda model_dict: model_dict.update(bounds=None),
        lambda model_dict: model_dict["weights"].pop(),
        lambda model_dict: model_dict["bounds"][0].reverse(),
        lambda model_dict: model_dict["parameters"].update(grid_size=5),
    ],
)
def test_rejects_corrupt_model(spark, model, tmp_path, damage):
    model_dict = model.to_dict()
    damage(model_dict)
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits/0000000001.json").write_text(
        json.dumps({"tables": {}, "notes": {"model": model_dict}})
    )
    with pytest.raises(ValueError):
        load_model(spark, str(tmp_path))


def test_index_overwrite_is_opt_in_and_atomic(spark, series, model, path):
    build_index(series, path, model)
    with pytest.raises(FileExistsError):
        build_index(series, path, model)
    with failing_commit(path):
        build_index(series.where("series_id < 9"), path, model, overwrite=True)
    old_index = GridIndex.open(spark, path)
    new_index = build_index(series.where("series_id < 9"), path, model, overwrite=True)
    assert (old_index.size(), new_index.size()) == (60, 9)
    assert len(new_index.store.unused_folders()) == 4


def test_small_query_batch_reads_only_candidates(spark, series, model, path, capsys):
    index = build_index(series, path, model)
    queries_df = make_queries_df(spark, POINTS[:10])
    matches_df = index.search(queries_df.where("query_id < 2"), 0.5)
    matches_df.explain("formatted")
    assert "bit_count" in capsys.readouterr().out
    index.search(queries_df.where("query_id < 2"), 1.0).explain("formatted")
    assert "PushedFilters: [In(series_id" in capsys.readouterr().out
    assert rows(matches_df) == rows(index.search(queries_df, 0.5).where("query_id < 2"))
    assert index.search(
        make_queries_df(spark, walks(1, length=16, seed=5)), 1.0
    ).isEmpty()


@pytest.mark.parametrize(
    ("count", "threshold", "budget"),
    [(4, 0.25, 1 << 20), (40, 1.0, 1 << 20), (40, 0.75, 1 << 20), (4, 0.5, 4000)],
)
def test_only_candidate_points_are_sent_to_python_workers(
    spark, model, path, count, threshold, budget
):
    session = spark.newSession()
    session.conf.set("spark.shapegrid.broadcastBytes", budget)
    index = build_index(
        make_series_df(session, walks(3000, length=16, seed=3)), path, model
    )
    queries_df = make_queries_df(session, POINTS[:count])
    rows_read = session.sparkContext.accumulator(0)

    class CountingJob(PairJob):
        def read(self, rows, side):
            rows_read.add(rows.num_rows if side.placed else 0)
            return super().read(rows, side)

    def create_job(*args, **kwargs) -> PairJob:
        """Return a counting job on the main thread only, so background jobs do not affect the count."""
        return (CountingJob if current_thread() is main_thread() else PairJob)(
            *args, **kwargs
        )

    with mock.patch("shapegrid.operators.search.PairJob", create_job):
        matches_df = index.search(queries_df, threshold)
    assert rows(matches_df) == rows(
        search(index.series(), queries_df, Criteria.voting(model, threshold))
    )
    assert (
        0
        < rows_read.value
        == index.candidates(queries_df, threshold)
        .select("series_id")
        .distinct()
        .count()
        < 3000
    )


def test_open_rejects_mismatched_parameters(spark, series, model, path):
    build_index(series, path, model)
    with pytest.raises(ValueError, match="sketch_size=8"):
        GridIndex.open(spark, path, sketch_size=30)


@pytest.mark.parametrize("steps", range(4))
def test_build_resumes_after_any_step(spark, series, model, path, steps):
    begin_build(spark, path, SPEC)
    completed = list(islice(iter_build_steps(series, path, grids_per_step=3), steps))
    with pytest.raises(IndexNotReadyError):
        GridIndex.open(spark, path)
    assert completed + list(iter_build_steps(series, path, grids_per_step=3)) == [
        "bounds",
        "series",
        "postings",
        "postings",
    ]
    assert rows(finish_build(series, path).postings()) == rows(
        build_postings(series, model)
    )


def test_audit_detects_single_missing_posting(series, model):
    postings_df = build_postings(series, model).where(
        "NOT (series_id = 7 AND grid_id = 2)"
    )
    assert rows(audit_postings(postings_df, place(series, model), SPEC)) == [
        (7, "stale", 1)
    ]


def test_sharded_index_matches_single_index_and_requires_same_model(
    spark, series, model, tmp_path
):
    filters = {
        "low": "series_id < 10",
        "empty": "false",
        "high": "series_id >= 10",
        "whole": "true",
    }
    *_, full_index = [
        build_index(series.where(expr), f"{tmp_path}/{name}", model)
        for name, expr in filters.items()
    ]
    sharded_index = ShardedIndex(
        spark, [f"{tmp_path}/{name}" for name in ("low", "empty", "high")]
    )
    queries_df = make_queries_df(spark, POINTS[5:15])
    assert rows(sharded_index.search(queries_df, 0.25).drop("shard_no")) == rows(
        full_index.search(queries_df, 0.25)
    )

    build_index(
        series, f"{tmp_path}/other", GridModel(SPEC, model.weights, model.bounds + 1e-9)
    )
    with pytest.raises(ValueError, match="another model"):
        ShardedIndex(spark, [f"{tmp_path}/low", f"{tmp_path}/other"])
