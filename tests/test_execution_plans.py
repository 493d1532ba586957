"""Check the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from shapegrid import runtime
from shapegrid.plans import (
    collection,
    evaluation,
    measurements,
    preparation,
    probing,
    searching,
)


def get_plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "job", [searching.similarity_search, searching.exact_knn, searching.search_as_of]
)
def test_search_shuffles_only_top_k_matches_in_one_exchange(
    spark, data_dir, capsys, job
):
    plan = get_plan_text(job(spark, data_dir), capsys)
    (shuffled_columns,) = get_shuffled_columns(plan)
    assert "points" not in shuffled_columns and "source_id" not in plan
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_postings_are_deduplicated_without_shuffling_points(spark, data_dir, capsys):
    assert "points" not in set.union(
        *get_shuffled_columns(
            get_plan_text(preparation.quantize_equidepth(spark, data_dir), capsys)
        )
    )


def test_vote_count_uses_broadcast_join_and_single_shuffle(spark, data_dir, capsys):
    plan = get_plan_text(probing.vote_count(spark, data_dir), capsys)
    assert "BroadcastHashJoin" in plan and len(get_shuffled_columns(plan)) == 1


def test_fetch_candidates_pushes_down_series_id_filter(spark, data_dir, capsys):
    plan = get_plan_text(probing.fetch_candidates(spark, data_dir), capsys)
    assert (
        re.search(r"PushedFilters: .*In\(series_id", plan)
        and plan.count("time_series.parquet") == 1
    )


def test_scratch_scope_deletes_only_its_own_intermediate_files(spark):
    unscoped_df = runtime.write_and_read(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.write_and_read(spark.range(3))]
        )
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and unscoped_df.count() == 3


def test_single_query_lookup_pushes_down_cell_filters(spark, data_dir, capsys):
    plan = get_plan_text(probing.lookup_single_query(spark, data_dir), capsys)
    assert re.search(r"PushedFilters: .*EqualTo\(grid_id,14\)", plan) and not re.search(
        r"\bpoints\b", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        searching.exact_knn,
        probing.topk_per_query,
        evaluation.znorm_distance,
        collection.self_search,
        measurements.correlated_sensors,
    ],
)
def test_no_broadcast_or_cross_join_above_broadcast_threshold(
    spark, odd_dir, capsys, job
):
    session = spark.newSession()
    session.conf.set("spark.shapegrid.broadcastBytes", "0")
    session.conf.set("spark.shapegrid.taskRows", "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        get_plan_text(job(session, odd_dir), capsys),
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert runtime.new_run_dir(session, "job").startswith("hdfs:///shared/job-")
