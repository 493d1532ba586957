"""Tests that rows are filtered by key in the scan stage, even when the key set is too large to broadcast."""

from __future__ import annotations

import numpy as np
import pytest

from shapegrid.operators import voting
from shapegrid.operators.membership import BloomFilter, split_by_keys, anti_join_keys
from shapegrid.operators.skew import find_existing_keys, only_ids
from shapegrid.plans import probing
from tests.frames import make_queries_df, rows, make_series_df, walks
from tests.plans import (
    create_non_adaptive_session,
    get_metric,
    operators,
    find_scans,
    find_shuffles,
)


@pytest.mark.parametrize(
    ("budget", "most_others"), [(1 << 20, 0.002), (6000, 0.02), (1500, 0.25), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, budget, most_others
):
    keys_df = (
        create_non_adaptive_session(spark, budget)
        .range(40_000)
        .selectExpr("id", "xxhash64(id) AS hashed")
    )
    bloom = BloomFilter.of(keys_df.where("id < 2000"), "hashed", 2000)
    passed_ids = {row.id for row in bloom.passing(keys_df, "hashed").collect()}
    assert 8 * bloom.size <= budget
    assert (
        set(range(2000)) <= passed_ids
        and len(passed_ids) - 2000 <= most_others * 38_000
    )
    assert bloom.failing(keys_df, "hashed").count() == 40_000 - len(passed_ids)
    assert (
        set(
            bloom.for_tasks().passes(
                keys_df.toArrow()["hashed"].to_numpy().view(np.uint64)
            )
        )
        == passed_ids
    )


def test_empty_bloom_filter_rejects_all_keys(spark):
    bloom = BloomFilter.of(spark.range(0), "id", 0)
    assert bloom.passing(spark.range(100), "xxhash64(id)").isEmpty()
    assert not len(bloom.for_tasks().passes(np.arange(100, dtype=np.uint64)))


@pytest.mark.parametrize("budget", [1 << 20, 256, 0])
def test_split_and_anti_join_are_correct_for_any_broadcast_budget(spark, budget):
    df = (
        create_non_adaptive_session(spark, budget)
        .range(900)
        .selectExpr("nullif(id % 450, 1) AS key", "id")
    )
    keys_df = df.where("key % 3 = 0").select("key").distinct()
    candidates_df, unmatched_df = split_by_keys(df, keys_df, row_bytes=16)
    assert (
        rows(candidates_df.union(unmatched_df)) == rows(df)
        and unmatched_df.where("key % 3 = 0").isEmpty()
    )
    assert rows(anti_join_keys(df, keys_df, row_bytes=16)) == rows(
        df.where("key % 3 != 0 OR key IS NULL")
    )
    assert rows(find_existing_keys(keys_df, df.where("id < 100"), ["key"])) == rows(
        keys_df.where("key < 100")
    )


def test_many_pairs_with_few_distinct_ids_use_in_predicate(spark, capsys):
    session = create_non_adaptive_session(spark, 256)
    filtered_df = only_ids(
        session.range(100).toDF("series_id"),
        session.range(5000).selectExpr("id % 3 AS series_id"),
    )
    filtered_df.explain()
    assert "IN (0,1,2)" in capsys.readouterr().out


def test_id_filter_matches_across_integer_types(spark):
    session = create_non_adaptive_session(spark, 256)
    series_df = session.range(500).selectExpr("int(id) AS series_id")
    assert (
        only_ids(series_df, session.range(0, 500, 5).toDF("series_id"))
        .where("series_id % 5 = 0")
        .count()
        == 100
    )


@pytest.mark.parametrize(
    "job",
    [probing.fetch_candidates, probing.topk_per_query, probing.keep_unmatched_queries],
)
def test_bloom_filter_precedes_point_shuffles_when_over_broadcast_budget(
    spark, data_dir, job
):
    result_df = job(create_non_adaptive_session(spark, 256), data_dir)
    joins = (
        node for node in operators(result_df) if node.nodeName() == "BroadcastHashJoin"
    )
    (probe_side,) = (
        join.left() for join in joins if "bloom_words" in join.simpleString(25)
    )
    assert find_scans(probe_side, "points") and "Exchange" not in [
        node.nodeName() for node in operators(probe_side)
    ]
    assert (
        sum(
            "series_id" in list(scan.schema().fieldNames())
            for scan in find_scans(result_df, "points")
        )
        == 1
    )


def test_fetch_over_broadcast_budget_shuffles_few_false_positives(spark):
    session = create_non_adaptive_session(spark, 2000)
    pairs_df = session.range(0, 6000, 20).selectExpr(
        "id % 7 AS query_id", "id AS series_id"
    )
    fetched_df = voting.fetch_series(
        pairs_df, make_series_df(session, walks(6000, length=4))
    )
    assert len(fetched_df.collect()) == 300
    assert (
        300
        <= max(
            get_metric(node, "shuffleRecordsWritten")
            for node in find_shuffles(fetched_df, "array<float>")
        )
        < 320
    )


def test_refine_skips_invalid_and_conflicting_series(spark):
    rising, falling = [0.0, 1.0], [1.0, 0.0]
    series_df = make_series_df(spark, [rising, rising, [1.0], [None, 1.0], falling])
    duplicate_ids_df = make_series_df(spark, [rising, falling, rising])
    pairs_df = spark.range(6).selectExpr("0L AS query_id", "id AS series_id")
    ranked_df = voting.refine(
        pairs_df,
        series_df.union(duplicate_ids_df),
        make_queries_df(spark, [rising]),
        length=2,
    )
    assert rows(ranked_df.select("rank", "series_id", "distance")) == [
        (1, 0, 0.0),
        (2, 2, 0.0),
        (3, 4, 2.828427),
    ]
