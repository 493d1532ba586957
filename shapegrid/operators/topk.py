"""Ranking matches, merging rankings, and building per-query results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(
    matches: DataFrame,
    k: int,
    per: Sequence[str] = ("query_id",),
    key: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Return each query's ``k`` nearest matches, with a 1-based ``rank`` ordered by distance, then ``key``.

    Spark limits each partition to the top ``k`` per query before the shuffle. Duplicate matches share a
    dense rank, so they count once towards ``k`` and are dropped afterwards without another shuffle.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    window_spec = f"PARTITION BY {', '.join(per)} ORDER BY distance, {', '.join(key)}"
    ranked = matches.withColumn("rank", F.expr(f"dense_rank() OVER ({window_spec})"))
    return ranked.where(f"rank <= {k}").dropDuplicates([*per, "rank"])


def merge_top_k(rankings: Sequence[DataFrame], k: int) -> DataFrame:
    """Merge rankings over subsets of a collection into one top-k ranking. The subsets may overlap."""
    return top_k(
        reduce(DataFrame.unionByName, (ranked.drop("rank") for ranked in rankings)), k
    )


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every match in either ranking, with its old and new rank and distance, and a change ``status``."""
    old, new = (
        ranked.selectExpr(
            "query_id",
            "series_id",
            f"rank AS {prefix}_rank",
            f"distance AS {prefix}_distance",
        )
        for prefix, ranked in (("old", old), ("new", new))
    )
    status = """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                     WHEN old_rank = new_rank AND old_distance = new_distance THEN 'same' ELSE 'moved' END"""
    return old.join(new, ["query_id", "series_id"], "full").selectExpr(
        "query_id",
        "series_id",
        f"{status} AS status",
        "old_rank",
        "new_rank",
        "old_distance",
        "new_distance",
    )


def with_unmatched(ranked: DataFrame, queries: DataFrame) -> DataFrame:
    """Add one row, with rank 0 and nulls, for each query that has no match."""
    return (
        queries.select("query_id")
        .distinct()
        .join(ranked, "query_id", "left")
        .fillna({"rank": 0})
    )


def nest_matches(ranked: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per query with ``query_points``, ``match_count`` and its ``matches`` in rank order.

    ``ranked`` must include the matched series' ``points``. A query without matches gets an empty array.
    """
    matches_by_query = ranked.groupBy("query_id").agg(
        F.expr(
            "sort_array(collect_list(struct(rank, series_id, points, distance))) AS matches"
        )
    )
    unique_queries = queries.selectExpr(
        "query_id", "points AS query_points"
    ).dropDuplicates(["query_id"])
    return unique_queries.join(matches_by_query, "query_id", "left").selectExpr(
        "query_id",
        "query_points",
        "coalesce(array_size(matches), 0) AS match_count",
        "coalesce(matches, array()) AS matches",
    )
