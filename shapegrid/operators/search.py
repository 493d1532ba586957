"""Similarity search over a collection for a batch of queries.

Series are valid rows with ``series_id`` and ``points``; queries have ``query_id`` and ``points``.
Rows with the same id are treated as duplicates. Vote counting, distance computation and a local top-k
all run in the task that scans the series, so only narrow rows of likely matches are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import get_ddl_fields
from shapegrid.functions.blocks import BlockComparison, ComparisonSide
from shapegrid.model import GridModel
from shapegrid.operators.scanning import compare_with_queries, fits_scan_budget
from shapegrid.operators.sketching import ID, deduplicate_series
from shapegrid.operators.tiles import PairJob, Reducer, match_schema
from shapegrid.operators.topk import top_k
from shapegrid.runtime import write_and_read

QUERY_SIDE = ComparisonSide(key=("query_id",))


@dataclass(frozen=True)
class Criteria:
    """Conditions that a pair of series must meet to be a candidate.

    With a ``model``, a pair needs at least ``min_votes`` votes, where a grid votes if the two cells are at
    most ``reach`` bucket steps apart; without one, all pairs qualify. ``radius`` is the maximum distance, and
    ``skip_flat`` excludes flat series on both sides. ``placed`` indicates that the series have precomputed
    ``buckets`` for this model, as indexed series do.
    """

    length: int
    model: GridModel | None = None
    min_votes: int = 0
    reach: int = 0
    radius: float | None = None
    skip_flat: bool = False
    placed: bool = False

    @classmethod
    def voting(cls, model: GridModel, threshold: float, **options) -> Criteria:
        """Create criteria that require a shared cell in at least a ``threshold`` fraction of the model's grids."""
        return cls(
            model.spec.length, model, model.spec.votes_needed(threshold), **options
        )

    def candidates(self, pairs: BlockComparison) -> np.ndarray:
        mask = pairs.voted(self.min_votes)
        return mask if self.radius is None else pairs.within(mask, self.radius)

    def job(
        self,
        reducer: Reducer,
        schema: str,
        left: ComparisonSide,
        right: ComparisonSide,
        nearest: int | None = None,
    ) -> PairJob:
        right = replace(right, placed=self.placed)
        return PairJob(
            reducer,
            schema,
            left,
            right,
            self.model,
            self.skip_flat,
            self.reach,
            nearest,
        )

    def matching(
        self,
        left: DataFrame,
        left_side: ComparisonSide,
        right: DataFrame,
        right_side: ComparisonSide,
        k: int | None = None,
    ) -> PairJob:
        """Build a job that emits candidate pairs, or with ``k``, only those that may be in a left row's top ``k``."""

        def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
            yield pairs.matches(self.candidates(pairs), k)

        schema = match_schema(
            left, left_side, right, right_side, voting=self.model is not None
        )
        return self.job(reduce_block, schema, left_side, right_side, k)


def scan_matches(
    series: DataFrame,
    queries: DataFrame,
    criteria: Criteria,
    *,
    k: int | None = None,
    key: Sequence[str] = ID,
    carry: Sequence[str] = (),
    query_carry: Sequence[str] = (),
) -> DataFrame:
    """Return unshuffled candidate pairs with ``votes`` (given a model), ``distance`` and ``correlation``.

    With ``k``, pairs that cannot be among a query's ``k`` nearest may be omitted. Duplicate series
    rows may produce duplicate pairs, which :func:`search` and :func:`all_matches` remove.
    """
    job = criteria.matching(
        queries,
        replace(QUERY_SIDE, carry=query_carry),
        series,
        ComparisonSide(key, carry),
        k,
    )
    return compare_with_queries(
        queries, series, criteria.length, job, criteria.min_votes
    )


def search(
    series: DataFrame,
    queries: DataFrame,
    criteria: Criteria,
    k: int = 10,
    *,
    key: Sequence[str] = ID,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, ranked by exact distance, then ``key``."""
    return top_k(
        scan_matches(series, queries, criteria, k=k, key=key, carry=carry), k, key=key
    )


def all_matches(
    series: DataFrame,
    queries: DataFrame,
    criteria: Criteria,
    *,
    key: Sequence[str] = ID,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return all distinct candidate pairs, with no limit per query."""
    return scan_matches(series, queries, criteria, key=key, carry=carry).dropDuplicates(
        ["query_id", *key]
    )


def relaxed_search(
    series: DataFrame, queries: DataFrame, criteria: Criteria, k: int = 10
) -> DataFrame:
    """Like :func:`search`, but lower each query's vote threshold until ``k`` series qualify.

    The ``min_votes`` column holds the final threshold; at 0 every series qualifies. One scan covers all
    thresholds: it keeps the ``k`` nearest series per query and vote count, which is enough
    both to determine the final threshold and to rank the series that meet it.

    A batch that exceeds the scan budget first uses band joins, at two thirds of the required votes and
    then at one vote. Only queries that still have fewer than ``k`` matches are compared with every series.
    """
    results = []
    for vote_floor in sorted(
        {2 * criteria.min_votes // 3, min(criteria.min_votes, 1)} - {0}, reverse=True
    ):
        if fits_scan_budget(queries, criteria.length):
            break
        results.append(
            write_and_read(
                _relaxed_search_to_floor(vote_floor, series, queries, criteria, k)
            )
        )
        queries = write_and_read(queries.join(results[-1], "query_id", "left_anti"))
    return functools.reduce(
        DataFrame.unionByName,
        results,
        _relaxed_search_to_floor(0, series, queries, criteria, k),
    )


def _relaxed_search_to_floor(
    vote_floor: int, series: DataFrame, queries: DataFrame, criteria: Criteria, k: int
) -> DataFrame:
    """Return :func:`relaxed_search` results for queries whose final threshold is at least ``vote_floor``."""
    initial_min_votes = criteria.min_votes

    def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
        vote_levels = np.minimum(pairs.votes, initial_min_votes)
        match_counts = np.zeros(len(pairs.left), dtype=np.int64)
        for level in range(initial_min_votes, vote_floor - 1, -1):
            mask = pairs.open & (vote_levels == level) & (match_counts < k)[:, None]
            match_counts += np.count_nonzero(mask, axis=1)
            yield pairs.matches(mask, k)

    job = criteria.job(
        reduce_block,
        match_schema(queries, QUERY_SIDE, series, ComparisonSide(), voting=True),
        QUERY_SIDE,
        ComparisonSide(),
        k,
    )
    matches = compare_with_queries(queries, series, criteria.length, job, vote_floor)
    per_level = top_k(
        matches.selectExpr("*", f"int(least(votes, {initial_min_votes})) AS level"),
        k,
        per=["query_id", "level"],
    )
    window_spec = "PARTITION BY query_id ORDER BY level DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    with_threshold = per_level.selectExpr(
        "*", f"coalesce(nth_value(level, {k}) OVER ({window_spec}), 0) AS min_votes"
    )
    return top_k(
        with_threshold.where(f"level >= min_votes AND min_votes >= {vote_floor}").drop(
            "level", "rank"
        ),
        k,
    )


def opposite_search(
    series: DataFrame, queries: DataFrame, criteria: Criteria, k: int = 10
) -> DataFrame:
    """Search for each query's negation. ``correlation`` is with the original query, so close matches are near -1."""
    negated_queries = queries.selectExpr(
        "query_id", "transform(points, point -> -point) AS points"
    )
    return search(series, negated_queries, criteria, k).withColumn(
        "correlation", F.expr("-correlation")
    )


def search_as_of(
    series: DataFrame, queries: DataFrame, criteria: Criteria, days: int, k: int = 10
) -> DataFrame:
    """Search only the series whose ``recorded_at`` falls in the ``days`` before a query's ``asked_at``."""
    min_asked_at, max_asked_at = time_span(queries, "asked_at")
    series_in_range = series.where(
        f"recorded_at >= {min_asked_at} - INTERVAL {days} DAYS AND recorded_at < {max_asked_at}"
    )
    bounded_queries = queries.selectExpr(
        "*", f"asked_at - INTERVAL {days} DAYS AS since"
    )
    left = replace(QUERY_SIDE, carry=["since", "asked_at"])
    right = ComparisonSide(carry=["recorded_at"])

    def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
        recorded_at, (since, until) = pairs.right.column("recorded_at"), map(
            pairs.left.column, left.carry
        )
        yield pairs.matches(
            criteria.candidates(pairs)
            & (since[:, None] <= recorded_at)
            & (recorded_at < until[:, None]),
            k,
        )

    job = criteria.job(
        reduce_block,
        match_schema(bounded_queries, left, series, right, criteria.model is not None),
        left,
        right,
    )
    return top_k(
        compare_with_queries(
            bounded_queries, series_in_range, criteria.length, job, criteria.min_votes
        ).drop("since"),
        k,
    )


def nearest_per_group(
    series: DataFrame,
    queries: DataFrame,
    criteria: Criteria,
    group_col: str,
    k: int,
    key: Sequence[str] = ID,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates per value of the series' ``group_col``, ranked within the group."""
    right = ComparisonSide(key, carry=[] if group_col in key else [group_col])

    def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
        sorted_matches = pairs.matches(criteria.candidates(pairs)).sort_by("distance")
        group_keys = sorted_matches.select(["query_id", group_col]).to_pandas()
        yield sorted_matches.filter(
            group_keys.groupby(["query_id", group_col], dropna=False)
            .cumcount()
            .to_numpy()
            < k
        )

    schema = match_schema(
        queries, QUERY_SIDE, series, right, criteria.model is not None
    )
    job = criteria.job(reduce_block, schema, QUERY_SIDE, right)
    matches = compare_with_queries(
        queries, series, criteria.length, job, criteria.min_votes
    )
    return top_k(matches, k, per=["query_id", group_col], key=key)


def time_span(df: DataFrame, column: str) -> list[str]:
    """Return the minimum and maximum of a time column as SQL literals, for predicate pushdown."""
    data_type = df.schema[column].dataType.simpleString()
    bounds = df.selectExpr(f"string(min({column}))", f"string(max({column}))").first()
    return [
        f"CAST(NULL AS {data_type})" if bound is None else f"{data_type} '{bound}'"
        for bound in bounds
    ]


def best_per_group(
    series: DataFrame, queries: DataFrame, criteria: Criteria, group_col: str
) -> DataFrame:
    """Return the ``candidates`` count and nearest match per query and non-null value of the series' ``group_col``.

    Each block of series is pre-aggregated to one row per query and group, regardless of its candidate count.
    """
    series = deduplicate_series(
        series.where(f"{group_col} IS NOT NULL"), keep=[group_col]
    )
    right = ComparisonSide(carry=[group_col])

    def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
        sorted_matches = pairs.matches(criteria.candidates(pairs)).sort_by("distance")
        groups = sorted_matches.group_by(["query_id", group_col], use_threads=False)
        summary = groups.aggregate(
            [("series_id", "first"), ("distance", "first"), ([], "count_all")]
        )
        yield summary.rename_columns(
            ["query_id", group_col, "series_id", "distance", "candidates"]
        )

    key_fields = [
        *get_ddl_fields(queries, ["query_id"]),
        *get_ddl_fields(series, [group_col, "series_id"]),
    ]
    job = criteria.job(
        reduce_block,
        ", ".join([*key_fields, "distance double, candidates bigint"]),
        QUERY_SIDE,
        right,
    )
    per_block = compare_with_queries(
        queries, series, criteria.length, job, criteria.min_votes
    )
    per_group = per_block.groupBy("query_id", group_col).agg(
        F.expr("sum(candidates) AS candidates"),
        F.expr("min(struct(distance, series_id)) AS best"),
    )
    return per_group.selectExpr(
        "query_id", group_col, "candidates", "best.series_id", "best.distance"
    )
