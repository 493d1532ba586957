"""Index evaluation against ground truth: recall, candidate counts, distortion and distance profiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import (
    Columns,
    derive_columns,
    get_ddl_fields,
    to_matrix,
    append_columns,
)
from shapegrid.functions.blocks import BlockComparison, ComparisonSide, count_votes
from shapegrid.functions.numeric import to_distance, znormalize
from shapegrid.model import GridModel
from shapegrid.operators.scanning import compare_with_queries
from shapegrid.operators.search import QUERY_SIDE, Criteria, scan_matches
from shapegrid.operators.sketching import deduplicate_series, deduplicate_points
from shapegrid.operators.skew import join_skewed
from shapegrid.operators.tiles import match_schema
from shapegrid.operators.topk import top_k
from shapegrid.operators.voting import with_distance
from shapegrid.runtime import materialize, create_local_df


def score_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the ``distance`` for each distinct ``left_id, right_id``; null if either id is not in ``series``."""
    return with_distance(
        _join_pair_points(pairs, series, "left"),
        "left_points",
        "right_points",
        ["left_id", "right_id"],
    )


def sketch_distortion(
    pairs: DataFrame, series: DataFrame, model: GridModel
) -> DataFrame:
    """Summarize sketch distortion and votes per integer ``band`` of true distance.

    A pair's ratio is its sketch-estimated distance divided by its true distance. Pairs with a flat
    series or zero distance are excluded.
    """

    def compute_metrics(rows: pa.Table) -> Columns:
        (left, left_flat), (right, right_flat) = (
            znormalize(to_matrix(rows[f"{side}_points"])) for side in ("left", "right")
        )
        return {
            "flat": left_flat | right_flat,
            "distance": to_distance(np.square(left - right).sum(axis=1)),
            "estimate": np.sqrt(
                np.square((left - right) @ model.weights.T).mean(axis=1)
            ),
            "votes": _count_paired_votes(model, left, right),
        }

    metrics_schema = "flat boolean, distance double, estimate double, votes int"
    metrics = derive_columns(
        _join_pair_points(pairs, series, "inner"),
        compute_metrics,
        metrics_schema,
        [],
        ["left_points", "right_points"],
    )
    banded = metrics.where("NOT flat AND distance > 0").selectExpr(
        "int(distance) AS band", "estimate / distance AS ratio", "votes"
    )
    return banded.groupBy("band").agg(
        F.expr("count(*) AS pairs"),
        F.expr("avg(ratio) AS mean_ratio"),
        F.expr("min(ratio) AS min_ratio"),
        F.expr("max(ratio) AS max_ratio"),
        F.expr("avg(votes) AS mean_votes"),
    )


def search_recall(
    series: DataFrame, queries: DataFrame, criteria: Criteria, k: int = 10
) -> DataFrame:
    """Compute recall@k per query, finding the approximate and exact nearest neighbours in a single scan."""

    def find_matches(pairs: BlockComparison) -> Iterator[pa.Table]:
        for exact, mask in ((True, pairs.open), (False, criteria.candidates(pairs))):
            matches = pairs.matches(mask, k)
            yield append_columns(matches, {"exact": np.full(matches.num_rows, exact)})

    schema = (
        match_schema(queries, QUERY_SIDE, series, ComparisonSide(), voting=True)
        + ", exact boolean"
    )
    matches = compare_with_queries(
        queries,
        series,
        criteria.length,
        criteria.job(find_matches, schema, QUERY_SIDE, ComparisonSide(), k),
    )
    per_query = top_k(matches, k, per=["query_id", "exact"]).groupBy("query_id")
    neighbour_lists = per_query.agg(
        F.expr("collect_list(series_id) FILTER (WHERE NOT exact) AS found"),
        F.expr("collect_list(series_id) FILTER (WHERE exact) AS truth"),
        F.expr("min(series_id) FILTER (WHERE exact AND rank = 1) AS nearest"),
    )
    all_queries = (
        queries.select("query_id").distinct().join(neighbour_lists, "query_id", "left")
    )
    return all_queries.selectExpr(
        "query_id",
        "coalesce(array_size(found), 0) AS returned",
        "coalesce(array_size(array_intersect(found, truth)), 0) AS hits",
        "array_size(array_intersect(found, truth)) / array_size(truth) AS recall",
        "coalesce(array_contains(found, nearest), false) AS nearest_found",
    )


def recall_curves(
    series: DataFrame, queries: DataFrame, models: Sequence[GridModel], k: int = 10
) -> DataFrame:
    """Compute candidate counts and recall for every model and vote threshold.

    Returns one row per ``model_no`` and ``min_votes`` (starting at 0), with ``candidate_pairs``,
    ``answered_queries``, the ``candidate_fraction`` of all pairs, and the ``recall`` of the exact
    ``k`` nearest neighbours. Tasks pre-aggregate votes into histograms to avoid emitting a row per pair.
    """
    threshold_rows = [
        (model_no, votes)
        for model_no, model in enumerate(models)
        for votes in range(model.spec.grids + 1)
    ]
    thresholds = create_local_df(
        series.sparkSession, threshold_rows, "model_no int, votes int"
    )
    counts = (
        _vote_histogram(series, queries, models)
        .unionByName(
            _true_neighbour_votes(series, queries, models, k), allowMissingColumns=True
        )
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("model_no", "votes")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("pairs", "best", "hits")
            )
        )
    )
    cumulative_window = "OVER (PARTITION BY model_no ORDER BY votes DESC)"
    model_window = "OVER (PARTITION BY model_no)"
    return counts.selectExpr(
        "model_no",
        "votes AS min_votes",
        f"sum(pairs) {cumulative_window} AS candidate_pairs",
        f"sum(best) {cumulative_window} AS answered_queries",
        f"try_divide(sum(pairs) {cumulative_window}, sum(pairs) {model_window}) AS candidate_fraction",
        f"try_divide(sum(hits) {cumulative_window}, sum(hits) {model_window}) AS recall",
    )


def distance_quantiles(
    series: DataFrame,
    queries: DataFrame,
    length: int,
    percents: Sequence[int],
    rank_error: float = 0.004,
) -> DataFrame:
    """Return quantiles of each query's distances to all series as ``query_id, percent, distance``.

    All distances contribute. Each task sorts a block's distances into runs of about ``rank_error`` times
    the block size and emits each run's last value, weighted by its length. This bounds the rank error.
    """

    def summarize_distances(pairs: BlockComparison) -> Iterator[pa.Table]:
        block_size = len(pairs.right)
        run_length = int(block_size * rank_error) + 1
        run_ends = np.unique(
            np.append(np.arange(run_length, block_size, run_length), block_size)
        )
        i = np.repeat(np.arange(len(pairs.left)), len(run_ends))
        j = np.argsort(pairs.rough_squares, axis=1)[:, run_ends - 1].ravel()
        weights = np.tile(np.diff(run_ends, prepend=0), len(pairs.left))
        yield append_columns(
            pairs.left.output(i), {"distance": pairs.distances(i, j), "weight": weights}
        )

    schema = ", ".join(
        [*get_ddl_fields(queries, QUERY_SIDE.columns), "distance double, weight bigint"]
    )
    job = Criteria(length).job(
        summarize_distances, schema, QUERY_SIDE, ComparisonSide()
    )
    runs = compare_with_queries(queries, deduplicate_series(series), length, job)
    merged = materialize(
        runs.groupBy("query_id", "distance").agg(F.expr("sum(weight) AS weight"))
    )
    # Use a histogram to locate each quantile's 0.01-wide bin, which holds at most 10,000 distinct rounded distances.
    binned = merged.selectExpr("*", "int(100 * distance) AS bin")
    contains_quantile = "100 * (reached - weight) < percent * total AND percent * total <= 100 * reached"
    quantile_bins = (
        binned.groupBy("query_id", "bin")
        .agg(F.expr("sum(weight) AS weight"))
        .withColumn(
            "reached", F.expr("sum(weight) OVER (PARTITION BY query_id ORDER BY bin)")
        )
        .withColumn("total", F.expr("sum(weight) OVER (PARTITION BY query_id)"))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .where(contains_quantile)
        .selectExpr("query_id", "bin", "percent", "total", "reached - weight AS below")
    )
    cumulative_weight = F.expr(
        "below + sum(weight) OVER (PARTITION BY query_id, bin, percent ORDER BY distance)"
    )
    candidates = binned.join(quantile_bins, ["query_id", "bin"]).withColumn(
        "reached", cumulative_weight
    )
    return candidates.where(contains_quantile).select("query_id", "percent", "distance")


def _join_pair_points(pairs: DataFrame, series: DataFrame, how: str) -> DataFrame:
    """Drop null ids, deduplicate the pairs and join the points of both sides. Either join key may be skewed."""
    distinct_pairs = materialize(
        pairs.select("left_id", "right_id").dropna().distinct()
    )
    points = deduplicate_points(series)
    with_left_points = join_skewed(
        distinct_pairs,
        points.toDF("left_id", "left_points"),
        ["left_id"],
        "right_id",
        how,
    )
    return join_skewed(
        with_left_points,
        points.toDF("right_id", "right_points"),
        ["right_id"],
        "left_id",
        how,
        census=distinct_pairs,
    )


def _count_paired_votes(
    model: GridModel, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (
        model.cell_codes(model.buckets(left)) == model.cell_codes(model.buckets(right))
    ).sum(axis=0, dtype=np.int32)


def _vote_histogram(
    series: DataFrame, queries: DataFrame, models: Sequence[GridModel]
) -> DataFrame:
    """Count ``pairs`` per model, query and vote count; ``best`` = 1 marks the query's highest vote count."""

    def build_histograms(pairs: BlockComparison) -> Iterator[pa.Table]:
        for model_no, model in enumerate(models):
            votes = count_votes(
                model, model.buckets(pairs.left.z), model.buckets(pairs.right.z)
            )
            counts = np.stack(
                [np.bincount(row, minlength=model.spec.grids + 1) for row in votes]
            )
            i, num_votes = np.nonzero(counts)
            histogram = {
                "model_no": np.full(len(i), model_no, np.int32),
                "votes": num_votes.astype(np.int32),
                "pairs": counts[i, num_votes],
            }
            yield append_columns(pairs.left.output(i), histogram)

    length = models[0].spec.length
    schema = ", ".join(
        [
            *get_ddl_fields(queries, QUERY_SIDE.columns),
            "model_no int, votes int, pairs bigint",
        ]
    )
    partial_counts = compare_with_queries(
        queries,
        deduplicate_series(series),
        length,
        Criteria(length).job(build_histograms, schema, QUERY_SIDE, ComparisonSide()),
    )
    counts = partial_counts.groupBy("model_no", "query_id", "votes").agg(
        F.expr("sum(pairs) AS pairs")
    )
    best_expr = (
        "bigint(votes = max(votes) OVER (PARTITION BY model_no, query_id)) AS best"
    )
    return counts.selectExpr("model_no", "votes", "pairs", best_expr)


def _true_neighbour_votes(
    series: DataFrame, queries: DataFrame, models: Sequence[GridModel], k: int
) -> DataFrame:
    """Return one row per model and ground-truth neighbour, with its vote count and ``hits`` = 1."""

    def compute_votes(rows: pa.Table) -> Columns:
        left, right = (
            znormalize(to_matrix(rows[name]))[0] for name in ("query_points", "points")
        )
        return {
            "all_votes": np.stack(
                [_count_paired_votes(model, left, right) for model in models], axis=1
            )
        }

    queries_with_points = queries.selectExpr(
        "query_id", "points", "points AS query_points"
    )
    exact_criteria = Criteria(models[0].spec.length)
    ground_truth = top_k(
        scan_matches(
            series,
            queries_with_points,
            exact_criteria,
            k=k,
            carry=["points"],
            query_carry=["query_points"],
        ),
        k,
    )
    votes = derive_columns(
        ground_truth,
        compute_votes,
        "all_votes array<int>",
        [],
        ["query_points", "points"],
    )
    return votes.selectExpr("posexplode(all_votes) AS (model_no, votes)", "1L AS hits")
