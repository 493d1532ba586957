"""Nearest-neighbor classification, forecasting and query refinement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.expressions import all_finite
from shapegrid.operators.search import Criteria, scan_matches, search
from shapegrid.operators.sketching import with_stats, with_z
from shapegrid.operators.topk import top_k
from shapegrid.runtime import broadcast_if_small, materialize


def classify(
    series: DataFrame,
    labels: DataFrame,
    queries: DataFrame,
    criteria: Criteria,
    k: int = 10,
) -> DataFrame:
    """Assign each query the most frequent ``label`` among its ``k`` nearest labelled series.

    ``labels`` has one ``series_id, label`` row per labelled series. ``support`` counts how many of the
    query's ``neighbors`` have the predicted label. Ties go to the label of the nearer series.
    """
    labelled_series = series.join(
        broadcast_if_small(labels, row_bytes=128), "series_id"
    )
    matches = scan_matches(labelled_series, queries, criteria, k=k, carry=["label"])
    by_label = top_k(matches, k).groupBy("query_id", "label")
    label_counts = by_label.agg(
        F.expr("int(count(*)) AS support"), F.expr("min(rank) AS best_rank")
    )
    predictions = label_counts.groupBy("query_id").agg(
        F.expr("max_by(label, struct(support, -best_rank)) AS label"),
        F.expr("max(support) AS support"),
        F.expr("int(sum(support)) AS neighbors"),
    )
    return (
        queries.select("query_id")
        .distinct()
        .join(predictions, "query_id", "left")
        .fillna(0, ["support", "neighbors"])
    )


def forecast(
    series: DataFrame, queries: DataFrame, history: int, k: int = 10
) -> DataFrame:
    """Return ``query_id, pos, forecast, actual`` for every position after the first ``history`` points.

    An exact search over the history window finds each query's ``k`` nearest neighbors. Their future
    values are rescaled to the mean and standard deviation of the query's history, then averaged.
    Rows with a non-finite point or a flat history are excluded.
    """

    def split_history(df: DataFrame, key: str) -> DataFrame:
        future_expr = f"slice(points, {history + 1}, size(points)) AS future"
        return df.where(all_finite()).selectExpr(
            key, future_expr, f"slice(points, 1, {history}) AS points"
        )

    def explode_future(df: DataFrame) -> DataFrame:
        stats = with_stats(df, keep=["query_id", "future"])
        return stats.selectExpr(
            "query_id", "mean", "stdev", "posexplode(future) AS (step, point)"
        )

    split_queries = split_history(queries, "query_id")
    neighbors = search(
        split_history(series, "series_id"),
        split_queries,
        Criteria(history, skip_flat=True),
        k,
        carry=["points", "future"],
    )
    predictions = (
        explode_future(neighbors)
        .groupBy("query_id", "step")
        .agg(F.expr("avg((point - mean) / stdev) AS scaled"))
    )
    return predictions.join(
        explode_future(split_queries.dropDuplicates(["query_id"])), ["query_id", "step"]
    ).selectExpr(
        "query_id",
        f"step + {history} AS pos",
        "mean + stdev * scaled AS forecast",
        "point AS actual",
    )


def refine_queries(
    series: DataFrame,
    queries: DataFrame,
    criteria: Criteria,
    passes: int = 3,
    k: int = 10,
) -> DataFrame:
    """Search ``passes`` times, refining each query to the mean of the original and the previous pass's matches.

    Queries and matches are normalised before averaging. Returns the matches from every pass, with
    the 1-based pass number in ``round_no`` and the distance to the query used in that pass.
    """
    normalized = (
        with_z(queries, ["query_id"])
        .dropDuplicates(["query_id"])
        .selectExpr("query_id", "0 AS rank", "z")
    )
    sum_expr = "aggregate(shapes, array_repeat(0D, size(shapes[0])), (so_far, z) -> zip_with(so_far, z, (a, b) -> a + b))"
    current_queries, results = queries, []
    for round_no in range(1, passes):
        matches = materialize(
            search(series, current_queries, criteria, k, carry=["points"])
        )
        results.append(matches.drop("points").withColumn("round_no", F.lit(round_no)))
        shapes = normalized.union(with_z(matches, ["query_id", "rank"]).drop("flat"))
        sorted_shapes = shapes.groupBy("query_id").agg(
            F.expr("sort_array(collect_list(struct(rank, z))).z AS shapes")
        )
        current_queries = sorted_shapes.selectExpr(
            "query_id",
            f"transform({sum_expr}, point -> point / size(shapes)) AS points",
        )
    results.append(
        search(series, current_queries, criteria, k).withColumn(
            "round_no", F.lit(passes)
        )
    )
    return reduce(DataFrame.unionByName, results)
