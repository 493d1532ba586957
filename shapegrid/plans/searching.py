"""Batch similarity search jobs over the time series collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shapegrid.index.answering import MATCHES_TABLE, publish_search_results
from shapegrid.index.maintenance import apply_changes
from shapegrid.index.stored import GridIndex
from shapegrid.index.tuned import build_tuned_index, search_tuned
from shapegrid.operators import analogues, search, topk
from shapegrid.operators.oneshot import fit_and_search
from shapegrid.operators.search import Criteria
from shapegrid.plans.tables import CLOSE, LENGTH, SIMILAR, SPEC, TableCatalog
from shapegrid.runtime import log, override_partitions
from shapegrid.sources.store import publish

RANKED_COLUMNS = ("query_id", "rank", "series_id")


def similarity_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a model on the collection and find each query's ten most similar series, without a prebuilt index.

    The number of rejected rows is logged. If ``out`` is given, the rejected rows are written there.
    """
    tables = TableCatalog(spark, data_dir, out)
    matches, rejected = fit_and_search(
        tables.read("time_series"), tables.read("query_series"), SPEC, SIMILAR
    )
    if out:
        publish(rejected, tables.out("rejected"), "rows")
    return matches.select(*RANKED_COLUMNS, "votes", "distance")


def search_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an index, run the queries against only the stored index, and return the published matches."""
    tables = TableCatalog(spark, data_dir, out)
    tables.index()
    index = GridIndex.open(
        spark, tables.out("index"), sketch_size=SPEC.sketch_size, grid_dim=SPEC.grid_dim
    )
    run_search = partial(index.search, threshold=SIMILAR)
    return publish_search_results(
        tables.read("query_series"),
        LENGTH,
        run_search,
        tables.out("results"),
        "parquet",
    ).read(MATCHES_TABLE)


def bulk_feed_search(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Match every upsert in the change feed against a stored index, as a single batch of any size."""
    tables = TableCatalog(spark, data_dir, out)
    upserts = (
        tables.read("series_changes")
        .where("change_kind = 'upsert'")
        .selectExpr("change_id AS query_id", "points")
    )
    with override_partitions(spark, num_partitions):
        index = tables.index()

        def run_search(queries: DataFrame, carry: list[str]) -> DataFrame:
            return topk.with_unmatched(
                index.search(queries, CLOSE, carry=carry), queries
            )

        results = publish_search_results(
            upserts, LENGTH, run_search, tables.out("results"), "parquet"
        )
    return results.read(MATCHES_TABLE).withColumnRenamed("query_id", "change_id")


def refresh_saved_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save search results, apply the change feed to the index, overwrite the results, and diff the rankings."""
    tables = TableCatalog(spark, data_dir, out)
    index = tables.index()
    run_search = partial(index.search, threshold=SIMILAR)
    save_results = partial(
        publish_search_results,
        tables.read("query_series"),
        LENGTH,
        run_search,
        tables.out("results"),
        "parquet",
    )
    previous_matches = save_results().read(MATCHES_TABLE)
    apply_changes(index, tables.read("series_changes"))
    return topk.compare_rankings(previous_matches, save_results().read(MATCHES_TABLE))


def candidate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all query-series pairs that collide in at least half of the grids, with their distances."""
    tables = TableCatalog(spark, data_dir)
    matches = search.all_matches(
        tables.series(), tables.queries(), tables.criteria(0.5)
    )
    return matches.select("query_id", "series_id", "votes", "distance")


def nested_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per query with an array of its ``CLOSE`` matches, including raw query and series points."""
    tables = TableCatalog(spark, data_dir)
    return topk.nest_matches(
        search.search(
            tables.series(), tables.queries(), tables.criteria(CLOSE), carry=["points"]
        ),
        tables.queries(),
    )


def merge_topk(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store each query's top ten matches per batch, then merge them into a global top ten."""
    tables = TableCatalog(spark, data_dir, out)
    matches = search.nearest_per_group(
        tables.series(), tables.queries(), tables.criteria(), "batch_no", 10
    )
    topk_per_batch = publish(matches, tables.out("per_delivery"), "lists")
    return topk.merge_top_k([topk_per_batch], 10).select(
        *RANKED_COLUMNS, "batch_no", "distance"
    )


def exact_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's exact ten nearest neighbours, the ground truth for evaluating an index."""
    tables = TableCatalog(spark, data_dir)
    return search.search(tables.series(), tables.queries(), Criteria(LENGTH)).select(
        *RANKED_COLUMNS, "distance"
    )


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact search for all series within distance 3 of each query, excluding flat series."""
    tables = TableCatalog(spark, data_dir)
    matches = search.all_matches(
        tables.series(), tables.queries(), Criteria(LENGTH, radius=3, skip_flat=True)
    )
    return matches.select("query_id", "series_id", "distance", "correlation")


def fixed_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with a fixed cell width of 2, for collections whose bucket bounds cannot be fitted in advance."""
    tables = TableCatalog(spark, data_dir)
    criteria = Criteria.voting(tables.model().with_cell_width(2), SIMILAR)
    return search.search(tables.series(), tables.queries(), criteria).select(
        *RANKED_COLUMNS, "votes", "distance"
    )


def multi_probe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe each query's own and adjacent cells to improve recall without rebuilding the index."""
    tables = TableCatalog(spark, data_dir)
    return search.search(
        tables.series(), tables.queries(), tables.criteria(CLOSE, reach=1)
    ).select(*RANKED_COLUMNS, "votes", "distance")


def anticorrelated_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most negatively correlated series for each query."""
    tables = TableCatalog(spark, data_dir)
    matches = search.opposite_search(
        tables.series(), tables.queries(), tables.criteria(skip_flat=True)
    )
    return matches.select(*RANKED_COLUMNS, "votes", "distance", "correlation")


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search only the 14 days before each query's timestamp to avoid look-ahead bias in backtests."""
    tables = TableCatalog(spark, data_dir)
    matches = search.search_as_of(
        tables.series(), tables.queries(), tables.criteria(), days=14
    )
    return matches.select(*RANKED_COLUMNS, "recorded_at", "distance")


def search_best_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate count and nearest series for each query and source."""
    tables = TableCatalog(spark, data_dir)
    return search.best_per_group(
        tables.series(), tables.queries(), tables.criteria(), "source_id"
    )


def threshold_relaxation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower each query's vote threshold, starting from ``CLOSE``, until it has ten matches."""
    tables = TableCatalog(spark, data_dir)
    matches = search.relaxed_search(
        tables.series(), tables.queries(), tables.criteria(CLOSE)
    )
    return matches.select(*RANKED_COLUMNS, "votes", "distance", "min_votes")


def query_refinement_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three search passes, averaging each query with its latest matches between passes to reduce noise."""
    tables = TableCatalog(spark, data_dir)
    matches = analogues.refine_queries(
        tables.series(), tables.queries(), tables.criteria(skip_flat=True), passes=3
    )
    return matches.select("query_id", "round_no", "rank", "series_id", "distance")


def recall_target_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return ten neighbours per query with at least 90% recall, using an auto-tuned stored index."""
    tables = TableCatalog(spark, data_dir, out)
    index = build_tuned_index(
        tables.read("time_series"), tables.out("index"), LENGTH, recall=0.95
    )
    matches, num_distances = search_tuned(index, tables.queries())
    log.info("the search measured %d exact distances", num_distances)
    index.store.commit(notes={"last_search": {"exact_distances": num_distances}})
    return matches.select(*RANKED_COLUMNS, "distance")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each query's shape by majority vote of its ten nearest labelled candidates."""
    tables = TableCatalog(spark, data_dir)
    predictions = analogues.classify(
        tables.series(), tables.labels(), tables.queries(), tables.criteria()
    )
    return predictions.withColumnRenamed("label", "shape")


def analog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last quarter of each query from the ten series with the most similar prefix."""
    tables = TableCatalog(spark, data_dir)
    return analogues.forecast(
        tables.series(), tables.queries(), history=LENGTH * 3 // 4
    )
