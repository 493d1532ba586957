"""Jobs that evaluate search quality and cost, and tune search parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators import evaluation, tuning
from shapegrid.plans.tables import LENGTH, SIMILAR, SPEC, TableCatalog


def znorm_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-normalised distance for each requested pair of series."""
    tables = TableCatalog(spark, data_dir)
    return evaluation.score_pairs(tables.read("series_pairs"), tables.series())


def sketch_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well sketches and votes reflect the true distances of the requested pairs, by distance band."""
    tables = TableCatalog(spark, data_dir)
    return evaluation.sketch_distortion(
        tables.read("series_pairs"), tables.series(), tables.model()
    )


def search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the index search against each query's true ten nearest neighbours."""
    tables = TableCatalog(spark, data_dir)
    return evaluation.search_recall(
        tables.series(), tables.queries(), tables.criteria()
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidate count and recall at each vote threshold."""
    tables = TableCatalog(spark, data_dir)
    curve = evaluation.recall_curves(
        tables.series(), tables.queries(), [tables.model()]
    )
    return curve.where("min_votes > 0").drop("model_no")


def grid_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate count and recall for twelve combinations of sketch size, grid dimension and bucket count."""
    tables = TableCatalog(spark, data_dir)
    models = tuning.fit_variants(
        tables.series(),
        SPEC,
        sketch_sizes=(30, 60),
        grid_dims=(2, 3),
        grid_sizes=(2, 4, 8),
    )
    return tuning.compare_models(tables.series(), tables.queries(), models, SIMILAR)


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each query's distances to the collection, to help choose a search radius."""
    tables = TableCatalog(spark, data_dir)
    return evaluation.distance_quantiles(
        tables.series(), tables.queries(), LENGTH, percents=(1, 5, 25, 50)
    )


def auto_tune_index(
    spark: SparkSession, data_dir: str, target_recall: float = 0.9
) -> DataFrame:
    """Report each candidate model's strictest threshold that meets ``target_recall``, and which model is ``chosen``.

    Every model is benchmarked several times on this cluster, and the fastest is selected.
    """
    tables = TableCatalog(spark, data_dir)
    series = tables.series()
    queries = tables.queries()
    settings = tuning.settings_for_recall(
        series, queries, tuning.candidate_models(series, LENGTH), target_recall
    )
    ranked_settings = tuning.benchmark_searches(series, queries, settings)
    return tuning.describe_settings(spark, ranked_settings, chosen=ranked_settings[0])
