"""Jobs that self-join the collection or train models on it."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators import families, learning, neighbours, selfjoin
from shapegrid.operators.search import Criteria
from shapegrid.plans.tables import CLOSE, LENGTH, NEAR_COPY, SPEC, TableCatalog
from shapegrid.runtime import log
from shapegrid.sources.models import create_vectors_df
from shapegrid.sources.store import Store, publish

PAIR_COLUMNS = ("series_id AS series_a", "other_series_id AS series_b")


def self_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the collection against itself for each series' ten nearest matches at the ``CLOSE`` threshold."""
    tables = TableCatalog(spark, data_dir)
    return selfjoin.self_search(tables.series(), tables.criteria(CLOSE))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all near-duplicate pairs, regardless of offset and amplitude."""
    tables = TableCatalog(spark, data_dir)
    return selfjoin.similar_pairs(
        tables.series(), _near_duplicate_criteria(tables)
    ).selectExpr(*PAIR_COLUMNS, "votes", "distance")


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of series with a correlation of at least 0.99. May miss a few, but has no false positives."""
    return selfjoin.correlated_pairs(
        TableCatalog(spark, data_dir).series(), LENGTH, 0.99
    ).selectExpr(*PAIR_COLUMNS, "correlation")


def signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series with identical index signatures and report how far apart the members are."""
    tables = TableCatalog(spark, data_dir)
    return selfjoin.signature_groups(tables.series(), tables.model())


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' near-duplicates in earlier batches and return the nearest one."""
    tables = TableCatalog(spark, data_dir)
    return selfjoin.earlier_copies(
        tables.series(), _near_duplicate_criteria(tables), order="batch_no"
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the near-duplicate graph."""
    tables = TableCatalog(spark, data_dir)
    return families.find_families(tables.series(), _near_duplicate_criteria(tables))


def propagate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate manually assigned shape labels through the near-duplicate graph."""
    tables = TableCatalog(spark, data_dir)
    labelled = families.propagate_labels(
        tables.series(), tables.labels(), _near_duplicate_criteria(tables)
    )
    return labelled.withColumnRenamed("label", "shape")


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the approximate ten-nearest-neighbour graph of the collection."""
    return neighbours.knn_graph(TableCatalog(spark, data_dir).series(), LENGTH)


def discord_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most anomalous series: those farthest from their nearest neighbour."""
    return neighbours.discords(TableCatalog(spark, data_dir).series(), LENGTH)


def cluster_shapes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group the collection into 16 clusters by shape and store their centroids."""
    tables = TableCatalog(spark, data_dir, out)
    assignments, centroids = learning.cluster(tables.series(), LENGTH, clusters=16)
    publish(
        create_vectors_df(spark, "cluster_no", centre=centroids),
        tables.out("clusters"),
        "centres",
    )
    return assignments


def learned_projection(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute and store the principal components, for use in place of a random projection matrix."""
    tables = TableCatalog(spark, data_dir, out)
    weights, variances = learning.principal_directions(
        tables.series(), LENGTH, SPEC.sketch_size
    )
    matrix = publish(
        create_vectors_df(spark, "component", weights=weights, variance=variances),
        tables.out("projection"),
        "matrix",
    )
    return matrix.selectExpr(
        "component", "posexplode(weights) AS (pos, weight)", "variance"
    )


def shape_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train on the labelled series, store the model, and predict every series' shape. Logs holdout accuracy."""
    tables = TableCatalog(spark, data_dir, out)
    path = tables.out("classifier")
    trained_model = learning.ShapeClassifier.train(
        tables.series(), tables.labels(), LENGTH
    )
    Store(spark, path).commit(notes={"classifier": asdict(trained_model)})

    loaded_model = learning.ShapeClassifier(**Store(spark, path).notes["classifier"])
    predictions = publish(loaded_model.predict(tables.series()), path, "predictions")
    accuracy, holdout_count = learning.accuracy(
        predictions, tables.labels(holdout=True)
    )
    Store(spark, path).commit(
        notes={"accuracy": accuracy, "tested_series": holdout_count}
    )
    log.info("accuracy on %d held-out series: %s", holdout_count, accuracy)
    return predictions.withColumnRenamed("predicted", "predicted_shape")


def _near_duplicate_criteria(tables: TableCatalog) -> Criteria:
    return tables.criteria(NEAR_COPY, radius=1, skip_flat=True)
