"""Models fitted on a whole collection: PCA, k-means clustering and a shape classifier.

Each is fitted from fixed-size sufficient statistics. Tasks compute partial sums, Spark aggregates
them, and only the totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import (
    Columns,
    iter_chunks,
    derive_columns,
    to_arrow_array,
    to_matrix,
)
from shapegrid.functions.features import extract_shape_features
from shapegrid.functions.numeric import project, approx_squared_distances, znormalize
from shapegrid.operators.sketching import (
    deduplicate_series,
    deduplicate_points,
    without_flat,
)
from shapegrid.operators.skew import only_ids
from shapegrid.runtime import collect_if_small, log, materialize


def sum_over_chunks(
    df: DataFrame, chunk_fn: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``chunk_fn`` to each chunk of ``df`` and sum the resulting arrays of the given shape."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (chunk_fn(chunk) for chunk in iter_chunks(batches)), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "total": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, total double")
    sums = partial_sums.groupBy("place").agg(F.expr("sum(total) AS total")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return total


def principal_directions(
    series: DataFrame, length: int, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top principal components of the non-flat normalised series and their explained variances.

    Both arrays are empty if there is no such series. Each component is a unit vector whose
    largest-magnitude entry is positive.
    """

    def compute_gram_matrix(chunk: pa.Table) -> np.ndarray:
        z, is_flat = znormalize(to_matrix(chunk["points"]))
        augmented = _append_ones_column(z[~is_flat])
        return augmented.T @ augmented

    totals = sum_over_chunks(
        deduplicate_series(series).select("points"),
        compute_gram_matrix,
        (length + 1, length + 1),
    )
    if not totals[-1, -1]:
        return np.zeros((0, length)), np.zeros(0)
    moments = totals / totals[-1, -1]
    variances, vectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    variances = variances[::-1][:num_components]
    vectors = vectors.T[::-1][:num_components]
    signs = np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return vectors * signs, np.maximum(variances, 0.0)


def cluster(
    series: DataFrame,
    length: int,
    clusters: int,
    tolerance: float = 0.02,
    seed: int = 42,
) -> tuple[DataFrame, np.ndarray]:
    """Run k-means on the non-flat normalised series. Return ``series_id, cluster_no, distance`` and the centres.

    Each centre is the mean of its members. Initial centres are sampled from all series, then Lloyd
    iterations run over all series until the fraction that would be reassigned is at most ``tolerance``.
    """
    shapes = materialize(without_flat(deduplicate_series(series)))
    if shapes.isEmpty():
        return shapes.selectExpr(
            "series_id", "0 AS cluster_no", "0D AS distance"
        ), np.zeros((0, length))
    prev_centres = _init_centres(shapes, length, clusters, seed)
    centres, _ = _lloyd_pass(shapes, prev_centres, prev_centres)
    while True:
        next_centres, reassigned_fraction = _lloyd_pass(shapes, centres, prev_centres)
        log.info(
            "k-means: %.1f%% of the series have a nearer centre",
            100 * reassigned_fraction,
        )
        if reassigned_fraction <= tolerance:
            break
        prev_centres, centres = centres, next_centres

    def assign_chunk(chunk: pa.Table) -> Columns:
        z, _ = znormalize(to_matrix(chunk["points"]))
        labels = _assign_clusters(z, prev_centres)
        return {
            "cluster_no": labels.astype(np.int32),
            "distance": np.linalg.norm(z - centres[labels], axis=1),
        }

    return (
        derive_columns(
            shapes, assign_chunk, "cluster_no int, distance double", ["series_id"]
        ),
        centres,
    )


@dataclass(frozen=True)
class ShapeClassifier:
    """Linear discriminant analysis on :func:`extract_shape_features`, with one row of coefficients per label."""

    labels: list[str]
    coefficients: list[list[float]]

    @classmethod
    def train(
        cls,
        series: DataFrame,
        labelled: DataFrame,
        length: int,
        shrinkage: float = 0.01,
    ) -> ShapeClassifier:
        """Train on the valid series that have a ``series_id, label`` row in ``labelled``."""
        labelled_series = deduplicate_points(only_ids(series, labelled))
        examples = materialize(
            labelled_series.join(labelled, "series_id").select("points", "label")
        )
        num_features = extract_shape_features(np.zeros((1, length))).shape[1]
        distinct_labels = collect_if_small(
            examples.select("label").distinct(), row_bytes=8 * num_features + 64
        )
        if distinct_labels is None:
            raise ValueError("there are too many different labels for one model")
        labels = pa.array(sorted(distinct_labels["label"].to_pylist()), pa.string())
        if not len(labels):
            return cls([], [])

        def compute_stats(chunk: pa.Table) -> np.ndarray:
            features = _append_ones_column(
                extract_shape_features(znormalize(to_matrix(chunk["points"]))[0])
            )
            per_label = _group_sums(
                features, pc.index_in(chunk["label"], labels).to_numpy(), len(labels)
            )
            return np.vstack([features[:, :-1].T @ features, per_label])

        totals = sum_over_chunks(
            examples, compute_stats, (num_features + len(labels), num_features + 1)
        )
        gram = totals[:num_features, :-1]
        label_sums = totals[num_features:, :-1]
        counts = totals[num_features:, -1]
        means = label_sums / counts[:, None]
        scatter = (gram - means.T @ label_sums) / counts.sum()
        weights = np.linalg.solve(
            scatter + np.diag(shrinkage * np.diag(scatter) + 1e-6), means.T
        ).T
        intercepts = np.log(counts / counts.sum()) - 0.5 * (weights * means).sum(axis=1)
        return cls(labels.to_pylist(), np.column_stack([weights, intercepts]).tolist())

    def predict(self, series: DataFrame) -> DataFrame:
        """Return one ``series_id, predicted`` row per series. Predictions are null if the training set was empty."""
        if not self.labels:
            return series.selectExpr(
                "series_id", "string(NULL) AS predicted"
            ).distinct()
        labels = pa.array(self.labels)
        coefficients = np.array(self.coefficients)

        def predict_chunk(chunk: pa.Table) -> Columns:
            features = _append_ones_column(
                extract_shape_features(znormalize(to_matrix(chunk["points"]))[0])
            )
            return {
                "predicted": labels.take(project(features, coefficients).argmax(axis=1))
            }

        return derive_columns(
            series, predict_chunk, "predicted string", ["series_id"]
        ).dropDuplicates(["series_id"])


def accuracy(predictions: DataFrame, labels: DataFrame) -> tuple[float | None, int]:
    """Return the fraction of labelled series predicted correctly and the number of series evaluated."""
    return tuple(
        predictions.join(labels, "series_id")
        .selectExpr("avg(int(predicted <=> label))", "count(*)")
        .first()
    )


def _append_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _group_sums(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    sums = np.zeros((num_groups, values.shape[1]))
    sums[unique_ids] = np.add.reduceat(values[order], starts)
    return sums


def _assign_clusters(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Round so that coincident centres tie exactly and the lowest index is chosen deterministically.
    return approx_squared_distances(z, centres).round(8).argmin(axis=1)


def _update_centres(sums: np.ndarray, prev_centres: np.ndarray) -> np.ndarray:
    """Compute centres from per-cluster sums whose last column is the count. Empty clusters keep their centre."""
    return np.divide(
        sums[:, :-1], sums[:, -1:], out=prev_centres.copy(), where=sums[:, -1:] > 0
    )


def _lloyd_pass(
    shapes: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the next centres and the fraction of series reassigned between ``prev_centres`` and ``centres``."""

    def compute_stats(chunk: pa.Table) -> np.ndarray:
        z, _ = znormalize(to_matrix(chunk["points"]))
        labels = _assign_clusters(z, centres)
        return _group_sums(
            np.column_stack(
                [labels != _assign_clusters(z, prev_centres), _append_ones_column(z)]
            ),
            labels,
            len(centres),
        )

    totals = sum_over_chunks(
        shapes.select("points"), compute_stats, (len(centres), centres.shape[1] + 2)
    )
    return (
        _update_centres(totals[:, 1:], centres),
        totals[:, 0].sum() / totals[:, -1].sum(),
    )


def _init_centres(
    shapes: DataFrame, length: int, clusters: int, seed: int
) -> np.ndarray:
    """Initialise the centres with k-means++, making one pass over the series per centre."""
    centres = np.zeros((0, length))
    for index in range(clusters):
        centres = np.vstack(
            [
                centres,
                _sample_centre(
                    shapes, centres, F.xxhash64(F.lit([seed, index]), "series_id")
                ),
            ]
        )
    return centres


def _sample_centre(
    shapes: DataFrame, centres: np.ndarray, random_bits: Column
) -> np.ndarray:
    """Sample one series with probability proportional to its squared distance from the nearest centre.

    Each series draws an exponential sort key with that weight as its rate, and the smallest key is selected.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            z, _ = znormalize(to_matrix(chunk["points"]))
            rates = (
                np.maximum(approx_squared_distances(z, centres).min(axis=1), 1e-8)
                if len(centres)
                else 1
            )
            sort_keys = chunk["wait"].to_numpy() / rates
            min_index = [sort_keys.argmin()]
            yield pa.record_batch(
                {"wait": sort_keys[min_index], "z": to_arrow_array(z[min_index])}
            )

    keyed = shapes.select("points", (-F.log(random_bits / 2.0**64 + 0.5)).alias("wait"))
    return np.array(
        keyed.mapInArrow(sample_partition, "wait double, z array<double>")
        .orderBy("wait")
        .first()
        .z
    )
