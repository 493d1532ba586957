"""Model fitting: the seeded projection matrix, sampling, and exact equal-depth bucket bounds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.expressions import in_sample, random_sign
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.ranks import Bracket, values_at_ranks
from shapegrid.operators.sketching import with_sketch
from shapegrid.operators.validation import most_common_length
from shapegrid.runtime import run_concurrently, materialize


class InsufficientSeriesError(ValueError):
    """Raised when the collection has fewer series than the number of buckets per component."""


def sample_series(series: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample series without replacement. For a given seed, membership depends only on the id."""
    return series if fraction >= 1 else series.where(in_sample(fraction, seed))


def random_matrix(series: DataFrame, sketch_size: int, seed: int) -> DataFrame:
    """Generate the seeded sign matrix as ``component, pos, weight``, sized to the most common series length."""
    components = most_common_length(series).selectExpr(
        "length", f"explode(sequence(0, {sketch_size - 1})) AS component"
    )
    positions = components.selectExpr(
        "component", "explode(sequence(0, length - 1)) AS pos"
    )
    return positions.selectExpr(
        "*", f"{random_sign(seed, 'component', 'pos')} AS weight"
    )


def fit(
    series: DataFrame,
    spec_or_model: GridSpec | GridModel,
    sample: DataFrame | None = None,
) -> GridModel:
    """Fit a model on valid series, computing the seeded matrix and the bounds only where missing.

    Pass ``sample`` to avoid a scan if the model's sample has already been drawn.
    """
    model = (
        GridModel.unfitted(spec_or_model)
        if isinstance(spec_or_model, GridSpec)
        else spec_or_model
    )
    if model.fitted:
        return model
    size = model.spec.grid_size
    return model.with_bounds(
        fit_bounds(series, model, [size], model.spec.sample_fraction, sample)[size]
    )


def fit_bounds(
    series: DataFrame,
    model: GridModel,
    grid_sizes: Sequence[int],
    fraction: float,
    sample: DataFrame | None = None,
) -> dict[int, np.ndarray]:
    """Compute equal-depth upper bounds per component for each bucket count in ``grid_sizes``.

    The highest ids are dropped until the sample size is divisible by the bucket count, and each bound is
    the last value in its bucket. Falls back to all series if the sample is smaller than the bucket count.
    """
    sample = (
        sample_series(series, fraction, model.spec.seed) if sample is None else sample
    )
    sketches = materialize(with_sketch(sample, model).dropDuplicates(["series_id"]))
    highest_ids_df = (
        sketches.select("series_id").orderBy(F.desc("series_id")).limit(max(grid_sizes))
    )
    count, highest_ids = run_concurrently(
        series.sparkSession, [sketches.count, highest_ids_df.collect]
    )

    bounds = {}
    if too_large := [size for size in grid_sizes if size > count]:
        if fraction >= 1:
            raise InsufficientSeriesError(
                f"{max(too_large)} buckets need as many series, but sample_fraction={fraction:g} gives {count}"
            )
        bounds = fit_bounds(series, model, too_large, 1.0)
    if sizes := [size for size in grid_sizes if size <= count]:
        cutoff_ids = {size: highest_ids[count % size].series_id for size in sizes}
        bounds |= _equal_depth_bounds(sketches, count, cutoff_ids, model)
    return bounds


def _equal_depth_bounds(
    sketches: DataFrame, count: int, cutoff_ids: dict[int, int], model: GridModel
) -> dict[int, np.ndarray]:
    """Compute the bounds for all bucket counts at once, grouping values by bucket count and component."""
    num_components = model.spec.sketch_size
    limit = model.sketch_limit
    cutoffs = F.array(
        *(
            F.struct(F.lit(size).alias("size"), F.lit(max_id).alias("last"))
            for size, max_id in cutoff_ids.items()
        )
    )
    values = (
        sketches.select("series_id", "sketch", F.inline(cutoffs))
        .where("series_id <= last")
        .selectExpr("size", "posexplode(sketch) AS (component, value)")
        .selectExpr(f"size * {num_components} + component AS group", "value")
    )
    ranks = {
        size: [bucket * (count // size) for bucket in range(1, size + 1)]
        for size in cutoff_ids
    }
    groups = {
        size: range(size * num_components, (size + 1) * num_components)
        for size in cutoff_ids
    }
    rank_values = values_at_ranks(
        values,
        [
            Bracket(group, -limit, limit, 0, ranks[size][-1], ranks[size])
            for size in ranks
            for group in groups[size]
        ],
    )
    return {
        size: np.array(
            [
                [rank_values[group, rank] for rank in ranks[size]]
                for group in groups[size]
            ]
        )
        for size in ranks
    }


def approximate_bounds(
    series: DataFrame, model: GridModel, rank_error: float = 0.002
) -> DataFrame:
    """Estimate ``component, bucket, upper_bound`` over all series in one pass using mergeable quantile summaries.

    Each bound is a sketch value whose rank is off by at most ``rank_error`` times the number of values.
    """
    size = model.spec.grid_size
    sketches = with_sketch(series, model).dropDuplicates(["series_id"])
    values = sketches.selectExpr("posexplode(sketch) AS (component, value)")
    # Merging summaries loses some accuracy, so target a quarter of the allowed error.
    bounds = F.percentile_approx(
        "value", [(bucket + 1) / size for bucket in range(size)], round(4 / rank_error)
    )
    per_component = values.groupBy("component").agg(bounds.alias("bounds"))
    return per_component.selectExpr(
        "component", "posexplode(bounds) AS (bucket, upper_bound)"
    )
