"""Choosing index parameters and a vote threshold from measured recall and cost."""

from __future__ import annotations

import itertools
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.evaluation import recall_curves
from shapegrid.operators.fitting import InsufficientSeriesError, fit_bounds
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.sketching import buckets_column
from shapegrid.runtime import scratch_scope, create_local_df, write_and_read

SKETCH_SIZES = (30, 60)
GRID_DIMS = (1, 2)
GRID_SIZES = (4, 8)

_PARAMETER_SCHEMA = "sketch_size int, grid_dim int, grid_size int"


@dataclass(frozen=True)
class TunedSetting:
    """A model, the strictest vote threshold that meets a recall target, and the metrics at that threshold."""

    model: GridModel
    min_votes: int
    recall: float
    candidate_pairs: int
    candidate_fraction: float
    search_seconds: float | None = None


def candidate_models(series: DataFrame, length: int) -> list[GridModel]:
    """Fit the default parameter grid on valid series, falling back to fixed-width cells if there are too few."""
    try:
        return fit_variants(
            series, GridSpec(length), SKETCH_SIZES, GRID_DIMS, GRID_SIZES
        )
    except InsufficientSeriesError:
        return [GridModel.unfitted(GridSpec(length, cell_width=length**0.5))]


def fit_variants(
    series: DataFrame,
    base_spec: GridSpec,
    sketch_sizes: Sequence[int],
    grid_dims: Sequence[int],
    grid_sizes: Sequence[int],
) -> list[GridModel]:
    """Fit one model per parameter combination from a single sample.

    A shorter sketch is a prefix of a longer one, and the grid dimension does not affect bounds.
    """
    widest_model = GridModel.unfitted(
        replace(base_spec, sketch_size=max(sketch_sizes), grid_dim=1)
    )
    bounds = fit_bounds(series, widest_model, grid_sizes, base_spec.sample_fraction)
    return [
        GridModel(
            replace(
                base_spec,
                sketch_size=sketch_size,
                grid_dim=grid_dim,
                grid_size=grid_size,
            ),
            widest_model.weights[:sketch_size],
            bounds[grid_size][:sketch_size],
        )
        for sketch_size, grid_dim, grid_size in itertools.product(
            sketch_sizes, grid_dims, grid_sizes
        )
    ]


def compare_models(
    series: DataFrame,
    queries: DataFrame,
    models: Sequence[GridModel],
    threshold: float,
    k: int = 10,
) -> DataFrame:
    """Return each model's parameters, ``candidate_pairs`` and ``recall`` at the vote fraction ``threshold``."""
    rows = [
        (model_no, *_model_parameters(model), model.spec.votes_needed(threshold))
        for model_no, model in enumerate(models)
    ]
    parameters = create_local_df(
        series.sparkSession, rows, f"model_no int, {_PARAMETER_SCHEMA}, min_votes int"
    )
    curves = recall_curves(series, queries, models, k).join(
        parameters, ["model_no", "min_votes"]
    )
    return curves.select(
        "sketch_size", "grid_dim", "grid_size", "min_votes", "candidate_pairs", "recall"
    )


def settings_for_recall(
    series: DataFrame,
    queries: DataFrame,
    models: Sequence[GridModel],
    target_recall: float,
    k: int = 10,
) -> list[TunedSetting]:
    """Return each model's strictest setting that meets ``target_recall`` on these queries.

    Every model has one, since at 0 votes all series are candidates.
    """
    if not 0 < target_recall <= 1:
        raise ValueError(f"the recall target must be in (0, 1], not {target_recall}")
    curves = recall_curves(series, queries, models, k).fillna(
        {"candidate_fraction": 0.0}
    )
    eligible = curves.withColumn(
        "recall", F.expr("if(min_votes = 0, 1D, recall)")
    ).where(F.col("recall") >= target_recall)
    strictest = eligible.groupBy("model_no").agg(
        F.expr("max(struct(min_votes, recall, candidate_pairs, candidate_fraction))")
    )
    return [
        TunedSetting(models[model_no], *metrics)
        for model_no, metrics in sorted(strictest.collect())
    ]


def benchmark_searches(
    series: DataFrame,
    queries: DataFrame,
    settings: Sequence[TunedSetting],
    k: int = 10,
    repeats: int = 3,
) -> list[TunedSetting]:
    """Return the settings with their median search time over precomputed buckets on this cluster, fastest first.

    The points are written once, with one bucket column per setting. Runs are interleaved so that
    changes in cluster load affect all settings equally.
    """
    bucket_cols = [
        buckets_column(setting.model).alias(f"buckets_{i}")
        for i, setting in enumerate(settings)
    ]

    def time_search(stored: DataFrame, setting_idx: int) -> float:
        model = settings[setting_idx].model
        bucketed = stored.withColumnRenamed(f"buckets_{setting_idx}", "buckets")
        criteria = Criteria(
            model.spec.length, model, settings[setting_idx].min_votes, placed=True
        )
        start_time = time.perf_counter()
        search(bucketed, queries, criteria, k).write.format("noop").mode(
            "append"
        ).save()
        return time.perf_counter() - start_time

    with scratch_scope(series.sparkSession):
        stored = write_and_read(series.select("series_id", "points", *bucket_cols))
        timings = [
            [time_search(stored, i) for i in range(len(settings))]
            for _ in range(repeats)
        ]
    medians = np.median(timings, axis=0).tolist()
    timed_settings = [
        replace(setting, search_seconds=median)
        for setting, median in zip(settings, medians, strict=True)
    ]
    return sorted(timed_settings, key=lambda setting: setting.search_seconds)


def describe_settings(
    spark: SparkSession, settings: Sequence[TunedSetting], chosen: TunedSetting
) -> DataFrame:
    """Return one row per setting, with its model parameters and metrics."""
    rows = [
        (
            *_model_parameters(setting.model),
            setting.min_votes,
            setting.recall,
            setting.candidate_pairs,
            setting.search_seconds,
            setting is chosen,
        )
        for setting in settings
    ]
    metrics_schema = "min_votes int, recall double, candidate_pairs bigint, search_seconds double, chosen boolean"
    return create_local_df(spark, rows, f"{_PARAMETER_SCHEMA}, {metrics_schema}")


def _model_parameters(model: GridModel) -> tuple[int, int, int]:
    return model.spec.sketch_size, model.spec.grid_dim, model.spec.grid_size
