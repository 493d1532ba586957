"""Derive statistics, normalised series, sketches, buckets and postings from raw points.

Each step is a narrow transformation that takes the columns to ``keep`` alongside its output, so
points are dropped before any shuffle and rows are deduplicated once they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, to_arrow_array, to_matrix
from shapegrid.functions.expressions import has_no_nulls
from shapegrid.functions.numeric import mean_and_stdev, znormalize
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.membership import split_by_keys

ID = ("series_id",)


def deduplicate_points(series: DataFrame, key: Sequence[str] = ID) -> DataFrame:
    """Return key and points, deduplicated by key. This shuffles the points, so use it only where they must be joined."""
    return series.select(*key, "points").dropDuplicates(list(key))


def deduplicate_series(series: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`deduplicate_points`, but optimised for scans and retaining the ``keep`` columns.

    Only rows with a duplicate id are shuffled, plus a few others if there are too many such ids to broadcast.
    """
    df = series.select(*ID, "points", *keep)
    duplicate_ids = df.groupBy(*ID).count().where("count > 1").select(*ID)
    duplicate_rows, unique_rows = split_by_keys(df, duplicate_ids, row_bytes=32)
    return unique_rows.union(duplicate_rows.dropDuplicates(list(ID)))


def with_stats(series: DataFrame, keep: Sequence[str] = ID) -> DataFrame:
    """Compute ``point_count``, ``mean`` and population ``stdev`` for series of any length.

    ``mean`` and ``stdev`` are null if the points array is null, is empty or contains a null.
    """

    def compute_stats(batch: pa.Table) -> Columns:
        points = batch["complete"].combine_chunks()
        lengths = points.value_lengths().fill_null(0).to_numpy()
        mean = np.zeros(len(lengths))
        stdev = np.zeros(len(lengths))
        for length in np.unique(lengths[lengths > 0]):
            indices = np.flatnonzero(lengths == length)
            mean[indices], stdev[indices] = mean_and_stdev(
                to_matrix(points.take(indices))
            )
        return {
            "mean": pa.array(mean, mask=lengths == 0),
            "stdev": pa.array(stdev, mask=lengths == 0),
        }

    with_point_count = series.selectExpr(
        *keep,
        "array_size(points) AS point_count",
        f"if({has_no_nulls()}, points, NULL) AS complete",
    )
    return derive_columns(
        with_point_count,
        compute_stats,
        "mean double, stdev double",
        [*keep, "point_count"],
        reads=["complete"],
    )


def with_z(series: DataFrame, keep: Sequence[str] = ID) -> DataFrame:
    """Compute the z-normalised points ``z`` and the ``flat`` flag."""

    def compute_z(batch: pa.Table) -> Columns:
        z, flat = znormalize(to_matrix(batch["points"]))
        return {"z": z, "flat": flat}

    return derive_columns(series, compute_z, "z array<double>, flat boolean", keep)


def without_flat(series: DataFrame) -> DataFrame:
    """Filter out flat series."""

    def compute_flat_flag(batch: pa.Table) -> Columns:
        return {"flat": znormalize(to_matrix(batch["points"]))[1]}

    return (
        derive_columns(series, compute_flat_flag, "flat boolean", series.columns)
        .where("NOT flat")
        .drop("flat")
    )


def with_sketch(
    series: DataFrame, model: GridModel, keep: Sequence[str] = ID
) -> DataFrame:
    """Compute ``sketch`` by projecting the normalised series onto the model's weight vectors."""

    def compute_sketch(batch: pa.Table) -> Columns:
        z, _ = znormalize(to_matrix(batch["points"]))
        return {"sketch": model.sketch(z)}

    return derive_columns(series, compute_sketch, "sketch array<double>", keep)


def with_buckets(
    series: DataFrame, model: GridModel, keep: Sequence[str] = ID
) -> DataFrame:
    """Compute ``buckets``, one per sketch component, and the ``flat`` flag."""

    def compute_buckets(batch: pa.Table) -> Columns:
        z, flat = znormalize(to_matrix(batch["points"]))
        return {"buckets": model.buckets(z), "flat": flat}

    return derive_columns(
        series, compute_buckets, "buckets array<int>, flat boolean", keep
    )


def buckets_column(model: GridModel, points_expr: str = "points") -> Column:
    """Return the ``buckets`` column for the SQL expression ``points_expr``, propagating nulls.

    Unlike :func:`with_buckets`, this keeps the rest of the row in the JVM, which suits wide rows.
    """

    @F.arrow_udf("array<int>")
    def buckets(points: pa.Array) -> pa.Array:
        non_null_mask = points.is_valid().to_numpy(zero_copy_only=False)
        bucket_ids = np.zeros((len(points), model.spec.sketch_size), np.int32)
        if non_null_mask.any():
            bucket_ids[non_null_mask] = model.buckets(
                znormalize(to_matrix(points.drop_null()))[0]
            )
        return pc.if_else(non_null_mask, to_arrow_array(bucket_ids), None)

    return buckets(F.expr(points_expr))


def place(
    series: DataFrame,
    model: GridModel,
    key: str = "series_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with its key, the ``carry`` columns and its ``buckets``."""
    return with_buckets(series, model, [key, *carry]).drop("flat").dropDuplicates([key])


def to_postings(
    series_buckets: DataFrame,
    spec: GridSpec,
    keep: Sequence[str] = ID,
    grids: Sequence[int] = (),
) -> DataFrame:
    """Explode buckets into one row per series and grid with its cell coordinates, limited to ``grids`` if given."""
    cell_exprs = [
        f"buckets[grid_id * {spec.grid_dim} + {axis}] AS {name}"
        for axis, name in enumerate(spec.dims)
    ]
    grid_ids = ", ".join(map(str, grids or range(spec.grids)))
    per_grid = series_buckets.selectExpr(
        *keep, "buckets", f"explode(array({grid_ids})) AS grid_id"
    )
    return per_grid.selectExpr(*keep, "grid_id", *cell_exprs)


def build_postings(
    series: DataFrame, model: GridModel, key: str = "series_id"
) -> DataFrame:
    """Build postings for valid series or queries using ``model``."""
    return to_postings(place(series, model, key), model.spec, [key])


def sort_by_cell(postings: DataFrame, spec: GridSpec) -> DataFrame:
    """Sort postings by grid, cell and id, so that lookups can skip other cells using Parquet statistics.

    The id is part of the range partitioning key, so a skewed cell can span multiple files.
    """
    return postings.orderBy(*spec.cell_columns, "series_id")


def from_postings(postings: DataFrame, spec: GridSpec) -> DataFrame:
    """Aggregate postings into one row of ``buckets`` per series, with nulls for missing postings."""
    bucket_exprs = [
        f"max(if(grid_id = {grid}, {dim}, NULL))"
        for grid in range(spec.grids)
        for dim in spec.dims
    ]
    return postings.groupBy("series_id").agg(
        F.expr(f"array({', '.join(bucket_exprs)}) AS buckets")
    )
