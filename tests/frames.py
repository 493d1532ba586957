"""Helpers for building small series DataFrames in tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def walks(count: int, length: int = 96, seed: int = 0) -> np.ndarray:
    """Generate random walks whose values are exactly representable as 32-bit floats."""
    steps = np.random.default_rng(seed).standard_normal((count, length))
    return steps.cumsum(axis=1).astype(np.float32).astype(np.float64)


def make_series_df(spark: SparkSession, points, first_id: int = 0) -> DataFrame:
    rows = points.tolist() if isinstance(points, np.ndarray) else points
    table = pa.table(
        {
            "series_id": range(first_id, first_id + len(rows)),
            "points": pa.array(rows, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(
        table, "series_id bigint, points array<float>"
    ).coalesce(2)


def make_queries_df(spark: SparkSession, points) -> DataFrame:
    return make_series_df(spark, points).withColumnRenamed("series_id", "query_id")


def rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
