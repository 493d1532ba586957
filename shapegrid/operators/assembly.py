"""Build equal-length series from long-format tables with one value per row."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, sparse_to_dense
from shapegrid.runtime import materialize


def sum_by_period(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Sum ``value`` by ``key`` and integer ``period``, all SQL expressions, and return ``key, period, total``."""
    keyed = df.selectExpr(
        f"{key} AS key", f"{period} AS period", f"double({value}) AS value"
    )
    return keyed.groupBy("key", "period").agg(F.expr("sum(value) AS total"))


def get_period_range(df: DataFrame, period: str) -> range:
    """Return the range from the earliest to the latest period in ``df``, inclusive."""
    first, last = df.selectExpr(f"min({period})", f"max({period})").first()
    if first is None:
        raise ValueError("there are no rows to make series from")
    return range(first, last + 1)


def to_series(totals: DataFrame, periods: range, id_column: str) -> DataFrame:
    """Convert the output of :func:`sum_by_period` to one row of ``points`` per key, filling missing periods with 0.

    Floating-point sums are order-dependent, so the result is materialised to give fitting and search the same values.
    """

    def densify(table: pa.Table) -> Columns:
        return {"points": sparse_to_dense(table["entries"], "total", len(periods))}

    entries = F.expr(
        f"collect_list(struct(period - ({periods.start}) AS pos, total)) AS entries"
    )
    sparse = (
        totals.repartition("key").groupBy(F.col("key").alias(id_column)).agg(entries)
    )
    return materialize(
        derive_columns(
            sparse, densify, "points array<double>", [id_column], reads=["entries"]
        )
    )


def aggregate_series(series: DataFrame, group_by: str, agg_func: str) -> DataFrame:
    """Return the element-wise ``sum`` or ``avg`` of series per non-null ``group_by`` value, as ``query_id, points``."""
    exploded = series.where(f"{group_by} IS NOT NULL").selectExpr(
        f"{group_by} AS query_id", "posexplode(points) AS (pos, point)"
    )
    aggregated = exploded.groupBy("query_id", "pos").agg(
        F.expr(f"{agg_func}(double(point)) AS point")
    )
    return aggregated.groupBy("query_id").agg(
        F.expr("sort_array(collect_list(struct(pos, point))).point AS points")
    )
