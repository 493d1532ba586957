"""Validating series and queries before indexing or search, and reporting rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.expressions import (
    all_finite,
    rejection_reason,
    is_valid_series,
)
from shapegrid.functions.numeric import FLAT_STDEV_THRESHOLD
from shapegrid.operators.sketching import with_stats
from shapegrid.operators.skew import find_existing_keys


def usable(series: DataFrame, length: int, id_col: str = "series_id") -> DataFrame:
    """Keep rows with a non-null id and exactly ``length`` points, none of them null. Does not deduplicate."""
    return series.where(f"{id_col} IS NOT NULL AND {is_valid_series(length)}")


def with_rejection_reason(
    series: DataFrame, length: int, id_col: str = "series_id"
) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows. A reason already set by a reader takes precedence."""
    existing_reason = "reason" if "reason" in series.columns else "NULL"
    reason = f"coalesce({existing_reason}, if({id_col} IS NULL, 'missing_id', NULL), {rejection_reason(length)})"
    return series.withColumn("reason", F.expr(reason))


def validate_and_deduplicate(
    series: DataFrame, length: int, id_col: str = "series_id"
) -> DataFrame:
    """Return one row per accepted series, with a null ``reason``, and one per distinct rejected row.

    Duplicates are merged. An id whose valid rows have different points is rejected entirely, as one
    row with reason ``conflicting_id``. This takes one shuffle, with duplicates combined map-side.
    """
    validated = with_rejection_reason(series, length, id_col)
    content_cols = ", ".join(
        f"`{name}`" for name in validated.columns if name not in (id_col, "reason")
    )
    deduplicated = validated.groupBy(
        id_col,
        "reason",
        F.expr(f"if(reason IS NULL, 0, xxhash64({content_cols})) AS variant"),
    ).agg(
        F.expr(f"first(struct({content_cols})) AS content"),
        F.expr("min(xxhash64(points)) != max(xxhash64(points)) AS conflicting"),
    )
    return deduplicated.selectExpr(
        id_col,
        "content.*",
        "coalesce(reason, if(conflicting, 'conflicting_id', NULL)) AS reason",
    )


def validate_new_series(
    series: DataFrame,
    existing: DataFrame | None,
    length: int,
    id_col: str = "series_id",
) -> DataFrame:
    """Run :func:`validate_and_deduplicate`, excluding valid rows whose ids are already in ``existing``."""
    validated = with_rejection_reason(series, length, id_col)
    if existing is not None:
        existing_ids = find_existing_keys(series, existing, [id_col]).toDF("known_id")
        validated = validated.join(
            existing_ids, F.expr(f"{id_col} = known_id AND reason IS NULL"), "left_anti"
        )
    return validate_and_deduplicate(validated, length, id_col)


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NULL").drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NOT NULL")


def report_series_status(series: DataFrame, length: int) -> DataFrame:
    """Return one row per series, with ``copies``, ``point_count``, ``status`` and an ``accepted`` flag.

    Rows with the same id are assumed to be duplicates. Series that are ``flat`` or ``not_finite`` are
    accepted, because they are indexed as all zeros.
    """
    content_cols = [name for name in series.columns if name != "series_id"]
    deduplicated = series.groupBy("series_id").agg(
        *(F.first(name).alias(name) for name in content_cols),
        F.expr("count(*) AS copies"),
    )
    status = f"""coalesce({rejection_reason(length)}, CASE WHEN NOT ({all_finite()}) THEN 'not_finite'
                                                 WHEN stdev <= {FLAT_STDEV_THRESHOLD} THEN 'flat' ELSE 'ok' END)"""
    report = with_stats(deduplicated, keep=deduplicated.columns).selectExpr(
        *deduplicated.columns, "point_count", f"{status} AS status"
    )
    return report.selectExpr("*", "status IN ('ok', 'flat', 'not_finite') AS accepted")


def most_common_length(series: DataFrame) -> DataFrame:
    """Return at most one row with the most frequent ``length`` of non-empty series, the smallest on a tie."""
    lengths = (
        series.selectExpr("series_id", "array_size(points) AS length")
        .where("length > 0")
        .distinct()
    )
    return (
        lengths.groupBy("length")
        .count()
        .orderBy(F.desc("count"), "length")
        .limit(1)
        .select("length")
    )
