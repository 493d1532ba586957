"""Resample raw sensor readings into daily series and run sensor-specific searches.

A day has ``SLOTS`` 15-minute slots, and its series holds the average reading per slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, sparse_to_dense
from shapegrid.functions.blocks import BlockComparison, ComparisonSide
from shapegrid.functions.expressions import is_finite
from shapegrid.functions.numeric import interpolate_missing
from shapegrid.operators.search import Criteria, nearest_per_group
from shapegrid.operators.skew import find_skewed_keys
from shapegrid.operators.tiles import PairJob, compare_within, assign_bins, match_schema
from shapegrid.operators.topk import top_k
from shapegrid.runtime import StrategyThresholds, materialize, get_parallelism

SLOT_MINUTES = 15
SLOTS = 24 * 60 // SLOT_MINUTES
MIN_SLOTS = 80
DAY_KEY = ("sensor_id", "series_day")


def assign_slots(readings: DataFrame) -> DataFrame:
    """Keep readings with a sensor id, a timestamp and a finite value, and add ``series_day`` and ``slot``."""
    valid_readings = readings.where(
        f"sensor_id IS NOT NULL AND measured_at IS NOT NULL AND {is_finite('reading')}"
    )
    slot_expr = (
        f"int((hour(measured_at) * 60 + minute(measured_at)) div {SLOT_MINUTES})"
    )
    return valid_readings.selectExpr(
        "*", "to_date(measured_at) AS series_day", f"{slot_expr} AS slot"
    )


def sensor_days(
    readings: DataFrame,
    min_slots: int = MIN_SLOTS,
    counts: str = "true",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the output of :func:`assign_slots` and aggregate it to one row per sensor and day.

    ``counted`` is the number of readings that satisfy the ``counts`` predicate; the rest only add to
    ``set_aside``. ``slots`` is the number of slots with counted readings, and ``readings`` and ``totals``
    hold their count and sum per slot. ``points`` holds the slot averages with gaps interpolated,
    or null below ``min_slots``. Each day is merged with its existing row, if any, in the ``earlier`` result.

    A non-skewed day is shuffled once, in full. A skewed day is first deduplicated and then pre-aggregated
    by slot, so that no task receives more than ``SLOTS`` totals for it.
    """

    def compute_daily_stats(batch: pa.Table) -> Columns:
        included_counts, all_counts = (
            sparse_to_dense(batch["entries"], name, SLOTS).astype(np.int64)
            for name in ("counted", "seen")
        )
        totals = sparse_to_dense(batch["entries"], "total", SLOTS)
        return {
            "slots": (included_counts > 0).sum(axis=1, dtype=np.int32),
            "counted": included_counts.sum(axis=1),
            "set_aside": (all_counts - included_counts).sum(axis=1),
            "readings": included_counts,
            "totals": totals,
            "points": interpolate_missing(
                totals / np.maximum(included_counts, 1), included_counts > 0
            ),
        }

    measure_exprs = [
        f"if({counts}, double(reading), 0) AS total",
        f"bigint({counts}) AS counted",
        "1L AS seen",
    ]
    entries = readings.selectExpr(*DAY_KEY, "slot AS pos", "reading_id", *measure_exprs)
    skewed_keys = find_skewed_keys(
        entries, DAY_KEY, StrategyThresholds.of(readings.sparkSession).tile_rows
    )
    if skewed_keys is not None:
        regular_entries, skewed_entries = (
            entries.join(skewed_keys, list(DAY_KEY), how)
            for how in ("left_anti", "left_semi")
        )
        per_slot = skewed_entries.distinct().groupBy(*DAY_KEY, "pos")
        entries = regular_entries.union(
            per_slot.agg(
                F.min("reading_id"), F.sum("total"), F.sum("counted"), F.sum("seen")
            )
        )
    distinct_entries = F.expr(
        "collect_set(struct(pos, reading_id, total, counted, seen)) AS entries"
    )
    daily_entries = (
        entries.repartition(*DAY_KEY).groupBy(*DAY_KEY).agg(distinct_entries)
    )
    if earlier is not None:
        previous_entries_expr = """transform(totals, (total, pos) -> struct(
            pos, bigint(NULL) AS reading_id, total, readings[pos] AS counted,
            readings[pos] + if(pos = 0, set_aside, 0) AS seen))"""
        joined = daily_entries.join(
            earlier.select(*DAY_KEY, "totals", "readings", "set_aside"),
            list(DAY_KEY),
            "left",
        )
        daily_entries = joined.selectExpr(
            *DAY_KEY,
            f"if(totals IS NULL, entries, concat(entries, {previous_entries_expr})) AS entries",
        )
    per_slot = "readings array<bigint>, totals array<double>, points array<double>"
    derived_schema = f"slots int, counted bigint, set_aside bigint, {per_slot}"
    days = derive_columns(
        daily_entries, compute_daily_stats, derived_schema, DAY_KEY, reads=["entries"]
    )
    return days.withColumn("points", F.expr(f"if(slots >= {min_slots}, points, NULL)"))


def complete(days: DataFrame) -> DataFrame:
    return days.where("points IS NOT NULL")


def windows(days: DataFrame) -> DataFrame:
    """Return ``sensor_id, window_start, points`` for every sliding window of ``SLOTS`` slots within complete days.

    Each day is concatenated with the next before slicing, so the windows themselves are never shuffled.
    """
    explode_days_expr = (
        "posexplode(array(series_day, date_sub(series_day, 1))) AS (half, series_day)"
    )
    span_halves = days.selectExpr("sensor_id", "points", explode_days_expr).repartition(
        get_parallelism(days.sparkSession), *DAY_KEY
    )
    current_points, next_points = (
        F.first(F.expr(f"if(half = {half}, points, NULL)"), ignorenulls=True)
        for half in (0, 1)
    )
    spans = (
        span_halves.groupBy(*DAY_KEY)
        .agg(F.concat(current_points, F.coalesce(next_points, F.array())).alias("span"))
        .dropna()
    )
    window_starts = spans.selectExpr(
        "*", f"explode(sequence(0, least(size(span) - {SLOTS}, {SLOTS - 1}))) AS slot"
    )
    return window_starts.selectExpr(
        "sensor_id",
        f"CAST(series_day AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, slot * {SLOT_MINUTES}) AS window_start",
        f"slice(span, slot + 1, {SLOTS}) AS points",
    )


def subsequence_search(
    days: DataFrame, queries: DataFrame, criteria: Criteria, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` nearest sensors, ranked by their nearest candidate window (the earliest on a tie)."""
    per_sensor = nearest_per_group(
        windows(days),
        queries,
        criteria,
        "sensor_id",
        1,
        key=["sensor_id", "window_start"],
    )
    return top_k(
        per_sensor.select("query_id", "sensor_id", "distance", "window_start"),
        k,
        key=["sensor_id"],
    )


def rank_unusual_days(days: DataFrame) -> DataFrame:
    """Rank each sensor's non-flat days by descending ``distance`` to their ``nearest_day`` from the same sensor."""
    days = materialize(days.select(*DAY_KEY, "points"))
    join_keys = "array(xxhash64(sensor_id))"
    left = ComparisonSide(DAY_KEY)
    right = ComparisonSide(DAY_KEY, prefix="other_")

    def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
        same_sensor = pairs.left.column("sensor_id")[:, None] == pairs.right.column(
            "sensor_id"
        )
        yield pairs.matches(pairs.open & same_sensor, k=1)

    job = PairJob(
        reduce_block,
        match_schema(days, left, days, right, voting=False),
        left,
        right,
        skip_flat=True,
    )
    matches = compare_within(
        assign_bins(days, join_keys, days.count(), per_tile=32),
        join_keys,
        job,
        both_orders=True,
    )
    nearest = top_k(matches, 1, per=DAY_KEY, key=["other_series_day"])
    rank_expr = "row_number() OVER (PARTITION BY sensor_id ORDER BY distance DESC, series_day) AS rank"
    return nearest.drop("rank").selectExpr(
        *DAY_KEY, "other_series_day AS nearest_day", "distance", rank_expr
    )
