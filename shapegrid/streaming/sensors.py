"""Incrementally update daily sensor series and their alerts from out-of-order readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators.search import Criteria, scan_matches
from shapegrid.operators.sensors import DAY_KEY, complete, sensor_days, assign_slots
from shapegrid.operators.skew import find_existing_keys
from shapegrid.runtime import broadcast_if_small, collect_if_small, materialize
from shapegrid.sources.store import TableSegment, Store

# Compact a shard's readings once they span this many folders.
_MAX_SHARD_FOLDERS = 8

_DAYS_SCHEMA = "sensor_id bigint, series_day date, timely bigint, late bigint, slots int, points array<double>"
_ALERTS_SCHEMA = (
    "query_id bigint, sensor_id bigint, series_day date, votes bigint, distance double"
)


@dataclass(frozen=True)
class _SensorDayUpdate:
    """The updated rows of the sensor days affected by a batch, and the shards that contain them."""

    days: DataFrame
    shards: tuple[str, ...]


class DailySeries:
    """Stores new ``readings`` and ``late_readings``, and upserts one row per sensor day into ``days``.

    A reading is late if it was received more than ``late_hours`` after it was measured. Late readings
    are counted but excluded from the points. All tables are sharded by date and by hashing the sensor
    into ``buckets``, and a batch rewrites only the shards for which it has new readings. The number
    of buckets is fixed by the first batch.

    Each day stores a running sum and count per slot, so stored readings are never shuffled or
    re-aggregated. Only their ids are read, to deduplicate incoming readings.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_hours: int = 24, buckets: int = 4
    ) -> None:
        self.store = Store(spark, path)
        self.late_hours, self.buckets = late_hours, self.store.notes.get(
            "buckets", buckets
        )
        self._shard = (
            f"concat(series_day, '.', pmod(xxhash64(sensor_id), {self.buckets}))"
        )

    def __call__(self, readings: DataFrame) -> None:
        store = self.store
        is_late = f"coalesce(received_at > measured_at + INTERVAL {self.late_hours} HOURS, false) AS late"
        incoming = assign_slots(readings).selectExpr("*", is_late)
        empty = TableSegment((), incoming.schema)
        tables = {
            name: store.tables.get(name, empty)
            for name in ("readings", "late_readings")
        }
        stored = sum(tables.values(), empty)
        batch_shards = collect_if_small(
            incoming.selectExpr(self._shard).distinct(), row_bytes=32
        )
        existing = store.read(
            stored
            if batch_shards is None
            else stored.ending_in(tuple(batch_shards[0].to_pylist()))
        )

        duplicates = (
            find_existing_keys(incoming, existing, ["reading_id"])
            if stored.folders
            else existing
        )
        new_segments = self._stage_readings(
            incoming.join(duplicates, "reading_id", "left_anti").distinct()
        )
        shards = tuple({segment_key.partition("-")[2] for segment_key in new_segments})
        days = self._continued(store.read(sum(new_segments.values(), empty)), shards)
        to_compact = tuple(
            shard
            for shard in shards
            if len(stored.ending_in((shard,)).folders) >= _MAX_SHARD_FOLDERS
        )
        compacted = (
            self._stage_readings(store.read(stored.ending_in(to_compact)))
            if to_compact
            else {}
        )
        tables = {
            name: segment - segment.ending_in(to_compact)
            for name, segment in tables.items()
        }
        for segment_key, segment in [*compacted.items(), *new_segments.items()]:
            tables[segment_key.partition("-")[0]] += segment
        store.commit(
            replace={**tables, **self._updated_tables(_SensorDayUpdate(days, shards))},
            notes={"buckets": self.buckets},
        )

    def days(self) -> DataFrame:
        """Return one row per sensor day. ``points`` is null until the day is complete."""
        return self.store.read("days", or_empty=_DAYS_SCHEMA).drop("totals", "readings")

    def _continued(self, new_readings: DataFrame, shards: tuple[str, ...]) -> DataFrame:
        """Merge ``new_readings`` into the stored aggregates and return the affected sensor days, materialised."""
        existing_days = None
        if self.store.has("days"):
            affected_keys = broadcast_if_small(new_readings.select(*DAY_KEY).distinct())
            stored = self.store.read(self.store.tables["days"].ending_in(shards))
            existing_days = stored.join(
                affected_keys, list(DAY_KEY), "left_semi"
            ).withColumnRenamed("late", "set_aside")
        days = sensor_days(new_readings, counts="NOT late", earlier=existing_days)
        count_cols = ["counted AS timely", "set_aside AS late", "slots"]
        return materialize(
            days.selectExpr(*DAY_KEY, *count_cols, "points", "totals", "readings")
        )

    def _stage_readings(self, df: DataFrame) -> dict[str, TableSegment]:
        """Stage one segment per table and shard, rebalancing by shard first to avoid many small files."""
        segment_key_expr = (
            f"concat(if(late, 'late_readings', 'readings'), '-', {self._shard})"
        )
        rebalanced = (
            df.selectExpr("*", f"{self._shard} AS shard")
            .hint("rebalance", "shard")
            .drop("shard")
        )
        return self.store.stage_by(
            rebalanced, "readings", segment_key_expr, order=["reading_id"]
        )

    def _updated_tables(self, update: _SensorDayUpdate) -> dict[str, TableSegment]:
        return {"days": self._updated("days", update.days, update)}

    def _updated(
        self, table: str, df: DataFrame, update: _SensorDayUpdate
    ) -> TableSegment:
        """Stage a version of ``table`` in which ``df`` replaces all existing rows for the updated days."""
        stored = self.store.tables.get(table, TableSegment((), df.schema))
        affected = stored.ending_in(update.shards)
        unchanged = self.store.read(affected).join(
            update.days, list(DAY_KEY), "left_anti"
        )
        return sum(
            self.store.stage_by(df.unionByName(unchanged), table, self._shard).values(),
            stored - affected,
        )


class SensorAlerts(DailySeries):
    """Also matches each updated sensor day against standing queries, replacing that day's rows in ``alerts``."""

    def __init__(
        self, queries: DataFrame, path: str, criteria: Criteria, **options: int
    ) -> None:
        super().__init__(queries.sparkSession, path, **options)
        self.queries, self.criteria = queries, criteria

    def alerts(self) -> DataFrame:
        return self.store.read("alerts", or_empty=_ALERTS_SCHEMA)

    def _updated_tables(self, update: _SensorDayUpdate) -> dict[str, TableSegment]:
        matches = scan_matches(
            complete(update.days), self.queries, self.criteria, key=DAY_KEY
        )
        alerts = matches.select("query_id", *DAY_KEY, "votes", "distance")
        return {
            **super()._updated_tables(update),
            "alerts": self._updated("alerts", alerts, update),
        }
