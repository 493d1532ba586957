"""Match a stream of series against a stream of expiring watch queries."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shapegrid.operators.search import Criteria, scan_matches, time_span
from shapegrid.operators.skew import find_existing_keys
from shapegrid.operators.validation import usable
from shapegrid.runtime import run_concurrently
from shapegrid.sources.store import TableSegment, Store

_ALERTS_SCHEMA = (
    "query_id bigint, series_id bigint, recorded_at timestamp_ntz, distance double"
)


class ExpiringWatches:
    """Emits one alert for each candidate series recorded within ``days`` after a query's ``asked_at``.

    Either side may arrive first, and the other arbitrarily late. A stream-stream join would have only the
    few hundred grid cells as join keys and would keep every series in state once per grid. Instead, both
    sides are stored in time order, and new rows are matched against the relevant time range of the other side.
    """

    def __init__(
        self, spark: SparkSession, path: str, criteria: Criteria, days: int
    ) -> None:
        self.store = Store(spark, path)
        self.criteria, self.days = criteria, days

    def arrivals(self, series: DataFrame, queries: DataFrame) -> DataFrame:
        """Union the valid rows of both streams into this job's input stream."""
        series_events = series.selectExpr(
            "'series' AS kind", "series_id AS id", "points", "recorded_at AS at"
        )
        watch_events = queries.selectExpr(
            "'watches' AS kind", "query_id AS id", "points", "asked_at AS at"
        )
        return usable(
            series_events.union(watch_events), self.criteria.length, "id"
        ).where("at IS NOT NULL")

    def __call__(self, events: DataFrame) -> None:
        store = self.store
        if store.version:
            existing = store.read(store.tables["series"] + store.tables["watches"])
            events = events.join(
                find_existing_keys(events, existing, ["kind", "id"]),
                ["kind", "id"],
                "left_anti",
            )
        new_events = events.dropDuplicates(["kind", "id"])
        new_series, new_watches = store.stage_split(
            new_events, "arrivals", "kind", ["series", "watches"], order=["at"]
        )

        empty = TableSegment((), new_series.schema)
        old_series = store.tables.get("series", empty)
        old_watches = store.tables.get("watches", empty)
        pairs = [(new_series, old_watches + new_watches), (old_series, new_watches)]
        jobs = [
            partial(self._alerts, series, watches)
            for series, watches in pairs
            if series.folders and watches.folders
        ]
        segments = {"series": new_series, "watches": new_watches}
        if alerts := run_concurrently(store.spark, jobs):
            segments["alerts"] = store.stage(reduce(DataFrame.union, alerts), "alerts")
        store.commit(append=segments)

    def alerts(self) -> DataFrame:
        return self.store.read("alerts", or_empty=_ALERTS_SCHEMA)

    def _alerts(
        self, series_segment: TableSegment, watches_segment: TableSegment
    ) -> DataFrame:
        """Match series to watches, first pruning each side to the other's time range to skip expired watches."""
        ttl = f"INTERVAL {self.days} DAYS"
        series = self.store.read(series_segment).selectExpr(
            "id AS series_id", "points", "at AS recorded_at"
        )
        watches = self.store.read(watches_segment).selectExpr(
            "id AS query_id", "points", "at AS asked_at"
        )
        min_asked_at, max_asked_at = time_span(watches, "asked_at")
        min_recorded_at, max_recorded_at = time_span(series, "recorded_at")
        series_in_range = series.where(
            f"recorded_at BETWEEN {min_asked_at} AND {max_asked_at} + {ttl}"
        )
        watches = watches.where(
            f"asked_at BETWEEN {min_recorded_at} - {ttl} AND {max_recorded_at}"
        )
        matches = scan_matches(
            series_in_range,
            watches,
            self.criteria,
            carry=["recorded_at"],
            query_carry=["asked_at"],
        )
        active_matches = matches.where(
            f"recorded_at >= asked_at AND recorded_at < asked_at + {ttl}"
        )
        return active_matches.select("query_id", "series_id", "recorded_at", "distance")
