"""Backfill-style jobs that replay a stored table through a streaming job.

The table is split into several batches, and the stream is stopped and resumed between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.expressions import signature
from shapegrid.functions.numeric import FLAT_STDEV_THRESHOLD
from shapegrid.index.building import create_empty_index
from shapegrid.index.maintenance import append, apply_changes
from shapegrid.index.stored import GridIndex
from shapegrid.operators.sensors import DAY_KEY
from shapegrid.operators.sketching import from_postings, with_stats
from shapegrid.plans.tables import LENGTH, SIMILAR, SPEC, TableCatalog
from shapegrid.runtime import run_concurrently, materialize
from shapegrid.sources.store import Store
from shapegrid.streaming.adaptive import AdaptiveIndex
from shapegrid.streaming.answers import QueryResponder, StandingTopK
from shapegrid.streaming.ingest import TextIngest
from shapegrid.streaming.runner import ReplaySource, IdempotentBatchWriter, replay
from shapegrid.streaming.sensors import DailySeries, SensorAlerts
from shapegrid.streaming.watches import ExpiringWatches

NUM_BATCHES = 2
ALERT_RADIUS = 4


def stream_text_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest text files as they arrive in a directory and return the per-file ingestion log."""
    tables = TableCatalog(spark, data_dir, out)
    ingest = TextIngest(spark, tables.out("loaded"), LENGTH)
    source = ReplaySource(
        tables.read("series_lines"),
        tables.out("files"),
        _out_of_order_batch_expr("file_name"),
        text=True,
    )
    replay([source], ingest, tables.out("progress"))
    return ingest.ledger()


def stream_index_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index each incoming series exactly once using the supplied model, and return the postings."""
    tables = TableCatalog(spark, data_dir, out)
    index = create_empty_index(
        tables.read("time_series"), tables.out("index"), tables.model()
    )
    replay(
        [_split_into_batches(tables, "time_series", "series_id")],
        partial(append, index),
        tables.out("progress"),
    )
    return index.postings()


def stream_index_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply an out-of-order change feed to an index and return each series' final signature and latest change ID."""
    tables = TableCatalog(spark, data_dir, out)
    index, changes = run_concurrently(
        spark,
        [
            tables.index,
            partial(_split_into_batches, tables, "series_changes", "change_id"),
        ],
    )
    replay([changes], partial(apply_changes, index), tables.out("progress"))
    applied = index.store.read(
        "changes",
        or_empty="series_id bigint, changed_at timestamp_ntz, change_id bigint",
    )
    latest = applied.groupBy("series_id").agg(
        F.expr("max(struct(changed_at, change_id)).change_id AS change_id")
    )
    signatures = from_postings(index.postings(), SPEC).selectExpr(
        "series_id", f"{signature()} AS signature"
    )
    return signatures.join(latest, "series_id", "left")


def stream_query_answers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run each incoming query against a stored index exactly once."""
    tables = TableCatalog(spark, data_dir, out)
    index, queries = run_concurrently(
        spark,
        [
            tables.index,
            partial(_split_into_batches, tables, "query_series", "query_id"),
        ],
    )
    job = QueryResponder(index, tables.out("answers"), SIMILAR)
    replay([queries], job, tables.out("progress"))
    return job.answers()


def stream_standing_topk(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each standing query's ten nearest neighbours as series arrive."""
    tables = TableCatalog(spark, data_dir, out)
    job = StandingTopK(
        tables.queries(), tables.out("lists"), tables.criteria(), carry=["batch_no"]
    )
    replay(
        [_split_into_batches(tables, "time_series", "series_id")],
        job,
        tables.out("progress"),
    )
    top_matches = job.lists(
        or_empty="query_id bigint, rank int, series_id bigint, batch_no int, distance double"
    )
    return top_matches.select("query_id", "rank", "series_id", "batch_no", "distance")


def stream_expiring_watches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match a stream of series against a stream of queries, each of which expires after seven days."""
    tables = TableCatalog(spark, data_dir, out)
    job = ExpiringWatches(
        spark,
        tables.out("watches"),
        tables.criteria(radius=ALERT_RADIUS, skip_flat=True),
        days=7,
    )
    series = _split_into_batches(tables, "time_series", "series_id")
    queries = _split_into_batches(tables, "query_series", "query_id")
    replay(
        [series, queries],
        job,
        tables.out("progress"),
        job.arrivals(series.stream, queries.stream),
    )
    return job.alerts()


def stream_daily_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build daily series per sensor, excluding readings more than a day late, and return daily statistics."""
    tables = TableCatalog(spark, data_dir, out)
    job = DailySeries(spark, tables.out("sensor_days"))
    replay(
        [_split_into_batches(tables, "sensor_readings", "reading_id")],
        job,
        tables.out("progress"),
    )
    columns = [*DAY_KEY, "timely", "late", "slots"]
    return with_stats(job.days(), columns).selectExpr(
        *columns, "mean", f"if(stdev <= {FLAT_STDEV_THRESHOLD}, 0D, stdev) AS stdev"
    )


def stream_sensor_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit an alert whenever incoming readings cause a sensor's daily series to match a standing query."""
    tables = TableCatalog(spark, data_dir, out)
    criteria = tables.criteria(radius=ALERT_RADIUS, skip_flat=True)
    job = SensorAlerts(tables.queries(), tables.out("sensor_days"), criteria)
    replay(
        [_split_into_batches(tables, "sensor_readings", "reading_id")],
        job,
        tables.out("progress"),
    )
    return job.alerts()


def stream_adaptive_refit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append three weekly batches at a time to an index, refit it on drift, and search it after each step.

    Returns the matches from every search, with the index state at search time: ``indexed_series``,
    cumulative ``refits`` and remaining ``drift``. When a step triggers a refit, an extra search runs
    concurrently using the old bounds; its matches are flagged with ``during_refit``.
    """
    tables = TableCatalog(spark, data_dir, out)
    series = tables.read("time_series")
    results = Store(spark, tables.out("searches"))
    writer = AdaptiveIndex(
        create_empty_index(series, tables.out("index"), tables.model())
    )

    def reopen_index() -> AdaptiveIndex:
        return AdaptiveIndex(GridIndex.open(spark, tables.out("index")))

    def run_search(reader: AdaptiveIndex, during_refit: bool = False) -> DataFrame:
        state_exprs = [
            f"{results.version + 1} AS search_no",
            f"{during_refit} AS during_refit",
            f"{reader.size()}L AS indexed_series",
            f"{reader.state['refits']} AS refits",
            f"{reader.drift()}D AS drift",
        ]
        matches = reader.index.search(tables.queries(), SIMILAR)
        return matches.selectExpr(
            *state_exprs, "query_id", "rank", "series_id", "votes", "distance"
        )

    def append_and_search(batch: DataFrame) -> DataFrame:
        writer.grow(batch)
        snapshot = reopen_index()
        if not writer.needs_refit():
            return run_search(snapshot)
        _, concurrent_matches = run_concurrently(
            spark,
            [
                writer.rebalance,
                lambda: materialize(run_search(snapshot, during_refit=True)),
            ],
        )
        return concurrent_matches.unionByName(run_search(reopen_index()))

    source = ReplaySource(series, tables.out("time_series"), "(batch_no - 1) div 3")
    replay(
        [source],
        IdempotentBatchWriter(results, "matches", append_and_search),
        tables.out("progress"),
    )
    return results.read("matches") if results.version else run_search(writer)


def _out_of_order_batch_expr(column: str) -> str:
    """Return a SQL expression that assigns batches by hash rather than time, so rows arrive out of order."""
    return f"pmod(xxhash64({column}), {NUM_BATCHES})"


def _split_into_batches(tables: TableCatalog, name: str, key: str) -> ReplaySource:
    """Assign each row to a replay batch independently, so a duplicate may arrive in a later batch."""
    return ReplaySource(
        tables.read(name),
        tables.out(name),
        _out_of_order_batch_expr(f"{key}, monotonically_increasing_id()"),
    )
