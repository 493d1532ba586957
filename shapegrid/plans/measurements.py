"""Jobs on series derived from sensor readings, events, order line items and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.functions.expressions import all_finite, is_finite
from shapegrid.functions.numeric import correlation_to_radius
from shapegrid.model import GridSpec
from shapegrid.operators import assembly, sensors
from shapegrid.operators.fitting import fit
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.selfjoin import similar_pairs
from shapegrid.operators.sensors import DAY_KEY
from shapegrid.operators.validation import usable
from shapegrid.plans.tables import CLOSE, LENGTH, SIMILAR, TableCatalog
from shapegrid.runtime import run_concurrently, log, materialize
from shapegrid.sources.store import publish_split

EMBEDDING_LENGTH = 64
# Activity, demand and embedding series are noisier than daily sensor series, so they use coarser grids.
COARSE_BUCKETS = 4


def assemble_daily_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write complete and incomplete sensor days to separate tables and return one row per slot of each complete day."""
    tables = TableCatalog(spark, data_dir, out)
    days = sensors.sensor_days(sensors.assign_slots(tables.read("sensor_readings")))
    store = publish_split(
        days, tables.out("sensor_days"), "points IS NOT NULL", "complete", "incomplete"
    )
    log.info(
        "%d sensor days have fewer than %d slots with readings",
        store.read("incomplete").count(),
        sensors.MIN_SLOTS,
    )
    slots = store.read("complete").selectExpr(
        *DAY_KEY, "readings", "posexplode(points) AS (slot, slot_value)"
    )
    return slots.selectExpr(
        *DAY_KEY, "slot", "slot_value", "readings[slot] AS readings"
    )


def sensor_day_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten sensor days most similar to each query."""
    tables = TableCatalog(spark, data_dir)
    matches = search(
        _load_sensor_days(tables), tables.queries(), tables.criteria(), key=DAY_KEY
    )
    return matches.select("query_id", "rank", *DAY_KEY, "votes", "distance")


def subsequence_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each query against sliding windows of sensor readings, with a 15-minute step."""
    tables = TableCatalog(spark, data_dir)
    matches = sensors.subsequence_search(
        _load_sensor_days(tables), tables.queries(), tables.criteria(skip_flat=True)
    )
    return matches.select("query_id", "rank", "sensor_id", "window_start", "distance")


def correlated_sensors(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.99
) -> DataFrame:
    """Find each day's sensor pairs with a correlation of at least ``min_correlation``."""
    tables = TableCatalog(spark, data_dir)
    criteria = tables.criteria(
        CLOSE, radius=correlation_to_radius(min_correlation, LENGTH), skip_flat=True
    )
    days = materialize(_load_sensor_days(tables).select(*DAY_KEY, "points"))
    pairs = similar_pairs(days, criteria, key=["sensor_id"], within=["series_day"])
    return pairs.where(pairs.correlation >= min_correlation).selectExpr(
        "series_day",
        "sensor_id AS sensor_a",
        "other_sensor_id AS sensor_b",
        "votes",
        "correlation",
    )


def unusual_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor day by the distance to its nearest neighbour among that sensor's other days."""
    return sensors.rank_unusual_days(_load_sensor_days(TableCatalog(spark, data_dir)))


def user_activity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten users whose daily activity is most similar to each event type's daily totals."""
    events = TableCatalog(spark, data_dir).read("events")
    events = events.dropna(subset=["ts", "user_id", "event_type"]).where(
        is_finite("value")
    )
    day = "unix_date(to_date(ts))"
    days = assembly.get_period_range(events, day)
    user_series = assembly.to_series(
        assembly.sum_by_period(events, "user_id", day, "value"), days, "series_id"
    )
    event_type_series = assembly.to_series(
        assembly.sum_by_period(events, "event_type", day, "value"), days, "query_id"
    )
    matches = _fit_and_search(user_series, event_type_series, len(days))
    return matches.selectExpr(
        "query_id AS event_type", "rank", "series_id AS user_id", "votes", "distance"
    )


def part_demand_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten parts, of any brand, whose monthly demand is most similar to each brand's monthly totals."""
    tables = TableCatalog(spark, data_dir)
    items = (
        tables.read("lineitem")
        .dropna(subset=["l_partkey", "l_shipdate"])
        .where(is_finite("l_quantity"))
    )
    month = "year(l_shipdate) * 12 + month(l_shipdate)"
    months = assembly.get_period_range(items, month)
    parts = assembly.to_series(
        assembly.sum_by_period(items, "l_partkey", month, "l_quantity"),
        months,
        "series_id",
    )
    parts_with_brand = parts.join(
        tables.read("part").selectExpr("p_partkey AS series_id", "p_brand"), "series_id"
    )
    matches = _fit_and_search(
        parts,
        assembly.aggregate_series(parts_with_brand, "p_brand", "sum"),
        len(months),
    )
    return matches.selectExpr(
        "query_id AS p_brand", "rank", "series_id AS l_partkey", "votes", "distance"
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat embeddings as series and find the ten nearest to each label's centroid."""
    embeddings = (
        TableCatalog(spark, data_dir)
        .read("embeddings")
        .selectExpr("vec_id AS series_id", "embedding AS points", "label")
    )
    vectors = usable(embeddings, EMBEDDING_LENGTH).where(all_finite())
    matches = _fit_and_search(
        vectors,
        assembly.aggregate_series(vectors, "label", "avg"),
        EMBEDDING_LENGTH,
        "label",
    )
    return matches.selectExpr(
        "query_id AS query_label",
        "rank",
        "series_id AS vec_id",
        "label",
        "votes",
        "distance",
    )


def _load_sensor_days(tables: TableCatalog) -> DataFrame:
    return sensors.complete(
        sensors.sensor_days(sensors.assign_slots(tables.read("sensor_readings")))
    )


def _fit_and_search(
    series: DataFrame, queries: DataFrame, length: int, *passthrough_cols: str
) -> DataFrame:
    spec = GridSpec(length, grid_size=COARSE_BUCKETS)
    model, query_df = run_concurrently(
        series.sparkSession, [lambda: fit(series, spec), lambda: materialize(queries)]
    )
    return search(
        series, query_df, Criteria.voting(model, SIMILAR), carry=passthrough_cols
    )
