"""DuckDB reference queries for the jobs in ``plans.measurements``."""

from shapegrid.plans import shared_sql as sql

DAY = "sensor_id, series_day"

READINGS = """clean_readings AS (
    SELECT DISTINCT *, measured_at::DATE AS series_day, hour(measured_at) * 4 + minute(measured_at) // 15 AS slot,
           received_at > measured_at + INTERVAL 24 HOURS AS is_late
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(reading))"""


def sensor_days(condition: str = "true") -> str:
    """Build the ``day_slots`` and normalised ``series`` CTEs for complete days of readings matching ``condition``."""
    return f"""{READINGS},
    averages AS (
        SELECT {DAY}, slot, avg(reading::DOUBLE) AS value, count(*) AS readings
        FROM clean_readings WHERE {condition} GROUP BY ALL),
    around AS (
        SELECT {DAY}, slot, value, coalesce(readings, 0) AS readings,
               max(if(value IS NULL, NULL, {{'slot': slot, 'value': value}}))
                   OVER (PARTITION BY {DAY} ORDER BY slot) AS lo,
               min(if(value IS NULL, NULL, {{'slot': slot, 'value': value}}))
                   OVER (PARTITION BY {DAY} ORDER BY slot DESC) AS hi
        FROM (SELECT {DAY} FROM averages GROUP BY ALL HAVING count(*) >= 80) CROSS JOIN range(96) s(slot)
        LEFT JOIN averages USING ({DAY}, slot)),
    day_slots AS (
        SELECT {DAY}, slot::INT AS slot,
               coalesce(value, lo.value + (hi.value - lo.value) * (slot - lo.slot) / (hi.slot - lo.slot),
                        lo.value, hi.value) AS slot_value,
               readings
        FROM around),
    day_points AS (SELECT {DAY}, list(slot_value ORDER BY slot) AS points FROM day_slots GROUP BY ALL),
    {sql.normalize_cte("series", "day_points")}"""


DAY_MATCHES = (
    f"{sql.placed('series', DAY)}, {sql.INDEXED_QUERIES}, {sql.voted(key=DAY)}"
)

ASSEMBLE_DAILY_SERIES = sql.build_query(sensor_days(), "SELECT * FROM day_slots")

SENSOR_DAY_SEARCH = sql.build_query(
    sensor_days(),
    DAY_MATCHES,
    sql.nearest("found", "matches", "votes >= 3", key=DAY),
    f"SELECT query_id, rank, {DAY}, votes, distance FROM found",
)

SUBSEQUENCE_SEARCH = sql.build_query(
    sensor_days(),
    """cuts AS (
        SELECT today.sensor_id, today.series_day + to_minutes(15 * start) AS window_start,
               list_concat(today.points[start + 1:], tomorrow.points[:start]) AS points
        FROM day_points today CROSS JOIN range(96) s(start)
        LEFT JOIN day_points tomorrow
            ON tomorrow.sensor_id = today.sensor_id AND tomorrow.series_day = today.series_day + 1
        WHERE start = 0 OR tomorrow.points IS NOT NULL)""",
    sql.normalize_cte("stretches", "cuts"),
    sql.placed("stretches", "sensor_id, window_start"),
    sql.INDEXED_QUERIES,
    sql.voted(series="stretches", key="sensor_id, window_start"),
    """kept AS (
        SELECT query_id, sensor_id, window_start, distance FROM matches WHERE votes >= 3 AND NOT either_flat
        QUALIFY row_number() OVER (PARTITION BY query_id, sensor_id ORDER BY distance, window_start) = 1)""",
    sql.nearest("found", "kept", key="sensor_id"),
    "SELECT query_id, rank, sensor_id, window_start, distance FROM found",
)

CORRELATED_SENSORS = sql.build_query(
    sensor_days(),
    sql.placed("series", DAY),
    """together AS (
        SELECT series_day, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS votes
        FROM series_postings a JOIN series_postings b USING (series_day, grid_id, dim_1, dim_2)
        WHERE a.sensor_id < b.sensor_id GROUP BY ALL HAVING votes >= 9)""",
    """SELECT t.*, list_dot_product(a.z, b.z) / 96 AS correlation
       FROM together t JOIN series a ON a.series_day = t.series_day AND a.sensor_id = sensor_a
       JOIN series b ON b.series_day = t.series_day AND b.sensor_id = sensor_b
       WHERE correlation >= 0.99""",
)

UNUSUAL_SENSOR_DAYS = sql.build_query(
    sensor_days(),
    f"""closest AS (
        SELECT sensor_id, a.series_day, b.series_day AS nearest_day, {sql.distance("a.z", "b.z")} AS distance
        FROM series a JOIN series b USING (sensor_id) WHERE a.series_day != b.series_day AND NOT a.flat AND NOT b.flat
        QUALIFY row_number() OVER (PARTITION BY sensor_id, a.series_day ORDER BY distance, b.series_day) = 1)""",
    "SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY distance DESC, series_day)::INT AS rank FROM closest",
)


def _period_sums_ctes(name: str, key: str) -> str:
    """Build CTEs that sum ``facts`` by ``key`` and period, zero-fill the full period range, and normalise."""
    return f"""{name}_sums AS (
        SELECT {key}, period, sum(value) AS total FROM facts WHERE {key} IS NOT NULL GROUP BY ALL),
    {name}_points AS (
        SELECT {key}, list(coalesce(total, 0) ORDER BY period) AS points
        FROM (SELECT DISTINCT {key} FROM {name}_sums)
        CROSS JOIN (SELECT unnest(generate_series(min(period), max(period))) AS period FROM facts)
        LEFT JOIN {name}_sums USING ({key}, period) GROUP BY {key}),
    {sql.normalize_cte(name, f"{name}_points")}"""


_SEARCH_FACTS = ",\n".join(
    [
        _period_sums_ctes("series", "series_id"),
        _period_sums_ctes("queries", "query_id"),
        sql.fit_and_vote_ctes(4),
        sql.TOP_MATCHES,
    ]
)

USER_ACTIVITY_SEARCH = sql.build_query(
    """facts AS (
        SELECT user_id AS series_id, event_type AS query_id, ts::DATE - DATE '1970-01-01' AS period, value FROM events
        WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND isfinite(value))""",
    _SEARCH_FACTS,
    "SELECT query_id AS event_type, rank, series_id AS user_id, votes, distance FROM found",
)

PART_DEMAND_SEARCH = sql.build_query(
    """facts AS (
        SELECT l_partkey AS series_id, p_brand AS query_id, year(l_shipdate) * 12 + month(l_shipdate) AS period,
               l_quantity AS value
        FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
        WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity))""",
    _SEARCH_FACTS,
    "SELECT query_id AS p_brand, rank, series_id AS l_partkey, votes, distance FROM found",
)

EMBEDDING_SEARCH = sql.build_query(
    """vectors AS (
        SELECT vec_id AS series_id, embedding AS points, label FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64)""",
    """entries AS (
        SELECT label AS query_id, unnest(range(64)) AS pos, unnest(points)::DOUBLE AS value
        FROM vectors WHERE label IS NOT NULL)""",
    """averages AS (
        SELECT query_id, list(value ORDER BY pos) AS points
        FROM (SELECT query_id, pos, avg(value) AS value FROM entries GROUP BY ALL) GROUP BY query_id)""",
    sql.normalize_cte("series", "vectors"),
    sql.normalize_cte("queries", "averages"),
    sql.fit_and_vote_ctes(4),
    sql.TOP_MATCHES,
    "SELECT query_id AS query_label, rank, series_id AS vec_id, label, votes, distance FROM found",
)
