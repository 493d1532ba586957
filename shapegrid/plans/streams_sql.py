"""DuckDB SQL for the expected output of the ``plans.streams`` jobs after their streams terminate."""

from shapegrid.plans import shared_sql as sql
from shapegrid.plans.files_sql import parsed_lines_cte
from shapegrid.plans.measurements_sql import DAY, DAY_MATCHES, sensor_days

STREAM_TEXT_INGEST = sql.build_query(
    parsed_lines_cte("typed", "series_lines"),
    """SELECT file_name, count(*) AS line_count, count(bad_line) AS malformed,
              count(*) FILTER (len(points) != 96) AS wrong_length, count(*) FILTER (len(points) = 96) AS loaded
       FROM typed GROUP BY file_name""",
)

STREAM_INDEX_APPEND = sql.build_query(sql.INDEXED_SERIES, sql.ALL_POSTINGS)

STREAM_INDEX_CHANGES = sql.build_query(
    sql.VALID_SERIES,
    sql.CHANGED_SERIES,
    sql.normalize_cte("series", "changed_series"),
    sql.placed("series", "series_id"),
    sql.SIGNATURES,
    "SELECT series_id, signature, change_id FROM signatures JOIN series USING (series_id)",
)

STREAM_QUERY_ANSWERS = sql.build_query(sql.MATCHES, sql.TOP_MATCHES, sql.WITH_UNMATCHED)

STREAM_STANDING_TOPK = sql.build_query(
    sql.MATCHES,
    sql.TOP_MATCHES,
    "SELECT query_id, rank, series_id, batch_no, distance FROM found",
)

STREAM_EXPIRING_WATCHES = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, series_id, recorded_at, distance
       FROM matches JOIN (SELECT query_id, asked_at FROM queries) USING (query_id)
       WHERE votes >= 3 AND distance <= 4 AND NOT either_flat
         AND recorded_at >= asked_at AND recorded_at < asked_at + INTERVAL 7 DAYS""",
)

STREAM_DAILY_SERIES = sql.build_query(
    sensor_days("NOT is_late"),
    f"""tallies AS (
        SELECT {DAY}, count(*) FILTER (NOT is_late) AS timely, count(*) FILTER (is_late) AS late,
               (count(DISTINCT slot) FILTER (NOT is_late))::INT AS slots
        FROM clean_readings GROUP BY ALL)""",
    f"SELECT tallies.*, mean, if(stdev <= 1e-6, 0, stdev) AS stdev FROM tallies LEFT JOIN series USING ({DAY})",
)

STREAM_SENSOR_ALERTS = sql.build_query(
    sensor_days("NOT is_late"),
    DAY_MATCHES,
    f"SELECT query_id, {DAY}, votes, distance FROM matches WHERE votes >= 3 AND distance <= 4 AND NOT either_flat",
)
