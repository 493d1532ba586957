"""DuckDB reference queries for the jobs in ``plans.preparation``."""

from shapegrid.plans import shared_sql as sql

_STATS = f"""once AS (
    SELECT series_id, any_value(points) AS points, count(*) AS copies FROM time_series GROUP BY series_id),
whole AS MATERIALIZED (SELECT * FROM once WHERE len(points) > 0 AND list_count(points) = len(points)),
{sql.normalize_cte("measured", "whole")},
stats AS (
    SELECT once.*, len(once.points)::INT AS point_count, mean, stdev FROM once LEFT JOIN measured USING (series_id))"""

SERIES_STATS = sql.build_query(
    _STATS, "SELECT series_id, point_count, mean, stdev FROM stats"
)

VALIDATE_SERIES = sql.build_query(
    _STATS,
    """SELECT series_id, copies, point_count,
        CASE WHEN points IS NULL THEN 'missing'
             WHEN point_count != 96 THEN 'wrong_length'
             WHEN list_count(points) < 96 THEN 'null_point'
             WHEN len(list_filter(points, lambda p: NOT isfinite(p))) > 0 THEN 'not_finite'
             WHEN stdev <= 1e-6 THEN 'flat'
             ELSE 'ok' END AS status,
        status IN ('ok', 'flat', 'not_finite') AS accepted
    FROM stats""",
)

ZNORMALIZE = sql.build_query(
    sql.SERIES,
    "SELECT series_id, unnest(range(96))::INT AS pos, unnest(z) AS z FROM series",
)

RANDOM_MATRIX = sql.build_query(
    """usual AS (
        SELECT len(points) AS length FROM time_series WHERE len(points) > 0
        GROUP BY length ORDER BY count(DISTINCT series_id) DESC, length LIMIT 1)""",
    """places AS (
        SELECT component::INT AS component, unnest(range(length))::INT AS pos FROM usual, range(30) c(component))""",
    f"SELECT component, pos, {sql.SIGN} AS weight FROM places",
)

SAMPLE_SERIES = sql.build_query(
    sql.VALID_SERIES,
    f"SELECT series_id, batch_no FROM usable_series WHERE {sql.IN_SAMPLE}",
)

FIT_BREAKPOINTS = sql.build_query(
    sql.SERIES,
    sql.seeded_matrix_cte(),
    sql.fitted("model", "series"),
    "SELECT component::INT AS component, unnest(range(8))::INT AS bucket, unnest(bounds) AS upper_bound FROM model",
)

MODEL_SAVE_LOAD = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    sql.fit_and_vote_ctes(),
    "SELECT query_id, grid_id, dim_1, dim_2 FROM queries_postings",
)

SKETCH_PROJECT = sql.build_query(
    sql.INDEXED_SERIES,
    "SELECT series_id, component, value AS sketch_value FROM series_sketches",
)

QUANTIZE_EQUIDEPTH = sql.build_query(
    sql.INDEXED_SERIES, sql.SIGNATURES, "SELECT * FROM signatures"
)

QUANTIZE_FIXED_WIDTH = sql.build_query(
    sql.INDEXED_SERIES,
    sql.fixed_width_bucket_cte("cells", "series_sketches"),
    "SELECT series_id, component, bucket AS cell FROM cells",
)

GRID_POSTINGS = sql.build_query(sql.INDEXED_SERIES, sql.ALL_POSTINGS)
