"""DuckDB reference queries for the jobs in ``plans.indexing``."""

from shapegrid.plans import shared_sql as sql

_MODEL_POSTINGS = sql.placed("series", "series_id", "model")

BUILD_INDEX = sql.build_query(
    sql.SERIES,
    sql.seeded_matrix_cte(),
    sql.fitted("model", "series"),
    _MODEL_POSTINGS,
    sql.ALL_POSTINGS,
)

WRITE_POSTINGS = sql.build_query(sql.INDEXED_SERIES, sql.ALL_POSTINGS)

RESUME_INDEX_BUILD = sql.build_query(
    sql.SERIES,
    sql.fitted("model", "series", "grid_model"),
    _MODEL_POSTINGS,
    sql.ALL_POSTINGS,
)

APPEND_TO_INDEX = sql.build_query(
    sql.SERIES,
    "first_batch AS (SELECT * FROM series WHERE batch_no = (SELECT min(batch_no) FROM series))",
    sql.seeded_matrix_cte(),
    sql.fitted("model", "first_batch"),
    _MODEL_POSTINGS,
    "SELECT series_id, grid_id, dim_1, dim_2, batch_no FROM series_postings JOIN series USING (series_id)",
)

_CELLS = """cells AS (
    SELECT grid_id, dim_1, dim_2, count(*) AS postings,
           min(series_id) AS first_series_id, max(series_id) AS last_series_id
    FROM series_postings GROUP BY ALL)"""

OPTIMIZE_INDEX = sql.build_query(sql.INDEXED_SERIES, _CELLS, "SELECT * FROM cells")

CELL_OCCUPANCY = sql.build_query(
    sql.INDEXED_SERIES,
    _CELLS,
    """shares AS (
        SELECT *, postings / sum(postings) OVER (PARTITION BY grid_id) AS share,
               row_number() OVER (PARTITION BY grid_id ORDER BY postings DESC, dim_1, dim_2) AS place
        FROM cells)""",
    """SELECT grid_id, sum(postings)::BIGINT AS postings, count(*)::INT AS used_cells,
              arg_min(dim_1, place) AS top_dim_1, arg_min(dim_2, place) AS top_dim_2,
              max(postings) AS top_postings, sum(share * share) AS collision_chance
       FROM shares GROUP BY grid_id""",
)

BUCKET_DRIFT = sql.build_query(
    sql.INDEXED_SERIES,
    """counted AS (
        SELECT batch_no, component, bucket, count(*) AS n
        FROM series_buckets JOIN series USING (series_id) GROUP BY ALL)""",
    """every_bucket AS (
        SELECT batch_no, component, bucket, coalesce(n, 0) AS n, sum(n) OVER (PARTITION BY batch_no, component) AS size
        FROM (SELECT DISTINCT batch_no, component FROM counted) CROSS JOIN range(8) b(bucket)
        LEFT JOIN counted USING (batch_no, component, bucket))""",
    """SELECT batch_no, component, sum(n)::BIGINT AS series_count, sum(abs(n / size - 1 / 8)) / 2 AS drift,
              first(bucket ORDER BY n DESC, bucket)::INT AS fullest_bucket
       FROM every_bucket GROUP BY ALL""",
)

_CURRENT = f"{sql.CHANGED_SERIES}, {sql.normalize_cte('latest', 'changed_series')}, {sql.placed('latest', 'series_id')}"

UPSERT_INDEX = sql.build_query(
    sql.VALID_SERIES, _CURRENT, "SELECT * FROM latest_postings"
)

AUDIT_INDEX = sql.build_query(
    sql.INDEXED_SERIES,
    _CURRENT,
    """SELECT series_id,
              CASE WHEN stored.dim_1 IS NULL THEN 'missing'
                   WHEN due.dim_1 IS NULL THEN 'orphan' ELSE 'stale' END AS problem,
              count(*)::INT AS wrong_grids
       FROM series_postings stored FULL JOIN latest_postings due USING (series_id, grid_id)
       WHERE stored.dim_1 IS DISTINCT FROM due.dim_1 OR stored.dim_2 IS DISTINCT FROM due.dim_2
       GROUP BY ALL""",
)

REFIT_INDEX = sql.build_query(
    sql.INDEXED_SERIES,
    sql.fitted("refitted", "series", "grid_model", sample="true"),
    """model AS (
        SELECT component, old.bounds AS old_bounds, coalesce(refitted.bounds, old.bounds) AS bounds
        FROM grid_model old LEFT JOIN refitted USING (component))""",
    sql.bucket_cte("new_buckets", "series_sketches", "model"),
    "before AS (SELECT component, bucket, count(*) AS n FROM series_buckets GROUP BY ALL)",
    "afterwards AS (SELECT component, bucket, count(*) AS n FROM new_buckets GROUP BY ALL)",
    """SELECT component::INT AS component, bucket::INT AS bucket,
              old_bounds[bucket + 1] AS old_bound, bounds[bucket + 1] AS new_bound,
              coalesce(before.n, 0) AS old_count, coalesce(afterwards.n, 0) AS new_count
       FROM model CROSS JOIN range(8) b(bucket)
       LEFT JOIN before USING (component, bucket) LEFT JOIN afterwards USING (component, bucket)""",
)

STAGED_ENTRY_POINT = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    "first_load AS (SELECT * FROM series WHERE batch_no <= 4)",
    sql.fit_and_vote_ctes(fit_on="first_load"),
    sql.nearest("similar_matches", "matches", "votes >= 3"),
    sql.nearest("close_matches", "matches", "votes >= 9"),
    """SELECT 1 AS run_no, true AS built, true AS optimized, false AS searched,
              (SELECT count(*) FROM first_load) AS indexed_series, 0::BIGINT AS result_rows
       UNION ALL SELECT 2, true, false, false, (SELECT count(*) FROM series), 0
       UNION ALL SELECT 3, false, true, false, (SELECT count(*) FROM series), 0
       UNION ALL SELECT 4, false, false, true, (SELECT count(*) FROM series), (SELECT count(*) FROM similar_matches)
       UNION ALL SELECT 5, false, false, true, (SELECT count(*) FROM series), (SELECT count(*) FROM close_matches)""",
)
