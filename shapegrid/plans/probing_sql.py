"""DuckDB reference queries for the jobs in ``plans.probing``."""

from shapegrid.plans import shared_sql as sql

CELL_COLLISION_JOIN = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, grid_id, dim_1, dim_2, count(*) AS collisions
       FROM queries_postings JOIN series_postings USING (grid_id, dim_1, dim_2) GROUP BY ALL""",
)

VOTE_COUNT = sql.build_query(
    sql.MATCHES, "SELECT query_id, series_id, votes, grid_mask FROM matches_votes"
)

QUERIES_PER_CANDIDATE = sql.build_query(
    sql.MATCHES,
    """SELECT series_id, count(*)::INT AS query_count, list(query_id ORDER BY query_id) AS query_ids
       FROM matches_votes WHERE votes >= 3 GROUP BY series_id""",
)

FETCH_CANDIDATES = sql.build_query(
    sql.MATCHES,
    "SELECT query_id, series_id, votes, points FROM matches WHERE votes >= 9",
)

ATTACH_QUERIES = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, series_id, votes, points AS query_points
       FROM matches_votes JOIN queries USING (query_id) WHERE votes >= 9""",
)

TOPK_PER_QUERY = sql.build_query(sql.MATCHES, sql.TOP_MATCHES, sql.RANKED_MATCHES)

KEEP_UNMATCHED_QUERIES = sql.build_query(
    sql.MATCHES, sql.STRICT_TOP_MATCHES, sql.WITH_UNMATCHED
)

SEARCH_STATS = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, count(series_id) AS candidates, coalesce(max(votes), 0) AS max_votes,
              count(series_id) / greatest((SELECT count(*) FROM series), 1) AS collection_fraction
       FROM queries LEFT JOIN (SELECT * FROM matches_votes WHERE votes >= 3) USING (query_id) GROUP BY query_id""",
)

LOOKUP_SINGLE_QUERY = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, series_id, votes FROM matches_votes
       WHERE votes >= 3 AND query_id = (SELECT min(query_id) FROM queries)""",
)

UNION_SHARDS = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, series_id, votes, coalesce((source_id % 4 + 4) % 4, 0)::INT AS shard_no
       FROM matches WHERE votes >= 3""",
)

POSTINGS_JDBC = sql.build_query(
    sql.MATCHES, "SELECT query_id, series_id, votes FROM matches_votes WHERE votes >= 3"
)

SEARCH_EXTERNAL_COLLECTION = sql.build_query(
    sql.MATCHES,
    sql.CHANGED_SERIES,
    sql.normalize_cte("changed", "changed_series"),
    f"""checked AS (
        SELECT query_id, series_id, votes, {sql.distance("q.z", "s.z")} AS distance
        FROM matches_votes JOIN queries q USING (query_id) LEFT JOIN changed s USING (series_id) WHERE votes >= 9)""",
    "counts AS (SELECT query_id, count(*) AS candidates, count(distance) AS measured FROM checked GROUP BY ALL)",
    sql.nearest("found", "checked", "distance IS NOT NULL"),
    """SELECT query_id, coalesce(rank, 0) AS rank, series_id, votes, distance,
              coalesce(candidates, 0) AS candidates, coalesce(measured, 0) AS measured
       FROM queries LEFT JOIN found USING (query_id) LEFT JOIN counts USING (query_id)""",
)

PROBE_OPTIMIZED_INDEX = sql.build_query(
    sql.MATCHES,
    sql.TOP_MATCHES,
    "weeks AS (SELECT query_id, date_trunc('week', asked_at)::DATE AS asked_week FROM queries)",
    "cells AS (SELECT DISTINCT asked_week, grid_id, dim_1, dim_2 FROM queries_postings JOIN weeks USING (query_id))",
    """batches AS (
        SELECT asked_week AS week, count(series_id) AS batch_postings
        FROM cells LEFT JOIN series_postings USING (grid_id, dim_1, dim_2) GROUP BY asked_week)""",
    """SELECT query_id, coalesce(rank, 0) AS rank, series_id, votes, distance, asked_week, batch_postings
       FROM weeks JOIN batches ON asked_week IS NOT DISTINCT FROM week LEFT JOIN found USING (query_id)""",
)

SYNC_DATABASE_SHARDS = sql.build_query(
    sql.INDEXED_SERIES,
    sql.CHANGED_SERIES,
    sql.normalize_cte("changed", "changed_series"),
    sql.placed("changed", "series_id"),
    "refitted AS (SELECT * FROM changed)",
    sql.fitted("model", "refitted", matrix="grid_model", sample="true"),
    sql.placed("refitted", "series_id", "model"),
    """appends AS (
        SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS step_no
        FROM (SELECT DISTINCT batch_no FROM usable_series))""",
    """steps AS (
        SELECT step_no, 'append' AS step_kind FROM appends
        UNION ALL SELECT (SELECT count(*) FROM appends) + n, kind
        FROM (VALUES (1, 'merge'), (2, 'retry'), (3, 'refit')) later(n, kind))""",
    """held AS (
        SELECT step_no, p.* FROM series_postings p JOIN usable_series s USING (series_id)
        JOIN appends ON s.batch_no <= appends.batch_no
        UNION ALL SELECT step_no, p.* FROM changed_postings p, steps WHERE step_kind IN ('merge', 'retry')
        UNION ALL SELECT step_no, p.* FROM refitted_postings p, steps WHERE step_kind = 'refit')""",
    """compared AS (
        SELECT * FROM (SELECT *, true AS is_in FROM held)
        FULL JOIN (SELECT * REPLACE (step_no + 1 AS step_no), true AS was_in FROM held)
        USING (step_no, series_id, grid_id, dim_1, dim_2))""",
    """SELECT step_no::INT AS step_no, step_kind, grid_id, dim_1, dim_2, count(is_in) AS postings,
              count(*) - count(was_in) AS added, count(*) - count(is_in) AS removed
       FROM compared JOIN steps USING (step_no) GROUP BY ALL""",
)
