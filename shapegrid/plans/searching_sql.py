"""DuckDB reference queries for the jobs in ``plans.searching``."""

from shapegrid.plans import shared_sql as sql

SIMILARITY_SEARCH = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    sql.fit_and_vote_ctes(),
    sql.TOP_MATCHES,
    sql.RANKED_MATCHES,
)

SEARCH_INDEX = sql.build_query(sql.MATCHES, sql.TOP_MATCHES, sql.RANKED_MATCHES)

CANDIDATE_FILTER = sql.build_query(
    sql.MATCHES,
    "SELECT query_id, series_id, votes, distance FROM matches WHERE votes >= 7",
)

NESTED_RESULTS = sql.build_query(
    sql.MATCHES,
    sql.STRICT_TOP_MATCHES,
    """lists AS (
        SELECT query_id, list(struct_pack(rank, series_id, points, distance) ORDER BY rank) AS listed
        FROM found GROUP BY query_id)""",
    """SELECT query_id, points AS query_points, coalesce(len(listed), 0)::INT AS match_count,
              coalesce(listed, []) AS matches
       FROM queries LEFT JOIN lists USING (query_id)""",
)

MERGE_TOPK = sql.build_query(
    sql.MATCHES,
    sql.TOP_MATCHES,
    "SELECT query_id, rank, series_id, batch_no, distance FROM found",
)

EXACT_KNN = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    sql.GROUND_TRUTH,
    "SELECT query_id, rank, series_id, distance FROM truth",
)

RADIUS_SEARCH = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    sql.ALL_PAIRS,
    "SELECT query_id, series_id, distance, correlation FROM all_pairs WHERE distance <= 3 AND NOT either_flat",
)

FIXED_WIDTH_SEARCH = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    *(
        cte
        for table, key in (("series", "series_id"), ("queries", "query_id"))
        for cte in (
            sql.sketch_cte(f"{table}_sketches", table, key, "grid_model"),
            sql.fixed_width_bucket_cte(f"{table}_buckets", f"{table}_sketches"),
            sql.posted(f"{table}_postings", f"{table}_buckets", key),
        )
    ),
    sql.voted(),
    sql.TOP_MATCHES,
    sql.RANKED_MATCHES,
)

MULTI_PROBE_SEARCH = sql.build_query(
    sql.INDEXED_SERIES,
    sql.INDEXED_QUERIES,
    sql.ALL_PAIRS,
    """probed AS (
        SELECT query_id, series_id, count(*) AS votes FROM queries_postings q JOIN series_postings s USING (grid_id)
        WHERE abs(q.dim_1 - s.dim_1) + abs(q.dim_2 - s.dim_2) <= 1 GROUP BY ALL)""",
    sql.nearest(
        "found", "probed JOIN all_pairs USING (query_id, series_id)", "votes >= 9"
    ),
    sql.RANKED_MATCHES,
)

ANTICORRELATED_SEARCH = sql.build_query(
    sql.INDEXED_SERIES,
    sql.VALID_QUERIES,
    "mirrored AS (SELECT query_id, list_transform(points, lambda p: -p) AS points FROM usable_queries)",
    sql.normalize_cte("queries", "mirrored"),
    sql.placed("queries", "query_id"),
    sql.voted(),
    sql.nearest("found", "matches", "votes >= 3 AND NOT either_flat"),
    "SELECT query_id, rank, series_id, votes, distance, -correlation AS correlation FROM found",
)

SEARCH_AS_OF = sql.build_query(
    sql.MATCHES,
    sql.nearest(
        "found",
        "matches JOIN (SELECT query_id, asked_at FROM queries) USING (query_id)",
        "votes >= 3 AND recorded_at >= asked_at - INTERVAL 14 DAYS AND recorded_at < asked_at",
    ),
    "SELECT query_id, rank, series_id, recorded_at, distance FROM found",
)

SEARCH_BEST_PER_SOURCE = sql.build_query(
    sql.MATCHES,
    """SELECT query_id, source_id, count(*) AS candidates,
              first(series_id ORDER BY distance, series_id) AS series_id, min(distance) AS distance
       FROM matches WHERE votes >= 3 AND source_id IS NOT NULL GROUP BY query_id, source_id""",
)

THRESHOLD_RELAXATION_SEARCH = sql.build_query(
    sql.MATCHES,
    sql.ALL_PAIRS,
    """scored AS (
        SELECT query_id, series_id, distance, coalesce(votes, 0) AS votes
        FROM all_pairs LEFT JOIN matches_votes USING (query_id, series_id))""",
    """enough AS (
        SELECT query_id, needed FROM scored, range(10) n(needed)
        GROUP BY query_id, needed HAVING needed = 0 OR count(*) FILTER (votes >= needed) >= 10)""",
    "stops AS (SELECT query_id, max(needed)::INT AS min_votes FROM enough GROUP BY query_id)",
    sql.nearest("found", "scored JOIN stops USING (query_id)", "votes >= min_votes"),
    "SELECT query_id, rank, series_id, votes, distance, min_votes FROM found",
)


def _refinement_ctes(round_no: int) -> str:
    """Build the probe and match CTEs for one refinement round from the previous round's matches."""
    union_previous = (
        f"UNION ALL SELECT query_id, rank, z FROM found_{round_no - 1}"
        if round_no > 1
        else ""
    )
    return f"""shapes_{round_no} AS (
        SELECT query_id, rank, unnest(range(96)) AS pos, unnest(z) AS value
        FROM (SELECT query_id, 0 AS rank, z FROM queries WHERE NOT flat {union_previous})),
    averages_{round_no} AS (
        SELECT query_id, list(value ORDER BY pos) AS points
        FROM (SELECT query_id, pos, avg(value ORDER BY rank) AS value FROM shapes_{round_no} GROUP BY ALL)
        GROUP BY query_id),
    {sql.normalize_cte(f"probes_{round_no}", f"averages_{round_no}")},
    {sql.placed(f"probes_{round_no}", "query_id")},
    {sql.voted(f"matches_{round_no}", queries=f"probes_{round_no}")},
    {sql.nearest(f"found_{round_no}", f"matches_{round_no}", "votes >= 3 AND NOT either_flat")}"""


QUERY_REFINEMENT_SEARCH = sql.build_query(
    sql.INDEXED_SERIES,
    sql.QUERIES,
    *(_refinement_ctes(round_no) for round_no in (1, 2, 3)),
    " UNION ALL ".join(
        f"SELECT query_id, {n} AS round_no, rank, series_id, distance FROM found_{n}"
        for n in (1, 2, 3)
    ),
)

KNN_CLASSIFY = sql.build_query(
    sql.MATCHES,
    sql.LABELS,
    sql.nearest("found", "matches JOIN known_shapes USING (series_id)", "votes >= 3"),
    "tally AS (SELECT query_id, shape, count(*) AS n, min(rank) AS best FROM found GROUP BY ALL)",
    """SELECT query_id, first(shape ORDER BY n DESC, best) AS shape,
              coalesce(max(n), 0)::INT AS support, coalesce(sum(n), 0)::INT AS neighbors
       FROM queries LEFT JOIN tally USING (query_id) GROUP BY query_id""",
)

ANALOG_FORECAST = sql.build_query(
    sql.VALID_SERIES,
    sql.VALID_QUERIES,
    *(
        f"""{table}_histories AS (
            SELECT {key}, points[:72] AS points, points AS whole FROM usable_{table}
            WHERE list_filter(usable_{table}.points, lambda p: NOT isfinite(p)) = []),
        {sql.normalize_cte(table, f"{table}_histories")}"""
        for table, key in (("series", "series_id"), ("queries", "query_id"))
    ),
    sql.ALL_PAIRS,
    sql.nearest("analogues", "all_pairs", "NOT either_flat"),
    """expected AS (
        SELECT query_id, pos, avg((whole[pos + 1]::DOUBLE - mean) / stdev) AS scaled
        FROM analogues JOIN series USING (series_id), range(72, 96) p(pos) GROUP BY ALL)""",
    """SELECT query_id, pos::INT AS pos, mean + stdev * scaled AS forecast, whole[pos + 1] AS actual
       FROM expected JOIN queries USING (query_id)""",
)

BULK_FEED_SEARCH = sql.build_query(
    sql.INDEXED_SERIES,
    "feed AS (SELECT change_id AS query_id, points FROM series_changes WHERE change_kind = 'upsert')",
    sql.usable("usable_feed", "feed", "query_id"),
    sql.normalize_cte("queries", "usable_feed"),
    sql.placed("queries", "query_id"),
    sql.voted(),
    sql.STRICT_TOP_MATCHES,
    """SELECT query_id AS change_id, coalesce(rank, 0) AS rank, series_id, votes, distance
       FROM queries LEFT JOIN found USING (query_id)""",
)

REFRESH_SAVED_RESULTS = sql.build_query(
    sql.MATCHES,
    sql.TOP_MATCHES,
    sql.CHANGED_SERIES,
    sql.normalize_cte("changed", "changed_series"),
    sql.placed("changed", "series_id"),
    sql.voted("later", series="changed"),
    sql.nearest("refreshed", "later", "votes >= 3"),
    """SELECT query_id, series_id,
              CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'left'
                   WHEN a.rank != b.rank OR a.distance != b.distance THEN 'moved' ELSE 'same' END AS status,
              a.rank AS old_rank, b.rank AS new_rank, a.distance AS old_distance, b.distance AS new_distance
       FROM found a FULL JOIN refreshed b USING (query_id, series_id)""",
)
