"""DuckDB reference queries for the exact jobs in ``plans.evaluation``."""

from itertools import product

from shapegrid.plans import shared_sql as sql

_PAIRS = "pairs AS (SELECT DISTINCT * FROM series_pairs WHERE left_id IS NOT NULL AND right_id IS NOT NULL)"
_SCORED = f"""scored AS (
    SELECT left_id, right_id, l.flat OR r.flat AS either_flat, {sql.distance("l.z", "r.z")} AS distance
    FROM pairs JOIN series l ON l.series_id = left_id JOIN series r ON r.series_id = right_id)"""

ZNORM_DISTANCE = sql.build_query(
    sql.SERIES,
    _PAIRS,
    _SCORED,
    "SELECT left_id, right_id, distance FROM pairs LEFT JOIN scored USING (left_id, right_id)",
)

SKETCH_DISTORTION = sql.build_query(
    sql.INDEXED_SERIES,
    _PAIRS,
    _SCORED,
    """per_grid AS (
        SELECT left_id, right_id, distance, sum(pow(l.value - r.value, 2)) AS gap, bool_and(l.bucket = r.bucket) AS vote
        FROM scored JOIN series_buckets l ON l.series_id = left_id
        JOIN series_buckets r ON r.series_id = right_id AND r.component = l.component
        WHERE NOT either_flat AND distance > 0 GROUP BY left_id, right_id, distance, l.component // 2)""",
    """per_pair AS (
        SELECT floor(distance)::INT AS band, sqrt(sum(gap) / 30) / distance AS ratio, count(*) FILTER (vote) AS votes
        FROM per_grid GROUP BY left_id, right_id, distance)""",
    """SELECT band, count(*) AS pairs, avg(ratio) AS mean_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
              avg(votes) AS mean_votes
       FROM per_pair GROUP BY band""",
)

SEARCH_RECALL = sql.build_query(
    sql.MATCHES,
    sql.TOP_MATCHES,
    sql.GROUND_TRUTH,
    """compared AS (
        SELECT query_id, found.rank AS found_rank, truth.rank AS true_rank
        FROM found FULL JOIN truth USING (query_id, series_id))""",
    """SELECT query_id, count(found_rank)::INT AS returned, count(found_rank + true_rank)::INT AS hits,
              hits / nullif(count(true_rank), 0) AS recall,
              count(found_rank) FILTER (true_rank = 1) > 0 AS nearest_found
       FROM queries LEFT JOIN compared USING (query_id) GROUP BY query_id""",
)

_TRUTH_JOIN = "LEFT JOIN (SELECT query_id, series_id, rank FROM truth) USING (query_id, series_id)"
_RECALL = "count(rank) / nullif((SELECT count(*) FROM truth), 0) AS recall"

THRESHOLD_SWEEP = sql.build_query(
    sql.MATCHES,
    sql.GROUND_TRUTH,
    f"marked AS (SELECT * FROM matches_votes {_TRUTH_JOIN})",
    f"""SELECT needed::INT AS min_votes, count(votes) AS candidate_pairs, count(DISTINCT query_id) AS answered_queries,
               count(votes) / nullif((SELECT count(*) FROM all_pairs), 0) AS candidate_fraction, {_RECALL}
        FROM range(1, 16) n(needed) LEFT JOIN marked ON votes >= needed GROUP BY needed""",
)


def _variant_sql(sketch_size: int, grid_dim: int, grid_size: int) -> str:
    num_grids = sketch_size // grid_dim
    cell_cols = ", ".join(f"dim_{axis + 1}" for axis in range(grid_dim))
    return f"""SELECT {sketch_size} AS sketch_size, {grid_dim} AS grid_dim, {grid_size} AS grid_size,
                      {num_grids // 5} AS min_votes, count(*) AS candidate_pairs, {_RECALL}
    FROM (SELECT query_id, series_id
          FROM queries_{grid_size}_{grid_dim} JOIN series_{grid_size}_{grid_dim} USING (grid_id, {cell_cols})
          WHERE grid_id < {num_grids} GROUP BY ALL HAVING count(*) >= {num_grids // 5}) {_TRUTH_JOIN}"""


_SIDES = (("series", "series_id"), ("queries", "query_id"))
_SKETCH_SIZES = (30, 60)
_GRID_DIMS = (2, 3)
_GRID_SIZES = (2, 4, 8)

GRID_PARAMETER_SWEEP = sql.build_query(
    sql.SERIES,
    sql.QUERIES,
    sql.GROUND_TRUTH,
    sql.seeded_matrix_cte(60),
    *(sql.sketch_cte(f"{side}_sketches", side, key, "matrix") for side, key in _SIDES),
    *(sql.fitted(f"model_{size}", "series", grid_size=size) for size in _GRID_SIZES),
    *(
        sql.bucket_cte(f"{side}_{size}", f"{side}_sketches", f"model_{size}", size)
        for (side, _), size in product(_SIDES, _GRID_SIZES)
    ),
    *(
        sql.posted(f"{side}_{size}_{dim}", f"{side}_{size}", key, dim)
        for (side, key), size, dim in product(_SIDES, _GRID_SIZES, _GRID_DIMS)
    ),
    " UNION ALL ".join(
        _variant_sql(*params)
        for params in product(_SKETCH_SIZES, _GRID_DIMS, _GRID_SIZES)
    ),
)
