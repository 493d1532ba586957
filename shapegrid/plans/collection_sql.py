"""DuckDB reference queries for the exact jobs in ``plans.collection``."""

from shapegrid.plans import shared_sql as sql


def _pairs(name: str, min_votes: int, condition: str) -> str:
    """Build CTEs for the ordered pairs of series with at least ``min_votes`` votes, including self-pairs."""
    return f"""{name}_votes AS (
        SELECT a.series_id AS a, b.series_id AS b, count(*) AS votes
        FROM series_postings a JOIN series_postings b USING (grid_id, dim_1, dim_2)
        GROUP BY ALL HAVING votes >= {min_votes}),
    {name} AS MATERIALIZED (
        SELECT a, b, votes, {sql.distance("x.z", "y.z")} AS distance, y.batch_no < x.batch_no AS b_is_earlier
        FROM {name}_votes JOIN series x ON x.series_id = a JOIN series y ON y.series_id = b WHERE {condition})"""


_EDGES = f"{sql.INDEXED_SERIES}, {_pairs('links', 12, 'a != b AND NOT x.flat AND NOT y.flat AND distance <= 1')}"

SELF_SEARCH = sql.build_query(
    sql.INDEXED_SERIES,
    _pairs("pairs", 9, "true"),
    sql.nearest("found", "pairs", key="b", per="a"),
    "SELECT a AS query_id, rank, b AS series_id, votes, distance FROM found",
)

NEAR_DUPLICATE_PAIRS = sql.build_query(
    _EDGES,
    "SELECT a AS series_a, b AS series_b, votes, distance FROM links WHERE a < b",
)

SIGNATURE_GROUPS = sql.build_query(
    sql.INDEXED_SERIES,
    sql.SIGNATURES,
    "firsts AS (SELECT *, min(series_id) OVER (PARTITION BY signature) AS first_series_id FROM signatures)",
    f"""SELECT signature, count(*) AS members, count(*) FILTER (own.flat) AS flat_members, first_series_id,
               max({sql.distance("own.z", "lowest.z")}) AS max_distance
        FROM firsts JOIN series own USING (series_id) JOIN series lowest ON lowest.series_id = first_series_id
        GROUP BY signature, first_series_id HAVING count(*) > 1""",
)

DELIVERY_OVERLAP = sql.build_query(
    _EDGES,
    """SELECT series_id, batch_no, count(b) AS earlier_copies, first(b ORDER BY distance, b) AS earlier_id,
              min(distance) AS distance
       FROM series LEFT JOIN (SELECT * FROM links WHERE b_is_earlier) ON a = series_id
       WHERE NOT flat GROUP BY series_id, batch_no""",
)

SIMILARITY_COMPONENTS = sql.build_query(
    _EDGES,
    """reachable(series_id, start) AS (
        SELECT series_id, series_id FROM series
        WHERE NOT flat AND series_id NOT IN (SELECT a FROM links WHERE b < a)
        UNION SELECT b, start FROM reachable JOIN links ON a = series_id)""",
    "named AS (SELECT series_id, min(start) AS family_id FROM reachable GROUP BY series_id)",
    "SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM named",
)

PROPAGATE_LABELS = sql.build_query(
    _EDGES,
    sql.LABELS,
    """reached(node, origin_id, hops) USING KEY (node) AS (
        SELECT series_id, series_id, 0 FROM known_shapes
        UNION ALL
        SELECT b, min(origin_id), min(hops) + 1 FROM reached JOIN links ON a = node
        WHERE b NOT IN (SELECT node FROM recurring.reached) GROUP BY b)""",
    """SELECT series.series_id, shape, origin_id, hops
       FROM series LEFT JOIN reached ON node = series.series_id LEFT JOIN known_shapes k ON k.series_id = origin_id
       WHERE NOT flat""",
)

DISCORD_SERIES = sql.build_query(
    sql.SERIES,
    f"""closest AS (
        SELECT a.series_id, min({{'distance': {sql.distance("a.z", "b.z")}, 'id': b.series_id}}) AS best
        FROM series a, series b WHERE a.series_id != b.series_id AND NOT a.flat AND NOT b.flat GROUP BY a.series_id)""",
    """SELECT row_number() OVER (ORDER BY best.distance DESC, series_id)::INT AS rank, series_id,
              best.id AS neighbor_id, best.distance AS distance
       FROM closest QUALIFY rank <= 10""",
)
