"""Shared SQL fragments for the DuckDB reference queries. Most define one or more CTEs for a WITH clause."""

from __future__ import annotations


def build_query(*fragments: str) -> str:
    """Build a query from CTE definitions followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(fragments[:-1]) + "\n" + fragments[-1]


def usable(name: str, table: str, key: str) -> str:
    return f"""{name} AS (
        SELECT * FROM {table} WHERE len(points) = 96 AND list_count(points) = 96
        QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"""


def total(values: str) -> str:
    """Return a SQL expression that sums a list from left to right."""
    return f"list_reduce({values}, lambda so_far, x: so_far + x)"


def normalize_cte(name: str, source: str) -> str:
    """Build CTEs that z-normalise ``source``, adding ``mean``, ``stdev``, ``flat`` and ``z`` columns."""
    squared_deviations = (
        "list_transform(points::DOUBLE[], lambda p: (p - mean) * (p - mean))"
    )
    return f"""{name}_mean AS (SELECT *, {total("points::DOUBLE[]")} / len(points) AS mean FROM {source}),
    {name}_stdev AS (SELECT *, pow({total(squared_deviations)} / len(points), 0.5) AS stdev FROM {name}_mean),
    {name}_flat AS (SELECT *, NOT (isfinite(stdev) AND stdev > 1e-6) AS flat FROM {name}_stdev),
    {name} AS MATERIALIZED (
        SELECT *, list_transform(points::DOUBLE[], lambda p: if(flat, 0, (p - mean) / stdev)) AS z FROM {name}_flat)"""


def sketch_cte(name: str, source: str, key: str, matrix: str) -> str:
    return f"""{name} AS (
        SELECT {key}, component::INT AS component, list_dot_product(z, weights) AS value FROM {source}, {matrix})"""


def bucket_cte(name: str, sketches: str, model: str, grid_size: int = 8) -> str:
    return f"""{name} AS (
        SELECT s.*, least(len(list_filter(bounds, lambda b: b < value)), {grid_size - 1})::INT AS bucket
        FROM {sketches} s JOIN {model} USING (component))"""


def fixed_width_bucket_cte(name: str, sketches: str) -> str:
    return f"{name} AS (SELECT *, trunc(value / 2)::INT - (value < 0)::INT AS bucket FROM {sketches})"


def posted(name: str, buckets: str, key: str, grid_dim: int = 2) -> str:
    dim_columns = ", ".join(
        f"max(bucket) FILTER (component % {grid_dim} = {axis}) AS dim_{axis + 1}"
        for axis in range(grid_dim)
    )
    return f"""{name} AS MATERIALIZED (
        SELECT {key}, component // {grid_dim} AS grid_id, {dim_columns} FROM {buckets} GROUP BY ALL)"""


def placed(source: str, key: str, model: str = "grid_model", grid_size: int = 8) -> str:
    """Build the ``<source>_sketches``, ``<source>_buckets`` and ``<source>_postings`` CTEs from normalised rows."""
    return ",\n".join(
        [
            sketch_cte(f"{source}_sketches", source, key, model),
            bucket_cte(f"{source}_buckets", f"{source}_sketches", model, grid_size),
            posted(f"{source}_postings", f"{source}_buckets", key),
        ]
    )


IN_SAMPLE = "('0x' || md5('42:s:' || series_id)[:8])::BIGINT < 0.1 * 4294967296"
SIGN = "if(md5('42:' || component || ':' || pos)[1] IN ('8', '9', 'a', 'b', 'c', 'd', 'e', 'f'), 1, -1)"


def fitted(
    name: str,
    source: str,
    matrix: str = "matrix",
    grid_size: int = 8,
    sample: str = IN_SAMPLE,
) -> str:
    """Build CTEs for model ``name``, with weights from ``matrix`` and bounds fitted on the normalised ``source``."""
    return f"""{name}_sample AS (
        SELECT * FROM {source} WHERE {sample} OR (SELECT count(*) FROM {source} WHERE {sample}) < {grid_size}),
    {name}_kept AS (
        SELECT *, count(*) OVER () // {grid_size} AS share FROM {name}_sample
        QUALIFY row_number() OVER (ORDER BY series_id) <= share * {grid_size}),
    {sketch_cte(f"{name}_values", f"{name}_kept", "share", matrix)},
    {name}_ends AS (
        SELECT * FROM {name}_values QUALIFY row_number() OVER (PARTITION BY component ORDER BY value) % share = 0),
    {name} AS MATERIALIZED (
        SELECT component, any_value(weights) AS weights, list(value ORDER BY value) AS bounds
        FROM {name}_ends JOIN {matrix} USING (component) GROUP BY component)"""


def seeded_matrix_cte(sketch_size: int = 30) -> str:
    return f"""matrix AS MATERIALIZED (
        SELECT component, list_transform(range(length), lambda pos: {SIGN}::DOUBLE) AS weights
        FROM range({sketch_size}) c(component), (SELECT max(len(z)) AS length FROM series))"""


def distance(left: str, right: str) -> str:
    return f"round(list_distance({left}, {right}), 6)"


def voted(
    name: str = "matches",
    queries: str = "queries",
    series: str = "series",
    key: str = "series_id",
) -> str:
    """Build CTEs for query-series pairs that share a cell, with ``votes``, ``distance`` and the series columns."""
    return f"""{name}_votes AS (
        SELECT query_id, {key}, count(*) AS votes, sum(1 << grid_id)::INT AS grid_mask
        FROM {queries}_postings JOIN {series}_postings USING (grid_id, dim_1, dim_2) GROUP BY ALL),
    {name} AS (
        SELECT query_id, votes, grid_mask, s.*, q.flat OR s.flat AS either_flat, {distance("q.z", "s.z")} AS distance,
               list_dot_product(q.z, s.z) / len(s.z) AS correlation
        FROM {name}_votes JOIN {queries} q USING (query_id) JOIN {series} s USING ({key}))"""


def nearest(
    name: str,
    source: str,
    condition: str = "true",
    key: str = "series_id",
    per: str = "query_id",
) -> str:
    return f"""{name} AS (
        SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY distance, {key})::INT AS rank
        FROM {source} WHERE {condition} QUALIFY rank <= 10)"""


def fit_and_vote_ctes(grid_size: int = 8, fit_on: str = "series") -> str:
    """Build CTEs that fit a new model and compute ``matches`` between the normalised ``queries`` and ``series``."""
    return ",\n".join(
        [
            seeded_matrix_cte(),
            fitted("model", fit_on, grid_size=grid_size),
            placed("series", "series_id", "model", grid_size),
            placed("queries", "query_id", "model", grid_size),
            voted(),
        ]
    )


VALID_SERIES = usable("usable_series", "time_series", "series_id")
SERIES = f"{VALID_SERIES}, {normalize_cte('series', 'usable_series')}"
VALID_QUERIES = usable("usable_queries", "query_series", "query_id")
QUERIES = f"{VALID_QUERIES}, {normalize_cte('queries', 'usable_queries')}"
INDEXED_SERIES = f"{SERIES}, {placed('series', 'series_id')}"
INDEXED_QUERIES = f"{QUERIES}, {placed('queries', 'query_id')}"
MATCHES = f"{INDEXED_SERIES}, {INDEXED_QUERIES}, {voted()}"
TOP_MATCHES = nearest("found", "matches", "votes >= 3")
STRICT_TOP_MATCHES = nearest("found", "matches", "votes >= 9")

ALL_PAIRS = f"""all_pairs AS (
    SELECT query_id, series_id, q.flat OR s.flat AS either_flat, {distance("q.z", "s.z")} AS distance,
           list_dot_product(q.z, s.z) / 96 AS correlation
    FROM queries q, series s)"""
GROUND_TRUTH = f"{ALL_PAIRS}, {nearest('truth', 'all_pairs')}"

SIGNATURES = """signatures AS (
    SELECT series_id, string_agg(bucket::VARCHAR, '' ORDER BY component) AS signature
    FROM series_buckets GROUP BY series_id)"""
LABELS = "known_shapes AS (SELECT series_id, shape FROM series_labels WHERE shape IS NOT NULL AND NOT holdout)"

CHANGED_SERIES = """deciding AS (
    SELECT * FROM series_changes
    WHERE change_kind = 'delete' OR (change_kind = 'upsert' AND len(points) = 96 AND list_count(points) = 96)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY changed_at DESC, change_id DESC) = 1),
changed_series AS (
    SELECT series_id, points, NULL::BIGINT AS change_id FROM usable_series ANTI JOIN deciding USING (series_id)
    UNION ALL SELECT series_id, points, change_id FROM deciding WHERE change_kind = 'upsert')"""

ALL_POSTINGS = "SELECT series_id, grid_id, dim_1, dim_2 FROM series_postings"
RANKED_MATCHES = "SELECT query_id, rank, series_id, votes, distance FROM found"
WITH_UNMATCHED = """SELECT query_id, coalesce(rank, 0) AS rank, series_id, distance
    FROM queries LEFT JOIN found USING (query_id)"""
