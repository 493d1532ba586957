"""DuckDB reference queries for the text file jobs in ``plans.files``."""

from shapegrid.plans import shared_sql as sql

_WHITESPACE = r"[ \t\n\v\f\r]*"
_NUMBER = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_FIELD = _WHITESPACE + _NUMBER + _WHITESPACE


def parsed_lines_cte(name: str, table: str) -> str:
    """Build CTEs that parse a table of text lines into ``file_name, series_id, points, bad_line``."""
    return f"""{name}_fields AS (SELECT file_name, line, string_split(rtrim(line, ','), ',') AS fields FROM {table}),
    {name}_ids AS (
        SELECT *, if(regexp_full_match(fields[1], '[+-]?[0-9]+')
                     AND list_filter(fields[2:], lambda f: NOT regexp_full_match(f, '{_FIELD}')) = [],
                     try_cast(fields[1] AS BIGINT), NULL) AS series_id
        FROM {name}_fields),
    {name} AS (
        SELECT file_name, series_id,
               if(series_id IS NULL, NULL, list_transform(
                   list_transform(fields[2:], lambda f: regexp_extract(f, '{_NUMBER}')),
                   lambda f: coalesce(try_cast(f AS FLOAT), if(f[1] = '-', '-inf', 'inf')::FLOAT))) AS points,
               if(series_id IS NULL, line, NULL) AS bad_line
        FROM {name}_ids)"""


def _collection_ctes(name: str, table: str, key: str) -> str:
    return f"""{parsed_lines_cte(f"{name}_parsed", table)},
    {name}_agreeing AS (
        SELECT series_id AS {key}, any_value(points) AS points FROM {name}_parsed WHERE len(points) = 96
        GROUP BY series_id HAVING count(DISTINCT points) = 1),
    {sql.normalize_cte(name, f"{name}_agreeing")}"""


READ_SERIES_TEXT = sql.build_query(
    parsed_lines_cte("typed", "series_lines"), "SELECT * FROM typed"
)

TEXT_FILES_SEARCH = sql.build_query(
    _collection_ctes("series", "series_lines", "series_id"),
    _collection_ctes("queries", "query_lines", "query_id"),
    sql.fit_and_vote_ctes(),
    sql.TOP_MATCHES,
    sql.WITH_UNMATCHED,
)
