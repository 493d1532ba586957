"""Spark SQL expressions over series."""

from __future__ import annotations


def has_no_nulls(points: str = "points") -> str:
    """Build a predicate that is true for an array without null elements.

    This runs on every scanned row. ``array_contains`` returns false, rather than null, only if the
    array has no nulls, and is much cheaper than the lambda, which is the fallback for the remaining rows.
    """
    return f"(array_contains({points}, -3E38F) <=> false OR NOT exists({points}, point -> point IS NULL))"


def is_valid_series(length: int, points: str = "points") -> str:
    """Build a predicate for series that can be indexed or used as queries: ``length`` points, none of them null."""
    return f"size({points}) = {length} AND {has_no_nulls(points)}"


def rejection_reason(length: int, points: str = "points") -> str:
    """Build an expression for the reason a series fails validation, or null if it is valid."""
    return f"""CASE WHEN {points} IS NULL THEN 'missing'
                    WHEN size({points}) != {length} THEN 'wrong_length'
                    WHEN NOT ({has_no_nulls(points)}) THEN 'null_point' END"""


def is_finite(value: str) -> str:
    """Build a predicate that is true unless the value is null, infinite or NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('Infinity')"


def all_finite(points: str = "points") -> str:
    return (
        f"{is_finite(f'array_min({points})')} AND {is_finite(f'array_max({points})')}"
    )


def in_sample(fraction: float, seed: int, key: str = "series_id") -> str:
    """Build a predicate that samples a fraction of ids by seeded hash, independent of row order and partitioning."""
    hash_expr = (
        f"bigint(conv(substring(md5(concat('{seed}:s:', {key})), 1, 8), 16, 10))"
    )
    return f"{hash_expr} < double('{fraction * 2**32}')"


def random_sign(seed: int, component: str, pos: str) -> str:
    """Build an expression for one seeded +1 or -1 entry of the projection matrix."""
    return f"if(md5(concat_ws(':', '{seed}', {component}, {pos})) >= '8', 1, -1)"


def signature(buckets: str = "buckets", grid_size: int = 10) -> str:
    """Build an expression that formats buckets as text: one digit each, or comma-separated if ``grid_size`` > 10."""
    return f"array_join(CAST({buckets} AS ARRAY<STRING>), '{'' if grid_size <= 10 else ','}')"
