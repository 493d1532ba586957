"""Join helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.operators.membership import BloomFilter
from shapegrid.runtime import (
    StrategyThresholds,
    broadcast_if_small,
    broadcast_rows,
    collect_if_small,
    create_local_df,
)

# Up to this many ids are pushed down to the data source, which can then skip pages that contain none of them.
_MAX_PUSHED_IDS = 1000
_MAX_PUSHED_RANGES = 32


def find_skewed_keys(
    df: DataFrame, on: Sequence[str], max_rows: int, output_col: str = "slices"
) -> DataFrame | None:
    """Return keys with more than ``max_rows`` rows and the number of slices each needs, or None if there are none.

    The result is broadcast if it is small enough, which avoids shuffling ``df`` on the
    skewed key.
    """
    return skewed_keys_from_counts(df.groupBy(*on).count(), on, max_rows, output_col)


def skewed_keys_from_counts(
    counts: DataFrame, on: Sequence[str], max_rows: int, output_col: str = "slices"
) -> DataFrame | None:
    """Like :func:`find_skewed_keys`, but use a precomputed ``count`` per key."""
    skewed_keys = counts.where(f"count > {max_rows}").selectExpr(
        *on, f"int(ceil(count / {max_rows})) AS {output_col}"
    )
    collected_keys = collect_if_small(skewed_keys, row_bytes=128)
    if collected_keys is None:
        return skewed_keys
    return (
        broadcast_rows(collected_keys, skewed_keys) if collected_keys.num_rows else None
    )


def with_slice_counts(
    df: DataFrame,
    skewed_keys: DataFrame | None,
    on: Sequence[str],
    output_col: str = "slices",
) -> DataFrame:
    """Add the slice count for each row's key, defaulting to 1 for non-skewed keys."""
    if skewed_keys is None:
        return df.selectExpr("*", f"1 AS {output_col}")
    return df.join(skewed_keys, list(on), "left").fillna({output_col: 1})


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a DataFrame with skewed keys to one with few rows per key, using salting.

    Rows with a skewed key are salted by the hash of ``spread_by``, and only that key's rows in
    ``lookup_df`` are replicated for each salt. Skew is detected by counting keys in ``skewed_df``, or
    in ``census`` if given as a cheaper source of the same keys.
    """
    skewed_keys = find_skewed_keys(
        skewed_df if census is None else census,
        on,
        StrategyThresholds.of(skewed_df.sparkSession).task_rows,
        "salts",
    )
    return join_salted(skewed_df, lookup_df, on, spread_by, skewed_keys, how)


def join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    skewed_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_skewed`, but use precomputed skewed keys, each with its number of ``salts``."""
    if skewed_keys is None:
        return skewed_df.join(lookup_df, list(on), how)
    salted_df = with_slice_counts(skewed_df, skewed_keys, on, "salts").selectExpr(
        "*", f"pmod(hash({spread_by}), salts) AS salt"
    )
    replicated_df = with_slice_counts(lookup_df, skewed_keys, on, "salts").selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )


def only_ids(
    series: DataFrame, wanted: DataFrame, otherwise: DataFrame | None = None
) -> DataFrame:
    """Filter ``series`` to the ids in ``wanted`` without shuffling the series.

    If the distinct ids exceed the broadcast budget, return ``otherwise``. If that is not given, fall back
    to a Bloom filter of the ids, so the result may include false positives.
    """
    distinct_ids = wanted.select("series_id").dropna().distinct()
    collected_ids = collect_if_small(distinct_ids, row_bytes=16)
    if collected_ids is None:
        return (
            _prefilter_by_keys(series, distinct_ids) if otherwise is None else otherwise
        )
    ids = collected_ids["series_id"].combine_chunks().sort()
    if len(ids) <= _MAX_PUSHED_IDS:
        return series.where(
            f"series_id IN ({', '.join(map(str, ids.to_pylist())) or 'NULL'})"
        )
    ids_df = create_local_df(
        series.sparkSession, [[ids.to_numpy()]], "ids array<bigint>"
    )
    return series.join(
        F.broadcast(ids_df.selectExpr("explode(ids) AS series_id")),
        "series_id",
        "left_semi",
    )


def find_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys of ``incoming_df`` that are already in ``existing_df``, for use in an anti-join.

    ``existing_df`` is usually much larger. If the incoming keys fit the broadcast budget, it is not shuffled,
    and only the pages around their ids (the last key column) are read. A few late-arriving ids
    therefore cost one page each rather than a scan of all the history between them. Above the budget, only
    the existing keys that pass a Bloom filter of the incoming keys are shuffled.
    """
    incoming_keys = incoming_df.select(*key).dropna().distinct()
    id_col = key[-1]
    collected_keys = collect_if_small(incoming_keys, row_bytes=256)
    incoming_keys = (
        incoming_keys
        if collected_keys is None
        else broadcast_rows(collected_keys, incoming_keys)
    )
    existing_df = existing_df.select(*key)
    if collected_keys is None:
        candidate_keys = _prefilter_by_keys(existing_df, incoming_keys)
    elif collected_keys and pa.types.is_integer(collected_keys[id_col].type):
        candidate_keys = existing_df.where(
            range_predicate(
                id_col,
                covering_ranges(collected_keys[id_col].to_numpy(), _MAX_PUSHED_RANGES),
            )
        )
    else:
        candidate_keys = existing_df.where(
            F.col(id_col).between(
                *incoming_keys.agg(F.min(id_col), F.max(id_col)).first()
            )
        )
    return broadcast_if_small(
        candidate_keys.join(incoming_keys, list(key), "left_semi"), row_bytes=256
    )


def covering_ranges(ids: np.ndarray, max_ranges: int) -> list[tuple[int, int]]:
    """Cover ``ids`` with at most ``max_ranges`` inclusive ranges, split at the largest gaps. ``ids`` must not be empty."""
    ids = np.unique(ids).astype(np.int64)
    largest_gap_indices = np.argsort(np.diff(ids).view(np.uint64))[::-1][
        : max_ranges - 1
    ]
    return [
        (int(segment[0]), int(segment[-1]))
        for segment in np.split(ids, np.sort(largest_gap_indices) + 1)
    ]


def range_predicate(column: str, ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate for inclusive ranges that can be pushed down to skip the pages between them."""
    return " OR ".join(
        (
            f"{column} = {low}"
            if low == high
            else f"{column} >= {low} AND {column} <= {high}"
        )
        for low, high in ranges
    )


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the distinct ``keys``, reading only the min/max range of their last column."""
    id_col = keys.columns[-1]
    key_count, low, high = keys.agg(F.count("*"), F.min(id_col), F.max(id_col)).first()
    cast_exprs = (
        f"try_cast({field.name} AS {field.dataType.simpleString()})"
        for field in keys.schema
    )
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    return BloomFilter.of(keys, hash_expr, key_count).passing(
        df.where(F.col(id_col).between(low, high)), hash_expr
    )
