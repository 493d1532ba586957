"""Search results as text, one line per query: ``((query_id,[points]),[((series_id,[points]),distance),...])``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns
from shapegrid.sources.store import Store

RESULT_LINES = "lines"

# JVM string representations of non-finite floats.
_SPECIAL_FLOATS = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
_MATCH_PATTERN = r"\(\((-?\d+),\[[^\]]*\]\),([^\[)]+)\)"


def format_float(value: np.float32) -> str:
    """Format a 32-bit float as its shortest round-trip string, in JVM style: ``0.001``, ``1.5E-4``, ``1.0E7``.

    Spark's cast uses the same style, but before Java 19 it emits extra digits for some values.
    """
    if not np.isfinite(value):
        return _SPECIAL_FLOATS[str(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(value, trim="0")
    mantissa, _, exponent = np.format_float_scientific(value, trim="0").partition("e")
    return f"{mantissa}E{int(exponent)}"


def format_results(results_df: DataFrame) -> DataFrame:
    """Format ``query_id, query_points, matches`` rows as text lines in a ``value`` column."""

    def format_batch(batch: pa.Table) -> Columns:
        match_lists = batch["matches"].combine_chunks()
        matches = match_lists.flatten()
        entries = _format_entries(
            matches.field("series_id"),
            matches.field("points"),
            format_floats(matches.field("distance")),
        )
        ids = batch["query_id"].combine_chunks()
        points = batch["query_points"].combine_chunks()
        return {
            "value": _format_entries(ids, points, _format_lists(match_lists, entries))
        }

    return derive_columns(
        results_df,
        format_batch,
        "value string",
        [],
        reads=["query_id", "query_points", "matches"],
    )


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest results written to ``path`` as ``query_id, line``."""
    query_id = F.regexp_extract("value", r"^\(\((-?\d+),", 1).cast("bigint")
    return (
        Store(spark, path)
        .read(RESULT_LINES)
        .select(query_id.alias("query_id"), F.col("value").alias("line"))
    )


def parse_results(lines_df: DataFrame) -> DataFrame:
    """Parse result lines into ``query_id, rank, series_id, distance``. Unmatched queries get rank 0 and nulls."""
    ids, distances = (
        F.regexp_extract_all("line", F.lit(_MATCH_PATTERN), group) for group in (1, 2)
    )
    matches = F.arrays_zip(ids.alias("id"), distances.alias("distance"))
    return lines_df.select(
        "query_id", F.posexplode_outer(matches).alias("pos", "found")
    ).selectExpr(
        "query_id",
        "coalesce(pos + 1, 0) AS rank",
        "bigint(found.id) AS series_id",
        "round(double(float(found.distance)), 6) AS distance",
    )


def _format_entries(
    ids: pa.Array, points: pa.ListArray, formatted_values: pa.Array
) -> pa.Array:
    formatted_points = _format_lists(points, format_floats(points.flatten()))
    return _concat(
        "((", ids.cast(pa.string()), ",", formatted_points, "),", formatted_values, ")"
    )


def format_floats(values: pa.Array) -> pa.Array:
    """Format an array like :func:`format_float`, using a vectorized Arrow cast for values that need no exponent."""
    floats = values.to_numpy().astype(np.float32)
    strings = pa.array(floats).cast(pa.string())
    strings = _concat(strings, pc.if_else(pc.match_substring(strings, "."), "", ".0"))
    fallback_mask = ~(
        (floats == 0) | ((1e-3 <= np.abs(floats)) & (np.abs(floats) < 1e7))
    )
    return pc.replace_with_mask(
        strings,
        fallback_mask,
        pa.array(map(format_float, floats[fallback_mask]), pa.string()),
    )


def _format_lists(lists: pa.ListArray, formatted_elements: pa.Array) -> pa.Array:
    """Format each list as ``[a,b,...]``, given a flat array of the formatted elements."""
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return _concat(
        "[",
        pc.binary_join(pa.ListArray.from_arrays(offsets, formatted_elements), ","),
        "]",
    )


def _concat(*parts: str | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
