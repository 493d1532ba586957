"""Read and write series as text files with one ``id,v1,...,vL`` line per series, without header or quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.sources.folders import get_file_name

# Possessive quantifiers keep matching linear and avoid stack overflows on lines with thousands of values.
_ID_PATTERN = r"[+-]?+[0-9]++"
_VALUE_PATTERN = r"\s*+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|Infinity)\s*+"


def read_text(
    spark: SparkSession, path: str, first_col: int = 1, strict: bool = False
) -> DataFrame:
    """Return ``file_name, series_id, points, bad_line`` for every line of a file, glob or directory tree.

    See :func:`parse_lines` for the options.
    """
    lines = with_file_metadata(
        spark.read.option("recursiveFileLookup", True).text(path)
    )
    return parse_lines(lines, first_col, strict).select(
        "file_name", "series_id", "points", "bad_line"
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``file_path, file_name, line`` from a Spark text source."""
    path = F.col("_metadata.file_path")
    return text_df.select(
        path,
        get_file_name(path, is_uri=True).alias("file_name"),
        F.col("value").alias("line"),
    )


def parse_lines(
    lines: DataFrame, first_col: int = 1, strict: bool = False
) -> DataFrame:
    """Parse each well-formed ``line`` into ``series_id`` and ``points``, and copy malformed lines to ``bad_line``.

    The id is the first field and values start at the zero-based field index ``first_col``. Trailing
    empty fields are ignored. With ``strict``, a malformed line fails the job instead.
    """
    if first_col < 0:
        raise ValueError(f"first_col must not be negative, not {first_col}")
    pattern = rf"\A{_ID_PATTERN}(?:,[^,]*+){{0,{max(first_col - 1, 0)}}}+(?:,{_VALUE_PATTERN})*+,*+\z"
    series_id = F.when(
        F.col("line").rlike(pattern),
        F.expr("try_cast(substring_index(line, ',', 1) AS BIGINT)"),
    )
    if strict:
        series_id = F.coalesce(
            series_id, F.expr("raise_error(concat('malformed series line: ', line))")
        )
    values_expr = f"slice(split(trim(TRAILING ',' FROM line), ','), {first_col + 1}, octet_length(line))"
    # explode() blocks predicate pushdown, so downstream filters reuse its result instead of parsing the line again.
    lines_with_id = lines.withColumn("series_id", F.explode(F.array(series_id)))
    points_expr = f"if(series_id IS NULL, NULL, CAST({values_expr} AS ARRAY<FLOAT>))"
    return lines_with_id.selectExpr(
        "*",
        f"explode(array({points_expr})) AS points",
        "if(series_id IS NULL, line, NULL) AS bad_line",
    )


def write_lines(lines: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write ``file_name, line_no, line`` rows as text, partitioned by the ``folders`` columns and ``file_name``.

    Each file becomes a directory of part files, so multiple tasks can write a large one in parallel.
    """
    rebalanced = lines.hint("rebalance", *folders, "file_name")
    # Readers strip a byte order mark at the start of a part file, so sort lines that begin with one last.
    sorted_lines = rebalanced.sortWithinPartitions(
        *folders, "file_name", F.col("line").startswith("\ufeff"), "line_no"
    )
    sorted_lines.select(*folders, "file_name", "line").write.partitionBy(
        *folders, "file_name"
    ).text(path)


def write_text(series: DataFrame, path: str) -> None:
    """Write series as lines that round-trip through :func:`read_text`. Points must not be null."""
    series.selectExpr(
        "concat_ws(',', series_id, CAST(points AS ARRAY<STRING>))"
    ).write.text(path)
