"""Read series or queries from a path in any supported format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.runtime import write_and_read
from shapegrid.sources.objectfile import read_objectfile
from shapegrid.sources.text import read_text

FORMATS = ("text", "parquet", "object")


def infer_format(path: str) -> str:
    """Infer the format from the path suffix: ``text`` for txt or csv, ``parquet`` for parquet, else ``object``."""
    name = path.rstrip("/")
    if name.endswith(("txt", "csv")):
        return "text"
    return "parquet" if name.endswith("parquet") else "object"


def read_series(
    spark: SparkSession, path: str, format: str | None = None, first_col: int = 1
) -> DataFrame:
    """Read ``series_id`` and ``points``, along with any other columns the format provides.

    Malformed input is retained as rows with a ``reason`` so that it can be quarantined.
    """
    match format or infer_format(path):
        case "text":
            return read_text(spark, path, first_col).selectExpr(
                "*", "if(bad_line IS NULL, NULL, 'malformed') AS reason"
            )
        case "parquet":
            return spark.read.parquet(path)
        case "object":
            return read_objectfile(spark, path)
    raise ValueError(f"format must be one of {', '.join(FORMATS)}, not {format!r}")


def materialize_if_parsed(df: DataFrame) -> DataFrame:
    """Materialize rows parsed from text or object files to avoid reparsing them on every read."""
    return write_and_read(df) if "reason" in df.columns else df


def read_queries(
    spark: SparkSession, path: str, format: str | None = None, first_col: int = 1
) -> DataFrame:
    """Read queries with :func:`read_series`, naming the id column ``query_id``."""
    df = read_series(spark, path, format, first_col)
    return (
        df
        if "query_id" in df.columns
        else df.withColumnRenamed("series_id", "query_id")
    )
