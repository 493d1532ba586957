"""Streaming ingestion of series from text files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.operators.skew import find_existing_keys
from shapegrid.sources.store import Store
from shapegrid.sources.text import parse_lines

_LEDGER_SCHEMA = "file_name string, line_count bigint, malformed bigint, wrong_length bigint, loaded bigint"


class TextIngest:
    """Appends valid lines with ``length`` values to ``series``, quarantines the rest, and records per-file counts."""

    def __init__(self, spark: SparkSession, path: str, length: int) -> None:
        self.store = Store(spark, path)
        self.length = length

    def __call__(self, lines: DataFrame) -> None:
        store = self.store
        if store.has("ledger"):
            processed_files = find_existing_keys(
                lines, store.read("ledger"), ["file_path"]
            )
            lines = lines.join(processed_files, "file_path", "left_anti")
        reason = f"""CASE WHEN series_id IS NULL THEN 'malformed'
                          WHEN size(points) != {self.length} THEN 'wrong_length' END"""
        validated = parse_lines(lines).selectExpr("*", f"{reason} AS reason")
        rows = validated.selectExpr(
            "file_path",
            "file_name",
            "series_id",
            "points",
            "if(reason IS NULL, NULL, line) AS line",
            "reason",
        )
        accepted, rejected = store.stage_screened(rows, "lines")
        ledger = (
            store.read(accepted + rejected)
            .groupBy("file_path", "file_name")
            .agg(
                F.expr("count(*) AS line_count"),
                F.expr("count_if(reason = 'malformed') AS malformed"),
                F.expr("count_if(reason = 'wrong_length') AS wrong_length"),
                F.expr("count_if(reason IS NULL) AS loaded"),
            )
        )
        store.commit(
            append={
                "series": accepted.select("file_name", "series_id", "points"),
                "quarantine": rejected.select("file_name", "line", "reason"),
                "ledger": store.stage(ledger, "ledger"),
            }
        )

    def ledger(self) -> DataFrame:
        """Return ``line_count`` per ``file_name``, broken down into ``malformed``, ``wrong_length`` and ``loaded``."""
        entries = self.store.read("ledger", or_empty=_LEDGER_SCHEMA).drop("file_path")
        return entries.groupBy("file_name").sum().toDF(*entries.columns)
