"""Input tables and shared settings for the built-in jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shapegrid.index.building import build_index
from shapegrid.index.stored import GridIndex
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.search import Criteria
from shapegrid.operators.sensors import SLOTS
from shapegrid.operators.validation import usable
from shapegrid.runtime import get_checkpoint_dir
from shapegrid.sources.models import model_from_table

# Each series covers one day at 15-minute intervals.
LENGTH = SLOTS
SPEC = GridSpec(LENGTH)

# Vote-fraction thresholds for similar series, close matches and near-duplicates.
SIMILAR, CLOSE, NEAR_COPY = 0.2, 0.6, 0.8

# Streaming reads require explicit schemas, which also save batch jobs a schema inference pass.
SCHEMAS = {
    "time_series": "series_id bigint, points array<float>, source_id bigint, recorded_at timestamp_ntz, batch_no int",
    "query_series": "query_id bigint, points array<float>, asked_at timestamp_ntz",
    "grid_model": "component bigint, weights array<double>, bounds array<double>",
    "series_lines": "file_name string, line_no bigint, line string",
    "query_lines": "file_name string, line_no bigint, line string",
    "series_blobs": "file_name string, record_no bigint, payload binary",
    "series_changes": (
        "change_id bigint, series_id bigint, change_kind string, points array<float>, changed_at timestamp_ntz"
    ),
    "series_pairs": "left_id bigint, right_id bigint",
    "series_labels": "series_id bigint, shape string, holdout boolean",
    "sensor_readings": (
        "reading_id bigint, sensor_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz, reading float"
    ),
}


class TableCatalog:
    """Input tables stored as ``<name>.parquet`` under ``data_dir``, plus the job output directory ``out``.

    In ``time_series``, ``query_series``, ``series_changes`` and ``sensor_readings``, rows sharing an id are duplicates.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._out = out
        self._own_folder = f"job-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def out(self, name: str) -> str:
        output_dir = self._out or f"{get_checkpoint_dir(self.spark)}/{self._own_folder}"
        return f"{output_dir}/{name}"

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def series(self) -> DataFrame:
        """Return the valid rows of ``time_series``."""
        return usable(self.read("time_series"), LENGTH)

    def queries(self) -> DataFrame:
        """Return the valid rows of ``query_series``."""
        return usable(self.read("query_series"), LENGTH, "query_id")

    def labels(self, holdout: bool = False) -> DataFrame:
        """Return the manual shape labels of the training or holdout set as ``series_id, label``."""
        return (
            self.read("series_labels")
            .where(f"shape IS NOT NULL AND holdout = {holdout}")
            .selectExpr("series_id", "shape AS label")
        )

    def model(self) -> GridModel:
        """Load the model from the ``grid_model`` table."""
        return model_from_table(self.read("grid_model"))

    def criteria(self, threshold: float = SIMILAR, **options) -> Criteria:
        """Build vote-based candidate selection criteria using the catalog's model."""
        return Criteria.voting(self.model(), threshold, **options)

    def index(self) -> GridIndex:
        """Build and persist a new index of ``time_series`` using the catalog's model."""
        return build_index(self.read("time_series"), self.out("index"), self.model())
