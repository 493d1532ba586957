"""Shared Spark session utilities: size thresholds, checkpointing and concurrent job submission."""

from __future__ import annotations

import logging
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

log = logging.getLogger("shapegrid")

PARALLEL_JOBS = 8

# Small row groups let many tasks read a table in parallel even if it has few files.
_ROW_GROUP_BYTES = 4 << 20

# Scratch directories created by this process, tracked per DataFrame and per enclosing scratch_scope.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class StrategyThresholds:
    """Size thresholds at which operators switch strategy. They affect speed and memory use, never results."""

    broadcast_bytes: int
    tile_rows: int
    task_rows: int
    wave_rows: int

    @classmethod
    def of(cls, spark: SparkSession) -> StrategyThresholds:
        return cls(
            broadcast_bytes=int(
                spark.conf.get("spark.shapegrid.broadcastBytes", str(32 << 20))
            ),
            tile_rows=int(spark.conf.get("spark.shapegrid.tileRows", "4096")),
            task_rows=int(spark.conf.get("spark.shapegrid.taskRows", "250000")),
            wave_rows=int(spark.conf.get("spark.shapegrid.waveRows", "500000")),
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shapegrid-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the tables of one job run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    result_df = frame.checkpoint()
    return _register_scratch(
        result_df,
        result_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def write_and_read(
    frame: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of :func:`materialize` for iterative state.

    A checkpoint inherits its plan's size estimate, which each iteration of joins raises to a power until
    computing the estimate stalls query planning. A table read from storage reports its actual size.
    """
    path = new_run_dir(frame.sparkSession, "state")
    frame.write.options(**(options or {})).parquet(path)
    return _register_scratch(
        frame.sparkSession.read.schema(frame.schema).parquet(path), path
    )


def write_and_release_shuffle(frame: DataFrame) -> DataFrame:
    """Run :func:`write_and_read` with eager shuffle file cleanup instead of waiting for Spark's ContextCleaner."""
    with override_conf(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return write_and_read(frame, {"parquet.block.size": _ROW_GROUP_BYTES})


def release(*frames: DataFrame) -> None:
    """Delete the files backing :func:`materialize` or :func:`write_and_read` results; ignore other DataFrames."""
    for frame in frames:
        if scratch_dir := _scratch_folders.pop(frame, None):
            _delete_scratch(frame.sparkSession, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate results created in the block. Write or collect anything needed later."""
    scratch_dirs: list[str] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            _delete_scratch(spark, scratch_dir)


def _register_scratch(frame: DataFrame, scratch_dir: str) -> DataFrame:
    _scratch_folders[frame] = scratch_dir
    if (scratch_dirs := _scratch_scope.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return frame


def _delete_scratch(spark: SparkSession, scratch_dir: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a CPU-bound stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def override_conf(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count and the suggested minimum for file scans. None is a no-op."""
    if num_partitions is not None and num_partitions < 1:
        raise ValueError(f"num_partitions must be at least 1, not {num_partitions}")
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return override_conf(spark, overrides if num_partitions else {})


def collect_if_small(frame: DataFrame, row_bytes: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it exceeds the broadcast threshold."""
    max_rows = StrategyThresholds.of(frame.sparkSession).broadcast_bytes // row_bytes
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so that reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_rows(table: pa.Table, template_df: DataFrame) -> DataFrame:
    """Convert a :func:`collect_if_small` result to a DataFrame with a broadcast join hint."""
    return F.broadcast(
        template_df.sparkSession.createDataFrame(table, template_df.schema)
    )


def broadcast_if_small(frame: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Mark ``frame`` for broadcast if it is within the threshold; otherwise return it unchanged for a shuffle join."""
    table = collect_if_small(frame, row_bytes)
    return frame if table is None else broadcast_rows(table, frame)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def timed(stage: str, seconds: dict[str, float] | None = None) -> Iterator[None]:
    """Log the duration of a stage and record it in ``seconds`` if provided."""
    start_time = time.perf_counter()
    yield
    elapsed = time.perf_counter() - start_time
    log.info("%s took %.2f s", stage, elapsed)
    if seconds is not None:
        seconds[stage] = elapsed
