"""Shard a corpus by a stable key so that adding shards moves as few rows as possible.

Shards are assigned by jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm"), which needs only the key and the shard count, with no hash ring or lookup table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shapegrid.runtime import broadcast_if_small

NUM_SHARDS = 16

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id for each 64-bit key.

    Each key seeds an increasing sequence of shard ids that it would move to as shards are added, and
    is assigned to the last one below ``shards``. This takes about ``ln(shards)`` jumps.
    """
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def assign_shard(key: Column | str = "doc_id", shards: int = NUM_SHARDS) -> Column:
    """Return the zero-based shard id for a key of any type. Keys with the same string form share a shard, as do nulls."""
    if not 1 <= shards < 2**31:
        raise ValueError(
            f"the number of shards must be at least 1 and below 2**31, not {shards}"
        )

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shards))

    return jump(_hash_key(key))


def write_shards(
    docs: DataFrame, path: str, shards: int = NUM_SHARDS, key: Column | str = "doc_id"
) -> DataFrame:
    """Write rows to ``shard=<n>`` partitions under a new ``path`` and read them back with :func:`read_shards`.

    Rows within a shard are sorted by key hash, which interleaves sources and is independent of the
    input's order and partitioning. The sort uses a single range-partitioned shuffle, so the number of
    tasks writing a shard scales with its size.

    All columns are written unchanged, including null, empty and long texts, except that ``shard`` and
    ``slot`` are replaced. Duplicate rows are preserved. Rows with the same key, including null, share a
    shard and get consecutive slots in unspecified order; skewed keys are still distributed across
    tasks. Empty input returns no rows.
    """
    sharded_docs = docs.select(
        F.struct("*").alias("row"),
        assign_shard(key, shards).alias("shard"),
        _hash_key(key).alias("draw"),
        F.monotonically_increasing_id().alias("tie"),
    ).withColumn("row", F.col("row").dropFields("shard", "slot"))
    sorted_docs = sharded_docs.orderBy("shard", "draw", "tie").select("row.*", "shard")
    sorted_docs.write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, sorted_docs.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read rows with their ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    A slot is the row's index in its file plus the row count of the shard's earlier files. This shuffles
    only one count per file and keeps slots deterministic across task retries.
    """
    docs = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    metadata = docs.metadataColumn("_metadata")
    rows = docs.select(
        F.struct("*").alias("row"),
        "shard",
        metadata.file_name.alias("file"),
        metadata.row_index.alias("n"),
    )
    row_counts = rows.groupBy("shard", "file").count()
    file_window = Window.partitionBy("shard").orderBy(F.length("file"), "file")
    file_offsets = row_counts.select(
        "shard",
        "file",
        (F.sum("count").over(file_window) - F.col("count")).alias("first"),
    )
    rows_with_offsets = rows.join(
        broadcast_if_small(file_offsets, row_bytes=160), ["shard", "file"]
    )
    return rows_with_offsets.select(
        "row.*", (F.col("first") + F.col("n")).alias("slot")
    )


def find_rows_to_move(
    sharded_docs: DataFrame, shards: int, key: Column | str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes when the shard count becomes ``shards``, with their ``new_shard``.

    Growing from m to n shards moves a fraction ``1 - m / n`` of the rows, and only into the new shards.
    """
    return sharded_docs.withColumn("new_shard", assign_shard(key, shards)).where(
        "new_shard != shard"
    )


def _hash_key(key: Column | str) -> Column:
    return F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
