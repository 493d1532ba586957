"""Find 64-bit fingerprints within a Hamming distance threshold using pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on the distance between them. Pivot distances are computed once per fingerprint, pairs
whose lower bound exceeds the threshold are pruned, and the remaining candidates are verified exactly.

Pivot filtering alone would still examine every pair, so fingerprints are first bucketed by blocks
of bits such that every near-duplicate pair shares at least one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.graphs import label_connected_components
from shapegrid.llm.batches import rebatch_by_key
from shapegrid.operators.skew import find_skewed_keys, with_slice_counts
from shapegrid.runtime import StrategyThresholds, get_parallelism

# Each random pivot prunes over 40% of unrelated pairs at a distance threshold of 4.
NUM_PIVOTS = 32

# Shuffling one row costs about as much as comparing this many pairs.
_PAIRS_PER_SHUFFLED_ROW = 32


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, num_pivots: int = NUM_PIVOTS
) -> DataFrame:
    """Return a sparse edge list ``a, b`` over distinct fingerprints that preserves near-duplicate components.

    Buckets that exceed the tile size are split into slices, and each pair of slices is compared in its
    own tile. A tile emits at most one edge per row, regardless of how many pairs match.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    masks = np.array(
        build_bucket_masks(fingerprints.count(), max_distance), np.uint64
    ).view(np.int64)
    bucketed = fingerprints.withColumn("mask", F.explode(F.lit(masks))).selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    skewed_buckets = find_skewed_keys(
        bucketed, ["bucket"], StrategyThresholds.of(spark).tile_rows
    )
    tiles = (
        with_slice_counts(bucketed, skewed_buckets, ["bucket"])
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .where("own != other OR slices = 1")
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        )
    )
    pivots = np.random.default_rng(0).integers(0, 1 << 64, num_pivots, np.uint64)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            values = batch["fingerprint"].to_numpy()
            roots = values[
                find_tile_components(
                    values.view(np.uint64),
                    batch["tile"].to_numpy(),
                    pivots,
                    max_distance,
                )
            ]
            yield pa.record_batch(
                {"a": values[values != roots], "b": roots[values != roots]}
            )

    return (
        tiles.repartition(get_parallelism(spark), "tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(emit_edges, "a bigint, b bigint")
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The bits are split into blocks, and each mask excludes ``max_distance`` of them. More blocks mean
    more masks but smaller buckets, so the block count is chosen to minimize the estimated cost for
    ``num_fingerprints``. The choice does not affect which pairs are found.
    """

    def estimate_cost(num_blocks: int) -> float:
        pairs_per_row = (
            num_fingerprints / 2 ** (64 * (num_blocks - max_distance) / num_blocks) / 2
        )
        return math.comb(num_blocks, max_distance) * (
            _PAIRS_PER_SHUFFLED_ROW + pairs_per_row
        )

    num_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_tile_components(
    fingerprints: np.ndarray,
    tile_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Label each row with the lowest row index in its component, per tile. ``tile_ids`` must be sorted ascending."""
    pivot_distances = compute_pivot_distances(fingerprints, pivots)
    rows = labels = np.arange(len(fingerprints))
    rows_after = np.searchsorted(tile_ids, tile_ids, "right") - rows - 1
    for offset in range(1, rows_after.max(initial=0) + 1):
        rows = rows[rows_after[rows] >= offset]
        unmerged = rows[labels[rows] != labels[rows + offset]]
        candidates = unmerged[
            np.abs(pivot_distances[unmerged] - pivot_distances[unmerged + offset]).max(
                axis=1
            )
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        if len(matches):
            labels = label_connected_components(
                labels[matches], labels[matches + offset], len(labels)
            )[labels]
    return labels
