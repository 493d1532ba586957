"""Distributed training of the byte network on every window of the labelled texts.

Windows are hash-partitioned by round and, within each round, by worker. Each worker trains on its
shard, starting from the global weights, and returns the sum of its gradient updates. These sums are
averaged and applied to the global weights (McDonald et al., "Distributed Training Strategies for the
Structured Perceptron"). No text is collected to the driver, and failed tasks are safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import iter_chunks, to_arrow_array, to_matrix
from shapegrid.llm.batches import to_binary_column, blocks, flatten_bytes
from shapegrid.llm.byte_network import (
    BATCH_SIZE,
    WINDOW_BYTES,
    ByteConvNet,
    split_into_windows,
)
from shapegrid.llm.corpus import stage

NOISE_CLASS = 0

_NUM_ROUNDS = 4
_WORKER_COUNT_BOUNDS = (2, 64)
_LEARNING_RATE = 0.03

_NOISE_PER_BATCH = BATCH_SIZE // 8
_TEXT_PER_BATCH = BATCH_SIZE - _NOISE_PER_BATCH
_NOISE_WINDOWS = 1024


def train_network(sample: DataFrame, steps: int) -> ByteConvNet:
    """Train on ``checksum, text, label`` rows for at least ``steps`` steps per worker. Labels start at 1.

    Every window is used at least once. Classes are oversampled in proportion to the square root of their size,
    so rare ones are learned too. Larger inputs use more workers, then more steps once the worker limit is reached.
    """
    windows = stage(
        sample.mapInArrow(
            _extract_training_windows,
            "label int, checksum bigint, number bigint, content binary",
        )
    )
    counts = windows.groupBy("label").count().toArrow()
    class_sizes = np.bincount(counts["label"], counts["count"])
    target_sizes = np.sqrt(class_sizes * class_sizes.max())
    num_workers = int(
        np.clip(target_sizes.sum() // (steps * _TEXT_PER_BATCH), *_WORKER_COUNT_BOUNDS)
    )
    target_sizes *= max(num_workers * steps * _TEXT_PER_BATCH / target_sizes.sum(), 1)
    repeats = np.rint(target_sizes / np.maximum(class_sizes, 1)).astype(int)

    oversampled = windows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(repeats.tolist())[F.col("label")]))
    )
    hashed = oversampled.select(
        "label",
        "content",
        F.xxhash64("label", "checksum", "number", "copy").alias("draw"),
    )
    sharded = hashed.withColumn(
        "share", F.pmod("draw", F.lit(_NUM_ROUNDS * num_workers)).cast("int")
    )
    network = ByteConvNet.untrained(len(class_sizes))
    steps_per_round = (
        repeats @ class_sizes / (_NUM_ROUNDS * num_workers * _TEXT_PER_BATCH)
    )
    for round_index in range(_NUM_ROUNDS):
        shards = sharded.where(
            f"share div {num_workers} = {round_index}"
        ).repartitionById(num_workers, "share")
        updates = _train_partitions(
            shards.sortWithinPartitions("draw"), network, round_index, steps_per_round
        )
        network = network.moved_by(
            to_matrix(updates.sort_by("share")["change"]).mean(axis=0)
        )
    return network


def _extract_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        windows, text_indices, _ = split_into_windows(block["text"])
        window_indices = np.arange(len(text_indices)) - text_indices.searchsorted(
            text_indices
        )
        content = to_binary_column(windows, WINDOW_BYTES * np.arange(len(windows) + 1))
        columns = [
            block["label"].take(text_indices),
            block["checksum"].take(text_indices),
            window_indices,
            content,
        ]
        yield pa.record_batch(columns, names=["label", "checksum", "number", "content"])


def _train_partitions(
    shards: DataFrame, network: ByteConvNet, round_index: int, steps_per_round: float
) -> pa.Table:
    """Return each partition's weight update as ``share, change``. The learning rate decays to zero over all rounds."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([round_index, partition_id])
        noise = _generate_noise_windows(_NOISE_WINDOWS, rng)

        def build_minibatch(
            step: int, rows: pa.Table
        ) -> tuple[np.ndarray, np.ndarray, float]:
            windows = flatten_bytes(rows["content"].combine_chunks())[0].reshape(
                -1, WINDOW_BYTES
            )
            labels = np.append(
                rows["label"].to_numpy(), [NOISE_CLASS] * _NOISE_PER_BATCH
            )
            learning_rate = _LEARNING_RATE * (
                1 - (round_index + min(step / steps_per_round, 0.95)) / _NUM_ROUNDS
            )
            return (
                np.vstack([windows, rng.choice(noise, _NOISE_PER_BATCH)]),
                labels,
                learning_rate,
            )

        update = network.descend(
            starmap(build_minibatch, enumerate(iter_chunks(batches, _TEXT_PER_BATCH))),
            rng,
        )
        yield pa.record_batch(
            {"share": [partition_id], "change": to_arrow_array(update[None])}
        )

    return (
        shards.select("label", "content")
        .mapInArrow(train_partition, "share bigint, change array<double>")
        .toArrow()
    )


def _generate_noise_windows(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate noise windows, each made of random characters from one narrow Unicode range plus some spaces.

    Latin-1 is excluded so that keys, numbers and addresses in real text are not classified as noise.
    """
    range_starts = np.geomspace(0x100, 0xD000, count).astype(int)
    code_points = range_starts[:, None] + rng.integers(0, 64, (count, WINDOW_BYTES))
    code_points[rng.random(code_points.shape) < rng.uniform(0, 0.2, (count, 1))] = ord(
        " "
    )
    encoded = b"".join(
        "".join(map(chr, row)).lower().encode()[:WINDOW_BYTES]
        for row in code_points.tolist()
    )
    return np.frombuffer(encoded, np.uint8).reshape(count, WINDOW_BYTES)
