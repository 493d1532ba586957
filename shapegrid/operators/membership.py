"""Filter rows by a key set of any size during the scan, to avoid shuffling wide rows.

Key sets that fit the broadcast budget are broadcast directly. Larger sets use a Bloom filter capped at
that size, which has no false negatives but a false positive rate that rises as it fills.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import to_matrix
from shapegrid.runtime import (
    StrategyThresholds,
    broadcast_rows,
    collect_if_small,
    write_and_read,
)

# At this size, the false positive rate is below 0.1%.
_BITS_PER_KEY = 32
_MAX_PROBES = 4

# Words per filter row, and the size of that row in bytes in a broadcast hash table.
_ROW_WORDS, _ROW_BYTES = 16, 192


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a table of ``size`` words. Each 64-bit hash sets ``probes`` bits in one word.

    Executors build it with an aggregation and probe it with a broadcast join, all in generated JVM code.
    """

    table: DataFrame | None
    size: int
    probes: int

    @classmethod
    def of(cls, df: DataFrame, hash_expr: str, num_keys: int) -> BloomFilter:
        """Build a filter from the SQL ``hash_expr`` over ``df``, sized for about ``num_keys`` distinct hashes."""
        max_rows = StrategyThresholds.of(df.sparkSession).broadcast_bytes // _ROW_BYTES
        size = _ROW_WORDS * min(
            max_rows, num_keys * _BITS_PER_KEY // (64 * _ROW_WORDS) + 1
        )
        probes = min(
            max(round(math.log(2) * 64 * size / max(num_keys, 1)), 1), _MAX_PROBES
        )
        if not size:
            return cls(None, size, probes)
        word, mask = _word_and_mask_sql(hash_expr, size, probes)
        words = ", ".join(
            f"bit_or(if(word % {_ROW_WORDS} = {n}, mask, 0L))"
            for n in range(_ROW_WORDS)
        )
        bits = df.selectExpr(f"{word} AS word", f"{mask} AS mask")
        per_row = bits.groupBy(F.expr(f"word div {_ROW_WORDS} AS bloom_row"))
        return cls(
            write_and_read(per_row.agg(F.expr(f"array({words}) AS bloom_words"))),
            size,
            probes,
        )

    def passing(self, df: DataFrame, hash_expr: str) -> DataFrame:
        """Return all rows whose hash was added to the filter, plus any false positives."""
        return df if self.table is None else self._join(df, hash_expr, "left_semi")

    def failing(self, df: DataFrame, hash_expr: str) -> DataFrame:
        """Return the rows that :meth:`passing` excludes."""
        return (
            df.limit(0)
            if self.table is None
            else self._join(df, hash_expr, "left_anti")
        )

    def for_tasks(self) -> BloomBits:
        """Collect the filter into an array, for testing hashes computed inside a Python task."""
        if self.table is None:
            return BloomBits(np.zeros(1, np.uint64), probes=0)
        stored = self.table.toArrow()
        words = np.zeros((self.size // _ROW_WORDS, _ROW_WORDS), np.int64)
        words[stored["bloom_row"].to_numpy()] = to_matrix(
            stored["bloom_words"], np.int64
        ).reshape(-1, _ROW_WORDS)
        return BloomBits(words.ravel().view(np.uint64), self.probes)

    def _join(self, df: DataFrame, hash_expr: str, how: str) -> DataFrame:
        word, mask = _word_and_mask_sql(hash_expr, self.size, self.probes)
        is_set = f"bloom_row = {word} div {_ROW_WORDS} AND ({mask} & ~bloom_words[int({word} % {_ROW_WORDS})]) = 0"
        return df.join(F.broadcast(self.table), F.expr(is_set), how)


@dataclass(frozen=True)
class BloomBits:
    """The words of a :class:`BloomFilter` as an array."""

    words: np.ndarray
    probes: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that pass the filter. Most others fail on the first probe."""
        words = self.words.take(
            ((hashes >> 6 * _MAX_PROBES) % len(self.words)).view(np.int64)
        )
        indices = np.arange(len(hashes))
        for probe in range(self.probes):
            is_set = np.flatnonzero(words >> (hashes >> 6 * probe & 63) & 1 != 0)
            indices = indices[is_set]
            words = words[is_set]
            hashes = hashes[is_set]
        return indices


def split_by_keys(
    df: DataFrame, keys: DataFrame, row_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    The key columns must have the same names and types on both sides.
    """
    collected_keys = collect_if_small(keys, row_bytes)
    if collected_keys is None:
        return _split_by_bloom_filter(df, keys)
    broadcast_keys = broadcast_rows(collected_keys, keys)
    return df.join(broadcast_keys, keys.columns, "left_semi"), df.join(
        broadcast_keys, keys.columns, "left_anti"
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, row_bytes: int) -> DataFrame:
    """Return the exact anti join of ``df`` and ``keys``, shuffling at most the rows that pass a Bloom filter."""
    collected_keys = collect_if_small(keys, row_bytes)
    if collected_keys is not None:
        return df.join(broadcast_rows(collected_keys, keys), keys.columns, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(df, keys)
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    bloom = BloomFilter.of(keys, hash_expr, keys.count())
    return bloom.passing(df, hash_expr), bloom.failing(df, hash_expr)


def _word_and_mask_sql(hash_expr: str, size: int, probes: int) -> tuple[str, str]:
    """Return SQL for a hash's word index (from its upper bits) and bit mask (from its lower bits)."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * probe}) & 63))"
        for probe in range(probes)
    )
    return (
        f"(shiftrightunsigned({hash_expr}, {6 * _MAX_PROBES}) % {size})",
        f"({' | '.join(bits)})",
    )
