"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.batches import iter_values
from shapegrid.llm.corpus import (
    KEY_BYTES,
    salted_join,
    row_key,
    stage,
    text_or_empty,
    with_row_key,
)
from shapegrid.llm.pivot_tables import find_near_duplicate_edges
from shapegrid.operators.graph import connected_components
from shapegrid.operators.membership import split_by_keys, anti_join_keys
from shapegrid.runtime import release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. Lowercasing and
    whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, fingerprint, component_id, group_size`` for every row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is the
    smallest id in the connected component. Exact duplicates share a fingerprint and only distinct
    fingerprints are compared, so groups are never expanded into pairs, regardless of size.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are
    hashed in full. Duplicate rows and rows with null ids are preserved; ``component_id`` is null only
    if every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_group_representatives(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` group, with all of its columns.

    Among rows with the same id and text, an arbitrary one is kept. Other near-duplicates are filtered
    out during the scan, so only these exact duplicates are shuffled, plus any rows that pass the
    prefilter when the set of keys to drop is very large.
    """
    duplicate_groups = _assign_group_representatives(
        docs, shingle_words, max_distance
    ).where("group_size > 1")
    key_counts = duplicate_groups.groupBy(
        "key", F.expr("key != leader AS loses")
    ).count()
    affected_keys = stage(key_counts.where("loses OR count > 1"))
    rows = anti_join_keys(
        with_row_key(docs), affected_keys.where("loses").select("key"), KEY_BYTES
    )
    if not (duplicate_keys := affected_keys.where("NOT loses").select("key")).isEmpty():
        candidate_rows, unique_rows = split_by_keys(rows, duplicate_keys, KEY_BYTES)
        rows = unique_rows.union(candidate_rows.dropDuplicates(["key"]))
    return rows.select("row.*")


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key, fingerprint, leader, group_size`` for every row, where ``leader`` is the group's smallest key."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_values(column)],
            pa.int64(),
        )

    fingerprints = stage(
        docs.select(
            row_key().alias("key"),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    distinct_fingerprints = stage(fingerprints.select("fingerprint").distinct())
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    labeled = salted_join(
        fingerprints, components, ["fingerprint"], spread_by="key", how="left"
    )
    labeled = stage(labeled.withColumn("root", F.coalesce("root", "fingerprint")))
    release(fingerprints, distinct_fingerprints)
    representatives = labeled.groupBy("root").agg(
        F.min("key").alias("leader"), F.count("*").alias("group_size")
    )
    return salted_join(labeled, representatives, ["root"], spread_by="key")
