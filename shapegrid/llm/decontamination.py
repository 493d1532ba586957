"""Detect and drop documents that contain benchmark items, verbatim or with small edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import get_ddl_fields
from shapegrid.llm.batches import blocks, iter_values
from shapegrid.llm.corpus import (
    KEY_BYTES,
    KEY_TYPE,
    salted_join,
    row_key,
    stage,
    text_or_empty,
    with_row_key,
)
from shapegrid.llm.edit_search import PieceIndex, normalize_text
from shapegrid.llm.piece_hashes import compute_item_keys, compute_text_keys
from shapegrid.operators.membership import BloomFilter, split_by_keys, anti_join_keys
from shapegrid.runtime import StrategyThresholds, release

ERROR_RATE = 0.1

# Approximate ratio of index size to the size of the indexed text.
_INDEX_GROWTH = 32
# Bytes of text hashed per block, chosen so that the hashes fit in the CPU cache.
_HASHED_BYTES = 1 << 16


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return ``key, item_id, distance`` for each matching document and item, where ``key`` is the row key.

    ``benchmark`` has ``item_id`` and ``text``. A document matches an item if it has a substring within
    ``floor(error_rate * length)`` character edits of the item, after normalising case and whitespace.
    There are no false negatives, however short the item; only null and blank items never match.

    If the benchmark's index fits the broadcast budget, the documents are scanned once. A larger
    benchmark, of any size, takes two scans and a join on piece hashes.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items_df = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    index_bytes = _INDEX_GROWTH * (
        items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    )
    keyed_docs = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    broadcast_budget = StrategyThresholds.of(docs.sparkSession).broadcast_bytes
    if index_bytes <= broadcast_budget:
        return stage(_scan_with_full_index(keyed_docs, items_df, error_rate))
    return stage(
        _join(
            keyed_docs,
            items_df,
            error_rate,
            parts=index_bytes // max(broadcast_budget, 1) + 1,
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return ``doc_id, contaminated, matches`` for every row; matches are ``distance, item_id``, closest first.

    Null and empty texts are never flagged, and long texts are searched in full. Duplicate rows and rows
    with null ids each produce an output row, while duplicate items are listed once. Other columns are
    ignored. An empty benchmark flags nothing, and empty input produces empty output.
    """
    matches = F.sort_array(F.collect_set(F.struct("distance", "item_id"))).alias(
        "matches"
    )
    matches_df = (
        find_benchmark_matches(docs, benchmark, error_rate).groupBy("key").agg(matches)
    )
    return (
        docs.select(row_key().alias("key"))
        .join(stage(matches_df), "key", "left")
        .select(
            "key.doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_keys_df = (
        find_benchmark_matches(docs, benchmark, error_rate).select("key").distinct()
    )
    return anti_join_keys(with_row_key(docs), contaminated_keys_df, KEY_BYTES).select(
        "row.*"
    )


def _scan_with_full_index(
    keyed_docs: DataFrame, items_df: DataFrame, error_rate: float
) -> DataFrame:
    """Search every document using a single index of all benchmark items."""
    items_table = items_df.toArrow()
    item_ids = items_table["item_id"].combine_chunks()
    index = PieceIndex(_normalize_column(items_table["text"]), error_rate)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches_by_row = (
                index.search(normalize_text(text))
                for text in iter_values(batch["text"])
            )
            hits = [
                (row_idx, *match)
                for row_idx, matches in enumerate(matches_by_row)
                for match in matches
            ]
            yield from _to_match_batches(hits, batch["key"], item_ids)

    return keyed_docs.mapInArrow(search_batches, _match_schema(items_df))


def _join(
    keyed_docs: DataFrame, items_df: DataFrame, error_rate: float, parts: int
) -> DataFrame:
    """Search each candidate document using an index of only the items that share a hash key with it.

    Each document's items are split into up to ``parts`` buckets to keep each within the broadcast budget.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            (item_ids, item_texts), offset, hits = (
                block["items"].flatten().flatten(),
                0,
                [],
            )
            for row_idx, (text, num_items) in enumerate(
                zip(
                    iter_values(block["text"]),
                    block["items"].value_lengths().to_pylist(),
                )
            ):
                index = PieceIndex(
                    _normalize_column(item_texts[offset : offset + num_items]),
                    error_rate,
                )
                hits += [
                    (row_idx, offset + item_idx, distance)
                    for item_idx, distance in index.search(normalize_text(text))
                ]
                offset += num_items
            yield from _to_match_batches(hits, block["key"], item_ids)

    items_df = stage(items_df.withColumn("item", F.monotonically_increasing_id()))
    candidates_df = _find_candidate_pairs(keyed_docs, items_df, error_rate)
    candidate_items_df = salted_join(candidates_df, items_df, ["item"], spread_by="key")
    buckets_df = candidate_items_df.groupBy(
        "key", F.pmod(F.xxhash64("item"), F.lit(parts))
    ).agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    candidate_docs, _ = split_by_keys(
        keyed_docs, candidates_df.select("key").distinct(), KEY_BYTES
    )
    return (
        candidate_docs.distinct()
        .join(buckets_df.select("key", "items"), "key")
        .mapInArrow(verify_candidates, _match_schema(items_df))
    )


def _find_candidate_pairs(
    keyed_docs: DataFrame, items_df: DataFrame, error_rate: float
) -> DataFrame:
    """Return ``key, item`` pairs with an exact piece match. A Bloom filter of item hashes prunes the scan output."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _HASHED_BYTES):
            for keys in compute_item_keys(_normalize_column(block["text"]), error_rate):
                yield keys.set_column(0, "item", block["item"].take(keys["number"]))

    def hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _HASHED_BYTES):
            row_idx, hashes = compute_text_keys(
                _normalize_column(block["text"]), widths, bloom_broadcast.value
            )
            yield pa.record_batch({"key": block["key"].take(row_idx), "hashed": hashes})

    item_keys_df = stage(
        items_df.mapInArrow(
            hash_items, "item bigint, width bigint, piece bigint, hashed bigint"
        )
    )
    num_keys, widths = item_keys_df.agg(F.count("*"), F.collect_set("width")).first()
    entries_df = item_keys_df.selectExpr("explode(array(piece, ~hashed)) AS entry")
    bloom_broadcast = keyed_docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(entries_df, "entry", 2 * num_keys).for_tasks()
    )
    hits_df = stage(
        keyed_docs.mapInArrow(hash_documents, f"key {KEY_TYPE}, hashed bigint")
    )
    joined_df = salted_join(
        hits_df,
        item_keys_df.select("hashed", "item").distinct(),
        ["hashed"],
        spread_by="key",
    )
    candidates_df = stage(joined_df.select("key", "item").distinct())
    release(item_keys_df, hits_df)
    return candidates_df


def _normalize_column(column: pa.Array | pa.ChunkedArray) -> list[str]:
    return [normalize_text(text) for text in column.to_pylist()]


def _to_match_batches(
    hits: list[tuple[int, int, int]], keys: pa.Array, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch from ``(key index, item index, distance)`` tuples, or nothing if there are none."""
    if hits:
        row_idx, item_idx, distances = (
            pa.array(values, pa.int32()) for values in zip(*hits, strict=True)
        )
        yield pa.record_batch(
            {
                "key": keys.take(row_idx),
                "item_id": item_ids.take(item_idx),
                "distance": distances,
            }
        )


def _match_schema(items_df: DataFrame) -> str:
    return ", ".join(
        [f"key {KEY_TYPE}", *get_ddl_fields(items_df, ["item_id"]), "distance int"]
    )
