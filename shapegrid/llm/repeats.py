"""Exact substring deduplication: find repeated byte sequences and remove all but their first occurrence.

A suffix array of the whole corpus would not fit in one task, so it is built in independent partitions:

1. Split texts into segments by anchor (minimizer). A segment whose anchor occurs only once contains
   no repeats, so only the passages between such segments remain candidates.
2. Deduplicate the segments of those passages before the shuffle. Anchors that are still skewed are
   replaced by longer anchors, up to the full window, which bounds the size of every partition.
3. In each task, build an enhanced suffix array of its anchors' segments and scan it for maximal repeats.
4. Use a salted join to attach each segment's repeats to all of its occurrences.
5. For repeat groups, extend the intervals across segments (see :mod:`shapegrid.llm.interval_paths`).

Hashes are only used to select candidates. Repeats are found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import get_ddl_fields
from shapegrid.llm.batches import (
    to_binary_column,
    blocks,
    flatten_bytes,
    rebatch_by_key,
)
from shapegrid.llm.corpus import (
    KEY_TYPE,
    skew_threshold,
    salted_join,
    row_key,
    stage,
    text_or_empty,
)
from shapegrid.llm.interval_paths import (
    PATH_COLUMNS,
    expand_paths,
    mark_segments,
    find_maximal_intervals,
)
from shapegrid.llm.stretches import split_into_segments
from shapegrid.llm.suffix_array import (
    LEFT_DIVERSE,
    RepeatOccurrences,
    find_maximal_repeats,
)
from shapegrid.operators.membership import split_by_keys
from shapegrid.operators.skew import (
    find_skewed_keys,
    join_salted,
    skewed_keys_from_counts,
)
from shapegrid.runtime import get_parallelism, release

MIN_LENGTH = 100

# Maximum number of distinct segments per anchor in a single suffix array.
_MAX_VARIANTS = 20_000

# The bytes just before and after a passage or segment; LEFT_DIVERSE if no repeat can include them.
_FLANK_COLUMNS = ["before", "after"]
# Byte range covered by a segment's repeats. Copies count all repeats; the original only those that also occur earlier.
_EXTENT_COLUMNS = ["copy_low", "copy_high", "original_low", "original_high"]
_GROUP_STATS_TYPE = "struct<count: bigint, occurrences: bigint, longest: struct<length: int, occurrences: bigint, start: int>>"


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, with_groups: bool = False
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id, n_bytes, removed, kept`` for every row.

    ``removed`` lists the merged ``start, end`` ranges and ``kept`` holds the remaining bytes. A byte is
    removed if it lies in a window of ``min_length`` UTF-8 bytes that also occurs earlier, in the same
    document or one with a smaller id. Repeats are detected on the original input, may overlap, and
    never span documents. Removal can split a multi-byte character, so ``kept`` is binary.

    ``with_groups`` adds a ``groups`` column summarizing the groups from :func:`find_repeat_groups` that
    first occur in the document: their ``count``, their ``occurrences`` in the corpus, and the ``longest``
    (ties go to the most frequent, then the last). It is null if there are no such groups.

    Null texts are treated as empty, texts under ``min_length`` bytes are unchanged, and long texts are
    searched in full. Rows with the same id and text count as one document, and each gets its result.
    Null ids sort last, and different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input returns no rows.
    """
    keyed_docs = _select_keyed_content(docs)
    repeats = _find_repeats_by_document(keyed_docs, min_length)
    removals = repeats.select("key", "ranges")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    if with_groups:
        group_stats = F.struct(
            F.count("*"),
            F.sum("occurrences"),
            F.max(F.struct("length", "occurrences", "first.start")),
        )
        groups = find_maximal_intervals(expand_paths(repeats, min_length)).groupBy(
            "first.key"
        )
        removals = removals.join(
            stage(groups.agg(group_stats.cast(_GROUP_STATS_TYPE).alias("groups"))),
            "key",
            "left",
        )
        schema += f", groups {_GROUP_STATS_TYPE}"
    docs_with_ranges = keyed_docs.join(removals, "key", "left").select(
        "key.doc_id", "content", *removals.columns[1:]
    )
    return docs_with_ranges.mapInArrow(_remove_byte_ranges, schema)


def find_repeat_groups(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``first_doc_id, first_start, length, doc_id, start`` for every occurrence of every maximal repeat.

    Offsets and lengths are in bytes. A repeat of at least ``min_length`` bytes is maximal if its
    occurrences differ in both the preceding and the following byte, where a text boundary differs from
    everything. A group is identified by its earliest occurrence and its length. Groups can be nested, so
    many near-duplicates or a periodic text can produce far more occurrences than there are input bytes.
    Nulls, duplicate rows and other edge cases are handled as in :func:`remove_repeats`.
    """
    repeats = _find_repeats_by_document(_select_keyed_content(docs), min_length)
    paths = stage(expand_paths(repeats, min_length))
    release(repeats)
    members = paths.select(
        *PATH_COLUMNS, "key", "start", F.col("length").alias("reach")
    )
    joined = salted_join(
        members, find_maximal_intervals(paths), PATH_COLUMNS, spread_by="key, start"
    ).where("length <= reach")
    return joined.selectExpr(
        "first.key.doc_id AS first_doc_id",
        "first.start AS first_start",
        "length",
        "key.doc_id",
        "start",
    )


def _find_repeats_by_document(docs: DataFrame, window: int) -> DataFrame:
    """Return the sorted ``ranges`` that also occur earlier and the marked segments (``stretches``) per ``key`` with repeats."""
    index = _RepeatIndex.build(_deduplicate_rows(docs), window)
    is_original = F.struct("key", "start") == F.col("original")
    low, high = (
        (
            F.col("start")
            + F.when(is_original, F.col(f"original_{bound}")).otherwise(
                F.col(f"copy_{bound}")
            )
        ).alias(bound)
        for bound in ("low", "high")
    )
    repeats = stage(
        index.occurrences()
        .select("key", "start", "marks", low, high)
        .where("low IS NOT NULL OR length(marks) > 0")
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(low, high)) FILTER (WHERE low IS NOT NULL)) AS ranges"
            ),
            F.expr(
                "collect_list(struct(start, marks)) FILTER (WHERE length(marks) > 0) AS stretches"
            ),
        )
    )
    index.release()
    return repeats


@dataclass(frozen=True)
class _RepeatIndex:
    """Candidate segments, the distinct segments with their counts and first occurrences, and their staged tables."""

    stretches: DataFrame
    distinct: DataFrame
    tables: list[DataFrame]
    window: int

    @classmethod
    def build(cls, docs: DataFrame, window: int) -> _RepeatIndex:
        if window < 1:
            raise ValueError("min_length must be at least 1")
        gram_sizes = sorted({max(window // 3 - 1, 1), max(3 * window // 4, 1), window})
        unique_flanks = dict.fromkeys(_FLANK_COLUMNS, F.lit(LEFT_DIVERSE).cast("short"))
        passages = stage(
            _find_candidate_passages(docs, window, gram_sizes[0]).withColumns(
                unique_flanks
            )
        )
        levels, staged_tables = [], []
        for gram in gram_sizes:
            segments = _segment_passages(passages, window, gram)
            first_occurrence = F.min(F.struct("key", "start")).alias("original")
            grouped = segments.groupBy("anchor", "content", *_FLANK_COLUMNS)
            distinct_segments = stage(
                grouped.agg(first_occurrence, F.count("*").alias("count"))
            )
            staged_tables += [passages, distinct_segments]
            skewed_anchors = find_skewed_keys(
                distinct_segments,
                ["anchor"],
                min(2 * skew_threshold(distinct_segments), _MAX_VARIANTS),
            )
            if skewed_anchors is None or gram == window:
                levels.append([segments, distinct_segments])
                break
            levels.append(
                [
                    df.join(skewed_anchors, "anchor", "left_anti")
                    for df in (segments, distinct_segments)
                ]
            )
            passages = stage(
                segments.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
            )
        return cls(
            *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels, strict=True)),
            staged_tables,
            window,
        )

    def occurrences(self) -> DataFrame:
        """Return ``key, start`` for each segment containing a repeat, with its :func:`_find_segment_repeats` results."""
        content_with_flanks = F.concat(
            F.concat_ws(" ", *_FLANK_COLUMNS, F.lit("")).cast("binary"), "content"
        )
        digest = F.substring(F.unhex(F.sha2(content_with_flanks, 256)), 1, 16).alias(
            "digest"
        )
        repeats = _find_segment_repeats(self.distinct, self.window).select(
            digest, "original", "marks", *_EXTENT_COLUMNS
        )
        threshold = skew_threshold(self.distinct)
        skewed_counts = self.distinct.where(F.col("count") > threshold).select(
            digest, "count"
        )
        skewed_keys = skewed_keys_from_counts(
            skewed_counts, ["digest"], threshold, "salts"
        )
        return join_salted(
            self.stretches.select(digest, "key", "start"),
            repeats,
            ["digest"],
            "key, start",
            skewed_keys,
        )

    def release(self) -> None:
        release(*self.tables)


def _select_keyed_content(docs: DataFrame) -> DataFrame:
    content = text_or_empty().cast("binary").alias("content")
    return docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), content)


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Drop duplicate rows, shuffling only those whose id is null or not unique."""
    hashed_docs = docs.withColumn("name", F.xxhash64("doc_id"))
    duplicate_keys = (
        hashed_docs.groupBy("name").count().where("count > 1").select("name")
    )
    if duplicate_keys.isEmpty():
        return docs
    candidate_rows, unique_rows = split_by_keys(
        hashed_docs, duplicate_keys, row_bytes=16
    )
    return unique_rows.union(candidate_rows.distinct()).drop("name")


def _compute_repeat_extents(
    repeats: RepeatOccurrences, selection: np.ndarray | slice, num_segments: int
) -> list[pa.Array]:
    """Return the start and end of each segment's selected repeats, or null if none. A segment's repeats all overlap."""
    low = np.full(num_segments, np.iinfo(np.int32).max, np.int32)
    high = np.zeros(num_segments, np.int32)
    np.minimum.at(low, repeats.row[selection], repeats.offset[selection])
    np.maximum.at(
        high, repeats.row[selection], (repeats.offset + repeats.length)[selection]
    )
    return [pa.array(bound, mask=high == 0) for bound in (low, high)]


def _find_candidate_passages(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """Return ``key, start, content`` for each run of windows whose anchors occur more than once.

    Only anchors and positions are shuffled to find the runs. Positions identify a document by id alone,
    so a document whose id is null or not unique is treated as a candidate in its entirety.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "content"):
            segments = split_into_segments(
                *flatten_bytes(block["content"]), window, gram
            )
            prunable_windows = np.where(segments.periodic, 0, segments.windows)
            columns = [
                segments.anchor,
                block["doc_id"].take(segments.row),
                segments.start,
                prunable_windows,
            ]
            yield pa.record_batch(
                columns, names=["anchor", "doc_id", "start", "windows"]
            )

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "content"):
            data, bounds = flatten_bytes(block["content"])
            row, low, high = _flatten_ranges(block["ranges"])
            size = np.minimum(high + window - 1, np.diff(bounds)[row]) - low
            row, low, size = (values[size >= window] for values in (row, low, size))
            columns = [
                block["key"].take(row),
                low.astype(np.int32),
                _extract_substrings(data, bounds[row] + low, size),
            ]
            yield pa.record_batch(columns, names=["key", "start", "content"])

    unique_segments = (
        docs.select("doc_id", "content")
        .mapInArrow(
            extract_anchors, "anchor bigint, doc_id bigint, start int, windows int"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in ("doc_id", "start", "windows")),
        )
        .where("count = 1 AND windows > 0 AND doc_id IS NOT NULL")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(start) AS starts"),
            F.expr("array_append(collect_list(start + windows), 0) AS ends"),
        )
    )
    # Find the gaps between unique segments. Boundaries shared by adjacent segments cancel out.
    gaps = unique_segments.selectExpr(
        "doc_id",
        "sort_array(array_except(ends, starts)) AS low",
        "sort_array(array_except(starts, ends)) AS high",
    ).join(docs.groupBy("doc_id").count().where("count = 1"), "doc_id", "left_semi")
    ranges_expr = "coalesce(arrays_zip(low, high), array(struct(0 AS low, int(NULL) AS high))) AS ranges"
    docs_with_ranges = docs.join(gaps, "doc_id", "left").selectExpr(
        "key", "content", ranges_expr
    )
    return docs_with_ranges.mapInArrow(
        slice_passages, f"key {KEY_TYPE}, start int, content binary"
    )


def _segment_passages(passages: DataFrame, window: int, gram: int) -> DataFrame:
    """Split passages into segments and return ``anchor, key, start, content, before, after`` for each."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "content"):
            data, bounds = flatten_bytes(block["content"])
            segments = split_into_segments(data, bounds, window, gram)
            low = bounds[segments.row] + segments.start
            size = segments.windows + window - 1
            start, before, after = (
                block[name].to_numpy()[segments.row]
                for name in ("start", *_FLANK_COLUMNS)
            )
            before = np.where(segments.start > 0, data[low - 1], before)
            after = np.where(
                low + size < bounds[segments.row + 1],
                data.take(low + size, mode="clip"),
                after,
            )
            columns = [
                segments.anchor,
                block["key"].take(segments.row),
                start + segments.start,
                _extract_substrings(data, low, size),
            ]
            yield pa.record_batch(
                [*columns, before, after],
                names=["anchor", "key", "start", "content", *_FLANK_COLUMNS],
            )

    schema = f"anchor bigint, key {KEY_TYPE}, start int, content binary, before smallint, after smallint"
    return passages.mapInArrow(split_passages, schema)


def _find_segment_repeats(distinct_segments: DataFrame, window: int) -> DataFrame:
    """Return the distinct segments containing a maximal repeat, with their extents and the ``marks`` used to extend them."""
    passthrough_columns = ["content", *_FLANK_COLUMNS, "original"]

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            (data, bounds), counts = (
                flatten_bytes(batch["content"]),
                batch["count"].to_numpy(),
            )
            repeats = find_maximal_repeats(data, bounds, counts > 1, window)
            is_duplicate = (repeats.row != repeats.first_row) | (
                repeats.offset != repeats.first_offset
            )
            extents = [
                *_compute_repeat_extents(repeats, slice(None), len(batch)),
                *_compute_repeat_extents(repeats, is_duplicate, len(batch)),
            ]
            marks = mark_segments(
                data,
                bounds,
                [batch[name].to_numpy() for name in _FLANK_COLUMNS],
                counts,
                repeats,
                window,
            )
            columns = [*batch.select(passthrough_columns).columns, marks, *extents]
            annotated = pa.record_batch(
                columns, names=[*passthrough_columns, "marks", *_EXTENT_COLUMNS]
            )
            yield annotated.filter(annotated["copy_low"].is_valid())

    schema = ", ".join(
        [
            *get_ddl_fields(distinct_segments, passthrough_columns),
            "marks binary",
            *(f"{name} int" for name in _EXTENT_COLUMNS),
        ]
    )
    by_anchor = distinct_segments.repartition(
        get_parallelism(distinct_segments.sparkSession), "anchor"
    )
    return by_anchor.sortWithinPartitions("anchor", "original").mapInArrow(
        find_repeats, schema
    )


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent ranges and remove them from its content. Ranges must be sorted."""
    for block in blocks(batches, "content"):
        data, bounds = flatten_bytes(block["content"])
        row, low, high = _flatten_ranges(block["ranges"])
        low, high = bounds[row] + low, np.maximum.accumulate(bounds[row] + high)
        is_new_range = (np.diff(row, prepend=-1) > 0) | (low > np.roll(high, 1))
        row, low, high = (
            row[is_new_range],
            low[is_new_range],
            high[np.roll(is_new_range, -1)],
        )

        split_points = np.concatenate(
            [[0], np.column_stack([low, high]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
        )
        span_offsets = row.searchsorted(np.arange(len(bounds)))
        kept_bytes = to_binary_column(
            data[keep_mask], bounds - np.append(0, np.cumsum(high - low))[span_offsets]
        )
        relative_bounds = [
            (bound - bounds[row]).astype(np.int32) for bound in (low, high)
        ]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        columns = [
            block["doc_id"],
            np.diff(bounds),
            pa.ListArray.from_arrays(span_offsets, spans),
            kept_bytes,
        ]
        passthrough = block.drop_columns(["doc_id", "content", "ranges"])
        names = ["doc_id", "n_bytes", "removed", "kept", *passthrough.column_names]
        yield pa.record_batch([*columns, *passthrough.columns], names=names)


def _flatten_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten per-row ranges into ``row, low, high`` arrays. A null ``high`` is treated as unbounded."""
    low, high = ranges.flatten().flatten()
    columns = ranges.value_parent_indices(), low, high.fill_null(np.iinfo(np.int32).max)
    return tuple(column.to_numpy().astype(np.int64) for column in columns)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    text = data.tobytes()
    ranges = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([text[low:high] for low, high in ranges], pa.binary())
