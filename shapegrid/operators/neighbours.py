"""Find the nearest neighbours of every series in a collection, at any distance.

Grid voting only finds close pairs. Here a seeded sample of the series serves as *pivots*, each series is
assigned to the inverted lists of its nearest pivots, and series that share a list are compared.
Neighbours are held in one array per series, ``nearest``, of ``distance, neighbor_id`` in ascending order.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import iter_chunks, get_ddl_fields, append_columns
from shapegrid.functions.blocks import SeriesBlock, BlockComparison, ComparisonSide
from shapegrid.functions.expressions import in_sample
from shapegrid.functions.numeric import to_distance
from shapegrid.functions.pivots import PivotHierarchy
from shapegrid.operators.copies import DuplicateGroups, compute_fingerprints
from shapegrid.operators.search import Criteria, scan_matches
from shapegrid.operators.sketching import deduplicate_points
from shapegrid.operators.skew import only_ids
from shapegrid.operators.tiles import (
    PairJob,
    Waves,
    compare_across,
    compare_within,
    assign_bins,
    assign_shared_bins,
)
from shapegrid.operators.topk import top_k
from shapegrid.runtime import (
    StrategyThresholds,
    log,
    materialize,
    release,
    write_and_release_shuffle,
    write_and_read,
)

_NEAREST_SCHEMA = (
    "series_id bigint, nearest array<struct<distance: double, neighbor_id: bigint>>"
)
_PIVOT_LIST_SIDE = ComparisonSide(["series_id", "pivot_id"])
_PIVOT_JOIN_KEY = "array(xxhash64(pivot_id))"
_PIVOT_ASSIGNMENT_ROWS = 8192
# With 256 series per pivot, this many levels cover four billion series.
_LEVELS_PER_SCAN = 4

# Candidates are verified against growing splits of the collection, and most are pruned after the first.
_SPLIT_SIXTEENTHS = (0, 1, 4, 16)


@dataclass(frozen=True)
class PivotLists:
    """Inverted lists with one pivot per ``series_per_pivot`` series. Each series is assigned to ``lists`` pivots."""

    lists: int = 3
    series_per_pivot: int = 256
    seed: int = 1

    def __post_init__(self) -> None:
        if self.lists < 1 or self.series_per_pivot < 2:
            raise ValueError(
                "a series needs at least one list, and a pivot at least two series"
            )

    def neighbours(
        self,
        shapes: DataFrame,
        length: int,
        count: int,
        k: int,
        first_look: bool = False,
    ) -> DataFrame:
        """Compute and store the ``k`` nearest neighbours within shared lists for each of ``count`` distinct series."""
        assigned = self._enlist(shapes, shapes, length, count)
        # Use more bins than lists so that a tile rarely contains two lists.
        binned = assign_bins(
            _explode_pivots(assigned), _PIVOT_JOIN_KEY, count * self.lists, per_tile=32
        )
        waves = Waves.within(binned, count, first_look)
        job = _nearest_job(k, _PIVOT_LIST_SIDE)
        compare = partial(
            compare_within, both_orders=True, first_look=first_look, tasks=waves.tasks
        )
        nearest = _merge_neighbours_by_wave(
            (
                compare(binned.where(in_wave), _PIVOT_JOIN_KEY, job)
                for in_wave in waves.shares
            ),
            k,
        )
        release(assigned)
        return nearest

    def recall(self, ground_truth: DataFrame, shapes: DataFrame, length: int) -> float:
        """Return the fraction of true neighbours that share a list with their series and so would be found."""
        expected = ground_truth.selectExpr(
            "series_id", "explode(nearest.neighbor_id) AS neighbor_id"
        )
        ids = expected.selectExpr(
            "explode(array(series_id, neighbor_id)) AS series_id"
        ).distinct()
        assigned = self._enlist(only_ids(shapes, ids), shapes, length, ids.count())
        pivot_ids = assigned.select("series_id", "pivot_ids")
        pairs = expected.join(pivot_ids, "series_id").join(
            pivot_ids.toDF("neighbor_id", "other_ids"), "neighbor_id"
        )
        hit_rate = pairs.selectExpr(
            "coalesce(avg(int(arrays_overlap(pivot_ids, other_ids))), 1D)"
        ).first()[0]
        release(assigned)
        return hit_rate

    def _enlist(
        self, some: DataFrame, shapes: DataFrame, length: int, count: int
    ) -> DataFrame:
        """Add the ``pivot_ids`` of the nearest pivots to ``some``, a subset of about ``count`` rows of ``shapes``.

        Pivots form a hierarchy that is traversed top-down. All series start in one list, and at each
        level they are reassigned to the nearest pivots that share a list with them. Levels that fit
        the broadcast budget are processed in a single scan, and any lower levels in tiles.
        """
        levels = dict(reversed(list(self._levels(shapes))))
        max_broadcast_rows = StrategyThresholds.of(
            shapes.sparkSession
        ).broadcast_bytes // (4 * length + 32)
        broadcast_levels = [
            is_pivot for is_pivot, size in levels.items() if size <= max_broadcast_rows
        ]
        tiled_levels = list(levels)[len(broadcast_levels) :]
        if tiled_levels:
            some = some.where(f"NOT ({tiled_levels[-1]})").union(
                shapes.where(tiled_levels[-1])
            )
        assigned = (
            self._enlist_in_scan(some, shapes, broadcast_levels)
            if broadcast_levels
            else some.selectExpr("*", "array(0L) AS pivot_ids")
        )
        job = _nearest_job(self.lists, _PIVOT_LIST_SIDE)
        for is_pivot in tiled_levels:
            sides = assign_shared_bins(
                _explode_pivots(assigned),
                _explode_pivots(assigned.where(is_pivot)),
                _PIVOT_JOIN_KEY,
                count,
            )
            wave_filters = Waves.of(
                shapes.sparkSession, count * self.lists, count
            ).shares
            results = (
                compare_across(
                    *(side.where(in_wave) for side in sides), _PIVOT_JOIN_KEY, job
                )
                for in_wave in wave_filters
            )
            previous = assigned
            nearest = _merge_neighbours_by_wave(results, self.lists)
            pivot_ids = nearest.selectExpr(
                "series_id", "nearest.neighbor_id AS pivot_ids"
            )
            assigned = write_and_release_shuffle(some.join(pivot_ids, "series_id"))
            release(previous, nearest)
        return assigned

    def _enlist_in_scan(
        self, some: DataFrame, shapes: DataFrame, levels: list[str]
    ) -> DataFrame:
        flags = {
            f"on_level_{level}": F.expr(is_pivot)
            for level, is_pivot in enumerate(levels)
        }
        lowest_level = shapes.where(levels[-1]).withColumns(flags).toArrow()
        tables = [
            lowest_level.select(shapes.columns).filter(lowest_level[flag])
            for flag in flags
        ]
        broadcast_tables = shapes.sparkSession.sparkContext.broadcast(tables)
        num_lists = self.lists

        def read_block(table: pa.Table) -> SeriesBlock:
            return SeriesBlock.read(table, ComparisonSide(), None, skip_flat=False)

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [read_block(table) for table in broadcast_tables.value]
            pivots = PivotHierarchy(blocks, num_lists)
            ids = blocks[-1].column("series_id")
            for block in map(read_block, iter_chunks(batches, _PIVOT_ASSIGNMENT_ROWS)):
                i, j = pivots.nearest(block)
                offsets = np.searchsorted(i, np.arange(len(block) + 1)).astype(np.int32)
                new_columns = {"pivot_ids": pa.ListArray.from_arrays(offsets, ids[j])}
                yield from append_columns(block.rows, new_columns).to_batches()

        schema = ", ".join(
            [*get_ddl_fields(some, some.columns), "pivot_ids array<bigint>"]
        )
        assigned = write_and_release_shuffle(some.mapInArrow(assign_pivots, schema))
        broadcast_tables.unpersist()
        return assigned

    def _levels(self, shapes: DataFrame) -> Iterator[tuple[str, int]]:
        """Yield each level's pivot predicate and size, bottom-up, until every series would be in all lists."""
        sample_filters = (
            in_sample(1 / self.series_per_pivot, seed)
            for seed in itertools.count(self.seed)
        )
        for conditions in itertools.batched(
            itertools.accumulate(sample_filters, "{} AND {}".format), _LEVELS_PER_SCAN
        ):
            sizes = (
                shapes.where(conditions[0])
                .selectExpr(*map("count_if({})".format, conditions))
                .first()
            )
            for is_pivot, size in zip(conditions, sizes, strict=True):
                if size <= self.lists:
                    return
                yield is_pivot, size


def knn_graph(
    series: DataFrame,
    length: int,
    k: int = 10,
    recall: float = 0.93,
    margin: float = 0.03,
    confidence: float = 0.999,
    pivots: PivotLists = PivotLists(lists=4),
) -> DataFrame:
    """Build an approximate k-NN graph of the non-flat series as ``series_id, rank, neighbor_id, distance``.

    Distances are exact. Recall is measured on a sample of the series against an exact scan, and the
    number of lists per series is increased until it reaches ``recall``; only then is the graph built. By
    Hoeffding's inequality the sample is large enough that, with the given ``confidence``, the true recall
    is at most ``margin`` lower. A series with fewer than ``k`` candidates falls back to exact search.
    """
    if not 0 <= recall <= 1:
        raise ValueError(f"recall must be in [0, 1], not {recall}")
    duplicates, shapes = _distinct_shapes(series, k)
    count = shapes.count()
    sample_size = -math.log(1 - confidence) / (2 * margin**2)
    sample = shapes.where(in_sample(sample_size / max(count, 1), pivots.seed - 1))
    ground_truth = write_and_read(_exact_neighbours(sample, shapes, length, k))
    while (sample_recall := pivots.recall(ground_truth, shapes, length)) < recall:
        pivots = replace(pivots, lists=pivots.lists + max(1, pivots.lists // 3))
    log.info(
        "neighbour graph: recall %.3f on the audited series with %d lists per series",
        sample_recall,
        pivots.lists,
    )

    graph = pivots.neighbours(shapes, length, count, k)
    complete = graph.where(f"size(nearest) = {min(k, count - 1)}")
    if complete.count() < count:
        complete = complete.union(
            _exact_neighbours(
                shapes.join(complete, "series_id", "left_anti"), shapes, length, k
            )
        )
    # Duplicates reuse the neighbours of their group's lowest id, adding that id and excluding their own.
    nearest_with_self = "sort_array(array_append(nearest, struct(0D AS distance, series_id AS neighbor_id))) AS nearest"
    expanded = duplicates.spread(
        duplicates.groups()
        .join(complete, "series_id")
        .selectExpr("fingerprint", nearest_with_self)
    )
    nearest_without_self = (
        f"slice(filter(nearest, other -> other.neighbor_id != series_id), 1, {k})"
    )
    ranked = expanded.selectExpr(
        "series_id", f"posexplode({nearest_without_self}) AS (pos, other)"
    )
    return ranked.selectExpr(
        "series_id", "pos + 1 AS rank", "other.neighbor_id", "other.distance"
    )


def discords(
    series: DataFrame,
    length: int,
    k: int = 10,
    first_suspects: int = 2048,
    pivots: PivotLists = PivotLists(lists=1),
) -> DataFrame:
    """Return the exact top ``k`` discords as ``rank, series_id, neighbor_id, distance``.

    Discords are the non-flat series farthest from their nearest neighbour. The nearest series in a
    shared list gives an upper bound on that distance. The series with the highest bounds are searched
    exactly to set a threshold. Any other series whose bound still passes the threshold is compared with
    growing splits of the collection until it is pruned or its distance is exact.
    """
    _, shapes = _distinct_shapes(series, k)
    approx_neighbours = pivots.neighbours(
        shapes, length, shapes.count(), 1, first_look=True
    )
    bounds = materialize(
        shapes.select("series_id").join(approx_neighbours, "series_id", "left")
    )
    distance = F.expr("coalesce(nearest[0].distance, double('Infinity'))")

    def select_farthest(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy(distance.desc(), "series_id").limit(limit)

    top_candidates = shapes.join(
        F.broadcast(select_farthest(bounds, max(first_suspects, k))),
        "series_id",
        "left_semi",
    )
    verified = materialize(_exact_neighbours(top_candidates, shapes, length, 1))
    top_rows = select_farthest(verified, k).select(distance, "series_id").collect()
    if len(top_rows) == k:
        threshold, last_id = top_rows[-1]
        passes_threshold = (distance > threshold) | (
            (distance == threshold) & (F.col("series_id") < last_id)
        )
        candidates = bounds.where(passes_threshold).join(
            F.broadcast(verified), "series_id", "left_anti"
        )
        if not candidates.isEmpty():
            verified = verified.union(
                _verify_candidates(candidates, passes_threshold, shapes, length)
            )
    top = select_farthest(verified, k).selectExpr("series_id", "inline(nearest)")
    sorted_top = top.agg(
        F.expr(
            "sort_array(collect_list(struct(-distance, series_id, neighbor_id, distance))) AS top"
        )
    )
    ranked = sorted_top.selectExpr("posexplode(top) AS (pos, one)")
    return ranked.selectExpr(
        "pos + 1 AS rank", "one.series_id", "one.neighbor_id", "one.distance"
    )


def _verify_candidates(
    candidates: DataFrame, passes_threshold: Column, shapes: DataFrame, length: int
) -> DataFrame:
    """Return the candidates whose exact ``nearest`` passes the threshold, fetching their points only once."""
    candidates = write_and_read(
        candidates.join(only_ids(shapes, candidates), "series_id")
    )
    for split in _progressive_splits(shapes):
        if candidates.isEmpty():
            break
        neighbours = (
            candidates.drop("points")
            .dropna()
            .union(_exact_neighbours(candidates, split, length, 1))
        )
        previous = candidates
        candidates = materialize(
            _merge_neighbours(neighbours, 1, every=candidates).where(passes_threshold)
        )
        release(previous)
    return candidates.drop("points").dropna()


def _progressive_splits(shapes: DataFrame) -> list[DataFrame]:
    """Split the stored ``shapes`` on file boundaries, so that each file is read once across all splits.

    The files are hash-partitioned by series id, which makes each split an unbiased sample.
    """
    names = sorted(path.rpartition("/")[2] for path in shapes.inputFiles())
    boundaries = sorted(
        {
            math.ceil(len(names) * part / _SPLIT_SIXTEENTHS[-1])
            for part in _SPLIT_SIXTEENTHS
        }
    )
    file_name = shapes.metadataColumn("_metadata")["file_name"]
    return [
        shapes.where(file_name.isin(names[start:end]))
        for start, end in itertools.pairwise(boundaries)
    ]


def _distinct_shapes(series: DataFrame, k: int) -> tuple[DuplicateGroups, DataFrame]:
    """Return the duplicate groups and the non-flat series, keeping only the ``k + 1`` per group that k-NN needs."""
    duplicates = DuplicateGroups.of(compute_fingerprints(series, skip_flat=True))
    return duplicates, write_and_release_shuffle(
        deduplicate_points(series).join(
            duplicates.lowest(k + 1), "series_id", "left_semi"
        )
    )


def _explode_pivots(assigned: DataFrame) -> DataFrame:
    return assigned.selectExpr("series_id", "points", "explode(pivot_ids) AS pivot_id")


def _nearest_job(k: int, side: ComparisonSide) -> PairJob:
    def select_nearest(pairs: BlockComparison) -> Iterator[pa.Table]:
        i, j, squared_distances = pairs.measure(pairs.open, k)
        neighbours = pa.StructArray.from_arrays(
            [to_distance(squared_distances), pairs.right.column("series_id")[j]],
            ["distance", "neighbor_id"],
        )
        row_indices, starts = np.unique(i, return_index=True)
        nearest = pa.ListArray.from_arrays(
            np.append(starts, len(i)).astype(np.int32), neighbours
        )
        yield append_columns(
            pairs.left.output(row_indices).select(["series_id"]), {"nearest": nearest}
        )

    return PairJob(select_nearest, _NEAREST_SCHEMA, side, side)


def _merge_neighbours(
    lists: DataFrame, k: int, every: DataFrame | None = None
) -> DataFrame:
    """Merge per-tile neighbour lists into the top ``k`` per series. Rows of ``every`` are kept even if unmatched."""
    nearest = f"slice(sort_array(array_distinct(flatten(collect_list(nearest)))), 1, {k}) AS nearest"
    merged = lists.repartition("series_id").groupBy("series_id").agg(F.expr(nearest))
    return (
        merged
        if every is None
        else every.drop("nearest").join(merged, "series_id", "left")
    )


def _merge_neighbours_by_wave(waves: Iterable[DataFrame], k: int) -> DataFrame:
    """Apply :func:`_merge_neighbours` incrementally, storing the result and releasing shuffle files after each wave."""
    waves = iter(waves)
    merged = write_and_release_shuffle(_merge_neighbours(next(waves), k))
    for wave in waves:
        previous = merged
        merged = write_and_release_shuffle(_merge_neighbours(wave.union(merged), k))
        release(previous)
    return merged


def _exact_neighbours(
    some: DataFrame, shapes: DataFrame, length: int, k: int
) -> DataFrame:
    matches = scan_matches(
        shapes,
        some.withColumnRenamed("series_id", "query_id"),
        Criteria(length),
        k=k + 1,
    )
    nearest = F.expr(
        "sort_array(collect_list(struct(distance, series_id AS neighbor_id)))"
    )
    ranked = top_k(matches.where("series_id != query_id"), k)
    return ranked.groupBy("query_id").agg(nearest).toDF("series_id", "nearest")
