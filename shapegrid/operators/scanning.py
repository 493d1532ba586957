"""Compare a batch of queries against a collection of series.

A batch that fits the broadcast budget is broadcast, so the collection is scanned once and not shuffled.
A batch several times that size is split across multiple scans, which are cheap relative to the
comparisons. Only a very large batch is shuffled with the series: by bands of grids if the job requires
votes, and otherwise into tiles that cover all pairs.

Stored series include their packed cells, so a batch is joined on those once that is cheaper than scanning
(see ``operators.partners``). The cutoff is higher when ``min_votes`` is so low that most series are candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import iter_chunks, to_matrix
from shapegrid.functions.band_lookup import BandLookup
from shapegrid.functions.blocks import ComparisonSide, count_pairwise_votes
from shapegrid.functions.numeric import znormalize
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.model import GridModel
from shapegrid.operators.banding import Bands, compare_candidates_across
from shapegrid.operators.copies import limit_duplicates
from shapegrid.operators.partners import compare_with_stored, stored_bands
from shapegrid.operators.probes import compare_multi_probe
from shapegrid.operators.skew import only_ids
from shapegrid.operators.tiles import PairJob, compare_across, assign_shared_bins
from shapegrid.runtime import StrategyThresholds, collect_if_small, materialize

_MAX_SCANS = 16
# A join on stored cells costs about as much as this many scans.
_SCANS_PER_JOIN = 4
_MAX_INLINE_QUERIES = 8
_QUERIES_PER_STEP = 32
# If more than this fraction of the series are candidates, every page contains one, so an id filter prunes nothing.
_MAX_LISTED_SHARE = 0.001
_CONSTANT_JOIN_KEY = "array(0L)"
# One band lookup, or verifying one collision, costs about as much as counting votes for this many pairs in a block.
_PAIRS_PER_LOOKUP = 25

# Maps the packed cells of a batch of series to the (query indices, series indices) blocks to compare.
_CandidateFilter = Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]


def compare_with_queries(
    queries: DataFrame, series: DataFrame, length: int, job: PairJob, min_votes: int = 0
) -> DataFrame:
    """Run ``job`` with queries on the left and series on the right.

    Pairs with fewer than ``min_votes`` votes may be skipped; at 0, all pairs across two blocks are eligible.
    A duplicate series row may be processed once per scanned chunk, so the job must tolerate duplicates
    or be given deduplicated input.
    """
    queries, series = _select_required_columns(
        queries, job.left, job.model
    ), _select_required_columns(series, job.right, job.model)
    row_bytes = _estimate_row_bytes(length, len(job.left.carry))
    collected_queries = collect_if_small(queries, row_bytes)
    if collected_queries is not None:
        return _scan(collected_queries, series, job, min_votes)

    queries = materialize(queries.dropDuplicates(list(job.left.key)))
    query_count = queries.count()
    broadcast_bytes = StrategyThresholds.of(queries.sparkSession).broadcast_bytes
    total_bytes = query_count * row_bytes
    if _can_vote_on_stored_cells(job, min_votes):
        bands = stored_bands(job, min_votes, query_count)
        is_selective = bands.chance * _PAIRS_PER_LOOKUP < 1
        if (
            total_bytes
            > (_SCANS_PER_JOIN if is_selective else _MAX_SCANS) * broadcast_bytes
        ):
            return compare_with_stored(queries, series, job, bands)
    if total_bytes <= _MAX_SCANS * broadcast_bytes:
        num_scans = math.ceil(total_bytes / broadcast_bytes)
        batch_id_expr = f"pmod(xxhash64({', '.join(job.left.key)}), {num_scans})"
        query_batches = (
            queries.where(f"{batch_id_expr} = {batch_id}").toArrow()
            for batch_id in range(num_scans)
        )
        return reduce(
            DataFrame.union,
            (_scan(batch, series, job, min_votes) for batch in query_batches),
        )

    series = series.dropDuplicates(list(job.right.key))
    series = materialize(
        limit_duplicates(series, job.right.key, job.nearest) if job.nearest else series
    )
    if min_votes:
        return (compare_multi_probe if job.reach else compare_candidates_across)(
            queries, series, job, min_votes
        )
    return compare_across(
        *assign_shared_bins(queries, series, _CONSTANT_JOIN_KEY, count=0),
        _CONSTANT_JOIN_KEY,
        job,
    )


def fits_scan_budget(queries: DataFrame, length: int) -> bool:
    """Return whether the queries are small enough to broadcast in at most ``_MAX_SCANS`` scans."""
    return (
        queries.count() * _estimate_row_bytes(length)
        <= _MAX_SCANS * StrategyThresholds.of(queries.sparkSession).broadcast_bytes
    )


def _estimate_row_bytes(length: int, num_carry_columns: int = 0) -> int:
    return 8 * length * (1 + num_carry_columns) + 256


def _select_required_columns(
    df: DataFrame, side: ComparisonSide, model: GridModel | None
) -> DataFrame:
    if not side.placed:
        return df.selectExpr(*dict.fromkeys([*side.columns, side.content]))
    cells_expr = (
        "packed_cells"
        if "packed_cells" in df.columns
        else f"{PackedCells(model).of_buckets()} AS packed_cells"
    )
    return df.selectExpr(
        *dict.fromkeys([*side.columns, "points", "buckets", cells_expr])
    )


def _can_vote_on_stored_cells(job: PairJob, min_votes: int) -> bool:
    return job.right.placed and min_votes > 0 and not job.reach


def _lookup_bands(
    model: GridModel, min_votes: int, count: int
) -> list[list[int]] | None:
    """Return the bands a task uses to index ``count`` queries, or None if voting on all pairs is faster."""
    bands = Bands.covering(model, min_votes, count, band_cost=1)
    return (
        bands.grids
        if _PAIRS_PER_LOOKUP * (len(bands.grids) + count * bands.chance) < count
        else None
    )


def _build_candidate_filter(
    packing: PackedCells,
    bands: list[list[int]] | None,
    min_votes: int,
    query_words: np.ndarray,
) -> _CandidateFilter:
    if bands is None:
        return lambda series_words: [
            (np.arange(query_words.shape[1]), np.arange(series_words.shape[1]))
        ]
    return BandLookup(packing, bands, min_votes, query_words).blocks


def _filter_candidate_series(
    queries: pa.Table, series: DataFrame, model: GridModel, min_votes: int
) -> DataFrame:
    """Filter indexed series to those with at least ``min_votes`` votes for any query.

    Votes are counted from the packed cells alone, with a SQL predicate for a few queries and NumPy for more.
    Points are then read only for the candidates; if there are too many to select by id, one scan does both.
    """
    packing = PackedCells(model)
    bands = _lookup_bands(model, min_votes, queries.num_rows)
    query_words = np.unique(
        packing.words(model.buckets(znormalize(to_matrix(queries["points"]))[0])),
        axis=1,
    )

    @F.arrow_udf("boolean")
    def is_candidate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        candidate_filter = _build_candidate_filter(
            packing, bands, min_votes, query_words
        )
        query_cells = np.array(list(packing.unpack(query_words)))
        for batch in batches:
            series_words = np.array([word.to_numpy() for word in batch.flatten()])
            mask = np.zeros(len(batch), bool)
            for i, j in candidate_filter(series_words):
                series_cells = list(packing.unpack(series_words[:, j]))
                for query_indices in np.array_split(
                    i, math.ceil(len(i) / _QUERIES_PER_STEP)
                ):
                    mask[j] |= (
                        count_pairwise_votes(
                            query_cells[:, query_indices], series_cells
                        ).max(axis=0)
                        >= min_votes
                    )
            yield pa.array(mask)

    def build_vote_predicate(query_index: int) -> str:
        struct_fields = ", ".join(
            f"{values[query_index]}L AS {name}"
            for name, values in zip(packing.columns, query_words, strict=True)
        )
        return f"{packing.votes('packed_cells', f'struct({struct_fields})')} >= {min_votes}"

    use_sql_filter = query_words.shape[1] <= _MAX_INLINE_QUERIES
    candidates = series.where(
        " OR ".join(map(build_vote_predicate, range(query_words.shape[1])))
        if use_sql_filter
        else is_candidate("packed_cells")
    )
    if queries.num_rows * _candidate_probability(model, min_votes) > _MAX_LISTED_SHARE:
        return candidates
    # Recomputing buckets for a few candidates is cheaper than reading the pages that store them.
    return only_ids(series.drop("buckets"), candidates, otherwise=candidates)


def _candidate_probability(model: GridModel, min_votes: int) -> float:
    """Return the probability that two unrelated series reach ``min_votes``, assuming uniform cells and independent grids."""
    num_grids = model.spec.grids
    collision_prob = 1 / model.cells_per_grid
    return float(
        reduce(
            np.convolve, [np.array([1 - collision_prob, collision_prob])] * num_grids
        )[min_votes:].sum()
    )


def _scan(
    queries: pa.Table, series: DataFrame, job: PairJob, min_votes: int
) -> DataFrame:
    if _can_vote_on_stored_cells(job, min_votes) and queries.num_rows:
        series = _filter_candidate_series(queries, series, job.model, min_votes)
    series = series.drop("packed_cells") if job.right.placed else series
    broadcast_queries = series.sparkSession.sparkContext.broadcast(queries)
    bands = (
        _lookup_bands(job.model, min_votes, queries.num_rows)
        if min_votes and not job.reach
        else None
    )

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for chunk in iter_chunks(batches):
            left = job.read(broadcast_queries.value, job.left) if left is None else left
            yield from job.run(left, job.read(chunk, job.right))

    def compare_in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = PackedCells(job.model)
        left = job.read(broadcast_queries.value, job.left)
        lookup = BandLookup(packing, bands, min_votes, packing.words(left.buckets))
        for chunk in iter_chunks(batches):
            right = job.read(chunk, job.right)
            for i, j in lookup.blocks(packing.words(right.buckets)):
                yield from job.run(left.take(i), right.take(j))

    compare_partition = compare_all if bands is None else compare_in_bands
    return (series if queries.num_rows else series.limit(0)).mapInArrow(
        compare_partition, job.schema
    )
