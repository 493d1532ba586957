"""Search stored series with a band join on packed cells, for query batches too large to broadcast.

A series' *signature* consists of all its cells. Candidates are selected on distinct signatures alone,
so a duplicate group of any size is one row. Stored points are read in a single scan that keeps only
the candidates; the rest are never shuffled, copied or normalised.

A signature is about 30 times smaller than a query, so a batch's signatures can often be broadcast even when
its points cannot. The join then runs map-side during the scan of the stored cells; otherwise it needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shapegrid.functions.arrow import Columns, iter_chunks, derive_columns, to_matrix
from shapegrid.functions.band_lookup import iter_candidate_masks_by_band
from shapegrid.functions.numeric import znormalize
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.operators.banding import Bands
from shapegrid.operators.copies import limit_duplicates
from shapegrid.operators.membership import BloomFilter, split_by_keys
from shapegrid.operators.skew import find_skewed_keys, join_skewed
from shapegrid.operators.tiles import (
    PairJob,
    compare_across,
    explode_bands,
    with_bins,
    with_shared_slice_counts,
)
from shapegrid.runtime import (
    broadcast_rows,
    collect_if_small,
    run_concurrently,
    release,
    write_and_read,
)

# Testing a band of a stored series against the filter costs about as much as comparing this many pairs.
_PAIRS_PER_FILTERED_ROW = 100

# Signatures with more series than this are checked for duplicates that cannot reach the top k.
_MAX_UNPRUNED = 64

# Number of stored signatures a task joins at a time. All broadcast signatures are rehashed for each chunk.
_SIGNATURES_PER_CHUNK = 1 << 19

_SLICES_EXPR = "greatest(left_slices, right_slices)"


def stored_bands(job: PairJob, min_votes: int, count: int) -> Bands:
    """Return the bands used to join stored series with a batch of ``count`` queries."""
    return Bands.covering(job.model, min_votes, count, _PAIRS_PER_FILTERED_ROW)


def compare_with_stored(
    queries: DataFrame, series: DataFrame, job: PairJob, bands: Bands
) -> DataFrame:
    """Run ``job`` on at least every matching pair of a distinct query and a series with ``packed_cells``."""
    packing = PackedCells(job.model)

    def compute_signatures(rows: pa.Table) -> Columns:
        return packing.pack(znormalize(to_matrix(rows["points"]))[0])

    queries = write_and_read(
        derive_columns(queries, compute_signatures, packing.schema, queries.columns)
    )
    series = series.select(
        *dict.fromkeys([*job.right.columns, "points"]), "packed_cells.*"
    )
    query_signatures, stored_signatures = matching_signatures(queries, series, bands)

    fetched, _ = split_by_keys(
        series,
        stored_signatures.select(*packing.columns).distinct(),
        16 * len(packing.columns) + 16,
    )
    candidates = _prune_duplicates(write_and_read(fetched), packing.columns, job)
    count = max(query_signatures.count(), stored_signatures.count())
    left = _bin_by_signature_bands(queries, query_signatures, job.left.key, count)
    right = _bin_by_signature_bands(candidates, stored_signatures, job.right.key, count)
    return compare_across(*with_shared_slice_counts(left, right), bands.keys(), job)


def matching_signatures(
    queries: DataFrame, series: DataFrame, bands: Bands
) -> list[DataFrame]:
    """Return each side's signatures that have a match, along with the bands in which they may first match."""
    cell_columns = PackedCells(bands.model).columns
    query_signatures = queries.select(*cell_columns).distinct()
    stored = series.select(*cell_columns)
    collected = collect_if_small(query_signatures, row_bytes=16 * len(cell_columns))
    return (
        _join_by_shuffle(query_signatures, stored, bands)
        if collected is None
        else _join_in_scan(collected, stored, bands)
    )


def _join_in_scan(
    query_signatures: pa.Table, stored: DataFrame, bands: Bands
) -> list[DataFrame]:
    """Join each partition with the broadcast query signatures, emitting only signatures that have a match."""
    packing = PackedCells(bands.model)
    broadcast_signatures = stored.sparkSession.sparkContext.broadcast(query_signatures)
    iter_masks = partial(
        iter_candidate_masks_by_band, packing, bands.grids, bands.min_votes
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _SIGNATURES_PER_CHUNK):
            distinct = chunk.group_by(packing.columns, use_threads=False).aggregate([])
            sides = [
                np.array([side[name].to_numpy() for name in packing.columns])
                for side in (broadcast_signatures.value, distinct)
            ]
            for band, masks in enumerate(iter_masks(*sides)):
                for side, (words, has_match) in enumerate(
                    zip(sides, masks, strict=True)
                ):
                    labels = np.repeat(
                        np.int32([[band], [side]]), has_match.sum(), axis=1
                    )
                    yield pa.record_batch(
                        [*words[:, has_match], *labels],
                        names=[*packing.columns, "band", "side"],
                    )

    joined = stored.mapInArrow(
        join_partition, f"{packing.schema}, band int, side int"
    ).distinct()
    matches = write_and_read(
        joined.selectExpr("*", f"{bands.keys()}[band] AS meeting_key")
    )
    return [matches.where(f"side = {side}").drop("side") for side in (0, 1)]


def _join_by_shuffle(
    queries: DataFrame, stored: DataFrame, bands: Bands
) -> list[DataFrame]:
    """Shuffle-join the signatures, prefiltering the stored bands with a Bloom filter of the query bands."""
    query_signatures = write_and_read(queries)
    cell_columns = queries.columns
    query_bands = explode_bands(query_signatures, bands.keys())
    count = query_signatures.count()
    bloom = BloomFilter.of(query_bands, "meeting_key", count * len(bands.grids))
    candidate_bands = write_and_read(
        bloom.passing(explode_bands(stored, bands.keys()), "meeting_key").distinct()
    )

    size = max(count, candidate_bands.count() // len(bands.grids))
    sides = with_shared_slice_counts(
        with_bins(query_bands, size), with_bins(candidate_bands, size)
    )

    def filter_matched(left: DataFrame, right: DataFrame) -> DataFrame:
        return write_and_read(
            bands.with_partner(left, right, _SLICES_EXPR).select(
                *cell_columns, "band", "meeting_key"
            )
        )

    matches = run_concurrently(
        queries.sparkSession,
        [partial(filter_matched, *pair) for pair in (sides, sides[::-1])],
    )
    release(query_signatures, candidate_bands)
    return matches


def _prune_duplicates(
    series: DataFrame, cell_columns: list[str], job: PairJob
) -> DataFrame:
    """Prune duplicate series in skewed signatures, since a top-k job needs only those with the lowest keys."""
    skewed_keys = (
        find_skewed_keys(series, cell_columns, _MAX_UNPRUNED) if job.nearest else None
    )
    if skewed_keys is None:
        return series
    non_skewed, skewed = (
        series.join(skewed_keys, cell_columns, how)
        for how in ("left_anti", "left_semi")
    )
    return non_skewed.unionByName(
        write_and_read(limit_duplicates(skewed, job.right.key, job.nearest))
    )


def _bin_by_signature_bands(
    rows: DataFrame, signatures: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Replicate each row per band listed for its signature, in bins sized for ``count`` rows across all bands."""
    cell_columns = signatures.drop("band", "meeting_key").columns
    collected = collect_if_small(signatures, row_bytes=16 * len(signatures.columns))
    if collected is None:
        banded = join_skewed(rows, signatures, cell_columns, spread_by=", ".join(key))
    else:
        banded = rows.join(broadcast_rows(collected, signatures), cell_columns)
    return with_bins(banded, count, per_tile=1)
