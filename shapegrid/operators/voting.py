"""Join-based search, for postings that are stored separately from the series' points.

Series postings are joined to query postings on their cell, and collisions are counted as votes.
Points are then fetched and distances computed only for the resulting candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, to_matrix
from shapegrid.functions.numeric import to_distance, znormalize
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.sketching import place, deduplicate_points, to_postings
from shapegrid.operators.skew import (
    covering_ranges,
    range_predicate,
    join_skewed,
    only_ids,
)
from shapegrid.operators.topk import top_k, with_unmatched
from shapegrid.operators.validation import accepted, validate_and_deduplicate
from shapegrid.runtime import (
    broadcast_if_small,
    broadcast_rows,
    collect_if_small,
    log,
    materialize,
    get_parallelism,
)

PAIR_KEY = ("query_id", "series_id")
MAX_LISTED_CELLS = 4096

_MASK_BITS = 64
_MAX_FILTERED_CELLS = 128
# More ranges would make the filter's generated code too long for the JVM to compile.
_MAX_CELL_RANGES = 64


def with_cell_number(postings: DataFrame, model: GridModel) -> DataFrame:
    """Add ``cell``, a sort key over grid and cell that :func:`prefilter_by_cells` uses to prune sorted postings."""
    terms = (
        f"{name} * {stride}L"
        for name, stride in zip(
            model.spec.cell_columns, _cell_strides(model), strict=True
        )
    )
    return postings.selectExpr("*", f"{' + '.join(terms)} AS cell")


def prefilter_by_cells(
    postings: DataFrame, buckets: np.ndarray, model: GridModel
) -> DataFrame:
    """Return a superset of the postings in the cells given by ``buckets``, using predicate pushdown.

    If postings have a ``cell`` column, an IN list prunes row groups and a few covering ranges prune
    pages. Postings loaded after that column was added have a null ``cell`` and are always read.
    """
    spec = model.spec
    grid_ids = np.tile(np.arange(spec.grids), len(buckets))
    cells = np.unique(
        np.column_stack([grid_ids, buckets.reshape(-1, spec.grid_dim)]), axis=0
    )
    selectivity = len(cells) / (spec.grids * model.cells_per_grid)
    if "cell" in postings.columns and 0 < selectivity <= 1 / 2:
        cell_numbers = np.unique(cells @ _cell_strides(model))
        predicate = range_predicate(
            "cell", covering_ranges(cell_numbers, _MAX_CELL_RANGES)
        )
        if len(cell_numbers) <= MAX_LISTED_CELLS:
            predicate = (
                f"cell IN ({', '.join(map(str, cell_numbers))}) AND ({predicate})"
            )
        return postings.where(f"cell IS NULL OR {predicate}")
    if 0 < selectivity <= 1 / 8 and len(cells) <= _MAX_FILTERED_CELLS:
        cell_predicates = (
            " AND ".join(map("{} = {}".format, spec.cell_columns, cell))
            for cell in cells
        )
        return postings.where(" OR ".join(cell_predicates))
    return postings


def collisions(postings: DataFrame, queries: DataFrame, model: GridModel) -> DataFrame:
    """Return one row per query, series and grid in which the query and series share a cell.

    A small query batch is broadcast. A large one uses a salted join, because cells are few and skewed:
    postings are salted by series id and queries are replicated for every salt value.
    """
    spec = model.spec
    bucketed = place(queries, model, "query_id")
    collected = collect_if_small(bucketed, row_bytes=64 * spec.grids)
    if collected is None:
        num_salts = get_parallelism(postings.sparkSession)
        salted = postings.selectExpr(
            "*", f"pmod(xxhash64(series_id), {num_salts}) AS salt"
        )
        replicated = to_postings(bucketed, spec, ["query_id"]).selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
        )
        return salted.join(replicated.hint("merge"), [*spec.cell_columns, "salt"]).drop(
            "salt"
        )

    postings = prefilter_by_cells(
        postings, to_matrix(collected["buckets"], np.int32), model
    )
    if collected.num_rows > 2 * model.cells_per_grid:
        # Collisions will far outnumber postings, so do the shuffle for vote counting before the join.
        postings = postings.repartition("series_id")
    local_queries = queries.sparkSession.createDataFrame(collected, bucketed.schema)
    return postings.join(
        F.broadcast(to_postings(local_queries, spec, ["query_id"])), spec.cell_columns
    )


def filter_to_query_cells(
    postings: DataFrame, queries: DataFrame, model: GridModel
) -> DataFrame:
    """Keep the postings that share their grid and cell with any query, without duplicating them."""
    bucketed = place(queries, model, "query_id")
    if (
        collected := collect_if_small(bucketed, row_bytes=64 * model.spec.grids)
    ) is not None:
        postings = prefilter_by_cells(
            postings, to_matrix(collected["buckets"], np.int32), model
        )
        bucketed = queries.sparkSession.createDataFrame(collected, bucketed.schema)
    cells = to_postings(bucketed, model.spec, keep=[]).distinct()
    return postings.join(
        broadcast_if_small(cells), model.spec.cell_columns, "left_semi"
    )


def count_votes(
    collisions_df: DataFrame, spec: GridSpec, per: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Aggregate collisions into ``votes`` per pair and ``grid_masks``, an array of 64-bit masks with one bit per grid.

    Votes are counted as set bits, so duplicate postings count only once.
    """
    masks = [
        f"bit_or(if(grid_id div {_MASK_BITS} = {word}, shiftleft(1L, grid_id % {_MASK_BITS}), 0L))"
        for word in range((spec.grids - 1) // _MASK_BITS + 1)
    ]
    votes = " + ".join(f"bit_count({mask})" for mask in masks)
    return collisions_df.groupBy(*per).agg(
        F.expr(f"bigint({votes}) AS votes"),
        F.expr(f"array({', '.join(masks)}) AS grid_masks"),
    )


def candidates(
    postings: DataFrame,
    queries: DataFrame,
    model: GridModel,
    threshold: float,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``query_id, series_id, votes`` for pairs that collide in at least a ``threshold`` fraction of grids."""
    min_votes = model.spec.votes_needed(threshold)
    votes = count_votes(
        collisions(postings, queries, model), model.spec, [*PAIR_KEY, *carry]
    )
    return votes.where(f"votes >= {min_votes}").select(*PAIR_KEY, "votes", *carry)


def lookup(
    postings: DataFrame, points: Sequence[float], model: GridModel, threshold: float
) -> DataFrame:
    """Return ``series_id, votes`` for a single query's candidates, using predicate pushdown."""
    spec = model.spec
    min_votes = spec.votes_needed(threshold)
    if len(points) != spec.length or None in points:
        raise ValueError(
            f"a query needs exactly {spec.length} points, none of them null"
        )
    z, _ = znormalize(np.array([points], dtype=np.float64))
    buckets = model.buckets(z)
    axis_predicates = (
        f"{name} = array({', '.join(map(str, buckets[0, axis :: spec.grid_dim]))})[grid_id]"
        for axis, name in enumerate(spec.dims)
    )
    votes = count_votes(
        prefilter_by_cells(postings, buckets, model).where(
            " AND ".join(axis_predicates)
        ),
        spec,
        per=["series_id"],
    )
    return votes.where(f"votes >= {min_votes}").select("series_id", "votes")


def queries_per_candidate(pairs: DataFrame) -> DataFrame:
    """Return each candidate series with the sorted ``query_ids`` that selected it and their ``query_count``."""
    queries_by_series = pairs.groupBy("series_id").agg(
        F.expr("sort_array(collect_list(query_id)) AS query_ids")
    )
    return queries_by_series.selectExpr(
        "series_id", "size(query_ids) AS query_count", "query_ids"
    )


def candidate_stats(
    pairs: DataFrame, queries: DataFrame, collection_size: int
) -> DataFrame:
    """Return each query's ``candidates`` count, ``max_votes`` and ``collection_fraction``, or zeros if it has none."""
    stats = pairs.groupBy("query_id").agg(
        F.expr("count(*) AS candidates"), F.expr("max(votes) AS max_votes")
    )
    all_query_stats = (
        queries.select("query_id").distinct().join(stats, "query_id", "left")
    )
    fraction_expr = f"candidates / {max(collection_size, 1)} AS collection_fraction"
    return all_query_stats.fillna(0, ["candidates", "max_votes"]).selectExpr(
        "*", fraction_expr
    )


def fetch_series(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Attach each candidate's ``points``. Candidates missing from ``series`` are dropped.

    Regardless of the number of candidates, the id filter is applied in the scan, before any points are shuffled.
    """
    pairs = materialize(pairs)
    return _attach_series(pairs, deduplicate_points(only_ids(series, pairs)))


def attach_queries(
    pairs: DataFrame, queries: DataFrame, length: int, census: DataFrame | None = None
) -> DataFrame:
    """Attach each pair's ``query_points``, using a broadcast join if the query batch is small.

    Otherwise pairs are first counted per query to detect skew. ``census`` is an optional cheaper source to count.
    """
    points = queries.selectExpr("query_id", "points AS query_points").dropDuplicates(
        ["query_id"]
    )
    collected = collect_if_small(points, row_bytes=8 * length + 64)
    if collected is not None:
        return pairs.join(broadcast_rows(collected, points), "query_id")
    pairs = materialize(pairs) if census is None else pairs
    return join_skewed(
        pairs, points, ["query_id"], spread_by="series_id", census=census
    )


def with_distance(
    pairs: DataFrame, left_col: str, right_col: str, keep: Sequence[str]
) -> DataFrame:
    """Compute the ``distance`` between two columns of points after z-normalising both; null if either is null."""

    def compute_distance(table: pa.Table) -> Columns:
        both_valid = pc.and_(
            table[left_col].is_valid(), table[right_col].is_valid()
        ).to_numpy()
        distance = np.zeros(table.num_rows)
        if both_valid.any():
            left_z, right_z = (
                znormalize(to_matrix(table[name].filter(both_valid)))[0]
                for name in (left_col, right_col)
            )
            if left_z.shape != right_z.shape:
                raise ValueError("series of different lengths have no distance")
            distance[both_valid] = to_distance(np.square(left_z - right_z).sum(axis=1))
        return {"distance": pa.array(distance, mask=~both_valid)}

    return derive_columns(
        pairs, compute_distance, "distance double", keep, reads=[left_col, right_col]
    )


def refine(
    pairs: DataFrame,
    series: DataFrame,
    queries: DataFrame,
    length: int,
    k: int = 10,
    carry: Sequence[str] = (),
    store_distances: bool = False,
) -> DataFrame:
    """Rank candidate pairs by exact distance and keep each query's ``k`` nearest.

    ``series`` may be unvalidated: only the candidates' rows are validated, and a candidate is dropped if it is
    missing or has only invalid or conflicting rows. ``carry`` may include ``points`` and ``query_points``.
    ``store_distances`` materializes the scored pairs first, so that no task sorts for both the join and the ranking.
    """
    scored = measure(materialize(pairs), series, queries, length, carry)
    return top_k(materialize(scored) if store_distances else scored, k)


def measure(
    pairs: DataFrame,
    series: DataFrame,
    queries: DataFrame,
    length: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute each pair's ``distance`` as in :func:`refine`, without ranking. ``pairs`` should be cheap to re-read."""
    candidate_series = only_ids(
        series.select("series_id", "points", *{"reason"} & set(series.columns)), pairs
    )
    joined = attach_queries(
        _attach_series(
            pairs, accepted(validate_and_deduplicate(candidate_series, length))
        ),
        queries,
        length,
        census=pairs,
    )
    return with_distance(
        joined, "query_points", "points", keep=[*pairs.columns, *carry]
    )


def refine_and_count(
    pairs: DataFrame, series: DataFrame, queries: DataFrame, length: int, k: int = 10
) -> DataFrame:
    """Like :func:`refine`, for a collection that may be missing series. Unmatched queries get a row with rank 0.

    Each row includes its query's number of ``candidates`` and how many of those were scored (``measured``).
    Logs the number of series fetched and of candidates dropped.
    """
    pairs = materialize(pairs)
    scored = materialize(measure(pairs, series, queries, length))
    fetched_count = scored.select("series_id").distinct().count()
    log.info(
        "fetched %d series; %d candidates were gone",
        fetched_count,
        pairs.count() - scored.count(),
    )
    ranked = with_unmatched(top_k(scored, k), queries)
    for count_col, df in (("candidates", pairs), ("measured", scored)):
        counts = df.groupBy("query_id").agg(F.count("*").alias(count_col))
        ranked = ranked.join(counts, "query_id", "left").fillna({count_col: 0})
    return ranked


def _attach_series(pairs: DataFrame, points: DataFrame) -> DataFrame:
    return join_skewed(pairs, points, ["series_id"], spread_by="query_id")


def _cell_strides(model: GridModel) -> np.ndarray:
    """Return the strides of the grid id and each axis in a cell number. Axes that would overflow it get stride 0."""
    spec, axis_size = model.spec, model.axis_size
    num_axes = max(
        count
        for count in range(spec.grid_dim + 1)
        if spec.grids * axis_size**count < 2**62
    )
    return np.array(
        [
            axis_size ** (num_axes - i) if i <= num_axes else 0
            for i in range(spec.grid_dim + 1)
        ]
    )
