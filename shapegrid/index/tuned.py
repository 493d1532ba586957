"""An index that tunes the vote threshold per query to meet a recall target.

A query's top-voted series give an upper bound on the distance to its true nearest neighbours. The collision
probability at that distance follows from the geometry of random projections, and determines the highest
vote threshold that meets the target. This needs neither an exact search nor prior knowledge of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, get_ddl_fields, to_matrix
from shapegrid.functions.blocks import BlockComparison, ComparisonSide
from shapegrid.functions.numeric import znormalize
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.index.building import build_index
from shapegrid.index.stored import GridIndex
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.scanning import compare_with_queries
from shapegrid.operators.search import Criteria
from shapegrid.operators.sketching import deduplicate_points, with_buckets
from shapegrid.operators.skew import only_ids
from shapegrid.operators.tiles import PairJob, Reducer, match_schema
from shapegrid.operators.topk import top_k
from shapegrid.operators.voting import measure
from shapegrid.runtime import materialize

SKETCH_SIZE, GRID_SIZE = 120, 4

# Number of top-voted series each query probes in the first pass, per requested match.
_PROBES_PER_MATCH = 3


def build_tuned_index(
    series: DataFrame, path: str, length: int, recall: float, k: int = 10
) -> GridIndex:
    """Index raw series for :func:`search_tuned`, using many coarse grids so vote counts closely track distance."""
    if not 0 < recall <= 1:
        raise ValueError(f"the recall target must be in (0, 1], not {recall}")
    model = GridModel.unfitted(
        GridSpec(length, SKETCH_SIZE, grid_dim=1, grid_size=GRID_SIZE)
    )
    quantiles = [*NormalDist(0, length**0.5).quantiles(GRID_SIZE), model.sketch_limit]
    index = build_index(
        series, path, model.with_bounds(np.tile(quantiles, (SKETCH_SIZE, 1)))
    )
    index.store.commit(notes={"tuning": {"recall": recall, "k": k}})
    return index


def search_tuned(index: GridIndex, queries: DataFrame) -> tuple[DataFrame, int]:
    """Return a full top-k list for each valid query, and the total number of exact distance computations.

    Probes and candidates are both selected from packed cells, and only their points are read.
    """
    model, recall, k = index.model, *(
        index.store.notes["tuning"][name] for name in ("recall", "k")
    )
    series = index.series()
    packing = PackedCells(model)
    length = model.spec.length
    bucketed_df = with_buckets(
        deduplicate_points(queries, ["query_id"]), model, ["query_id", "points"]
    )
    queries = materialize(
        bucketed_df.selectExpr(
            "query_id", "points", f"{packing.of_buckets()} AS packed_cells"
        )
    )

    def compute_thresholds(batch: pa.Table) -> Columns:
        z, _ = znormalize(to_matrix(batch["points"]))
        return {
            "min_votes": min_votes_for_recall(
                model, z, batch["radius"].to_numpy(), recall
            )
        }

    def meets_vote_threshold(pairs: BlockComparison) -> np.ndarray:
        return pairs.open & (pairs.votes >= pairs.left.column("min_votes")[:, None])

    def count_queries_per_series(pairs: BlockComparison) -> Iterator[pa.Table]:
        query_counts = np.count_nonzero(meets_vote_threshold(pairs), axis=0)
        yield pa.table(
            {"series_id": pairs.right.rows["series_id"], "askers": query_counts}
        ).filter(query_counts > 0)

    def compute_candidate_distances(pairs: BlockComparison) -> Iterator[pa.Table]:
        yield pairs.matches(meets_vote_threshold(pairs), k)

    probes = materialize(_select_probes(queries, series, model, k))
    probe_matches = materialize(
        top_k(measure(probes, series, queries, length), k).drop("rank")
    )
    radii = queries.join(
        probe_matches.groupBy("query_id").agg(F.max("distance").alias("radius")),
        "query_id",
    )
    tuned_queries = materialize(
        derive_columns(
            radii,
            compute_thresholds,
            "min_votes int",
            queries.columns,
            reads=["points", "radius"],
        )
    )

    query_side = ComparisonSide(["query_id"], ["min_votes"])
    schema = ", ".join([*get_ddl_fields(series, ["series_id"]), "askers bigint"])
    candidates = materialize(
        _reduce_pair_votes(
            tuned_queries, query_side, series, model, count_queries_per_series, schema
        )
    )
    schema = match_schema(
        tuned_queries, query_side, series, ComparisonSide(), voting=True
    )
    job = Criteria(length, model).job(
        compute_candidate_distances, schema, query_side, ComparisonSide(), k
    )
    candidate_matches = compare_with_queries(
        tuned_queries, only_ids(series, candidates), length, job
    ).select(*probe_matches.columns)
    distance_count = probes.count() + (candidates.agg(F.sum("askers")).first()[0] or 0)
    return materialize(top_k(probe_matches.union(candidate_matches), k)), distance_count


def _select_probes(
    queries: DataFrame, series: DataFrame, model: GridModel, k: int
) -> DataFrame:
    """Return ``query_id, series_id`` for each query's top-voted series and the first ``k`` in a constant series' cells.

    Constant series are all equidistant from a query, and may be its nearest neighbours regardless of votes.
    """
    num_probes = _PROBES_PER_MATCH * k

    def select_top_voted(pairs: BlockComparison) -> Iterator[pa.Table]:
        top_indices = np.argsort(~pairs.votes, axis=1, kind="stable")[:, :num_probes]
        i = np.arange(len(top_indices)).repeat(top_indices.shape[1])
        j = top_indices.ravel()
        ids = {
            "query_id": pairs.left.column("query_id")[i],
            "series_id": pairs.right.column("series_id")[j],
        }
        yield pa.table({**ids, "votes": pairs.votes[i, j].astype(np.int64)})

    schema = ", ".join(
        [
            *get_ddl_fields(queries, ["query_id"]),
            *get_ddl_fields(series, ["series_id"]),
            "votes bigint",
        ]
    )
    rank_expr = "dense_rank() OVER (PARTITION BY query_id ORDER BY votes DESC, series_id) AS rank"
    ranked = _reduce_pair_votes(
        queries, ComparisonSide(["query_id"]), series, model, select_top_voted, schema
    ).selectExpr("*", rank_expr)

    constant_cells = PackedCells(model).pack(np.zeros((1, model.spec.length)))
    constant_candidates = series.where(
        " AND ".join(
            f"packed_cells.{name} = {word}L" for name, (word,) in constant_cells.items()
        )
    )
    constant_ids = [
        series_id
        for (series_id,) in constant_candidates.select("series_id")
        .orderBy("series_id")
        .limit(k)
        .collect()
    ]
    constant_pairs = queries.select(
        "query_id", F.explode(F.lit(constant_ids)).alias("series_id")
    )
    return (
        ranked.where(f"rank <= {num_probes}")
        .select("query_id", "series_id")
        .union(constant_pairs)
        .distinct()
    )


def _reduce_pair_votes(
    queries: DataFrame,
    side: ComparisonSide,
    series: DataFrame,
    model: GridModel,
    reduce: Reducer,
    schema: str,
) -> DataFrame:
    """Apply ``reduce`` to all query-series pairs, providing vote counts without reading points."""
    job = PairJob(
        reduce,
        schema,
        replace(side, content="packed_cells"),
        ComparisonSide(content="packed_cells"),
        model,
    )
    return compare_with_queries(queries, series, len(PackedCells(model).columns), job)


def min_votes_for_recall(
    model: GridModel, z: np.ndarray, radius: np.ndarray, recall: float
) -> np.ndarray:
    """Return, per query, the highest vote threshold that a series at ``radius`` meets with probability ``recall``.

    At correlation r, such a series' projection is normally distributed with mean r times the query's projection
    and variance ``length * (1 - r**2)``. Each grid uses one projection and votes independently.
    """
    length = model.spec.length
    components = np.arange(model.spec.sketch_size)
    correlation = (1 - np.square(radius) / (2 * length))[:, None]
    stddev = np.sqrt(length * np.maximum(1 - np.square(correlation), 1e-12))
    sketch = model.sketch(z)
    edges = np.pad(
        model.bounds[:, :-1], [(0, 0), (1, 1)], constant_values=(-np.inf, np.inf)
    )
    low, high = (
        (edges[components, model.quantize(sketch) + side] - correlation * sketch)
        / stddev
        for side in (0, 1)
    )
    cdf = np.vectorize(NormalDist().cdf)
    tail_probs = np.eye(1, len(components) + 1).repeat(len(z), axis=0)
    for collision_prob in (cdf(high) - cdf(low)).T:
        tail_probs[:, 1:] += collision_prob[:, None] * (
            tail_probs[:, :-1] - tail_probs[:, 1:]
        )
    return (tail_probs[:, 1:] >= recall).sum(axis=1, dtype=np.int32)
