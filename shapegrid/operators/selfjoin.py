"""Similarity self-joins on the grid cells of one collection.

Two series are compared only if they match on a full band of grids, as every pair with enough votes does.
Each tile is reduced locally to the job's output: pairs, nearest matches or counts.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import get_ddl_fields, append_columns
from shapegrid.functions.blocks import BlockComparison, ComparisonSide
from shapegrid.functions.expressions import signature
from shapegrid.functions.numeric import correlation_to_radius, to_distance
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.banding import (
    Bands,
    BandedCollection,
    materialize_packed_cells,
)
from shapegrid.operators.copies import DuplicateGroups, compute_fingerprints
from shapegrid.operators.search import Criteria
from shapegrid.operators.sketching import ID, deduplicate_points, with_buckets
from shapegrid.operators.skew import join_skewed
from shapegrid.operators.topk import top_k
from shapegrid.operators.voting import with_distance
from shapegrid.runtime import materialize

OTHER_PREFIX = "other_"


def similar_pairs(
    series: DataFrame,
    criteria: Criteria,
    key: Sequence[str] = ID,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the unique candidate pairs of different series that match on the ``within`` columns.

    The higher key is in the ``other_`` columns, alongside ``votes``, ``distance`` and ``correlation``.
    """
    left = ComparisonSide([*within, *key])
    right = ComparisonSide([*within, *key], prefix=OTHER_PREFIX)
    cells = materialize_packed_cells(series, left, criteria.model, criteria.skip_flat)
    job = criteria.matching(cells, left, cells, right)
    banded_series = BandedCollection.by_votes(
        cells, series, criteria.model, criteria.min_votes, left.key, within
    )
    pairs = banded_series.compare(job, both_orders=False)
    return pairs.where(
        " AND ".join(["true", *(f"{name} = {OTHER_PREFIX}{name}" for name in within)])
    )


def correlated_pairs(
    series: DataFrame,
    length: int,
    min_correlation: float,
    miss_chance: float = 0.01,
    band_width: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return pairs of non-flat series whose Pearson ``correlation`` is at least ``min_correlation``.

    Every returned pair is verified. The false negative rate is at most ``miss_chance`` at the threshold,
    lower for closer pairs, and zero for identical shapes. Whether a pair is found depends only on
    its two series and the parameters. Series are compared if they lie on the same side of all
    ``band_width`` hyperplanes in a band; wider bands reduce random collisions, but more bands are needed.
    """
    if not 0 < min_correlation < 1:
        raise ValueError(f"min_correlation must be in (0, 1), not {min_correlation}")
    bands = _hyperplane_bands(length, min_correlation, miss_chance, band_width, seed)
    criteria = Criteria(length, radius=correlation_to_radius(min_correlation, length))
    cells = materialize_packed_cells(
        series, ComparisonSide(), bands.model, skip_flat=True
    )
    job = criteria.matching(
        cells, ComparisonSide(), cells, ComparisonSide(prefix=OTHER_PREFIX)
    )
    pairs = BandedCollection.in_bands(cells, series, bands, cells.count()).compare(
        job, both_orders=False
    )
    return pairs.where(F.col("correlation") >= min_correlation)


def self_search(series: DataFrame, criteria: Criteria, k: int = 10) -> DataFrame:
    """Return each series' ``k`` nearest candidates, including itself, as ``query_id, rank, series_id, votes, distance``.

    Only the ``k`` lowest ids in a duplicate group can appear as matches, and all its members share the same results.
    """
    duplicates = DuplicateGroups.of(
        compute_fingerprints(series, criteria.skip_flat, criteria.model)
    )
    cells = materialize(duplicates.lowest(k))
    job = criteria.matching(
        cells,
        ComparisonSide(carry=["fingerprint"]),
        cells,
        ComparisonSide(prefix=OTHER_PREFIX),
        k,
    )
    other_matches = BandedCollection.by_votes(
        cells, series, criteria.model, criteria.min_votes
    ).compare(job, both_orders=True)
    max_votes_expr = f"{criteria.model.spec.grids}L AS votes"
    self_matches = cells.selectExpr(
        "fingerprint", "series_id AS match_id", max_votes_expr, "0D AS distance"
    )
    matches = self_matches.union(
        other_matches.select(
            "fingerprint", f"{OTHER_PREFIX}series_id", "votes", "distance"
        )
    )
    ranked_matches = duplicates.spread(
        top_k(matches, k, per=["fingerprint"], key=["match_id"])
    )
    return ranked_matches.selectExpr(
        "series_id AS query_id", "rank", "match_id AS series_id", "votes", "distance"
    )


def earlier_copies(series: DataFrame, criteria: Criteria, order: str) -> DataFrame:
    """For each series, count the candidates with a lower value in the ``order`` column and find the nearest one.

    The output columns are ``series_id``, ``order``, ``earlier_copies``, ``earlier_id`` and ``distance``.
    """
    duplicates = DuplicateGroups.of(
        compute_fingerprints(series, criteria.skip_flat, criteria.model, keep=[order]),
        by=[order],
    )
    groups = materialize(duplicates.groups())
    left = ComparisonSide(carry=duplicates.key)
    right = ComparisonSide(carry=[order, "copies"])

    def reduce_block(pairs: BlockComparison) -> Iterator[pa.Table]:
        earlier_mask = criteria.candidates(pairs) & (
            pairs.left.column(order)[:, None] > pairs.right.column(order)
        )
        i, j, squared_distances = pairs.measure(earlier_mask, k=1)
        result_columns = {
            "copies": (
                earlier_mask[i] @ pairs.right.column("copies").astype(np.float64)
            ).astype(np.int64),
            "earlier_id": pairs.right.column("series_id")[j],
            "distance": to_distance(squared_distances),
        }
        yield append_columns(pairs.left.output(i), result_columns)

    schema = ", ".join(
        [
            *get_ddl_fields(groups, left.columns),
            "copies bigint, earlier_id bigint, distance double",
        ]
    )
    job = criteria.job(reduce_block, schema, left, right)
    per_tile = BandedCollection.by_votes(
        groups, series, criteria.model, criteria.min_votes
    ).compare(job, both_orders=True)
    per_group = per_tile.groupBy(*duplicates.key).agg(
        F.expr("sum(copies) AS copies"),
        F.expr("min(struct(distance, earlier_id)) AS best"),
    )
    return duplicates.spread(per_group, "left").selectExpr(
        "series_id",
        order,
        "coalesce(copies, 0) AS earlier_copies",
        "best.earlier_id",
        "best.distance",
    )


def signature_groups(series: DataFrame, model: GridModel) -> DataFrame:
    """Return signatures shared by multiple series, with each group's maximum distance from its lowest-id member."""
    signature_expr = f"{signature(grid_size=model.axis_size)} AS signature"
    signatures = materialize(
        with_buckets(series, model)
        .selectExpr("series_id", "flat", signature_expr)
        .distinct()
    )
    groups = signatures.groupBy("signature").agg(
        F.expr("count(*) AS members"),
        F.expr("count_if(flat) AS flat_members"),
        F.expr("min(series_id) AS first_series_id"),
    )
    points = deduplicate_points(series)
    representatives = groups.where("members > 1").join(
        points.toDF("first_series_id", "first_points"), "first_series_id"
    )
    pairs = join_skewed(
        signatures, representatives, ["signature"], spread_by="series_id"
    ).join(points, "series_id")
    distances = with_distance(pairs, "first_points", "points", keep=groups.columns)
    return distances.groupBy(*groups.columns).agg(
        F.expr("max(distance) AS max_distance")
    )


def _hyperplane_bands(
    length: int, correlation: float, miss_chance: float, band_width: int, seed: int
) -> Bands:
    """Build random-hyperplane LSH bands for correlated series, modelling each hyperplane as a two-cell grid.

    A hyperplane separates two series with probability proportional to their angle (Charikar, "Similarity
    Estimation Techniques from Rounding Algorithms"). 90% of ``miss_chance`` is allocated to a pair
    sharing no band, and the rest to a pair having too few votes.
    """
    collision_prob = 1 - math.acos(correlation) / math.pi
    num_bands = math.ceil(math.log(0.9 * miss_chance, 1 - collision_prob**band_width))
    num_planes = band_width * num_bands

    vote_probs = functools.reduce(
        np.convolve, [[1 - collision_prob, collision_prob]] * num_planes
    )
    min_votes = int(np.searchsorted(np.cumsum(vote_probs), 0.1 * miss_chance))
    normals = np.random.default_rng(seed).standard_normal((num_planes, length))
    model = GridModel(
        GridSpec(length, num_planes, grid_dim=1, grid_size=2),
        normals,
        np.zeros((num_planes, 2)),
    )
    return Bands(
        model, min_votes, np.arange(num_planes).reshape(num_bands, band_width).tolist()
    )
