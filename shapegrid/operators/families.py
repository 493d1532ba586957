"""Connected components and label propagation over candidate pairs, without enumerating a dense group's pairs."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import append_columns
from shapegrid.functions.blocks import BlockComparison, ComparisonSide
from shapegrid.functions.graphs import find_spanning_edges
from shapegrid.operators.banding import BandedCollection
from shapegrid.operators.copies import DuplicateGroups, compute_fingerprints
from shapegrid.operators.graph import connected_components, nearest_seeds
from shapegrid.operators.search import Criteria
from shapegrid.operators.skew import join_skewed
from shapegrid.operators.tiles import BIN, compare_across, with_shared_slice_counts
from shapegrid.runtime import broadcast_if_small, materialize

_EDGE_SCHEMA = "source bigint, target bigint"


def find_families(series: DataFrame, criteria: Criteria) -> DataFrame:
    """Group series transitively linked by candidate pairs: ``series_id``, ``family_id`` (lowest id), ``family_size``."""
    duplicates = DuplicateGroups.of(
        compute_fingerprints(series, criteria.skip_flat, criteria.model)
    )
    groups = materialize(duplicates.groups())
    components = _find_components(
        BandedCollection.by_votes(groups, series, criteria.model, criteria.min_votes),
        criteria,
    )
    with_family = groups.join(components, "series_id", "left")
    with_family = materialize(
        with_family.selectExpr(
            "fingerprint", "copies", "coalesce(component, series_id) AS family_id"
        )
    )
    sizes = with_family.groupBy("family_id").agg(F.expr("sum(copies) AS family_size"))
    with_size = join_skewed(with_family, sizes, ["family_id"], spread_by="fingerprint")
    return duplicates.spread(with_size).select("series_id", "family_id", "family_size")


def propagate_labels(
    series: DataFrame, labels: DataFrame, criteria: Criteria, degree_threshold: int = 64
) -> DataFrame:
    """Assign each series the ``label`` of the labelled series fewest hops away in the candidate-pair graph.

    ``labels`` has one ``series_id, label`` row per labelled series. The result includes that series
    as ``origin_id`` (ties go to the lowest id) and the number of ``hops``; all are null if none is
    reachable. ``degree_threshold`` only controls how a series' edges are processed, not the result.
    """
    flags = labels.selectExpr("series_id", "true AS labelled")
    flagged = compute_fingerprints(series, criteria.skip_flat, criteria.model).join(
        flags, "series_id", "left"
    )
    duplicates = DuplicateGroups.of(
        flagged.fillna({"labelled": False}), by=["labelled"]
    )
    paths = _shortest_paths(
        materialize(duplicates.groups()), series, criteria, degree_threshold
    )

    labelled_paths = join_skewed(
        paths, labels.toDF("origin_id", "label"), ["origin_id"], spread_by="series_id"
    )
    propagated = duplicates.spread(
        duplicates.groups().join(labelled_paths, "series_id"), "left"
    ).where("NOT labelled")
    seeds = duplicates.members.where("labelled").join(labels, "series_id")
    return propagated.select("series_id", "label", "origin_id", "hops").union(
        seeds.selectExpr("series_id", "label", "series_id AS origin_id", "0 AS hops")
    )


def _build_edges(pairs: BlockComparison, i: np.ndarray, j: np.ndarray) -> pa.Table:
    """Build edges from the right rows ``j`` to the left rows ``i``."""
    return pa.table(
        {
            "source": pairs.right.column("series_id")[j],
            "target": pairs.left.column("series_id")[i],
        }
    )


def _find_components(banded: BandedCollection, criteria: Criteria) -> DataFrame:
    """Return ``series_id, component`` for each series connected to a lower id.

    The first pass over a skewed bin already connects its dominant family. Pairs within that
    family are redundant, so the second pass compares only the remaining series with the entire bin.
    """

    def emit_spanning_edges(pairs: BlockComparison) -> Iterator[pa.Table]:
        yield _build_edges(pairs, *find_spanning_edges(criteria.candidates(pairs)))

    job = criteria.job(
        emit_spanning_edges, _EDGE_SCHEMA, ComparisonSide(), ComparisonSide()
    )
    edges = banded.compare(job, both_orders=False, first_look=True)
    components = connected_components(edges).toDF("series_id", "component")
    if banded.involved.where("slices > 2").isEmpty():
        return components
    skewed_rows = banded.involved.where("slices > 2").join(
        components, "series_id", "left"
    )
    skewed_rows = materialize(
        skewed_rows.withColumn("component", F.coalesce("component", "series_id"))
    )
    sizes = skewed_rows.groupBy(*BIN, "component").count()
    largest = sizes.groupBy(*BIN).agg(
        F.expr("max(struct(count, component)).component AS component")
    )
    remaining_rows = skewed_rows.join(
        broadcast_if_small(largest), largest.columns, "left_anti"
    )
    extra_edges = compare_across(
        *with_shared_slice_counts(remaining_rows, skewed_rows), banded.keys, job
    )
    return connected_components(components.union(extra_edges)).toDF(
        "series_id", "component"
    )


def _shortest_paths(
    groups: DataFrame, series: DataFrame, criteria: Criteria, degree_threshold: int
) -> DataFrame:
    """Return ``series_id, hops, origin_id`` for each group reachable from a ``labelled`` group.

    A series with more than ``degree_threshold`` edges in a tile does not emit them. After the emitted edges
    are traversed, its tiles are searched for only its best edge, repeating until no path improves.
    After ``n`` such passes, every path of up to ``n + 1`` hops is guaranteed to be the shortest.
    """

    def emit_edges(pairs: BlockComparison) -> Iterator[pa.Table]:
        # Labelled series need no incoming edges; their neighbours need only the edge from the lowest labelled id.
        adjacency = criteria.candidates(pairs) & ~pairs.left.column("labelled")[:, None]
        from_seed = adjacency & pairs.right.column("labelled")
        has_seed_edge = from_seed.any(axis=1)
        dense = ~has_seed_edge & (
            np.count_nonzero(adjacency, axis=1) > degree_threshold
        )
        yield _build_edges(
            pairs,
            np.flatnonzero(has_seed_edge),
            from_seed[has_seed_edge].argmax(axis=1),
        )
        yield _build_edges(
            pairs, *np.nonzero(adjacency & ~(has_seed_edge | dense)[:, None])
        )
        yield pa.table(
            {
                "source": pa.nulls(dense.sum(), pa.int64()),
                "target": pairs.left.column("series_id")[dense],
            }
        )

    side = ComparisonSide(carry=["labelled"])
    banded = BandedCollection.by_votes(
        groups, series, criteria.model, criteria.min_votes
    )
    edge_rows = materialize(
        banded.compare(
            criteria.job(emit_edges, _EDGE_SCHEMA, side, side), both_orders=True
        )
    )
    edges = edge_rows.dropna()
    dense_nodes = edge_rows.where("source IS NULL").selectExpr("target AS series_id")
    seeds = groups.where("labelled").selectExpr("series_id AS node")

    for settled_hops in itertools.count(1):
        paths = nearest_seeds(edges, seeds).toDF("series_id", "hops", "origin_id")
        unsettled = dense_nodes.join(
            paths.where(f"hops <= {settled_hops}"), "series_id", "left_anti"
        )
        if (
            unsettled.isEmpty()
            or (
                shortcuts := materialize(
                    _find_shortcut_edges(banded, criteria, unsettled, paths)
                )
            ).isEmpty()
        ):
            break
        edges = edges.union(shortcuts)
    return paths


def _find_shortcut_edges(
    banded: BandedCollection, criteria: Criteria, unsettled: DataFrame, paths: DataFrame
) -> DataFrame:
    """For each ``unsettled`` series, return the edge from its best reached neighbour if it improves the current path."""

    def emit_best_edges(pairs: BlockComparison) -> Iterator[pa.Table]:
        hops = pairs.right.column("hops")
        origins = pairs.right.column("origin_id")
        sort_order = np.lexsort((origins, hops))
        adjacency = criteria.candidates(pairs)[:, sort_order]
        i = np.flatnonzero(adjacency.any(axis=1))
        j = sort_order[adjacency[i].argmax(axis=1)]
        yield append_columns(
            _build_edges(pairs, i, j), {"hops": hops[j] + 1, "origin_id": origins[j]}
        )

    job = criteria.job(
        emit_best_edges,
        f"{_EDGE_SCHEMA}, hops int, origin_id bigint",
        ComparisonSide(),
        ComparisonSide(carry=["hops", "origin_id"]),
    )
    binned_rows = materialize(banded.involved)
    sides = with_shared_slice_counts(
        binned_rows.join(unsettled, "series_id", "left_semi"),
        binned_rows.join(paths, "series_id"),
    )
    candidate_paths = compare_across(*sides, banded.keys, job).groupBy(
        F.col("target").alias("series_id")
    )
    best_paths = candidate_paths.agg(
        F.expr("min(struct(hops, origin_id, source)) AS offer")
    ).join(paths, "series_id", "left")
    improved_paths = best_paths.where(
        "hops IS NULL OR struct(offer.hops, offer.origin_id) < struct(hops, origin_id)"
    )
    return improved_paths.selectExpr("offer.source", "series_id AS target")
