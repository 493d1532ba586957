"""Connected components and nearest seeds of a sparse graph with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import iter_chunks
from shapegrid.functions.graphs import (
    UNREACHED,
    label_connected_components,
    relax_edges,
)
from shapegrid.operators.skew import find_skewed_keys, join_skewed, with_slice_counts
from shapegrid.runtime import (
    StrategyThresholds,
    materialize,
    get_parallelism,
    release,
    write_and_read,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, identifying each component by its lowest node.

    The lowest nodes themselves are omitted. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond") shorten paths geometrically, and after each
    pair of steps every task also contracts the edges in its partition.
    """
    parent_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    parent_edges = write_and_read(_contract_edges(_small_star(parent_edges)))
    while not _is_star_forest(parent_edges):
        previous = parent_edges
        parent_edges = write_and_read(
            _contract_edges(_small_star(_large_star(parent_edges)))
        )
        release(previous)
    return parent_edges.toDF("node", "component")


def nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable node's nearest seed as ``node, hops, origin``, breaking ties by lowest seed id.

    ``edges`` has ``source`` and ``target`` and is read several times; ``seeds`` has ``node``. Each
    component is processed by one task in a single pass, regardless of its path lengths.
    Only components too large for one task are split and relaxed iteratively until convergence.
    """
    spark = edges.sparkSession
    max_task_rows = StrategyThresholds.of(spark).task_rows
    num_bins = max(get_parallelism(spark), 4 * edges.count() // max_task_rows)
    components = connected_components(edges).toDF("target", "component")
    binned = materialize(
        edges.join(components, "target", "left").selectExpr(
            "source",
            "target",
            f"pmod(xxhash64(coalesce(component, target)), {num_bins}) AS bin",
        )
    )
    skewed_bins = find_skewed_keys(binned, ["bin"], max_task_rows)
    salted_edges = with_slice_counts(binned, skewed_bins, ["bin"]).selectExpr(
        "*", "pmod(hash(source, target), slices) AS slice"
    )

    paths = _relax_edges(
        salted_edges, seeds.selectExpr("node", "0 AS hops", "node AS origin")
    )
    while skewed_bins is not None and not paths.where("improved").isEmpty():
        previous = paths
        paths = _relax_edges(salted_edges.where("slices > 1"), paths.drop("improved"))
        release(previous)
    release(binned)
    return paths.drop("improved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's lowest parent, if there is one."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparent = join_skewed(
        edges, min_parents, ["parent"], spread_by="node", how="left"
    )
    return with_grandparent.selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to the lowest of those parents.

    Edges are contracted locally first, so a node's window holds at most one parent per task.
    """
    distinct_edges = _contract_edges(edges).repartition("node").distinct()
    with_min_parent = distinct_edges.selectExpr(
        "*", "min(parent) OVER (PARTITION BY node) AS lowest"
    )
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Reduce each chunk to one edge per node, pointing to the lowest node connected to it within the chunk.

    Partitions are sorted before chunking so that task retries produce identical edges.
    """
    max_task_rows = StrategyThresholds.of(edges.sparkSession).task_rows

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches, max_task_rows):
            ids, (a, b) = _reindex_ids(rows, "node", "parent")
            root = ids[label_connected_components(a, b, len(ids))]
            yield pa.record_batch(
                {"node": ids[ids != root], "parent": root[ids != root]}
            )

    return edges.sortWithinPartitions("parent", "node").mapInArrow(
        contract_partition, "node bigint, parent bigint"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    return (
        roles.groupBy("node")
        .agg(F.expr("sum(as_child) + max(as_parent) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )


def _relax_edges(salted_edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Relax the edges in each ``bin, slice`` group until convergence, and keep the best path per node."""

    def relax_group(rows: pa.Table) -> pa.Table:
        ids, (source, target) = _reindex_ids(rows, "source", "target")
        has_path = rows["hops"].is_valid().to_numpy()
        origins, origin = np.unique(
            rows["origin"].drop_null().to_numpy(), return_inverse=True
        )
        # Encode each path as a single integer cost that sorts by hops, then by origin.
        hop_cost = max(len(origins), 1)
        initial_cost = np.full(len(ids), UNREACHED)
        initial_cost[source[has_path]] = (
            rows["hops"].drop_null().to_numpy().astype(np.int64) * hop_cost + origin
        )
        cost = relax_edges(source, target, initial_cost, hop_cost)
        hops, origin = np.divmod(cost[cost < initial_cost], hop_cost)
        return pa.table(
            {
                "node": ids[cost < initial_cost],
                "hops": hops.astype(np.int32),
                "origin": origins[origin],
            }
        )

    edges_with_paths = join_skewed(
        salted_edges,
        paths.withColumnRenamed("node", "source"),
        ["source"],
        "target",
        "left",
    )
    candidate_paths = edges_with_paths.groupBy("bin", "slice").applyInArrow(
        relax_group, "node bigint, hops int, origin bigint"
    )
    all_paths = paths.withColumn("improved", F.lit(False)).union(
        candidate_paths.withColumn("improved", F.lit(True))
    )
    best_paths = all_paths.groupBy("node").agg(
        F.expr("min(struct(hops, origin, improved)) AS best")
    )
    return write_and_read(best_paths.select("node", "best.*"))


def _reindex_ids(rows: pa.Table, *columns: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids in ``columns``, and the columns encoded as indices into those ids."""
    return np.unique(
        np.stack([rows[name].to_numpy() for name in columns]), return_inverse=True
    )
