"""Index health reports: cell occupancy, bucket drift and consistency audits."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.sketching import from_postings, build_postings

# A HyperLogLog sketch of 2**13 registers takes 4 KiB and has a standard error of about 1.2%.
_HLL_LOG_REGISTERS = 13


def cell_directory(postings: DataFrame, spec: GridSpec) -> DataFrame:
    """Return the number of ``postings`` and the minimum and maximum series id per occupied cell."""
    return postings.groupBy(*spec.cell_columns).agg(
        F.expr("count(*) AS postings"),
        F.expr("min(series_id) AS first_series_id"),
        F.expr("max(series_id) AS last_series_id"),
    )


def cell_occupancy(postings: DataFrame, spec: GridSpec) -> DataFrame:
    """Return each grid's fullest cell and the probability that two random series collide in that grid."""
    per_grid = cell_directory(postings, spec).groupBy("grid_id")
    summary = per_grid.agg(
        F.expr("sum(postings) AS postings"),
        F.expr("int(count(*)) AS used_cells"),
        F.expr(f"min(struct(-postings AS negated, {', '.join(spec.dims)})) AS top"),
        F.expr("sum(pow(postings, 2)) / pow(sum(postings), 2) AS collision_chance"),
    )
    top_cell_exprs = [
        *(f"top.{dim} AS top_{dim}" for dim in spec.dims),
        "-top.negated AS top_postings",
    ]
    return summary.selectExpr(
        "grid_id", "postings", "used_cells", *top_cell_exprs, "collision_chance"
    )


def bucket_counts(
    postings: DataFrame, spec: GridSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``series`` per ``component`` and occupied ``bucket``."""
    axes = postings.selectExpr(
        *by, "grid_id", f"posexplode(array({', '.join(spec.dims)})) AS (axis, bucket)"
    )
    component = F.expr(f"grid_id * {spec.grid_dim} + axis AS component")
    return axes.groupBy(*by, component, "bucket").agg(F.expr("count(*) AS series"))


def bucket_drift(
    postings: DataFrame, spec: GridSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute drift per component: the fraction of series that would have to move to balance its buckets.

    The surplus in overfull buckets equals the deficit in the rest, so empty buckets need no rows.
    """
    group_cols = [*by, "component"]
    counts = bucket_counts(postings, spec, by).selectExpr(
        "*", f"sum(series) OVER (PARTITION BY {', '.join(group_cols)}) AS total"
    )
    size = spec.grid_size
    return counts.groupBy(*group_cols).agg(
        F.expr("sum(series) AS series_count"),
        F.expr(
            f"sum(greatest(series * {size} - total, 0)) / (sum(series) * {size}) AS drift"
        ),
        F.expr("min_by(bucket, struct(-series, bucket)) AS fullest_bucket"),
    )


def audit_postings(
    postings: DataFrame, expected_buckets: DataFrame, spec: GridSpec
) -> DataFrame:
    """Return the series whose postings do not match the ``series_id, buckets`` rows in ``expected_buckets``.

    ``problem`` is ``missing`` (not indexed), ``orphan`` (only in the index) or ``stale``, and
    ``wrong_grids`` is the number of mismatched grids.
    """
    actual = from_postings(postings, spec).toDF("series_id", "stored")
    expected = expected_buckets.toDF("series_id", "due")
    match_exprs = [
        f"stored[{component}] <=> due[{component}]"
        for component in range(spec.sketch_size)
    ]
    mismatch_count_expr = " + ".join(
        f"int(NOT ({' AND '.join(cell)}))"
        for cell in itertools.batched(match_exprs, spec.grid_dim)
    )
    problem_expr = "CASE WHEN stored IS NULL THEN 'missing' WHEN due IS NULL THEN 'orphan' ELSE 'stale' END"
    compared = actual.join(expected, "series_id", "full").selectExpr(
        "series_id",
        f"{problem_expr} AS problem",
        f"{mismatch_count_expr} AS wrong_grids",
    )
    return compared.where("wrong_grids > 0")


def cell_summaries(postings: DataFrame, spec: GridSpec) -> DataFrame:
    """Return the number of ``postings`` and a fixed-size, mergeable HLL sketch of ``members`` per occupied cell."""
    members = F.hll_sketch_agg("series_id", _HLL_LOG_REGISTERS).alias("members")
    return postings.groupBy(*spec.cell_columns).agg(
        F.expr("count(*) AS postings"), members
    )


def estimate_query_cost(
    summaries: DataFrame, queries: DataFrame, model: GridModel
) -> DataFrame:
    """Return the exact ``collisions`` count and the approximate distinct ``touched_series`` count per query."""
    probed_cells = build_postings(queries, model, "query_id").join(
        summaries, model.spec.cell_columns, "left"
    )
    return probed_cells.groupBy("query_id").agg(
        F.expr("coalesce(sum(postings), 0) AS collisions"),
        F.expr("hll_sketch_estimate(hll_union_agg(members, true)) AS touched_series"),
    )
