"""Jobs that generate candidates by joining postings, then score and rank those candidates."""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.index import maintenance
from shapegrid.index.batches import probe_batches
from shapegrid.index.building import build_index, create_empty_index
from shapegrid.index.mirror import ShardMirror, shard_candidates
from shapegrid.index.stored import ShardedIndex
from shapegrid.operators import health, voting
from shapegrid.operators.changes import series_after_changes
from shapegrid.operators.sketching import sort_by_cell, build_postings
from shapegrid.operators.topk import with_unmatched
from shapegrid.plans.tables import CLOSE, LENGTH, SIMILAR, SPEC, TableCatalog
from shapegrid.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    timed,
    write_and_read,
)
from shapegrid.sources.jdbc import (
    JdbcShards,
    embedded_shards,
    open_sharded,
    save_sharded,
)
from shapegrid.sources.models import load_model_from_store
from shapegrid.sources.store import Store, publish

SHARDS = 4


def cell_collision_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell and the number of colliding series for each query and grid."""
    collisions = _collisions(TableCatalog(spark, data_dir))
    return collisions.groupBy("query_id", *SPEC.cell_columns).agg(
        F.expr("count(*) AS collisions")
    )


def vote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and grid bitmask for each query-series pair that shares a cell."""
    votes = voting.count_votes(_collisions(TableCatalog(spark, data_dir)), SPEC)
    return votes.selectExpr(
        "query_id", "series_id", "votes", "int(grid_masks[0]) AS grid_mask"
    )


def queries_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries that selected each candidate series."""
    return voting.queries_per_candidate(
        _candidates(TableCatalog(spark, data_dir), SIMILAR)
    )


def fetch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join candidates that meet the ``CLOSE`` threshold to the raw series points."""
    tables = TableCatalog(spark, data_dir)
    return voting.fetch_series(_candidates(tables, CLOSE), tables.series()).select(
        "query_id", "series_id", "votes", "points"
    )


def attach_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join candidates that meet the ``CLOSE`` threshold to the raw query points."""
    tables = TableCatalog(spark, data_dir)
    return voting.attach_queries(_candidates(tables, CLOSE), tables.queries(), LENGTH)


def topk_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's ten nearest candidates, using joins to count votes and fetch points for exact ranking."""
    tables = TableCatalog(spark, data_dir)
    ranked = voting.refine(
        _candidates(tables, SIMILAR), tables.series(), tables.queries(), LENGTH
    )
    return ranked.select("query_id", "rank", "series_id", "votes", "distance")


def keep_unmatched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's ten nearest candidates at the ``CLOSE`` threshold, or one row with rank 0 if it has none."""
    tables = TableCatalog(spark, data_dir)
    ranked = voting.refine(
        _candidates(tables, CLOSE), tables.series(), tables.queries(), LENGTH
    )
    return with_unmatched(
        ranked.select("query_id", "rank", "series_id", "distance"), tables.queries()
    )


def search_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return per-query candidate statistics from a stored index and log the elapsed time. Results are not saved."""
    tables = TableCatalog(spark, data_dir, out)
    index, queries = tables.index(), tables.queries()
    with timed("query processing"):
        return materialize(
            voting.candidate_stats(
                index.candidates(queries, SIMILAR), queries, index.size()
            )
        )


def lookup_single_query(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Look up the first query's candidates, reading only its cells from postings sorted by cell."""
    tables = TableCatalog(spark, data_dir, out)
    model = tables.model()
    postings = publish(
        sort_by_cell(build_postings(tables.series(), model), SPEC),
        tables.out("postings"),
        "postings",
    )
    query = tables.queries().orderBy("query_id").first()
    if query is None:
        return voting.candidates(postings, tables.queries(), model, SIMILAR)
    candidates = voting.lookup(postings, query.points, model, SIMILAR)
    return candidates.select(
        F.lit(query.query_id).cast("bigint").alias("query_id"), "series_id", "votes"
    )


def probe_optimized_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Optimise an index, append the last series batch, and probe it with weekly query batches.

    Each query batch reads only its own cells. Optimisation and per-batch timings are logged and
    saved in the commit metadata of the published matches.
    """
    tables = TableCatalog(spark, data_dir, out)
    series, timings = tables.read("time_series"), {}
    is_last_batch = F.col("batch_no").eqNullSafe(
        series.agg(F.max("batch_no")).first()[0]
    )
    index = build_index(
        series.where(~is_last_batch), tables.out("index"), tables.model()
    )
    with timed("index creation", timings):
        maintenance.optimize(index)
    queries = tables.queries().selectExpr(
        "*", "trunc(to_date(asked_at), 'WEEK') AS asked_week"
    )
    results = Store(spark, tables.out("results"))
    with scratch_scope(spark):
        maintenance.append(index, series.where(is_last_batch))
        matches, batch_timings = probe_batches(index, queries, "asked_week", SIMILAR)
        results.commit(
            replace={"matches": results.stage(matches, "matches")},
            notes={"seconds": timings | batch_timings},
        )
    return results.read("matches")


def union_shards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Shard the collection by source into four indexes that share a model, and union their candidates."""
    tables = TableCatalog(spark, data_dir, out)
    series = tables.read("time_series")
    model = tables.model()
    shard_expr = F.expr(f"coalesce(pmod(source_id, {SHARDS}), 0)")
    paths = [tables.out(f"shard-{shard}") for shard in range(SHARDS)]
    run_concurrently(
        spark,
        [
            partial(build_index, series.where(shard_expr == shard), path, model)
            for shard, path in enumerate(paths)
        ],
    )
    return ShardedIndex(spark, paths).candidates(tables.queries(), SIMILAR)


def postings_jdbc(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    shards: JdbcShards | None = None,
) -> DataFrame:
    """Write the postings to JDBC ``shards`` and push vote counting down to the databases.

    If ``shards`` is omitted, four embedded databases are used, which requires a local Spark session.
    """
    tables = TableCatalog(spark, data_dir, out)
    model = tables.model()
    with nullcontext(shards) if shards else embedded_shards(spark, SHARDS) as databases:
        save_sharded(
            build_postings(tables.series(), model),
            model,
            databases,
            tables.out("shards"),
        )
        jdbc_options = {
            "properties": databases.properties,
            "connections": databases.connections,
        }
        loaded_shards, loaded_model = open_sharded(
            spark, tables.out("shards"), **jdbc_options
        )
        return materialize(
            shard_candidates(loaded_shards, loaded_model, tables.queries(), SIMILAR)
        )


def sync_database_shards(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    shards: JdbcShards | None = None,
) -> DataFrame:
    """Sync ``shards`` with an index after each maintenance step and report the changes per step and cell.

    The steps are one append per batch, a merge of the change feed, a retry of the last append, and a refit.
    Cell counts are computed in the databases, so no postings are read back into Spark.
    """
    tables = TableCatalog(spark, data_dir, out)
    series = tables.series()
    index = create_empty_index(series, tables.out("index"), tables.model())
    staging = Store(spark, tables.out("deliveries"))
    partitions = staging.stage_by(series, "series", "batch_no")
    batches = [
        staging.read(partitions[batch_no]) for batch_no in sorted(partitions, key=int)
    ]
    steps = [
        *(("append", partial(maintenance.append, index, batch)) for batch in batches),
        (
            "merge",
            partial(maintenance.apply_changes, index, tables.read("series_changes")),
        ),
        (
            "retry",
            partial(maintenance.append, index, batches[-1] if batches else series),
        ),
        ("refit", partial(maintenance.refit, index)),
    ]
    reports = []
    with nullcontext(shards) if shards else embedded_shards(spark, SHARDS) as databases:
        mirror = ShardMirror(index, databases)
        for step_no, (step_kind, run_step) in enumerate(steps, start=1):
            run_step()
            mirror.sync()
            cell_changes = write_and_read(mirror.last_changes())
            reports.append(
                cell_changes.selectExpr(
                    f"{step_no} AS step_no", f"'{step_kind}' AS step_kind", "*"
                )
            )
    return reduce(DataFrame.union, reports)


def search_external_collection(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Probe a postings-only index and rank its candidates against the collection with the change feed applied."""
    tables = TableCatalog(spark, data_dir, out)
    with timed("grid construction"):
        index = Store(spark, tables.out("index"))
        model = tables.model()
        postings = index.stage(build_postings(tables.series(), model), "postings")
        index.commit(replace={"postings": postings}, notes={"model": model.to_dict()})
    with timed("query processing"), scratch_scope(spark):
        pairs = voting.candidates(
            index.read("postings"),
            tables.queries(),
            load_model_from_store(index),
            CLOSE,
        )
        collection = series_after_changes(
            tables.series(), tables.read("series_changes"), LENGTH
        )
        matches = voting.refine_and_count(pairs, collection, tables.queries(), LENGTH)
        columns = [
            "query_id",
            "rank",
            "series_id",
            "votes",
            "distance",
            "candidates",
            "measured",
        ]
        return publish(matches.select(*columns), tables.out("results"), "matches")


def approx_query_cost(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store compact per-cell summaries and use only those to estimate how many series each query collides with."""
    tables = TableCatalog(spark, data_dir, out)
    model = tables.model()
    summaries = publish(
        health.cell_summaries(build_postings(tables.series(), model), SPEC),
        tables.out("summaries"),
        "cells",
    )
    return health.estimate_query_cost(summaries, tables.queries(), model)


def _collisions(tables: TableCatalog) -> DataFrame:
    model = tables.model()
    return voting.collisions(
        build_postings(tables.series(), model), tables.queries(), model
    )


def _candidates(tables: TableCatalog, threshold: float) -> DataFrame:
    model = tables.model()
    return voting.candidates(
        build_postings(tables.series(), model), tables.queries(), model, threshold
    )
