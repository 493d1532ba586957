"""Run query batches against an index's postings and report per-batch cost metrics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.index.stored import GridIndex
from shapegrid.operators.sketching import to_postings, with_buckets
from shapegrid.operators.topk import with_unmatched
from shapegrid.runtime import run_concurrently, log, release, timed, write_and_read


def probe_batches(
    index: GridIndex, queries: DataFrame, batch_col: str, threshold: float, k: int = 10
) -> tuple[DataFrame, dict[str, float]]:
    """Run :meth:`GridIndex.probe` on valid queries, with one batch per value of ``batch_col``, including null.

    Result rows also include the batch value and ``batch_postings``, the number of postings in the batch's cells.
    An unmatched query gets a single row with rank 0.

    Batches look up their cells concurrently. Their candidates are scattered across the series table, so one
    shared scan fetches them all. Each batch's duration in seconds (lookup plus shared scan) is logged and returned.
    """
    lookup_timings: dict[str, float] = {}
    shared_timings: dict[str, float] = {}
    queries = write_and_read(queries)
    keyed_queries = _assign_batch_query_ids(queries, batch_col)

    def in_batch(value: object) -> Column:
        return F.col("batch").eqNullSafe(
            F.lit(value).cast(queries.schema[batch_col].dataType)
        )

    def find_batch_candidates(value: object) -> DataFrame:
        with timed(f"lookup of batch {value}", lookup_timings):
            batch = keyed_queries.where(in_batch(value)).where("asked_id IS NOT NULL")
            return write_and_read(index.candidates(batch, threshold))

    batches = _count_postings_per_batch(index, queries, batch_col).collect() or [
        (None, 0)
    ]
    candidate_dfs = run_concurrently(
        queries.sparkSession,
        [partial(find_batch_candidates, value) for value, _ in batches],
    )
    with timed("measuring", shared_timings):
        pairs = reduce(DataFrame.union, candidate_dfs)
        ranked = write_and_read(
            index.probe(
                keyed_queries, threshold, k, candidates=pairs, store_distances=True
            )
        )
        matches = with_unmatched(ranked, keyed_queries).join(keyed_queries, "query_id")
        posting_count = F.coalesce(
            *(F.when(in_batch(value), count) for value, count in batches)
        ).cast("bigint")
        enriched = matches.withColumns(
            {
                "query_id": F.col("asked_id"),
                batch_col: F.col("batch"),
                "batch_postings": posting_count,
            }
        )
        columns = dict.fromkeys(
            [
                "query_id",
                "rank",
                "series_id",
                "votes",
                "distance",
                batch_col,
                "batch_postings",
            ]
        )
        results = write_and_read(enriched.select(*columns))
    release(queries, keyed_queries, ranked, *candidate_dfs)

    timings = {
        f"batch {value}": lookup_timings[f"lookup of batch {value}"]
        + shared_timings["measuring"]
        for value, _ in batches
    }
    for batch, elapsed in timings.items():
        log.info("%s took %.2f s", batch, elapsed)
    return results, timings


def _assign_batch_query_ids(queries: DataFrame, batch_col: str) -> DataFrame:
    """Deduplicate per ``batch`` and materialize with a surrogate ``query_id``, as batches may share an ``asked_id``."""
    batch_queries = queries.select(
        F.col(batch_col).alias("batch"), F.col("query_id").alias("asked_id"), "points"
    )
    deduplicated = batch_queries.dropDuplicates(["batch", "asked_id"])
    return write_and_read(
        deduplicated.withColumn("query_id", F.monotonically_increasing_id())
    )


def _count_postings_per_batch(
    index: GridIndex, queries: DataFrame, batch_col: str
) -> DataFrame:
    """Count the postings in each batch's cells. A cell shared by several batches is read only once."""
    spec = index.model.spec
    cell_counts = (
        index.postings_for(queries)
        .groupBy(*spec.cell_columns)
        .agg(F.count("*").alias("batch_postings"))
    )
    cells = to_postings(
        with_buckets(queries, index.model, [batch_col]), spec, [batch_col]
    ).distinct()
    return (
        cells.join(cell_counts, spec.cell_columns, "left")
        .groupBy(batch_col)
        .agg(F.zeroifnull(F.sum("batch_postings")))
    )
