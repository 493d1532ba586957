"""Jobs that build and maintain a stored index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shapegrid.index import building, maintenance
from shapegrid.index.stages import BUILD, OPTIMIZE, SEARCH, RunOptions, run_stages
from shapegrid.index.stored import GridIndex
from shapegrid.operators import health
from shapegrid.operators.changes import placed_after_changes
from shapegrid.operators.sketching import place, build_postings, to_postings
from shapegrid.operators.validation import usable
from shapegrid.plans.tables import CLOSE, LENGTH, SIMILAR, SPEC, TableCatalog
from shapegrid.runtime import create_local_df
from shapegrid.sources.models import create_vectors_df
from shapegrid.sources.store import Store


def build_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a new model on the collection, write the index, and return its postings."""
    tables = TableCatalog(spark, data_dir, out)
    return building.build_index(
        tables.read("time_series"), tables.out("index"), SPEC
    ).postings()


def write_postings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an index using the supplied model, without refitting, and return its postings."""
    return TableCatalog(spark, data_dir, out).index().postings()


def resume_index_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an index with the supplied matrix in three runs: start, stop partway through the postings, and resume."""
    tables = TableCatalog(spark, data_dir, out)
    series = tables.read("time_series")
    path = tables.out("index")
    building.begin_build(spark, path, tables.model().with_bounds(None))
    for step in building.iter_build_steps(series, path, grids_per_step=SPEC.grids // 2):
        if step == "postings":
            break
    return building.finish_build(series, path).postings()


def append_to_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index the first batch with a new model, append the rest, and replay the last to exercise idempotency."""
    tables = TableCatalog(spark, data_dir, out)
    batches = _split_by_delivery(tables)
    path = tables.out("index")
    building.build_index(batches[0], path, SPEC)
    for batch in [*batches[1:], batches[-1]]:
        maintenance.append(GridIndex.open(spark, path), batch)
    index = GridIndex.open(spark, path)
    return index.postings().join(
        index.series().select("series_id", "batch_no"), "series_id"
    )


def optimize_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append each batch as a separate load, sort the postings by cell, and return the cell directory."""
    tables = TableCatalog(spark, data_dir, out)
    index = building.create_empty_index(
        tables.read("time_series"), tables.out("index"), tables.model()
    )
    maintenance.append_loads(index, tables.read("time_series"), by="batch_no")
    maintenance.optimize(index)
    return health.cell_directory(index.postings(), SPEC)


def upsert_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored index and return the updated postings."""
    tables = TableCatalog(spark, data_dir, out)
    index = tables.index()
    maintenance.apply_changes(index, tables.read("series_changes"))
    return index.postings()


def audit_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find missing, orphaned and stale series in an index after applying the change feed to its source collection."""
    tables = TableCatalog(spark, data_dir, out)
    index = tables.index()
    expected = placed_after_changes(
        tables.series(), tables.read("series_changes"), index.model
    )
    return health.audit_postings(index.postings(), expected, SPEC)


def refit_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refit a stored index on all its series and report each bucket's bound and series count before and after."""
    index = TableCatalog(spark, data_dir, out).index()
    old_bounds = index.model.bounds
    old_postings = index.postings()
    maintenance.refit(index)
    bounds = create_vectors_df(
        spark, "component", old=old_bounds, new=index.model.bounds
    )
    report = bounds.selectExpr(
        "*", "posexplode(old) AS (bucket, old_bound)"
    ).selectExpr("component", "bucket", "old_bound", "new[bucket] AS new_bound")
    for count_col, postings in (
        ("old_count", old_postings),
        ("new_count", index.postings()),
    ):
        counts = health.bucket_counts(postings, SPEC).withColumnRenamed(
            "series", count_col
        )
        report = report.join(counts, ["component", "bucket"], "left").fillna(
            {count_col: 0}
        )
    return report


def cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly series are distributed across the cells of each grid in the supplied model."""
    tables = TableCatalog(spark, data_dir)
    return health.cell_occupancy(build_postings(tables.series(), tables.model()), SPEC)


def bucket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's drift from a uniform distribution over the supplied buckets, to signal when to refit."""
    tables = TableCatalog(spark, data_dir)
    quantized = place(tables.series(), tables.model(), carry=["batch_no"])
    return health.bucket_drift(
        to_postings(quantized, SPEC, ["batch_no"]), SPEC, by=["batch_no"]
    )


def staged_entry_point(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the staged entry point five times on one index directory and report which stages each run executed.

    The runs load the first four batches, append the rest, optimise, and search at two vote thresholds.
    """
    tables = TableCatalog(spark, data_dir, out)
    series = tables.read("time_series")
    queries_path = tables.path("query_series")
    make_options = partial(RunOptions, tables.out("index"))
    run_options = [
        make_options(
            series=series.where("batch_no <= 4"), parameters={"length": LENGTH}
        ),
        make_options(series=series.where("batch_no > 4"), force_build=True),
        make_options(queries=queries_path),
        make_options(
            queries=queries_path, threshold=SIMILAR, result_path=tables.out("similar")
        ),
        make_options(
            queries=queries_path, threshold=CLOSE, result_path=tables.out("close")
        ),
    ]
    reports = [run_stages(spark, options) for options in run_options]
    rows = [
        (
            run_no,
            *(stage in report.seconds for stage in (BUILD, OPTIMIZE, SEARCH)),
            report.indexed_series,
            report.result_rows,
        )
        for run_no, report in enumerate(reports, start=1)
    ]
    stage_schema = "built boolean, optimized boolean, searched boolean"
    return create_local_df(
        spark,
        rows,
        f"run_no int, {stage_schema}, indexed_series bigint, result_rows bigint",
    )


def _split_by_delivery(tables: TableCatalog) -> list[DataFrame]:
    """Split the collection by batch in one pass, merging leading batches with no usable series into the next."""
    store = Store(tables.spark, tables.out("deliveries"))
    partitions = store.stage_by(tables.read("time_series"), "series", "batch_no")
    batches = [store.read(partitions[key]) for key in sorted(partitions, key=int)] or [
        tables.read("time_series")
    ]
    while len(batches) > 1 and usable(batches[0], LENGTH).isEmpty():
        batches[:2] = [batches[0].union(batches[1])]
    return batches
