"""Jobs that validate a collection and run each transformation step from raw points to postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapegrid.functions.expressions import signature
from shapegrid.operators import fitting, sketching, validation
from shapegrid.plans.tables import LENGTH, SPEC, TableCatalog
from shapegrid.sources.models import load_model, save_model, create_vectors_df
from shapegrid.sources.store import publish_split


def validate_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split the raw collection into clean and quarantine tables and return the validation status of each series."""
    tables = TableCatalog(spark, data_dir, out)
    validated = validation.report_series_status(tables.read("time_series"), LENGTH)
    store = publish_split(
        validated, tables.out("validated"), "accepted", "clean", "quarantine"
    )
    return (
        store.read("clean")
        .union(store.read("quarantine"))
        .select("series_id", "copies", "point_count", "status", "accepted")
    )


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, mean and population standard deviation of every series, including invalid ones."""
    return sketching.with_stats(
        TableCatalog(spark, data_dir).read("time_series")
    ).dropDuplicates(["series_id"])


def znormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-normalise each series and return one row per point."""
    normalized = sketching.with_z(
        TableCatalog(spark, data_dir).series().dropDuplicates(["series_id"])
    )
    return normalized.selectExpr("series_id", "posexplode(z) AS (pos, z)")


def random_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a new model's seeded random sign matrix, sized to the most common series length."""
    return fitting.random_matrix(
        TableCatalog(spark, data_dir).read("time_series"), SPEC.sketch_size, SPEC.seed
    )


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded 10% sample used to fit a new model's bucket bounds."""
    sample = fitting.sample_series(
        TableCatalog(spark, data_dir).series(), SPEC.sample_fraction, SPEC.seed
    )
    return sample.select("series_id", "batch_no").distinct()


def fit_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model and return its exact equi-depth bucket bounds."""
    model = fitting.fit(TableCatalog(spark, data_dir).series(), SPEC)
    return create_vectors_df(spark, "component", bounds=model.bounds).selectExpr(
        "component", "posexplode(bounds) AS (bucket, upper_bound)"
    )


def approx_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate equi-depth bounds for the supplied matrix over the full collection, within 0.2% rank error."""
    tables = TableCatalog(spark, data_dir)
    return fitting.approximate_bounds(tables.series(), tables.model(), rank_error=0.002)


def model_save_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save a model, then reload it to build the query postings."""
    tables = TableCatalog(spark, data_dir, out)
    save_model(spark, fitting.fit(tables.series(), SPEC), tables.out("model"))
    return sketching.build_postings(
        tables.queries(), load_model(spark, tables.out("model")), "query_id"
    )


def sketch_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series using the supplied matrix and return one row per sketch component."""
    tables = TableCatalog(spark, data_dir)
    sketches = sketching.with_sketch(tables.series(), tables.model()).dropDuplicates(
        ["series_id"]
    )
    return sketches.selectExpr(
        "series_id", "posexplode(sketch) AS (component, sketch_value)"
    )


def quantize_equidepth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each series' sketch using the supplied bounds and return its bucket IDs as a digit string."""
    tables = TableCatalog(spark, data_dir)
    return sketching.place(tables.series(), tables.model()).selectExpr(
        "series_id", f"{signature()} AS signature"
    )


def quantize_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each sketch component to a signed cell index using a cell width of 2. No fitted bounds are needed."""
    tables = TableCatalog(spark, data_dir)
    quantized = sketching.place(tables.series(), tables.model().with_cell_width(2))
    return quantized.selectExpr("series_id", "posexplode(buckets) AS (component, cell)")


def grid_postings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one posting per series and grid to Parquet, partitioned by ``grid_id``, and read the table back."""
    tables = TableCatalog(spark, data_dir, out)
    postings = sketching.build_postings(tables.series(), tables.model())
    postings.write.partitionBy("grid_id").parquet(tables.out("postings"))
    return (
        spark.read.schema(postings.schema)
        .parquet(tables.out("postings"))
        .select(*postings.columns)
    )
