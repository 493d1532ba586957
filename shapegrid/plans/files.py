"""Jobs that process text and object files. Input files are first restored from their archive tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shapegrid.index.answering import MATCHES_TABLE, QUERIES, publish_search_results
from shapegrid.index.building import build_index
from shapegrid.index.stages import RunOptions, run_stages
from shapegrid.operators.search import search
from shapegrid.operators.topk import with_unmatched
from shapegrid.plans.tables import CLOSE, LENGTH, SIMILAR, SPEC, TableCatalog
from shapegrid.runtime import run_concurrently, new_run_dir
from shapegrid.sources import objectfile, text
from shapegrid.sources.readers import read_queries, read_series
from shapegrid.sources.result_lines import parse_results, read_result_lines
from shapegrid.sources.store import Store, publish_split


def read_series_text(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse text files into a typed table, quarantine malformed lines, and return the union of both tables."""
    tables = TableCatalog(spark, data_dir, out)
    parsed = text.read_text(spark, _write_text_files(tables, "series_lines"))
    store = publish_split(
        parsed, tables.out("typed"), "bad_line IS NULL", "series", "quarantine"
    )
    return store.read("series").union(store.read("quarantine"))


def read_series_objectfile(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode object files into a typed table, quarantine corrupt records, and return the series."""
    tables = TableCatalog(spark, data_dir, out)
    decoded = objectfile.read_objectfile(spark, _write_object_files(tables))
    store = publish_split(
        decoded, tables.out("typed"), "reason IS NULL", "series", "quarantine"
    )
    return store.read("series").select("file_name", "series_id", "points")


def build_index_from_object_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build an index from object files with a newly fitted model and return its postings."""
    tables = TableCatalog(spark, data_dir, out)
    return build_index(
        read_series(spark, _write_object_files(tables)), tables.out("index"), SPEC
    ).postings()


def text_files_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build and search an index using text files for input and output, and return the parsed results."""
    tables = TableCatalog(spark, data_dir, out)
    series_path, queries_path = run_concurrently(
        spark,
        [
            partial(_write_text_files, tables, name)
            for name in ("series_lines", "query_lines")
        ],
    )
    index = build_index(
        read_series(spark, series_path), tables.out("index"), SPEC, overwrite=True
    )
    publish_search_results(
        read_queries(spark, queries_path),
        LENGTH,
        partial(index.search, threshold=SIMILAR),
        tables.out("results"),
    )
    return parse_results(read_result_lines(spark, tables.out("results")))


def staged_file_collections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Use the staged entry point to index text and object files, then search against each collection.

    Runs 1 to 3 build, append to and optimise one index. Runs 4, 5 and 6 compute candidate distances from the
    text files, the object files and the index, respectively. Unmatched queries get a row with rank 0.
    """
    tables = TableCatalog(spark, data_dir, out)
    write_tasks = [
        partial(_write_text_files, tables, name)
        for name in ("series_lines", "query_lines")
    ]
    text_path, queries_path, object_path = run_concurrently(
        spark, [*write_tasks, partial(_write_object_files, tables)]
    )

    def run(**options) -> None:
        run_stages(spark, RunOptions(tables.out("index"), **options))

    def run_search(run_no: int, collection: str | None) -> DataFrame:
        path = tables.out(f"results-{run_no}")
        run(
            queries=queries_path,
            threshold=SIMILAR,
            collection=collection,
            result_path=path,
            result_format="parquet",
        )
        results = Store(spark, path)
        return with_unmatched(
            results.read(MATCHES_TABLE), results.read(QUERIES)
        ).selectExpr(f"{run_no} AS run_no", "*")

    run(series=text_path, parameters={"length": LENGTH})
    run(series=object_path, force_build=True)
    run()
    search_tasks = [
        partial(run_search, *args)
        for args in enumerate([text_path, object_path, None], start=4)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, search_tasks))


def write_results_text(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each query's close matches as one line of text, and return the lines."""
    tables = TableCatalog(spark, data_dir, out)
    search_fn = partial(search, tables.series(), criteria=tables.criteria(CLOSE))
    publish_search_results(
        tables.read("query_series"), LENGTH, search_fn, tables.out("results")
    )
    return read_result_lines(spark, tables.out("results"))


def _write_text_files(tables: TableCatalog, name: str) -> str:
    path = f"{new_run_dir(tables.spark, 'files')}/{name}.txt"
    text.write_lines(tables.read(name), path)
    return path


def _write_object_files(tables: TableCatalog) -> str:
    return objectfile.write_records(
        tables.read("series_blobs"), new_run_dir(tables.spark, "files")
    )
