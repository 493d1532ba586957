"""Pipeline entry point that builds, optimises and searches, depending on the run options and index state."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shapegrid.index.answering import (
    MATCHES_TABLE,
    RESULT_FORMATS,
    publish_search_results,
)
from shapegrid.index.building import begin_build, finish_build
from shapegrid.index.maintenance import append, optimize
from shapegrid.index.mirror import ShardMirror
from shapegrid.index.stored import GridIndex, check_parameters
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import voting
from shapegrid.operators.validation import (
    accepted,
    most_common_length,
    validate_and_deduplicate,
)
from shapegrid.runtime import override_partitions, scratch_scope, timed
from shapegrid.sources.jdbc import JdbcShards
from shapegrid.sources.readers import (
    FORMATS,
    materialize_if_parsed,
    read_queries,
    read_series,
)
from shapegrid.sources.result_lines import (
    RESULT_LINES,
    parse_results,
    read_result_lines,
)
from shapegrid.sources.store import Store

BUILD = "grid construction"
OPTIMIZE = "index creation"
SEARCH = "query processing"
SHARD_SYNC_STAGE = "shard synchronisation"


@dataclass(frozen=True)
class RunOptions:
    """Options for a single run. ``series``, ``queries`` and ``collection`` accept paths or DataFrames.

    A search reads candidate points from ``collection`` if provided, and from the index otherwise.

    ``parameters`` are :class:`GridSpec` fields. A new index uses defaults for omitted fields and infers
    the length from the most common series length; an existing index must match the given values.
    With ``shards``, postings are mirrored to those databases and searches read their votes from there;
    every run that builds or optimises syncs them. ``num_partitions`` sets the parallelism of all stages.
    """

    index_path: str
    series: str | DataFrame | None = None
    queries: str | DataFrame | None = None
    result_path: str | None = None
    force_build: bool = False
    threshold: float = 0.0
    k: int = 10
    save_results: bool = True
    result_format: str = "text"
    parameters: Mapping[str, float] = field(default_factory=dict)
    input_format: str | None = None
    first_col: int = 1
    shards: JdbcShards | None = None
    num_partitions: int | None = None
    collection: str | DataFrame | None = None

    def __post_init__(self) -> None:
        GridSpec(**{"length": 1, **self.parameters})
        checks = {
            "the vote fraction must be in [0, 1]": not 0 <= self.threshold <= 1,
            "k must be at least 1": self.k < 1,
            "num_partitions must be at least 1": self.num_partitions is not None
            and self.num_partitions < 1,
            "first_col must not be negative": self.first_col < 0,
            f"the input format must be one of {FORMATS}": self.input_format
            not in (None, *FORMATS),
            f"the result format must be one of {RESULT_FORMATS}": self.result_format
            not in RESULT_FORMATS,
            "saving results needs a result path": self.searches
            and self.save_results
            and not self.result_path,
            "a collection is only for a run that searches": self.collection is not None
            and not self.searches,
            "results and index need different folders": self.result_path
            == self.index_path,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError("; ".join(errors))

    @property
    def optimizes(self) -> bool:
        return not self.force_build and self.threshold == 0

    @property
    def searches(self) -> bool:
        return self.queries is not None and self.threshold > 0


@dataclass(frozen=True)
class RunReport:
    """Run summary: the duration of each executed stage in seconds, the index size and any search output."""

    seconds: dict[str, float]
    indexed_series: int
    result_rows: int = 0
    result_folder: str | None = None
    statistics: dict[str, int] | None = None


def run_stages(spark: SparkSession, options: RunOptions) -> RunReport:
    """Run the applicable pipeline stages.

    * Grid construction runs if there is no complete index or ``force_build`` is set. It resumes an
      incomplete build, or appends to a complete index.
    * Index creation runs if neither ``force_build`` nor a vote threshold is set.
    * Query processing runs if queries and a vote threshold are given. Without ``save_results`` it only
      counts candidates.
    """
    store = Store(spark, options.index_path)
    if "model" in store.notes:
        check_parameters(
            GridModel.from_dict(store.notes["model"]), dict(options.parameters)
        )
    should_build = options.force_build or not store.notes.get("ready")
    if should_build and options.series is None:
        raise ValueError("grid construction needs series")
    queries = (
        _load_dataframe(spark, options.queries, read_queries, options)
        if options.searches
        else None
    )

    timings, search_summary = {}, {}
    with override_partitions(spark, options.num_partitions), scratch_scope(spark):
        if should_build:
            with timed(BUILD, timings):
                _run_index_build(
                    store,
                    _load_dataframe(spark, options.series, read_series, options),
                    options,
                )
        index = GridIndex.open(spark, options.index_path)
        if options.optimizes:
            with timed(OPTIMIZE, timings):
                optimize(index)
        if options.shards and (should_build or options.optimizes):
            with timed(SHARD_SYNC_STAGE, timings):
                ShardMirror(index, options.shards).sync()
        if queries is not None:
            with timed(SEARCH, timings):
                search_summary = (
                    _save_results if options.save_results else _count_candidates
                )(index, queries, options)
    return RunReport(timings, index.size(), **search_summary)


def _load_dataframe(
    spark: SparkSession,
    source: str | DataFrame,
    reader: Callable[..., DataFrame],
    options: RunOptions,
) -> DataFrame:
    return (
        reader(spark, source, options.input_format, options.first_col)
        if isinstance(source, str)
        else source
    )


def _run_index_build(store: Store, series: DataFrame, options: RunOptions) -> None:
    series = materialize_if_parsed(series)
    if store.notes.get("ready"):
        append(GridIndex(store), series)
        return
    if "ready" not in store.notes:
        begin_build(
            store.spark,
            options.index_path,
            _infer_grid_spec(series, options.parameters),
        )
    finish_build(series, options.index_path)


def _infer_grid_spec(series: DataFrame, parameters: Mapping[str, float]) -> GridSpec:
    if "length" in parameters:
        return GridSpec(**parameters)
    most_frequent = most_common_length(series).first()
    if most_frequent is None:
        raise ValueError("the input holds no series")
    return GridSpec(most_frequent.length, **parameters)


def _find_candidates(
    index: GridIndex, queries: DataFrame, options: RunOptions
) -> DataFrame:
    if not options.shards:
        return index.candidates(queries, options.threshold)
    mirror = ShardMirror(index, options.shards)
    if not mirror.is_current():
        raise ValueError(
            "the index has changed since its postings were written to the databases; run without a search"
        )
    return mirror.candidates(queries, options.threshold)


def _search(
    index: GridIndex, options: RunOptions, queries: DataFrame, carry: Sequence[str]
) -> DataFrame:
    if not options.shards and options.collection is None:
        return index.search(queries, options.threshold, options.k, carry)
    source = index.series() if options.collection is None else options.collection
    series = _load_dataframe(queries.sparkSession, source, read_series, options)
    if not options.shards:
        return index.probe(queries, options.threshold, options.k, carry, series)
    pairs = _find_candidates(index, queries, options)
    return voting.refine(
        pairs, series, queries, index.model.spec.length, options.k, carry
    )


def _save_results(index: GridIndex, queries: DataFrame, options: RunOptions) -> dict:
    search = partial(_search, index, options)
    results = publish_search_results(
        queries,
        index.model.spec.length,
        search,
        options.result_path,
        options.result_format,
    )
    if options.result_format == "text":
        table = RESULT_LINES
        matches = parse_results(read_result_lines(results.spark, options.result_path))
    else:
        table = MATCHES_TABLE
        matches = results.read(MATCHES_TABLE)
    (folder,) = results.tables[table].folders
    return {
        "result_rows": matches.where("rank > 0").count(),
        "result_folder": results.folder / folder,
    }


def _count_candidates(
    index: GridIndex, queries: DataFrame, options: RunOptions
) -> dict:
    valid_queries = accepted(
        validate_and_deduplicate(queries, index.model.spec.length, "query_id")
    )
    totals = voting.candidate_stats(
        _find_candidates(index, valid_queries, options), valid_queries, index.size()
    ).selectExpr(
        "count(*) AS queries",
        "count_if(candidates > 0) AS answered_queries",
        "coalesce(sum(candidates), 0) AS candidate_pairs",
        "coalesce(max(candidates), 0) AS most_candidates",
    )
    return {"statistics": totals.first().asDict()}
