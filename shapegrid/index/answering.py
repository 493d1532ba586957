"""Run a batch of raw queries and publish the results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shapegrid.operators.topk import nest_matches
from shapegrid.operators.validation import validate_and_deduplicate
from shapegrid.runtime import scratch_scope
from shapegrid.sources.result_lines import RESULT_LINES, format_results
from shapegrid.sources.store import Store

RESULT_FORMATS = ("text", "parquet")
MATCHES_TABLE = "matches"
QUERIES = "queries"
REJECTED_QUERIES = "rejected_queries"
TEXT_FOLDER = "format=text"


def publish_search_results(
    queries: DataFrame,
    length: int,
    search: Callable[..., DataFrame],
    path: str,
    format: str = "text",
) -> Store:
    """Validate raw queries, run ``search(queries, carry=...)`` on the valid ones, and publish queries and results.

    The output is one text line per query in the ``lines`` table, or one Parquet row per match in
    ``matches``. It overwrites any earlier results at ``path``. Text is always written to the ``TEXT_FOLDER``
    subfolder and everything else is hidden, so a plain text read of ``path`` returns only the result lines.
    """
    if format not in RESULT_FORMATS:
        raise ValueError(
            f"the result format must be one of {', '.join(RESULT_FORMATS)}, not {format!r}"
        )
    store = Store(queries.sparkSession, path, hidden=True)
    if "model" in store.notes:
        raise ValueError(f"{path} holds an index; results need a folder of their own")
    valid_segment, rejected_segment = store.stage_screened(
        validate_and_deduplicate(queries, length, "query_id"), "queries"
    )
    run_search = partial(search, store.read(valid_segment))
    with scratch_scope(store.spark):
        if format == "text":
            lines = format_results(
                nest_matches(run_search(carry=["points"]), store.read(valid_segment))
            )
            results = {
                RESULT_LINES: store.show(
                    store.stage(lines, RESULT_LINES, "text"), TEXT_FOLDER
                )
            }
        else:
            matches = run_search(carry=[]).select(
                "query_id", "rank", "series_id", "votes", "distance"
            )
            results = {MATCHES_TABLE: store.stage(matches, MATCHES_TABLE)}
            store.show(None, TEXT_FOLDER)
    store.commit(
        replace={**results, QUERIES: valid_segment, REJECTED_QUERIES: rejected_segment},
        start_over=True,
    )
    return store
