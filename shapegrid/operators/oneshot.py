"""Fit and search in a single run, for a collection that has no stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shapegrid.functions.expressions import in_sample
from shapegrid.model import GridSpec
from shapegrid.operators.fitting import fit
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.validation import (
    accepted,
    rejected,
    usable,
    with_rejection_reason,
)
from shapegrid.runtime import run_concurrently, log, materialize


def fit_and_search(
    series: DataFrame, queries: DataFrame, spec: GridSpec, threshold: float, k: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Fit a model on raw series and search them for raw queries. Rows that share an id must be duplicates.

    Returns the matches and the rejected rows as ``input, id, reason``, and logs the rejection counts.
    The collection is scanned twice, once for both the sample and the rejected rows and once for
    the search. Only the sample is shuffled.
    """
    spec.votes_needed(threshold)
    validated = with_rejection_reason(series.select("series_id", "points"), spec.length)
    sampled_or_rejected = materialize(
        validated.where(
            f"reason IS NOT NULL OR {in_sample(spec.sample_fraction, spec.seed)}"
        )
    )
    rejections = rejected(sampled_or_rejected).selectExpr(
        "'series' AS input", "series_id AS id", "reason"
    )
    rejections = rejections.union(
        rejected(with_rejection_reason(queries, spec.length, "query_id")).selectExpr(
            "'queries'", "query_id", "reason"
        )
    )

    valid_series = usable(series, spec.length)
    model, rejection_counts = run_concurrently(
        series.sparkSession,
        [
            lambda: fit(valid_series, spec, accepted(sampled_or_rejected)),
            rejections.groupBy("input", "reason").count().collect,
        ],
    )
    for source, reason, count in sorted(rejection_counts):
        log.warning("rejected %d rows of the %s: %s", count, source, reason)
    return (
        search(
            valid_series,
            usable(queries, spec.length, "query_id"),
            Criteria.voting(model, threshold),
            k,
        ),
        rejections,
    )
