"""Streaming search: incoming queries against a stored index, or standing queries against incoming series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shapegrid.index.stored import GridIndex
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.topk import merge_top_k, with_unmatched
from shapegrid.operators.validation import validate_new_series, usable
from shapegrid.sources.store import Store


class QueryResponder:
    """Answers each incoming query once, appending results to ``answers`` and invalid queries to ``quarantine``."""

    def __init__(
        self, index: GridIndex, path: str, threshold: float, k: int = 10
    ) -> None:
        self.index = index
        self.threshold = threshold
        self.k = k
        self.store = Store(index.store.spark, path)

    def __call__(self, queries: DataFrame) -> None:
        store = self.store
        existing_answers = store.read("answers") if store.has("answers") else None
        accepted, rejected = store.stage_screened(
            validate_new_series(
                queries, existing_answers, self.index.model.spec.length, "query_id"
            ),
            "queries",
        )
        new_queries = store.read(accepted)
        matches = self.index.search(new_queries, self.threshold, self.k).select(
            "query_id", "rank", "series_id", "distance"
        )
        store.commit(
            append={
                "answers": store.stage(with_unmatched(matches, new_queries), "answers"),
                "quarantine": rejected,
            }
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid queries, deduplicated."""
        return self.store.read(
            "quarantine", or_empty="query_id bigint, reason string"
        ).distinct()

    def answers(self) -> DataFrame:
        """Return ``query_id, rank, series_id, distance``. A query without candidates has rank 0 and nulls."""
        return self.store.read(
            "answers",
            or_empty="query_id bigint, rank int, series_id bigint, distance double",
        )


class StandingTopK:
    """Maintains each valid query's ``k`` nearest candidates among all series so far, committing after each batch.

    The top-k lists are the only state: each batch is searched independently and merged into them.
    Reprocessing a series is idempotent, since it is either already in a list or misses the top k again.
    """

    def __init__(
        self,
        queries: DataFrame,
        path: str,
        criteria: Criteria,
        k: int = 10,
        carry: Sequence[str] = (),
    ) -> None:
        self.queries = queries
        self.criteria = criteria
        self.k = k
        self.carry = carry
        self.store = Store(queries.sparkSession, path)

    def __call__(self, series: DataFrame) -> None:
        matches = search(
            usable(series, self.criteria.length),
            self.queries,
            self.criteria,
            self.k,
            carry=self.carry,
        )
        top_k = (
            merge_top_k([matches, self.lists()], self.k)
            if self.store.has("lists")
            else matches
        )
        self.store.commit(replace={"lists": self.store.stage(top_k, "lists")})

    def lists(self, or_empty: str | None = None) -> DataFrame:
        return self.store.read("lists", or_empty)
