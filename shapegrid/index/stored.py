"""Read API for a persisted index.

The index folder is a :class:`~shapegrid.sources.store.Store` with the model in its metadata and these tables:

``series``
    one row per indexed series, with its ``points``, its ``buckets``, the same buckets bit-packed into
    ``packed_cells``, and any other input columns;
``postings``
    one row per series and grid, used to find candidates without reading any points; sorted postings
    also have a ``cell`` id;
``quarantine``, ``rejected_changes``
    rejected rows, each with a ``reason``;
``changes``, ``unmerged_changes``
    applied changes, and the subset whose superseded rows are still stored.

Each row records the ``version`` that wrote it, and a change supersedes the earlier rows of its series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.model import GridModel
from shapegrid.operators import voting
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.skew import only_ids
from shapegrid.sources.models import load_model_from_store
from shapegrid.sources.store import Store


class IndexNotReadyError(RuntimeError):
    """Raised when the folder contains no index, or its build is incomplete."""


class GridIndex:
    """A consistent snapshot of a complete index. Reopen it to see later commits from other writers."""

    def __init__(self, store: Store) -> None:
        if not store.notes.get("ready"):
            raise IndexNotReadyError(f"{store.folder.path} holds no finished index")
        self.store = store

    @classmethod
    def open(cls, spark: SparkSession, path: str, **expected) -> GridIndex:
        """Open an index, raising ``ValueError`` if its build parameters differ from ``expected``."""
        index = cls(Store(spark, path))
        check_parameters(index.model, expected)
        return index

    @property
    def model(self) -> GridModel:
        return load_model_from_store(self.store)

    def series(self) -> DataFrame:
        return self.current("series").drop("version")

    def postings(self) -> DataFrame:
        return self.current("postings").drop("version", "cell")

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected rows from all loads."""
        return self.store.read("quarantine").distinct()

    def rejected_changes(self) -> DataFrame:
        """Return the distinct invalid rows from all change feeds."""
        return self.store.read(
            "rejected_changes", or_empty="change_id bigint, reason string"
        ).distinct()

    def size(self) -> int:
        return self.series().count()

    def search(
        self,
        queries: DataFrame,
        threshold: float,
        k: int = 10,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return each valid query's ``k`` nearest series that share its cell in at least ``threshold`` of the grids.

        ``carry`` lists stored columns, such as ``points``, to return with each match. Only candidates are
        normalised and compared. Votes are counted from the packed cells, which reads one narrow row per
        series, or from optimised postings if the batch is small enough that its cells contain fewer rows.
        """
        series = self.series()
        if self._has_few_postings(queries):
            series = only_ids(
                series, self.candidates(queries, threshold), otherwise=series
            )
        return search(
            series,
            queries,
            Criteria.voting(self.model, threshold, placed=True),
            k,
            carry=carry,
        )

    def probe(
        self,
        queries: DataFrame,
        threshold: float,
        k: int = 10,
        carry: Sequence[str] = (),
        collection: DataFrame | None = None,
        candidates: DataFrame | None = None,
        store_distances: bool = False,
    ) -> DataFrame:
        """Like :meth:`search`, but use the postings and read candidate points from any raw ``collection``.

        ``collection`` defaults to the indexed series. Candidates missing from it are dropped before ranking.
        Pass precomputed :meth:`candidates` to skip the lookup.
        See :func:`~shapegrid.operators.voting.refine` for ``store_distances``.
        """
        series = self.series() if collection is None else collection
        pairs = (
            self.candidates(queries, threshold) if candidates is None else candidates
        )
        return voting.refine(
            pairs, series, queries, self.model.spec.length, k, carry, store_distances
        )

    def candidates(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Return ``query_id, series_id, votes`` for valid queries, pruning optimised postings to the query cells."""
        return voting.candidates(
            self.current("postings").drop("version"), queries, self.model, threshold
        )

    def lookup(self, points: Sequence[float], threshold: float) -> DataFrame:
        """Return the :meth:`candidates` for a single query as ``series_id, votes``."""
        return voting.lookup(self.current("postings"), points, self.model, threshold)

    def postings_for(self, queries: DataFrame) -> DataFrame:
        """Return the postings that share a cell with any of the given valid queries."""
        return voting.filter_to_query_cells(
            self.current("postings"), queries, self.model
        ).drop("version", "cell")

    def current(self, table: str) -> DataFrame:
        """Return the ``series`` or ``postings`` rows not superseded by a change, including their ``version``."""
        df = self.store.read(table)
        if self.store.has("unmerged_changes"):
            changes = self.store.read("unmerged_changes").toDF(
                "changed_id", "changed_in"
            )
            df = df.join(
                changes,
                F.expr("series_id = changed_id AND version < changed_in"),
                "left_anti",
            )
        return df

    def _has_few_postings(self, queries: DataFrame) -> bool:
        """Return whether all postings are sorted and the query cells contain at most about one per two series."""
        postings = self.store.tables["postings"]
        model = self.model
        max_queries = (
            min(model.cells_per_grid // 2, voting.MAX_LISTED_CELLS) // model.spec.grids
        )
        is_sorted = "cell" in postings.schema.names and len(postings.folders) == 1
        return (
            is_sorted
            and max_queries > 0
            and queries.limit(max_queries + 1).count() <= max_queries
        )


class ShardedIndex:
    """A single logical index over separately stored shards that share a model and contain disjoint series."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        if not paths:
            raise ValueError("at least one shard is needed")
        self.shards = [GridIndex.open(spark, path) for path in paths]
        self.model = self.shards[0].model
        for path, shard in zip(paths, self.shards, strict=True):
            if shard.model != self.model:
                raise ValueError(
                    f"{path} was built under another model than {paths[0]}"
                )

    def candidates(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Like :meth:`GridIndex.candidates`, across all shards and with each series' ``shard_no``."""
        return voting.candidates(
            self._union(GridIndex.postings),
            queries,
            self.model,
            threshold,
            carry=["shard_no"],
        )

    def search(self, queries: DataFrame, threshold: float, k: int = 10) -> DataFrame:
        """Like :meth:`GridIndex.search`, across all shards and with each series' ``shard_no``."""
        criteria = Criteria.voting(self.model, threshold, placed=True)
        return search(
            self._union(GridIndex.series), queries, criteria, k, carry=["shard_no"]
        )

    def _union(self, read_table: Callable[[GridIndex], DataFrame]) -> DataFrame:
        shard_dfs = (
            read_table(shard).withColumn("shard_no", F.lit(shard_no))
            for shard_no, shard in enumerate(self.shards)
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), shard_dfs
        )


def check_parameters(model: GridModel, expected: dict) -> None:
    stored = asdict(model.spec)
    for name, value in expected.items():
        if stored.get(name) != value:
            raise ValueError(
                f"the index was built with {name}={stored.get(name)}, not {value}"
            )
