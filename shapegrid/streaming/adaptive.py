"""Streaming index maintenance that refits the index when its buckets become skewed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shapegrid.index.maintenance import refit, stage_append
from shapegrid.index.stored import GridIndex
from shapegrid.operators.health import bucket_counts
from shapegrid.runtime import log


class AdaptiveIndex:
    """Appends each batch of raw series to the index and refits it when overall drift exceeds ``max_drift``.

    Drift is the fraction of series that would have to move for all buckets to be the same size, averaged
    over the components. Bucket counts are stored with the index, so monitoring costs one pass over the
    new postings. A refit also requires the index to have grown by ``min_growth`` since the last one,
    which bounds write amplification even when duplicates make balance impossible. Concurrent searches
    continue to read the last commit.
    """

    def __init__(
        self, index: GridIndex, max_drift: float = 0.03, min_growth: float = 0.5
    ) -> None:
        self.index = index
        self.max_drift = max_drift
        self.min_growth = min_growth

    @property
    def state(self) -> dict:
        """The number of ``refits``, the index size at the last refit, and bucket ``counts`` at a store ``version``."""
        return self.index.store.notes.get(
            "balance", {"refits": 0, "fitted_on": 0, "counts": None, "version": None}
        )

    def size(self) -> int:
        return int(self._current_counts()[0].sum())

    def drift(self) -> float:
        counts = self._current_counts()
        return float(
            np.maximum(counts - counts.mean(axis=1, keepdims=True), 0).sum()
            / max(counts.sum(), 1)
        )

    def __call__(self, series: DataFrame) -> None:
        self.grow(series)
        if self.needs_refit():
            self.rebalance()

    def grow(self, series: DataFrame) -> None:
        segments = stage_append(self.index, series)
        self._commit(
            self._current_counts()
            + self._count(self.index.store.read(segments["postings"])),
            segments,
        )

    def needs_refit(self) -> bool:
        return (
            self.drift() > self.max_drift
            and self.size() >= (1 + self.min_growth) * self.state["fitted_on"]
        )

    def rebalance(self) -> None:
        """Refit and commit the bucket bounds. Existing readers keep the snapshot they opened."""
        size, drift = self.size(), self.drift()
        if refit(self.index):
            self._commit(
                self._current_counts(), refits=self.state["refits"] + 1, fitted_on=size
            )
            log.info(
                "refitted on %d series: drift went from %.3f to %.3f",
                size,
                drift,
                self.drift(),
            )

    def _commit(
        self, counts: np.ndarray, segments: dict | None = None, **updates: int
    ) -> None:
        store = self.index.store
        store.commit(
            append=segments,
            notes={
                "balance": {
                    **self.state,
                    **updates,
                    "counts": counts.tolist(),
                    "version": store.version + 1,
                }
            },
        )

    def _current_counts(self) -> np.ndarray:
        """Return the cached bucket counts, or recompute them if the index version has changed."""
        if self.state["version"] == self.index.store.version:
            return np.array(self.state["counts"])
        return self._count(self.index.postings())

    def _count(self, postings: DataFrame) -> np.ndarray:
        spec = self.index.model.spec
        counts = np.zeros((spec.sketch_size, spec.grid_size), dtype=np.int64)
        for component, bucket, series_count in bucket_counts(postings, spec).collect():
            counts[component, bucket] = series_count
        return counts
