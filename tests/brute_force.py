"""NumPy reference implementations of the core operations, for testing jobs that cannot be expressed in SQL."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class SeriesCollection(NamedTuple):
    ids: np.ndarray
    points: np.ndarray
    z: np.ndarray

    def without_flat(self) -> SeriesCollection:
        return SeriesCollection(*(column[self.z.any(axis=1)] for column in self))

    def z_of(self, ids) -> np.ndarray:
        return self.z[np.searchsorted(self.ids, ids)]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def normalize(points: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        stdev = points.std(axis=1, keepdims=True)
        return np.where(
            np.isfinite(stdev) & (stdev > 1e-6),
            (points - points.mean(axis=1, keepdims=True)) / stdev,
            0,
        )


def load(
    data_dir: str, table: str = "time_series", key: str = "series_id"
) -> SeriesCollection:
    rows = read_rows(data_dir, table)
    valid = {
        row[key]: row["points"]
        for row in rows
        if len(row["points"] or []) == 96 and None not in row["points"]
    }
    points = np.array([valid[series_id] for series_id in sorted(valid)])
    return SeriesCollection(np.array(sorted(valid)), points, normalize(points))


def load_queries(data_dir: str) -> SeriesCollection:
    return load(data_dir, "query_series", "query_id")


def load_model(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(read_rows(data_dir, "grid_model"), key=lambda row: row["component"])
    return np.array([row["weights"] for row in rows]), np.array(
        [row["bounds"] for row in rows]
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - row, axis=1) for row in left]).round(6)


def votes(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    left_buckets, right_buckets = (
        np.minimum(((z @ weights.T)[:, :, None] > bounds).sum(axis=2), 7)
        for z in (left, right)
    )
    return (
        (left_buckets[:, None] == right_buckets)
        .reshape(len(left), len(right), 15, 2)
        .all(axis=3)
        .sum(axis=2)
    )
