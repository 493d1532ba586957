"""Float64 numeric routines on series, stored one per matrix row.

A fitted bucket boundary is the sketch value of some series, so that series lies exactly on it. Sums
therefore run in position order, making each series' result bit-identical regardless of batching.
"""

from __future__ import annotations

import numpy as np

# A series whose standard deviation does not exceed this is flat: it normalises to all zeros.
FLAT_STDEV_THRESHOLD = 1e-6
DISTANCE_DECIMALS = 6

_PAIRS_PER_STEP = 1024


def mean_and_stdev(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population standard deviation, in two passes for numerical stability at large means."""
    length = points.shape[1]
    with np.errstate(invalid="ignore", over="ignore"):
        mean = points.cumsum(axis=1)[:, -1] / length
        sq_deviations = np.square(points - mean[:, None])
        return mean, np.sqrt(
            sq_deviations.cumsum(axis=1, out=sq_deviations)[:, -1] / length
        )


def znormalize(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the z-normalised series and a mask of the flat ones. Series with NaN or infinity count as flat."""
    mean, stdev = mean_and_stdev(points)
    is_flat = ~(np.isfinite(stdev) & (stdev > FLAT_STDEV_THRESHOLD))
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        z = points - mean[:, None]
        z /= stdev[:, None]
    z[is_flat] = 0.0
    return z, is_flat


def project(z: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of each series with each weight vector."""
    sketch = np.zeros((len(weights), len(z)))
    for values, coefficients in zip(np.ascontiguousarray(z.T), weights.T, strict=True):
        sketch += coefficients[:, None] * values
    return sketch.T


def interpolate_missing(values: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    """Linearly interpolate each row's missing values, filling leading and trailing gaps with the nearest value."""
    length = values.shape[1]
    indices = np.arange(length)
    prev_idx = np.maximum.accumulate(np.where(is_observed, indices, -1), axis=1)
    next_idx = np.minimum.accumulate(
        np.where(is_observed, indices, length)[:, ::-1], axis=1
    )[:, ::-1]
    prev_idx, next_idx = np.where(prev_idx < 0, next_idx % length, prev_idx), np.where(
        next_idx == length, prev_idx % length, next_idx
    )
    start = np.take_along_axis(values, prev_idx, axis=1)
    end = np.take_along_axis(values, next_idx, axis=1)
    return start + (end - start) * (indices - prev_idx) / np.maximum(
        next_idx - prev_idx, 1
    )


def squared_distances(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the squared Euclidean distance of each pair ``left[i[n]], right[j[n]]``."""
    sq_dists = np.empty(len(i))
    for start in range(0, len(i), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        diffs = left[i[batch]] - right[j[batch]]
        sq_dists[batch] = np.square(diffs, out=diffs).sum(axis=1)
    return sq_dists


def approx_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances with one matrix product, accurate to :func:`approx_error_bound`."""
    return squared_distances_to(left, to_target_matrix(right))


def to_target_matrix(rows: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Augment each row with a 1 and its squared norm, as :func:`squared_distances_to` expects of its targets."""
    return np.hstack(
        [rows, np.ones((len(rows), 1)), _squared_norms(rows)[:, None]], dtype=dtype
    )


def squared_distances_to(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute :func:`approx_squared_distances` in the precision of ``targets``."""
    augmented = [-2.0 * rows, _squared_norms(rows)[:, None], np.ones((len(rows), 1))]
    return np.hstack(augmented, dtype=targets.dtype) @ targets.T


def approx_error_bound(length: int, dtype: type = np.float64) -> float:
    """Return the worst-case rounding error of :func:`approx_squared_distances` on normalised series."""
    return 2 * length * _relative_error(length, dtype)


def rounded_distance_range(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's rounded distance, in units of its last decimal place."""
    rel_error = _relative_error(left.shape[1])
    error_bound = np.add.outer(
        rel_error * _squared_norms(left), rel_error * _squared_norms(right)
    )
    upper = approx_squared_distances(left, right)
    lower = np.maximum(upper - error_bound, 0.0)
    upper += error_bound
    for bound in (lower, upper):
        np.sqrt(bound, out=bound)
        bound *= 10**DISTANCE_DECIMALS
        np.rint(bound, out=bound)
    return lower, upper


def to_distance(sq_dists: np.ndarray) -> np.ndarray:
    """Convert squared distances to the rounded distances used for reporting and ranking."""
    return np.round(np.sqrt(sq_dists), DISTANCE_DECIMALS)


def correlation_to_radius(correlation: float, length: int) -> float:
    """Return an upper bound on the rounded distance of normalised series with at least this Pearson correlation."""
    return float(np.sqrt(2 * length * (1 - correlation))) + 10.0**-DISTANCE_DECIMALS


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _relative_error(length: int, dtype: type = np.float64) -> float:
    """Bound the difference between two ways of summing a squared distance, relative to the rows' squared norms."""
    return 3 * (length + 4) * float(np.finfo(dtype).eps)
