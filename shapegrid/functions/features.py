"""Feature extraction for classifying normalised series by shape."""

from __future__ import annotations

import numpy as np

MIN_LENGTH = 24


def extract_shape_features(z: np.ndarray) -> np.ndarray:
    """Return a feature row per series: spectrum, autocorrelation, value and difference statistics, segment means."""
    length = z.shape[1]
    if length < MIN_LENGTH:
        raise ValueError(
            f"shapes can be described from {MIN_LENGTH} points on, not from {length}"
        )
    power = np.square(np.abs(np.fft.rfft(z, axis=1)[:, 1:])) * (2 / length**2)
    diffs = np.diff(z, axis=1)
    diffs /= diffs.std(axis=1, keepdims=True) + 1e-9
    lags = (1, 2, 4, length // 12, length // 6, length // 3, length // 2)
    return np.column_stack(
        [
            np.sqrt(power[:, :8]),
            np.sqrt(np.sort(power, axis=1)[:, -3:]),
            np.log1p(power.argmax(axis=1)),
            *(
                np.log(band.sum(axis=1) + 1e-4)
                for band in np.array_split(power, 6, axis=1)
            ),
            *((z[:, lag:] * z[:, :-lag]).mean(axis=1) for lag in lags),
            _row_quantiles(z),
            _row_quantiles(np.abs(diffs)),
            *(np.abs((values * values * values).mean(axis=1)) for values in (z, diffs)),
            *(
                np.log1p(np.square(values * values).mean(axis=1))
                for values in (z, diffs)
            ),
            np.abs(z).mean(axis=1),
            (diffs == 0).mean(axis=1),
            *(segment.mean(axis=1) for segment in np.array_split(z, 12, axis=1)),
        ]
    )


def _row_quantiles(values: np.ndarray) -> np.ndarray:
    ranks = np.array([0, 0.05, 0.25, 0.5, 0.75, 0.95, 1]) * (values.shape[1] - 1)
    return np.sort(values, axis=1)[:, ranks.round().astype(int)]
