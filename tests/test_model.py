"""Tests for per-series numeric functions and the grid model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shapegrid.functions.arrow import iter_chunks, to_matrix
from shapegrid.functions.numeric import (
    interpolate_missing,
    mean_and_stdev,
    project,
    znormalize,
)
from shapegrid.model import GridModel, GridSpec, generate_random_weights


def make_single_component_model(**parameters) -> GridModel:
    bounds = parameters.pop("bounds", None)
    spec = GridSpec(length=100, sketch_size=1, grid_dim=1, grid_size=4, **parameters)
    return GridModel(
        spec,
        np.ones((1, 100)),
        None if bounds is None else np.array([bounds], dtype=float),
    )


def buckets(model: GridModel, values: list[float]) -> list[int]:
    return model.quantize(np.array(values, dtype=float)[:, None]).ravel().tolist()


def test_stdev_is_numerically_stable_for_large_mean():
    assert mean_and_stdev(np.array([[10000.0, 10001.0, 10002.0]]))[1] == pytest.approx(
        0.8164966
    )


@pytest.mark.parametrize(
    "points",
    [
        [5],
        [5, 5, 5],
        [1, np.nan, 3],
        [1, np.inf, 3],
        [0, 1e-6, 2e-6],
        [1e200, 0, -1e200],
    ],
)
def test_flat_series_normalize_to_zeros(points):
    z, is_flat = znormalize(np.array([points], dtype=float))
    assert is_flat.all() and not z.any()


def test_boundary_value_maps_to_lower_bucket():
    assert buckets(
        make_single_component_model(bounds=[2, 4, 6, 8]), [-9, 2, 2.5, 6, 8, 99]
    ) == [0, 0, 1, 2, 3, 3]
    assert buckets(make_single_component_model(bounds=[0, 0, 0, 5]), [0, 2]) == [0, 3]


def test_fixed_width_cells_are_symmetric_around_zero():
    assert buckets(
        make_single_component_model(cell_width=2), [-4, -2.5, -2, -0.5, -0.0, 0, 1.9, 2]
    ) == [-3, -2, -2, -1, 0, 0, 0, 1]


@pytest.mark.parametrize(
    ("fraction", "grids", "votes"),
    [
        (0.6, 15, 9),
        (0.5, 15, 7),
        (0.01, 15, 1),
        (0.58, 50, 29),
        (0.53, 100, 52),
        (1, 15, 15),
    ],
)
def test_votes_needed(fraction, grids, votes):
    assert GridSpec(8, sketch_size=grids, grid_dim=1).votes_needed(fraction) == votes


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, np.nan])
def test_rejects_out_of_range_vote_fraction(fraction):
    with pytest.raises(ValueError, match="vote fraction"):
        GridSpec(8).votes_needed(fraction)


@pytest.mark.parametrize(
    "parameters",
    [
        {"grid_dim": 4},
        {"grid_size": 0},
        {"sample_fraction": 0},
        {"sample_fraction": 2},
        {"cell_width": 0},
    ],
)
def test_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        GridSpec(8, **parameters)


def test_larger_weight_matrix_preserves_existing_entries():
    assert (
        generate_random_weights(GridSpec(20, sketch_size=10))[:4, :8]
        == generate_random_weights(GridSpec(8, sketch_size=4))
    ).all()


def test_projection_sums_in_position_order_regardless_of_batch():
    z, _ = znormalize(np.random.default_rng(0).standard_normal((50, 96)))
    weights = generate_random_weights(GridSpec(96))
    batch_sketches = project(z, weights)
    assert (batch_sketches == (z[:, None] * weights).cumsum(axis=2)[:, :, -1]).all()
    assert (batch_sketches[7] == project(z[7:8], weights)).all()


def test_fast_bucketing_is_exact_at_bucket_boundaries():
    z, _ = znormalize(np.random.default_rng(1).standard_normal((8, 96)))
    model = GridModel.unfitted(GridSpec(96))
    model = model.with_bounds(np.sort(model.sketch(z), axis=0).T)
    assert (np.sort(model.buckets(z), axis=0) == np.arange(8)[:, None]).all()


@given(
    st.lists(
        st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=1, max_size=30
    ).filter(lambda row: set(row) != {None})
)
def test_interpolate_missing_matches_numpy_interp(row):
    is_present = np.array([value is not None for value in row])
    values = np.array([value or 0.0 for value in row])
    expected = np.interp(
        np.arange(len(row)), np.flatnonzero(is_present), values[is_present]
    )
    assert interpolate_missing(values[None], is_present[None])[0] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("arrays", [[[1.0, 2.0], [1.0]], [[1.0], None], [[1.0, None]]])
def test_to_matrix_rejects_ragged_arrays_and_nulls(arrays):
    with pytest.raises(ValueError, match="common length"):
        to_matrix(pa.array(arrays))


def test_iter_chunks_rebatches_without_dropping_rows():
    batches = [
        pa.record_batch({"n": pa.array(range(start, end), pa.int64())})
        for start, end in [(0, 3), (3, 3), (3, 11)]
    ]
    assert [chunk["n"].to_pylist() for chunk in iter_chunks(batches, 5)] == [
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8, 9],
        [10],
    ]
