"""The index model: a projection matrix and the quantization that maps projections to grid cells."""

from __future__ import annotations

import hashlib
import math
from dataclasses import asdict, dataclass, replace

import numpy as np

from shapegrid.functions.numeric import project


@dataclass(frozen=True)
class GridSpec:
    """The parameters of an index.

    A series of ``length`` points is reduced to ``sketch_size`` projections. Each is assigned to one
    of ``grid_size`` equal-frequency buckets, whose bounds are fitted on ``sample_fraction`` of the
    collection, or to a fixed-width bucket if ``cell_width`` is set. Each group of ``grid_dim``
    consecutive buckets identifies the series' cell in one grid.
    """

    length: int
    sketch_size: int = 30
    grid_dim: int = 2
    grid_size: int = 8
    sample_fraction: float = 0.1
    seed: int = 42
    cell_width: float | None = None

    def __post_init__(self) -> None:
        for name in ("length", "sketch_size", "grid_dim", "grid_size"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.sketch_size % self.grid_dim:
            raise ValueError(
                f"grid_dim {self.grid_dim} must divide sketch_size {self.sketch_size}"
            )
        if not 0 < self.sample_fraction <= 1:
            raise ValueError(
                f"sample_fraction must be in (0, 1], not {self.sample_fraction}"
            )
        if self.cell_width is not None and not self.cell_width > 0:
            raise ValueError(f"cell_width must be positive, not {self.cell_width}")

    @property
    def grids(self) -> int:
        return self.sketch_size // self.grid_dim

    @property
    def dims(self) -> list[str]:
        """Names of the columns that hold a cell's coordinates."""
        return [f"dim_{axis + 1}" for axis in range(self.grid_dim)]

    @property
    def cell_columns(self) -> list[str]:
        return ["grid_id", *self.dims]

    def votes_needed(self, threshold: float) -> int:
        """Return the number of grids in which a candidate must share the query's cell.

        The product is computed in float32 and truncated: 0.5 of 15 grids is 7, and 0.58 of 50 is 29.
        """
        if not 0 < threshold <= 1:
            raise ValueError(f"the vote fraction must be in (0, 1], not {threshold}")
        return max(1, int(np.float32(threshold) * np.float32(self.grids)))


def generate_random_weights(spec: GridSpec) -> np.ndarray:
    """Generate the seeded random sign matrix. Increasing the sketch size or length preserves existing entries."""

    def hash_to_sign(component: int, pos: int) -> float:
        digest = hashlib.md5(
            f"{spec.seed}:{component}:{pos}".encode(), usedforsecurity=False
        ).digest()
        return 1.0 if digest[0] >= 0x80 else -1.0

    return np.array(
        [
            [hash_to_sign(component, pos) for pos in range(spec.length)]
            for component in range(spec.sketch_size)
        ]
    )


@dataclass(frozen=True, eq=False)
class GridModel:
    """Index parameters, one weight vector per component and, once fitted, inclusive upper bucket bounds.

    The model's size depends only on its parameters, so it is shipped with every task that needs it.
    """

    spec: GridSpec
    weights: np.ndarray
    bounds: np.ndarray | None = None

    def __post_init__(self) -> None:
        _validate_matrix(
            "weights", self.weights, (self.spec.sketch_size, self.spec.length)
        )
        if self.bounds is not None:
            _validate_matrix(
                "bounds", self.bounds, (self.spec.sketch_size, self.spec.grid_size)
            )
            if (np.diff(self.bounds, axis=1) < 0).any():
                raise ValueError("a component's bounds must not descend")
        if self.axis_size >= 2**31 or self.cells_per_grid > 2**62:
            raise ValueError(
                "a grid has too many cells; lower grid_dim or use fewer, wider buckets"
            )

    @classmethod
    def unfitted(cls, spec: GridSpec) -> GridModel:
        return cls(spec, generate_random_weights(spec))

    @classmethod
    def from_dict(cls, data: dict) -> GridModel:
        try:
            bounds = (
                None
                if data["bounds"] is None
                else np.array(data["bounds"], dtype=np.float64)
            )
            return cls(
                GridSpec(**data["parameters"]),
                np.array(data["weights"], dtype=np.float64),
                bounds,
            )
        except (KeyError, TypeError) as error:
            raise ValueError(f"the stored model is incomplete: {error}") from error

    def to_dict(self) -> dict:
        bounds = None if self.bounds is None else self.bounds.tolist()
        return {
            "parameters": asdict(self.spec),
            "weights": self.weights.tolist(),
            "bounds": bounds,
        }

    def __eq__(self, other: object) -> bool:
        return isinstance(other, GridModel) and self.to_dict() == other.to_dict()

    def with_bounds(self, bounds: np.ndarray | None) -> GridModel:
        return replace(self, bounds=bounds)

    def with_cell_width(self, width: float) -> GridModel:
        """Return a model with the same projections and fixed-width cells, which needs no fitting."""
        return GridModel(replace(self.spec, cell_width=width), self.weights)

    @property
    def fitted(self) -> bool:
        return self.bounds is not None or self.spec.cell_width is not None

    @property
    def sketch_limit(self) -> float:
        """A strict upper bound on absolute sketch values, given that a normalised series has norm sqrt(length)."""
        return (
            float(np.linalg.norm(self.weights, axis=1).max())
            * math.sqrt(self.spec.length)
            + 1.0
        )

    @property
    def axis_size(self) -> int:
        """The number of possible buckets per component."""
        if self.spec.cell_width is None:
            return self.spec.grid_size
        return 2 * (math.ceil(self.sketch_limit / self.spec.cell_width) + 1)

    @property
    def cells_per_grid(self) -> int:
        return self.axis_size**self.spec.grid_dim

    def sketch(self, z: np.ndarray) -> np.ndarray:
        return project(z, self.weights)

    def quantize(self, sketch: np.ndarray) -> np.ndarray:
        """Map each sketch value to its bucket.

        A value equal to a fitted bound goes in the lower bucket, and the last bucket is unbounded above.
        Fixed-width buckets are symmetric around zero: 0, 1, ... above it and -1, -2, ... below.
        """
        if self.spec.cell_width is not None:
            steps = (np.abs(sketch) / self.spec.cell_width).astype(np.int32)
            return np.where(sketch < 0, -1 - steps, steps)
        if self.bounds is None:
            raise ValueError("the model has no bounds yet; fit it first")
        buckets = np.zeros(sketch.shape, np.min_scalar_type(self.spec.grid_size))
        for bound in np.ascontiguousarray(self.bounds.T[:-1]):
            buckets += sketch > bound
        return buckets.astype(np.int32)

    def buckets(self, z: np.ndarray) -> np.ndarray:
        """Compute ``quantize(sketch(z))``, using matrix multiplication for speed.

        Matrix multiplication does not guarantee a summation order, so series within rounding error
        of a bucket boundary are recomputed by summing in position order.
        """
        approx_sketch = z @ self.weights.T
        tolerance = 2 * self.spec.length * self.sketch_limit * np.finfo(np.float64).eps
        buckets = self.quantize(approx_sketch - tolerance)
        near_boundary = (buckets != self.quantize(approx_sketch + tolerance)).any(
            axis=1
        )
        if near_boundary.any():
            buckets[near_boundary] = self.quantize(self.sketch(z[near_boundary]))
        return buckets

    def cell_codes(self, buckets: np.ndarray) -> np.ndarray:
        """Encode each cell as an integer unique within its grid, with one row per grid and one column per series."""
        strides = self.axis_size ** np.arange(self.spec.grid_dim, dtype=np.int64)
        coords = (
            buckets if self.spec.cell_width is None else buckets + self.axis_size // 2
        )
        codes = (
            coords.reshape(len(buckets), self.spec.grids, self.spec.grid_dim) @ strides
        )
        return np.ascontiguousarray(
            codes.T, dtype=np.min_scalar_type(self.cells_per_grid - 1)
        )


def _validate_matrix(
    name: str, matrix: np.ndarray, expected_shape: tuple[int, int]
) -> None:
    if matrix.shape != expected_shape:
        raise ValueError(
            f"{name} have shape {matrix.shape}, but the parameters call for {expected_shape}"
        )
    if not np.isfinite(matrix).all():
        raise ValueError(f"{name} must be finite")
