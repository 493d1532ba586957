"""Bit-pack a series' cells into a few 64-bit words, so Spark can count votes with bitwise operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from shapegrid.model import GridModel


class PackedCells:
    """Packs each grid's cell into one lane of a word, leaving the sign bit unused. The default model needs 2 words."""

    def __init__(self, model: GridModel) -> None:
        self.model = model
        self._bits = max(1, (model.cells_per_grid - 1).bit_length())
        self._lanes = 63 // self._bits
        self.columns = [
            f"cells_{word_idx}"
            for word_idx in range((model.spec.grids - 1) // self._lanes + 1)
        ]
        self.schema = ", ".join(f"{name} bigint" for name in self.columns)

    def pack(self, z: np.ndarray) -> dict[str, np.ndarray]:
        """Return the packed words of normalised series, keyed by column name."""
        return dict(zip(self.columns, self.words(self.model.buckets(z)), strict=True))

    def words(self, buckets: np.ndarray) -> np.ndarray:
        """Pack a bucket matrix into one array per word."""
        words = np.zeros((len(self.columns), len(buckets)), np.int64)
        for grid, codes in enumerate(self.model.cell_codes(buckets)):
            name, shift = self._lane(grid)
            words[self.columns.index(name)] |= codes.astype(np.int64) << shift
        return words

    def buckets(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Unpack words into a bucket matrix. This is the inverse of :meth:`words`."""
        spec, base = self.model.spec, self.model.axis_size
        codes = np.array(list(self.unpack(words)), np.int64)[:, None]
        digits = (
            (codes // base ** np.arange(spec.grid_dim)[:, None] % base)
            .reshape(spec.sketch_size, -1)
            .T
        )
        return (digits if spec.cell_width is None else digits - base // 2).astype(
            np.int32
        )

    def of_buckets(self) -> str:
        """Build a SQL expression that packs the ``buckets`` column into a struct of words."""
        spec, base = self.model.spec, self.model.axis_size
        offset = 0 if spec.cell_width is None else base // 2
        word_terms = {name: [] for name in self.columns}
        for grid in range(spec.grids):
            name, shift = self._lane(grid)
            for axis in range(spec.grid_dim):
                word_terms[name].append(
                    f"(buckets[{grid * spec.grid_dim + axis}] + {offset}) * {base**axis << shift}L"
                )
        word_exprs = (
            f"{' + '.join(terms)} AS {name}" for name, terms in word_terms.items()
        )
        return f"struct({', '.join(word_exprs)})"

    def unpack(self, words: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the cell codes of each grid, given one array per word."""
        min_dtype = np.min_scalar_type(self.model.cells_per_grid - 1)
        for name, shift in map(self._lane, range(self.model.spec.grids)):
            yield (
                words[self.columns.index(name)] >> shift & (1 << self._bits) - 1
            ).astype(min_dtype)

    def cells_in(self, grids: Iterable[int]) -> list[str]:
        """Build SQL key expressions that all match for two series if and only if their cells in ``grids`` match."""
        return [f"{name} & {mask}L" for name, mask in self._masks(grids).items()]

    def differ_in_first(
        self, num_bands: str, bands: Iterable[Iterable[int]], left: str, right: str
    ) -> str:
        """Build a SQL predicate that rows aliased ``left`` and ``right`` differ in each of the first ``num_bands`` bands.

        The SQL loops over the bands, since one term per band generates a method too large for the JVM to compile.
        """
        masks = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in self.word_masks(band))})"
            for band in bands
        )
        terms = (
            f"(({left}.{name} ^ {right}.{name}) & masks[{i}]) != 0"
            for i, name in enumerate(self.columns)
        )
        return f"forall(slice(array({masks}), 1, {num_bands}), masks -> {' OR '.join(terms)})"

    def votes(self, left: str, right: str) -> str:
        """Build SQL for two aliased rows' votes. A mismatch carries into its lane's top bit, and those are counted."""
        terms = [str(self.model.spec.grids)]
        for name, (high_bits, low_bits) in zip(
            self.columns, self._lane_bits(), strict=True
        ):
            diff = f"({left}.{name} ^ {right}.{name})"
            terms.append(
                f"bit_count(((({diff} & {low_bits}L) + {low_bits}L) | {diff}) & {high_bits}L)"
            )
        return " - ".join(terms)

    def count_votes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute :meth:`votes` element-wise for two aligned sets of series, each given as one array per word."""
        votes = np.full(left.shape[1], self.model.spec.grids)
        for diff, (high_bits, low_bits) in zip(
            left ^ right, self._lane_bits(), strict=True
        ):
            votes -= np.bitwise_count(((diff & low_bits) + low_bits | diff) & high_bits)
        return votes

    def comparable(self, words: np.ndarray) -> np.ndarray:
        """Convert words to the input of :meth:`count_misses`: a row per grid, or per word if cells are one bit."""
        return (
            words.view(np.uint64)
            if self._bits == 1
            else np.array(list(self.unpack(words)))
        )

    def count_misses(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the grids in which :meth:`comparable` cells differ. Axes after the first are broadcast."""
        mismatches = (
            np.bitwise_count(left ^ right)
            if self._bits == 1
            else (left != right).view(np.uint8)
        )
        return mismatches.sum(axis=0, dtype=np.min_scalar_type(self.model.spec.grids))

    def word_masks(self, grids: Iterable[int]) -> list[int]:
        """Return one bitmask per word that selects the cells of ``grids``."""
        masks = self._masks(grids)
        return [masks.get(name, 0) for name in self.columns]

    def _lane_bits(self) -> Iterator[tuple[int, int]]:
        """Yield two bitmasks per word: the top bit of every lane, and the remaining lane bits."""
        for mask in self.word_masks(range(self.model.spec.grids)):
            high_bits = mask // ((1 << self._bits) - 1) << (self._bits - 1)
            yield high_bits, mask - high_bits

    def _lane(self, grid: int) -> tuple[str, int]:
        word_idx, lane = divmod(grid, self._lanes)
        return self.columns[word_idx], lane * self._bits

    def _masks(self, grids: Iterable[int]) -> dict[str, int]:
        masks = {}
        for name, shift in map(self._lane, grids):
            masks[name] = masks.get(name, 0) | ((1 << self._bits) - 1) << shift
        return masks
