"""LSH banding to find all pairs with enough votes when both sides of a join are large.

A pair with enough votes matches on every grid of at least one *band*, so only series that collide
in a band need to be compared. Most collisions are false positives, so a first pass over packed
cells (a few bytes per series) finds which series have a match in which band. Points are then
fetched and sent to the tiles for those series only.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, get_ddl_fields, to_matrix
from shapegrid.functions.band_lookup import find_first_band_candidates
from shapegrid.functions.blocks import ComparisonSide
from shapegrid.functions.numeric import znormalize
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.model import GridModel
from shapegrid.operators.crowds import MatchCondition, semi_join_skewed_bins
from shapegrid.operators.sketching import ID, deduplicate_points
from shapegrid.operators.skew import find_skewed_keys, with_slice_counts
from shapegrid.operators.tiles import (
    BIN,
    PairJob,
    Waves,
    compare_across,
    compare_within,
    assign_bins,
    assign_shared_bins,
    explode_bands,
    with_bins,
    recount_slices,
)
from shapegrid.runtime import (
    StrategyThresholds,
    materialize,
    release,
    write_and_release_shuffle,
)

# Shuffling and sorting one row of cells costs about as much as this many pairwise comparisons.
_PAIRS_PER_SHUFFLED_ROW = 300
# The equivalent cost for a self-join, where cells are compared in NumPy.
_PAIRS_PER_GROUPED_ROW = 600
_MAX_BANDS = 64
_BINS_PER_GROUP = 32


@dataclass(frozen=True)
class Bands:
    """LSH bands: series collide if they agree on all ``grids`` of a band, and match if they also have ``min_votes``."""

    model: GridModel
    min_votes: int
    grids: list[list[int]]

    @classmethod
    def covering(
        cls,
        model: GridModel,
        min_votes: int,
        rows: int,
        band_cost: int = _PAIRS_PER_SHUFFLED_ROW,
    ) -> Bands:
        """Choose bands that guarantee a collision for every pair with at least ``min_votes`` votes.

        Such a pair differs in at most ``m`` grids, so at least ``r`` of ``m + r`` groups of grids
        match exactly. A larger ``r`` gives more bands but far fewer random collisions. It is chosen
        to minimise the cost for ``rows`` series, where each band costs ``band_cost`` comparisons.
        """
        max_mismatches = model.spec.grids - min_votes

        def build_bands(groups_per_band: int) -> Bands:
            groups = np.array_split(
                np.arange(model.spec.grids), max_mismatches + groups_per_band
            )
            combinations = itertools.combinations(groups, groups_per_band)
            return cls(
                model,
                min_votes,
                [np.concatenate(band_groups).tolist() for band_groups in combinations],
            )

        feasible_sizes = [
            r
            for r in range(1, min_votes + 1)
            if r == 1 or math.comb(max_mismatches + r, r) <= _MAX_BANDS
        ]
        return min(
            map(build_bands, feasible_sizes),
            key=lambda scheme: scheme.cost(rows, band_cost),
        )

    @classmethod
    def for_self_join(cls, model: GridModel, min_votes: int, rows: int) -> Bands:
        """Choose :meth:`covering` or, if cheaper, all combinations of ``width`` grids within each of a few groups.

        A pair that agrees in fewer than ``width`` grids of every group cannot have enough votes. For 9
        votes out of 15 this gives 13 bands of three grids, versus 7 bands of two or 28 of three or four.
        """
        schemes = [cls.covering(model, min_votes, rows, _PAIRS_PER_GROUPED_ROW)]
        for width in range(2, min_votes + 1):
            num_groups, remainder = divmod(min_votes - 1, width - 1)
            groups = [
                group.tolist()
                for group in np.array_split(
                    np.arange(model.spec.grids - remainder), num_groups
                )
            ]
            if 0 < sum(math.comb(len(group), width) for group in groups) <= _MAX_BANDS:
                grids = [
                    list(band)
                    for group in groups
                    for band in itertools.combinations(group, width)
                ]
                schemes.append(cls(model, min_votes, grids))
        return min(
            schemes, key=lambda scheme: scheme.cost(rows, _PAIRS_PER_GROUPED_ROW)
        )

    def cost(self, rows: int, band_cost: int) -> float:
        """Estimate the cost per series, in pairwise comparisons, for a collection of ``rows`` series."""
        return band_cost * len(self.grids) + rows * self.chance

    @property
    def chance(self) -> float:
        """The expected number of bands in which two unrelated series collide."""
        # Projections of real series are correlated, so collisions are more frequent than the cell count suggests.
        return sum(
            self.model.cells_per_grid ** (-0.85 * len(band)) for band in self.grids
        )

    def keys(self, within: Sequence[str] = ()) -> str:
        """Return a SQL expression that computes one join key per band from a row's packed cells."""
        packing = PackedCells(self.model)
        hashes = (
            f"xxhash64({', '.join([*within, *packing.cells_in(band)])})"
            for band in self.grids
        )
        return f"array({', '.join(hashes)})"

    def with_partner(
        self, rows: DataFrame, other_rows: DataFrame, slices_expr: str
    ) -> DataFrame:
        """Return a superset of the binned rows whose band is their first collision with some match in ``other_rows``.

        Skewed bins (``slices_expr`` > 1) bypass the join to keep its groups small; their votes are counted in tiles.
        """
        packing = PackedCells(self.model)
        conditions = [
            "a.meeting_key = b.meeting_key AND a.band = b.band",
            f"{packing.votes('a', 'b')} >= {self.min_votes}",
            packing.differ_in_first("a.band", self.grids, "a", "b"),
        ]
        left = rows.where(f"{slices_expr} = 1").alias("a")
        right = other_rows.where(f"{slices_expr} = 1").alias("b")
        candidates = left.join(
            right.hint("merge"),
            F.expr(" AND ".join(f"({condition})" for condition in conditions)),
            "left_semi",
        )
        skewed_sides = rows.where(f"{slices_expr} > 1"), other_rows.where(
            f"{slices_expr} > 1"
        )
        if skewed_sides[0].isEmpty():
            return candidates
        return candidates.unionByName(
            semi_join_skewed_bins(
                *skewed_sides, slices_expr, MatchCondition(packing, self.min_votes)
            )
        )

    def with_partner_among(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Self-join variant of :meth:`with_partner`. Returns ``key``, cells and ``band``, shuffling the rows once."""
        packing = PackedCells(self.model)
        grids = self.grids
        min_votes = self.min_votes
        columns = [*key, *packing.columns, "band"]

        def filter_candidates(group: pa.Table) -> pa.Table:
            words = np.array([group[name].to_numpy() for name in packing.columns])
            earlier_bands = grids[: group["band"][0].as_py()]
            indices = find_first_band_candidates(
                packing,
                earlier_bands,
                min_votes,
                group["meeting_key"].to_numpy(),
                words,
            )
            return group.select(columns).take(indices)

        non_skewed = rows.where("slices = 1").selectExpr(
            *columns, "meeting_key", f"bin DIV {_BINS_PER_GROUP} AS bins"
        )
        candidates = non_skewed.groupBy("band", "bins").applyInArrow(
            filter_candidates, ", ".join(get_ddl_fields(rows, columns))
        )
        skewed = rows.where("slices > 1")
        if skewed.isEmpty():
            return candidates
        skewed = write_and_release_shuffle(skewed)
        skewed_candidates = semi_join_skewed_bins(
            skewed, skewed, "slices", MatchCondition(packing, self.min_votes, key)
        )
        release(skewed)
        return candidates.union(skewed_candidates.select(*columns))


def materialize_packed_cells(
    series: DataFrame, side: ComparisonSide, model: GridModel, skip_flat: bool
) -> DataFrame:
    """Materialise the side's columns, deduplicated by key, with packed cells in place of ``points``."""
    packing = PackedCells(model)

    def pack_cells(table: pa.Table) -> Columns:
        z, is_flat = znormalize(to_matrix(table["points"]))
        return {"flat": is_flat, **packing.pack(z)}

    passthrough_columns = [name for name in side.columns if name != "points"]
    cells = derive_columns(
        series, pack_cells, f"flat boolean, {packing.schema}", passthrough_columns
    )
    return materialize(
        (cells.where("NOT flat") if skip_flat else cells)
        .drop("flat")
        .dropDuplicates(list(side.key))
    )


@dataclass(frozen=True)
class BandedCollection:
    """A collection binned by band, holding cells for all series and points for candidate series only."""

    binned: DataFrame
    involved: DataFrame
    keys: str
    count: int

    @classmethod
    def by_votes(
        cls,
        cells: DataFrame,
        series: DataFrame,
        model: GridModel,
        min_votes: int,
        key: Sequence[str] = ID,
        within: Sequence[str] = (),
    ) -> BandedCollection:
        """Bin a collection so that every pair with ``min_votes`` and equal ``within`` key columns collides.

        ``cells`` is the output of :func:`materialize_packed_cells`, and ``series`` supplies the points.
        """
        count = cells.count()
        return cls.in_bands(
            cells,
            series,
            Bands.for_self_join(model, min_votes, count),
            count,
            key,
            within,
        )

    @classmethod
    def in_bands(
        cls,
        cells: DataFrame,
        series: DataFrame,
        bands: Bands,
        count: int,
        key: Sequence[str] = ID,
        within: Sequence[str] = (),
    ) -> BandedCollection:
        band_keys = bands.keys(within)
        columns = [*key, *PackedCells(bands.model).columns]
        binned = assign_bins(cells.select(*columns), band_keys, count)
        candidates = bands.with_partner_among(binned, key)
        candidate_bands = write_and_release_shuffle(
            candidates.groupBy(*columns).agg(F.expr("collect_set(band) AS bands"))
        )
        num_candidates = candidate_bands.count()
        candidate_series = write_and_release_shuffle(
            cells.join(candidate_bands, columns).join(
                deduplicate_points(series, key), list(key)
            )
        )
        release(candidate_bands)
        # Far fewer rows remain, so re-bin them to avoid many tiles with only a few rows each.
        rebinned = with_bins(
            explode_bands(candidate_series, band_keys)
            .where("array_contains(bands, band)")
            .drop("bands"),
            num_candidates,
        )
        skewed_bins = find_skewed_keys(
            rebinned, BIN, StrategyThresholds.of(cells.sparkSession).tile_rows
        )
        return cls(
            binned, with_slice_counts(rebinned, skewed_bins, BIN), band_keys, count
        )

    def compare(
        self, job: PairJob, both_orders: bool, first_look: bool = False
    ) -> DataFrame:
        """Run :func:`compare_within`, in materialised waves if rows replicated to tiles outnumber the series."""
        waves = Waves.within(self.involved, self.count, first_look)
        results = [
            compare_within(
                self.involved.where(wave_filter),
                self.keys,
                job,
                both_orders,
                first_look,
                waves.tasks,
            )
            for wave_filter in waves.shares
        ]
        return (
            results[0]
            if len(results) == 1
            else reduce(DataFrame.union, map(write_and_release_shuffle, results))
        )


def compare_candidates_across(
    left: DataFrame, right: DataFrame, job: PairJob, min_votes: int
) -> DataFrame:
    """Run ``job`` on a superset of the left-right series pairs that have at least ``min_votes`` votes."""
    cells = materialize_packed_cells(
        left, job.left, job.model, job.skip_flat
    ), materialize_packed_cells(right, job.right, job.model, job.skip_flat)
    counts = [df.count() for df in cells]
    bands = Bands.covering(job.model, min_votes, min(counts))
    left_bins, right_bins = assign_shared_bins(*cells, bands.keys(), max(counts))
    slices_expr = "greatest(left_slices, right_slices)"
    left_candidates, right_candidates = recount_slices(
        left_slices=bands.with_partner(left_bins, right_bins, slices_expr),
        right_slices=bands.with_partner(right_bins, left_bins, slices_expr),
    )

    def join_points(
        rows: DataFrame, series: DataFrame, side: ComparisonSide
    ) -> DataFrame:
        return rows.join(deduplicate_points(series, side.key), list(side.key))

    sides = join_points(left_candidates, left, job.left), join_points(
        right_candidates, right, job.right
    )
    return compare_across(*sides, bands.keys(), job)
