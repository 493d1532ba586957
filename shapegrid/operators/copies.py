"""Deduplicate series by shape before pairwise comparison.

Flat series all have the same normalised shape, as do copies of a series under different ids.
Comparing these duplicates pairwise has quadratic cost, so only a few representatives of each
group are compared, and their results are propagated to the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns, derive_columns, to_matrix
from shapegrid.functions.numeric import znormalize
from shapegrid.functions.packed_cells import PackedCells
from shapegrid.model import GridModel
from shapegrid.operators.skew import join_skewed
from shapegrid.runtime import materialize


def compute_fingerprints(
    series: DataFrame,
    skip_flat: bool,
    model: GridModel | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return distinct valid series with a 128-bit shape ``fingerprint`` and, if ``model`` is given, packed cells."""
    packing = None if model is None else PackedCells(model)

    def fingerprint_batch(table: pa.Table) -> Columns:
        z, is_flat = znormalize(to_matrix(table["points"]))
        return {
            "flat": is_flat,
            "fingerprint": _hash_shapes(z),
            **(packing.pack(z) if packing else {}),
        }

    derived_schema = "flat boolean, fingerprint binary" + (
        f", {packing.schema}" if packing else ""
    )
    fingerprinted = derive_columns(
        series, fingerprint_batch, derived_schema, ["series_id", *keep]
    )
    return (
        (fingerprinted.where("NOT flat") if skip_flat else fingerprinted)
        .drop("flat")
        .distinct()
    )


def limit_duplicates(series: DataFrame, key: Sequence[str], limit: int) -> DataFrame:
    """Given distinct valid series, keep the ``limit`` series with the lowest ``key`` for each shape."""

    def fingerprint_batch(table: pa.Table) -> Columns:
        return {"fingerprint": _hash_shapes(znormalize(to_matrix(table["points"]))[0])}

    rank_expr = f"dense_rank() OVER (PARTITION BY fingerprint ORDER BY {', '.join(key)}) AS copy_no"
    ranked = derive_columns(
        series, fingerprint_batch, "fingerprint binary", series.columns
    ).selectExpr("*", rank_expr)
    return ranked.where(f"copy_no <= {limit}").select(*series.columns)


@dataclass(frozen=True)
class DuplicateGroups:
    """Materialised ``members`` from :func:`compute_fingerprints`. Rows that differ only by id form a group."""

    members: DataFrame
    key: list[str]

    @classmethod
    def of(cls, members: DataFrame, by: Sequence[str] = ()) -> DuplicateGroups:
        """Group ``members`` by fingerprint and ``by``, the columns that the fingerprint does not determine."""
        return cls(materialize(members), ["fingerprint", *by])

    def groups(self) -> DataFrame:
        """Return the member with the lowest id in each group, with the group size as ``copies``."""
        group_columns = [name for name in self.members.columns if name != "series_id"]
        return self.members.groupBy(*group_columns).agg(
            F.expr("min(series_id) AS series_id"), F.expr("count(*) AS copies")
        )

    def lowest(self, limit: int) -> DataFrame:
        """Return the ``limit`` members with the lowest ids in each group, numbered from 1 in ``copy_no``."""
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY series_id) AS copy_no"
        return self.members.selectExpr("*", row_number_expr).where(
            f"copy_no <= {limit}"
        )

    def spread(self, group_results: DataFrame, how: str = "inner") -> DataFrame:
        """Propagate ``group_results`` to every member's ``series_id`` by joining on the group key."""
        members = self.members.select("series_id", *self.key)
        return join_skewed(
            members, group_results.drop("series_id"), self.key, "series_id", how
        ).drop("fingerprint")


def _hash_shapes(z: np.ndarray) -> pa.Array:
    return pa.array([hashlib.blake2b(shape, digest_size=16).digest() for shape in z])
