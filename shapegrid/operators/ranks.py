"""Exact order statistics of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.runtime import StrategyThresholds

_NUM_BINS = 256
# Counting values is far cheaper than sorting them, so brackets are narrowed well below what a task could sort.
_MAX_SORTED_VALUES = 8192


class Bracket(NamedTuple):
    """A closed interval of one group's values, with ``size`` values inside it and ``below`` values under ``low``."""

    group: int
    low: float
    high: float
    below: int
    size: int
    ranks: list[int]


def values_at_ranks(
    values: DataFrame, initial_brackets: Sequence[Bracket]
) -> dict[tuple[int, int], float]:
    """Return the value at each requested 1-based rank, keyed by ``(group, rank)``.

    ``values`` has the columns ``group`` and ``value``, and each group starts with a bracket covering
    all its values. Histogram passes narrow each bracket to the bins that contain its ranks, until it
    is small enough to sort or has a single distinct value. Only histograms and results are collected.
    """
    max_sort_size = min(
        _MAX_SORTED_VALUES, StrategyThresholds.of(values.sparkSession).task_rows
    )
    results = {}
    sortable = []
    pending = list(initial_brackets)
    while pending:
        oversized = []
        for bracket in pending:
            if bracket.low == bracket.high:
                results.update(
                    {(bracket.group, rank): bracket.low for rank in bracket.ranks}
                )
            else:
                (sortable if bracket.size <= max_sort_size else oversized).append(
                    bracket
                )
        pending = list(_narrow(values, oversized)) if oversized else []
    if sortable:
        results.update(_select_ranks_by_sort(values, sortable))
    return results


def _join_brackets(values: DataFrame, brackets: Sequence[Bracket]) -> DataFrame:
    """Join each value to the bracket that contains it. There is at most one bracket per requested rank."""
    rows = [
        {"bracket": index, **bracket._asdict()}
        for index, bracket in enumerate(brackets)
    ]
    ranges = values.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows).drop_columns(["ranks", "size"])
    )
    return values.join(F.broadcast(ranges), "group").where("value BETWEEN low AND high")


def _narrow(values: DataFrame, brackets: Sequence[Bracket]) -> Iterator[Bracket]:
    histogram = (
        _join_brackets(values, brackets)
        .groupBy(
            "bracket",
            F.expr(f"floor((value - low) / (high - low) * {_NUM_BINS}) AS bin"),
        )
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    rank_offsets = [bracket.below for bracket in brackets]
    for index, _, low, high, size in sorted(histogram.collect()):
        ranks = [
            rank
            for rank in brackets[index].ranks
            if rank_offsets[index] < rank <= rank_offsets[index] + size
        ]
        if ranks:
            yield Bracket(
                brackets[index].group, low, high, rank_offsets[index], size, ranks
            )
        rank_offsets[index] += size


def _select_ranks_by_sort(
    values: DataFrame, brackets: Sequence[Bracket]
) -> dict[tuple[int, int], float]:
    target_ranks = sorted({rank for bracket in brackets for rank in bracket.ranks})
    ranked = _join_brackets(values, brackets).selectExpr(
        "group",
        "below + row_number() OVER (PARTITION BY bracket ORDER BY value) AS rank",
        "value",
    )
    selected = ranked.where(f"rank IN ({', '.join(map(str, target_ranks))})")
    return {(group, rank): value for group, rank, value in selected.collect()}
