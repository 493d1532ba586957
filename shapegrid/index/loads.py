"""Stage series and their postings in an index's store for a later commit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shapegrid.functions.packed_cells import PackedCells
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.sketching import buckets_column, to_postings
from shapegrid.sources.store import TableSegment, Store

PLACEMENT_COLUMNS = ("buckets", "packed_cells", "version")
RESERVED_COLUMNS = (*PLACEMENT_COLUMNS, "outcome")

# Every series file is sorted by these columns so that selective reads can skip most of its pages.
SERIES_SORT_COLUMNS = ("series_id",)


def placed(
    store: Store, df: DataFrame, model: GridModel, condition: str = "true"
) -> DataFrame:
    """Add the next commit's ``version``, plus ``buckets`` and ``packed_cells`` for rows matching ``condition``."""
    if conflicts := [name for name in RESERVED_COLUMNS if name in df.columns]:
        raise ValueError(
            f"the index uses these column names itself: {', '.join(conflicts)}"
        )
    bucketed_df = df.withColumn(
        "buckets", buckets_column(model, f"if({condition}, points, NULL)")
    )
    packed_expr = f"{PackedCells(model).of_buckets()} AS packed_cells"
    return bucketed_df.selectExpr("*", packed_expr, f"{store.version + 1} AS version")


def stage_series(
    store: Store, validated_df: DataFrame, model: GridModel
) -> dict[str, TableSegment]:
    """Stage validated rows in a single pass as new segments of the ``series`` and ``quarantine`` tables."""
    bucketed_df = placed(store, validated_df, model, "reason IS NULL")
    return _to_load_tables(
        *store.stage_screened(bucketed_df, "series", SERIES_SORT_COLUMNS)
    )


def stage_series_by(
    store: Store, validated_df: DataFrame, model: GridModel, partition_col: str
) -> list[dict[str, TableSegment]]:
    """Like :func:`stage_series`, with separate segments per value of ``partition_col``, still in a single pass."""
    bucketed_df = placed(store, validated_df, model, "reason IS NULL")
    outcome_expr = (
        f"if(reason IS NULL, concat_ws('-', 'load', {partition_col}), 'rejected')"
    )
    segments = store.stage_by(bucketed_df, "series", outcome_expr, SERIES_SORT_COLUMNS)
    empty = TableSegment((), bucketed_df.schema)
    return [
        (
            _to_load_tables(empty, segment)
            if name == "rejected"
            else _to_load_tables(segment, empty)
        )
        for name, segment in segments.items()
    ]


def stage_postings(
    store: Store, series: TableSegment, spec: GridSpec, grids: Sequence[int] = ()
) -> TableSegment:
    """Stage the postings for a series segment, reading only its ids, versions and buckets."""
    postings = to_postings(store.read(series), spec, ["series_id", "version"], grids)
    return (
        store.stage(postings, "postings")
        if series.folders
        else TableSegment((), postings.schema)
    )


def stage_load(
    store: Store, validated_df: DataFrame, model: GridModel
) -> dict[str, TableSegment]:
    """Stage new segments of the ``series``, ``quarantine`` and ``postings`` tables."""
    segments = stage_series(store, validated_df, model)
    return {
        **segments,
        "postings": stage_postings(store, segments["series"], model.spec),
    }


def create_empty_load(
    store: Store, validated_df: DataFrame, model: GridModel
) -> dict[str, TableSegment]:
    """Return empty segments with the same tables and schemas as :func:`stage_load`."""
    empty = TableSegment((), placed(store, validated_df, model).schema)
    return {
        **_to_load_tables(empty, empty),
        "postings": stage_postings(store, empty, model.spec),
    }


def _to_load_tables(
    accepted: TableSegment, rejected: TableSegment
) -> dict[str, TableSegment]:
    return {
        "series": accepted.drop("reason", "bad_line", "bad_record"),
        "quarantine": rejected.drop(*PLACEMENT_COLUMNS),
    }
