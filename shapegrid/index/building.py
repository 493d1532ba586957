"""Build an index in resumable steps."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shapegrid.index.loads import (
    create_empty_load,
    stage_load,
    stage_postings,
    stage_series,
)
from shapegrid.index.stored import GridIndex
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.fitting import fit
from shapegrid.operators.validation import accepted, validate_and_deduplicate
from shapegrid.runtime import log, scratch_scope
from shapegrid.sources.readers import materialize_if_parsed
from shapegrid.sources.store import Store


def build_index(
    series: DataFrame, path: str, start: GridSpec | GridModel, overwrite: bool = False
) -> GridIndex:
    """Index raw series using the given model, or a new model fitted on them.

    Rows that cannot be indexed are quarantined. An existing index at ``path`` raises an error unless
    ``overwrite`` is set, in which case it remains searchable until the new one is complete.
    """
    store = _prepare_store(series.sparkSession, path, overwrite)
    with scratch_scope(store.spark):
        validated_df = validate_and_deduplicate(
            materialize_if_parsed(series), _get_grid_spec(start).length
        )
        model = fit(accepted(validated_df), start)
        metadata = {
            "model": model.to_dict(),
            "ready": True,
            "built_after": store.version,
        }
        store.commit(
            replace=stage_load(store, validated_df, model),
            notes=metadata,
            start_over=True,
        )
    return GridIndex(store)


def create_empty_index(
    template_df: DataFrame, path: str, model: GridModel
) -> GridIndex:
    """Create an empty index from a fitted model, for appending series with the schema of ``template_df``."""
    if not model.fitted:
        raise ValueError("an empty index needs a fitted model")
    store = _prepare_store(template_df.sparkSession, path, overwrite=False)
    store.commit(
        replace=create_empty_load(
            store, validate_and_deduplicate(template_df, model.spec.length), model
        ),
        notes={"model": model.to_dict(), "ready": True},
    )
    return GridIndex(store)


def begin_build(spark: SparkSession, path: str, start: GridSpec | GridModel) -> None:
    """Persist the parameters and projection matrix of an index for :func:`finish_build` to complete."""
    model = GridModel.unfitted(start) if isinstance(start, GridSpec) else start
    _prepare_store(spark, path, overwrite=False).commit(
        notes={"model": model.to_dict(), "ready": False}
    )


def iter_build_steps(
    series: DataFrame, path: str, grids_per_step: int | None = None
) -> Iterator[str]:
    """Resume a build, yielding each step's name once it is committed.

    The steps are ``bounds``, ``series``, and ``postings`` for ``grids_per_step`` grids at a time.
    Steps committed by an earlier run are skipped. The index becomes searchable only after the last step.
    """
    store = Store(series.sparkSession, path)
    if "ready" not in store.notes:
        raise FileNotFoundError(f"no build was begun in {path}")
    model = GridModel.from_dict(store.notes["model"])
    spec = model.spec
    validated_df = validate_and_deduplicate(series, spec.length)
    if not model.fitted:
        model = fit(accepted(validated_df), model)
        store.commit(notes={"model": model.to_dict()})
        yield "bounds"
    if "series" not in store.tables:
        store.commit(replace=stage_series(store, validated_df, model))
        yield "series"
    while not store.notes["ready"]:
        start_grid = store.notes.get("grids_written", 0)
        end_grid = min(start_grid + (grids_per_step or spec.grids), spec.grids)
        postings = stage_postings(
            store, store.tables["series"], spec, range(start_grid, end_grid)
        )
        store.commit(
            append={"postings": postings},
            notes={"grids_written": end_grid, "ready": end_grid == spec.grids},
        )
        yield "postings"


def finish_build(
    series: DataFrame, path: str, grids_per_step: int | None = None
) -> GridIndex:
    """Run the remaining steps of :func:`iter_build_steps` and open the index."""
    for step in iter_build_steps(series, path, grids_per_step):
        log.info("stored %s of the index in %s", step, path)
    return GridIndex.open(series.sparkSession, path)


def _prepare_store(spark: SparkSession, path: str, overwrite: bool) -> Store:
    store = Store(spark, path)
    if store.version and not overwrite:
        raise FileExistsError(f"{path} already holds an index")
    return store


def _get_grid_spec(start: GridSpec | GridModel) -> GridSpec:
    return start if isinstance(start, GridSpec) else start.spec
