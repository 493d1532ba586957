"""Save and load models, or build one from a table of weights and bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shapegrid.functions.arrow import to_arrow_array, to_matrix
from shapegrid.model import GridModel, GridSpec
from shapegrid.sources.store import Store

MAX_COMPONENTS = 4096


def save_model(spark: SparkSession, model: GridModel, path: str) -> None:
    """Save the model's parameters, weights and bounds to a new directory. Values round-trip bit for bit."""
    store = Store(spark, path)
    if store.version:
        raise FileExistsError(f"{path} is already in use")
    store.commit(notes={"model": model.to_dict()})


def load_model(spark: SparkSession, path: str) -> GridModel:
    """Load the fitted model at ``path``, whether saved standalone or as part of an index."""
    return load_model_from_store(Store(spark, path))


def load_model_from_store(store: Store) -> GridModel:
    if "model" not in store.notes:
        raise FileNotFoundError(f"{store.folder.path} holds no model")
    model = GridModel.from_dict(store.notes["model"])
    if not model.fitted:
        raise ValueError(
            f"the model in {store.folder.path} is incomplete: it has no bounds"
        )
    return model


def model_from_table(model_df: DataFrame, **spec_params) -> GridModel:
    """Build a model from one row per ``component`` with its ``weights`` and, if fitted, its ``bounds``.

    ``spec_params`` are the :class:`GridSpec` parameters that cannot be inferred from the table's dimensions.
    """
    table = model_df.limit(MAX_COMPONENTS + 1).toArrow().sort_by("component")
    if not 0 < table.num_rows <= MAX_COMPONENTS or table[
        "component"
    ].to_pylist() != list(range(table.num_rows)):
        raise ValueError(
            f"a model needs 1 to {MAX_COMPONENTS} components, numbered from 0, each once"
        )
    weights = to_matrix(table["weights"])
    bounds = to_matrix(table["bounds"]) if "bounds" in table.column_names else None
    if bounds is not None:
        spec_params = {"grid_size": bounds.shape[1], **spec_params}
    return GridModel(
        GridSpec(weights.shape[1], len(weights), **spec_params), weights, bounds
    )


def create_vectors_df(
    spark: SparkSession, index_col: str, **columns: np.ndarray
) -> DataFrame:
    """Create a DataFrame from small arrays, such as model weights or bounds, with a row index in ``index_col``."""
    num_rows = len(next(iter(columns.values())))
    arrays = {name: to_arrow_array(values) for name, values in columns.items()}
    return spark.createDataFrame(
        pa.table({index_col: np.arange(num_rows, dtype=np.int32), **arrays})
    )
