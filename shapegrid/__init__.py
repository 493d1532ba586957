"""Similarity search over large collections of time series, on PySpark."""

import sys

from pyspark import cloudpickle

from shapegrid.index.building import build_index
from shapegrid.index.stages import RunOptions, run_stages
from shapegrid.index.stored import GridIndex, ShardedIndex
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.fitting import fit
from shapegrid.operators.oneshot import fit_and_search
from shapegrid.operators.search import Criteria, search
from shapegrid.operators.validation import usable
from shapegrid.sources.readers import read_queries, read_series

__all__ = [
    "Criteria",
    "GridIndex",
    "GridModel",
    "GridSpec",
    "RunOptions",
    "ShardedIndex",
    "build_index",
    "fit",
    "fit_and_search",
    "read_queries",
    "read_series",
    "run_stages",
    "search",
    "usable",
]

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
