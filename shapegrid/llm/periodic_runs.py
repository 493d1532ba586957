"""Detect and collapse consecutively repeated word sequences, typical of spam and looping text generators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shapegrid.llm.basic_factors import PeriodicRuns, find_runs
from shapegrid.llm.batches import blocks
from shapegrid.llm.corpus import texts

MIN_WORDS = 12

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse periodic runs and return ``doc_id, n_words, n_dropped, runs, collapsed`` for every row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic word sequence
    spanning at least ``min_words`` words and two repetitions of its smallest period. ``runs`` lists each
    run's ``start, length, period`` in words, sorted by start and then period; runs may overlap and nest.
    A word is dropped if it falls after the first period of any run containing it, and ``collapsed``
    joins the remaining words with single spaces.

    There is no shuffle. A text of n words needs at most log n sorts and as many substring ids per word.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``. Long texts are
    searched in full, for periods of any length. Duplicate rows and null ids each produce a row, other
    columns are ignored, and empty input returns no rows.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words, bounds = _words(block["text"])
            runs = find_runs(
                words.dictionary_encode().indices.to_numpy(), bounds, min_words
            )
            filtered_words, filtered_bounds = _filter_words(
                words, bounds, ~_repeated_word_mask(runs, len(words))
            )
            columns = {
                "doc_id": block["doc_id"],
                "n_words": np.diff(bounds),
                "n_dropped": np.diff(bounds - filtered_bounds),
                "runs": _group_runs_by_text(runs, bounds),
                "collapsed": pc.binary_join(
                    pa.ListArray.from_arrays(filtered_bounds, filtered_words), " "
                ),
            }
            yield pa.record_batch(columns)

    return texts(docs).mapInArrow(collapse_batches, _SCHEMA)


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array, returned with each text's start offset and the final end offset."""
    parts = pc.ascii_split_whitespace(column)
    return _filter_words(
        parts.values,
        parts.offsets.to_numpy(),
        pc.binary_length(parts.values).to_numpy() > 0,
    )


def _filter_words(
    words: pa.Array, bounds: np.ndarray, keep_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return words.filter(keep_mask), np.append(0, np.cumsum(keep_mask))[bounds]


def _repeated_word_mask(runs: PeriodicRuns, num_words: int) -> np.ndarray:
    """Return a mask of the words that fall within a run, after its first period."""
    start_counts, end_counts = (
        np.bincount(runs.start + offset, minlength=num_words + 1)
        for offset in (runs.period, runs.length)
    )
    return np.cumsum(start_counts - end_counts)[:num_words] > 0


def _group_runs_by_text(runs: PeriodicRuns, bounds: np.ndarray) -> pa.ListArray:
    run_offsets = runs.start.searchsorted(bounds)
    relative_runs = runs._replace(
        start=runs.start - np.repeat(bounds[:-1], np.diff(run_offsets))
    )
    return pa.ListArray.from_arrays(
        run_offsets, pa.record_batch(relative_runs._asdict()).to_struct_array()
    )
