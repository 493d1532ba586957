"""The repetitive texts in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shapegrid.llm import jobs
from shapegrid.llm.basic_factors import find_runs
from shapegrid.llm.periodic_runs import collapse_runs
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
)


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def reference_periodic_runs(words, min_length=12):
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        for match in re.finditer(
            b"\1+", (symbols[period:] == symbols[:-period]).tobytes()
        ):
            length = len(match[0]) + period
            if length >= max(min_length, 2 * period):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report_row(doc_id, words):
    runs = reference_periodic_runs(words)
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_fields = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for n, word in enumerate(words) if n not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *longest_run_fields,
        *digests,
        len(words),
        len(dropped_positions),
    )


def assert_runs_found(texts, min_length):
    offsets = np.cumsum([0, *map(len, texts)])
    actual = find_runs(
        np.array([ord(char) for char in "".join(texts)], np.int32), offsets, min_length
    )
    expected = [
        [offset + start, length, period]
        for offset, text in zip(offsets, texts, strict=False)
        for start, length, period in reference_periodic_runs(list(text), min_length)
    ]
    assert np.column_stack(actual).tolist() == expected


def test_all_short_binary_strings_match_reference():
    assert_runs_found(
        ["".join(text) for text in itertools.product("ab", repeat=12)], min_length=2
    )


NESTED_REPEATS_STRATEGY = st.recursive(
    st.text("abc", max_size=3),
    lambda inner: st.builds(
        str.__mul__, st.lists(inner, max_size=3).map("".join), st.integers(1, 7)
    ),
    max_leaves=6,
).map(lambda text: text[:600])


@settings(max_examples=400)
@given(st.lists(NESTED_REPEATS_STRATEGY, max_size=3), st.integers(1, 14))
def test_nested_runs_match_reference(texts, min_length):
    assert_runs_found(texts, min_length)


def test_finds_runs_whose_period_contains_shorter_run():
    truncated_repeats = [
        (unit * 40)[:size] for unit in ("ab", "abc", "aab") for size in range(3, 70)
    ]
    fibonacci = ["b", "a"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert_runs_found(
        [
            *(root * repeats for root in truncated_repeats for repeats in (2, 3)),
            fibonacci[-1],
        ],
        min_length=2,
    )


def test_collapses_run_to_first_period(spark):
    text = "we say\t" + "buy it  now\n" * 4 + "buy nothing"
    (row,) = collapse_runs(documents(spark, [(1, text)])).collect()
    assert (row.n_words, row.n_dropped, row.runs, row.collapsed) == (
        16,
        10,
        [(2, 13, 3)],
        "we say buy it now nothing",
    )


def test_report_handles_edge_cases_ties_and_unusual_whitespace(cramped):
    rows = [
        (1, "a " * 11),
        (2, "a " * 12),
        (3, "x y " * 6 + "z " * 12),
        (4, ("ho " * 12 + "hum ") * 2),
    ]
    rows += [
        (5, "a\x0b" * 6 + "a\x0c" * 6),
        (6, "a\xa0" * 20),
        (7, "a\x1f" * 20),
        (8, "a A " * 6),
    ]
    rows += [
        (9, "b " * 6),
        (10, "b " * 6),
        rows[1],
        (None, "é " * 30),
        *make_edge_case_rows(),
    ]
    expected = [expected_report_row(doc_id, split_words(text)) for doc_id, text in rows]
    assert_equal_unordered(
        jobs.report_periodic_runs(documents(cramped, rows)).collect(), expected
    )


def test_handles_very_long_runs_and_periods(spark):
    long_unit = " ".join(f"w{n}" for n in range(100_000))
    rows = [
        (1, "ha " * 500_000),
        (2, f"{generate_text(1, 7)} {long_unit} {long_unit} w0 end"),
    ]
    runs_by_id = {
        row.doc_id: row.runs
        for row in collapse_runs(documents(spark, rows)).drop("collapsed").collect()
    }
    assert runs_by_id == {1: [(0, 500_000, 1)], 2: [(7, 200_001, 100_000)]}


def test_empty_input_returns_no_rows(spark):
    assert jobs.report_periodic_runs(documents(spark, [])).collect() == []
