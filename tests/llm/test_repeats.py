from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shapegrid.llm import jobs
from shapegrid.llm.batches import flatten_bytes
from shapegrid.llm.repeats import remove_repeats, find_repeat_groups
from shapegrid.llm.stretches import split_into_segments
from shapegrid.llm.suffix_array import find_maximal_repeats
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def reference_repeat_removal(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(data[start : start + length])
        removed = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            removed,
            bytes(compress(data, keep_mask)),
        )
    return [results[row] for row in rows]


def run_repeat_removal(docs, length):
    result = remove_repeats(docs, length).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=14), st.booleans()), max_size=5),
    st.integers(1, 4),
)
def test_find_maximal_repeats_returns_all_occurrences(texts, min_length):
    occurrences = defaultdict(set)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    for row, (text, duplicated) in enumerate(texts):
        for copy in range(1 + duplicated):
            for start in range(len(text)):
                for end in range(start + min_length, len(text) + 1):
                    occurrences[text[start:end]].add((row, start))
                    left_contexts[text[start:end]].add(
                        text[start - 1] if start else (row, copy)
                    )
                    right_contexts[text[start:end]].add(
                        text[end : end + 1] or (row, copy)
                    )
    maximal = [
        repeat
        for repeat in occurrences
        if len(left_contexts[repeat]) > 1 and len(right_contexts[repeat]) > 1
    ]
    expected = [
        (*pos, len(repeat), *min(occurrences[repeat]))
        for repeat in maximal
        for pos in occurrences[repeat]
    ]

    data, offsets = flatten_bytes(pa.array([text for text, _ in texts], pa.string()))
    actual = find_maximal_repeats(
        data,
        offsets,
        np.array([duplicated for _, duplicated in texts], bool),
        min_length,
    )
    assert_equal_unordered(np.column_stack(actual).tolist(), expected)


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [generate_text(n % 3, 9000, "a b ab").encode() for n in range(4)] + [
        b"",
        b"short",
        b"z" * 500,
    ]
    segments = split_into_segments(*flatten_bytes(pa.array(texts)), window=20, gram=6)
    anchors, windows = defaultdict(set), []
    for row, first, count, anchor, _ in zip(*segments, strict=True):
        for start in range(first, first + count):
            windows.append((row, start))
            anchors[texts[row][start : start + 20]].add(anchor)
    assert windows == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 19)
    ]
    assert segments.windows.max() <= 15 and all(
        len(window_anchors) == 1 for window_anchors in anchors.values()
    )


def test_removal_handles_edge_cases_periodic_text_and_boilerplate(cramped):
    line = generate_text(-5000, 30)[:85]
    passage = generate_text(-5001, 60)
    rows = [
        (n, f"{generate_text(2000 + n, 12)} {line} {generate_text(3000 + n, 12)}")
        for n in range(2500)
    ]
    rows += [(5000 + n, passage) for n in range(100)] + [
        (-1, f"é{passage[:100]}|{passage[150:249]}|")
    ]
    rows += [
        (6000, "a" * 101),
        (6001, "xy" * 3000),
        (6002, generate_text(-5002)[:40] * 4),
        (6003, passage[:99]),
    ]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    assert_equal_unordered(
        run_repeat_removal(documents(cramped, rows), 100),
        reference_repeat_removal(rows, 100),
    )


@pytest.mark.parametrize("length", [1, 12])
def test_removal_when_nearly_every_anchor_is_a_hot_key(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    assert_equal_unordered(
        run_repeat_removal(documents(spark, rows), length),
        reference_repeat_removal(rows, length),
    )


def test_finds_repeats_at_large_offsets(spark):
    long_text = make_edge_case_rows()[3][1]
    rows = [(1, long_text + long_text[1000:1200]), (2, long_text[-150:])]
    assert_equal_unordered(
        run_repeat_removal(documents(spark, rows), 100),
        reference_repeat_removal(rows, 100),
    )


def test_repeat_group_lists_all_occurrences_at_full_length(spark):
    passage = generate_text(1)[:100]
    long_passage = generate_text(3, 300)[:1000]
    rows = [
        (5, f"12{passage}3"),
        (3, f"4{passage}5{passage}"),
        (8, passage),
        (9, generate_text(2)),
    ]
    rows += [(10, f"é{long_passage}"), (11, f"{long_passage}."), (12, long_passage)]
    expected = [(3, 1, 100, *pos) for pos in [(3, 1), (3, 102), (5, 2), (8, 0)]]
    expected += [(10, 2, 1000, *pos) for pos in [(10, 2), (11, 0), (12, 0)]]
    assert_equal_unordered(
        find_repeat_groups(documents(spark, rows)).collect(), expected
    )


def test_nested_repeat_does_not_split_enclosing_repeat(spark):
    passage = generate_text(3, 300)[:1000]
    docs = documents(
        spark, [(1, f"1{passage}2"), (2, f"34{passage}5"), (3, f"6{passage[400:700]}7")]
    )
    expected = [(1, 1, 1000, *pos) for pos in [(1, 1), (2, 2)]]
    expected += [(1, 401, 300, *pos) for pos in [(1, 401), (2, 402), (3, 1)]]
    assert_equal_unordered(find_repeat_groups(docs).collect(), expected)


def reference_maximal_repeats(rows, min_length):
    """Yield the sorted occurrences and the length of each maximal repeat."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    positions = [
        (doc_id, start)
        for doc_id in sorted(texts)
        for start in range(len(texts[doc_id]))
    ]
    for length in range(min_length, max(map(len, texts.values())) + 1):
        by_substring = defaultdict(list)
        for doc_id, start in positions:
            if start + length <= len(texts[doc_id]):
                by_substring[texts[doc_id][start : start + length]].append(
                    (doc_id, start)
                )
        repeated = [
            occurrences for occurrences in by_substring.values() if len(occurrences) > 1
        ]
        positions = [pos for occurrences in repeated for pos in occurrences]
        for occurrences in repeated:
            left_contexts = {
                texts[n][start - 1 : start] or (n, start) for n, start in occurrences
            }
            right_contexts = {
                texts[n][start + length : start + length + 1] or (n, start)
                for n, start in occurrences
            }
            if len(left_contexts) > 1 and len(right_contexts) > 1:
                yield occurrences, length


def generate_nested_repeats(seed):
    """Generate rows by slicing and mutating earlier texts, producing nested repeats and recurring edits."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 40), "ab" * 25 + "c" + "ab" * 20, "z" * 40]
    for _ in range(70):
        source = rng.choice([texts[0], *texts[-20:]])
        text = source[rng.choice([0, 0, 5, 17]) : len(source) - rng.choice([0, 0, 9])]
        pos = rng.randrange(0, len(text) + 1, 7)
        texts.append(
            text[:pos]
            + rng.choice(["", "é", "x", rng.choice(texts)[:30]])
            + text[pos + 1 :]
        )
    return [
        *enumerate(texts),
        (0, texts[0]),
        (100, texts[0]),
        (101, None),
        *[(102, generate_text(-seed, 9))] * 2,
    ]


@pytest.mark.parametrize(
    ("session", "length"), [("spark", 12), ("spark", 5), ("cramped", 25)]
)
def test_nested_groups_match_brute_force(request, session, length):
    rows = generate_nested_repeats(length)
    groups = list(reference_maximal_repeats(rows, length))
    docs = documents(request.getfixturevalue(session), rows)
    expected = [
        (*occurrences[0], size, *pos)
        for occurrences, size in groups
        for pos in occurrences
    ]
    assert len(groups) > 100
    assert_equal_unordered(find_repeat_groups(docs, length).collect(), expected)


def test_groups_are_attributed_to_document_of_first_occurrence(spark):
    rows = generate_nested_repeats(1)
    by_doc = defaultdict(list)
    for occurrences, size in reference_maximal_repeats(rows, 20):
        by_doc[occurrences[0][0]].append((size, len(occurrences), occurrences[0][1]))
    summaries = {
        n: (len(groups), sum(group[1] for group in groups), max(groups))
        for n, groups in by_doc.items()
    }
    actual = (
        remove_repeats(documents(spark, rows), 20, with_groups=True)
        .select("doc_id", "groups")
        .collect()
    )
    assert_equal_unordered(
        actual, [(doc_id, summaries.get(doc_id)) for doc_id, _ in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), with_groups=True).collect() == []


def test_repeat_removal_report_matches_reference(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(removed),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, removed, retained in reference_repeat_removal(
            read_rows(data_dir), 100
        )
    ]
    report = jobs.report_repeat_removal(spark, data_dir).collect()
    assert_equal_unordered((row[:5] for row in report), expected)
    group_rows = [row for row in report if row.n_groups]
    assert group_rows and all(
        row.longest_group_length >= 100 and row.group_occurrences >= 2
        for row in group_rows
    )
