"""All addresses, numbers and handles in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from shapegrid.llm import jobs
from shapegrid.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    read_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_seed_spans(spans_df):
    return [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind != "context"))
        for row in spans_df.collect()
    ]


def test_base_spans_match_reference_regexes(cramped):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "-",
        "+",
        " ",
        "(",
        ")",
        "4242",
        "0",
        "255.",
        "256",
        "1.",
        "😀",
        "_",
        "\n",
    ]
    rng = random.Random(0)
    weights = [2, 2, 2, 2, 2, 3, 2, 1, 1, 12, 3, 4, 1, 6, 1, 1, 1]
    rows = [(n, "".join(rng.choices(fragments, weights, k=80))) for n in range(300)]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (None, rows[1][1]),
        (500, "a@b.c_d@e.f+g@h.i"),
    ]
    spans = collect_seed_spans(find_personal_data(documents(cramped, rows)))
    assert {span[0] for _, doc_spans in spans for span in doc_spans} == set(
        REFERENCE_RULES
    )
    assert_equal_unordered(
        spans, [(doc_id, reference_base_spans(text or "")) for doc_id, text in rows]
    )


def test_long_inputs_avoid_quadratic_time_and_stack_overflow(spark):
    rows = [
        (1, "a" * 500_000 + " x@y.z"),
        (2, "1 " * 200_000),
        (3, "7" * 300_000),
        (4, "a@b" + ".c" * 100_000),
    ]
    expected = [
        (1, (("email", 500_001, 500_006),)),
        (2, ()),
        (3, ()),
        (4, (("email", 0, 200_003),)),
    ]
    assert_equal_unordered(
        collect_seed_spans(find_personal_data(documents(spark, rows))), expected
    )


def collect_context_spans(docs, **options):
    rows = find_personal_data(docs, **options).collect()
    return [
        (doc_id, *span[1:])
        for doc_id, spans in rows
        for span in spans
        if span.kind == "context"
    ]


def reference_bootstrap(texts, min_confidence=0.8, min_match_ratio=0.05):
    """Bootstrap context spans over the full token-pattern graph. Assumes tokens are separated by single spaces."""
    mentions = defaultdict(list)
    tokens_by_pattern = defaultdict(set)
    seeds = set()
    for doc_id, text in enumerate(texts):
        seeds |= {text[start:end] for _, start, end in reference_base_spans(text)}
        words = [None, *text.lower().split(), None]
        for position, token in enumerate(re.finditer(r"\S+", text), 1):
            second_left = words[position - 2]
            left = words[position - 1]
            right = words[position + 1]
            patterns = (
                [f"{left} _", f"{second_left} {left} _", f"{left} _ {right}"]
                if left
                else []
            )
            mentions[token[0]].append(((doc_id, *token.span()), patterns))
            for pattern in patterns:
                tokens_by_pattern[pattern].add(token[0])

    token_scores, previous_scores = dict.fromkeys(seeds, 1), None
    while token_scores != previous_scores:
        pattern_scores = {
            name: sum(token_scores.get(token, 0) for token in tokens)
            / (len(tokens) + 1)
            for name, tokens in tokens_by_pattern.items()
        }
        accepted_patterns = {
            pattern: round(score, 6)
            for pattern, score in pattern_scores.items()
            if round(score, 6) >= min_confidence
        }
        previous_scores, token_scores, spans = token_scores, dict.fromkeys(seeds, 1), []
        for token in (
            set().union(*map(tokens_by_pattern.get, accepted_patterns)) - seeds
        ):
            confidence = round(
                1
                - math.prod(
                    1 - score
                    for pattern, score in accepted_patterns.items()
                    if token in tokens_by_pattern[pattern]
                ),
                6,
            )
            positions = [
                position
                for position, patterns in mentions[token]
                if accepted_patterns.keys() & patterns
            ]
            if len(positions) / len(mentions[token]) >= min_match_ratio:
                token_scores[token], positions = confidence, [
                    position for position, _ in mentions[token]
                ]
            spans += [(*position, confidence) for position in positions]
    return spans


def assert_same_scores(actual, expected):
    assert {span[:3]: span[3] for span in actual} == pytest.approx(
        {span[:3]: span[3] for span in expected}, abs=1e-5
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_bootstrap_discovers_arbitrary_tokens_over_two_iterations(request, session):
    handles = ["maria.lopez", "ml_7", "Zoë", "q", *(f"handle_{n}" for n in range(8))]
    texts = [f"please write to person{n}@mail.example soon" for n in range(80)]
    texts += [f"Please write to {handle} soon" for handle in [*handles, "me"]] + [
        "it is me"
    ] * 30
    # This pattern matches no seed, so it can only be learned from the newly discovered handles.
    texts += [f"posted by {handle} today" for handle in [*handles, "stranger_7"]] + [
        "ask stranger_7"
    ]
    texts += [f"order number item_{n} shipped" for n in range(20)]
    texts += [f"order number buyer{n}@mail.example shipped" for n in range(9)]

    spans = collect_context_spans(
        documents(request.getfixturevalue(session), enumerate(texts))
    )
    assert sorted(texts[n][start:end] for n, start, end, _ in spans) == sorted(
        [*handles, "stranger_7"] * 2 + ["me"]
    )
    assert_same_scores(spans, reference_bootstrap(texts))


def test_bootstrap_iterates_until_scores_converge(spark):
    def make_token(iteration, n):
        return f"user{iteration}x{n}" if iteration else f"seed{n}@mail.example"

    texts = [
        f"step{step} {make_token(step + offset, n)}"
        for step in range(6)
        for offset in (0, 1)
        for n in range(5)
    ]
    spans = collect_context_spans(
        documents(spark, enumerate(texts)), min_confidence=0.25
    )
    assert {n for n, *_ in spans} == set(range(5, 60))
    assert_same_scores(spans, reference_bootstrap(texts, min_confidence=0.25))


def test_context_span_offsets_with_duplicate_rows_and_long_prefixes(spark):
    prefix = "😀 " + "contact" * 20 + " :\n\t"
    text = "".join(f"{prefix}ann{n % 2}; " for n in range(3000)) + " " * 100_000
    rows = [(n, f"{prefix}+1 (555) 010-{n:04d}") for n in range(40)] + [
        (None, text)
    ] * 2
    expected = [(None, *match.span()) for match in re.finditer("ann.", text)] * 2
    assert_equal_unordered(
        (span[:3] for span in collect_context_spans(documents(spark, rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_counts_and_hashes_base_spans(spark, data_dir):
    def summarize_spans(spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    expected = [
        (doc_id, *summarize_spans(reference_base_spans(text or "")))
        for doc_id, text in read_rows(data_dir)
    ]
    assert_equal_unordered(
        (row[:6] for row in jobs.report_personal_data(spark, data_dir).collect()),
        expected,
    )
