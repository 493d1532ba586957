"""All credentials in this file are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from shapegrid.llm import jobs
from shapegrid.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    read_rows,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_base_spans(text):
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_spans_match_reference_regexes(cramped):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7Z2M9X",
        "0a1b2c3d",
    ]
    parts += ["😀", "\n", "x_-."]
    rng = random.Random(0)
    rows = [
        (
            n,
            "".join(
                rng.choices(parts, [3, 3, 3, 1, 6, 3, 2, 2, 4, 9, 9, 1, 1, 2], k=60)
            ),
        )
        for n in range(300)
    ]
    rows += [*make_edge_case_rows(), rows[0], (None, rows[1][1]), (500, "f" * 100_000)]
    result = scan_secrets(documents(cramped, rows)).collect()
    spans = [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind != "opaque"))
        for row in result
    ]
    assert {span[0] for _, doc_spans in spans for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_equal_unordered(
        spans, [(doc_id, reference_base_spans(text or "")) for doc_id, text in rows]
    )


def test_ownership_separates_examples_from_live_credentials(spark):
    repos_by_text = {
        "token=Zk3pQ8vLx2Wm": ["a/1", "a/2", "a/2", "a/3"],
        "token=Hq7Tn4Bc9Yd1": ["a/1", "b/1", "c/1"],
        "token=Mv5Rj8Kd2Fs6": ["a/1", "b/1"],
        "token=Wp4Gx7Nb3Lc8": ["a/1", "a/2", "b/1", "b/2"],
        "token=your-token-here": ["a/1"],
        "see q8Zr2Lk9Xw4Tb7Nc1Vm5Hd3 there": ["a/1", "a/2"],
        "see j6Pf3Ys8Qe2Ua9Gi4Ko7Rz1 there": ["a/1", "b/1", "c/1"],
        "see src/main/AbstractFactoryBean2Impl there": ["a/1"],
    }
    cases = [
        (text, *reversed(repo.split("/")))
        for text, repos in repos_by_text.items()
        for repo in repos
    ]
    docs = documents(spark, [(n, *case) for n, case in enumerate(cases)])
    result = scan_secrets(
        docs, repository="lang", owner="source", example_repositories=4
    ).collect()
    classifications = {
        cases[row.doc_id][0]: [(span.kind, *span[3:]) for span in row.spans]
        for row in result
    }
    assert [classifications[text] for text in repos_by_text] == [
        [("assign", "live", 3, 1)],
        [("assign", "example", 3, 3)],
        [("assign", "shared", 2, 2)],
        [("assign", "example", 4, 2)],
        [("assign", "placeholder", 1, 1)],
        [("opaque", "live", 2, 1)],
        [],
        [],
    ]


def test_counts_distinct_repositories_and_owners(cramped):
    rng = random.Random(1)
    repos_by_secret = defaultdict(set)
    rows = []
    for doc_id in range(500):
        secret = hashlib.sha256(b"%d" % rng.paretovariate(0.5)).hexdigest()[:15]
        repository, owner = (rng.choice([None, *names]) for names in ("123456", "abc"))
        rows.append((doc_id, f"token={secret} " * rng.randint(1, 2), repository, owner))
        repos_by_secret[secret].add((owner, repository))
    expected = [
        (
            doc_id,
            len(repos_by_secret[secret]),
            len({owner for owner, _ in repos_by_secret[secret]}),
        )
        for doc_id, text, *_ in rows
        for _, secret in ASSIGNMENT_PATTERN.findall(text)
    ]
    result = scan_secrets(
        documents(cramped, rows), repository="lang", owner="source"
    ).collect()
    assert_equal_unordered(
        [(n, span.repositories, span.owners) for n, spans in result for span in spans],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_report_contains_base_span_counts_and_digest(spark, data_dir):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    expected = [
        (doc_id, *summarize_spans(reference_base_spans(text or "")))
        for doc_id, text in read_rows(data_dir)
    ]
    assert_equal_unordered(
        (row[:5] for row in jobs.report_secrets(spark, data_dir).collect()), expected
    )
