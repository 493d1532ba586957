from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shapegrid.llm import jobs, jobs_sql
from shapegrid.llm.line_dedup import BOILERPLATE_RATIO, strip_boilerplate
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    read_rows,
)
from tests.plans import create_non_adaptive_session, operators
from tests.sql_check import assert_same_rows, run_sql


def reference_line_dedup(rows, ratio, keep_first=False):
    pages_by_host = defaultdict(dict)
    pages_by_line = defaultdict(list)
    for _, text, _, host in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        pages_by_host[host].setdefault(text or "")
    for host, texts in pages_by_host.items():
        for text in texts:
            for line in {line.strip(" \t\r") for line in text.split("\n")} - {""}:
                pages_by_line[host, line].append(text)

    def should_keep_line(line, text, host):
        matching_pages = pages_by_line[host, line.strip(" \t\r")]
        return (len(matching_pages) - 1) / len(pages_by_host[host]) <= ratio or (
            keep_first and matching_pages[0] == text
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep_line(line, text, host)
            ),
        )
        for doc_id, text, _, host in rows
    ]


def test_boilerplate_ratio_is_computed_per_host(spark):
    above_ratio = [
        (n, f"menu\nsmall {n}\n\n  menu \r" if n < 3 else f"small {n}", None, "small")
        for n in range(4)
    ]
    at_ratio = [
        (10 + n, f"menu\nlarge {n}" if n < 3 else f"large {n}", None, "large")
        for n in range(5)
    ]
    single_page = [(20, "menu\nmenu\nmenu", None, "alone")]
    two_pages = [(30, "menu\none", None, "pair"), (31, "menu\ntwo", None, "pair")]
    docs = documents(spark, above_ratio + at_ratio + single_page + two_pages)
    stripped_df = strip_boilerplate(docs, ratio=0.4, dropped_as="gone")
    assert stripped_df.columns == [*docs.columns, "gone"]

    rows_by_id = {row.doc_id: row for row in stripped_df.collect()}
    assert [(rows_by_id[n].text, rows_by_id[n].gone) for n in (0, 3)] == [
        ("small 0\n", [0, 3]),
        ("small 3", []),
    ]
    assert all(
        rows_by_id[doc_id].text == text for doc_id, text, *_ in at_ratio + single_page
    )
    assert (rows_by_id[30].text, rows_by_id[31].text) == ("one", "two")
    assert [rows_by_id[0][name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_host_can_be_parsed_from_url(spark):
    rows = [
        (n, f"footer\npage {n}", None, f"https://{host}.example/{n}")
        for n, host in enumerate("aaabc")
    ]
    stripped_df = strip_boilerplate(
        documents(spark, rows), F.try_parse_url("source", F.lit("HOST"))
    )
    assert [
        row.doc_id
        for row in stripped_df.orderBy("doc_id").collect()
        if "footer" in row.text
    ] == [3, 4]


def test_preserves_edge_cases_and_duplicates_and_salts_skewed_host(cramped):
    skewed_rows = [(n, f"banner {n % 4}\nbody {n}", None, "hot") for n in range(200)]
    boilerplate_rows = [
        (300 + n, "only boilerplate" + " " * n, None, f"site {n % 3}") for n in range(9)
    ]
    duplicate_rows = [
        (400 + n, "a text\nwith copies", None, "mirror") for n in range(9)
    ]
    stripped_df = strip_boilerplate(
        documents(
            cramped,
            skewed_rows + boilerplate_rows + duplicate_rows + make_edge_case_rows(),
        ),
        ratio=0.2,
    )
    expected = [(n, f"body {n}") for n in range(200)] + [
        (300 + n, "") for n in range(9)
    ]
    assert_equal_unordered(
        stripped_df.select("doc_id", "text").collect(),
        expected + [row[:2] for row in duplicate_rows] + make_edge_case_rows(),
    )


@pytest.mark.parametrize(
    ("session", "keep_first"), [("spark", False), ("spark", True), ("cramped", True)]
)
def test_matches_reference_across_host_sizes(request, session, keep_first):
    rng = random.Random(0)

    def generate_page():
        return "\n".join(
            f"line {int(rng.paretovariate(0.4))}{rng.choice(['', ' ', chr(10)])}"
            for _ in range(4)
        )

    rows = [
        (n, generate_page(), None, f"host {int(rng.paretovariate(0.7))}")
        for n in range(600)
    ]
    rows += [(1000 + n, *row[1:]) for n, row in enumerate(rows[:50])] + [
        (2000, None, None, "host 1")
    ]
    stripped_df = strip_boilerplate(
        documents(request.getfixturevalue(session), rows),
        ratio=0.05,
        keep_first=keep_first,
    )
    assert_equal_unordered(
        stripped_df.select("doc_id", "text").collect(),
        reference_line_dedup(rows, 0.05, keep_first),
    )


def test_strips_long_boilerplate_pages_without_shuffle(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(60_000))
    stripped_df = strip_boilerplate(
        documents(
            create_non_adaptive_session(spark),
            [(n, f"{boilerplate}\npage {n}") for n in range(2)],
        )
    )
    assert sorted(row.text for row in stripped_df.collect()) == ["page 0", "page 1"]
    assert "Exchange" not in [node.nodeName() for node in operators(stripped_df)]


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(documents(spark, [])).collect() == []


def test_job_matches_sql_and_reference(spark, data_dir):
    result = jobs.report_boilerplate_removal(spark, data_dir).toArrow()
    assert any(result["n_dropped"].to_pylist())
    assert_same_rows(result, run_sql(jobs_sql.BOILERPLATE_REMOVAL_SQL, data_dir))
    expected = reference_line_dedup(
        read_rows(data_dir, columns=["doc_id", "text", "lang", "source"]),
        BOILERPLATE_RATIO,
    )
    assert_equal_unordered(
        zip(result["doc_id"].to_pylist(), result["text"].to_pylist(), strict=True),
        expected,
    )
