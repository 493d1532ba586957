from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shapegrid.llm import exact_dedup, jobs, jobs_sql
from shapegrid.llm.exact_dedup import (
    normalize_case_and_whitespace,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.sql_check import assert_same_rows, run_sql


def reference_exact_dedup(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, text, keep_id, len(ids), n == ids.index(keep_id))
            for n, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    ("keep", "choose", "session"),
    [("smallest", min, "spark"), ("largest", max, "cramped")],
)
def test_duplicate_groups_match_reference_on_skewed_data(
    request, keep, choose, session
):
    header = generate_text(1)
    rows = (
        [(n, "hot" if n % 3 == 0 else f"{header} {n % 70}") for n in range(300)]
        + make_edge_case_rows()
        + [(0, "hot")]
    )
    marked_df = mark_exact_duplicates(
        documents(request.getfixturevalue(session), rows), keep=keep
    )
    assert_equal_unordered(marked_df.collect(), reference_exact_dedup(rows, choose))


@pytest.mark.parametrize("shared_id", [7, None])
def test_duplicates_with_same_id_are_distributed_across_partitions(spark, shared_id):
    rows = [(shared_id, "hot")] * 600 + [(n, generate_text(n, 5)) for n in range(600)]
    marked_rows = (
        mark_exact_duplicates(documents(spark, rows))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_equal_unordered(
        [row[:-1] for row in marked_rows], reference_exact_dedup(rows, min)
    )
    assert (
        max(Counter(row.task for row in marked_rows if row.text == "hot").values())
        < 400
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    class CollidingHashFunctions:
        def __getattr__(self, name):
            return (
                (lambda column: F.length(column).cast("long"))
                if name == "xxhash64"
                else getattr(F, name)
            )

    monkeypatch.setattr(exact_dedup, "F", CollidingHashFunctions())
    rows = [(n, "x" * 50 + str(n % 7)) for n in range(40)]
    assert_equal_unordered(
        mark_exact_duplicates(documents(spark, rows)).collect(),
        reference_exact_dedup(rows, min),
    )


def test_deduplicates_on_normalized_text(spark):
    docs = documents(spark, [(1, "Two  Words\n"), (2, "two words"), (3, "twowords")])
    marked_rows = mark_exact_duplicates(docs, normalize_case_and_whitespace).collect()
    assert {row.doc_id: row.keep_id for row in marked_rows} == {1: 1, 2: 1, 3: 3}


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_sql_with_one_range_shuffle_and_no_python_udfs(spark, data_dir):
    result = jobs.report_exact_duplicates(spark, data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
        and "Python" not in plan
    )
    assert_same_rows(result.toArrow(), run_sql(jobs_sql.EXACT_DUPLICATES_SQL, data_dir))
