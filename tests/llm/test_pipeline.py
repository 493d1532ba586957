"""The corpus in this file, including its duplicates and leaked benchmark item, is synthetic test data."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shapegrid.llm import jobs
from shapegrid.llm.corpus import spread
from shapegrid.runtime import create_local_df, write_and_read
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.plans import create_non_adaptive_session, find_shuffles

ITEM = generate_text(7000, 30)
ORIGINAL = generate_text(7001, 3000)
CLEAN_ROWS = [(n, generate_text(2000 + n), "aa", f"site {n % 2}") for n in range(10)]
CLEAN_ROWS += [
    (10 + n, generate_text(n, 60, "sch ung ber zt äu ich"), "bb", None)
    for n in range(10)
]
ROWS = [
    (n, f"kalo mine suta\n{text}" if n < 10 else text, *rest)
    for n, text, *rest in CLEAN_ROWS
] + [
    (30, "1234 5678", "aa", "site 0"),
    (31, ORIGINAL, "aa", "site 0"),
    (32, f"{ORIGINAL} kalo", "aa", "site 1"),
    (33, f"{generate_text(7002)} {ITEM.replace('a', 'o', 3)}", "aa", "site 1"),
    (34, generate_text(7003, 60, "今 天 气 很 好"), None, "site 1"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    create_local_df(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_tokenizes_only_cleaned_documents(spark, folder):
    expected = jobs.tokenize(
        documents(spark, [*ROWS[:2], *CLEAN_ROWS[2:], (31, ORIGINAL)])
    )
    assert_equal_unordered(
        corpus_pipeline.run(spark, folder).collect(), expected.collect()
    )


def test_each_stage_handles_edge_cases_and_preserves_columns(spark, folder):
    docs = documents(spark, ROWS + make_edge_case_rows())
    columns, rows_by_stage = docs.columns, {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_and_read(stage_fn(spark, docs, folder))
        rows_by_stage[name] = docs.collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()}

    assert (
        not {30, 34, 9000, 9001, 9002} & set(ids["language_id"])
        and ids["language_id"].count(9010) == 2
    )
    assert_equal_unordered(zip(ids["line_dedup"]), zip(ids["language_id"]))
    assert {
        row.doc_id
        for row in rows_by_stage["line_dedup"]
        if "kalo mine suta" in row.text
    } == {0, 1}
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["line_dedup"])
    assert [
        ids["simhash_near_dedup"].count(n) for n in (31, 32, 33, 9003, 9010, 9011, None)
    ] == [1, 0, 1, 1, 1, 2, 1]
    assert set(ids["simhash_near_dedup"]) - set(ids["benchmark_decontamination"]) == {
        33
    }
    assert all(
        row["key"] == "key" for row in rows_by_stage["benchmark_decontamination"]
    )
    assert_equal_unordered(zip(ids["bpe"]), zip(ids["benchmark_decontamination"]))


def test_keeps_one_intact_document_from_exact_duplicates_and_host_dominating_cluster(
    spark, tmp_path
):
    duplicate_text, shared_body = (
        "\n".join(generate_text(seed + line, 12) for line in range(40))
        for seed in (8000, 8100)
    )
    rows = [(n, generate_text(n)) for n in range(37)] + [
        (50 + n, duplicate_text) for n in range(3)
    ]
    rows += [
        (60 + n, f"{shared_body}\n{generate_text(8200 + n // 2, 3)}") for n in range(20)
    ]
    docs = documents(spark, [(*row, "aa", "site") for row in rows])
    input_dir = write_tables(
        tmp_path,
        documents=docs,
        benchmark=create_local_df(spark, [], "item_id bigint, text string"),
    )
    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, input_dir).collect()
    }
    intact_rows = jobs.tokenize(docs.where("doc_id <= 50 OR doc_id = 60")).collect()
    assert all(encoded.pop(row.doc_id) == row for row in intact_rows)
    assert not {51, 52, 61} & set(encoded) and all(
        row.n_tokens < 20 for row in encoded.values()
    )


def test_language_filter_warns_and_keeps_unlabelled_corpus(spark, folder, caplog):
    docs = documents(spark, make_edge_case_rows())
    assert_equal_unordered(
        corpus_pipeline.filter_language(spark, docs, folder).collect(), docs.collect()
    )
    assert "no document has a language label" in caplog.text


def test_downstream_stages_handle_null_and_empty_text(spark, folder):
    rows = make_edge_case_rows()
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(name):
        return stages[name](spark, documents(spark, rows), folder)

    for name in ("line_dedup", "benchmark_decontamination"):
        assert_equal_unordered(run_stage(name).select("doc_id", "text").collect(), rows)
    deduplicated_rows = [rows[n] for n in (0, 3, 4, 5, 7, 8, 9)]
    assert_equal_unordered(
        run_stage("simhash_near_dedup").select("doc_id", "text").collect(),
        deduplicated_rows,
    )
    tokenized = run_stage("bpe").selectExpr("doc_id", "n_tokens > 0").collect()
    assert_equal_unordered(
        tokenized, [(doc_id, bool(text and text.strip())) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    "name", ["line_dedup", "simhash_near_dedup", "benchmark_decontamination"]
)
def test_stage_filters_without_shuffling_text(spark, folder, name):
    session = create_non_adaptive_session(spark)
    result = dict(corpus_pipeline.STAGES)[name](
        session, jobs.read_table(session, folder), folder
    )
    assert not find_shuffles(result, "text:string")


def test_each_stage_accepts_empty_input(spark, folder):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert stage_fn(spark, documents(spark, []), folder).collect() == []


def test_spread_repartitions_only_underpartitioned_tables(spark):
    parallelism = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 1000, 1, 1).toDF("doc_id")
    repartitioned_df = spread(write_and_read(docs))
    assert (
        2 * len(repartitioned_df.inputFiles()) >= parallelism
        and sorted(repartitioned_df.collect()) == docs.collect()
    )
    assert spread(repartitioned_df) is repartitioned_df
