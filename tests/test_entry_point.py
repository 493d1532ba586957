"""Test the CLI and database-backed postings."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from shapegrid import cli
from shapegrid.index.stages import BUILD, OPTIMIZE, SEARCH, run_stages
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators import voting
from shapegrid.operators.sketching import build_postings
from shapegrid.sources.result_lines import parse_results, read_result_lines
from tests.frames import make_queries_df, rows, make_series_df, walks

POINTS = walks(80, length=20)


@pytest.fixture
def inputs(tmp_path):
    for name, ids in {
        "first.csv": range(50),
        "more.txt": range(40, 80),
        "queries.csv": range(45, 55),
    }.items():
        (tmp_path / name).write_text(
            "".join(f"{n},{','.join(map(str, POINTS[n]))}\n" for n in ids)
        )
    return tmp_path


def test_cli_selects_stages_from_options_and_index_state(spark, inputs, capsys):
    def run_cli(*args: str) -> dict:
        cli.main(["--index", f"{inputs}/index", *args])
        return json.loads(capsys.readouterr().out)

    build_report = run_cli("--series", f"{inputs}/first.csv", "--grid-size", "4")
    assert (list(build_report["seconds"]), build_report["indexed_series"]) == (
        [BUILD, OPTIMIZE],
        50,
    )
    append_report = run_cli("--series", f"{inputs}/more.txt", "--force-build")
    assert (list(append_report["seconds"]), append_report["indexed_series"]) == (
        [BUILD],
        80,
    )

    search_args = ["--queries", f"{inputs}/queries.csv", "--threshold", "1"]
    search_report = run_cli(
        *search_args, "--results", f"{inputs}/results", "--result-format", "parquet"
    )
    assert (list(search_report["seconds"]), search_report["result_rows"]) == (
        [SEARCH],
        10,
    )
    assert (
        spark.read.parquet(search_report["result_folder"])
        .where("query_id = series_id")
        .count()
        == 10
    )
    assert run_cli(*search_args, "--stats-only")["statistics"] == {
        "queries": 10,
        "answered_queries": 10,
        "candidate_pairs": 10,
        "most_candidates": 1,
    }
    with pytest.raises(ValueError, match="grid_size=4"):
        run_cli(*search_args, "--stats-only", "--grid-size", "8")


def test_search_scores_candidates_against_external_collection(spark, inputs):
    (inputs / "now.csv").write_text(
        "".join(f"{n},{','.join(map(str, POINTS[46]))}\n" for n in (45, 46, 52))
    )
    cli.main(["--index", f"{inputs}/index", "--series", f"{inputs}/first.csv"])
    index_paths = sorted((inputs / "index").rglob("*"))
    search_args = f"--queries {inputs}/queries.csv --threshold 1 --collection {inputs}/now.csv --results {inputs}/results"
    cli.main(["--index", f"{inputs}/index", *search_args.split()])
    matches = parse_results(read_result_lines(spark, f"{inputs}/results")).where(
        "rank > 0"
    )
    assert rows(matches.selectExpr("query_id", "series_id", "distance > 0")) == [
        (45, 45, True),
        (46, 46, False),
    ]
    assert sorted((inputs / "index").rglob("*")) == index_paths


@pytest.mark.parametrize(
    "arguments",
    [
        "--threshold 1.5",
        "--grid-dim 4",
        "-k 0",
        "--sample-fraction 0",
        "--queries q.csv --threshold 0.2",
        "--collection c.csv",
    ],
)
def test_invalid_options_write_nothing(inputs, arguments):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "--index",
                f"{inputs}/index",
                "--series",
                f"{inputs}/first.csv",
                *arguments.split(),
            ]
        )
    assert not (inputs / "index").exists()


def test_password_is_passed_to_shards_but_omitted_from_repr(monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, "not-a-real-password")
    options = cli.parse_options(
        [
            "--index",
            "i",
            "--jdbc-url",
            "jdbc:a",
            "--jdbc-url",
            "jdbc:b",
            "--jdbc-user",
            "me",
        ]
    )
    assert options.shards.properties == {
        "user": "me",
        "password": "not-a-real-password",
    }
    assert "not-a-real-password" not in repr(options)


def test_num_partitions_option_sets_output_file_count(spark, inputs):
    session = spark.newSession()
    args = [
        "--index",
        f"{inputs}/index",
        "--series",
        f"{inputs}/first.csv",
        "--num-partitions",
        "3",
    ]
    run_stages(session, cli.parse_options(args))
    assert len(list(inputs.glob("index/data/*-series-*/*/*.parquet"))) == 3
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )


def test_duplicate_postings_count_as_one_vote(spark):
    model = GridModel.unfitted(GridSpec(20, cell_width=4))
    postings = build_postings(make_series_df(spark, POINTS), model)
    queries = make_queries_df(spark, POINTS[:5])
    assert rows(
        voting.candidates(postings.union(postings), queries, model, 0.2)
    ) == rows(voting.candidates(postings, queries, model, 0.2))
