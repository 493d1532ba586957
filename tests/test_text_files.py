"""Tests for reading series from text and writing results as text. The malformed lines are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shapegrid.plans import files, searching_sql
from shapegrid.sources.readers import infer_format
from shapegrid.sources.result_lines import format_float, format_floats
from shapegrid.sources.store import Store
from shapegrid.sources.text import parse_lines, read_text, write_lines, write_text
from tests.frames import rows, make_series_df, walks
from tests.sql_check import is_close, run_sql

NAN, INF = float("nan"), float("inf")

WELL_FORMED = {
    "1,2,3,,": (1, [2.0, 3.0]),
    "7": (7, []),
    "8,,,": (8, []),
    "+007, .5 ,\t5.,-1E2,+2e-0": (7, [0.5, 5.0, -100.0, 2.0]),
    "-9223372036854775808,NaN,-NaN,+Infinity,-Infinity,1e60,1e-60": (
        -(2**63),
        [NAN, NAN, INF, -INF, INF, 0.0],
    ),
    "0000000000000000000000003,1.00000005960464477539062500001": (3, [1 + 2**-23]),
    "4," + "1," * 50_000: (4, [1.0] * 50_000),
}
MALFORMED = [
    "",
    ",",
    "id,v1",
    "1,2,,3",
    " 1,2",
    "1 ,2",
    "1.0,2",
    "9223372036854775808,1",
    "1,nan",
    "1,inf",
    "1,2, ",
]
MALFORMED += [
    "1,2f",
    "1,0x1p3",
    "1,.",
    "1,1e",
    "1,−2",
    "1,٣",
    "1;2",
    "1, 2",
    "1,2 ",
    '1,"2"',
    "1,- 2",
]


def parse(spark, lines: list[str], **options) -> dict:
    parsed_df = parse_lines(spark.createDataFrame(zip(lines), "line string"), **options)
    return {
        row.line: (row.series_id, row.points, row.bad_line)
        for row in parsed_df.collect()
    }


def test_parses_well_formed_lines(spark):
    parsed = parse(spark, list(WELL_FORMED))
    assert [
        line
        for line, expected in WELL_FORMED.items()
        if not is_close(parsed[line], (*expected, None))
    ] == []


def test_malformed_lines_are_kept_unchanged(spark):
    assert parse(spark, MALFORMED) == {line: (None, None, line) for line in MALFORMED}


def test_strict_mode_raises_on_malformed_line(spark):
    assert parse(spark, ["1,2"], strict=True) == {"1,2": (1, [2.0], None)}
    with pytest.raises(Exception, match="malformed series line: 1,x"):
        parse(spark, ["1,2", "1,x"], strict=True)


def test_first_col_sets_first_value_field(spark):
    assert [
        points
        for _, points, _ in parse(spark, ["1,pump,,4,5", "2,fan"], first_col=3).values()
    ] == [[4, 5], []]
    assert parse(spark, ["1,2"], first_col=0)["1,2"][1] == [1, 2]


def test_series_round_trip_through_text(spark, tmp_path):
    series_df = make_series_df(spark, walks(20) * np.logspace(-12, 12, 20)[:, None])
    write_text(series_df, f"{tmp_path}/series.csv")
    assert rows(
        read_text(spark, f"{tmp_path}/series.csv").select("series_id", "points")
    ) == rows(series_df)


def test_write_lines_preserves_file_names_and_all_lines(spark, tmp_path):
    lines = [(".µ 1.csv", 1, "\ufeff1,2"), (".µ 1.csv", 2, ""), ("part-7.txt", 1, "x")]
    write_lines(
        spark.createDataFrame(lines, "file_name string, line_no bigint, line string"),
        f"{tmp_path}/files",
    )
    result_df = read_text(spark, f"{tmp_path}/files").select("file_name", "bad_line")
    assert sorted(result_df.collect()) == sorted(
        (name, line) for name, _, line in lines
    )


def test_read_text_preserves_plain_file_name(spark, tmp_path):
    (tmp_path / "a b+c%41.csv").write_bytes(b"1,2\r\n3,4")
    assert rows(read_text(spark, str(tmp_path))) == [
        ("a b+c%41.csv", 1, [2], None),
        ("a b+c%41.csv", 3, [4], None),
    ]


def test_infers_format_from_file_extension():
    assert list(map(infer_format, ["a.txt", "a.csv/", "a.parquet", "a.obj", "a"])) == [
        "text",
        "text",
        "parquet",
        "object",
        "object",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "0.0",
        "-0.0",
        "0.001",
        "9.999999E-4",
        "1.5E-4",
        "9999999.0",
        "1.0E7",
        "3.355445E7",
        "NaN",
        "-Infinity",
        "100.0",
    ],
)
def test_format_float_uses_jvm_style(text):
    assert format_float(np.float32(text)) == text


@given(st.lists(st.floats(width=32) | st.floats(-4096, 4096, width=32)))
def test_vectorized_float_formatting_matches_scalar(values):
    assert format_floats(pa.array(values, pa.float32())).to_pylist() == list(
        map(format_float, np.float32(values))
    )


@given(st.floats(width=32, allow_nan=False))
def test_format_float_round_trips(value):
    assert np.float32(format_float(np.float32(value))) == np.float32(value)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_result_lines_match_nested_results_and_rerun_overwrites(
    request, spark, tables, tmp_path
):
    def fmt_entry(key: int, points: list[float], payload: str) -> str:
        return f"(({key},[{','.join(format_float(np.float32(point)) for point in points)}]),{payload})"

    def fmt_line(row: dict) -> str:
        matches = [
            fmt_entry(
                m["series_id"], m["points"], format_float(np.float32(m["distance"]))
            )
            for m in row["matches"]
        ]
        return fmt_entry(row["query_id"], row["query_points"], f"[{','.join(matches)}]")

    input_dir = request.getfixturevalue(tables)
    expected = sorted(
        (row["query_id"], fmt_line(row))
        for row in run_sql(searching_sql.NESTED_RESULTS, input_dir).to_pylist()
    )
    for _ in range(2):
        assert (
            sorted(files.write_results_text(spark, input_dir, str(tmp_path)).collect())
            == expected
        )
    reasons = {
        row.reason
        for row in Store(spark, f"{tmp_path}/results")
        .read("rejected_queries")
        .collect()
    }
    assert reasons == {"missing", "wrong_length", "null_point"}


@pytest.mark.parametrize("job", [files.write_results_text, files.text_files_search])
def test_direct_read_of_results_dir_returns_only_latest_run(
    spark, data_dir, odd_dir, tmp_path, job
):
    lines_by_run = []
    for input_dir in (data_dir, odd_dir):
        query_ids = {
            row.query_id for row in job(spark, input_dir, str(tmp_path)).collect()
        }
        lines_by_run.append(
            [row.value for row in spark.read.text(f"{tmp_path}/results").collect()]
        )
        assert sorted(
            int(line[2:].partition(",")[0]) for line in lines_by_run[-1]
        ) == sorted(query_ids)
    assert not set(lines_by_run[0]) & set(lines_by_run[1])
