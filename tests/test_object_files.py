"""Tests for reading Spark object files. The corrupt and malicious records used here are synthetic."""

from __future__ import annotations

import struct
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shapegrid.index.building import build_index
from shapegrid.index.stored import GridIndex
from shapegrid.model import GridSpec
from shapegrid.plans import files
from shapegrid.sources import objectfile
from shapegrid.sources.java_records import CorruptRecordError, decode_record
from shapegrid.sources.readers import read_series
from shapegrid.sources.store import Store
from shapegrid.sources.text import write_text
from tests.brute_force import read_rows
from tests.frames import rows
from tests.odd_tables import serialize_java_record

RECORD = serialize_java_record([(1, [1.0, 2.0]), (-(2**63), [])])


def make_jvm_pair(spark, series_id: int, points: list[float]):
    array = spark.sparkContext._gateway.new_array(spark._jvm.float, len(points))
    spark._jvm.java.nio.ByteBuffer.wrap(
        struct.pack(f">{len(points)}f", *points)
    ).asFloatBuffer().get(array)
    return spark._jvm.scala.Tuple2(series_id, array)


def decode_with_jvm(spark, payload: bytes) -> list[tuple]:
    """Deserialize a record's pairs on the JVM, patching in the running Scala version's Tuple2 serialVersionUID."""
    jvm = spark._jvm
    serial_uid = jvm.java.io.ObjectStreamClass.lookup(
        jvm.Class.forName("scala.Tuple2")
    ).getSerialVersionUID()
    prefix, class_name, suffix = payload.partition(b"\x0cscala.Tuple2")
    try:
        stream = jvm.java.io.ByteArrayInputStream(
            prefix + class_name + struct.pack(">q", serial_uid) + suffix[8:]
        )
        pairs = list(jvm.java.io.ObjectInputStream(stream).readObject())
    except Exception:
        return []
    if any(pair._2().getClass().getName() != "[F" for pair in pairs):
        return []
    return [(pair._1(), jvm.java.util.Arrays.toString(pair._2())) for pair in pairs]


def test_reads_object_file_written_by_spark(spark, tmp_path):
    base_id = 2**40
    pairs = [
        make_jvm_pair(spark, base_id + n, [n, 0.5, float("inf")]) for n in range(25)
    ]
    pairs[1] = spark._jvm.scala.Tuple2(base_id + 1, pairs[0]._2())
    pairs[3] = pairs[2]
    spark._jsc.parallelize(pairs, 2).saveAsObjectFile(f"{tmp_path}/walks")
    expected = [
        ("walks", base_id + n, [n, 0.5, float("inf")]) for n in (0, 2, 2, *range(4, 25))
    ]
    actual_df = read_series(spark, f"{tmp_path}/walks").select(
        "file_name", "series_id", "points"
    )
    assert sorted(actual_df.collect()) == sorted(
        [*expected, ("walks", base_id + 1, expected[0][2])]
    )


def test_rejects_record_truncated_at_any_offset():
    assert decode_record(RECORD) == [(1, struct.pack(">2f", 1, 2)), (-(2**63), b"")]
    for end in range(len(RECORD)):
        with pytest.raises(
            CorruptRecordError, match="cut_short" if end else "empty_record"
        ):
            decode_record(RECORD[:end])


@pytest.mark.parametrize(
    "payload",
    [
        serialize_java_record([(1, [1.0])], element="D"),
        RECORD.replace(b"java.lang.Long", b"evil.pkg.Class"),
        RECORD + b"p",
        serialize_java_record([])[:-4] + struct.pack(">i", 1) + b"p",
        serialize_java_record([])[:-4]
        + struct.pack(">i", 1)
        + b"q"
        + struct.pack(">i", 0x7E0001),
        serialize_java_record([])[:-4] + struct.pack(">i", -1),
    ],
)
def test_rejects_unexpected_content(payload):
    with pytest.raises(CorruptRecordError, match="unexpected_content"):
        decode_record(payload)


@given(st.integers(0, len(RECORD) - 1), st.binary(min_size=1, max_size=4))
def test_random_corruption_raises_only_corrupt_record_error(offset, noise):
    try:
        assert (
            len(decode_record(RECORD[:offset] + noise + RECORD[offset + len(noise) :]))
            == 2
        )
    except CorruptRecordError as error:
        assert str(error) in ("cut_short", "unexpected_content")


def test_decoding_archived_records_matches_java_deserialization(spark, data_dir):
    records = read_rows(data_dir, "series_blobs")
    expected = [
        (record["file_name"], *pair)
        for record in records
        for pair in decode_with_jvm(spark, record["payload"])
    ]
    actual_df = files.read_series_objectfile(spark, data_dir).selectExpr(
        "file_name", "series_id", "string(points)"
    )
    assert len(expected) > 300 and sorted(actual_df.collect()) == sorted(expected)


def test_records_round_trip_through_multiple_part_files(spark, odd_dir, tmp_path):
    records_df = spark.read.parquet(f"{odd_dir}/series_blobs.parquet")
    pattern = objectfile.write_records(records_df, f"{tmp_path}/files", run_records=3)
    assert len(list(tmp_path.glob("files/*.obj/part-*"))) > 5
    assert rows(objectfile.read_records(spark, pattern)) == rows(
        records_df.drop("record_no")
    )


def test_large_part_file_is_written_without_python_and_read_in_splits(spark, tmp_path):
    payload_expr = "unhex(repeat(md5(string(id)), int(id % 40))) AS payload"
    records_df = spark.range(3000).selectExpr(
        "'a b%.obj' AS file_name", "id AS record_no", payload_expr
    )
    with mock.patch.object(
        type(records_df),
        "rdd",
        property(lambda _: pytest.fail("rows went through Python")),
    ):
        pattern = objectfile.write_records(records_df, f"{tmp_path}/files")
    actual_df = objectfile.read_records(spark, pattern)
    assert (
        len(list(tmp_path.glob("files/*/part-*")))
        == 1
        < actual_df.selectExpr("spark_partition_id()").distinct().count()
    )
    assert rows(actual_df) == rows(records_df.drop("record_no"))


def test_empty_input_returns_no_series(spark, odd_dir, tmp_path):
    path = objectfile.write_records(
        spark.read.parquet(f"{odd_dir}/series_blobs.parquet").limit(0), str(tmp_path)
    )
    assert objectfile.read_objectfile(spark, path).count() == 0


def test_corrupt_records_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    files.read_series_objectfile(spark, odd_dir, str(tmp_path))
    reasons = [
        row.reason
        for row in Store(spark, f"{tmp_path}/typed").read("quarantine").collect()
    ]
    assert sorted(reasons) == ["cut_short", "empty_record", "unexpected_content"]


def test_object_files_and_text_build_identical_indexes(spark, odd_dir, tmp_path):
    write_text(files.read_series_objectfile(spark, odd_dir), f"{tmp_path}/same.txt")
    text_index = build_index(
        read_series(spark, f"{tmp_path}/same.txt"),
        f"{tmp_path}/from_text",
        GridSpec(96),
    )
    assert rows(
        files.build_index_from_object_files(spark, odd_dir, str(tmp_path))
    ) == rows(text_index.postings())
    reasons = {
        row.reason
        for row in GridIndex.open(spark, f"{tmp_path}/index").quarantine().collect()
    }
    assert {"cut_short", "wrong_length", "conflicting_id"} <= reasons


def test_build_decodes_each_record_once(spark, odd_dir, tmp_path):
    records_df = spark.read.parquet(f"{odd_dir}/series_blobs.parquet")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_index(
        objectfile.decode_records(records_df.mapInArrow(count_rows, records_df.schema)),
        str(tmp_path),
        GridSpec(96),
    )
    assert rows_read.value == records_df.count()
