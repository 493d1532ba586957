"""Read and write series as Spark object files, the format of ``RDD[(Long, Array[Float])].saveAsObjectFile``.

An object file is a Hadoop SequenceFile, or a directory of them, in which each record holds a small batch of series.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.functions.arrow import iter_chunks
from shapegrid.runtime import get_parallelism
from shapegrid.sources.folders import Folder, get_file_name
from shapegrid.sources.java_records import CorruptRecordError, decode_record

_KEY_CLASS = "org.apache.hadoop.io.NullWritable"
_VALUE_CLASS = "org.apache.hadoop.io.BytesWritable"

# SequenceFile header: version, key and value class names, two compression flags and the metadata entry count.
_HEADER = (
    b"SEQ\x06"
    + b"".join(
        bytes([len(name)]) + name.encode() for name in (_KEY_CLASS, _VALUE_CLASS)
    )
    + bytes(6)
)
# A record length of -1 indicates that a sync marker follows.
_SYNC_ESCAPE = b"\xff" * 4

_RECORDS_PER_CHUNK = 512


def read_objectfile(spark: SparkSession, path: str) -> DataFrame:
    """Read the object files matching a path or glob and decode them with :func:`decode_records`."""
    return decode_records(read_records(spark, path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records as ``file_name, payload``. Part files use the name of their parent directory.

    Spark SQL has no SequenceFile source, so this wraps Hadoop's reader through Spark's Java API.
    The reader splits large files and keeps records in the JVM, where the input file name is still available.
    """
    key_class, value_class = (
        spark._jvm.Class.forName(name) for name in (_KEY_CLASS, _VALUE_CLASS)
    )
    values_rdd = spark._jsc.sequenceFile(
        path, key_class, value_class, spark.sparkContext.defaultParallelism
    ).values()
    records_df = DataFrame(
        spark._jsparkSession.createDataFrame(values_rdd, value_class), spark
    )
    file_name = get_file_name(F.input_file_name(), is_uri=False)
    return records_df.select(
        file_name.alias("file_name"), F.expr("substring(bytes, 1, length) AS payload")
    )


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode raw records into one ``file_name, series_id, points`` row per series.

    A corrupt record instead produces a single row with its raw bytes in ``bad_record`` and a ``reason``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _RECORDS_PER_CHUNK):
            records = zip(
                chunk["file_name"].to_pylist(),
                chunk["payload"].to_pylist(),
                strict=True,
            )
            if decoded := [
                (name, *row)
                for name, payload in records
                for row in _decode_payload_rows(payload)
            ]:
                yield _to_batch(*zip(*decoded, strict=True))

    schema = "file_name string, series_id bigint, points array<float>, bad_record binary, reason string"
    return records_df.select("file_name", "payload").mapInArrow(
        decode_partition, schema
    )


def write_records(records_df: DataFrame, path: str, run_records: int = 16_384) -> str:
    """Write ``file_name, record_no, payload`` rows as object files in the new directory ``path``.

    Each file becomes a directory of part files, with records distributed round-robin in blocks of ``run_records``.
    Returns a glob matching all of the output.

    Spark SQL has no SequenceFile sink, but its text sink writes arbitrary bytes and terminates each row with a
    line feed. The header and every record are followed by a sync marker whose last byte is that line feed.
    """
    folder = Folder(records_df.sparkSession, path)
    num_partitions = get_parallelism(records_df.sparkSession)
    if records_df.isEmpty():
        return folder.make("empty")
    sync_marker = uuid.uuid4().bytes[:15]
    payload = F.coalesce("payload", F.lit(b""))
    size = F.length(payload)
    record = F.concat(
        _encode_int32(size + 4),
        _encode_int32(F.lit(0)),
        _encode_int32(size),
        payload,
        F.lit(_SYNC_ESCAPE + sync_marker),
    )
    partition_id = F.expr(
        f"int(pmod(hash(file_name) + record_no div {run_records}, {num_partitions})) AS task"
    )
    body_df = records_df.select(
        "file_name", partition_id, "record_no", record.alias("content")
    )
    headers_df = (
        body_df.select("file_name", "task")
        .distinct()
        .withColumn("content", F.lit(_HEADER + sync_marker))
    )
    partitioned_df = headers_df.unionByName(
        body_df, allowMissingColumns=True
    ).repartitionById(num_partitions, "task")
    sorted_df = partitioned_df.sortWithinPartitions(
        "file_name", F.asc_nulls_first("record_no")
    )
    writer = sorted_df.select(
        "file_name", F.col("content").cast("string")
    ).write.option("maxRecordsPerFile", 0)
    writer.partitionBy("file_name").text(folder.path, compression="none", lineSep="\n")
    return folder / "file_name=*"


def _encode_int32(value: Column) -> Column:
    """Encode a non-negative integer as four big-endian bytes."""
    return F.unhex(F.lpad(F.hex(value), 8, "0"))


def _decode_payload_rows(payload: bytes) -> list[tuple]:
    try:
        return [
            (series_id, points, None, None)
            for series_id, points in decode_record(payload)
        ]
    except CorruptRecordError as error:
        return [(None, b"", payload, str(error))]


def _to_batch(
    file_names: tuple, ids: tuple, points: tuple, bad_records: tuple, reasons: tuple
) -> pa.RecordBatch:
    series_id = pa.array(ids, pa.int64())
    values = np.frombuffer(b"".join(points), ">f4").astype(np.float32)
    offsets = np.cumsum([0, *(len(raw) // 4 for raw in points)], dtype=np.int32)
    return pa.record_batch(
        {
            "file_name": pa.array(file_names, pa.string()),
            "series_id": series_id,
            "points": pa.ListArray.from_arrays(
                offsets, values, mask=series_id.is_null()
            ),
            "bad_record": pa.array(bad_records, pa.binary()),
            "reason": pa.array(reasons, pa.string()),
        }
    )
