"""Small, skewed and dirty versions of all input tables. All data is synthetic."""

from __future__ import annotations

import struct
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LENGTH = 96
NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 3)
POINTS = pa.list_(pa.float32())
TIME = pa.timestamp("us")


def walk(rng: np.random.Generator) -> np.ndarray:
    return rng.standard_normal(LENGTH).cumsum()


def serialize_java_record(
    pairs: list[tuple[int, list[float]]], element: str = "F"
) -> bytes:
    """Encode pairs as a Java-serialized array, writing each class descriptor in full without back-references."""

    def encode_utf(value: str) -> bytes:
        return struct.pack(">H", len(value)) + value.encode()

    def encode_class(name: str, fields: list[bytes], superclass: bytes = b"p") -> bytes:
        header = b"r" + encode_utf(name) + bytes(8) + b"\x02"
        return (
            header
            + struct.pack(">H", len(fields))
            + b"".join(fields)
            + b"x"
            + superclass
        )

    tuple_fields = [
        b"L" + encode_utf(name) + b"t" + encode_utf("Ljava/lang/Object;")
        for name in ("_1", "_2")
    ]
    record = (
        b"\xac\xed\x00\x05u"
        + encode_class("[Lscala.Tuple2;", [])
        + struct.pack(">i", len(pairs))
    )
    for series_id, points in pairs:
        record += b"s" + encode_class("scala.Tuple2", tuple_fields)
        record += b"s" + encode_class(
            "java.lang.Long",
            [b"J" + encode_utf("value")],
            encode_class("java.lang.Number", []),
        )
        record += struct.pack(">q", series_id) + b"u" + encode_class(f"[{element}", [])
        record += struct.pack(f">i{len(points)}{element.lower()}", len(points), *points)
    return record


def write_edge_case_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    shapes = _make_shapes(rng)
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.permutation(np.arange(-50, len(shapes) - 52) * 3).tolist(),
    ]
    patterns = [
        *shapes[:8],
        shapes[200],
        (-np.array(shapes[9])).tolist(),
        walk(rng).tolist(),
        *_make_dirty_points(rng),
    ]
    tables = {
        "time_series": _make_series_table(rng, ids, shapes),
        "query_series": _make_queries_table(patterns),
        "grid_model": _make_model_table(rng),
        "series_lines": _make_lines_table(
            ids, shapes, ["a b+c%41.csv", "_hidden.txt", "z=1.csv"]
        ),
        "query_lines": _make_lines_table(
            range(len(patterns)), patterns, ["queries.txt"]
        ),
        "series_blobs": _make_blobs_table(ids, shapes),
        "series_changes": _make_changes_table(rng, ids),
        "series_pairs": _pairs(rng, ids),
        "series_labels": _make_labels_table(rng, ids),
        "sensor_readings": _make_readings_table(rng, patterns),
        **_make_other_source_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(table.num_rows)),
            output_dir / f"{name}.parquet",
            row_group_size=100,
        )


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    columns = zip(*rows, strict=True)
    return pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(types.items(), columns, strict=True)
        }
    )


def _make_dirty_points(rng: np.random.Generator) -> list[list | None]:
    base = walk(rng).tolist()
    return [
        None,
        [],
        base[:95],
        base * 3,
        [None, *base[1:]],
        [0.0, None, *base[2:]],
        [NAN, *base[1:]],
        [*base[1:], INF],
        [-INF, *base[2:], INF],
        [5.0] * LENGTH,
        [-0.0] * LENGTH,
        [value * 1e-9 for value in base],
        [value * 1e-5 for value in base],
        [value * 3.3e7 for value in base],
        [value + 1e5 for value in base],
    ]


def _make_shapes(rng: np.random.Generator) -> list[list | None]:
    """Generate random walks, a long chain of similar series, a tight cluster, constant series and dirty series.

    One walk is duplicated across a third of all ids to introduce skew.
    """
    walks = [walk(rng) for _ in range(120)]
    chain = [
        np.cos(angle) * walks[1] + np.sin(angle) * walks[2]
        for angle in np.arange(70) * 0.006
    ]
    cluster = [
        walks[3] * (n + 1) + n + 0.03 * rng.standard_normal(LENGTH) for n in range(40)
    ]
    constants = [np.full(LENGTH, float(n)) for n in range(15)]
    return [
        points.tolist()
        for points in [*walks, *chain, *cluster, *constants, *[walks[0]] * 130]
    ] + _make_dirty_points(rng)


def _make_series_table(
    rng: np.random.Generator, ids: list[int], shapes: list
) -> pa.Table:
    rows = [
        (
            series_id,
            points,
            [None, -5, 1, 1, 1, 4, 8][n % 7],
            None if n % 23 == 0 else START + timedelta(days=int(rng.integers(30))),
            int(rng.choice([1, 2, 5])),
        )
        for n, (series_id, points) in enumerate(zip(ids, shapes, strict=True))
    ]
    duplicates = [rows[4]] * 150 + rows[::40] + rows[-15:]
    return _table(
        rows + duplicates,
        series_id=pa.int64(),
        points=POINTS,
        source_id=pa.int64(),
        recorded_at=TIME,
        batch_no=pa.int32(),
    )


def _make_queries_table(patterns: list) -> pa.Table:
    rows = [
        (n - 3, points, None if n == 5 else START + timedelta(days=14 + n % 5))
        for n, points in enumerate(patterns)
    ]
    return _table(
        [*rows, *rows[::4], (99, *rows[0][1:])],
        query_id=pa.int64(),
        points=POINTS,
        asked_at=TIME,
    )


def _make_model_table(rng: np.random.Generator) -> pa.Table:
    bounds = [
        [-11, -6.5, -3, 0, 3, 6.5, 11, 30],
        [-10, -5, 0, 0, 0, 5, 10, 10],
        [-12, -7, -3, 0.5, 3, 7, 12, 13],
    ]
    rows = [
        (component, rng.choice([-1.0, 1.0], LENGTH).tolist(), bounds[component % 3])
        for component in range(30)
    ]
    return _table(
        rows,
        component=pa.int64(),
        weights=pa.list_(pa.float64()),
        bounds=pa.list_(pa.float64()),
    )


def _make_lines_table(ids, shapes: list, files: list[str]) -> pa.Table:
    special_values = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity", "None": ""}
    lines = [
        ",".join(
            [
                str(series_id),
                *(special_values.get(str(value), str(value)) for value in points or []),
            ]
        )
        for series_id, points in zip(ids, shapes, strict=True)
    ]
    values = lines[0].partition(",")[2]
    # Deliberately malformed or unusually formatted lines, a duplicate line, and an id shared by two series.
    edge_cases = [
        "",
        "id,v1",
        f"+0070001,{values},,",
        f"70002, {values}\t",
        f"7e3,{values}",
        f"{2**63},{values}",
        "5,nan",
        "6,1;2",
    ]
    edge_cases += [lines[2], lines[3].partition(",")[0] + "," + values]
    rows = [
        (files[n % 5 % len(files)], n + 1, line)
        for n, line in enumerate(lines + edge_cases)
    ]
    return _table(rows, file_name=pa.string(), line_no=pa.int64(), line=pa.string())


def make_blob_pairs(ids: list[int], shapes: list) -> list[tuple[int, list[float]]]:
    pairs = [
        (series_id, points)
        for series_id, points in zip(ids, shapes, strict=True)
        if None not in (points or [None])
    ]
    return [*pairs, pairs[0], (pairs[1][0], pairs[2][1])]


def _make_blobs_table(ids: list[int], shapes: list) -> pa.Table:
    pairs = make_blob_pairs(ids, shapes)
    records = [
        serialize_java_record(pairs[start : start + 10])
        for start in range(0, len(pairs), 10)
    ]
    # Deliberately corrupt records.
    records += [
        b"",
        records[0][:-1],
        serialize_java_record([(77001, shapes[0])], element="D"),
    ]
    rows = [
        (["a b+c.obj", "_x[1].obj"][n % 3 == 0], n + 1, record)
        for n, record in enumerate(records)
    ]
    return _table(
        rows, file_name=pa.string(), record_no=pa.int64(), payload=pa.binary()
    )


def _make_changes_table(rng: np.random.Generator, ids: list[int]) -> pa.Table:
    payloads = [walk(rng).tolist() for _ in range(30)] + _make_dirty_points(rng)
    target_ids = [ids[7]] * 20 + ids[:30] + list(range(9000, 9012))
    change_kinds = ["upsert"] * 6 + ["delete"] * 2 + ["UPSERT", None]
    rows = [
        (
            n,
            *(
                choices[rng.integers(len(choices))]
                for choices in (target_ids, change_kinds, payloads)
            ),
            START + timedelta(n % 4),
        )
        for n in range(150)
    ]
    return _table(
        rows + rows[::9],
        change_id=pa.int64(),
        series_id=pa.int64(),
        change_kind=pa.string(),
        points=POINTS,
        changed_at=TIME,
    )


def _pairs(rng: np.random.Generator, ids: list[int]) -> pa.Table:
    choices = [*ids, None, None, 123456789]
    sampled_ids = [choices[n] for n in rng.integers(len(choices), size=600)]
    rows = [
        *zip(sampled_ids[:200], sampled_ids[200:400], strict=True),
        *((ids[3], right_id) for right_id in sampled_ids[400:]),
        (ids[0], ids[0]),
    ]
    return _table(
        rows + [row[::-1] for row in rows[::3]] + rows[::10],
        left_id=pa.int64(),
        right_id=pa.int64(),
    )


def _make_labels_table(rng: np.random.Generator, ids: list[int]) -> pa.Table:
    labeled_ids = [*ids[4:120:2], ids[189], *ids[200::9], 123456789]
    rows = [
        (series_id, ["walk", "Walk", "step", None][rng.integers(7) % 4], n % 5 == 0)
        for n, series_id in enumerate(labeled_ids)
    ]
    return _table(rows, series_id=pa.int64(), shape=pa.string(), holdout=pa.bool_())


def _make_readings_table(rng: np.random.Generator, patterns: list) -> pa.Table:
    """Generate four days of sensor readings around a daylight saving time transition.

    Two sensors are correlated, one is stuck at a constant value and one has a high sampling rate.
    """
    base_signal = np.concatenate(
        [walk(rng)[:40], patterns[1], walk(rng)[:56], patterns[2], walk(rng)]
    )
    signals = {
        1: base_signal,
        2: 2 * base_signal + 0.01 * rng.standard_normal(384),
        3: np.ones(384),
        None: base_signal,
    }
    signals |= {
        sensor: np.concatenate([walk(rng) for _ in range(4)]) for sensor in (-4, 5, 6)
    }
    rows = []
    for sensor, signal in signals.items():
        for slot, value in enumerate(signal):
            if (sensor == 5 and 100 <= slot < 117) or (
                sensor == 6
                and (slot < 16 or slot > 380 or slot % 96 == 50 and slot > 96)
            ):
                continue
            for repeat in range(4 if sensor == -4 else 1):
                measured_at = START + timedelta(days=5, minutes=15 * slot + 4 * repeat)
                delay = (
                    timedelta(hours=24, microseconds=slot % 2)
                    if slot % 17 == 0
                    else timedelta(minutes=1)
                )
                delay = timedelta(days=2) if sensor == 5 and slot >= 288 else delay
                reading = (
                    [NAN, INF, None][slot % 3]
                    if slot % 101 == 100
                    else value + 0.1 * repeat
                )
                rows.append(
                    (
                        len(rows),
                        sensor,
                        None if slot == 222 else measured_at,
                        measured_at + delay,
                        reading,
                    )
                )
    return _table(
        rows + rows[::13] + [rows[5]] * 300,
        reading_id=pa.int64(),
        sensor_id=pa.int64(),
        measured_at=TIME,
        received_at=TIME,
        reading=pa.float32(),
    )


def _make_other_source_tables(rng: np.random.Generator) -> dict[str, pa.Table]:
    def maybe_corrupt(value: object, *dirty_values: object) -> object:
        return (
            dirty_values[rng.integers(len(dirty_values))]
            if rng.random() < 0.03
            else value
        )

    def random_key() -> int | None:
        return maybe_corrupt(max(0, int(rng.integers(-20, 40))), None)

    def random_timestamp(days: int) -> datetime | None:
        return maybe_corrupt(
            START + timedelta(hours=int(rng.integers(24 * days))), None
        )

    def random_amount() -> float | None:
        return maybe_corrupt(int(rng.integers(1, 4000)) / 4, None, NAN, INF)

    events = [
        (
            n,
            random_timestamp(12),
            random_key(),
            maybe_corrupt(["view", "View", ""][n % 3], None),
            random_amount(),
        )
        for n in range(1500)
    ]
    items = [
        (random_key(), random_timestamp(400), random_amount()) for _ in range(1500)
    ]
    vectors = [rng.standard_normal(64).tolist() for _ in range(150)]
    vectors += [
        None,
        [],
        vectors[0][1:],
        [None, *vectors[0][1:]],
        [NAN, *vectors[0][1:]],
        [1.0] * 64,
    ]
    return {
        "events": _table(
            events + events[:50],
            event_id=pa.int64(),
            ts=TIME,
            user_id=pa.int64(),
            event_type=pa.string(),
            value=pa.float64(),
        ),
        "lineitem": _table(
            items + items[:50],
            l_partkey=pa.int64(),
            l_shipdate=TIME,
            l_quantity=pa.float64(),
        ),
        "part": _table(
            [(n, ["a", "A", "b", None][n % 4]) for n in range(5, 60)],
            p_partkey=pa.int64(),
            p_brand=pa.string(),
        ),
        "embeddings": _table(
            [
                (n, vector, maybe_corrupt(n % 4, None))
                for n, vector in enumerate(vectors)
            ],
            vec_id=pa.int64(),
            embedding=POINTS,
            label=pa.int32(),
        ),
    }
