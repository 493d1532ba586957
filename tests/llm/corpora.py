"""Small synthetic corpora, and the edge-case rows that every text operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """
    anchor checksum content count decoded digest dropped fingerprint group_size kept key label line lines matches
    n_tokens number row salt score site slice spans start terms token_ids groups known moves runs
""".split()


def generate_text(
    seed: int,
    num_words: int = 60,
    syllables: str = "ka lo mi ne su ta ri vo pe du fa gi",
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null ids, a duplicate row, and two texts sharing an id."""
    long_text = "\n".join(generate_text(-line, 100) for line in range(1, 400))
    texts = [None, "", " \t\n", long_text, "é😀 " * 80]
    duplicate_row = (first_id + 10, generate_text(-1001))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 11, generate_text(-1002)),
        (first_id + 11, generate_text(-1003)),
        (None, generate_text(-1004)),
        (None, duplicate_row[1]),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``doc_id, text[, lang, source]`` rows, padded with nulls, plus conflicting columns."""
    schema = pa.schema(
        zip(
            COLUMNS,
            [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
            strict=True,
        )
    )
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row, strict=False)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the directory layout that the jobs expect."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_equal_unordered(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    extra, missing = (
        str(list(difference)[:3])[:1000]
        for difference in (actual - expected, expected - actual)
    )
    assert extra == missing == "[]", f"surplus rows {extra}, missing rows {missing}"
