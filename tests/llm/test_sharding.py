from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shapegrid.llm import jobs
from shapegrid.llm.sharding import (
    jump_hash,
    read_shards,
    find_rows_to_move,
    assign_shard,
    write_shards,
)
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def reference_shard_for_key(key, num_shards):
    shard, next_shard = None, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def reference_shard_for_id(doc_id, num_shards):
    return reference_shard_for_key(
        xxhash.xxh64_intdigest(b"%d" % doc_id, 42), num_shards
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    return session


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, shards):
    assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_shard_for_key(key, shards) for key in keys
    ]


def test_jump_hash_is_balanced_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    for num_shards in (1, 2, 16, 99):
        before = jump_hash(keys, num_shards)
        after = jump_hash(keys, num_shards + 1)
        assert set(after[before != after]) == {num_shards}
        assert np.bincount(after) == pytest.approx(
            len(keys) / (num_shards + 1), rel=0.1
        )


def test_write_preserves_edge_case_rows_despite_column_name_collisions(
    cramped, tmp_path
):
    extra = {
        name: F.lit(name)
        for name in (
            "shard",
            "slot",
            "draw",
            "tie",
            "file",
            "n",
            "first",
            "a.b",
            "_metadata",
        )
    }
    docs = documents(cramped, make_edge_case_rows()).withColumns(extra)
    written_df = write_shards(docs, f"{tmp_path}/shards", 3)
    assert written_df.columns == [*docs.drop("shard", "slot").columns, "shard", "slot"]
    assert_equal_unordered(
        written_df.drop("shard", "slot").collect(), docs.drop("shard", "slot").collect()
    )
    assert_contiguous_slots(written_df.collect())
    assert written_df.select("doc_id", "shard").distinct().count() == len(
        dict(make_edge_case_rows())
    )


def test_slots_match_file_order_and_are_independent_of_input_order(
    spark, many_tasks, tmp_path
):
    rows = [(n, generate_text(n, 3)) for n in range(500)]
    baseline = write_shards(documents(spark, rows), f"{tmp_path}/once", 2).collect()
    write_shards(
        documents(many_tasks, rows[::-1]).repartition(5), f"{tmp_path}/again", 2
    )
    assert_equal_unordered(read_shards(spark, f"{tmp_path}/again").collect(), baseline)

    files = sorted((tmp_path / "again/shard=1").glob("*.parquet"))
    stored_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 3 and dict(enumerate(stored_ids)) == {
        row.slot: row.doc_id for row in baseline if row.shard == 1
    }


def test_skewed_key_is_split_across_write_tasks(many_tasks, tmp_path):
    docs = documents(
        many_tasks, [(7, "same")] * 3000 + [(n, "other") for n in range(600)]
    )
    assert_contiguous_slots(write_shards(docs, f"{tmp_path}/shards", 4).collect())
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("shards/*/*.parquet")
        )
        < 700
    )


def test_resharding_moves_rows_only_to_new_shards(spark):
    sharded_df = (
        spark.range(4000).toDF("doc_id").withColumn("shard", assign_shard(shards=6))
    )
    move_counts = Counter(
        row.new_shard for row in find_rows_to_move(sharded_df, 8).collect()
    )
    assert move_counts == pytest.approx({6: 500, 7: 500}, rel=0.15)
    assert sharded_df.where(
        assign_shard(F.col("doc_id").cast("int"), 6) != F.col("shard")
    ).isEmpty()


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards").collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shard(shards=0)


def test_manifest_describes_every_document(spark, data_dir):
    manifest = jobs.write_shards_with_manifest(spark, data_dir)
    expected = [
        (
            n,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            reference_shard_for_id(n, 16),
            reference_shard_for_id(n, 17),
        )
        for n, text in read_rows(data_dir)
    ]
    assert_equal_unordered(manifest.drop("slot").collect(), expected)
    assert_contiguous_slots(manifest.collect())
