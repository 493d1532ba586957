from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapegrid.llm import jobs
from shapegrid.llm.pivot_tables import (
    NUM_PIVOTS,
    build_bucket_masks,
    find_near_duplicate_edges,
    compute_pivot_distances,
)
from shapegrid.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from shapegrid.runtime import create_local_df
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def find_connected_components(adjacency):
    """Label each node with the smallest index in its connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def build_hamming_adjacency(fingerprints, max_distance=4):
    fingerprints = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_simhash_dedup(rows):
    fingerprints = [fingerprint((text or "").encode()) for _, text in rows]
    groups = find_connected_components(build_hamming_adjacency(fingerprints))
    for (doc_id, _), value, group in zip(rows, fingerprints, groups, strict=True):
        ids = [rows[n][0] for n in np.flatnonzero(groups == group)]
        yield doc_id, value, min((n for n in ids if n is not None), default=None), len(
            ids
        )


def test_fingerprints_match_sql_reference(spark):
    texts = [
        "",
        " \x0b",
        "One",
        "ÉCOLE a b\x1cc D",
        "a b c d",
        "a b c d e",
        "a a a a a a b",
        generate_text(1, 40_000),
    ]
    words = r"array_remove(split(translate(text, 'OCLED', 'ocled'), '[\\x20\\x09-\\x0D]'), '') AS words"
    hashes = "transform(sequence(1, greatest(size(words) - 3, 1)), n -> xxhash64(array_join(slice(words, n, 4), ' ')))"
    bit = "if(2 * size(filter(hashes, h -> getbit(h, b) = 1)) > size(hashes), shiftleft(1L, b), 0)"
    reference_df = (
        documents(spark, enumerate(texts))
        .selectExpr("doc_id", words)
        .selectExpr("doc_id", f"if(size(words) = 0, array(), {hashes}) AS hashes")
        .select(
            "doc_id",
            F.expr(f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | {bit})"),
        )
    )
    assert_equal_unordered(
        reference_df.collect(),
        [(n, fingerprint(text.encode())) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("max_distance", [0, 1, 4])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(
    count, max_distance
):
    masks = build_bucket_masks(count, max_distance)
    rng = random.Random(0)
    assert count / 2 ** min(mask.bit_count() for mask in masks) < 2000
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_pivot_table_lower_bounds_distance_and_prunes_most_unrelated_pairs():
    fingerprints, pivots = np.split(
        np.random.default_rng(1).integers(0, 1 << 64, 300 + NUM_PIVOTS, np.uint64),
        [300],
    )
    pivot_distances = compute_pivot_distances(fingerprints, pivots)
    lower_bound = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    assert (lower_bound <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)).all()
    assert (lower_bound <= 4).sum() < len(fingerprints) + 10


def test_tiling_a_skewed_bucket_preserves_connected_components(cramped):
    # The fingerprints vary in only 22 bits, all outside the first block, so they share one bucket.
    varying_bits = [bit for bit in range(64) if bit % 5][-22:]
    rng = random.Random(0)
    unsigned = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.5) for _ in range(450)
    }
    hashes = np.array(sorted(unsigned), np.uint64).view(np.int64).tolist()
    adjacency = np.zeros((len(hashes), len(hashes)), bool)
    for a, b in find_near_duplicate_edges(
        create_local_df(cramped, zip(hashes), "fingerprint bigint"), 4
    ).collect():
        adjacency[hashes.index(a), hashes.index(b)] = adjacency[
            hashes.index(b), hashes.index(a)
        ] = True
    expected = find_connected_components(build_hamming_adjacency(hashes))
    assert (
        50 < len(set(expected)) < 400
        and (find_connected_components(adjacency) == expected).all()
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(cramped):
    words, rows = generate_text(1, 400).split(), []
    for n in range(60):
        words[n * 6] = "edited"
        rows.append((100 - n, " ".join(words)))
    rows += [
        (200 + n, "a third of all rows") for n in range(40)
    ] + make_edge_case_rows()
    expected = list(reference_simhash_dedup(rows))
    assert max(size for *_, size in expected[:60]) > 5
    docs = documents(cramped, rows)
    assert_equal_unordered(group_near_duplicates(docs).collect(), expected)

    canonical_rows = {
        row
        for row, (doc_id, _, min_id, _) in zip(rows, expected, strict=True)
        if doc_id == min_id
    }
    assert_equal_unordered(
        drop_near_duplicates(docs).collect(),
        documents(cramped, canonical_rows).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_report_matches_brute_force(spark, data_dir):
    expected = [
        (n, f"{value % 2**64:016x}", *group)
        for n, value, *group in reference_simhash_dedup(read_rows(data_dir))
    ]
    assert_equal_unordered(
        jobs.report_near_duplicates(spark, data_dir).collect(), expected
    )
