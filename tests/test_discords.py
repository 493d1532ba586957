"""Check that discord search is exact and avoids redundant scans of the collection."""

from __future__ import annotations

import numpy as np

from shapegrid.operators import neighbours
from shapegrid.operators.neighbours import PivotLists
from shapegrid.operators.validation import usable
from tests import brute_force as brute
from tests.frames import make_series_df
from tests.patching import replaced
from tests.plans import create_non_adaptive_session, get_metric, find_scans

NOISE = (
    np.random.default_rng(0).standard_normal((400, 24)).astype(np.float32).astype(float)
)


def find_discords_with_loose_bounds(series):
    return neighbours.discords(
        series, 24, k=5, first_suspects=5, pivots=PivotLists(1, 3)
    )


def count_scanned_series(df):
    df.collect()
    return sum(get_metric(scan, "numOutputRows") for scan in find_scans(df, "points"))


def test_candidate_verification_scans_collection_once_across_rounds(spark):
    scan_counts = []
    original_fn = neighbours._exact_neighbours

    def record_scan_counts(candidates_df, chunk_df, *args):
        scan_counts.append(
            [
                count_scanned_series(df.select("series_id", "points"))
                for df in (candidates_df, chunk_df)
            ]
        )
        return original_fn(candidates_df, chunk_df, *args)

    with replaced(neighbours, "_exact_neighbours", record_scan_counts):
        find_discords_with_loose_bounds(
            make_series_df(create_non_adaptive_session(spark), NOISE)
        )
    candidate_counts, chunk_counts = zip(*scan_counts[1:], strict=True)
    assert len(chunk_counts) == 3 and sum(chunk_counts) == len(NOISE) > sum(
        candidate_counts
    )


def test_discords_ignore_duplicate_flat_and_invalid_rows(spark):
    points = np.vstack([NOISE, NOISE[:20]])
    distances = brute.distances(brute.normalize(points), brute.normalize(points))
    np.fill_diagonal(distances, np.inf)
    discord_ids = np.argsort(-distances.min(axis=1), kind="stable")[:5]

    rows = [*enumerate(points.tolist()), *enumerate(points[:200].tolist())]
    rows += [
        (None, points[discord_ids[0]].tolist()),
        (500, None),
        (501, []),
        (502, [None] * 24),
        (503, [1.0] * 24),
    ]
    actual = find_discords_with_loose_bounds(
        usable(spark.createDataFrame(rows, "series_id bigint, points array<float>"), 24)
    )
    assert sorted(actual.collect()) == [
        (n + 1, i, distances[i].argmin(), distances[i].min())
        for n, i in enumerate(discord_ids)
    ]
