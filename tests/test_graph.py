from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis.extra.numpy import array_shapes, arrays

from shapegrid.functions.graphs import label_connected_components, find_spanning_edges
from shapegrid.model import GridModel, GridSpec
from shapegrid.operators.families import find_families, propagate_labels
from shapegrid.operators.graph import connected_components, nearest_seeds
from shapegrid.operators.search import Criteria
from tests.brute_force import distances, normalize
from tests.frames import make_series_df, walks

# All series map to the same cell in every grid, creating one skewed bin where only distance determines a match.
SINGLE_CELL_CRITERIA = Criteria.voting(
    GridModel.unfitted(GridSpec(96)).with_bounds(np.full((30, 8), 1e3)), 0.8, radius=1
)


def breadth_first_search(
    edges: list[tuple[int, int]], seeds: list[int]
) -> dict[int, tuple[int, int]]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = sorted(
            ((hops + 1, origin), target)
            for node, (hops, origin) in frontier.items()
            for target in adjacency[node]
        )
        frontier = {
            target: candidate
            for candidate, target in reversed(candidates)
            if target not in visited
        }
        visited = visited | frontier
    return visited


@given(arrays(bool, array_shapes(min_dims=2, max_dims=2, max_side=12)))
def test_spanning_edges_preserve_connected_components(adjacency):
    def get_component_labels(i: np.ndarray, j: np.ndarray) -> list[int]:
        return label_connected_components(
            i, j + len(adjacency), sum(adjacency.shape)
        ).tolist()

    i, j = find_spanning_edges(adjacency)
    assert adjacency[i, j].all() and get_component_labels(i, j) == get_component_labels(
        *np.nonzero(adjacency)
    )


def test_spanning_edges_of_dense_block_do_not_exceed_node_count():
    assert len(find_spanning_edges(np.ones((200, 300), dtype=bool))[0]) <= 500


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_connected_components_of_long_chain_star_and_pair(request, session):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [
        *pairwise(chain),
        *((9000, leaf) for leaf in range(1000, 1200)),
        (-5, -7),
        (-7, -5),
        (77777, 77777),
    ]
    edges_df = (
        request.getfixturevalue(session)
        .createDataFrame(edges, "a bigint, b bigint")
        .repartition(4)
    )
    expected = (
        {node: 0 for node in range(1, 400)}
        | {node: 1000 for node in [*range(1001, 1200), 9000]}
        | {-5: -7}
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_connected_components_converge_with_duplicate_edges_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.shapegrid.taskRows", "1")
    edges_df = session.createDataFrame(
        [(1, 2), (2, 3), (1, 3)] * 3, "a bigint, b bigint"
    )
    assert sorted(connected_components(edges_df).collect()) == [(2, 1), (3, 1)]


@pytest.mark.parametrize(("session", "chain_length"), [("spark", 500), ("cramped", 5)])
def test_nearest_seeds_matches_breadth_first_search(request, session, chain_length):
    random_edges = np.random.default_rng(1).integers(1000, 1060, size=(120, 2)).tolist()
    edges = [*pairwise(range(chain_length)), *map(tuple, random_edges), (5000, 5001)]
    edges += [(b, a) for a, b in edges]
    seeds = [0, 1003, 1040, 1041, 7777]
    spark = request.getfixturevalue(session)
    actual = nearest_seeds(
        spark.createDataFrame(edges, "source bigint, target bigint"),
        spark.createDataFrame(zip(seeds), "node bigint"),
    )
    assert sorted(actual.collect()) == sorted(
        (node, *nearest) for node, nearest in breadth_first_search(edges, seeds).items()
    )


def test_finds_small_families_in_skewed_bin(cramped):
    rng = np.random.default_rng(2)
    duplicates = np.repeat(walks(60, seed=1), 2, axis=0)
    points = np.vstack(
        [np.repeat(walks(1), 600, axis=0), duplicates]
    ) + 1e-3 * rng.standard_normal((720, 96))
    actual = find_families(make_series_df(cramped, points), SINGLE_CELL_CRITERIA)
    assert sorted(actual.collect()) == [
        (n, 0, 600) if n < 600 else (n, n - n % 2, 2) for n in range(720)
    ]


@pytest.mark.parametrize("listed_links", [10, 1000])
def test_labels_propagate_through_dense_groups_with_or_without_materialised_edges(
    spark, listed_links
):
    rng = np.random.default_rng(3)
    group_sizes = [1, 40, 40, 1, 1, 1, 40, 1, 1]
    phases = np.repeat(0.07 * np.arange(len(group_sizes)), group_sizes)
    points = np.sin(
        np.arange(96) * np.pi / 24 + phases[:, None]
    ) + 1e-3 * rng.standard_normal((len(phases), 96))
    z = normalize(points)
    labels = {0: "early", len(points) - 1: "late"}
    expected = breadth_first_search(
        np.argwhere(distances(z, z) <= 1).tolist(), list(labels)
    )

    seed_labels = spark.createDataFrame(
        labels.items(), "series_id bigint, label string"
    )
    actual = propagate_labels(
        make_series_df(spark, points), seed_labels, SINGLE_CELL_CRITERIA, listed_links
    )
    assert max(expected.values())[0] == 4
    assert sorted(actual.collect()) == sorted(
        (n, labels[origin], origin, hops) for n, (hops, origin) in expected.items()
    )
