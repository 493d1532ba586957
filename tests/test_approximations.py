"""Check the accuracy guarantees of approximate jobs against brute-force results."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from shapegrid.index.building import build_index
from shapegrid.index.stored import GridIndex
from shapegrid.index.tuned import build_tuned_index, search_tuned
from shapegrid.model import GridSpec
from shapegrid.operators import learning, neighbours, selfjoin
from shapegrid.operators.evaluation import search_recall
from shapegrid.operators.fitting import fit
from shapegrid.operators.search import Criteria
from shapegrid.plans import collection, evaluation, preparation, probing, searching
from shapegrid.plans.tables import TableCatalog
from shapegrid.sources.models import model_from_table
from shapegrid.sources.store import Store
from tests import brute_force as brute
from tests.frames import make_queries_df, rows, make_series_df, walks


@pytest.fixture(
    params=[("spark", "data_dir"), ("cramped", "odd_dir")], ids=["shared", "odd"]
)
def setup(request):
    return tuple(map(request.getfixturevalue, request.param))


def assert_approx_quantile(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def assert_ranked(
    pdf, group_col: str, id_col: str, num_groups: int, k: int = 10
) -> None:
    assert (
        pdf.sort_values([group_col, "distance", id_col])["rank"].tolist()
        == list(range(1, k + 1)) * num_groups
    )
    assert not pdf.duplicated([group_col, id_col]).any()


def graph_recall(graph, series: brute.SeriesCollection, k: int) -> float:
    distances = brute.distances(series.z, series.z)
    np.fill_diagonal(distances, np.inf)
    i = np.searchsorted(series.ids, graph.series_id)
    j = np.searchsorted(series.ids, graph.neighbor_id)
    assert_ranked(graph, "series_id", "neighbor_id", len(series.ids), k)
    assert graph.distance.to_numpy() == pytest.approx(distances[i, j], abs=1e-9)
    return (distances[i, j] <= np.sort(distances, axis=1)[i, k - 1]).mean()


def test_approx_breakpoints_are_within_rank_error(setup):
    sketches = brute.load(setup[1]).z @ brute.load_model(setup[1])[0].T
    actual = sorted(preparation.approx_breakpoints(*setup).collect())
    assert (
        np.diff(np.reshape([row.upper_bound for row in actual], (30, 8))) >= 0
    ).all()
    for component, bucket, bound in actual:
        assert np.abs(sketches[:, component] - bound).min() < 1e-9
        assert_approx_quantile(sketches[:, component], bound, (bucket + 1) / 8, 0.002)


def test_distance_quantiles_are_within_rank_error(setup):
    queries = brute.load_queries(setup[1])
    distances = dict(
        zip(
            queries.ids, brute.distances(queries.z, brute.load(setup[1]).z), strict=True
        )
    )
    actual = sorted(evaluation.distance_quantiles(*setup).collect())
    assert [row[:2] for row in actual] == [
        (query, percent) for query in queries.ids for percent in (1, 5, 25, 50)
    ]
    for query, percent, distance in actual:
        assert_approx_quantile(distances[query], distance, percent / 100, 0.005)


def test_query_cost_estimate_is_within_ten_percent(setup):
    queries = brute.load_queries(setup[1])
    votes = brute.votes(queries.z, brute.load(setup[1]).z, *brute.load_model(setup[1]))
    ids, collisions, approx_counts = np.array(
        sorted(probing.approx_query_cost(*setup).collect())
    ).T
    exact_counts = (votes > 0).sum(axis=1)
    assert (ids == queries.ids).all() and (collisions == votes.sum(axis=1)).all()
    assert (
        np.abs(approx_counts - exact_counts) <= np.maximum(0.1 * exact_counts, 5)
    ).all()


def test_tuned_index_meets_recall_target_and_is_reusable(setup, tmp_path):
    series = brute.load(setup[1])
    queries = brute.load_queries(setup[1])
    distances = brute.distances(queries.z, series.z)
    matches = searching.recall_target_search(*setup, str(tmp_path))
    actual = matches.toPandas()
    i = np.searchsorted(queries.ids, actual.query_id)
    j = np.searchsorted(series.ids, actual.series_id)
    assert_ranked(actual, "query_id", "series_id", len(queries.ids))
    assert actual.distance.to_numpy() == pytest.approx(distances[i, j], abs=1e-9)
    assert (distances[i, j] <= np.sort(distances, axis=1)[i, 9]).mean() >= 0.9

    rerun_df, num_scored = search_tuned(
        GridIndex.open(setup[0], f"{tmp_path}/index"), TableCatalog(*setup).queries()
    )
    assert rows(rerun_df.select(*matches.columns)) == rows(matches)
    assert len(actual) <= num_scored < distances.size
    assert (
        Store(setup[0], f"{tmp_path}/index").notes["last_search"]["exact_distances"] > 0
    )


def test_tuned_index_prunes_most_pairs_for_unseen_queries(spark, tmp_path):
    points = walks(8000)
    query_points = walks(60, seed=1)
    index = build_tuned_index(
        make_series_df(spark, points), str(tmp_path), 96, recall=0.95
    )
    matches, num_scored = search_tuned(index, make_queries_df(spark, query_points))
    actual = matches.toPandas()
    distances = brute.distances(brute.normalize(query_points), brute.normalize(points))
    assert (
        actual.distance <= np.sort(distances, axis=1)[actual.query_id, 9] + 1e-6
    ).mean() >= 0.9
    assert len(actual) == 600 and num_scored < 0.1 * distances.size


def test_collection_too_small_to_tune_is_searched_exhaustively(spark, tmp_path):
    queries = make_queries_df(spark, walks(2, seed=1))
    index = build_tuned_index(
        make_series_df(spark, walks(3)), str(tmp_path), 96, recall=0.9
    )
    assert search_tuned(index, queries)[0].count() == 6


def test_auto_tune_selects_fastest_config_meeting_recall_target(spark, data_dir):
    configs = evaluation.auto_tune_index(spark, data_dir).toPandas()
    (chosen,) = configs[configs.chosen].itertuples()
    assert len(configs) == 8 and (configs.search_seconds > 0).all()
    assert (
        configs.recall >= 0.9
    ).all() and chosen.search_seconds == configs.search_seconds.min()

    tables = TableCatalog(spark, data_dir)
    model = fit(
        tables.series(),
        GridSpec(96, chosen.sketch_size, chosen.grid_dim, chosen.grid_size),
    )
    actual = search_recall(
        tables.series(), tables.queries(), Criteria(96, model, chosen.min_votes)
    ).toPandas()
    assert actual.recall.mean() == pytest.approx(chosen.recall)


def test_correlated_pairs_have_high_recall_and_no_false_positives(setup):
    series = brute.load(setup[1]).without_flat()
    correlations = np.corrcoef(series.points)
    expected = {
        (series.ids[i], series.ids[j]): correlations[i, j]
        for i, j in np.argwhere(np.triu(correlations >= 0.99, 1))
    }
    pairs = collection.correlated_pairs(*setup).collect()
    actual = {(a, b): correlation for a, b, correlation in pairs}
    assert len(pairs) == len(actual) >= 0.9 * len(expected)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert all(
        pair in actual
        for pair, correlation in expected.items()
        if correlation > 1 - 1e-15
    )


def test_correlated_pairs_are_independent_of_other_rows_and_resource_limits(
    spark, cramped
):
    points = np.vstack(
        [
            walks(150),
            walks(150)
            + np.random.default_rng(0).normal(0, 0.3, (150, 96)).astype(np.float32),
        ]
    )
    superset_df = make_series_df(cramped, points).union(
        make_series_df(cramped, np.vstack([points, walks(300, seed=1)]))
    )
    base_pairs, superset_pairs = (
        selfjoin.correlated_pairs(series, 96, 0.99, miss_chance=0.5).where(
            "other_series_id < 300"
        )
        for series in (make_series_df(spark, points), superset_df)
    )
    assert 20 < len(actual := rows(base_pairs)) < np.triu(
        np.corrcoef(points) >= 0.99, 1
    ).sum() and actual == rows(superset_pairs)


def test_knn_graph_meets_recall_target(setup):
    assert (
        graph_recall(
            collection.knn_graph(*setup).toPandas(),
            brute.load(setup[1]).without_flat(),
            10,
        )
        >= 0.9
    )


def test_multilevel_pivot_lists_have_high_recall_regardless_of_resource_limits(
    spark, cramped
):
    points = np.vstack(
        [
            walks(1200, length=24),
            np.random.default_rng(0).standard_normal((300, 24)).astype(np.float32),
        ]
    )
    unique_df = make_series_df(spark, points)
    duplicated_df = make_series_df(cramped, points).union(
        make_series_df(cramped, points)
    )
    graph, graph_from_duplicates = (
        neighbours.knn_graph(
            series, 24, k=5, recall=0.95, pivots=neighbours.PivotLists(3, 4)
        )
        for series in (unique_df, duplicated_df)
    )
    assert rows(graph) == rows(graph_from_duplicates)
    assert (
        graph_recall(
            graph.toPandas(),
            brute.SeriesCollection(np.arange(1500), points, brute.normalize(points)),
            5,
        )
        >= 0.93
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_small_collection_returns_all_other_series_as_neighbours(spark, count):
    series = make_series_df(spark, [*walks(count).tolist(), [1.0] * 96])
    assert neighbours.knn_graph(series, 96).count() == count * (count - 1)
    assert neighbours.discords(series, 96).count() == (count if count > 1 else 0)


def test_discords_are_exact_with_loose_initial_bounds(spark):
    points = (
        np.random.default_rng(0)
        .standard_normal((900, 24))
        .astype(np.float32)
        .astype(float)
    )
    distances = brute.distances(brute.normalize(points), brute.normalize(points))
    np.fill_diagonal(distances, np.inf)
    discord_ids = np.argsort(-distances.min(axis=1), kind="stable")[:5]
    actual = neighbours.discords(
        make_series_df(spark, points),
        24,
        k=5,
        first_suspects=5,
        pivots=neighbours.PivotLists(1, 8),
    )
    assert sorted(actual.collect()) == [
        (n + 1, i, distances[i].argmin(), distances[i].min())
        for n, i in enumerate(discord_ids)
    ]


def test_clusters_are_converged_compact_and_reproducible(setup, tmp_path):
    series = brute.load(setup[1]).without_flat()
    actual = (
        collection.cluster_shapes(*setup, str(tmp_path))
        .toPandas()
        .sort_values("series_id")
    )
    labels = actual.cluster_no.to_numpy()
    centroids = {
        cluster_no: series.z[labels == cluster_no].mean(axis=0)
        for cluster_no in np.unique(labels)
    }
    assert actual.series_id.tolist() == series.ids.tolist() and set(centroids) <= set(
        range(16)
    )
    assert actual.distance.to_numpy() == pytest.approx(
        np.linalg.norm(series.z - [centroids[n] for n in labels], axis=1), abs=1e-9
    )
    assert (
        actual.distance
        <= brute.distances(list(centroids.values()), series.z).min(axis=0) + 1e-6
    ).mean() >= 0.95
    stored = dict(Store(setup[0], f"{tmp_path}/clusters").read("centres").collect())
    assert all(
        stored[cluster_no] == pytest.approx(centroid)
        for cluster_no, centroid in centroids.items()
    )

    baseline = series.z[:16]
    for _ in range(20):
        nearest = brute.distances(baseline, series.z).argmin(axis=0)
        baseline = [
            series.z[nearest == n].mean(axis=0) if n in nearest else baseline[n]
            for n in range(16)
        ]
    assert (
        np.square(actual.distance).sum()
        <= 1.1 * np.square(brute.distances(baseline, series.z).min(axis=0)).sum()
    )

    repartitioned_df, _ = learning.cluster(
        TableCatalog(*setup).series().repartition(5), 96, 16
    )
    assert (
        repartitioned_df.toPandas().sort_values("series_id").cluster_no.tolist()
        == labels.tolist()
    )


def test_learned_projection_matches_leading_eigenvectors_and_supports_indexing(
    setup, tmp_path
):
    covariance = np.cov(brute.load(setup[1]).without_flat().z.T, bias=True)
    actual = np.array(
        sorted(collection.learned_projection(*setup, str(tmp_path)).collect())
    )
    vectors = actual[:, 2].reshape(30, 96)
    variances = actual[::96, 3]
    assert variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:30])
    assert vectors @ vectors.T == pytest.approx(np.eye(30), abs=1e-9)
    assert vectors @ covariance == pytest.approx(variances[:, None] * vectors, abs=1e-9)

    model = model_from_table(Store(setup[0], f"{tmp_path}/projection").read("matrix"))
    assert (
        build_index(
            TableCatalog(*setup).series(), f"{tmp_path}/index", model
        ).model.weights
        == vectors
    ).all()


def test_classifier_beats_majority_class_baseline_on_holdout(spark, data_dir, tmp_path):
    predicted = dict(
        collection.shape_classifier(spark, data_dir, str(tmp_path)).collect()
    )
    assert sorted(predicted) == brute.load(data_dir).ids.tolist()
    labels = [
        row
        for row in brute.read_rows(data_dir, "series_labels")
        if row["shape"] and row["series_id"] in predicted
    ]
    majority_class = statistics.mode(
        row["shape"] for row in labels if not row["holdout"]
    )
    holdout = [row for row in labels if row["holdout"]]
    accuracy = np.mean([predicted[row["series_id"]] == row["shape"] for row in holdout])
    assert accuracy >= max(
        0.85, 0.2 + np.mean([row["shape"] == majority_class for row in holdout])
    )
    assert Store(spark, f"{tmp_path}/classifier").notes["accuracy"] == pytest.approx(
        accuracy
    )


def test_classifier_predicts_same_label_for_identical_series(spark, odd_dir):
    predicted = dict(collection.shape_classifier(spark, odd_dir).collect())
    series = brute.load(odd_dir)
    pairs = {
        (points.tobytes(), predicted[series_id])
        for series_id, points in zip(series.ids, series.points, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) and set(predicted.values()) <= {
        "walk",
        "Walk",
        "step",
    }


@pytest.mark.parametrize(("labelled", "expected"), [(0, None), (1, "walk")])
def test_classifier_handles_zero_or_one_training_example(spark, labelled, expected):
    series = make_series_df(spark, walks(3))
    classifier = learning.ShapeClassifier.train(
        series,
        spark.range(labelled).selectExpr("id AS series_id", "'walk' AS label"),
        96,
    )
    assert [row.predicted for row in classifier.predict(series).collect()] == [
        expected
    ] * 3
