"""The languages, insults and group names in this file are synthetic test data."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shapegrid.llm import jobs
from shapegrid.llm.byte_network import (
    NUM_FILTERS,
    STRIDE,
    KERNEL_WIDTHS,
    WINDOW_BYTES,
    ByteConvNet,
)
from shapegrid.llm.factorization import FactorizationMachine, sigmoid
from shapegrid.llm.language_id import (
    LanguageIdModel,
    fit_language_model,
    filter_by_language,
)
from shapegrid.llm.passages import FEATURE_BITS, PASSAGE_WORDS, FeatureSets
from shapegrid.llm.toxicity import ToxicityModel, fit_toxicity_model
from shapegrid.runtime import create_local_df
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_tables,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe du fa gi",
    "bb": "sch ung ber zt äu ich",
    "cc": "да не ко жи ры",
}


def assert_gradients_match(loss_fn, parameters, gradients):
    """Check the largest-magnitude entry of each gradient against a finite difference."""
    for values, gradient in zip(parameters, gradients, strict=True):
        max_index = np.abs(gradient).argmax()
        base_loss = loss_fn()
        values.flat[max_index] += 1e-6
        assert (loss_fn() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_conv_net_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(0, 0.3, (width, 256, NUM_FILTERS)) for width in KERNEL_WIDTHS]
    network = ByteConvNet(
        kernels, rng.normal(0, 0.3, (len(KERNEL_WIDTHS) * NUM_FILTERS, 3)), np.zeros(3)
    )
    windows = rng.integers(0, 256, (9, WINDOW_BYTES), np.uint8)
    labels = np.arange(9) % 3
    assert_gradients_match(
        lambda: -np.log(network.probabilities(windows)[np.arange(9), labels]).mean(),
        [*kernels, network.weights, network.bias],
        network.gradients(windows, labels),
    )


def test_factorization_machine_logits_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(
        0.1, rng.normal(0, 0.3, 16), rng.normal(0, 0.5, (16, 3))
    )
    multi_hot = rng.integers(0, 2, (8, 16)) * (np.arange(8) % 7 > 0)[:, None]
    labels = np.arange(8) % 2
    feature_sets = FeatureSets.of(pa.array([np.flatnonzero(row) for row in multi_hot]))
    interactions = (
        (multi_hot @ np.triu(machine.factors @ machine.factors.T, 1)) * multi_hot
    ).sum(axis=1)
    logits = (
        0.1
        + multi_hot @ machine.weights
        + interactions / np.sqrt(multi_hot.sum(axis=1).clip(1))
    )
    assert machine.logits(feature_sets) == pytest.approx(logits)
    assert_gradients_match(
        lambda: -np.log(
            np.abs(1 - labels - sigmoid(machine.logits(feature_sets)))
        ).mean(),
        [machine.weights, machine.factors],
        machine.gradients(feature_sets, labels)[2:],
    )


@pytest.fixture(scope="module")
def labelled_rows():
    return [
        (n, generate_text(n, 50, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def language_model(spark, labelled_rows):
    return fit_language_model(documents(spark, labelled_rows), max_docs=60, steps=100)


def test_language_id_uses_full_text_and_handles_edge_cases(cramped, language_model):
    mostly_bb_text = (
        generate_text(1, 300, SYLLABLES["cc"])
        + " "
        + generate_text(2, 5000, SYLLABLES["bb"])
    )
    cases = {
        mostly_bb_text: "bb",
        generate_text(900, 3, SYLLABLES["cc"]).upper(): "cc",
        make_edge_case_rows()[3][1]: "aa",
    }
    cases |= {None: "und", "": "und", "12 + 3 … 😀": "und"}
    rows = [(None, text) for text in cases] * 2
    docs = documents(cramped, rows)
    predictions = docs.select("text", language_model.identify()).collect()
    assert_equal_unordered(
        [(text, pred.lang) for text, pred in predictions],
        [(text, cases[text]) for _, text in rows],
    )
    assert all(
        pred.score == 0 if pred.lang == "und" else 0.8 < pred.score <= 1
        for _, pred in predictions
    )

    expected_df = documents(
        cramped, [row for row in rows if cases[row[1]] in ("aa", "cc")]
    )
    assert_equal_unordered(
        filter_by_language(docs, language_model, 0.5, ["aa", "cc"]).collect(),
        expected_df.collect(),
    )


def test_language_filter_keeps_mixed_allowed_languages_and_drops_unknown_scripts(
    spark, language_model
):
    mixed_text = " ".join(
        generate_text(5, 200, syllables).encode()[:600].decode(errors="ignore")
        for syllables in SYLLABLES.values()
    )
    unknown_texts = [
        generate_text(6, 40, syllables)
        for syllables in ("今 天 气 很 好", "न म स्ते आ प", "오 늘 날 씨")
    ]
    docs = documents(spark, enumerate([mixed_text, *unknown_texts]))
    predictions = [pred for (pred,) in docs.select(language_model.identify()).collect()]
    assert all(pred.lang in SYLLABLES and pred.score < 0.4 for pred in predictions)
    assert [
        row.doc_id for row in filter_by_language(docs, language_model, 0.4).collect()
    ] == [0]
    assert filter_by_language(docs, language_model, 0.4, ["aa"]).isEmpty()


def test_language_with_one_training_example_is_not_classified_as_noise(spark):
    rows = [(n, generate_text(n, 100), "aa") for n in range(500)] + [
        (500, generate_text(1, 40, SYLLABLES["cc"]), "cc")
    ]
    model = fit_language_model(documents(spark, rows), steps=200)
    assert (
        filter_by_language(
            documents(spark, [(1, generate_text(2, 40, SYLLABLES["cc"]))]), model, 0.8
        ).count()
        == 1
    )


def test_language_sampling_is_independent_of_row_order_and_partitioning(
    spark, labelled_rows, language_model
):
    refit_model = fit_language_model(
        documents(spark, labelled_rows[::-1]).repartition(5), max_docs=60, steps=100
    )
    assert np.array_equal(refit_model.network.weights, language_model.network.weights)


def test_language_model_without_labels_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert tuple(
        documents(spark, [(1, "word")]).select(model.identify()).first()[0]
    ) == ("und", 0.0)
    assert documents(spark, []).select(model.identify()).collect() == []


def test_language_model_trains_on_all_sections_of_long_text(spark):
    syllable_sets = ["sch ung ber zt äu ich", "да не ко жи ры", "qo wy xe zz"]
    long_text = " ".join(
        generate_text(n, 2500, syllables) for n, syllables in enumerate(syllable_sets)
    )
    rows = [
        (0, long_text, "long"),
        *((n, generate_text(n, 100), "aa") for n in range(1, 40)),
    ]
    model = fit_language_model(documents(spark, rows), steps=100)
    test_df = documents(
        spark,
        [
            (n, generate_text(-n, 30, syllables))
            for n, syllables in enumerate(syllable_sets, 1)
        ],
    )
    assert all(
        pred.lang == "long" and pred.score > 0.9
        for (pred,) in test_df.select(model.identify()).collect()
    )


def test_language_sampling_retains_heavily_duplicated_language(spark):
    unique_df = documents(
        spark, [(n, generate_text(n, 40, SYLLABLES["cc"]), "cc") for n in range(5)]
    )
    docs = unique_df.selectExpr(
        "doc_id", "explode(array_repeat(text, 20000)) AS text", "lang"
    )
    other_lang_df = documents(
        spark, [(n, generate_text(n, 40), "aa") for n in range(200)]
    ).select(*docs.columns)
    assert fit_language_model(
        docs.union(other_lang_df), max_docs=20, steps=8
    ).languages == ["aa", "cc"]


def test_tied_scores_resolve_to_first_language(spark):
    network = ByteConvNet.untrained(3)
    network.weights[:] = 0
    pred = (
        documents(spark, [(1, "word")])
        .select(LanguageIdModel(["aa", "bb"], network).identify())
        .first()[0]
    )
    assert tuple(pred) == ("aa", 0.333333)


def run_and_assert_deterministic(spark, monkeypatch, fit_fn_name, job, data_dirs):
    """Assert that the job returns the same rows for both directories, then return the first run's rows and model."""
    models = []
    original_fit = getattr(jobs, fit_fn_name)
    monkeypatch.setattr(
        jobs,
        fit_fn_name,
        lambda *tables: models.append(original_fit(*tables)) or models[-1],
    )
    first_rows, second_rows = (
        job(spark, input_dir).collect() for input_dir in data_dirs
    )
    assert_equal_unordered(first_rows, second_rows)
    return first_rows, models[0]


def reference_language_prediction(model, text):
    data = text.lower().encode()
    network = model.network
    totals = 0
    for start in range(0, len(data), STRIDE):
        window, pooled = (
            data[start : start + WINDOW_BYTES].ljust(WINDOW_BYTES, b"\0"),
            [],
        )
        for kernel in network.kernels:
            offsets = range(WINDOW_BYTES - len(kernel) + 1)
            activations = [
                sum(kernel[n, window[offset + n]] for n in range(len(kernel)))
                for offset in offsets
            ]
            pooled += list(np.max(activations, axis=0).clip(0))
        exp_logits = np.exp(pooled @ network.weights + network.bias)
        totals += exp_logits / exp_logits.sum() * min(len(data) - start, WINDOW_BYTES)
    return model.languages[totals[1:].argmax()], pytest.approx(
        totals[1:].max() / totals.sum(), abs=1e-5
    )


def test_language_job_predicts_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path, monkeypatch
):
    wrong_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    relabelled_dir = write_tables(
        tmp_path,
        documents=jobs.read_table(spark, data_dir).selectExpr(
            "doc_id", "text", wrong_label_expr
        ),
    )
    data_dirs = [data_dir, relabelled_dir]
    predictions, model = run_and_assert_deterministic(
        spark, monkeypatch, "fit_language_model", jobs.predict_languages, data_dirs
    )

    true_labels = dict(read_rows(data_dir, columns=["doc_id", "lang"]))
    texts = dict(read_rows(data_dir))
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    for row in predictions[:40]:
        assert (row.lang_pred, row.score) == reference_language_prediction(
            model, texts[row.doc_id]
        )


def test_toxicity_model_learns_interactions_that_linear_model_cannot(spark):
    # Each insult is toxic with only one of the two groups, so no single word predicts the label.
    rng, rows, label_rows = random.Random(0), [], []
    for n in range(1500):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                n,
                f"{generate_text(n, 8, 'ka lo mi')} {['grub', 'slime'][insult]} {['zorks', 'blips'][group]}",
            )
        )
        label_rows.append((n, int(insult == group)))
    docs = documents(spark, rows)
    labels = create_local_df(spark, label_rows[300:], "doc_id bigint, toxic int")

    def held_out_accuracy(rank):
        model = fit_toxicity_model(docs, labels, steps=300, rank=rank)
        scores = docs.where("doc_id < 300").select("doc_id", model.score()).collect()
        return np.mean([(score >= 0.5) == label_rows[n][1] for n, score in scores])

    assert held_out_accuracy(rank=0) < 0.8 and held_out_accuracy(rank=8) > 0.97


@pytest.mark.parametrize(("stem", "harmless"), [("zot", "zon"), ("grubl", "grubs")])
def test_toxicity_model_generalizes_to_unseen_inflections(spark, stem, harmless):
    rows = [
        (n, f"{generate_text(n, 10)} {harmless if n % 4 else stem}{'aeiou'[n % 5]}")
        for n in range(200)
    ]
    labels = create_local_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(documents(spark, rows), labels, steps=200)
    test_df = documents(
        spark,
        [
            (n, f"{generate_text(-1, 10)} {word}ynx")
            for n, word in enumerate([harmless, stem])
        ],
    )
    scores = dict(test_df.select("doc_id", model.score()).collect())
    assert scores[0] < 0.5 < scores[1]


def test_toxicity_model_handles_edge_case_rows_and_labels(cramped):
    rows = [
        (n, generate_text(n, 10) + " Grub!" * (n % 4 == 0)) for n in range(200)
    ] + make_edge_case_rows()
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9000, 0),
        (9010, 0),
    ]
    labels = create_local_df(cramped, label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity_model(
        documents(cramped, rows), labels, max_docs=150, steps=200
    )
    trailing_insult_text = "ka " * 100_000 + "grub"
    scores = (
        documents(cramped, [*rows, (1, trailing_insult_text)])
        .select("text", model.score())
        .collect()
    )
    assert len(scores) == len(rows) + 1 and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[None] == scores[""] < 0.5 < scores[trailing_insult_text]


def test_toxicity_model_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_local_df(spark, [], "doc_id bigint, toxic int")
    )
    assert documents(spark, [(1, "word")]).select(model.score()).first()[0] < 0.5
    assert documents(spark, []).select(model.score()).collect() == []


def test_toxicity_model_learns_large_vocabulary(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(12_000)]
    rows = [(n, f"{generate_text(n, 3)} {words[n % 12_000]}") for n in range(36_000)]
    labels = create_local_df(
        spark, [(n, n % 2) for n, _ in rows], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    test_df = documents(
        spark, [(n, f"{word} {generate_text(-n, 3)}") for n, word in enumerate(words)]
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == n % 2
                for n, score in test_df.select("doc_id", model.score()).collect()
            ]
        )
        > 0.95
    )


def test_toxicity_model_learns_insult_at_end_of_long_texts(spark):
    rows = [(n, generate_text(n, 1500) + " zot" * (n % 4 == 0)) for n in range(120)]
    labels = create_local_df(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(documents(spark, rows), labels, steps=200)
    test_df = documents(
        spark, [(0, generate_text(-1, 200)), (1, f"zot {generate_text(-1, 200)}")]
    )
    scores = dict(test_df.select("doc_id", model.score()).collect())
    assert scores[0] < 0.5 < scores[1]


def test_toxicity_threshold_is_inclusive(spark, tmp_path, monkeypatch):
    constant_model = ToxicityModel(FactorizationMachine.linear(0, np.zeros(1)))
    monkeypatch.setattr(jobs, "fit_toxicity_model", lambda *_: constant_model)
    input_dir = write_tables(
        tmp_path,
        documents=documents(spark, [(1, "word")]),
        labels=spark.range(1).toDF("doc_id"),
    )
    assert jobs.score_toxicity(spark, input_dir).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]


def reference_toxicity_score(machine, text):
    def mix64(value):
        value = value * 0x9E3779B97F4A7C15 % 2**64
        return (value ^ value >> 31) * 0x9E3779B97F4A7C15 % 2**64

    def hash_feature(term, is_whole_word):
        total = sum(
            mix64(position << 21 | ord(char)) for position, char in enumerate(term)
        )
        return mix64(total + is_whole_word) >> 64 - FEATURE_BITS

    words = re.findall(r"[^\W_]+", text.lower())
    logits = []
    for start in range(0, max(len(words) - PASSAGE_WORDS // 2, 1), PASSAGE_WORDS // 2):
        passage = set(words[start : start + PASSAGE_WORDS])
        stems = {
            word[:size]
            for word, size in itertools.product(passage, range(3, 8))
            if size <= len(word)
        }
        features = np.array(
            [
                *{hash_feature(word, 1) for word in passage}
                | {hash_feature(stem, 0) for stem in stems}
            ],
            int,
        )
        factors = machine.factors[features % len(machine.factors)]
        interactions = (
            np.triu(factors @ factors.T, 1).sum() / max(len(features), 1) ** 0.5
        )
        logits.append(machine.bias + machine.weights[features].sum() + interactions)
    return pytest.approx(1 / (1 + np.exp(-max(logits)) * len(logits) ** 0.2), abs=1e-4)


def test_toxicity_job_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path, monkeypatch
):
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    docs, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    relabelled_dir = write_tables(
        tmp_path,
        documents=docs.repartition(3),
        labels=labels.selectExpr("doc_id", flipped_label_expr),
    )
    data_dirs = [data_dir, relabelled_dir]
    predictions, model = run_and_assert_deterministic(
        spark, monkeypatch, "fit_toxicity_model", jobs.score_toxicity, data_dirs
    )

    true_labels = dict(read_rows(data_dir, "labels", ["doc_id", "toxic"]))
    texts = dict(read_rows(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    clean_scores, toxic_scores = (
        np.array([row.score for row in held_out if true_labels[row.doc_id] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.92
    )
    assert all(
        row.score == reference_toxicity_score(model.machine, texts[row.doc_id])
        for row in held_out
    )

    clean_texts = [
        texts[row.doc_id]
        for row in predictions
        if true_labels.get(row.doc_id) == 0 and not row.predicted
    ]
    assert (
        len(clean_texts) > 300
        and documents(spark, [(1, " ".join(clean_texts))])
        .select(model.score())
        .first()[0]
        < 0.5
    )
