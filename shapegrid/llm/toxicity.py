"""Toxicity scoring with a factorization machine, which also learns pairwise term interactions.

A text is scored by its most toxic passage, so surrounding text does not dilute an insult and harmless
words do not accumulate into a high score in a long text. Labels apply to whole texts, so executors first
count terms by label and select each text's most likely toxic passage. The model is trained on those passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.llm.batches import blocks, pieces
from shapegrid.llm.corpus import balanced_sample, salted_join, stage, text_checksum
from shapegrid.llm.factorization import (
    COMMON_FEATURE_FRACTION,
    NUM_FEATURES,
    RANK,
    FactorizationMachine,
    sigmoid,
)
from shapegrid.llm.passages import (
    FeatureSets,
    extract_passage_features,
    extract_text_features,
)
from shapegrid.runtime import scratch_scope

MAX_TRAINING_DOCS = 40_000
TRAINING_STEPS = 800

# Sized so that the terms and factors of one chunk of text fit in the CPU cache.
_PIECE_BYTES = 1 << 17
# Limits each collect to at most 25 MB of passages.
_TEXTS_PER_COLLECT = 4096

_WEIGHT_RATE, _SLOWEST_PACE = 0.15, 0.001

# Each passage risks a false positive, so a text's odds are divided by its passage count raised to this power.
_DISCOUNT = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over hashed words and stems. With feature hashing, no term is out of vocabulary."""

    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, assuming balanced classes.

        Texts are never truncated. Null and empty texts get the score of an empty passage. Scoring
        needs no shuffle and is independent of ids, duplicate rows and other columns.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self.machine)

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            chunks = (
                extract_passage_features(texts[rows])
                for rows in pieces(texts, _PIECE_BYTES)
            )
            aggregates = [
                _aggregate_logits_by_text(
                    broadcast_model.value.logits(passages), text_starts
                )
                for passages, text_starts in chunks
            ]
            max_logits, passage_counts = np.hstack(aggregates)
            return pa.array(
                sigmoid(max_logits - _DISCOUNT * np.log(passage_counts)).round(6)
            )

        return score_toxicity(
            (F.col(text) if isinstance(text, str) else text).cast("string")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    steps: int = TRAINING_STEPS,
    rank: int = RANK,
) -> ToxicityModel:
    """Train on the documents that have a ``doc_id, toxic`` row in ``labels``. Rank 0 gives a linear model.

    Uses a class-balanced sample of at most ``max_docs`` distinct texts. Each is read in full, and one passage
    per text is collected to the driver. Null ids and labels are skipped, rows are deduplicated, and a text
    with conflicting labels is treated as toxic. With no labelled documents, every text scores below 0.5.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"),
        F.col("toxic").cast("boolean").cast("int").alias("label"),
    )
    with scratch_scope(docs.sparkSession):
        checksums = stage(docs.select(F.col("doc_id").cast("long"), text_checksum()))
        labelled = salted_join(
            checksums, doc_labels.dropna().distinct(), ["doc_id"], spread_by="checksum"
        )
        sample = balanced_sample(
            docs,
            labelled.groupBy("checksum").agg(F.max("label").alias("label")),
            max_docs,
        )
        term_weights, learning_rates = _compute_term_weights(sample)
        passages = _select_most_toxic_passages(
            sample, FactorizationMachine.linear(0, term_weights)
        )
    examples = FeatureSets.of(passages["features"].combine_chunks())
    return ToxicityModel(
        FactorizationMachine.train(
            examples, passages["label"].to_numpy(), learning_rates, steps, rank
        )
    )


def _compute_term_weights(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's toxicity weight, used to select passages, and its learning rate.

    Both scale with the squared log odds ratio, so a few discriminative terms are learned before many
    incidental ones. Rare terms that do not recur in toxic texts could only overfit, so they get a low rate.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            terms = extract_text_features(block["text"])
            features, inverse, text_counts = np.unique(
                terms.features, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse,
                np.repeat(block["label"].to_numpy(), np.diff(terms.bounds)),
                len(features),
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "texts": text_counts,
                    "toxic": toxic_counts.astype(np.int64),
                }
            )

    num_texts, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    scaled_clean = (
        (F.col("texts") - F.col("toxic")) * num_toxic / max(num_texts - num_toxic, 1)
    )
    ratio = (F.col("toxic") + 1) / (scaled_clean + 1)
    frequency = (F.col("toxic") + scaled_clean) / max(2 * num_toxic, 1)
    importance = F.pow(F.log(ratio), 2)
    frequency_weight = F.pow(F.least(frequency / COMMON_FEATURE_FRACTION, F.lit(1)), 2)
    feature_stats = (
        sample.mapInArrow(count_terms, "feature int, texts bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .select(
            "feature",
            F.when(ratio > 2, importance).otherwise(0).cast("float").alias("suspicion"),
            (
                _WEIGHT_RATE
                * importance
                * F.when(ratio > 2, 1).otherwise(frequency_weight)
            )
            .cast("float")
            .alias("pace"),
        )
        .where(F.col("pace") > _SLOWEST_PACE)
        .toArrow()
    )
    term_weights = np.zeros(NUM_FEATURES, np.float32)
    learning_rates = np.full(NUM_FEATURES, _SLOWEST_PACE, np.float32)
    features = feature_stats["feature"].to_numpy()
    term_weights[features], learning_rates[features] = (
        feature_stats["suspicion"],
        feature_stats["pace"],
    )
    return term_weights, learning_rates


def _select_most_toxic_passages(
    sample: DataFrame, model: FactorizationMachine
) -> pa.Table:
    """Return ``label, features`` for each text's highest-scoring passage, taking the earliest on a tie."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def select_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _PIECE_BYTES):
            passages, text_starts = extract_passage_features(block["text"])
            logits = broadcast_model.value.logits(passages)
            max_indices = np.flatnonzero(
                logits == np.repeat(*_aggregate_logits_by_text(logits, text_starts))
            )
            selected = passages.take(max_indices[max_indices.searchsorted(text_starts)])
            yield block.select(["checksum", "label"]).append_column(
                "features", selected.to_arrow()
            )

    num_shards = sample.count() // _TEXTS_PER_COLLECT + 1
    shards = (
        sample.where(F.pmod("checksum", F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    tables = [
        shard.mapInArrow(
            select_passages, "checksum bigint, label int, features array<int>"
        ).toArrow()
        for shard in shards
    ]
    broadcast_model.destroy()
    return pa.concat_tables(tables).sort_by("checksum")


def _aggregate_logits_by_text(
    logits: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum logit and passage count."""
    return np.maximum.reduceat(logits, text_starts), np.diff(
        text_starts, append=len(logits)
    )
