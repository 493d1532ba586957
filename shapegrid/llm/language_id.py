"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.batches import pieces
from shapegrid.llm.byte_network import ByteConvNet, split_into_windows
from shapegrid.llm.corpus import balanced_sample, text_checksum, text_or_empty
from shapegrid.llm.window_training import train_network
from shapegrid.runtime import scratch_scope

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 12_000
TRAINING_STEPS = 600

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdModel:
    """A language classifier: the sorted language labels and the trained network (None if there are no labels).

    The network's first class is reserved for unknown languages, such as text in another script.
    """

    languages: list[str]
    network: ByteConvNet | None

    def identify(self, text: Column | str = "text") -> Column:
        """Return a ``lang, score`` struct: the most likely language and its probability, averaged over the text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties resolve to the first language. Only the text is sent to Python and there is no
        shuffle, so ids, duplicate rows and other columns do not affect the result.
        """

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(texts[rows]) for rows in pieces(texts)]
            )

        return predict_language(_as_string(text))

    def share_in(
        self, languages: Collection[str], text: Column | str = "text"
    ) -> Column:
        """Return the fraction (0 to 1) of a text in any of ``languages``, or 0 if :meth:`identify` returns ``und``."""
        class_mask = np.array([False, *(lang in languages for lang in self.languages)])

        @F.arrow_udf("double")
        def compute_language_share(texts: pa.Array) -> pa.Array:
            shares = [
                self._chances(texts[rows])[:, class_mask].sum(axis=1)
                for rows in pieces(texts)
            ]
            return pa.array(np.concatenate(shares).round(6))

        return compute_language_share(_as_string(text))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        probs = self._chances(texts)
        # Zero out the unknown class so that argmax selects "und" only for unscored texts.
        probs[:, 0] = 0
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(probs.max(axis=1).round(6))], ["lang", "score"]
        )

    def _chances(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities averaged over each text's bytes, or all zeros for an unscored text."""
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            windows, text_idx, byte_counts = split_into_windows(
                pc.if_else(pc.match_substring_regex(texts, _LETTER), texts, "")
            )
            np.add.at(
                totals,
                text_idx,
                self.network.probabilities(windows) * byte_counts[:, None],
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    max_docs: int = MAX_TRAINING_DOCS,
    steps: int = TRAINING_STEPS,
) -> LanguageIdModel:
    """Train on labelled rows whose text contains a letter. Empty input yields a model with no languages.

    Samples at most ``max_docs`` distinct texts, balanced across languages, and uses each in full.
    Training runs on the executors, and only weight updates are collected.
    """
    labelled_df = docs.select(
        F.col(label).cast("string").alias("label"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.where(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    with scratch_scope(docs.sparkSession):
        sample_df = balanced_sample(
            labelled_df, labelled_df.select("label", text_checksum()), max_docs
        )
        languages = sorted(
            lang for (lang,) in sample_df.select("label").distinct().collect()
        )
        if not languages:
            return LanguageIdModel([], None)
        indexed_df = sample_df.withColumn(
            "label", F.array_position(F.lit(languages), F.col("label")).cast("int")
        )
        return LanguageIdModel(languages, train_network(indexed_df, steps))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the rows whose probabilities for ``languages`` sum to at least ``min_score``, preserving all columns.

    A text may therefore mix any number of target languages. ``languages`` defaults to all of the model's
    languages. Rows identified as ``und`` are always dropped.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    target_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return docs.where(model.share_in(target_languages) >= min_score)


def _as_string(text: Column | str) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("string")
