"""Feature hashing of texts split into overlapping passages of words, computed within a single task."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shapegrid.llm.batches import flatten_code_points, expand_counts

FEATURE_BITS = 22

# The stride is half the passage length, so two words at most one stride apart always share a passage.
PASSAGE_WORDS = 256

# Word prefixes are also features, so that an unseen inflection shares a term with a known one.
STEM_LENGTHS = range(3, 8)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FeatureSets(NamedTuple):
    """Feature sets in CSR layout: a flat feature array, and each set's start offset plus the final end offset."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> FeatureSets:
        return cls(
            lists.flatten().to_numpy(),
            lists.offsets.to_numpy() - lists.offsets[0].as_py(),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds, self.features)

    def take(self, indices: np.ndarray) -> FeatureSets:
        return FeatureSets.of(self.to_arrow().take(indices))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per set, given one scalar or row for each entry in ``features``."""
        is_nonempty = np.diff(self.bounds) > 0
        totals = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
        totals[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return totals

    def sums_by_feature(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features and, for each, the sum of ``rows`` (one per set) over the sets containing it."""
        set_idx = np.repeat(np.arange(len(rows)), np.diff(self.bounds))
        entries = np.sort(self.features.astype(np.int64) << 32 | set_idx)
        features = entries >> 32
        set_idx = entries.astype(np.int32)
        is_first = np.diff(features, prepend=-1) > 0
        totals = rows.take(set_idx[is_first], axis=0)
        # Most features occur in only one set and need no aggregation.
        is_singleton = is_first & np.roll(is_first, -1)
        totals[~is_singleton[is_first]] = np.add.reduceat(
            rows.take(set_idx[~is_singleton], axis=0),
            np.flatnonzero(is_first[~is_singleton]),
        )
        return features[is_first], totals


def extract_passage_features(texts: pa.Array) -> tuple[FeatureSets, np.ndarray]:
    """Return one feature set per passage and the index of each text's first passage.

    A text without words has one empty passage.
    """
    features, word_idx, bounds = _hash_terms(texts)
    text_idx, word_pos = expand_counts(np.diff(bounds))
    passage_counts = np.maximum(-(-np.diff(bounds) // (PASSAGE_WORDS // 2)) - 1, 1)
    offsets = np.cumsum(passage_counts) - passage_counts
    stride_idx = word_pos // (PASSAGE_WORDS // 2)
    passage_idx = offsets[text_idx] + np.stack(
        [
            np.maximum(stride_idx - 1, 0),
            np.minimum(stride_idx, passage_counts[text_idx] - 1),
        ]
    )
    return (
        _build_feature_sets(
            passage_idx.take(word_idx, axis=1), features, passage_counts.sum()
        ),
        offsets,
    )


def extract_text_features(texts: pa.Array) -> FeatureSets:
    """Return one feature set per text."""
    features, word_idx, bounds = _hash_terms(texts)
    return _build_feature_sets(
        expand_counts(np.diff(bounds))[0][word_idx], features, len(texts)
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed features of all words and stems, each feature's word index, and the per-text word offsets.

    A word is a lowercased run of letters, marks and digits. A term's hash is a sum over its characters
    and their positions, so all stem hashes can be derived from a single prefix sum.
    """
    codes, bounds = flatten_code_points(pc.utf8_lower(texts.fill_null("")).to_pylist())
    distinct_codes = np.flatnonzero(np.bincount(codes))
    is_word_char = np.zeros(distinct_codes[-1] + 1, bool)
    is_word_char[distinct_codes] = [
        unicodedata.category(chr(code))[0] in "LMN" for code in distinct_codes
    ]
    in_word = is_word_char[codes]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths

    char_positions = (np.arange(lengths.sum()) - np.repeat(offsets, lengths)).view(
        np.uint64
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(_mix_hashes(char_positions << 21 | codes[in_word]))
    )
    words_by_stem_length = {
        length: np.flatnonzero(lengths >= length) for length in STEM_LENGTHS
    }
    stem_hashes = (
        prefix_sums[offsets[idx] + length] - prefix_sums[offsets[idx]]
        for length, idx in words_by_stem_length.items()
    )
    # Add one to distinguish a whole word from a stem with the same spelling.
    hashes = np.concatenate(
        [prefix_sums[offsets + lengths] - prefix_sums[offsets] + 1, *stem_hashes]
    )
    features = (_mix_hashes(hashes) >> 64 - FEATURE_BITS).view(np.int64)
    return (
        features,
        np.concatenate([np.arange(len(lengths)), *words_by_stem_length.values()]),
        starts.searchsorted(bounds),
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    values ^= values >> 31
    values *= _MULTIPLIER
    return values


def _build_feature_sets(
    set_idx: np.ndarray, features: np.ndarray, num_sets: int
) -> FeatureSets:
    entries = np.sort(set_idx << FEATURE_BITS | features, axis=None)
    entries = entries[np.diff(entries, prepend=-1) > 0]
    bounds = entries.searchsorted(np.arange(num_sets + 1) << FEATURE_BITS)
    return FeatureSets((entries & (1 << FEATURE_BITS) - 1).astype(np.int32), bounds)
