"""Join keys for fuzzy matching: an item shares a key with every text containing it within its edit distance limit.

In any match, either the item's last piece matches exactly, or another piece does and the next one has at
most one edit (see :class:`~shapegrid.llm.edit_search.PieceIndex`). Each key therefore combines the hash of a
piece's suffix with the hash of one of the next two character windows. An edit in the first window shifts
the second by at most one position. The last piece's hash is a key by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from shapegrid.llm.batches import flatten_code_points, expand_counts
from shapegrid.llm.stretches import hash_substrings
from shapegrid.operators.membership import BloomBits

# Suffix widths for hashing; each piece uses the largest that fits. Each width costs one pass over a text.
_WIDTHS = np.array([1, 3, 5, 7, 9, 17])
_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)


def compute_item_keys(
    items: Sequence[str], error_rate: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``number, width, piece, hashed`` batches for normalised items, pairing each join key with its piece hash."""
    codes, bounds = flatten_code_points(items)
    lengths = np.diff(bounds) - 1
    piece_counts = np.where(lengths > 0, (error_rate * lengths).astype(np.int64) + 1, 0)
    item_idx, piece_idx = expand_counts(piece_counts)
    start, end = (
        bounds[item_idx] + lengths[item_idx] * i // piece_counts[item_idx]
        for i in (piece_idx, piece_idx + 1)
    )
    widths = _WIDTHS[_WIDTHS.searchsorted(end - start, "right") - 1]
    is_last = piece_idx == piece_counts[item_idx] - 1
    for width in np.unique(widths).tolist():
        indices = np.flatnonzero(widths == width)
        piece_hashes = _hash_windows(codes, width)[end[indices] - width]
        for combined_hashes in list(
            _combine_with_next_piece(
                codes, width, piece_hashes, end[indices], shifts=[0]
            )
        ) or [piece_hashes]:
            keys = np.where(is_last[indices], piece_hashes, combined_hashes)
            columns = [
                item_idx[indices],
                widths[indices],
                piece_hashes.view(np.int64),
                keys.view(np.int64),
            ]
            yield pa.record_batch(columns, names=["number", "width", "piece", "hashed"])


def compute_text_keys(
    texts: Sequence[str], widths: Iterable[int], bloom_filter: BloomBits
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and join keys for each normalised text's distinct keys that pass ``bloom_filter``.

    The filter holds both piece hashes and join keys; the keys are bitwise inverted to distinguish them.
    """
    codes, bounds = flatten_code_points(texts)
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        hashes = _hash_windows(codes, width)[: len(codes)]
        starts = bloom_filter.passes(hashes)
        for keys in (
            hashes[starts],
            *_combine_with_next_piece(
                codes, width, hashes[starts], starts + width, shifts=[-1, 0, 1]
            ),
        ):
            hits = bloom_filter.passes(~keys)
            candidates.append(
                [
                    bounds.searchsorted(starts[hits], "right") - 1,
                    keys[hits].view(np.int64),
                ]
            )
    return tuple(np.unique(np.hstack(candidates), axis=1))


def _combine_with_next_piece(
    codes: np.ndarray,
    width: int,
    piece_hashes: np.ndarray,
    piece_ends: np.ndarray,
    shifts: list[int],
) -> Iterator[np.ndarray]:
    """Yield piece hashes combined with the first half of the next window, then with its second half at each shift."""
    if half_width := width // 2:
        half_hashes = _hash_windows(codes, half_width)
        for part, offset in [(1, 0), *((2, half_width + shift) for shift in shifts)]:
            yield _finalize_hashes(
                _finalize_hashes(piece_hashes + part) + half_hashes[piece_ends + offset]
            )


def _hash_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-character window at each position, zero-padding to allow lookups slightly past the end."""
    return _finalize_hashes(hash_substrings(np.pad(codes, (0, 3 * _WIDTHS[-1])), width))


def _finalize_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _MULTIPLIER
    return hashes ^ hashes >> 32
