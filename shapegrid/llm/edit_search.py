"""Approximate substring search within a single task: filter by exact piece matches, then verify with Myers' algorithm."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick


def normalize_text(text: str) -> str:
    """Lowercase the text, and trim and collapse its whitespace, for comparison."""
    return " ".join(text.lower().split())


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    One column of the edit matrix is encoded as two bit vectors, its positive and negative vertical
    deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching").
    """
    char_masks: dict[str, int] = defaultdict(int)
    for row, char in enumerate(pattern):
        char_masks[char] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            if not (min_distance := min(min_distance, distance)):
                break
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


class PieceIndex:
    """An index of normalised items, each split into ``k + 1`` pieces for an edit budget of ``k``.

    By the pigeonhole principle, any match contains one piece exactly. Likewise, in cyclic order, some
    exact piece is followed by one with at most one edit, so one half of that piece also matches exactly.
    Hits without such a half are skipped. A piece that repeats within an item is indexed once for all its
    positions and bypasses this check, so a long run of one character costs only one step per hit.
    """

    def __init__(self, items: Sequence[str], error_rate: float) -> None:
        self.items = list(items)
        self.budgets = [int(error_rate * len(item)) for item in items]
        postings_by_piece = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(
            zip(items, self.budgets, strict=True)
        ):
            for piece, piece_info in _split_into_pieces(item, max_edits).items():
                postings_by_piece[piece].append((item_idx, *piece_info))
        self.pieces = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self.pieces.add_word(piece, postings)
        self.pieces.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(item index, distance)`` for each item found in the normalised text within its edit budget."""
        ranges_by_item = defaultdict(list)
        for hit_end, postings in self.pieces.iter(text) if self.items else ():
            for (
                item_idx,
                first_end,
                last_end,
                first_half,
                second_half,
                low,
                high,
            ) in postings:
                start = hit_end - last_end
                context = text[max(start + low, 0) : max(start + high, 0)]
                if first_half in context or second_half in context:
                    end = hit_end - first_end + len(self.items[item_idx])
                    max_edits = self.budgets[item_idx]
                    _merge_range(
                        ranges_by_item[item_idx],
                        max(start - max_edits, 0),
                        end + max_edits,
                    )
        for item_idx, ranges in ranges_by_item.items():
            distance = min(
                substring_edit_distance(self.items[item_idx], text[low:high])
                for low, high in ranges
            )
            if distance <= self.budgets[item_idx]:
                yield item_idx, distance


def _split_into_pieces(item: str, max_edits: int) -> dict[str, tuple]:
    """Map each distinct piece to its first and last end offsets, the next piece's halves, and their search range."""
    spans = list(
        pairwise(len(item) * n // (max_edits + 1) for n in range(max_edits + 2))
    )
    pieces = {}
    for (start, end), (next_start, next_end) in zip(
        spans, spans[1:] + spans[:1], strict=True
    ):
        piece = item[start:end]
        mid = (next_start + next_end) // 2
        margin = 0 if next_start else max_edits
        if piece in pieces:
            pieces[piece] = pieces[piece][0], end - 1, "", "", 0, 0
        else:
            pieces[piece] = (
                end - 1,
                end - 1,
                item[next_start:mid],
                item[mid:next_end],
                next_start - margin,
                next_end + margin + 1,
            )
    return pieces


def _merge_range(ranges: list[tuple[int, int]], low: int, high: int) -> None:
    """Append the range around the latest hit, merging overlapping ranges so that no character is verified twice."""
    while ranges and ranges[-1][1] >= low:
        prev_low, prev_high = ranges.pop()
        low = min(low, prev_low)
        high = max(high, prev_high)
    ranges.append((low, high))
