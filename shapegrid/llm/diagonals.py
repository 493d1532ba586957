"""Align two tokenisations of the same bytes within a single task, using diagonal skipping.

An alignment is a path of links, each a pair of tokens whose byte ranges overlap. A link's *move* is a bit
mask of the tokens that end there: ``A_ENDS``, ``B_ENDS``, or both, which closes a group. Where the
tokenisations agree, the path follows a diagonal, along which the shift between the two indices is constant.
"""

from __future__ import annotations

import numpy as np

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS

# Approximate number of tokens per lane. Lanes are chunks processed together with vectorised operations.
_LANE_TOKENS = 96


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return the move of each link, given the strictly increasing byte offsets at which each side's tokens end.

    The final offsets must be equal. Texts may be concatenated, since the end of a text always closes a group.
    """
    # Entry i + j holds the move for tokens i and j. Entries on a diagonal keep their initial value.
    moves = np.full(len(a_ends) + len(b_ends), BOTH_END, np.uint8)
    i, shift, stop = _lanes(a_ends, b_ends)
    while (i < stop).any():
        _skip_diagonals(a_ends, b_ends, i, shift, stop)
        active_lanes = np.flatnonzero(i < stop)
        i = i[active_lanes]
        shift = shift[active_lanes]
        stop = stop[active_lanes]
        _resolve_groups(a_ends, b_ends, i, shift, moves)
    # A link at which both tokens end occupies two entries, so drop one of each pair.
    return np.delete(moves, np.flatnonzero(moves == BOTH_END)[::2])


def linked_token_indices(moves: np.ndarray, side: int) -> np.ndarray:
    """Return each link's token index on the given side, either ``A_ENDS`` or ``B_ENDS``."""
    is_token_end = moves & side > 0
    return np.cumsum(is_token_end) - is_token_end


def _lanes(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in A, initial shift and exclusive stop index. Lanes start at group boundaries."""
    i = np.arange(_LANE_TOKENS, len(a_ends), _LANE_TOKENS)
    j = b_ends.searchsorted(a_ends[i - 1]) + 1
    is_boundary = a_ends[i - 1] == b_ends[j - 1]
    return (
        np.append(0, i[is_boundary]),
        np.append(0, (j - i)[is_boundary]),
        np.append(i[is_boundary], len(a_ends)),
    )


def _skip_diagonals(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> None:
    """Advance each lane past its run of one-to-one links with a galloping search (1, 2, 4, ... tokens per probe).

    Every end offset in a probe is compared, since a group with as many A as B tokens leaves the shift unchanged.
    """
    active_lanes, width = np.arange(len(i)), 1
    while len(active_lanes):
        probe = i[active_lanes] + np.arange(width)[:, None]
        ends_match = a_ends.take(probe, mode="clip") == b_ends.take(
            probe + shift[active_lanes], mode="clip"
        )
        num_matched = np.logical_and.accumulate(
            ends_match & (probe < stop[active_lanes])
        ).sum(axis=0)
        i[active_lanes] += num_matched
        active_lanes = active_lanes[num_matched == width]
        width = 2 * width


def _resolve_groups(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    shift: np.ndarray,
    moves: np.ndarray,
) -> None:
    """Align one mismatched group per lane, always advancing the token that ends first, and update the lane's shift."""
    active_lanes = np.arange(len(i))
    while len(active_lanes):
        a_idx = i[active_lanes]
        b_idx = a_idx + shift[active_lanes]
        end_diff = a_ends[a_idx] - b_ends[b_idx]
        moves[a_idx + b_idx] = (end_diff <= 0) * A_ENDS + (end_diff >= 0) * B_ENDS
        i[active_lanes] += end_diff <= 0
        shift[active_lanes] += np.sign(end_diff)
        active_lanes = active_lanes[end_diff != 0]
