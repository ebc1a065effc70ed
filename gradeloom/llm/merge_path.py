"""Align two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through the grid of A and B tokens.
A binary search along a diagonal locates the path after any number of moves without tracing it.
The merge can therefore be split into partitions with equal move counts, regardless of text and
token lengths. The partitions are independent and are processed together with vectorized operations.

The result has one step per overlap of an A token and a B token, indicating which token ends there.
"""

import numpy as np

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
MOVES_PER_PARTITION = 128

_END_SENTINEL = np.iinfo(np.int64).max


def find_split_points(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Count the A offsets consumed in the first ``diagonals`` moves. Ties consume A first."""
    low = np.maximum(0, diagonals - len(b_ends))
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        search_right = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[search_right]] = middle[search_right] + 1
        high[active[~search_right]] = middle[~search_right]
    return low


def _merge_partitions(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_idx: np.ndarray,
    b_idx: np.ndarray,
    n_moves: int,
) -> np.ndarray:
    """Run the merge in every partition and return the steps, indexed by move and partition.

    A shared end offset takes two moves; the second covers no bytes and emits 0.
    """
    a_ends, b_ends = (
        np.append(ends, np.full(n_moves + 1, _END_SENTINEL))
        for ends in (a_ends, b_ends)
    )
    steps = np.empty((n_moves, len(a_idx)), np.uint8)
    is_nonempty = True
    for overlaps in steps:
        a_end = a_ends.take(a_idx)
        b_end = b_ends.take(b_idx)
        advance_a = a_end <= b_end
        overlaps[:] = (advance_a + (b_end <= a_end) * np.uint8(B_ENDS)) * is_nonempty
        a_idx = a_idx + advance_a
        b_idx = b_idx + ~advance_a
        is_nonempty = overlaps != BOTH_END
    return steps


def _concat_partitions(steps: np.ndarray) -> np.ndarray:
    """Concatenate the partitions' steps, allowing alignment groups to span partition boundaries.

    If a boundary separates the two moves of a shared end offset, the group is already complete, so
    the next partition's first overlap is marked empty.
    """
    steps[0, 1:][steps[-1, :-1] == BOTH_END] = 0
    return steps.T.ravel()


def merge_token_boundaries(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    text_offsets: np.ndarray,
    partition_size: int = MOVES_PER_PARTITION,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two strictly increasing arrays of end offsets, with equal last values, into steps.

    ``text_offsets`` counts the A and B tokens before each text, and is returned as step offsets.
    """
    n_moves = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, n_moves, partition_size)
    a_idx = find_split_points(a_ends, b_ends, diagonals)
    path = _concat_partitions(
        _merge_partitions(a_ends, b_ends, a_idx, diagonals - a_idx, partition_size)
    )[:n_moves]
    overlap_indices = np.flatnonzero(path != 0)
    return path[overlap_indices], np.searchsorted(overlap_indices, text_offsets)


def token_indices(steps: np.ndarray, side: int) -> np.ndarray:
    """Return the index of the token containing each step, on side ``A_ENDS`` or ``B_ENDS``."""
    is_token_end = (steps & side) != 0
    return is_token_end.cumsum() - is_token_end
