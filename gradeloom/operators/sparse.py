"""Sparse matrix products for use inside tasks.

Rows of similar length are padded into small dense slabs, so that a product is one gather and one
batched multiplication per slab.
"""

import numpy as np

_CHUNK_ENTRIES = 8_192

# The number of rows, and per slab: its rows, their columns, and their values.
SparseMatrix = tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]
# The product of the first two matrices, plus the third.
FactoredMatrix = tuple[SparseMatrix, SparseMatrix, SparseMatrix]


def from_entries(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int
) -> SparseMatrix:
    """The matrix of ``height`` rows that holds ``values`` at ``(rows, columns)``."""
    order = np.argsort(rows, kind="stable")
    columns = columns[order].astype(np.min_scalar_type(columns.max(initial=0)))
    values = values[order]
    lengths = np.bincount(rows, minlength=height)
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)].astype(
        np.int32
    )
    slabs = []
    while len(by_length):
        width = lengths[by_length[0]]
        members, by_length = np.split(by_length, [max(1, _CHUNK_ENTRIES // width)])
        is_entry = np.arange(width) < lengths[members, None]
        places = (starts[members, None] + np.arange(width)) * is_entry
        slabs.append((members, columns[places], values[places] * is_entry))
    return height, slabs


def to_entries(matrix: SparseMatrix) -> tuple[np.ndarray, ...]:
    """The rows, columns and values that are not 0. Each row's lie together, in their order."""
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for members, columns, values in matrix[1]:
        places = values.nonzero()
        found.append((members[places[0]], columns[places], values[places]))
    return tuple(map(np.concatenate, zip(*found)))


def multiply(
    matrix: SparseMatrix | FactoredMatrix,
    dense: np.ndarray,
    zeros: np.ndarray | None = None,
) -> np.ndarray:
    """The product with the first axis of ``dense``, written over contiguous ``zeros`` if given."""
    match matrix:
        case left, right, rest:
            product = multiply(left, multiply(right, dense), zeros)
            product += multiply(rest, dense)
            return product
    height, slabs = matrix
    product = (
        np.zeros((height, *dense.shape[1:]), dense.dtype) if zeros is None else zeros
    )
    if slabs:
        flat = dense.reshape(len(dense), -1)
        target = product.reshape(height, -1)
        for members, columns, values in slabs:
            target[members] = (values[:, None, :] @ flat.take(columns, axis=0))[:, 0]
    return product


def row_means(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, height: int
) -> np.ndarray:
    """For each of ``height`` rows, the mean of the ``dense`` rows that it lists; 0 without any."""
    sums = multiply(from_entries(rows, columns, np.ones(len(rows)), height), dense)
    return sums / np.maximum(1, np.bincount(rows, minlength=height))[:, None]


def square_entries(matrix: SparseMatrix) -> SparseMatrix:
    """The matrix with every entry squared."""
    height, slabs = matrix
    return height, [
        (rows, columns, values.astype(float) ** 2) for rows, columns, values in slabs
    ]
