"""Single-pass computation of vector means and scatter matrices.

Partial results are merged in centred form (Chan, Golub and LeVeque, 1979). Unlike raw sums of
squares, this avoids catastrophic cancellation, and a constant column has a scatter of exactly 0.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradeloom.operators.blocks import KeyedSums, groups, sum_over_batches, to_matrix


class Moments(NamedTuple):
    """The count, mean and scatter matrix (centred sums of products) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def deviations(self) -> np.ndarray:
        """Return each column's population standard deviation, replacing 0 with 1."""
        variances = np.diag(self.scatter) / self.n
        return np.sqrt(np.where(variances > 0, variances, 1.0))


def _compute_moments(matrix: np.ndarray) -> tuple:
    mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
    centred = matrix - mean
    return len(matrix), mean, centred.T @ centred


def _merge_pair(first: tuple, second: tuple) -> tuple:
    (n_a, mean_a, scatter_a), (n_b, mean_b, scatter_b) = first, second
    n, delta = n_a + n_b, mean_b - mean_a
    between_scatter = np.outer(delta, delta) * (n_a * n_b / n)
    return n, mean_a + delta * (n_b / n), scatter_a + scatter_b + between_scatter


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge partial moments, or return None if the input is empty."""
    partials = list(partials)
    return Moments(*reduce(_merge_pair, partials)) if partials else None


def grouped_moments(
    df: DataFrame, keys: Sequence[str], vector_col: str
) -> dict[tuple, Moments]:
    """Compute an array column's moments by low-cardinality ``keys``, such as model and fold."""

    def summarise(batch: pa.RecordBatch) -> KeyedSums:
        return (
            (key, _compute_moments(to_matrix(group[vector_col])))
            for key, group in groups(batch, keys)
        )

    totals = sum_over_batches(df.select(*keys, vector_col), summarise, _merge_pair)
    return {key: Moments(*totals[key]) for key in sorted(totals)}
