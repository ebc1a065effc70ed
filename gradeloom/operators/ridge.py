"""Cross-fitted ridge regression on dense features.

A ridge fit needs only the moments of the features and label, and per-fold moments can be merged.
One pass over the papers therefore covers every fold, penalty and model; a second pass scores them.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS
from gradeloom.operators.blocks import groups, to_column, to_integers, to_matrix
from gradeloom.operators.moments import Moments, grouped_moments, merge_moments

FoldMoments = Mapping[int, Moments]


def fold_moments(rows: DataFrame, keys: Sequence[str] = ()) -> dict[tuple, FoldMoments]:
    """Compute the moments of the training papers' ``[*features, label]`` per group and fold."""
    features_and_label = F.array_append("features", F.col("label").cast("double"))
    train_df = rows.filter("fold IS NOT NULL").withColumn("joint", features_and_label)
    by_group: dict[tuple, dict[int, Moments]] = {}
    for (*key, fold), moments in grouped_moments(
        train_df, [*keys, "fold"], "joint"
    ).items():
        by_group.setdefault(tuple(key), {})[fold] = moments
    return by_group


def merge_training_moments(
    moments: FoldMoments, held_out: int | None
) -> Moments | None:
    """Merge the moments of all folds except ``held_out``, or return None if they are empty."""
    return merge_moments(stats for fold, stats in moments.items() if fold != held_out)


def _solve(moments: Moments, alpha: float, standardize: bool) -> np.ndarray:
    scale = moments.deviations()[:-1] if standardize else np.ones(len(moments.mean) - 1)
    system = moments.scatter[:-1, :-1] / np.outer(scale, scale) + alpha * np.eye(
        len(scale)
    )
    weights = np.linalg.solve(system, moments.scatter[:-1, -1] / scale) / scale
    return np.append(weights, moments.mean[-1] - moments.mean[:-1] @ weights)


def fold_coefficients(
    moments: FoldMoments, alpha: float, standardize: bool = True, refit: bool = False
) -> np.ndarray:
    """Return one row of weights and intercept per held-out fold, plus a last row for test papers.

    Each fit minimises the sum of squared errors plus an L2 penalty of strength ``alpha``, with an
    unpenalised intercept. The last row is the mean of the per-fold coefficients, or a fit on all
    folds if ``refit`` is set. A fit with no training papers has NaN coefficients.
    """
    n_coefficients = len(next(iter(moments.values())).mean)
    coefficients = np.full((len(FOLDS) + 1, n_coefficients), np.nan)
    for row, held_out in enumerate([*FOLDS, None] if refit else FOLDS):
        if (train_moments := merge_training_moments(moments, held_out)) is not None:
            coefficients[row] = _solve(train_moments, alpha, standardize)
    if not refit:
        coefficients[-1] = np.nanmean(coefficients[:-1], axis=0)
    return coefficients


def predict(
    features: np.ndarray, folds: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Score each row with its fold's coefficients. Test papers (fold -1) use the last set."""
    row_coefficients = coefficients[folds]
    return (
        np.einsum("ij,ij->i", features, row_coefficients[:, :-1])
        + row_coefficients[:, -1]
    )


def fit_ridge(
    rows: DataFrame,
    alpha: float,
    keys: Sequence[str] = (),
    standardize: bool = True,
    refit: bool = False,
) -> dict[tuple, np.ndarray]:
    """Compute ``fold_coefficients`` for each group of ``(*keys, label, fold, features)`` rows."""
    return {
        key: fold_coefficients(moments, alpha, standardize, refit)
        for key, moments in fold_moments(rows, keys).items()
    }


def apply_ridge(
    rows: DataFrame, coefficients: Mapping[tuple, np.ndarray], keys: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features``, ``label`` and ``fold`` with a ridge ``score``. Supports streaming."""
    passthrough_cols = [
        name for name in rows.columns if name not in ("features", "label", "fold")
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for key, group in groups(batch, keys):
                scores = np.full(len(group), np.nan)
                if key in coefficients:
                    features = to_matrix(group["features"])
                    folds = to_integers(group["fold"])
                    scores = predict(features, folds, coefficients[key])
                yield group.select(passthrough_cols).append_column(
                    "score", to_column(scores)
                )

    schema = f"{rows.select(*passthrough_cols).schema.toDDL()}, score double"
    return rows.select(*passthrough_cols, "fold", "features").mapInArrow(
        score_batches, schema
    )


def cross_fit_ridge(
    rows: DataFrame,
    alpha: float,
    keys: Sequence[str] = (),
    standardize: bool = True,
    refit: bool = False,
) -> DataFrame:
    """Predict out-of-fold and test scores from the papers' ``features``. Scans ``rows`` twice."""
    return apply_ridge(rows, fit_ridge(rows, alpha, keys, standardize, refit), keys)
