"""Cohen's quadratic weighted kappa and the underlying confusion counts.

Distances are between ranks among the labels present on either side, not between label values,
so (1, 2, 5) against (1, 5, 2) gives 0.5. Kappa is undefined if only one label occurs at all.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS, SEED

# With a and b the ranks of label and prediction, kappa is
# 2 * (n * sum(a * b) - sum(a) * sum(b)) / (n * sum(a^2 + b^2) - 2 * sum(a) * sum(b)).
# The sums are doubles because their products would overflow bigint.
_KAPPA_SQL = """
    aggregate(
        transform(cells, cell -> struct(
            double(cell.n) AS n,
            array_position(array_sort(array_union(cells.label, cells.predicted)), cell.label) AS a,
            array_position(array_sort(array_union(cells.label, cells.predicted)), cell.predicted)
                AS b)),
        struct(0D AS n, 0D AS a, 0D AS b, 0D AS ab, 0D AS squares),
        (s, c) -> struct(
            s.n + c.n AS n, s.a + c.n * c.a AS a, s.b + c.n * c.b AS b,
            s.ab + c.n * c.a * c.b AS ab, s.squares + c.n * (c.a * c.a + c.b * c.b) AS squares),
        s -> try_divide(2 * (s.n * s.ab - s.a * s.b), s.n * s.squares - 2 * s.a * s.b))
"""


def confusion_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's non-empty confusion matrix cells as ``(*keys, label, predicted, n)``."""
    return df.groupBy(*keys, "label", "predicted").agg(F.count("*").alias("n"))


def collect_confusion_cells(condition: str = "true") -> Column:
    """Aggregate the ``confusion_counts`` rows matching ``condition`` (at most 25) into ``cells``."""
    cell = F.when(F.expr(condition), F.struct("label", "predicted", "n"))
    return F.array_sort(F.collect_list(cell)).alias("cells")


def kappa_from_cells() -> Column:
    """Compute kappa from the output of ``collect_confusion_cells``; null where undefined."""
    return F.expr(_KAPPA_SQL)


def _aggregate_confusion_matrices(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group, with its ``cells``, ``n_papers`` and ``kappa``."""
    matrices = counts.groupBy(*keys).agg(
        collect_confusion_cells(), F.sum("n").alias("n_papers")
    )
    return matrices.withColumn("kappa", kappa_from_cells())


def kappa_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``(*keys, n_papers, kappa)`` from ``confusion_counts``; undefined kappa is null."""
    return _aggregate_confusion_matrices(counts, keys).drop("cells")


def kappa(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``(*keys, n_papers, kappa)`` from the ``label`` and ``predicted`` columns."""
    return kappa_from_counts(confusion_counts(df, keys), keys)


def confusion_matrix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all 25 cells per group. On the diagonal, ``label_share`` is the label's recall."""

    def sum_cells(condition: str) -> Column:
        return F.expr(
            f"aggregate(filter(cells, c -> {condition}), 0L, (n, c) -> n + c.n)"
        )

    labels = F.explode(F.lit(list(LABELS)))
    matrices = _aggregate_confusion_matrices(confusion_counts(df, keys), keys)
    grid = matrices.withColumn("label", labels).withColumn("predicted", labels)
    cell_count = sum_cells("c.label = label AND c.predicted = predicted")
    label_share = F.try_divide(cell_count, sum_cells("c.label = label"))
    return grid.select(
        *keys,
        "label",
        "predicted",
        cell_count.alias("n_papers"),
        label_share.alias("label_share"),
    )


def kappa_from_matrices(matrices: np.ndarray) -> np.ndarray:
    """Compute kappa for each matrix in a stack of 5 x 5 confusion matrices; NaN where undefined."""
    cells = np.ascontiguousarray(matrices.T, dtype=float)
    row_totals = cells.sum(axis=1)
    col_totals = cells.sum(axis=0)
    ranks = np.tri(len(cells)) @ (row_totals + col_totals > 0)
    n = row_totals.sum(axis=0)
    marginal_product = (ranks * row_totals).sum(axis=0) * (ranks * col_totals).sum(
        axis=0
    )
    joint = (ranks * (cells * ranks).sum(axis=1)).sum(axis=0)
    expected = (
        n * (ranks**2 * (row_totals + col_totals)).sum(axis=0) - 2 * marginal_product
    )
    return 2 * (n * joint - marginal_product) / np.where(expected > 0, expected, np.nan)


def bootstrap_kappa(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    n_resamples: int = 5_000,
    seed: int = SEED,
) -> DataFrame:
    """Return kappa and its bootstrap standard deviation as ``(*keys, n_papers, kappa, kappa_std)``.

    Sampling papers with replacement is equivalent to sampling from the multinomial distribution of
    the confusion cells, so the input is read once regardless of the number of resamples.
    """
    n_labels = len(LABELS)

    def bootstrap_std(cells) -> float:
        counts = np.zeros((n_labels, n_labels))
        for cell in cells:
            counts[LABELS.index(cell["label"]), LABELS.index(cell["predicted"])] = cell[
                "n"
            ]
        rng = np.random.default_rng(seed)
        samples = rng.multinomial(
            sample_size, counts.ravel() / counts.sum(), n_resamples
        )
        return pd.Series(
            kappa_from_matrices(samples.reshape(-1, n_labels, n_labels))
        ).std(ddof=0)

    @F.pandas_udf("double")
    def bootstrap_std_udf(matrices: pd.Series) -> pd.Series:
        return matrices.map(bootstrap_std)

    matrices = _aggregate_confusion_matrices(confusion_counts(df, keys), keys)
    return matrices.withColumn("kappa_std", bootstrap_std_udf("cells")).drop("cells")


def kappa_sort_key(value: float | None) -> float:
    """Return a key that sorts by descending kappa, with missing values last."""
    return np.inf if value is None else -value


def kappa_summary_aggregates() -> list[Column]:
    """Return aggregates that summarise repeated measurements of ``kappa``."""
    return [
        F.avg("kappa").alias("mean_kappa"),
        F.stddev_pop("kappa").alias("std_kappa"),
        F.min("kappa").alias("min_kappa"),
        F.max("kappa").alias("max_kappa"),
    ]
