"""Column expressions for cleaning scores and converting them to labels."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS

# Midpoints between the labels.
MIDPOINT_THRESHOLDS = (1.5, 2.5, 3.5, 4.5)
# Production thresholds, tuned on all training papers and on those from test venues, respectively.
TUNED_THRESHOLDS_ALL = (1.848108, 2.487640, 3.280659, 3.732595)
TUNED_THRESHOLDS_TV = (1.788418, 2.487640, 2.948361, 3.732595)


def is_finite(score: Column | str = "score") -> Column:
    """Check that the score is finite. Spark orders NaN above infinity, so NaN fails too."""
    return F.abs(score) < math.inf


def finite_or_null(score: Column | str = "score") -> Column:
    """Return the score if it is finite, otherwise null."""
    return F.when(is_finite(score), F.col(score) if isinstance(score, str) else score)


def finite_or_zero(score: Column | str = "score") -> Column:
    """Return the score if it is finite, otherwise 0."""
    return F.coalesce(finite_or_null(score), F.lit(0.0))


def label_strict(score: Column, cuts: Sequence[float | Column]) -> Column:
    """Return 1 + the number of thresholds strictly below the score; 1 for null and NaN."""
    label = sum(
        ((score > threshold).cast("int") for threshold in cuts), start=F.lit(LABELS[0])
    )
    return F.when(score.isNull() | F.isnan(score), LABELS[0]).otherwise(label)


def label_inclusive(score: Column, cuts: Sequence[float | Column]) -> Column:
    """Return 1 + the number of thresholds at or below the score; the top label for null and NaN."""
    label = sum(
        ((score >= threshold).cast("int") for threshold in cuts), start=F.lit(LABELS[0])
    )
    return F.when(score.isNull(), LABELS[-1]).otherwise(label)


def round_to_label(score: Column) -> Column:
    """Round the score half to even and clip it to the label range; null for null and NaN."""
    clipped = F.least(F.greatest(F.rint(score), F.lit(LABELS[0])), F.lit(LABELS[-1]))
    return F.when(~F.isnan(score) & score.isNotNull(), clipped.cast("int"))


def expected_label(probabilities: Column, labels: Sequence[int] = LABELS) -> Column:
    """Return the probability-weighted sum of labels, an ordinal score for a classifier."""
    return sum(probabilities[i] * label for i, label in enumerate(labels))
