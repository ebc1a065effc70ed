"""Score threshold calibration on labelled data."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import collect_summary

NUM_BINS = 1_024


def calibrate_thresholds(
    scored: DataFrame, false_positive_cost: float = 1.0
) -> dict[str, float]:
    """Return the ``score`` threshold that best predicts ``is_positive`` for each ``kind``.

    Scores lie in [0, 1], and a score at or above the threshold is predicted positive. Costs are
    computed from a histogram of all rows. Ties resolve to the middle threshold, to leave a margin
    on both sides. The threshold is infinite if predicting no positives is at least as good.
    """
    score_bin = F.least(F.floor(F.col("score") * NUM_BINS), F.lit(NUM_BINS - 1))
    histograms = defaultdict(lambda: np.zeros((2, NUM_BINS + 1)))
    for kind, is_positive, bin_idx, count in collect_summary(
        scored.groupBy("kind", "is_positive", score_bin).count()
    ):
        histograms[kind][int(is_positive), bin_idx + 1] = count
    return {
        kind: _min_cost_threshold(counts, false_positive_cost)
        for kind, counts in histograms.items()
    }


def _min_cost_threshold(histogram: np.ndarray, false_positive_cost: float) -> float:
    true_negatives, false_negatives = histogram.cumsum(axis=1)
    costs = false_negatives + false_positive_cost * (
        true_negatives[-1] - true_negatives
    )
    best_bins = np.flatnonzero(costs == costs.min())
    return (
        math.inf
        if best_bins[-1] == NUM_BINS
        else int(best_bins[len(best_bins) // 2]) / NUM_BINS
    )
