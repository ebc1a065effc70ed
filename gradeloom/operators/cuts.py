"""Tuning of four score thresholds (cuts) to maximise kappa, for any number of groups at once.

A search evaluates tens of thousands of cut sets, all drawn from a known list of candidate cuts.
Spark counts each group's labels between adjacent candidates, and the search runs on that
histogram, whose size does not depend on the number of papers. The kappas are exact.

Inputs have group ``keys``, ``id``, a finite ``score`` and a valid ``label``. An undefined kappa
is treated as 0.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.functions.scores import (
    MIDPOINT_THRESHOLDS,
    label_inclusive,
    label_strict,
)
from gradeloom.operators.joins import LookupTable
from gradeloom.operators.kappa import kappa_from_matrices
from gradeloom.operators.ranking import exact_quantiles, with_bin, with_ranks

CUT_COLUMNS = ("cut1", "cut2", "cut3", "cut4")

# Grid search settings: starting score percentiles, number of grid points, and the margin beyond
# the minimum and maximum score.
GRID_STARTS = ((30, 50, 70, 85), (35, 55, 73, 88), (36, 57, 74, 89), (38, 60, 76, 90))
GRID_PERCENTILES = tuple(sorted({0, 100}.union(*GRID_STARTS)))
GRID_SIZE = 600
GRID_MARGIN = 0.1
GRID_SWEEPS = 5

# Refinement settings: starting score percentiles, and the bin count that sets the resolution.
REFINE_START = (36, 57, 75, 89)
REFINE_BINS = 16_384

_LABEL_COUNTS = [f"n{label}" for label in LABELS]
_RESULT = (
    "n_papers bigint, cut1 double, cut2 double, cut3 double, cut4 double, kappa double"
)


def cut_columns() -> list[Column]:
    """Return a search result's four cut columns, for ``label_strict`` and ``label_inclusive``."""
    return [F.col(name) for name in CUT_COLUMNS]


def _label_count_aggregates() -> list[Column]:
    return [F.expr(f"count_if(label = {label}) AS n{label}") for label in LABELS]


def _repartition_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, as Spark would otherwise search all the small histograms in one task."""
    return histograms.repartition(
        histograms.sparkSession.sparkContext.defaultParallelism, *keys
    )


def _cumulative_counts(histogram: np.ndarray) -> np.ndarray:
    """Return cumulative label counts: row b covers bins before boundary b, the last row all bins."""
    return np.vstack([np.zeros(len(LABELS)), np.cumsum(histogram, axis=0, dtype=float)])


def _evaluate_boundaries(cum_counts: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute kappa for each row of ascending bin boundaries."""
    padded = np.pad(
        boundaries, ((0, 0), (1, 1)), constant_values=(0, len(cum_counts) - 1)
    )
    return np.nan_to_num(kappa_from_matrices(np.diff(cum_counts[padded], axis=1)))


def _candidate_boundaries(
    boundaries: np.ndarray, cut_index: int, positions: np.ndarray
) -> np.ndarray:
    """Return a sorted copy of ``boundaries`` for each position substituted at ``cut_index``."""
    candidates = np.tile(boundaries, (len(positions), 1))
    candidates[:, cut_index] = positions
    return np.sort(candidates, axis=1)


def _scan_grid(
    cum_counts: np.ndarray, current: np.ndarray, cut_index: int, grid: np.ndarray
) -> np.ndarray:
    """Try the grid points in order for one cut, accepting each that improves kappa.

    All candidates are evaluated in one batch. They stay valid until an accepted point crosses
    another cut, since ``cut_index`` then refers to a different cut; the rest of the grid is
    re-evaluated from there.
    """
    while len(grid):
        candidates = _candidate_boundaries(current, cut_index, grid)
        kappas = _evaluate_boundaries(cum_counts, np.vstack([current, candidates]))
        kappas[1:][(np.diff(candidates, axis=1) == 0).any(axis=1)] = -np.inf
        accepted = np.flatnonzero(kappas[1:] > np.maximum.accumulate(kappas)[:-1])
        crossings = accepted[candidates[accepted, cut_index] != grid[accepted]]
        if not len(crossings):
            return candidates[accepted[-1]] if len(accepted) else current
        current = candidates[crossings[0]]
        grid = grid[crossings[0] + 1 :]
    return current


def _grid_coordinate_ascent(
    cum_counts: np.ndarray, start: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    current = start
    for _ in range(GRID_SWEEPS):
        previous = current
        for cut_index in range(len(current)):
            current = _scan_grid(cum_counts, current, cut_index, grid)
        if np.array_equal(current, previous):
            break
    return current


def _search_grid(group) -> tuple:
    """Run the grid search for one group. Bin b holds scores that exceed exactly b candidates."""
    histogram = np.zeros((len(group.candidates) + 1, len(LABELS)))
    histogram[group.bins] = np.stack(group.counts)
    cum_counts = _cumulative_counts(histogram)
    grid = np.searchsorted(group.candidates, group.grid) + 1
    starts = (
        np.searchsorted(group.candidates, group.starts).reshape(len(GRID_STARTS), -1)
        + 1
    )
    results = np.array(
        [_grid_coordinate_ascent(cum_counts, start, grid) for start in starts]
    )
    kappas = _evaluate_boundaries(cum_counts, results)
    cuts = group.candidates[results[kappas.argmax()] - 1]
    return int(histogram.sum()), *cuts, kappas.max()


def _grid_candidates(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's ``grid``, flattened ``starts``, and their sorted union ``candidates``."""
    percentiles = exact_quantiles(scored, keys, GRID_PERCENTILES, out_of=100)
    percentile_map = F.map_from_entries(F.collect_list(F.struct("point", "score")))
    starts = ", ".join(f"pct[{point}]" for start in GRID_STARTS for point in start)
    low = f"(pct[0] - {GRID_MARGIN}D)"
    high = f"(pct[100] + {GRID_MARGIN}D)"
    last = GRID_SIZE - 1
    point = f"if(i = {last}, {high}, {low} + i * (({high} - {low}) / {last}))"
    return (
        percentiles.groupBy(*keys)
        .agg(percentile_map.alias("pct"))
        .withColumn("grid", F.expr(f"transform(sequence(0, {last}), i -> {point})"))
        .withColumn("starts", F.expr(f"array({starts})"))
        .withColumn("candidates", F.sort_array(F.array_union("grid", "starts")))
        .drop("pct")
    )


def grid_search_cuts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, n_papers, cut1..cut4, kappa)`` from coordinate ascent on a uniform grid.

    Labels follow ``label_strict``. From each starting point, the search tries every grid point for
    each cut in turn and accepts any that improves kappa. The best result is returned, with ties
    going to the earliest start. The input is read four times, so materialize it first.
    """
    lookup = LookupTable(_grid_candidates(scored, keys), keys)
    histograms = (
        with_bin(lookup.attach(scored), "candidates", GRID_SIZE + len(GRID_PERCENTILES))
        .groupBy(*keys, "bin")
        .agg(*_label_count_aggregates())
        .transform(_repartition_histograms, keys)
        .groupBy(*keys)
        .agg(
            F.collect_list(
                F.struct("bin", F.array(*_LABEL_COUNTS).alias("counts"))
            ).alias("rows")
        )
    )

    @F.pandas_udf(_RESULT)
    def search(groups: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_search_grid(group) for group in groups.itertuples()])

    group = F.expr(
        "struct(rows.bin AS bins, rows.counts AS counts, candidates, grid, starts)"
    )
    results = lookup.attach(histograms).select(*keys, search(group).alias("result"))
    return results.select(*keys, "result.*")


def _coordinate_ascent(cum_counts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Optimise one boundary at a time between its neighbours until kappa stops improving."""
    current = start
    best_kappa = _evaluate_boundaries(cum_counts, start[None])[0]
    n_converged = 0
    cut_index = 0
    while n_converged < len(current):
        bounds = [0, *current, len(cum_counts) - 1]
        candidates = _candidate_boundaries(
            current, cut_index, np.arange(bounds[cut_index], bounds[cut_index + 2] + 1)
        )
        kappas = _evaluate_boundaries(cum_counts, candidates)
        if kappas.max() > best_kappa:
            current = candidates[kappas.argmax()]
            best_kappa = kappas.max()
            n_converged = 0
        n_converged = n_converged + 1
        cut_index = (cut_index + 1) % len(current)
    return current


def _midpoint_cuts(
    bin_mins: np.ndarray, bin_maxes: np.ndarray, inclusive: bool
) -> np.ndarray:
    """Return a cut per bin boundary, midway between bins where floating-point precision allows."""
    lower = np.append(bin_mins[0] - 1 - abs(bin_mins[0]), bin_maxes)
    upper = np.append(bin_mins, bin_maxes[-1] + 1 + abs(bin_maxes[-1]))
    midpoints = lower / 2 + upper / 2
    return np.where(
        (lower < midpoints) & (midpoints < upper),
        midpoints,
        upper if inclusive else lower,
    )


def refine_cuts(
    scored: DataFrame,
    keys: Sequence[str],
    starts: Sequence[Sequence[float]] = (MIDPOINT_THRESHOLDS,),
    percentile_starts: Sequence[Sequence[int]] = (REFINE_START,),
    inclusive: bool = True,
    n_bins: int = REFINE_BINS,
) -> DataFrame:
    """Refine cuts without a grid, returning ``(*keys, n_papers, cut1..cut4, kappa, start_kappa)``.

    Labels follow ``label_inclusive``, or ``label_strict`` if not ``inclusive``. Candidates lie
    between ``n_bins`` equal-frequency bins, also split at every starting cut. The result is thus
    never worse than the best start, and each cut is within one bin of its best position.
    """
    label_fn = label_inclusive if inclusive else label_strict
    # A score is at or above a percentile if its last tied row is, and above it if its first is.
    position = (F.col("through") - 1 if inclusive else F.col("below")).cast("double")
    start_labels = [label_fn(F.col("score"), start) for start in starts] + [
        label_fn(position, [(F.col("n") - 1) * pct / 100 for pct in start])
        for start in percentile_starts
    ]
    histogram = (
        with_ranks(scored.select(*keys, "id", "score", "label"), keys)
        .withColumn("bin", F.expr(f"below * {n_bins} div n"))
        .groupBy(*keys, "bin", F.array(*start_labels).alias("start_labels"))
        .agg(
            *_label_count_aggregates(),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
    )

    def search(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("lowest")
        cum_counts = _cumulative_counts(bins[_LABEL_COUNTS].to_numpy())
        labels_by_start = np.stack(bins["start_labels"]).T
        start_boundaries = np.array(
            [np.searchsorted(labels, LABELS[1:]) for labels in labels_by_start]
        )
        results = np.array(
            [_coordinate_ascent(cum_counts, start) for start in start_boundaries]
        )
        kappas = _evaluate_boundaries(cum_counts, results)
        midpoints = _midpoint_cuts(
            bins["lowest"].to_numpy(), bins["highest"].to_numpy(), inclusive
        )
        cuts = midpoints[results[kappas.argmax()]]
        start_kappa = _evaluate_boundaries(cum_counts, start_boundaries).max()
        return pd.DataFrame(
            [(*key, int(cum_counts[-1].sum()), *cuts, kappas.max(), start_kappa)]
        )

    schema = f"{scored.select(*keys).schema.toDDL()}, {_RESULT}, start_kappa double"
    return (
        _repartition_histograms(histogram, keys)
        .groupBy(*keys)
        .applyInPandas(search, schema)
    )
