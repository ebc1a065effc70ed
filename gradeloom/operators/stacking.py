"""Ensembling of base models: score pivoting, rank blending and stacking."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS, SEEDS
from gradeloom.execution import (
    collect_summary,
    collect_distinct_values,
    materialize,
    union_all,
)
from gradeloom.functions.arrays import with_optimizer_barrier
from gradeloom.functions.scores import is_finite
from gradeloom.operators.blocks import to_matrix, to_vectors
from gradeloom.operators.cuts import CUT_COLUMNS, grid_search_cuts
from gradeloom.operators.folds import fold_lists
from gradeloom.operators.kappa import kappa_sort_key
from gradeloom.operators.ranking import with_ranks
from gradeloom.operators.ridge import fold_coefficients, fold_moments
from gradeloom.operators.selection import explode_slices

# Candidate ridge penalties for the stack.
ALPHAS = (0.3, 0.5, 1.0, 2.0, 5.0, 10.0)

# Saved models used as stack inputs: these families in this order, then one earlier ensemble.
MODEL_FAMILIES = ("ft_", "ft2_")
EARLIER_ENSEMBLE = "early_stack"
# One is too weak to help; the other collapsed to a constant prediction in training.
EXCLUDED_MODELS = ("ft2_alder_venue_titabs", "ft2_dune_venue_title")


class BaseScores(NamedTuple):
    """Base model ``names`` in feature order, and a DataFrame of their ``scores``."""

    names: list[str]
    scores: DataFrame

    @classmethod
    def joined(cls, *parts: Self) -> Self:
        """Concatenate the parts' model names and union their ``(id, model, score)`` rows."""
        score_dfs = (
            scores.filter(F.col("model").isin(names)) for names, scores in parts
        )
        return cls(
            [name for part in parts for name in part.names],
            union_all(df.select("id", "model", "score") for df in score_dfs),
        )


def select_base_models(
    scores: DataFrame, excluded: Sequence[str] = EXCLUDED_MODELS
) -> tuple[list[str], list[str]]:
    """Return the saved models eligible for stacking, in feature order, and the omitted models."""
    is_complete = model_completeness(scores)
    usable = [
        name
        for name in sorted(is_complete)
        if is_complete[name] and name not in excluded
    ]
    selected = [
        name for family in MODEL_FAMILIES for name in usable if name.startswith(family)
    ]
    selected += [name for name in usable if name == EARLIER_ENSEMBLE]
    return selected, sorted(is_complete.keys() - set(selected))


def model_completeness(scores: DataFrame) -> dict[str, bool]:
    """Return whether each model has both out-of-fold and test rows."""
    has_both_halves = F.expr("bool_or(half = 'oof') AND bool_or(half = 'test')")
    return dict(collect_summary(scores.groupBy("model").agg(has_both_halves)))


def pivot_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot and deduplicate into ``(id, features)`` in one aggregation; missing scores are null."""
    valid_df = scores.filter(F.col("model").isin(*models) & is_finite())
    score_cols = [
        F.max(F.when(F.col("model") == model, F.col("score"))) for model in models
    ]
    return valid_df.groupBy("id").agg(
        F.array(*score_cols).cast("array<double>").alias("features")
    )


def with_score_features(
    df: DataFrame, scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Add ``features``: each row's scores from ``models``, with 0 if missing or not finite."""
    imputed_sql = ", ".join(f"coalesce(features[{i}], 0D)" for i in range(len(models)))
    joined = df.join(pivot_scores(scores, models), "id", "left")
    return joined.withColumn(
        "features", F.expr(f"CAST(array({imputed_sql}) AS array<double>)")
    )


def model_correlations(scores: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations over the ids where both models have a finite score."""
    models = collect_distinct_values(scores, "model")
    pairs = (
        pivot_scores(scores, models)
        .selectExpr("features", "posexplode(features) AS (a, x)")
        .selectExpr("a", "x", "posexplode(features) AS (b, y)")
        .filter("a < b AND x IS NOT NULL AND y IS NOT NULL")
    )
    pearson = "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    names = F.lit(models).cast("array<string>")
    return (
        pairs.groupBy("a", "b")
        .agg(F.count("*").alias("n_shared"), F.expr(pearson).alias("r"))
        .select(
            names[F.col("a")].alias("model_a"),
            names[F.col("b")].alias("model_b"),
            "n_shared",
            F.expr("if(abs(r) > 1, sign(r), r) AS correlation"),
        )
    )


def blend_ranks(scores: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return ``(id, half, score)``: weighted mean percentile ranks of ids scored by all models."""
    models = list(weights)
    valid_df = scores.filter(F.col("model").isin(*models) & is_finite())
    score_cols = [
        F.max(F.when(F.col("model") == model, F.col("score"))) for model in models
    ]
    common_df = (
        valid_df.groupBy("id", "half")
        .agg(F.array(*score_cols).alias("scores"))
        .filter(F.forall("scores", lambda score: score.isNotNull()))
        .select("id", "half", F.posexplode("scores").alias("place", "score"))
    )
    weight = F.lit([float(weight) for weight in weights.values()])[F.col("place")]
    # Sum the ranks before dividing so that equal sums stay exactly tied.
    blend = F.sum(weight * F.col("rank")) / (F.max("n") * sum(weights.values()))
    return (
        with_ranks(common_df, ["half", "place"])
        .groupBy("id", "half")
        .agg(blend.alias("score"))
    )


def fit_repeated_stack(
    df: DataFrame, alphas: Sequence[float], seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """Fit standardised ridge stacks with repeated cross-validation, using new folds per seed.

    Each ``(id, half, label, features)`` row is returned once per ``alpha``, without ``features``.
    The output adds ``folds`` and ``seed_scores`` in seed order, and the mean over seeds as
    ``score``. Training papers get out-of-fold scores; test papers get the mean over folds.

    Each ``alpha`` uses separate partitions to limit the number of groups per task. Tuning cuts
    buffers the scores of every group in a task, in memory that Spark cannot spill.
    """
    df = df.drop("fold")
    cv_df = materialize(
        df.join(fold_lists(df.filter("half = 'oof'"), seeds), "id", "left")
    )
    repeats = cv_df.select(
        "label", "features", F.posexplode("folds").alias("repeat", "fold")
    )
    seed_moments = fold_moments(repeats, ["repeat"]).values()
    folds = F.coalesce("folds", F.array_repeat(F.lit(len(FOLDS)), len(seeds)))
    sum_sql = " + ".join(f"seed_scores[{repeat}]" for repeat in range(len(seeds)))

    def fit_and_score(alpha: float) -> DataFrame:
        coefficients = np.array(
            [fold_coefficients(moments, alpha) for moments in seed_moments]
        )

        @F.arrow_udf("array<double>")
        def score_per_seed(features: pa.Array, folds: pa.Array) -> pa.Array:
            values = to_matrix(features)
            fit_index = (np.arange(len(seeds)), to_matrix(folds, int))
            # Sum one feature at a time so equal rows get identical scores regardless of position.
            terms = (
                x[:, None] * coefficients[..., i][fit_index]
                for i, x in enumerate(values.T)
            )
            return to_vectors(sum(terms) + coefficients[..., -1][fit_index])

        return (
            cv_df.withColumn("alpha", F.lit(float(alpha)))
            .withColumn(
                "seed_scores", with_optimizer_barrier(score_per_seed("features", folds))
            )
            .withColumn("score", F.expr(f"({sum_sql}) / {len(seeds)}"))
            .drop("features")
        )

    return union_all(map(fit_and_score, alphas))


@dataclass(frozen=True)
class SliceResult:
    """A stack's metrics and cuts on one slice. All fields are None if the slice is empty."""

    kappa: float | None = None
    cuts: tuple[float, ...] | None = None
    seed_mean: float | None = None
    seed_std: float | None = None


@dataclass(frozen=True)
class Trial:
    """Tuned kappas for one ridge penalty, on all training papers and on the test-venue slice."""

    alpha: float
    all: SliceResult
    tv: SliceResult


def rank_trials(
    stacks: DataFrame, alphas: Sequence[float], per_seed: bool = True
) -> list[Trial]:
    """Rank the trials in a materialized ``fit_repeated_stack`` result with an ``is_tv`` column.

    Trials are sorted by descending tv kappa of the seed-averaged scores, then by ascending alpha.
    ``per_seed`` also tunes each seed separately to measure sensitivity to the fold assignment.
    """
    scores = (
        F.array_prepend("seed_scores", F.col("score")) if per_seed else F.array("score")
    )
    candidates = stacks.filter("half = 'oof'").select(
        "id", "alpha", "label", "is_tv", F.posexplode(scores).alias("repeat", "score")
    )
    keys = ["alpha", "slice", "repeat"]
    results = sorted(
        collect_summary(
            grid_search_cuts(explode_slices(candidates.filter(is_finite())), keys)
        )
    )

    def get_result(alpha: float, slice_name: str) -> SliceResult:
        matches = [
            row for row in results if (row.alpha, row.slice) == (alpha, slice_name)
        ]
        if not matches or matches[0].repeat:
            return SliceResult()
        seed_kappas = [row.kappa for row in matches[1:]]
        stats = (fmean(seed_kappas), pstdev(seed_kappas)) if seed_kappas else ()
        return SliceResult(
            matches[0].kappa, tuple(matches[0][cut] for cut in CUT_COLUMNS), *stats
        )

    trials = [
        Trial(alpha, get_result(alpha, "all"), get_result(alpha, "tv"))
        for alpha in alphas
    ]
    return sorted(
        trials, key=lambda trial: (kappa_sort_key(trial.tv.kappa), trial.alpha)
    )
