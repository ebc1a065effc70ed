"""Calibration of scores into labels that follow a target distribution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.functions.arrays import explode_named_values
from gradeloom.functions.frontmatter import is_frontmatter, apply_label_override
from gradeloom.functions.scores import (
    TUNED_THRESHOLDS_ALL,
    TUNED_THRESHOLDS_TV,
    is_finite,
    label_inclusive,
    label_strict,
)
from gradeloom.functions.splits import is_test, is_train
from gradeloom.operators.cuts import CUT_COLUMNS
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.ranking import exact_quantiles, with_ranks

# Proportions of labels 1 to 5, or None if there were no papers to compute them from.
Target = Sequence[float] | None

# The best-performing label distribution on past test sets. It sums to 0.999 and is used as is.
WINNING_TARGET = (0.409, 0.174, 0.159, 0.094, 0.163)
# Weights of WINNING_TARGET when it is blended with the test venues' label distribution.
BLEND_WEIGHTS = (0.3, 0.5, 0.7)


def normalise_distribution(values: Sequence[float]) -> Target:
    """Rescale values to sum to 1. Summing left to right keeps boundary cases stable."""
    *_, total = accumulate(values)
    return tuple(value / total for value in values) if total else None


def blend_distributions(first: Target, second: Target, weight: float) -> Target:
    """Return ``weight * first + (1 - weight) * second``, normalised to sum to 1."""
    if first is None or second is None:
        return None
    return normalise_distribution(
        [weight * a + (1 - weight) * b for a, b in zip(first, second)]
    )


def _cumulative_boundaries(target: Sequence[float]) -> list[float]:
    return list(accumulate(target[:-1]))


@dataclass(frozen=True)
class LabelCounts:
    """Counts of training papers per label, overall and in the test venues."""

    train: tuple[int, ...]
    tv: tuple[int, ...]

    @classmethod
    def of(cls, papers: DataFrame) -> "LabelCounts":
        """Count labels in the full paper table. Grouping by venue finds test venues without a join."""
        per_label = [
            F.count_if(is_train() & (F.col("label") == label)) for label in LABELS
        ]
        is_test_venue = F.bool_or(is_test()) & F.col("venue").isNotNull()
        venues = papers.groupBy("venue").agg(
            F.array(*per_label).alias("n"), is_test_venue.alias("is_tv")
        )
        train_sql = ", ".join(f"coalesce(sum(n[{i}]), 0)" for i in range(len(LABELS)))
        tv_sql = ", ".join(
            f"coalesce(sum(n[{i}] * int(is_tv)), 0)" for i in range(len(LABELS))
        )
        return cls(
            *map(
                tuple,
                venues.selectExpr(f"array({train_sql})", f"array({tv_sql})").first(),
            )
        )

    def targets(self) -> dict[str, Target]:
        """Return all target label distributions, keyed by name."""
        tv = normalise_distribution(self.tv)
        blends = {
            f"blend_{w}": blend_distributions(WINNING_TARGET, tv, w)
            for w in BLEND_WEIGHTS
        }
        return {
            "train": normalise_distribution(self.train),
            "tv": tv,
            "winning": WINNING_TARGET,
            **blends,
        }


def label_by_rank(target: Target) -> Column:
    """Map ``pct_rank`` to a label under ``target``. A rank on a boundary gets the higher label."""
    if target is None:
        return F.lit(None).cast("int")
    return label_inclusive(F.col("pct_rank"), _cumulative_boundaries(target))


def calibrate(scores: DataFrame, keys: Sequence[str], target: Target) -> DataFrame:
    """Add ``label`` by exact rank within each group. Equal scores share a label."""
    return with_ranks(scores, keys).select(
        *scores.columns, label_by_rank(target).alias("label")
    )


def calibrate_approximately(
    scores: DataFrame, keys: Sequence[str], target: Target, rank_error: float = 1e-4
) -> DataFrame:
    """Add ``label`` from a quantile sketch accurate to ``rank_error``, with two scans and no sort."""
    if target is None:
        return scores.withColumn("label", label_by_rank(None))
    fractions = [min(boundary, 1.0) for boundary in _cumulative_boundaries(target)]
    sketch = F.percentile_approx("score", fractions, round(1 / rank_error))
    cuts = scores.groupBy(*keys).agg(sketch.alias("_cuts"))
    label = label_inclusive(
        F.col("score"), [F.col("_cuts")[i] for i in range(len(fractions))]
    )
    return join_lookup(scores, cuts, keys).select(*scores.columns, label.alias("label"))


def compute_target_cuts(
    scores: DataFrame, keys: Sequence[str], target: Sequence[float]
) -> DataFrame:
    """Return reusable thresholds ``(*keys, cut1..cut4)`` at the normalised target's quantiles."""
    fractions = [
        min(boundary, 1.0)
        for boundary in _cumulative_boundaries(normalise_distribution(target))
    ]
    cuts = [
        F.max(F.when(F.col("point") == fraction, F.col("score"))).alias(name)
        for name, fraction in zip(CUT_COLUMNS, fractions)
    ]
    return exact_quantiles(scores, keys, fractions).groupBy(*keys).agg(*cuts)


def build_labelling_strategies(
    counts: LabelCounts,
    cuts_all: Sequence[float] | None = TUNED_THRESHOLDS_ALL,
    cuts_tv: Sequence[float] | None = TUNED_THRESHOLDS_TV,
) -> dict[str, Column]:
    """Build eight strategies for labelling ranked scores: two threshold-based, six rank-based."""

    def label_by_cuts(cuts: Sequence[float] | None) -> Column:
        return (
            label_by_rank(None) if cuts is None else label_strict(F.col("score"), cuts)
        )

    rank_strategies = {
        name if name.startswith("blend") else f"{name}_q": label_by_rank(target)
        for name, target in counts.targets().items()
    }
    return {
        "opt_all": label_by_cuts(cuts_all),
        "opt_tv": label_by_cuts(cuts_tv),
        **rank_strategies,
    }


def apply_strategies(ranked: DataFrame, strategies: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per strategy, adding ``strategy`` and its ``predicted`` label.

    A null score gives a null label. Rows flagged ``is_frontmatter`` get the lowest label.
    """
    labelled = ranked.select(
        "*", explode_named_values(strategies, "strategy", "predicted")
    )
    predicted = F.when(F.col("score").isNotNull(), F.col("predicted"))
    return labelled.withColumn(
        "predicted", apply_label_override(predicted, F.col("is_frontmatter"))
    )


def grade_template(
    scores: DataFrame,
    papers: DataFrame,
    template: DataFrame,
    strategies: Mapping[str, Column],
) -> DataFrame:
    """Return ``(strategy, id, pos, score, label)`` for every template row and strategy.

    ``scores`` holds one run's ``(id, half, score)`` rows. Its finite test scores are ranked once
    for all strategies, front matter included, and joined to the template on id.
    """
    test_scores = scores.filter((F.col("half") == "test") & is_finite())
    ranked = with_ranks(test_scores.select("id", "half", "score"), ["half"])
    frontmatter = papers.filter(is_frontmatter()).select(
        "id", F.lit(True).alias("is_frontmatter")
    )
    joined = (
        template.select("id", "pos")
        .join(ranked, "id", "left")
        .join(frontmatter, "id", "left")
    )
    return apply_strategies(joined, strategies).selectExpr(
        "strategy", "id", "pos", "score", "predicted label"
    )
