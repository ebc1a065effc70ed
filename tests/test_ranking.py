"""Test ranks, quantiles, folds and calibration to a target label distribution."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradeloom.conventions import SEEDS
from gradeloom.execution import create_local_df
from gradeloom.functions.scores import label_inclusive
from gradeloom.operators import calibration
from gradeloom.operators.cuts import cut_columns
from gradeloom.operators.ranking import (
    build_dictionary_codes,
    exact_quantiles,
    with_ranks,
)
from gradeloom.plans.features import stratified_folds
from tests import brute_force
from tests.support import collect_by_key, collect_records


def make_scores_df(spark, values):
    rows = [("m", index, float(value)) for index, value in enumerate(values)]
    return create_local_df(spark, rows, "model string, id bigint, score double")


def edge_case_scores():
    """Generate skewed scores: one third tied, a tight cluster, signed zeros and extreme outliers."""
    rng = np.random.default_rng(1)
    parts = [
        np.full(4000, 2.5),
        3 + 1e-9 * rng.random(4000),
        rng.normal(size=4000).round(2),
    ]
    return rng.permutation(np.concatenate([*parts, [0.0, -0.0, 1e300, -1e300]]))


def test_ties_get_the_mean_rank(spark):
    ranks = collect_by_key(
        with_ranks(make_scores_df(spark, [1, 2, 2, 3]), ["model"]),
        "id",
        value="pct_rank",
    )
    assert ranks == {0: 0.25, 1: 0.625, 2: 0.625, 3: 1.0}


def test_ranks_and_quantiles_are_exact_under_skew(spark):
    values = edge_case_scores()
    df = make_scores_df(spark, values).repartition(5)
    assert collect_by_key(with_ranks(df, ["model"]), "id", value="rank") == dict(
        pd.Series(values).rank()
    )
    points = list(range(101))
    actual = collect_by_key(
        exact_quantiles(df, ["model"], points, 100), "point", value="score"
    )
    assert [actual[p] for p in points] == pytest.approx(
        brute_force.percentiles(values, points), 1e-14
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.integers(-3, 3) | st.floats(-10, 10), min_size=1, max_size=30)
)
def test_quantiles_match_numpy(spark, values):
    points = [0.0, 0.3, 0.5, 1.0]
    actual = collect_by_key(
        exact_quantiles(make_scores_df(spark, values), ["model"], points), "point"
    )
    assert [actual[point]["score"] for point in points] == pytest.approx(
        np.quantile(values, points)
    )


def test_dictionary_codes_use_code_point_order_across_partitions(spark):
    names = ["", "B", "a", "￿", "𝒜", *(f"v{number}" for number in range(200))]
    df = create_local_df(spark, [(name,) for name in names * 2], "venue string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        codes = collect_by_key(
            build_dictionary_codes(df, "venue", "code"), "venue", value="code"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert codes == {name: index for index, name in enumerate(sorted(names))}


@pytest.mark.parametrize("names", [[], [None], [None, "", "a"]])
def test_dictionary_codes_sort_nulls_first_and_handle_empty_input(spark, names):
    df = create_local_df(spark, [(name,) for name in names[::-1] * 2], "venue string")
    codes_df = build_dictionary_codes(df, "venue", "code")
    assert collect_by_key(codes_df, "code", value="venue") == dict(enumerate(names))


def test_rank_on_threshold_gets_higher_label(spark):
    target = (0.25, 0.25, 0.25, 0.125, 0.125)
    labelled_df = calibration.calibrate(
        make_scores_df(spark, [1, 2, 2, 3]), ["model"], target
    )
    assert collect_by_key(labelled_df, "id", value="label") == {0: 2, 1: 3, 2: 3, 3: 5}


def test_known_label_counts_for_596_distinct_scores(spark):
    counts = calibration.LabelCounts(
        (903, 514, 438, 367, 272), (786, 436, 363, 281, 172)
    )
    expected = {
        "tv_q": [229, 128, 106, 82, 51],
        "train_q": [215, 123, 105, 87, 66],
        "winning_q": [243, 104, 95, 56, 98],
        "blend_0.3": [234, 120, 103, 74, 65],
        "blend_0.5": [236, 116, 101, 69, 74],
        "blend_0.7": [239, 111, 98, 64, 84],
    }
    ranked_df = with_ranks(make_scores_df(spark, range(596)), ["model"])
    labelled_df = calibration.apply_strategies(
        ranked_df.withColumn("is_frontmatter", F.lit(False)),
        calibration.build_labelling_strategies(counts),
    )
    actual = Counter(
        (row["strategy"], row["predicted"]) for row in collect_records(labelled_df)
    )
    assert {
        name: [actual[name, label] for label in range(1, 6)] for name in expected
    } == expected


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (calibration.WINNING_TARGET, [244, 104, 94, 56, 98]),
        ((0.362, 0.206, 0.176, 0.147, 0.109), [216, 122, 105, 88, 65]),
        ((1, 0, 0, 1, 0), [298, 0, 0, 297, 1]),
    ],
)
def test_known_label_counts_for_target_thresholds(spark, target, expected):
    scores_df = make_scores_df(spark, range(596))
    joined_df = scores_df.join(
        calibration.compute_target_cuts(scores_df, ["model"], target), "model"
    )
    labels = joined_df.select(label_inclusive(F.col("score"), cut_columns())).collect()
    assert [labels.count((label,)) for label in range(1, 6)] == expected


def test_folds_are_balanced_and_shuffled(spark, medium_dir):
    folds = pd.DataFrame(collect_records(stratified_folds(spark, medium_dir)))
    assert len(folds) == 5 * len(
        brute_force.split_papers(medium_dir, need_fold=False)[0]
    )
    sizes = pd.crosstab([folds.seed, folds.label], folds.fold)
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    by_seed = folds.pivot(index="id", columns="seed", values="fold")
    assert all(
        0.1 < (by_seed[a] == by_seed[b]).mean() < 0.3 for a, b in combinations(SEEDS, 2)
    )
