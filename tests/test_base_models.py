"""Test base models against dense closed-form solutions and Newton's method."""

import re
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from gradeloom.operators import term_matrices
from gradeloom.operators.cross_fitting import cross_fit
from gradeloom.plans import base_models
from gradeloom.sources.tables import read_table
from tests import brute_force
from tests.brute_force import column, tfidf
from tests.sample_data import write_tables
from tests.support import collect_by_key, load

RIDGE_3 = partial(brute_force.ridge, alpha=3)
WORD_PAIRS = ("word", 1, 2, 2, 50_000)
SHORT_CHARS = ("char", 3, 5, 3, 80_000)


def scores_by_id(df):
    return collect_by_key(df, "id", value="score")


def expected_scores(data_dir, fit, features):
    scores = brute_force.cross_fit(*brute_force.split_papers(data_dir), fit, features)
    return pytest.approx(scores, abs=1e-4)


@pytest.mark.parametrize(
    ("job", "blocks"),
    [
        (
            "word_tfidf_ridge",
            {"word_ridge": WORD_PAIRS, "tfidf_word": ("word", 1, 3, 2, 50_000)},
        ),
        (
            "char_tfidf_ridge",
            {"char_ridge": SHORT_CHARS, "tfidf_char": ("char", 3, 6, 3, 50_000)},
        ),
    ],
)
def test_tfidf_ridge_presets(spark, odd_dir, job, blocks):
    actual = collect_by_key(
        getattr(base_models, job)(spark, odd_dir), "model", "id", value="score"
    )
    assert {model for model, _ in actual} == set(blocks)
    for name, block in blocks.items():
        model_scores = {
            id_: score for (model, id_), score in actual.items() if model == name
        }
        assert model_scores == expected_scores(odd_dir, RIDGE_3, tfidf(block))


def test_combined_tfidf_ridge(spark, medium_dir):
    features = tfidf(("word", 1, 3, 2, 60_000), ("char", 3, 6, 3, 60_000))
    actual = scores_by_id(base_models.combined_tfidf_ridge(spark, medium_dir))
    assert actual == expected_scores(medium_dir, RIDGE_3, features)


def test_word_char_logistic(spark, odd_dir):
    fit = partial(brute_force.logistic, c=3, balanced=False)
    actual = scores_by_id(base_models.word_char_logistic(spark, odd_dir))
    assert actual == expected_scores(odd_dir, fit, tfidf(WORD_PAIRS, SHORT_CHARS))


@pytest.mark.parametrize("max_terms", [10_000, 0], ids=["broadcast", "sharded"])
def test_balanced_logistic_when_folds_lack_labels(
    spark, odd_dir, tmp_path, monkeypatch, max_terms
):
    monkeypatch.setattr(term_matrices, "MAX_MODEL_TERMS", max_terms)
    papers = [
        paper | {"title": re.sub("[^a-z0-9+-]", " ", (paper["title"] or "").lower())}
        for paper in load(odd_dir, "papers")
        if paper["label"] != 2 and (paper["label"] != 5 or paper["fold"] == 0)
    ]
    data_dir = write_tables(tmp_path, papers=papers)
    fit = partial(brute_force.logistic, c=2, balanced=True)
    actual = scores_by_id(base_models.balanced_title_logistic(spark, data_dir))
    assert actual == expected_scores(data_dir, fit, tfidf(("word", 1, 2, 2, None)))


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize(
    ("job", "fit", "error"),
    [
        (base_models.embedding_ridge, partial(brute_force.ridge, alpha=10), 1e-9),
        (
            base_models.embedding_logistic,
            partial(brute_force.logistic, c=2, balanced=True),
            1e-4,
        ),
    ],
)
def test_embedding_models(spark, request, data, job, fit, error):
    data_dir = request.getfixturevalue(data)
    expected = {
        (tag, id_): score
        for tag in ("birch_title", "cedar_title", "birch_titabs")
        for id_, score in brute_force.cross_fit(
            *brute_force.split_papers_with_vectors(data_dir, tag),
            brute_force.with_standardisation(fit),
        ).items()
    }
    assert collect_by_key(
        job(spark, data_dir), "tag", "id", value="score"
    ) == pytest.approx(expected, abs=error)


def test_custom_least_squares(spark, odd_dir):
    training, test = brute_force.split_papers(odd_dir)
    for paper in training + test:
        paper["x"] = len(paper["title"] or "")

    def fit_linear(x, y):
        return np.poly1d(np.polyfit(x, y, 1))

    actual_df = base_models.cross_fit_custom_model(spark, odd_dir)
    assert scores_by_id(actual_df) == pytest.approx(
        brute_force.cross_fit(training, test, fit_linear)
    )
    refit_model = fit_linear(column(training, "x"), column(training, "label"))
    expected = {p["id"]: refit_model(p["x"]) for p in test} | {
        p["id"]: None for p in training
    }
    assert collect_by_key(actual_df, "id", value="refit_score") == pytest.approx(
        expected
    )


def test_custom_classifier_score_is_probability_weighted_label(spark):
    df = spark.range(200).selectExpr(
        "id",
        "'oof' AS half",
        "int(id % 5) AS fold",
        "id % 2 AS x",
        "if(id % 2 = 0, 2, 5) AS label",
    )
    stages = [VectorAssembler(inputCols=["x"], outputCol="features")]
    actual = scores_by_id(
        cross_fit(df, stages, LogisticRegression(regParam=1e-4, maxIter=20))
    )
    assert actual == pytest.approx(
        {id_: 5 if id_ % 2 else 2 for id_ in range(200)}, abs=0.05
    )


def test_boosted_trees_rmse_is_comparable_to_embedding_ridge(spark, medium_dir):
    training, test = brute_force.split_papers(medium_dir)
    tree_scores = scores_by_id(base_models.boosted_trees(spark, medium_dir))
    ridge_scores = scores_by_id(
        base_models.embedding_ridge(spark, medium_dir, ["birch_titabs"])
    )
    assert (
        len(tree_scores) == len(training + test)
        and np.isfinite(list(tree_scores.values())).all()
    )
    assert brute_force.rmse(tree_scores, training) <= 1.15 * brute_force.rmse(
        ridge_scores, training
    )
