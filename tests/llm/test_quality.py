import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gradeloom.execution import create_local_df
from gradeloom.llm import jobs, quality
from gradeloom.llm.isolation import IsolationForest
from gradeloom.llm.thresholds import calibrate_thresholds
from tests.llm.corpus import (
    sort_rows,
    make_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
    table,
    collect_sorted_tuples,
)
from tests.support import load

LABELS_SCHEMA = "doc_id long, quality int"


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_and_only_fixed_rules_apply_without_labels(spark):
    docs_df = table(spark, edge_case_rows())
    model = quality.fit_quality_model(
        docs_df, create_local_df(spark, [(None, 0), (500, None)], LABELS_SCHEMA)
    )
    evaluated_df = quality.evaluate_quality(docs_df, model)
    expected = [
        (
            i,
            *expected_quality_metrics(text),
            not expected_quality_metrics(text)[-1],
            "mine",
        )
        for i, text, _ in edge_case_rows()
    ]
    actual = collect_sorted_tuples(
        evaluated_df, "doc_id", *quality.COUNT_FEATURES, "base_failed", "kept", "row"
    )
    assert actual == sort_rows(expected)


def test_fixed_rules_at_boundary_values(spark):
    def make_repetitive_text(n_words):
        phrase = [f"p{i}" for i in range(15)]
        return " ".join(phrase + [f"w{i}" for i in range(n_words - 30)] + phrase)

    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        make_repetitive_text(100),
        make_repetitive_text(99),
    ]
    filtered_df = quality.drop_low_quality(
        table(spark, make_document_rows(texts)), quality.QualityModel()
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (2,)]


def test_model_separates_held_out_documents_by_quality(spark, medium_dir):
    docs_df = jobs.read_corpus_table(spark, medium_dir)
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    model = quality.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    evaluated_df = quality.evaluate_quality(docs_df, model).filter(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    pass_rates_df = (
        evaluated_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] >= 0.98
    assert pass_rate_by_label[0] <= 0.1


def test_medium_dataset_matches_brute_force(spark, medium_dir):
    evaluated_df = jobs.evaluate_document_quality(spark, medium_dir)
    expected = [
        (doc["doc_id"], *expected_quality_metrics(doc["text"]))
        for doc in load(medium_dir, "documents")
    ]
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", *quality.COUNT_FEATURES, "base_failed"
    ) == sort_rows(expected)
    outcomes = set(collect_sorted_tuples(evaluated_df, "base_failed", "kept"))
    assert outcomes == {(False, True), (False, False), (True, False)}


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [])
    model = quality.fit_quality_model(
        docs_df, create_local_df(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert quality.evaluate_quality(docs_df, model).collect() == []


def test_isolation_forest_scores_outliers_high_and_constant_data_neutral():
    points = np.random.default_rng(0).normal(size=(500, 3))
    inlier_score, outlier_score = IsolationForest.grow(points, 50, 256, 0).score(
        np.array([[0] * 3, [6] * 3])
    )
    assert inlier_score < 0.45 < 0.65 < outlier_score
    assert np.allclose(
        IsolationForest.grow(np.ones((9, 3)), 5, 256, 0).score(points), 0.5
    )


def test_thresholds_separate_classes_or_are_infinite_without_positives(spark):
    rows = [
        ("gap", False, 0.2),
        ("gap", True, 0.8),
        ("none", False, 1.0),
        ("all", True, 1.0),
    ]
    thresholds = calibrate_thresholds(
        create_local_df(spark, rows, "kind string, is_positive boolean, score double")
    )
    assert abs(thresholds["gap"] - 0.5) < 0.01
    assert thresholds["none"] == math.inf
    assert thresholds["all"] < 1
