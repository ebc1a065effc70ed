"""Test that TF-IDF weights are computed within document partitions, without shuffling terms."""

import pytest

from gradeloom.execution import create_local_df
from gradeloom.operators import terms
from gradeloom.operators.joins import BROADCAST_CONF_KEY
from tests.support import collect_by_key


def test_tfidf_weights_are_computed_without_shuffling_terms(spark, settings):
    doc_rows = [
        (1, 0, "aa bb aa"),
        (1, 0, "bb"),
        (2, 1, "aa bb"),
        (3, 0, None),
        (4, None, "aa"),
    ]
    doc_rows += [(5, 2, "aa"), (6, 0, "zz")]
    docs_df = create_local_df(spark, doc_rows, "id long, fold int, text string")
    vocabulary_rows = [
        (0, "aa", 1.0),
        (0, "bb", 2.0),
        (0, "aa bb", 3.0),
        (1, "bb", 5.0),
    ]
    vocabulary_df = create_local_df(
        spark, vocabulary_rows, "fold int, term string, idf double"
    )

    def compute_weights():
        return terms.tfidf_weights(docs_df, terms.WORD_BIGRAMS, vocabulary_df, ["fold"])

    plan = compute_weights()._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan
    actual = collect_by_key(compute_weights(), "id", "fold", "term", value="weight")
    assert len(actual) == 4 and actual[2, 1, "bb"] == 1
    settings(BROADCAST_CONF_KEY, 0)
    assert actual == pytest.approx(
        collect_by_key(compute_weights(), "id", "fold", "term", value="weight"),
        rel=1e-12,
    )
