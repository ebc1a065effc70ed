"""Test that stored stage outputs are reused only while their inputs are unchanged."""

import math
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from gradeloom import cli
from gradeloom.execution import create_local_df
from gradeloom.freshness import StaleStageError, content_digest
from gradeloom.plans import refreshing
from gradeloom.sources import files
from tests import brute_force
from tests.brute_force import column
from tests.sample_data import write_tables
from tests.support import collect_by_key, load

FRONT_MATTER = (
    r"proceedings?\s+of\s+the|foreword|preface|editorial|table\s+of\s+contents"
    r"|[0-9](st|nd|rd|th)\s+international\s+(conference|workshop|symposium)"
)


def smoothed_means(training, test, key_fn, prior_weight):
    by_key = defaultdict(list)
    prior = column(training, "label").mean()
    for paper in training:
        by_key[key_fn(paper)].append(paper)
    for paper in training + test:
        holdout_fold = paper["fold"] if paper["split"] == "train" else None
        labels = [
            other["label"]
            for other in by_key[key_fn(paper)]
            if other["fold"] != holdout_fold
        ]
        yield paper["id"], (sum(labels) + prior_weight * prior) / (
            len(labels) + prior_weight
        )


def expected_grades(papers, encoder_dir):
    """Compute the expected ``(score, label)`` from scratch, keyed by test paper ID."""
    test = [paper for paper in papers if paper["split"] != "train"]
    labelled = [
        p for p in papers if p["split"] == "train" and p["label"] in brute_force.LABELS
    ]
    training = [paper for paper in labelled if paper["fold"] in brute_force.FOLDS]

    def venue_key(paper):
        return "unknown" if paper["venue"] is None else paper["venue"]

    def venue_year_key(paper):
        return venue_key(paper), (2020 if paper["year"] is None else paper["year"]) // 2

    def cross_fit_ridge(encoder):
        embed = brute_force.token_encoder(encoder_dir, encoder)
        texts = {
            p["id"]: f"venue: {p['venue'] or ''}. {p['title'] or ''}" for p in papers
        }
        x = {
            id_: {"x": brute_force.l2_normalise(embed(text, "mean", 96))}
            for id_, text in texts.items()
        }
        splits = (
            [paper | x[paper["id"]] for paper in split] for split in (training, test)
        )
        fit = brute_force.with_standardisation(partial(brute_force.ridge, alpha=10))
        return brute_force.cross_fit(*splits, fit)

    base_scores = [cross_fit_ridge("elm"), cross_fit_ridge("fir")]
    base_scores += [
        dict(smoothed_means(training, test, *args))
        for args in ((venue_key, 10), (venue_year_key, 15))
    ]
    x, x_test = (
        np.array([[s[p["id"]] for s in base_scores] for p in split])
        for split in (training, test)
    )
    scores = brute_force.ridge(x, column(training, "label"), 1)(x_test)
    test_venues = {paper["venue"] for paper in test} - {None}
    label_counts = Counter(
        paper["label"] for paper in labelled if paper["venue"] in test_venues
    )
    target_cdf = np.cumsum(
        [label_counts[label] / label_counts.total() for label in range(1, 5)]
    )
    labels = brute_force.cut_labels(
        pd.Series(scores.round(9)).rank(pct=True), target_cdf, True
    )
    return {
        paper["id"]: (
            pytest.approx(score, abs=1e-5),
            1 if re.search(FRONT_MATTER, (paper["title"] or "").lower()) else label,
        )
        for paper, score, label in zip(test, scores, labels)
    }


def test_digest_depends_only_on_content(spark):
    def digest(rows, num_partitions=1):
        return content_digest(
            create_local_df(spark, rows, "a string, b string").repartition(
                num_partitions
            )
        )

    rows = [("x", None), ("ab", "c"), (None, None)]
    assert digest(rows) == digest(rows[::-1], 3)
    variants = [
        [(None, "x"), *rows[1:]],
        [("x", ""), *rows[1:]],
        [rows[0], ("a", "bc"), rows[2]],
    ]
    variants += [
        rows,
        rows[:2],
        rows + rows[:1] * 2,
        [("x", "c"), ("ab", None), rows[2]],
        [],
    ]
    assert len({digest(variant) for variant in variants}) == len(variants)


def test_input_change_recomputes_only_dependent_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    tokens = load(odd_dir, "encoder_tokens")
    output_dir = f"{tmp_path}/out"
    training, test = brute_force.split_papers(odd_dir)

    def run_refresh(name, papers, strict=False, tokens=tokens):
        data_dir = write_tables(tmp_path / name, papers=papers, encoder_tokens=tokens)
        rows = collect_by_key(
            refreshing.refresh_grades(spark, data_dir, output_dir, strict), "id"
        )
        grades = {id_: (row["score"], row["label"]) for id_, row in rows.items()}
        assert grades == expected_grades(papers, data_dir)
        return {(row["refitted"], row["regraded"]) for row in rows.values()}

    assert run_refresh("first", training + test) == {(True, True)}
    with_new_abstracts = [
        paper | {"abstract": "Of no concern"} for paper in test + training
    ]
    assert run_refresh("moved", with_new_abstracts, strict=True) == {(False, False)}
    with pytest.raises(StaleStageError, match="grade is stale. Changed: papers"):
        run_refresh("refused", training + test[1:], strict=True)
    assert run_refresh("fewer", training + test[1:]) == {(False, True)}

    relabelled = [
        training[0] | {"label": training[0]["label"] % 5 + 1},
        *training[1:],
        *test,
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        run_refresh("stopped", relabelled)
    with pytest.raises(StaleStageError, match="fit is stale. Changed: training_papers"):
        cli.main(
            [
                "refresh",
                "--data-dir",
                f"{tmp_path}/stopped",
                "--output",
                output_dir,
                "--strict",
            ]
        )
    assert run_refresh("resumed", relabelled) == {(True, True)}
    assert run_refresh("retrained", relabelled, tokens=tokens[1:]) == {(True, True)}


def test_scores_are_null_without_training_papers(spark, odd_dir, tmp_path):
    papers = [
        {"id": 1, "split": "public", "title": "Preface"},
        {"id": 2, "split": "public"},
    ]
    data_dir = write_tables(
        tmp_path, papers=papers, encoder_tokens=load(odd_dir, "encoder_tokens")
    )
    actual = sorted(refreshing.refresh_grades(spark, data_dir).collect())
    assert actual == [(1, None, 1, True, True), (2, None, None, True, True)]
