"""Test text model ablation and label rule mining."""

from functools import partial

import numpy as np
import pytest
from gradeloom.plans import studies
from gradeloom.reporting import read_report
from gradeloom.sources.tables import read_table
from gradeloom.sources.versions import VersionedTable
from tests import brute_force
from tests.brute_force import column
from tests.sample_data import write_tables
from tests.support import collect_by_key, load

TEXTS = {
    "title": ("{title}", 64),
    "venue_title": ("venue: {venue}. {title}", 96),
    "venue_titabs": ("venue: {venue}. {title}. {abstract}", 192),
}
FITS = {
    "regression": partial(brute_force.ridge, alpha=10),
    "classification": partial(brute_force.logistic, c=2, balanced=True),
}


def test_ablation_metrics_match_brute_force(spark, odd_dir, tmp_path):
    ablation_df = studies.ablate_text_models(spark, odd_dir, str(tmp_path))
    actual = collect_by_key(ablation_df, "encoder", "variant", "head")
    best = read_report(spark, str(tmp_path), "ablate_text_models")["best"]
    training, _ = brute_force.split_papers(odd_dir)
    labels = column(training, "label")
    assert len(actual) == 12 and best["kappa"] == max(
        row["kappa"] for row in actual.values()
    )
    for (encoder, variant, head), row in actual.items():
        embed, (template, max_tokens) = (
            brute_force.token_encoder(odd_dir, encoder),
            TEXTS[variant],
        )
        for paper in training:
            text = template.format(
                **{n: paper[n] or "" for n in ("venue", "title", "abstract")}
            )
            paper["x"] = brute_force.l2_normalise(embed(text, "mean", max_tokens))
        scores_by_id = brute_force.cross_fit(
            training, [], brute_force.with_standardisation(FITS[head])
        )
        scores = np.array([scores_by_id[paper["id"]] for paper in training])
        assert row["n_papers"] == len(training)
        assert row["rmse"] == pytest.approx(
            brute_force.rmse(scores_by_id, training), abs=1e-5
        )
        assert row["kappa"] == pytest.approx(
            brute_force.grid_search(scores, labels)[1], abs=0.01
        )
        assert row["gain"] == row["kappa"] - actual[encoder, "title", head]["kappa"]
        if row.items() <= best.items():
            predicted = brute_force.cut_labels(scores, best["cuts"])
            assert brute_force.kappa(labels, predicted) == pytest.approx(
                row["kappa"], abs=0.01
            )


def test_mined_patterns_and_rules_match_hand_computed_values(spark, tmp_path):
    fields = "split", "label", "title", "authors", "doi"
    rows = [
        ("train", 2, "Deep, deep nets", " Ann,Bo , ,Ann", "10.1/a/b"),
        ("train", 2, "DEEP nets", "Ann,bo", "10.1"),
        ("train", 5, "Nets", "Bo", "10.1/c"),
        ("train", 0, "Deep nets", "Ann", "10.1/d"),
        ("public", 5, "Preface to deep", None, "https://doi.org/10.1/e"),
        ("private", None, None, "Ann", "10.1/"),
    ]
    papers = [dict(zip(fields, row), id=id_) for id_, row in enumerate(rows)]
    output_dir = f"{tmp_path}/out"
    patterns_df = studies.mine_label_rules(
        spark, write_tables(tmp_path, papers=papers), output_dir, 2
    )
    expected = [
        ("author", "Ann", 2, 2, 1.0, True, 1, 1),
        ("author", "Bo", 2, 2, 0.5, False, 0, 0),
        ("doi_prefix", "10.1", 2, 2, 0.5, False, 1, 1),
        ("phrase", "deep", 2, 2, 1.0, True, 1, 0),
        ("phrase", "deep nets", 2, 2, 1.0, True, 0, 0),
        ("phrase", "nets", 3, 2, 2 / 3, False, 0, 0),
    ]
    assert sorted(patterns_df.collect()) == expected
    rules_df = VersionedTable(spark, f"{output_dir}/label_rules").read()
    assert sorted(rules_df.collect()) == [row for row in expected if row[5]]
    kinds = read_report(spark, output_dir, "mine_label_rules")["kinds"]
    totals = sorted(tuple(kind.values()) for kind in kinds)
    assert totals == [("author", 2, 1), ("doi_prefix", 1, 0), ("phrase", 3, 2)]
