"""Incremental grade refresh that recomputes only the stages whose inputs have changed.

Two stages are cached. ``fit`` uses only the training papers, so it is reused when new test papers
arrive. ``grade`` ranks all test papers together, so a change to any paper invalidates it.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.conventions import GRADING_FIELDS
from gradeloom.execution import run_in_parallel, materialize, union_all
from gradeloom.freshness import StageCache, fingerprint_inputs
from gradeloom.functions.splits import is_fittable, is_test
from gradeloom.operators.calibration import (
    LabelCounts,
    grade_template,
    build_labelling_strategies,
)
from gradeloom.operators.encoders import Encoder
from gradeloom.operators.ridge import apply_ridge, fit_ridge
from gradeloom.operators.selection import select_modelling_papers
from gradeloom.operators.stacking import with_score_features
from gradeloom.plans.base_models import EMBEDDING_ALPHA
from gradeloom.plans.embeddings import ENCODERS, find_encoder
from gradeloom.plans.ensemble import as_unseen, encoding_table, venue_scores
from gradeloom.plans.features import venue_encodings, with_venue_encodings
from gradeloom.plans.grading import FINAL_STRATEGY
from gradeloom.plans.regressors import regressor_inputs, regressor_name
from gradeloom.reporting import JobRun
from gradeloom.sources.tables import read_table
from gradeloom.sources.versions import VersionedTable

STACK_ALPHA = 1.0


def _fit_and_save(
    table: VersionedTable,
    train_papers: DataFrame,
    encoders: Mapping[str, Encoder],
    fingerprints: dict,
) -> None:
    """Fit and save the venue encodings, the regressor heads and the stacking model over all four."""
    papers = select_modelling_papers(train_papers)
    (mean_label,) = papers.agg(F.avg("label")).first()
    if mean_label is None:
        table.write(encoding_table(papers, 0.0), stack=None, inputs=fingerprints)
        return
    embed = partial(materialize, regressor_inputs(papers, encoders))
    embedded, encoded = run_in_parallel(
        table.spark, [embed, partial(with_venue_encodings, papers)]
    )
    heads = fit_ridge(embedded, EMBEDDING_ALPHA, ["model"])
    base_scores = [
        apply_ridge(embedded, heads, ["model"]),
        encoded.unpivot("id", list(venue_encodings()), "model", "score"),
    ]
    feature_names = [*map(regressor_name, encoders), *venue_encodings()]
    features = with_score_features(
        papers.select("id", "label", "fold"), union_all(base_scores), feature_names
    )
    table.write(
        encoding_table(papers, mean_label),
        mean_label=mean_label,
        heads={name: heads[(regressor_name(name),)][-1].tolist() for name in encoders},
        feature_names=feature_names,
        stack=fit_ridge(features, STACK_ALPHA, standardize=False, refit=True)[()][
            -1
        ].tolist(),
        inputs=fingerprints,
    )


def _predict_grades(
    model_table: VersionedTable, papers: DataFrame, encoders: Mapping[str, Encoder]
) -> DataFrame:
    metadata = model_table.details()
    test_papers = as_unseen(papers.filter(is_test()))
    if metadata["stack"] is None:
        scores = test_papers.selectExpr("id", "half", "double(NULL) AS score")
    else:
        base_scores = venue_scores(test_papers, model_table, encoders.get)
        test_keys = test_papers.select("id", "half", "fold")
        features = with_score_features(
            test_keys, base_scores, metadata["feature_names"]
        )
        scores = apply_ridge(features, {(): np.array([metadata["stack"]])})
    strategies = {
        FINAL_STRATEGY: build_labelling_strategies(LabelCounts.of(papers))[
            FINAL_STRATEGY
        ]
    }
    template = test_papers.selectExpr("id", "id AS pos")
    return grade_template(scores, papers, template, strategies).select(
        "id", "score", "label"
    )


def current_grades(
    run: JobRun,
    papers: DataFrame,
    encoders: Mapping[str, Encoder],
    strict: bool = False,
) -> DataFrame:
    """Return ``(id, score, label, refitted, regraded)`` for the test papers.

    Each of the two stages is reused if its input fingerprints match. A stale stage is recomputed
    and saved as a new version, or raises an error if ``strict`` is set. Scores are null if there
    are no training papers.
    """
    papers = papers.select(*GRADING_FIELDS)
    cache = StageCache(strict)
    train_papers = papers.filter(is_fittable())
    fingerprints = fingerprint_inputs(
        papers=papers,
        training_papers=train_papers,
        encoders={name: encoder.fingerprint for name, encoder in encoders.items()},
        settings=[
            EMBEDDING_ALPHA,
            STACK_ALPHA,
            *(smoothing for _, smoothing in venue_encodings().values()),
        ],
    )
    fit_fingerprints = {
        name: value for name, value in fingerprints.items() if name != "papers"
    }
    model_table = run.table("current/fit")
    grades_table = run.table("current/grades")
    if not cache.reuses("fit", model_table.details(), fit_fingerprints):
        _fit_and_save(model_table, train_papers, encoders, fit_fingerprints)
    if not cache.reuses("grade", grades_table.details(), fingerprints):
        grades_table.write(
            _predict_grades(model_table, papers, encoders), inputs=fingerprints
        )
    run.report(
        stages=cache.outcomes, grades=grades_table.location(grades_table.latest())
    )
    stage_by_flag = {"refitted": "fit", "regraded": "grade"}
    return grades_table.read().withColumns(
        {
            flag: F.lit(not cache.was_reused(stage))
            for flag, stage in stage_by_flag.items()
        }
    )


def refresh_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    own_encoders: Mapping[str, Encoder] | None = None,
) -> DataFrame:
    """Grade test papers from title, venue and year, reusing up-to-date stages in ``output_dir``.

    Run after every data load. With ``strict``, raise an error naming the first stale stage instead
    of recomputing it.
    """
    encoders = {
        name: find_encoder(spark, data_dir, name, own_encoders) for name in ENCODERS
    }
    with JobRun(spark, "refresh_grades", output_dir) as run:
        return current_grades(
            run, read_table(spark, data_dir, "papers"), encoders, strict
        )
