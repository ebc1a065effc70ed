"""Out-of-fold scores from any MLlib estimator."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS
from gradeloom.execution import collect_summary, run_in_parallel, materialize, union_all
from gradeloom.functions.scores import expected_label


def _fit_and_score(
    rows: DataFrame,
    features: Sequence[Estimator | Transformer],
    model: Estimator,
    held_out: int | None,
    labels: Sequence[int],
) -> DataFrame:
    """Fit on every fold except ``held_out`` (all folds if None) and score the remaining papers."""
    is_train = F.col("fold").isNotNull() & ~F.col("fold").eqNullSafe(held_out)
    train_df = rows.filter(is_train)
    holdout_df = rows.filter(~is_train)
    feature_pipeline = Pipeline(stages=list(features)).fit(train_df)
    train_inputs = feature_pipeline.transform(train_df)
    score = F.col("prediction")
    if model.hasParam("predictionCol"):
        score = F.col(model.getOrDefault("predictionCol"))
    if model.hasParam("probabilityCol"):
        # MLlib indexes classes from 0 and would add an empty class for every gap in the labels.
        train_inputs = train_inputs.withColumn(
            "label", F.array_position(F.lit(labels), F.col("label")) - 1
        )
        score = expected_label(
            vector_to_array(F.col(model.getOrDefault("probabilityCol"))), labels
        )
    holdout_inputs = feature_pipeline.transform(
        holdout_df.withColumn("label", F.lit(None).cast("int"))
    )
    scored = model.fit(train_inputs).transform(holdout_inputs)
    return scored.select(
        "id", "half", score.alias("score"), F.lit(held_out is None).alias("refit")
    )


def cross_fit(
    rows: DataFrame,
    features: Sequence[Estimator | Transformer],
    model: Estimator,
    refit: bool = False,
) -> DataFrame:
    """Return out-of-fold ``(id, half, score)`` rows for the modelling papers.

    The feature stages and model are fitted separately for each held-out fold, and never see the
    label of a paper that they score. A classifier's score is its expected label. Test papers get
    the mean score across folds; ``refit`` adds ``refit_score``, their score from one more fit on
    all training papers.
    """
    rows = materialize(rows)
    fold_labels = collect_summary(
        rows.filter("fold IS NOT NULL").select("fold", "label").distinct()
    )
    fit_jobs = []
    for held_out in [*FOLDS, None] if refit else FOLDS:
        if labels := sorted({row.label for row in fold_labels if row.fold != held_out}):
            stages = [stage.copy() for stage in features]
            fit_jobs.append(
                partial(_fit_and_score, rows, stages, model.copy(), held_out, labels)
            )
    unscored = rows.selectExpr("id", "half", "double(NULL) AS score", "false AS refit")
    means = [F.expr("avg(score) FILTER (WHERE NOT refit) AS score")]
    if refit:
        means.append(F.expr("avg(score) FILTER (WHERE refit) AS refit_score"))
    scores = union_all([unscored, *run_in_parallel(rows.sparkSession, fit_jobs)])
    return scores.groupBy("id", "half").agg(*means)
