"""Queries over the training workers' prediction log, where retries supersede earlier attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS
from gradeloom.execution import collect_summary
from gradeloom.functions.scores import is_finite, round_to_label
from gradeloom.functions.splits import is_graded

PREDICTION_KEY = ("model", "replicate", "fold", "id")


def get_latest_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return the latest attempt per prediction key, with ``log_id``, ``score`` and ``columns``."""
    agg_exprs = [F.max_by(name, "log_id").alias(name) for name in ("score", *columns)]
    return log.groupBy(*PREDICTION_KEY).agg(F.max("log_id").alias("log_id"), *agg_exprs)


def mean_scores(attempts: DataFrame) -> DataFrame:
    """Average finite scores over folds and replicates into ``(model, id, n_scores, score)``."""
    agg_exprs = F.count("*").alias("n_scores"), F.avg("score").alias("score")
    return attempts.filter(is_finite()).groupBy("model", "id").agg(*agg_exprs)


def held_out_predictions(attempts: DataFrame, papers: DataFrame) -> DataFrame:
    """Return finite out-of-fold predictions for graded papers, with ``label`` and ``predicted``."""
    graded = papers.filter(is_graded()).select("id", "fold", "label")
    predictions = attempts.filter(is_finite()).join(graded, ["id", "fold"])
    return predictions.withColumn("predicted", round_to_label(F.col("score")))


def get_completed_models(log: DataFrame) -> list[str]:
    """Return the sorted names of models whose replicates have all logged every fold."""
    has_all_folds = " AND ".join(f"bool_or(fold = {fold})" for fold in FOLDS)
    replicates = log.groupBy("model", "replicate").agg(
        F.expr(f"{has_all_folds} AS is_finished")
    )
    models = replicates.groupBy("model").agg(
        F.bool_and("is_finished").alias("is_finished")
    )
    return sorted(row.model for row in collect_summary(models.filter("is_finished")))
