"""Streaming aggregations over the prediction log written by training workers.

Rows may be duplicated or arrive days late and are still counted exactly once. That rules out a
watermark, so state grows with the log. State is keyed and stored in RocksDB, so each micro-batch
reads only the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.functions.metadata import UNKNOWN_VENUE, venue_or_default
from gradeloom.functions.scores import (
    TUNED_THRESHOLDS_ALL,
    finite_or_null,
    round_to_label,
    label_strict,
)
from gradeloom.functions.splits import is_graded
from gradeloom.operators.kappa import kappa_from_counts
from gradeloom.operators.prediction_log import PREDICTION_KEY
from gradeloom.reporting import JobRun
from gradeloom.sources.tables import read_table, stream_table
from gradeloom.streaming.sinks import UpsertTable, process_available_batches

_TRAINING_KEY = ["model", "replicate", "fold"]
_TRAINING_KEY_SCHEMA = "model string, replicate int, fold int"
_CONFUSION_SCHEMA = f"{_TRAINING_KEY_SCHEMA}, label int, predicted int, n bigint"
_METRICS_SCHEMA = f"{_TRAINING_KEY_SCHEMA}, n_papers bigint, kappa double"
_MICROSECONDS_PER_DAY = 86_400_000_000


def running_means(log: DataFrame) -> DataFrame:
    """Aggregate a log stream to ``(model, id, n_scores, score, label)`` for ``update`` output mode.

    The state for each model and paper is the set of attempts for its few predictions. A paper whose
    last finite score is retracted is emitted with ``n_scores = 0``, superseding its earlier mean.
    """
    prediction = F.struct("replicate", "fold").alias("prediction")
    attempt = F.struct(prediction, "log_id", finite_or_null().alias("score"))
    attempts_df = log.groupBy("model", "id").agg(
        F.sort_array(F.collect_set(attempt)).alias("attempts")
    )
    latest_attempts_sql = "filter(attempts, (a, i) -> NOT a.prediction <=> get(attempts, i + 1).prediction)"
    means = attempts_df.withColumn(
        "scores", F.expr(f"array_compact({latest_attempts_sql}.score)")
    ).selectExpr(
        "model",
        "id",
        "bigint(size(scores)) AS n_scores",
        "try_divide(aggregate(scores, 0D, (total, score) -> total + score), size(scores)) AS score",
    )
    return means.withColumn("label", label_strict(F.col("score"), TUNED_THRESHOLDS_ALL))


def track_prediction_updates(log: DataFrame, *columns: str) -> DataFrame:
    """Emit each prediction present in a micro-batch of the log, for ``update`` output mode.

    Each row has ``columns``, which must be functionally dependent on the prediction key, the
    current ``score``, and the ``previous`` score from before the batch. Either score is null if
    missing or non-finite. The state for a prediction is its attempts with their batch timestamps.
    """
    timestamped_df = log.withColumns(
        {"score": finite_or_null(), "arrived": F.current_timestamp()}
    )
    attempts = F.collect_set(F.struct("log_id", "score", "arrived")).alias("attempts")
    attempts_df = timestamped_df.groupBy(*PREDICTION_KEY, *columns).agg(attempts)
    return attempts_df.withColumn("now", F.current_timestamp()).selectExpr(
        *PREDICTION_KEY,
        *columns,
        "array_max(attempts).score AS score",
        "array_max(filter(attempts, attempt -> attempt.arrived != now)).score AS previous",
    )


def stream_average_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each paper's mean score and provisional grade. Retries replace earlier attempts."""
    with JobRun(spark, "stream_average_scores", output_dir) as run:
        updates = running_means(
            stream_table(spark, data_dir, "fold_scores", files_per_batch)
        )
        means_table = UpsertTable(
            run.table("running_means"), updates.schema.toDDL(), ["model", "id"]
        )
        process_available_batches(run, updates, means_table.upsert, mode="update")
    return means_table.read().filter("n_scores > 0")


def stream_fold_kappa(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the validation kappa of each training run as its held-out predictions arrive.

    Confusion matrices are updated incrementally, using only the predictions in each micro-batch.
    """
    graded_papers = (
        read_table(spark, data_dir, "papers")
        .filter(is_graded())
        .select("id", "fold", "label")
    )
    log = stream_table(spark, data_dir, "fold_scores", files_per_batch)
    cell_key = [*_TRAINING_KEY, "label", "predicted"]
    with JobRun(spark, "stream_fold_kappa", output_dir) as run:
        confusion_table = UpsertTable(
            run.table("fold_confusion"), _CONFUSION_SCHEMA, cell_key
        )
        metrics_table = UpsertTable(
            run.table("fold_kappa"), _METRICS_SCHEMA, _TRAINING_KEY
        )

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            deltas_sql = "stack(2, score, 1L, previous, -1L) AS (score, n)"
            deltas = (
                updates.selectExpr(*cell_key[:-1], deltas_sql)
                .filter("score IS NOT NULL")
                .select(
                    *cell_key[:-1],
                    round_to_label(F.col("score")).alias("predicted"),
                    "n",
                )
            )
            grouped_counts = (
                confusion_table.read(batch_id).unionByName(deltas).groupBy(*cell_key)
            )
            confusion_table.upsert(grouped_counts.agg(F.sum("n").alias("n")), batch_id)
            metrics_table.upsert(
                kappa_from_counts(confusion_table.read(), _TRAINING_KEY), batch_id
            )

        process_available_batches(
            run,
            track_prediction_updates(log.join(graded_papers, ["id", "fold"]), "label"),
            process_batch,
            mode="update",
        )
    return metrics_table.read().filter("n_papers > 0")


def daily_grade_mix(log: DataFrame) -> DataFrame:
    """Count rounded grades per UTC day, model and venue, deduplicating on ``log_id``."""
    epoch_days = F.floor(F.unix_micros("scored_at") / _MICROSECONDS_PER_DAY).cast("int")
    grades = log.select(
        "log_id",
        F.date_from_unix_date(epoch_days).alias("day"),
        "model",
        venue_or_default(UNKNOWN_VENUE).alias("venue"),
        round_to_label(finite_or_null()).alias("grade"),
    )
    return (
        grades.dropDuplicates(["log_id"])
        .groupBy("day", "model", "venue")
        .agg(
            F.expr("count_if(grade IS NULL) AS n_invalid"),
            *(
                F.expr(f"count_if(grade = {label}) AS label_{label}")
                for label in LABELS
            ),
            F.avg("grade").alias("mean_label"),
        )
    )


def stream_daily_grade_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the distribution of predicted grades per day, model and venue.

    Late-arriving rows update the counts for their event date.
    """
    distribution = daily_grade_mix(
        stream_table(spark, data_dir, "fold_scores", files_per_batch)
    )
    with JobRun(spark, "stream_daily_grade_mix", output_dir) as run:
        table = UpsertTable(
            run.table("daily_grade_mix"),
            distribution.schema.toDDL(),
            distribution.columns[:3],
        )
        process_available_batches(run, distribution, table.upsert, mode="update")
    return table.read()
