"""Streaming jobs that ingest, embed and grade papers."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import collect_summary, create_local_df
from gradeloom.functions.encoder_inputs import title_abstract
from gradeloom.functions.frontmatter import is_frontmatter, apply_label_override
from gradeloom.functions.scores import TUNED_THRESHOLDS_TV, label_strict
from gradeloom.functions.splits import is_test
from gradeloom.operators.encoders import Encoder
from gradeloom.operators.ridge import apply_ridge, fit_ridge
from gradeloom.operators.selection import join_paper_embeddings
from gradeloom.plans.base_models import EMBEDDING_ALPHA
from gradeloom.plans.embeddings import find_encoder
from gradeloom.reporting import JobRun
from gradeloom.sources.csv_records import (
    latest_papers,
    parse_lines,
    parsed_once,
    rejected_lines,
)
from gradeloom.sources.tables import read_table, stream_table
from gradeloom.streaming.sinks import (
    AppendOnlyTable,
    UpsertTable,
    process_available_batches,
)

_PAPERS_SCHEMA = (
    "id bigint, split string, title string, venue string, year int, authors string, doi string, "
    "label int, line_id bigint"
)
_REJECTED_SCHEMA = "line_id bigint, split string, reason string, line string"
_EMBEDDINGS_SCHEMA = "id bigint, n_tokens int, embedding array<float>"
_FITS_SCHEMA = "fit int, weights array<double>"
_GRADES_SCHEMA = "id bigint, score double, label int"


def get_quarantine_table(run: JobRun) -> AppendOnlyTable:
    """Return the table of lines rejected by ``stream_ingest_papers``."""
    return AppendOnlyTable(run.table("streamed_rejects"), _REJECTED_SCHEMA)


def stream_ingest_papers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert raw CSV lines into a typed paper table. Late lines never overwrite newer ones."""
    lines = stream_table(spark, data_dir, "paper_lines", files_per_batch)
    with JobRun(spark, "stream_ingest_papers", output_dir) as run:
        papers_table = UpsertTable(
            run.table("streamed_papers"), _PAPERS_SCHEMA, ["id"], order="line_id"
        )
        quarantine_table = get_quarantine_table(run)

        def process_batch(records: DataFrame, batch_id: int) -> None:
            records = parsed_once(records)
            quarantine_table.append(rejected_lines(records), batch_id)
            papers_table.upsert(latest_papers(records), batch_id)

        process_available_batches(run, parse_lines(lines), process_batch)
    return papers_table.read().drop("line_id")


def stream_embed_papers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    encoder: str = "elm",
    max_tokens: int = 384,
    own_encoders: Mapping[str, Encoder] | None = None,
) -> DataFrame:
    """Embed the title and abstract of incoming papers and append to the embeddings table."""
    frozen_encoder = find_encoder(spark, data_dir, encoder, own_encoders)
    with JobRun(spark, "stream_embed_papers", output_dir) as run:
        embeddings_table = AppendOnlyTable(
            run.table("streamed_embeddings"), _EMBEDDINGS_SCHEMA
        )

        def process_batch(papers: DataFrame, batch_id: int) -> None:
            embeddings_table.append(
                frozen_encoder.embed(papers, title_abstract(), "mean", max_tokens),
                batch_id,
            )

        process_available_batches(
            run, stream_table(spark, data_dir, "papers", files_per_batch), process_batch
        )
    return embeddings_table.read()


def _load_or_fit_model(run: JobRun, data_dir: str, tag: str) -> dict[tuple, np.ndarray]:
    """Load an embedding set's per-fold ridge weights, fitting and saving them on the first run."""
    spark = run.spark
    model_table = run.table(f"grading_models/{tag}")
    if model_table.latest() is None:
        vectors = read_table(spark, data_dir, "paper_vectors")
        features = join_paper_embeddings(
            read_table(spark, data_dir, "papers"), vectors, [tag]
        )
        if not (fold_weights := fit_ridge(features, EMBEDDING_ALPHA)):
            return fold_weights
        model_table.write(
            create_local_df(spark, enumerate(fold_weights[()].tolist()), _FITS_SCHEMA)
        )
    return {
        (): np.array(
            [row.weights for row in sorted(collect_summary(model_table.read()))]
        )
    }


def stream_grade_new_papers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    tag: str = "birch_title",
) -> DataFrame:
    """Train a ridge model on one embedding set once, then grade test papers as vectors arrive."""
    with JobRun(spark, "stream_grade_new_papers", output_dir) as run:
        fold_weights = _load_or_fit_model(run, data_dir, tag)
        grades_table = UpsertTable(run.table("streamed_grades"), _GRADES_SCHEMA, ["id"])
        test_papers = read_table(spark, data_dir, "papers").filter(is_test())
        label = apply_label_override(
            label_strict(F.col("score"), TUNED_THRESHOLDS_TV), is_frontmatter()
        )

        def process_batch(vectors: DataFrame, batch_id: int) -> None:
            scores = apply_ridge(
                join_paper_embeddings(test_papers, vectors, [tag], "title"),
                fold_weights,
            )
            grades_table.upsert(scores.withColumn("label", label), batch_id)

        process_available_batches(
            run,
            stream_table(spark, data_dir, "paper_vectors", files_per_batch),
            process_batch,
        )
    return grades_table.read()
