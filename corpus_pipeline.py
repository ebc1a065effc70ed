"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty, a null source is treated as a separate source, extra columns pass
through, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import get_shared_dir
from gradeloom.llm import jobs, mixing, pieces, pii, quality, simhash
from gradeloom.llm.word_cache import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents using a threshold calibrated on ``labels``."""
    model = quality.fit_quality_model(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, from each group of near or exact duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = pii.redact_pii(docs, pii.default_detector(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source meets its target weight."""
    return mixing.mix_documents(docs, jobs.default_mix_config(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and the token count, ``n_tokens``."""
    # Writing the ids uses much of an executor's memory, so keep the word cache small.
    encoded_df = pieces.encode_pieces(
        docs, resolve_tokenizer_path(jobs.PIECE_MODEL), cache_bytes=32 << 20
    )
    return encoded_df.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    ``output_dir`` defaults to a new subdirectory of the cluster's shared directory.
    """
    base_dir = (
        output_dir or f"{get_shared_dir(spark)}/gradeloom/corpus-{uuid.uuid4().hex}"
    )
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs
