"""Quality filtering: two heuristic rules, followed by an isolation forest on text features."""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import materialize
from gradeloom.llm.batches import to_utf8_bytes, map_texts
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.isolation import IsolationForest
from gradeloom.llm.thresholds import calibrate_thresholds
from gradeloom.operators.joins import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATE_FEATURES = (
    "word_length",
    "symbols_per_word",
    "capital_share",
    "punctuation_share",
    "letterless_word_share",
    "top_word_share",
    "word_variety",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_NON_LETTERS = _PUNCTUATION + string.digits.encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its rejection threshold. Without a forest, only heuristics apply."""

    forest: IsolationForest | None = None
    threshold: float = math.inf


def _count_bytes(data: bytes, byte_set: bytes) -> int:
    return len(data) - len(data.translate(None, byte_set))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    n_repeated = covered_end = 0
    if len(ngram_counts) < len(ngrams):
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                n_repeated += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
    return n_repeated


def _compute_text_features(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Return the ``COUNT_FEATURES`` and ``RATE_FEATURES`` values for one text."""
    words = text.split()
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_chars = len(word_bytes) - _count_bytes(word_bytes, _UTF8_CONTINUATIONS)
    n_symbols = _count_bytes(word_bytes, _SYMBOLS)
    n_letterless = len(words) - len(text.translate(None, _NON_LETTERS).split())
    # Smooth the denominators so a few unusual words don't make a short text an outlier.
    smoothed_words = len(words) + MIN_WORDS
    smoothed_chars = n_chars + 5 * MIN_WORDS
    rates = (
        smoothed_chars / smoothed_words,
        n_symbols / smoothed_words,
        _count_bytes(word_bytes, _CAPITALS) / smoothed_chars,
        _count_bytes(word_bytes, _PUNCTUATION) / smoothed_chars,
        n_letterless / smoothed_words,
        max(word_counts.values(), default=0) / smoothed_words,
        math.log(len(word_counts) + MIN_WORDS, smoothed_words),
    )
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    ), rates


def _quality_statistics(forest: IsolationForest | None) -> Column:
    """Return a struct of ``COUNT_FEATURES``, ``base_failed``, ``rates`` and ``anomaly_score``."""
    field_types = dict.fromkeys(COUNT_FEATURES, "long")
    field_types |= {
        "base_failed": "boolean",
        "rates": "array<double>",
        "anomaly_score": "double",
    }

    def compute_stats(texts: pa.Array) -> pa.Array:
        counts, rates = zip(*map(_compute_text_features, to_utf8_bytes(texts)))
        count_columns = np.array(counts, np.int64).T
        n_words, *_, n_repeat_words = count_columns
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        scores = forest.score(np.array(rates)) if forest else np.zeros(len(texts))
        return pa.StructArray.from_arrays(
            [*count_columns, base_failed, pa.array(rates), scores], list(field_types)
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    return map_texts(text_or_empty(), schema, lambda: compute_stats)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 8_192,
    trees: int = 200,
    points_per_tree: int = 256,
    false_rejection_cost: float = 2.0,
    seed: int = 42,
) -> QualityModel:
    """Fit on documents that pass the heuristics and have a ``quality`` label of 0 (junk) or 1.

    The forest is trained unsupervised on a seeded sample of at most ``max_fit_rows`` rows. The
    threshold minimizes the cost over all labelled documents, where accepting junk costs 1. Other
    label values are ignored, and conflicting labels resolve to the higher quality. With fewer than
    two labelled documents, or no junk among them, the model rejects nothing.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("is_positive")
    )
    stats_df = join_lookup(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], "inner"
    ).select("doc_id", "is_positive", _quality_statistics(None).alias("measured"))
    labelled_df = materialize(
        stats_df.select(
            "doc_id", "is_positive", "measured.base_failed", "measured.rates"
        )
    ).filter("NOT base_failed")
    sample_df = labelled_df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "rates").limit(
        max_fit_rows
    )
    features = np.array([rates for (rates,) in sample_df.select("rates").collect()])
    if len(features) < 2:
        return QualityModel()
    forest = IsolationForest.grow(features, trees, points_per_tree, seed)

    @F.arrow_udf("double")
    def score(rates: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(rates.flatten().to_numpy().reshape(-1, len(RATE_FEATURES)))
        )

    scored_df = labelled_df.withColumns(
        {"kind": F.lit("junk"), "score": score("rates")}
    )
    return QualityModel(
        forest, calibrate_thresholds(scored_df, false_rejection_cost)["junk"]
    )


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality statistics and a pass/fail flag to each document, in one pass without a shuffle.

    Added columns:

    - ``n_words``: word count.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 8-grams that occur more than once.
    - ``base_failed``: true for fewer than 20 words (including null or empty text) or more than
      30% repeated words.
    - ``kept``: true if the heuristics pass and the score is below the model's threshold.
    - ``anomaly_score``: the isolation forest score.
    """
    stats_df = pack_row(docs, measured=_quality_statistics(model.forest)).select(
        "row", "measured.*"
    )
    is_accepted = ~F.col("base_failed") & (F.col("anomaly_score") < model.threshold)
    return unpack_row(
        stats_df.withColumn("kept", is_accepted),
        *COUNT_FEATURES,
        "base_failed",
        "kept",
        "anomaly_score",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, without adding columns."""
    stats = _quality_statistics(model.forest)
    return docs.filter(
        ~stats["base_failed"] & (stats["anomaly_score"] < model.threshold)
    )
