"""N-gram vocabularies and TF-IDF weights, fitted on all documents or once per held-out fold.

Documents are rows with ``id`` and ``text``. They are tokenised once for all folds: term counts are
aggregated per fold, and each fit uses the totals excluding its held-out fold.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS
from gradeloom.execution import (
    collect_summary,
    run_in_parallel,
    materialize,
    materialize_with_size,
    union_all,
)
from gradeloom.functions.arrays import with_optimizer_barrier
from gradeloom.functions.text import char_ngrams, word_ngrams, words
from gradeloom.operators.blocks import groups, combine_chunks
from gradeloom.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    estimate_row_bytes,
    salted_join,
)
from gradeloom.operators.term_matrices import term_count_entries, iter_blocks

_BINS_PER_DOUBLING = 16
_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class TermSpec:
    """N-gram range and pruning settings for a vocabulary.

    Keeps the ``max_terms`` most frequent terms that occur in at least ``min_docs`` documents,
    breaking ties in ascending term order. There is no size limit if ``max_terms`` is None.
    """

    kind: Literal["word", "char"]
    shortest: int
    longest: int
    min_docs: int
    max_terms: int | None

    def terms(self, text: Column | str = "text") -> Column:
        """Extract all n-grams from ``text``, including duplicates."""
        ngrams = word_ngrams if self.kind == "word" else char_ngrams
        return ngrams(text, self.shortest, self.longest)

    def covers(self, term: Column) -> Column:
        """Check whether a term of this kind is within the n-gram range."""
        length = F.size(F.split(term, " ")) if self.kind == "word" else F.length(term)
        return length.between(self.shortest, self.longest)

    @staticmethod
    def spanning(specs: Sequence["TermSpec"]) -> "TermSpec":
        """Return an unpruned spec covering all ``specs``, which must have the same ``kind``."""
        (kind,) = {spec.kind for spec in specs}
        shortest = min(s.shortest for s in specs)
        longest = max(s.longest for s in specs)
        return TermSpec(kind, shortest, longest, min_docs=1, max_terms=None)


WORD_BIGRAMS = TermSpec("word", 1, 2, min_docs=2, max_terms=50_000)
WORD_TRIGRAMS = TermSpec("word", 1, 3, min_docs=2, max_terms=50_000)
UNCAPPED_WORD_BIGRAMS = TermSpec("word", 1, 2, min_docs=2, max_terms=None)
SHORT_CHAR_NGRAMS = TermSpec("char", 3, 5, min_docs=3, max_terms=80_000)
LONG_CHAR_NGRAMS = TermSpec("char", 3, 6, min_docs=3, max_terms=50_000)
COMBINED_BLOCKS = (
    TermSpec("word", 1, 3, min_docs=2, max_terms=60_000),
    TermSpec("char", 3, 6, min_docs=3, max_terms=60_000),
)


def _aggregate_term_counts(docs: DataFrame, spec: TermSpec, *keys: str) -> DataFrame:
    """Return ``(*keys, term, doc_count, total_count)`` without a per-document aggregation.

    Each document's distinct terms are prepended to its term list and counted separately.
    """
    tokenised = docs.select(
        *keys, with_optimizer_barrier(spec.terms()).alias("terms")
    ).withColumn("distinct_terms", with_optimizer_barrier(F.array_distinct("terms")))
    exploded = tokenised.select(
        *keys,
        F.size("distinct_terms").alias("n_distinct"),
        F.posexplode(F.concat("distinct_terms", "terms")).alias("place", "term"),
    )
    return exploded.groupBy(*keys, "term").agg(
        F.expr("count_if(place < n_distinct) AS doc_count"),
        F.expr("count_if(place >= n_distinct) AS total_count"),
    )


def _min_count_thresholds(
    totals: DataFrame, counts: Sequence[Column], limits: Sequence[int | None]
) -> list[int | None]:
    """Return a lower bound on the counts of the top ``limit`` terms for each count column.

    The threshold is None if the number of terms is within the limit. One log-scale histogram covers
    all columns, and so few terms meet the threshold that sorting them is cheap on any cluster.
    """
    thresholds = [None] * len(counts)
    running_counts = [0] * len(counts)
    if any(limit is not None for limit in limits):
        exploded = totals.select(
            F.posexplode(F.array(*counts)).alias("place", "n")
        ).dropna()
        bins = exploded.groupBy("place", F.floor(_BINS_PER_DOUBLING * F.log2("n")))
        histogram = collect_summary(bins.agg(F.min("n"), F.count("*")))
        for i, _, min_count, n_terms in sorted(histogram, reverse=True):
            running_counts[i] += n_terms
            if (
                thresholds[i] is None
                and limits[i] is not None
                and running_counts[i] > limits[i]
            ):
                thresholds[i] = min_count
    return thresholds


def _prune_vocabularies(
    totals: DataFrame, fits: Sequence[tuple[TermSpec, str, int]]
) -> DataFrame:
    """Build a vocabulary for each (spec, count column suffix, document count), indexed by ``fit``.

    All fits share one scan, and only terms that meet the count threshold are ranked.
    """

    def eligible_count(spec: TermSpec, suffix: str) -> Column:
        is_eligible = (F.col(f"doc_count{suffix}") >= spec.min_docs) & spec.covers(
            F.col("term")
        )
        return F.when(is_eligible, F.col(f"total_count{suffix}"))

    def lookup_by_fit(values: Iterable) -> str:
        return (
            f"array({', '.join('NULL' if x is None else str(x) for x in values)})[fit]"
        )

    specs, suffixes, n_docs = zip(*fits)
    counts = list(map(eligible_count, specs, suffixes))
    limits = [spec.max_terms for spec in specs]
    thresholds = _min_count_thresholds(totals, counts, limits)
    candidates = (
        totals.select("*", F.posexplode(F.array(*counts)).alias("fit", "n"))
        .withColumn(
            "doc_count",
            F.expr(lookup_by_fit(f"doc_count{suffix}" for suffix in suffixes)),
        )
        .filter(f"n >= {lookup_by_fit(threshold or 0 for threshold in thresholds)}")
        .selectExpr("fit", "term", "doc_count", "n AS total_count")
    )
    parts = (
        []
        if all(thresholds)
        else [candidates.filter(f"{lookup_by_fit(thresholds)} IS NULL")]
    )
    if any(thresholds):
        frequency_window = Window.partitionBy("fit").orderBy(
            F.desc("total_count"), "term"
        )
        rank = F.row_number().over(frequency_window)
        ranked = candidates.filter(
            f"{lookup_by_fit(thresholds)} IS NOT NULL"
        ).withColumn("place", rank)
        parts.append(ranked.filter(f"place <= {lookup_by_fit(limits)}").drop("place"))
    idf = F.expr(f"ln((1 + {lookup_by_fit(n_docs)}) / (1 + doc_count)) + 1")
    return union_all(parts).withColumn("idf", idf)


def corpus_vocabulary(docs: DataFrame, spec: TermSpec) -> DataFrame:
    """Fit a vocabulary on all documents and return ``(term, doc_count, total_count, idf)``."""
    totals = materialize(
        _aggregate_term_counts(docs, spec).filter(F.col("doc_count") >= spec.min_docs)
    )
    return _prune_vocabularies(totals, [(spec, "", docs.count())]).drop("fit")


def fold_vocabularies(docs: DataFrame, specs: Sequence[TermSpec]) -> DataFrame:
    """Fit a vocabulary for each spec and held-out fold, using the other folds' documents.

    Returns ``(spec, fold, term, doc_count, total_count, idf)``, where ``spec`` is a 0-based index.
    The specs must have the same ``kind`` and share a single pass over ``docs``, which must have a
    ``fold`` column.
    """

    def sum_other_folds(fold: int, column: str) -> Column:
        return F.expr(f"sum(if(fold != {fold}, {column}, 0)) AS {column}_{fold}")

    per_fold = _aggregate_term_counts(docs, TermSpec.spanning(specs), "fold")
    counts = [
        sum_other_folds(fold, col)
        for fold in FOLDS
        for col in ("doc_count", "total_count")
    ]
    totals = per_fold.groupBy("term").agg(
        F.sum("doc_count").alias("doc_count"), *counts
    )
    frequent = totals.filter(F.col("doc_count") >= min(spec.min_docs for spec in specs))
    sizes = docs.selectExpr(*(f"count_if(fold != {fold})" for fold in FOLDS))
    totals, n_docs = run_in_parallel(
        docs.sparkSession, [partial(materialize, frequent), sizes.first]
    )
    fits = [(spec, f"_{fold}", n_docs[fold]) for spec in specs for fold in FOLDS]
    index_exprs = f"int(fit div {len(FOLDS)}) AS spec", f"fit % {len(FOLDS)} AS fold"
    return _prune_vocabularies(totals, fits).selectExpr(*index_exprs, "*").drop("fit")


def fold_vocabulary(docs: DataFrame, spec: TermSpec) -> DataFrame:
    """Compute ``fold_vocabularies`` for a single spec."""
    return fold_vocabularies(docs, [spec]).drop("spec")


def _map_side_tfidf_weights(
    docs: DataFrame, spec: TermSpec, vocabulary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``tfidf_weights`` with a broadcast vocabulary to avoid shuffling terms."""
    vocab_groups = groups(vocabulary.toArrow().sort_by("term"), keys)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        {
            key: (combine_chunks(group["term"]), group["idf"].to_numpy())
            for key, group in vocab_groups
        }
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, ["terms"]):
            for key, group in groups(block, keys):
                if key not in broadcast_vocab.value:
                    continue
                vocab_terms, idf = broadcast_vocab.value[key]
                rows, columns, counts = term_count_entries(group["terms"], vocab_terms)
                tfidf = (1 + np.log(counts)) * idf[columns]
                weights = tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows]
                result = group.drop_columns("terms").take(rows)
                result = result.append_column("term", vocab_terms.take(columns))
                yield from result.append_column("weight", [weights]).to_batches(
                    _BATCH_ROWS
                )

    texts = docs.groupBy("id", *keys).agg(F.collect_list("text").alias("texts"))
    terms = F.flatten(F.transform("texts", lambda text: spec.terms(text))).alias(
        "terms"
    )
    schema = f"{docs.select('id', *keys).schema.toDDL()}, term string, weight double"
    return texts.select("id", *keys, terms).mapInArrow(compute_weights, schema)


def tfidf_weights(
    docs: DataFrame, spec: TermSpec, vocabulary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, *keys, term, weight)``: L2-normalised (1 + ln tf) * idf of vocabulary terms.

    With ``keys=["fold"]``, each document uses the vocabulary fitted without its fold.
    """
    idf = vocabulary.select(*keys, "term", "idf")
    idf, size_bytes = materialize_with_size(idf, estimate_row_bytes(idf.schema))
    if 0 < size_bytes <= get_broadcast_threshold(docs):
        return _map_side_tfidf_weights(docs, spec, idf, keys)
    occurrences = docs.select("id", *keys, F.explode(spec.terms()).alias("term"))
    matched = salted_join(occurrences, idf, [*keys, "term"], "inner")
    tfidf = matched.groupBy("id", *keys, "term").agg(
        F.expr("(1 + ln(count(*))) * max(idf) AS raw")
    )
    norm = F.sqrt(
        F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("id", *keys))
    )
    return tfidf.select("id", *keys, "term", (F.col("raw") / norm).alias("weight"))


def content_word_counts(
    docs: DataFrame, stop_words: DataFrame, min_docs: int = 2, max_percent: int = 95
) -> DataFrame:
    """Return ``(id, term, term_count)`` for the words selected by ``content_words``."""
    occurrences = docs.select("id", F.explode(words("text")).alias("term"))
    vocabulary = content_words(docs, stop_words, min_docs, max_percent)
    matched = join_lookup(occurrences, vocabulary, ["term"], "inner")
    return matched.groupBy("id", "term").agg(
        F.count("*").cast("int").alias("term_count")
    )


def content_words(
    docs: DataFrame, stop_words: DataFrame, min_docs: int = 2, max_percent: int = 95
) -> DataFrame:
    """Return one ``term`` row per word, excluding ``stop_words``.

    A word must occur in at least ``min_docs`` documents and at most ``max_percent`` percent of all
    documents.
    """
    doc_terms = docs.select(F.explode(F.array_distinct(words("text"))).alias("term"))
    max_docs = docs.count() * max_percent // 100
    eligible = (
        doc_terms.groupBy("term")
        .count()
        .filter(F.col("count").between(min_docs, max_docs))
    )
    return eligible.select("term").join(
        stop_words.selectExpr("word AS term"), "term", "left_anti"
    )
