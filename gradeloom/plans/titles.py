"""Text analysis jobs for titles: vocabularies, TF-IDF weights and topic models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.execution import run_in_parallel, ensure_min_partitions, union_all
from gradeloom.functions.splits import is_fittable, is_graded
from gradeloom.operators import terms
from gradeloom.operators.terms import TermSpec
from gradeloom.operators.topics import TopicModel
from gradeloom.sources.tables import read_table


def _load_training_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = read_table(spark, data_dir, "papers").filter(is_fittable())
    return ensure_min_partitions(papers.selectExpr("id", "fold", "title AS text"))


def _load_graded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = read_table(spark, data_dir, "papers").filter(is_graded())
    return papers.selectExpr("id", "label", "title AS text")


def word_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fold's pruned vocabulary of title word n-grams (n = 1 to 3) from the other folds."""
    return terms.fold_vocabulary(
        _load_training_titles(spark, data_dir), terms.WORD_TRIGRAMS
    )


def char_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fold's pruned vocabulary of character n-grams from the other folds."""
    return terms.fold_vocabulary(
        _load_training_titles(spark, data_dir), terms.LONG_CHAR_NGRAMS
    )


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the unigrams and bigrams of every title, fitted on all papers."""
    titles = ensure_min_partitions(
        read_table(spark, data_dir, "papers").selectExpr("id", "title AS text")
    )
    vocabulary = terms.corpus_vocabulary(titles, terms.WORD_BIGRAMS)
    return terms.tfidf_weights(titles, terms.WORD_BIGRAMS, vocabulary)


def held_out_tfidf_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold word and character TF-IDF feature blocks for each training title."""
    titles = _load_training_titles(spark, data_dir)

    def build_block(spec: TermSpec) -> DataFrame:
        weights = terms.tfidf_weights(
            titles, spec, terms.fold_vocabulary(titles, spec), ["fold"]
        )
        return weights.select("id", F.lit(spec.kind).alias("block"), "term", "weight")

    return union_all(
        run_in_parallel(
            spark, (partial(build_block, spec) for spec in terms.COMBINED_BLOCKS)
        )
    )


def title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the content words in each graded title, as input for topic modelling."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return terms.content_word_counts(_load_graded_titles(spark, data_dir), stop_words)


def _fit_title_topics(spark: SparkSession, data_dir: str) -> TopicModel:
    return TopicModel(
        _load_graded_titles(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def paper_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded paper's distribution over five LDA topics and its dominant topic."""
    return _fit_title_topics(spark, data_dir).mixes()


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title topic's top terms, with grade counts of papers grouped by dominant topic."""
    model = _fit_title_topics(spark, data_dir)
    label_counts = [
        F.expr(f"count_if(label = {label}) AS label_{label}") for label in LABELS
    ]
    crosstab = (
        model.mixes().groupBy(F.col("dominant_topic").alias("topic")).agg(*label_counts)
    )
    return model.top_terms().join(crosstab, "topic", "left").fillna(0)
