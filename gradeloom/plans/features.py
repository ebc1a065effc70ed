"""Feature engineering jobs for titles, metadata and embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS
from gradeloom.execution import materialize
from gradeloom.functions import encoder_inputs, metadata
from gradeloom.functions.arrays import unit_vector
from gradeloom.functions.frontmatter import is_frontmatter, rule_flag
from gradeloom.functions.metadata import NO_VENUE, UNKNOWN_VENUE, venue_or_default
from gradeloom.functions.splits import is_graded, is_train
from gradeloom.functions.text import normalize
from gradeloom.operators import encoding, svd
from gradeloom.operators.folds import draw_folds
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.ranking import build_dictionary_codes
from gradeloom.operators.selection import (
    join_paper_embeddings,
    select_modelling_papers,
    select_valid_vectors,
)
from gradeloom.operators.terms import WORD_BIGRAMS
from gradeloom.sources.tables import read_table

# Weight of the global mean grade in each smoothed target encoding, as a pseudo-count of papers.
VENUE_SMOOTHING = 10
VENUE_YEAR_SMOOTHING = 15

TITLE_COMPONENTS = 64
EMBEDDING_COMPONENTS = 32


def frontmatter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag front matter (proceedings volumes, prefaces, etc.) with the override and feature rules."""
    flags = is_frontmatter().alias("is_frontmatter"), rule_flag().alias("rule_flag")
    return read_table(spark, data_dir, "papers").select("id", *flags)


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise titles to plain lower-case text for matching and for text models."""
    clean_title = normalize("title").alias("clean_title")
    return read_table(spark, data_dir, "papers").select("id", clean_title)


def encoder_input_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoder input text variants for each paper."""
    return read_table(spark, data_dir, "papers").select(
        "id",
        encoder_inputs.title_abstract().alias("title_abstract"),
        encoder_inputs.venue_title().alias("venue_title"),
        encoder_inputs.venue_title_abstract().alias("venue_title_abstract"),
        encoder_inputs.venue_year_text().alias("venue_year_text"),
    )


def metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive numeric metadata, an alphabetical venue code and keyword flags for every paper."""
    papers = read_table(spark, data_dir, "papers").withColumn(
        "venue", venue_or_default(NO_VENUE)
    )
    encoded = join_lookup(
        papers, build_dictionary_codes(papers, "venue", "venue_code"), ["venue"]
    )
    numeric_cols = metadata.numeric_metadata()
    flags = metadata.keyword_flags()
    venue_code = F.col("venue_code").cast("int")
    return encoded.withColumns(numeric_cols | flags).select(
        "id", *numeric_cols, venue_code, *flags
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five reproducible, stratified cross-validation splits of the graded papers."""
    return draw_folds(read_table(spark, data_dir, "papers").filter(is_graded()))


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for each fold's training set, for use by external trainers."""
    weights = encoding.class_weights(
        select_modelling_papers(read_table(spark, data_dir, "papers"))
    )
    return weights.filter(F.col("held_out").isin(*FOLDS))


def venue_encodings() -> dict[str, tuple[Column, float]]:
    """Return the grouping key and smoothing weight of each venue target encoding."""
    return {
        "te_venue": (venue_or_default(UNKNOWN_VENUE), VENUE_SMOOTHING),
        "te_venue_year": (metadata.venue_year(), VENUE_YEAR_SMOOTHING),
    }


def with_venue_encodings(rows: DataFrame) -> DataFrame:
    """Add ``venue_year``, ``te_venue`` and ``te_venue_year`` to modelling papers."""
    with_venue_year = rows.withColumn("venue_year", metadata.venue_year())
    return encoding.with_smoothed_means(with_venue_year, venue_encodings())


def target_encode_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode venue and (venue, two-year bin) as smoothed out-of-fold mean grades."""
    encoded = with_venue_encodings(
        select_modelling_papers(read_table(spark, data_dir, "papers"))
    )
    return encoded.select("id", "half", "venue_year", "te_venue", "te_venue_year")


def target_encode_fold_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsmoothed per-fold venue means for training, validation and test papers."""
    papers = select_modelling_papers(read_table(spark, data_dir, "papers"))
    encoded = encoding.with_fold_means(papers, venue_or_default(NO_VENUE), "means")
    exploded_means = F.posexplode(F.slice("means", 1, len(FOLDS))).alias(
        "held_out", "venue_mean"
    )
    is_held_out = F.col("fold") == F.col("held_out")
    usage = (
        F.when(F.isnull("fold"), "test")
        .when(is_held_out, "validation")
        .otherwise("fit")
    )
    means = encoded.select("id", "fold", exploded_means)
    return means.select("held_out", "id", usage.alias("usage"), "venue_mean")


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale embeddings to unit length, and standardise them without leaking the held-out fold."""
    embeddings = join_paper_embeddings(
        read_table(spark, data_dir, "papers"),
        read_table(spark, data_dir, "paper_vectors"),
    )
    scaled = encoding.with_z_scores(materialize(embeddings), ["tag"])
    return scaled.selectExpr("tag", "id", "features AS unit_vector", "z_scores")


def title_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the TF-IDF matrix of all titles with truncated SVD."""
    titles = read_table(spark, data_dir, "papers").selectExpr("id", "title AS text")
    return svd.text_components(titles, WORD_BIGRAMS, TITLE_COMPONENTS)


def embedding_svd(
    spark: SparkSession, data_dir: str, tag: str = "birch_titabs"
) -> DataFrame:
    """Reduce one embedding set with truncated SVD, fitted on the train split only."""
    vectors = select_valid_vectors(read_table(spark, data_dir, "paper_vectors"), [tag])
    joined = vectors.join(read_table(spark, data_dir, "papers"), "id")
    features = unit_vector(F.col("embedding")).alias("features")
    normalized = materialize(joined.select("id", "split", features))
    return svd.vector_components(
        normalized, normalized.filter(is_train()), EMBEDDING_COMPONENTS
    )
