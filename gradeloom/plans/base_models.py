"""Jobs that train one type of base model and score every paper with it.

Training papers get out-of-fold scores. Test papers get the mean score of the five fold models.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import run_in_parallel, materialize
from gradeloom.functions.metadata import NO_VENUE, venue_or_default
from gradeloom.functions.text import normalize
from gradeloom.operators import text_models
from gradeloom.operators.boosting import Boosting, cross_fit_boosting
from gradeloom.operators.cross_fitting import cross_fit
from gradeloom.operators.encoding import with_fold_means
from gradeloom.operators.linear import Logistic
from gradeloom.operators.ridge import cross_fit_ridge
from gradeloom.operators.selection import join_paper_embeddings, select_modelling_papers
from gradeloom.operators.text_models import TextModel, cross_fit_text
from gradeloom.operators.vector_models import cross_fit_logistic
from gradeloom.plans import features
from gradeloom.sources.tables import read_table

# Embedding sets that each get a separate model, and the regularisation settings of those models.
EMBEDDING_TAGS = ("birch_title", "cedar_title", "birch_titabs")
EMBEDDING_ALPHA = 10.0
EMBEDDING_LOGISTIC = Logistic(2.0, balanced=True)


def title_scores(papers: DataFrame, *models: TextModel) -> DataFrame:
    """Cross-fit text models on raw titles and return ``(model, id, half, score)``."""
    return cross_fit_text(
        select_modelling_papers(papers).withColumn("text", F.col("title")), models
    )


def word_tfidf_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers with two ridge models on title word n-grams: up to trigrams and up to bigrams."""
    papers = read_table(spark, data_dir, "papers")
    return title_scores(papers, text_models.TFIDF_WORD, text_models.WORD_RIDGE)


def char_tfidf_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers with separate ridge models on long and short title character n-grams."""
    papers = read_table(spark, data_dir, "papers")
    return title_scores(papers, text_models.TFIDF_CHAR, text_models.CHAR_RIDGE)


def combined_tfidf_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers with a single ridge model on combined word and character n-grams."""
    papers = read_table(spark, data_dir, "papers")
    return title_scores(papers, text_models.TFIDF_COMBINED).drop("model")


def word_char_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected grades with logistic regression on word and character n-grams."""
    papers = read_table(spark, data_dir, "papers")
    return title_scores(papers, text_models.WORD_CHAR_LOGISTIC).drop("model")


def balanced_title_scores(papers: DataFrame) -> DataFrame:
    """Return class-balanced logistic scores of normalised titles as ``(model, id, half, score)``."""
    titles = select_modelling_papers(papers).withColumn("text", normalize("title"))
    return cross_fit_text(titles, [text_models.BALANCED_LOGISTIC])


def balanced_title_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers with class-balanced logistic regression on the words of normalised titles."""
    return balanced_title_scores(read_table(spark, data_dir, "papers")).drop("model")


def with_model_name(scores: DataFrame, head: str) -> DataFrame:
    """Replace the ``tag`` column with a ``model`` name such as ``birch_title_ridge``."""
    return scores.withColumn("model", F.concat("tag", F.lit(f"_{head}"))).drop("tag")


def _load_embedded_papers(
    spark: SparkSession, data_dir: str, tags: Sequence[str]
) -> DataFrame:
    papers = read_table(spark, data_dir, "papers")
    return materialize(
        join_paper_embeddings(
            papers, read_table(spark, data_dir, "paper_vectors"), tags
        )
    )


def embedding_ridge(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = EMBEDDING_TAGS,
    alpha: float = EMBEDDING_ALPHA,
    standardize: bool = True,
) -> DataFrame:
    """Score papers with ridge regression on the unit vectors of each embedding set."""
    return cross_fit_ridge(
        _load_embedded_papers(spark, data_dir, tags), alpha, ["tag"], standardize
    )


def embedding_logistic(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = EMBEDDING_TAGS
) -> DataFrame:
    """Predict expected grades with one class-balanced logistic model per embedding set."""
    return cross_fit_logistic(
        _load_embedded_papers(spark, data_dir, tags), EMBEDDING_LOGISTIC
    )


def boosted_trees(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Score papers with boosted trees on metadata, keywords, SVD components and venue means."""
    feature_jobs = (
        features.metadata_features,
        features.title_svd,
        features.embedding_svd,
    )
    metadata, titles, vectors = run_in_parallel(
        spark, (partial(job, spark, data_dir) for job in feature_jobs)
    )
    papers = select_modelling_papers(read_table(spark, data_dir, "papers"))
    joined = (
        with_fold_means(papers, venue_or_default(NO_VENUE), "fold_features")
        .join(metadata, "id")
        .join(titles.withColumnRenamed("components", "of_title"), "id")
        .join(vectors.withColumnRenamed("components", "of_vector"), "id", "left")
    )
    feature_vector = F.concat(
        F.array(*metadata.drop("id").columns).cast("array<double>"),
        "of_title",
        F.coalesce(
            "of_vector", F.array_repeat(F.lit(0.0), features.EMBEDDING_COMPONENTS)
        ),
    )
    return cross_fit_boosting(joined.withColumn("features", feature_vector), settings)


def cross_fit_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit a linear regression on title length, as an example of using a custom MLlib model."""
    papers = select_modelling_papers(read_table(spark, data_dir, "papers"))
    stages = [
        SQLTransformer(
            statement="SELECT *, coalesce(length(title), 0) AS length FROM __THIS__"
        ),
        VectorAssembler(inputCols=["length"], outputCol="features"),
    ]
    inputs = papers.select("id", "half", "label", "fold", "title")
    return cross_fit(inputs, stages, LinearRegression(solver="normal"), refit=True)
