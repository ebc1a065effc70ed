"""Filters that select the papers, scores and vectors used by models and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.arrays import all_finite, unit_vector
from gradeloom.functions.scores import is_finite
from gradeloom.functions.splits import half, is_fittable, is_graded, is_test, is_train
from gradeloom.operators.joins import LookupTable


def select_modelling_papers(papers: DataFrame, require_fold: bool = True) -> DataFrame:
    """Return graded training papers and all test papers, with a ``half`` column.

    The label and fold of test papers are set to null to prevent leakage into training.
    """
    is_training = is_fittable() if require_fold else is_graded()
    masked_cols = {name: F.when(is_train(), F.col(name)) for name in ("label", "fold")}
    return papers.filter(is_training | is_test()).withColumns(
        {**masked_cols, "half": half()}
    )


class ComparableVenues:
    """Exact-match lookup of the non-null venues that occur outside the train split."""

    def __init__(self, papers: DataFrame):
        venues = (
            papers.filter(is_test() & F.col("venue").isNotNull())
            .select("venue")
            .distinct()
        )
        self._lookup = LookupTable(venues.withColumn("is_tv", F.lit(True)), ["venue"])

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``is_tv``: whether the row's venue is a test venue."""
        return self._lookup.attach(df).fillna({"is_tv": False})


def with_tv_flag(papers: DataFrame) -> DataFrame:
    """Add the test-venue flag ``is_tv`` to the full papers table."""
    return ComparableVenues(papers).mark(papers)


def explode_slices(df: DataFrame) -> DataFrame:
    """Emit each row with ``slice = 'all'``, and again with ``slice = 'tv'`` if ``is_tv``."""
    return df.withColumn(
        "slice", F.expr("explode(if(is_tv, array('all', 'tv'), array('all')))")
    )


def select_finite_scores(scores: DataFrame, half_name: str | None = None) -> DataFrame:
    """Return deduplicated ``(model, id, half, score)`` rows with a finite score."""
    if half_name is not None:
        scores = scores.filter(F.col("half") == half_name)
    return scores.filter(is_finite()).select("model", "id", "half", "score").distinct()


def select_labelled_scores(
    scores: DataFrame, papers: DataFrame, *columns: str
) -> DataFrame:
    """Return the finite out-of-fold scores of graded papers, with ``label`` and ``columns``."""
    graded = papers.filter(is_graded()).select("id", "label", *columns)
    return select_finite_scores(scores, "oof").drop("half").join(graded, "id")


def select_valid_vectors(
    vectors: DataFrame, tags: Sequence[str] | None = None
) -> DataFrame:
    """Keep embeddings whose values are all finite, deduplicated by ``(tag, id)``."""
    if tags is not None:
        vectors = vectors.filter(F.col("tag").isin(*tags))
    return vectors.filter(all_finite("embedding")).dropDuplicates(["tag", "id"])


def join_paper_embeddings(
    papers: DataFrame,
    vectors: DataFrame,
    tags: Sequence[str] | None = None,
    *columns: str
) -> DataFrame:
    """Join modelling papers to their L2-normalised embeddings.

    Returns ``(tag, id, half, label, fold, *columns, features)``.
    """
    df = select_modelling_papers(papers).select("id", "half", "label", "fold", *columns)
    features = unit_vector(F.col("embedding")).alias("features")
    return (
        select_valid_vectors(vectors, tags)
        .join(df, "id")
        .select("tag", *df.columns, features)
    )
