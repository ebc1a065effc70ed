"""Topic modelling of short texts with latent Dirichlet allocation (LDA)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from gradeloom.conventions import SEED
from gradeloom.execution import (
    collect_summary,
    create_local_df,
    materialize,
    materialize_with_size,
)
from gradeloom.functions.arrays import with_optimizer_barrier, array_argmax
from gradeloom.functions.text import words
from gradeloom.operators.blocks import combine_chunks
from gradeloom.operators.term_matrices import term_count_entries
from gradeloom.operators.terms import content_words

_SMALL_FIT_TASKS = 8
_MIN_TASK_DOCS = 300
_MAX_TASK_DOCS = 500_000


def _count_vectors(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Return ``(id, features)`` with each document's ``terms`` counts as an MLlib sparse vector."""
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, term_indices, counts = term_count_entries(
                batch["words"], terms
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            arrays = [
                pa.repeat(0, len(batch)),
                pa.repeat(len(terms), len(batch)),
                pa.ListArray.from_arrays(offsets, term_indices),
                pa.ListArray.from_arrays(offsets, counts),
            ]
            typed_arrays = [
                array.cast(field.type) for array, field in zip(arrays, vector_fields)
            ]
            vectors = pa.StructArray.from_arrays(typed_arrays, fields=vector_fields)
            yield pa.record_batch({"id": batch["id"], "features": vectors})

    schema = StructType([docs.schema["id"], StructField("features", VectorUDT())])
    return docs.select("id", words("text").alias("words")).mapInArrow(vectorize, schema)


def _repartition_deterministically(docs: DataFrame) -> DataFrame:
    """Repartition and sort based only on the data, as MLlib draws random numbers per partition."""
    n_docs = docs.count()
    n_partitions = max(
        1, min(_SMALL_FIT_TASKS, n_docs // _MIN_TASK_DOCS), -(-n_docs // _MAX_TASK_DOCS)
    )
    return docs.repartition(n_partitions, "id").sortWithinPartitions("id")


class TopicModel:
    """LDA model of documents with ``id`` and ``text``, fitted with MLlib's online optimiser.

    The vocabulary consists of content words that occur in at least ``min_docs`` documents. MLlib
    broadcasts all term weights to every executor, so exceeding ``max_terms`` raises ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        stop_words: DataFrame,
        n_topics: int = 5,
        prior: float = 0.2,
        max_iter: int = 20,
        seed: int = SEED,
        min_docs: int = 2,
        max_terms: int = 10_000_000,
    ):
        self._docs = docs.drop("text")
        self._topics = n_topics
        self._model = None
        vocabulary, n_terms = materialize_with_size(
            content_words(docs, stop_words, min_docs)
        )
        if n_terms > max_terms:
            raise ValueError(f"There are {n_terms} terms: raise min_docs or max_terms.")
        if n_terms:
            self._terms = combine_chunks(vocabulary.toArrow().sort_by("term")["term"])
            self._vectors = materialize(
                _count_vectors(_repartition_deterministically(docs), self._terms)
            )
            self._model = LDA(
                k=n_topics,
                docConcentration=[prior],
                topicConcentration=prior,
                optimizeDocConcentration=False,
                subsamplingRate=1.0,
                learningOffset=1e-3,
                maxIter=max_iter,
                seed=seed,
            ).fit(self._vectors)

    def mixes(self) -> DataFrame:
        """Return the documents with ``topic_shares`` (uniform if no terms) and ``dominant_topic``."""
        docs = self._docs
        shares = F.array_repeat(F.lit(1 / self._topics), self._topics)
        if self._model is not None:
            inferred = with_optimizer_barrier(
                vector_to_array("topicDistribution")
            ).alias("inferred")
            predictions = self._model.transform(self._vectors).select("id", inferred)
            docs = docs.join(
                predictions.where(F.array_max("inferred") > 0), "id", "left"
            )
            shares = F.coalesce("inferred", shares)
        distributions = docs.select(*self._docs.columns, shares.alias("topic_shares"))
        return distributions.withColumn(
            "dominant_topic", array_argmax(F.col("topic_shares"))
        )

    def top_terms(self, n_terms: int = 10) -> DataFrame:
        """Return the most probable terms per 1-based topic as ``(topic, top_terms, top_weights)``."""
        rows = [(topic + 1, [], []) for topic in range(self._topics)]
        if self._model is not None:
            for topic, term_indices, weights in collect_summary(
                self._model.describeTopics(n_terms)
            ):
                rows[topic] = (
                    topic + 1,
                    self._terms.take(term_indices).to_pylist(),
                    weights,
                )
        schema = "topic int, top_terms array<string>, top_weights array<double>"
        return create_local_df(self._docs.sparkSession, rows, schema)
