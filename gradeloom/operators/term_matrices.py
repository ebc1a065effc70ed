"""Documents as sparse matrices inside tasks, with one column per vocabulary term."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import materialize_with_size, compute_num_tasks
from gradeloom.memory import release_free_memory
from gradeloom.operators import sparse
from gradeloom.operators.blocks import rebatch_by_size, combine_chunks

if TYPE_CHECKING:
    from gradeloom.operators.terms import TermSpec

# Up to this many terms, a model's coefficients are sent to every executor.
MAX_MODEL_TERMS = 2_000_000
# A task turns about this many occurrences of terms into a matrix at a time.
BLOCK_TERMS = 1_500_000

_MIN_TASK_TERMS = 800_000
_MAX_TASK_TERMS = 20_000_000


def collect_vocabulary(
    vocabulary: DataFrame, max_terms: float = np.inf
) -> pa.Table | None:
    """A model's vocabulary, one row per ``term`` and in term order; None if it is too large."""
    stored, n_terms = materialize_with_size(vocabulary)
    if n_terms > min(max_terms, MAX_MODEL_TERMS):
        return None
    table = stored.toArrow().sort_by("term")
    release_free_memory()
    return table


def repartition_documents(docs: DataFrame, specs: Sequence["TermSpec"]) -> DataFrame:
    """Partition documents so that each task's share is worth a pass and can be cached."""
    characters = (
        docs.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).first()[0] or 0
    )
    per_character = sum(
        (spec.longest - spec.shortest + 1) / (6 if spec.kind == "word" else 1)
        for spec in specs
    )
    terms = int(characters * per_character)
    tasks = compute_num_tasks(
        docs.sparkSession, terms, _MIN_TASK_TERMS, _MAX_TASK_TERMS
    )
    return docs.repartition(tasks, "id")


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    spelled: Sequence[str] = (),
) -> Iterator[pa.Table]:
    """A task's documents, in tables whose ``columns`` of term lists are of bounded size.

    Those in ``spelled`` list pieces of text, whose characters and padding count as well.
    """

    def size(lists: pa.Array, is_spelled: bool) -> np.ndarray:
        count = lists.value_lengths().to_numpy()
        if is_spelled:
            texts = pc.binary_join(lists, pa.scalar("", lists.type.value_type))
            return 3 * count + pc.utf8_length(texts).to_numpy()
        return count

    def sizes(batch: pa.RecordBatch) -> np.ndarray:
        return 1 + sum(size(batch[column], column in spelled) for column in columns)

    return rebatch_by_size(batches, sizes, BLOCK_TERMS)


def locate_terms(documents: pa.Array | pa.ChunkedArray, terms: pa.Array) -> tuple:
    """The row and column of each occurrence of ``terms`` in a column of term lists, in order."""
    documents = combine_chunks(documents)
    columns = pc.index_in(documents.flatten(), terms).fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(documents)), documents.value_lengths().to_numpy())
    return rows[columns >= 0], columns[columns >= 0]


def term_count_entries(documents: pa.Array | pa.ChunkedArray, terms: pa.Array) -> tuple:
    """The rows, columns and values of the documents' matrix of term counts, row by row."""
    rows, columns = locate_terms(documents, terms)
    cells, counts = np.unique(rows * len(terms) + columns, return_counts=True)
    return *np.divmod(cells, max(1, len(terms))), counts


def frequency_matrices(
    documents: pa.Array | pa.ChunkedArray, terms: pa.Array, transposed: bool
) -> tuple[sparse.SparseMatrix, sparse.SparseMatrix | None]:
    """The documents' matrix of 1 + ln tf, and on request its transpose."""
    rows, columns, counts = term_count_entries(documents, terms)
    values = (1 + np.log(counts)).astype(np.float32)
    matrix = sparse.from_entries(rows, columns, values, len(documents))
    return matrix, (
        sparse.from_entries(columns, rows, values, len(terms)) if transposed else None
    )


def l2_scale_factors(frequencies: sparse.SparseMatrix, idf: np.ndarray) -> np.ndarray:
    """Per row and column of ``idf``, the factor that gives the TF-IDF row unit length."""
    return l2_scale_factors_from_squares(sparse.square_entries(frequencies), idf)


def l2_scale_factors_from_squares(
    squares: sparse.SparseMatrix | sparse.FactoredMatrix, idf: np.ndarray
) -> np.ndarray:
    """``unit_scales`` from the squared frequencies."""
    lengths = np.sqrt(sparse.multiply(squares, idf**2))
    return 1 / np.where(lengths > 0, lengths, 1.0)
