"""Conversion between Arrow batches and NumPy blocks, and aggregation of per-block results.

Model fitting needs only sums over rows: moments, gradients, histograms. Each task computes partial
sums for its partition with matrix products. Spark combines small partial sums by tree aggregation
and large ones by reduce-scatter.
"""

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from gradeloom.memory import release_free_memory, with_memory_release, concat_with_spill

TREE_FAN_IN = 16
MAX_COLLECT_BYTES = 4 << 20
_SLICE_BYTES = 16 << 20

KeyedSums = Iterable[tuple[Hashable, Any]]


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type = float) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    values = combine_chunks(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors)).astype(
        dtype, copy=False
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, to_column(matrix.ravel()))


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def to_integers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an integer column to NumPy, replacing null (such as a test paper's fold) with -1."""
    return combine_chunks(column).fill_null(-1).to_numpy()


def groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a batch by the values of non-null ``keys``."""
    if not keys:
        yield (), batch
        return
    for key, group in batch.select(keys).to_pandas().groupby(list(keys)):
        yield key, batch.take(group.index.to_numpy())


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.Table]:
    """Regroup rows into tables, emitting each once its ``size_fn`` total reaches ``limit``."""
    buffer, remaining = [], limit
    for batch in batches:
        ends = np.cumsum(size_fn(batch))
        while (count := np.searchsorted(ends, remaining) + 1) <= len(ends):
            yield pa.Table.from_batches([*buffer, batch[:count]])
            buffer = []
            remaining = limit
            batch = batch[count:]
            ends = ends[count:] - ends[count - 1]
        if len(ends):
            buffer = [*buffer, batch]
            remaining = remaining - ends[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_batches(
    df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterable]
) -> RDD:
    """Apply ``convert`` to each partition's Arrow batches and return an RDD of Python objects."""

    def convert_and_pickle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for item in convert(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {"item": [pickle.dumps(item, pickle.HIGHEST_PROTOCOL)]}
            )

    pickled_df = df.mapInArrow(with_memory_release(convert_and_pickle), "item binary")
    return pickled_df.rdd.map(lambda row: pickle.loads(row[0]))


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist blocks for the duration of one fit. Lost blocks are recomputed from their lineage."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def add_by_key(pairs: KeyedSums, add: Callable = operator.add) -> dict:
    """Sum values by key."""
    totals = {}
    for key, value in pairs:
        totals[key] = add(totals[key], value) if key in totals else value
        # Release a potentially large value before the next one is computed.
        del value
    return totals


def _add_in_place(total: np.ndarray, value: np.ndarray) -> np.ndarray:
    return np.add(total, value, out=total if total.dtype == value.dtype else None)


def _tree_aggregate_partials(partials: RDD, add: Callable = operator.add) -> dict:
    def merge(left: dict, right: dict) -> dict:
        return add_by_key(chain(left.items(), right.items()), add)

    depth = math.ceil(math.log(max(2, partials.getNumPartitions()), TREE_FAN_IN))
    return partials.treeAggregate({}, merge, merge, depth)


def _reduce_scatter_partials(partials: RDD, n_reducers: int) -> dict:
    """Sum one slice of every array on each reducer, so the driver receives each total only once."""

    def scatter(partition_id: int, partition: Iterable[dict]) -> Iterator[tuple]:
        for sums in partition:
            slices = {
                key: np.array_split(array, n_reducers) for key, array in sums.items()
            }
            for reducer in range(n_reducers):
                yield reducer, (
                    partition_id,
                    [(key, parts[reducer]) for key, parts in slices.items()],
                )

    def sum_slices(records: Iterable[tuple]) -> list[dict]:
        # Sum in source partition order to keep floating-point rounding deterministic.
        sorted_slices = sorted(
            (payload for _, payload in records), key=operator.itemgetter(0)
        )
        return [add_by_key(pair for _, pairs in sorted_slices for pair in pairs)]

    reduced = (
        partials.mapPartitionsWithIndex(scatter)
        .partitionBy(n_reducers, int)
        .mapPartitions(sum_slices)
    )
    totals = reduced.collect()
    # Shuffle files from hundreds of passes would otherwise accumulate until garbage collection.
    reduced.cleanShuffleDependencies()
    combined = {
        key: concat_with_spill(*(part.pop(key) for part in totals))
        for key in list(totals[0])
    }
    release_free_memory()
    return combined


def sum_over_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], KeyedSums],
    add: Callable = operator.add,
) -> dict:
    """Sum the output of ``summarise`` by key in one pass over a DataFrame."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> list[dict]:
        return [add_by_key(chain.from_iterable(map(summarise, batches)), add)]

    return _tree_aggregate_partials(map_batches(df, sum_partition), add)


def sum_over_blocks(
    blocks: RDD,
    state: dict[Any, np.ndarray],
    summarise: Callable[[Any, dict], KeyedSums],
    result_bytes: int | None = None,
) -> dict:
    """Sum the output of ``summarise(block, state)`` by key in one pass over cached blocks.

    The state is broadcast. The sums are arrays totalling about ``result_bytes``, which defaults to
    the size of the state. Large sums are reduced on the executors, in slices along axis 0.
    ``summarise`` must yield new arrays, as they are accumulated in place.
    """
    n_partitions = blocks.getNumPartitions()
    total_bytes = n_partitions * (
        sum(array.nbytes for array in state.values())
        if result_bytes is None
        else result_bytes
    )
    broadcast_state = blocks.context.broadcast(state)
    # Free the state before the totals are collected, unless the caller still references it.
    del state

    def sum_partition(partition: Iterable) -> list[dict]:
        pairs = chain.from_iterable(
            summarise(block, broadcast_state.value) for block in partition
        )
        return [add_by_key(pairs, _add_in_place)]

    try:
        partials = blocks.mapPartitions(sum_partition)
        if n_partitions == 1 or total_bytes <= MAX_COLLECT_BYTES:
            return _tree_aggregate_partials(partials)
        return _reduce_scatter_partials(
            partials, min(n_partitions, math.ceil(total_bytes / _SLICE_BYTES))
        )
    finally:
        broadcast_state.destroy()
