"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_text_batches(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suitable for text, unless the session already has one.

    This lowers peak executor memory. Call it from jobs; operators do not modify the session config.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(2 * SLICE_BYTES)))


def slices_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices, each smaller than ``limit`` excluding its last row."""
    row_sizes = sizes.fill_null(0).to_numpy()
    _, starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // limit, return_index=True
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_sizes)])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, so that ``bytes.split`` splits exactly on word boundaries."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null strings and their n + 1 boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at element ``offsets`` into a binary array. Inverse of ``flatten_bytes``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def map_texts(
    text: Column,
    result_type: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply a batch function to non-null texts. ``make_batch_fn`` creates it once per task."""

    @F.arrow_udf(result_type)
    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in slices_by_size(pc.binary_length(texts)):
                yield batch_fn(texts[row_slice])

    return per_text(text)
