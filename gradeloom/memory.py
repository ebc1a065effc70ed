"""Helpers that limit the memory use of Python processes, which share a host with a JVM."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa

SPILL_THRESHOLD_BYTES = 1 << 20


def concat_with_spill(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate arrays along axis 0, spilling a large result to an anonymous temporary file.

    The file is memory-mapped, so the OS can reclaim its pages at any time. It is deleted when the
    array is freed.
    """
    if sum(array.nbytes for array in arrays) < SPILL_THRESHOLD_BYTES:
        return np.concatenate(arrays)
    dtype = np.result_type(*arrays)
    shape = (sum(map(len, arrays)), *arrays[0].shape[1:])
    with TemporaryFile() as file:
        file.writelines(np.ascontiguousarray(array, dtype).data for array in arrays)
        file.flush()
        return np.asarray(np.memmap(file, dtype, "r+", shape=shape))


def release_free_memory() -> None:
    """Release freed memory to the OS. Allocators would otherwise keep it until the process exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(
    task: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``task`` to release memory afterwards, as its worker may idle for the rest of the job."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_free_memory()

    return wrapper
