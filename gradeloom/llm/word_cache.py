"""Per-worker caching of token ids by word, and broadcasting of tokenizer files to executors."""

import os
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from gradeloom.llm.batches import to_utf8_bytes, flatten_bytes

MAX_TOKENIZER_BYTES = 64 << 20
CACHE_BYTES = 96 << 20
ID_TYPE = np.dtype("<i4")

# A key is a zero-padded word followed by its length. Longer words are rare and are not cached.
_KEY_BYTES = 24
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)
_KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
# Average memory budget per entry: token ids, key, offset and hash slots.
_ID_BYTES_PER_WORD = 32
_BYTES_PER_WORD = _ID_BYTES_PER_WORD + _KEY_BYTES + 8 + 12

T = TypeVar("T")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a driver-local tokenizer file and return a loader that applies ``build`` to it.

    The result is cached in the broadcast value, so a worker builds it once for all of its tasks.
    """
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes.")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def load() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["file"])
        return broadcast.value["built"]

    return load


class _WordHashTable:
    """A fixed-size, vectorized hash table from words to token ids, using linear probing.

    Entries are numbered from 1, and 0 marks an empty slot. Keys are compared in full.
    """

    def __init__(self, capacity: int):
        self._slots = np.zeros(3 * capacity + 1, np.int32)
        self._keys = np.zeros((capacity + 1, len(_KEY_MULTIPLIERS)), np.uint64)
        self._offsets = np.zeros(capacity + 2, np.int64)
        self._ids = np.zeros(capacity * _ID_BYTES_PER_WORD, np.uint8)
        self._next = 1

    @staticmethod
    def keys(words: pa.Array) -> np.ndarray:
        """Build keys for non-empty words. A word too long to cache gets an all-zero key."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        lengths[lengths >= _KEY_BYTES] = 0
        windows = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)
        keys = windows[offsets[:-1]] & _KEY_MASKS.take(lengths, axis=0)
        keys[:, -1] = lengths
        return keys.view(np.uint64)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ _KEY_MULTIPLIERS >> 32) * len(self._slots) >> 32).astype(
            np.int64
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or 0 if it is not found."""
        entries = np.zeros(len(keys), np.int32)
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            entries[pending] = probed = self._slots.take(slots, mode="wrap")
            key_diff = reduce(
                or_, (self._keys.take(probed, axis=0) ^ keys.take(pending, axis=0)).T
            )
            collisions = np.flatnonzero((probed != 0) & (key_diff != 0))
            pending = pending[collisions]
            slots = slots[collisions] + 1
        return entries

    def ids(self, entries: np.ndarray) -> pa.Array:
        """Return the token ids of each entry as bytes."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(pa.large_binary(), self._next, buffers).take(
            entries
        )

    def add(self, keys: np.ndarray, ids: pa.Array) -> None:
        """Insert distinct new words until the table is full. Frequent words tend to come early."""
        cacheable = np.flatnonzero(keys[:, -1])[: len(self._keys) - self._next]
        data, offsets = flatten_bytes(ids.take(cacheable))
        start = self._offsets[self._next]
        count = np.searchsorted(start + offsets, len(self._ids), "right") - 1
        entries = np.arange(self._next, self._next + count)
        self._keys[entries], self._next = keys[cacheable[:count]], self._next + count
        self._offsets[entries + 1] = start + offsets[1 : count + 1]
        self._ids[start : start + offsets[count]] = data[: offsets[count]]
        slots = self._first_slots(self._keys[entries])
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)


class WordCache:
    """Encodes texts word by word, caching token ids up to ``max_bytes``.

    ``find_boundaries`` returns UTF-8 byte offsets at which splitting a text cannot change its ids.
    ``encode_words`` returns the token ids of each resulting segment, as ``ID_TYPE`` bytes.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._known = _WordHashTable(max_bytes // _BYTES_PER_WORD)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._find_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(ID_TYPE)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        keys = self._known.keys(words)
        entries = self._known.find(keys)
        hits = np.flatnonzero(entries)
        misses = np.flatnonzero(entries == 0)
        encoded = pa.array(
            list(self._encode_words(to_utf8_bytes(words.take(misses)))),
            pa.large_binary(),
        )
        self._known.add(keys[misses], encoded)
        positions = np.empty(len(words), np.int64)
        positions[np.r_[hits, misses]] = np.arange(len(words))
        return pa.concat_arrays([self._known.ids(entries[hits]), encoded]).take(
            positions
        )
