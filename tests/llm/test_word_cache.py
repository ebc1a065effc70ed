import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm.word_cache import ID_TYPE, WordCache

_WORDS = st.text("ab\x00é", max_size=4) | st.integers(20, 26).map("a".__mul__)
_TEXTS = st.lists(_WORDS, max_size=30).map(" ".join)


def make_recording_cache(max_bytes, misses):
    """Build a cache that uses a word's bytes as token IDs and appends cache misses to ``misses``."""

    def encode_words(words):
        misses.extend(words)
        return [np.array(list(word), ID_TYPE).tobytes() for word in words]

    return WordCache(
        lambda data: np.flatnonzero(data == ord(" ")), encode_words, max_bytes
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(_TEXTS, max_size=4), max_size=5),
    st.sampled_from([0, 100, 700, 50_000]),
)
def test_token_ids_are_independent_of_cache_size(batches, max_bytes):
    cache = make_recording_cache(max_bytes, [])
    for texts in batches:
        actual = cache.encode(pa.array(texts, pa.string()))
        assert actual.to_pylist() == [list(text.encode()) for text in texts]


def test_each_word_is_encoded_once_within_cache_capacity():
    misses = []
    texts = pa.array(["".join(f" w{number % 5_000}" for number in range(20_000))])
    cache = make_recording_cache(1 << 19, misses)
    assert cache.encode(texts) == cache.encode(texts)
    assert len(misses) == 5_000
