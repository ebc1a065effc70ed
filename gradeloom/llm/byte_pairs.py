"""Word-by-word text encoding with the Hugging Face tokenizers library."""

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer

from gradeloom.llm.word_cache import ID_TYPE, WordCache

_WORDS_PER_CALL = 256


class LibraryEncoder:
    """Encodes words with the tokenizers library.

    The standard byte-level pre-tokenizer always splits before a space that precedes a visible
    character, and between a letter and a punctuation mark or line break. Texts are split at those
    positions so that each word is encoded only once. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Each task has one core, so tokenizer threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.zeros(256, bool)
        self._ends_word = np.zeros((256, 256), bool)
        self.cache = WordCache(self.find_cuts, self.encode_words)
        if self._splits_words(config):
            # Exclude the UTF-8 lead bytes of non-ASCII whitespace.
            self._opens_word[
                sorted(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
            ] = True
            self._ends_word[
                np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?\n"))
            ] = True
            for token in config["added_tokens"]:
                content = list(token["content"].encode())
                self._ends_word[content[:-1], content[1:]] = False
                self._token_bytes[token["id"]] = len(content)

    @staticmethod
    def _splits_words(config: dict) -> bool:
        standard_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and (config["pre_tokenizer"] or {}).items()
            >= standard_pre_tokenizer.items()
            and not any(map(config["model"].get, unsupported_options))
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
            and not any(" " in token["content"] for token in added_tokens)
        )

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets where the pre-tokenizer is guaranteed to split."""
        candidates = np.flatnonzero(data[1:-1] < ord("A"))
        prev_byte, current_byte, next_byte = (
            data[shift:].take(candidates) for shift in range(3)
        )
        is_word_start = (current_byte == ord(" ")) & self._opens_word[next_byte]
        return candidates[is_word_start | self._ends_word[prev_byte, current_byte]] + 1

    def _encode(self, texts: Iterable[bytes]) -> list[list[int]]:
        strings = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Return each word's token IDs, batching words that start at a guaranteed split point."""
        split_prefixes = {
            bytes([ord(" "), byte]) for byte in np.flatnonzero(self._opens_word)
        }
        batched = [word for word in words if word[:2] in split_prefixes]
        unbatched = [word for word in words if word[:2] not in split_prefixes]
        starts = range(0, len(batched), _WORDS_PER_CALL)
        encoded = self._encode(
            b"".join(batched[start : start + _WORDS_PER_CALL]) for start in starts
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        word_ends = np.cumsum([0, *map(len, batched)])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, "right"
        )
        data = ids.tobytes()
        spans = pairwise((token_offsets * ID_TYPE.itemsize).tolist())
        batched_ids = (data[start:end] for start, end in spans)
        unbatched_ids = (
            np.array(ids, ID_TYPE).tobytes() for ids in self._encode(unbatched)
        )
        return (
            next(batched_ids if word[:2] in split_prefixes else unbatched_ids)
            for word in words
        )
