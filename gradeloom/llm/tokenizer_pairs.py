"""Encode the same texts with a byte-level BPE tokenizer and a SentencePiece BPE model."""

import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gradeloom.llm.batches import unflatten_bytes, flatten_bytes
from gradeloom.llm.byte_pairs import LibraryEncoder
from gradeloom.llm.pieces import SPACE
from gradeloom.llm.word_cache import WordCache, broadcast_tokenizer

ID_BITS = 21
_CACHE_BYTES = 32 << 20


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts.

    ``bounds`` holds the text boundaries in ``ids``, and ``ends`` the end byte offset of each token.
    """

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


def _byte_level_token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """Decode tokens to bytes, indexed by id. Non-printable bytes use code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), start=0x100)
    )
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(unicode_to_byte).encode(
            "latin-1", "replace"
        )
    return token_bytes


def _piece_token_bytes(pieces: Iterable) -> list[bytes]:
    """Return each piece's bytes, indexed by id, decoding space markers and ``<0xHH>`` pieces."""
    return [
        (
            bytes.fromhex(p.piece[3:5])
            if p.type == p.BYTE
            else p.piece.replace(SPACE, " ").encode()
        )
        for p in pieces
    ]


class TokenizerPair:
    """Tokenizers A (byte-level) and B (SentencePiece), both treating special tokens as plain text.

    Texts are split at boundaries that no token of either tokenizer can span. One cache holds both
    encodings of each segment, with B's ids bitwise-complemented to distinguish them from A's.
    """

    def __init__(self, tokenizer_json: bytes, model_proto: bytes):
        config = json.loads(tokenizer_json) | {"added_tokens": []}
        model = sentencepiece_model_pb2.ModelProto.FromString(model_proto)
        spec = model.trainer_spec
        normalizer = model.normalizer_spec
        normalizes_text = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        if spec.model_type != spec.BPE or normalizes_text:
            raise ValueError(
                "Expected a SentencePiece BPE model that leaves its text unchanged."
            )
        # Input texts already have a leading space, so the model must not add another.
        normalizer.add_dummy_prefix = False
        self._a = LibraryEncoder(json.dumps(config).encode())
        self._b = SentencePieceProcessor(model_proto=model.SerializeToString())
        vocabs = _byte_level_token_bytes(config["model"]["vocab"]), _piece_token_bytes(
            model.pieces
        )
        if max(map(len, vocabs)) > 1 << ID_BITS:
            raise ValueError(f"Expected ids of at most {ID_BITS} bits.")
        self._entries = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self._is_inside_piece = np.zeros((256, 256), bool)
        for piece in vocabs[1]:
            self._is_inside_piece[list(piece[:-1]), list(piece[1:])] = True
        self._cache = WordCache(self._find_cuts, self._encode_words, _CACHE_BYTES)

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        split_points = self._a.find_cuts(data)
        return split_points[
            ~self._is_inside_piece[data[split_points - 1], data[split_points]]
        ]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        b_encodings = self._b.encode(words, num_threads=1) if words else []
        for a_ids, b_ids in zip(self._a.encode_words(words), b_encodings):
            yield a_ids + array("i", [~token_id for token_id in b_ids]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode with A and B. A text gets no tokens unless both encodings round-trip exactly."""
        combined = self._cache.encode(texts)
        values = combined.values.to_numpy()
        offsets = combined.offsets.to_numpy()
        a_positions = np.flatnonzero(values >= 0)
        a_bounds = np.searchsorted(a_positions, offsets)
        encodings = (values[a_positions], a_bounds), (
            ~values.compress(values < 0),
            offsets - a_bounds,
        )
        is_lossless, lengths = np.ones(len(texts), bool), []
        for (ids, bounds), vocab in zip(encodings, self._entries):
            decoded, ends = flatten_bytes(vocab.take(ids))
            is_equal = pc.equal(
                unflatten_bytes(decoded, ends[bounds]), texts.cast(pa.binary())
            )
            is_lossless &= is_equal.to_numpy(zero_copy_only=False)
            lengths.append(np.diff(ends))

        def filter_lossless(
            ids: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
        ) -> TokenBatch:
            counts = np.diff(bounds)
            keep_mask = np.repeat(is_lossless, counts)
            return TokenBatch(
                ids[keep_mask],
                np.r_[0, counts * is_lossless].cumsum(),
                sizes[keep_mask].cumsum(),
            )

        return filter_lossless(*encodings[0], lengths[0]), filter_lossless(
            *encodings[1], lengths[1]
        )


def broadcast_tokenizer_pair(
    spark: SparkSession, a_path: str, b_path: str
) -> Callable[[], TokenizerPair]:
    """Broadcast both tokenizers and return a loader that builds the pair once per worker."""
    load_tokenizer_json = broadcast_tokenizer(spark, a_path, bytes)
    return broadcast_tokenizer(
        spark, b_path, lambda model: TokenizerPair(load_tokenizer_json(), model)
    )
