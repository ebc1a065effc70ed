"""SentencePiece BPE encoding using a prefix table, and the matching decoding.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text. Each prefix of a text therefore has one possible last token: among the pieces that
end there, found with an Aho-Corasick automaton, the one compatible with the last token of the
preceding prefix. Backtracking through this table gives the ids in time linear in the text length.
"""

import math
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gradeloom.llm.batches import to_utf8_bytes, map_texts, slices_by_size
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.word_cache import CACHE_BYTES, WordCache, broadcast_tokenizer

SPACE = "▁"
_MAX_CACHED_PAIRS = 250_000


class PrefixTableEncoder:
    """Tokenizes normalised text using a BPE model with byte fallback."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        spec = model.trainer_spec
        entries = list(enumerate(model.pieces))
        self._ids = {entry.piece: piece_id for piece_id, entry in entries}
        self._scores = {e.piece: e.score for _, e in entries if e.type == e.NORMAL}
        if (
            spec.model_type != spec.BPE
            or not spec.byte_fallback
            or any(e.type in (e.USER_DEFINED, e.UNUSED) for _, e in entries)
            or not self._scores.keys() >= set("".join(self._scores))
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback and only learned pieces."
            )
        self._words_stand_alone = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._scores
        )
        self._automaton = ahocorasick.Automaton()
        for piece in self._scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) per BPE state of a piece on its own."""
        if piece not in self._histories:
            parts, states = list(piece), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
                ]
                best_score = max(scores, default=-math.inf)
                states.append((best_score, parts[0], parts[-1]))
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece] = states
        return self._histories[piece]

    def _is_compatible(self, left: str, right: str) -> bool:
        """Check that BPE on ``left + right`` gives both pieces with no merge across their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost. An empty
        ``left`` means there is no preceding piece.
        """
        right_states = self._history(right)
        if not left or right_states[-1][1] != right:
            return right_states[-1][1] == right
        left_states, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_states[i],
                right_states[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def encode(self, text: str) -> list[int]:
        """Encode normalised text as token ids, using byte fallback for unknown characters."""
        last_pieces = [""] * (len(text) + 1)
        pair_cache = self._pairs
        for end, piece in self._automaton.iter(text):
            if not last_pieces[end + 1]:
                pair = last_pieces[end + 1 - len(piece)], piece
                if (is_compatible := pair_cache.get(pair)) is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair] = self._is_compatible(*pair)
                if is_compatible:
                    last_pieces[end + 1] = piece
        ids, end = [], len(text)
        while end:
            if piece := last_pieces[end]:
                ids.append(self._ids[piece])
            else:
                ids += [
                    self._ids[f"<0x{byte:02X}>"]
                    for byte in reversed(text[end - 1].encode())
                ]
            end -= len(piece) or 1
        return ids[::-1]

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where runs of spaces start in normalised UTF-8.

        The result is empty if any piece in the vocabulary spans a word boundary.
        """
        first, second, third = SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return spaces[(np.diff(spaces, prepend=0) != 3) & self._words_stand_alone]

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode each word as packed token ids, the format ``WordCache`` expects."""
        return (array("i", self.encode(word.decode())).tobytes() for word in words)


def _load_processor(model_bytes: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_bytes)


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    rows = ids.to_numpy(zero_copy_only=False)
    texts = ["" if row is None else processor.decode(row.tolist()) for row in rows]
    return pa.array(texts, pa.string())


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    round_trip: bool = False,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add an ``ids`` column matching sentencepiece's output without BOS, EOS or sampling.

    Null or empty text has no ids. With ``round_trip``, the same pass also adds ``decoded``, as
    ``decode_pieces`` would. No shuffle is needed. Each worker caches ``cache_bytes`` of words.
    """
    output_types = {"ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})

    def build_encoder(model_bytes: bytes) -> Callable[[pa.Array], pa.Array]:
        processor = _load_processor(model_bytes)
        encoder = PrefixTableEncoder(model_bytes)
        cache = WordCache(encoder.word_starts, encoder.encode_words, cache_bytes)

        def encode(texts: pa.Array) -> pa.Array:
            normalised = [processor.normalize(text) for text in to_utf8_bytes(texts)]
            ids = cache.encode(pa.array(normalised, pa.large_binary()))
            columns = [ids, _decode(processor, ids)] if round_trip else [ids]
            return pa.StructArray.from_arrays(columns, list(output_types))

        return encode

    get_encoder = broadcast_tokenizer(docs.sparkSession, model_path, build_encoder)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded_df = pack_row(docs, encoded=map_texts(text_or_empty(), schema, get_encoder))
    return unpack_row(encoded_df.select("row", "encoded.*"), *output_types)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, which is empty for a null or empty array."""
    get_processor = broadcast_tokenizer(df.sparkSession, model_path, _load_processor)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in slices_by_size(pc.list_value_length(ids)):
                yield _decode(get_processor(), ids[batch_slice])

    return df.withColumn("decoded", decode("ids"))
