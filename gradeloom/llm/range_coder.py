"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and includes checksums, so it can be decoded independently.
Its ids are split into lanes of ``LANE_LENGTH`` consecutive ids. Lanes share the model but have
separate range coders, so each vectorized NumPy step codes one id per lane. Only integer arithmetic
is used.

Block layout (little-endian):

1. The magic bytes ``CMR1``.
2. The vocabulary size, the number of ids and the CRC-32 of the ids (4 bytes each).
3. The first 8 bytes of each lane's code.
4. The remaining 32-bit words, in the order the decoder reads them.
5. The CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
LANE_LENGTH = 500
MAX_VOCABULARY = (1 << 19) - 1

_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
# Each coder uses a 63-bit window, reserving one bit for the carry, and shifts one word at a time.
_WORD_BITS = 32
_FULL_RANGE = np.uint64(1 << 63)
_MIN_RANGE = _FULL_RANGE >> _WORD_BITS
_WEIGHT_BITS = 8
_WEIGHT_UPDATE_INTERVAL = 4
_VOTE_BITS = 3
_MAX_VOTES = (1 << _VOTE_BITS) - 1
_PAIR_SLOTS = 1 << 17
_PAIR_MULTIPLIER = 81_007


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Models the distribution of each lane's next id as a weighted sum of three predictions.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict a single id, chosen by
    a running majority vote among the ids that followed the same one- or two-id context. They are
    weighted by their past hit rates in the same mixer state, which consists of both vote counts
    and whether the predictions agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._count_bits = vocab_size.bit_length() + 4
        self.total_bits = self._count_bits + _WEIGHT_BITS
        self._counts = np.zeros(vocab_size, np.int64)
        # Hit counts per mixer state: neither order, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([8, 1, 1, 0], 2 << 2 * _VOTE_BITS)
        self._leaders = np.zeros(vocab_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.int64) + [[0], [vocab_size]]
        self._steps = 0
        self._rescale(self._counts + 1)
        self._reweigh()

    def _rescale(self, counts: np.ndarray) -> None:
        available_range = (1 << self._count_bits) - len(counts)
        self._widths = (1 + counts * available_range // counts.sum()).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._owners = None

    def _reweigh(self) -> None:
        misses, order1_hits, order2_hits, joint_hits = self._outcomes.reshape(-1, 4).T
        hits = np.array([order1_hits, order2_hits + joint_hits])
        context_weights = (
            hits * ((1 << _WEIGHT_BITS) - 1) // (misses + hits.sum(axis=0))
        )
        base_weights = (1 << _WEIGHT_BITS) - context_weights.sum(axis=0)
        self._weights = np.vstack(
            [base_weights, context_weights << self._count_bits]
        ).astype(np.int32)

    def predict(self) -> None:
        """Compute the distribution for the next step."""
        self._entries = self._leaders.take(self._contexts, mode="wrap")
        self._guesses, self._votes = (
            self._entries >> _VOTE_BITS,
            self._entries & _MAX_VOTES,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        mixer_states = (
            self._votes[0] << _VOTE_BITS | self._votes[1]
        ) << 1 | predictions_agree
        self._situations = mixer_states.astype(np.int64)
        weights = self._weights.take(self._situations, axis=1, mode="wrap")
        self._base, self._boosts = weights[0], weights[1:]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``."""
        if self._owners is None:
            ids = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._owners = np.repeat(ids, self._widths)
        boost_offsets = points - self._base * self._starts.take(
            self._guesses, mode="wrap"
        )
        is_swapped = (self._guesses[0] > self._guesses[1]).astype(np.int32)
        boost_offsets[0] -= self._boosts[1] * is_swapped
        boost_offsets[1] -= self._boosts[0] * (1 - is_swapped)
        clipped = np.minimum(
            np.maximum(boost_offsets, np.zeros_like(boost_offsets)), self._boosts
        )
        return self._owners.take(
            (points - clipped[0] - clipped[1]) // self._base, mode="clip"
        )

    def take(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's current interval, and update the model."""
        hits = (ids == self._guesses).astype(np.int32)
        start_boosts = self._boosts * (ids > self._guesses)
        width_boosts = self._boosts * hits
        indices = ids.astype(np.int64)
        start = (
            self._base * self._starts.take(indices, mode="wrap")
            + start_boosts[0]
            + start_boosts[1]
        )
        width = (
            self._base * self._widths.take(indices, mode="wrap")
            + width_boosts[0]
            + width_boosts[1]
        )
        self._learn(ids, indices, hits)
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self, ids: np.ndarray, indices: np.ndarray, hits: np.ndarray) -> None:
        vote_delta = 2 * hits - 1
        # 1 if the vote count overflows; -1 (all bits set) if it underflows, replacing the candidate.
        overflow = (self._votes + vote_delta) >> _VOTE_BITS
        new_entries = self._entries + vote_delta - overflow
        new_entries ^= (new_entries ^ (ids << _VOTE_BITS)) & (overflow >> 1)
        self._leaders[self._contexts.ravel()] = new_entries.ravel()
        pair_hashes = (self._contexts[0] * _PAIR_MULTIPLIER + indices) & (
            _PAIR_SLOTS - 1
        )
        self._contexts[0], self._contexts[1] = indices, pair_hashes + len(self._counts)
        np.add.at(self._counts, indices, 1)
        np.add.at(self._outcomes, self._situations << 2 | (hits[1] << 1 | hits[0]), 1)
        self._steps += 1
        if self._steps % _WEIGHT_UPDATE_INTERVAL == 0:
            self._reweigh()
        # Rebuilding cumulative frequencies is expensive, so only do it when the step count doubles.
        if self._steps.bit_count() == 1:
            self._rescale(self._counts)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for ``n_ids`` ids."""
    return -(-n_ids // LANE_LENGTH), min(n_ids, LANE_LENGTH)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids, which must be in the range ``[0, vocab_size)``."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie inside a vocabulary of at most {MAX_VOCABULARY}."
        )
    ids = np.ascontiguousarray(ids, "<i4")
    n_lanes, n_steps = _lane_shape(len(ids))
    model = _ContextMixer(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, _FULL_RANGE)
    shifts = []
    for step_ids in (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    ):
        model.predict()
        start, width = model.take(step_ids)
        span >>= model.total_bits
        low += start * span
        span *= width
        renorm_lanes = np.flatnonzero(span < _MIN_RANGE)
        window = low[renorm_lanes]
        low_bits = window & (_MIN_RANGE - 1)
        shifts.append((renorm_lanes, window - low_bits))
        low[renorm_lanes] = low_bits << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
    # Undo the shifts in reverse to propagate carries and place each word where the decoder reads it.
    words = []
    for renorm_lanes, high_bits in reversed(shifts):
        window = low[renorm_lanes]
        words.append(window.astype("<u4").tobytes())
        low[renorm_lanes] = high_bits + (window >> _WORD_BITS)
    header = struct.pack(_HEADER, MAGIC, vocab_size, len(ids), zlib.crc32(ids))
    block = b"".join([header, low.astype("<u8").tobytes(), *reversed(words)])
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raise ``CorruptBlockError`` if either checksum fails."""
    if block[:4] != MAGIC or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The stored bytes do not match their checksum.")
    _, vocab_size, n_ids, checksum = struct.unpack_from(_HEADER, block)
    n_lanes, n_steps = _lane_shape(n_ids)
    code = np.frombuffer(block, "<u8", n_lanes, _HEADER_BYTES).astype(np.uint64)
    remaining_words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + 8 * n_lanes)
    model = _ContextMixer(vocab_size, n_lanes)
    span = np.full(n_lanes, _FULL_RANGE)
    ids_by_step = np.empty((n_steps, n_lanes), "<i4")
    for step_ids in ids_by_step:
        model.predict()
        span >>= model.total_bits
        step_ids[:] = model.locate((code // span).astype(np.int32))
        start, width = model.take(step_ids)
        code -= start * span
        span *= width
        renorm_lanes = np.flatnonzero(span < _MIN_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | remaining_words[: len(renorm_lanes)]
        )
        span[renorm_lanes] <<= _WORD_BITS
        remaining_words = remaining_words[len(renorm_lanes) :]
    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids
