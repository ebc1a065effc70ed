"""Align the output of two tokenizers on the same text and count the linked token pairs.

An A token and a B token are linked if their byte spans overlap, and a group ends at each token
boundary shared by both sides. An aligned document has ``a_ids`` and ``b_ids`` as little-endian
32-bit integers, and ``steps``: one byte per link, which is 1 if its A token ends there, 2 for B,
and 3 for both.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.execution import collect_summary, materialize
from gradeloom.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    slices_by_size,
)
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.merge_path import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    merge_token_boundaries,
    token_indices,
)
from gradeloom.llm.tokenizer_pairs import (
    ID_BITS,
    TokenizerPair,
    broadcast_tokenizer_pair,
)
from gradeloom.llm.word_cache import ID_TYPE
from gradeloom.operators.joins import get_broadcast_threshold, salted_join

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "steps")
SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

_ID_MASK = (1 << ID_BITS) - 1
_PAIR_MASK = (1 << 2 * ID_BITS) - 1
_SLICE_LINKS = 1 << 19
_BROADCAST_PAIR_BYTES = 17


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    totals = np.add.reduceat(
        np.append(values, values.dtype.type(0)), offsets, dtype=np.int64
    )
    return totals[:-1] * (np.diff(offsets) > 0)


def _align_batch(pair: TokenizerPair, texts: pa.Array) -> pa.Array:
    a, b = pair.encode(texts)
    steps, offsets = merge_token_boundaries(a.ends, b.ends, a.bounds + b.bounds)
    n_a, n_b, n_links = map(np.diff, (a.bounds, b.bounds, offsets))
    alignment = (
        unflatten_bytes(a.ids, a.bounds),
        unflatten_bytes(b.ids, b.bounds),
        unflatten_bytes(steps, offsets),
    )
    sizes = n_a, n_b, n_a + n_b - n_links, n_links
    return pa.StructArray.from_arrays(
        [*alignment, *sizes], [*ALIGNMENT_COLUMNS, *SIZE_COLUMNS]
    )


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Add ``ALIGNMENT_COLUMNS`` and ``SIZE_COLUMNS`` in one pass without a shuffle.

    A is a byte-level tokenizer and B a SentencePiece BPE model. Both encode the text with one
    leading space and add no special tokens. A text has no tokens, and all sizes are 0, if it is
    null or empty or if either side's tokens do not reproduce it exactly.
    """
    load_tokenizers = broadcast_tokenizer_pair(docs.sparkSession, a_path, b_path)
    schema = ", ".join(
        [
            *(f"{name} binary" for name in ALIGNMENT_COLUMNS),
            *(f"{n} long" for n in SIZE_COLUMNS),
        ]
    )
    text = text_or_empty()
    prefixed_text = F.when(text == "", "").otherwise(F.concat(F.lit(" "), text))
    packed_df = pack_row(
        docs,
        aligned=map_texts(
            prefixed_text, schema, lambda: partial(_align_batch, load_tokenizers())
        ),
    )
    return unpack_row(
        packed_df.select("row", "aligned.*"), *ALIGNMENT_COLUMNS, *SIZE_COLUMNS
    )


class _AlignedBatch(NamedTuple):
    """A flattened batch of aligned documents. ``bounds`` holds their offsets into ``steps``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into one 64-bit integer."""
        a_ids = self.a_ids.take(token_indices(self.steps, A_ENDS)).astype(np.int64)
        return a_ids << ID_BITS | self.b_ids.take(token_indices(self.steps, B_ENDS))


def _iter_aligned_batches(
    a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
) -> Iterator[_AlignedBatch]:
    for row_slice in slices_by_size(pc.add(pc.binary_length(steps), 1), _SLICE_LINKS):
        ids = (
            flatten_bytes(side[row_slice])[0].view(ID_TYPE) for side in (a_ids, b_ids)
        )
        yield _AlignedBatch(*ids, *flatten_bytes(steps[row_slice]))


def _apply_alignment_udf(
    result_type: str, func: Callable[[_AlignedBatch], pa.Array]
) -> Column:
    """Apply ``func`` to the alignment columns as a scalar Arrow UDF.

    Unlike iterator UDFs, multiple scalar UDFs can share one Python worker.
    """

    @F.arrow_udf(result_type)
    def apply(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _iter_aligned_batches(a_ids, b_ids, steps)]
        )

    return apply(*ALIGNMENT_COLUMNS)


def alignment_links() -> Column:
    """Return each document's links in order: ``group``, ``a_place``, ``b_place`` and both ids.

    Group indices and token positions are zero-based.
    """
    field_names = "group", "a_place", "b_place", "a_id", "b_id"

    def list_links(batch: _AlignedBatch) -> pa.Array:
        is_group_end = batch.steps == BOTH_END
        a_indices, b_indices = (
            token_indices(batch.steps, side) for side in (A_ENDS, B_ENDS)
        )
        doc_starts = np.repeat(batch.bounds[:-1], np.diff(batch.bounds))
        positions = (
            idx - idx[doc_starts]
            for idx in (is_group_end.cumsum() - is_group_end, a_indices, b_indices)
        )
        fields = np.array(
            [*positions, batch.a_ids[a_indices], batch.b_ids[b_indices]], np.int32
        )
        offsets = batch.bounds.astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, field_names)
        )

    return _apply_alignment_udf(
        f"array<struct<{', '.join(f'`{n}` int' for n in field_names)}>>", list_links
    )


class _GroupFormatter:
    """Formats groups as text using a lazily grown lookup table of id-plus-separator strings."""

    _SEPARATORS = ",|;"

    def __init__(self):
        self._spellings = pa.array([], pa.binary())

    def __call__(self, batch: _AlignedBatch) -> pa.Array:
        n_separators = len(self._SEPARATORS)
        a_ends_group, b_ends_group = (
            batch.steps.compress((batch.steps & side) != 0) == BOTH_END
            for side in (A_ENDS, B_ENDS)
        )
        group_sizes = np.diff(
            [np.flatnonzero(a_ends_group), np.flatnonzero(b_ends_group)], prepend=-1
        )
        is_a = np.tile([True, False], group_sizes.shape[1]).repeat(
            group_sizes.T.ravel()
        )
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)] = n_separators * batch.a_ids + a_ends_group
        codes[np.flatnonzero(~is_a)] = (
            n_separators * batch.b_ids + np.int32(2) * b_ends_group
        )
        new_codes = range(len(self._spellings), codes.max(initial=0) + 1)
        new_strings = [
            f"{code // n_separators}{self._SEPARATORS[code % n_separators]}"
            for code in new_codes
        ]
        self._spellings = pa.concat_arrays(
            [self._spellings, pa.array(new_strings, pa.binary())]
        )

        text, offsets = flatten_bytes(self._spellings.take(codes))
        n_tokens = np.diff(batch.bounds) + _segment_sums(
            batch.steps == BOTH_END, batch.bounds
        )
        formatted = unflatten_bytes(text, offsets[np.r_[0, n_tokens.cumsum()]])
        return pc.ascii_rtrim(formatted.view(pa.string()), self._SEPARATORS[-1])


def format_alignment_groups() -> Column:
    """Format each document's groups like ``a1,a2|b1;a3|b2,b3``; empty if it has no tokens."""
    return _apply_alignment_udf("string", _GroupFormatter())


def _count_pair_docs_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for record_batch in batches:
        for batch in _iter_aligned_batches(*record_batch.columns):
            doc_indices = np.repeat(
                np.arange(len(batch.bounds) - 1), np.diff(batch.bounds)
            )
            doc_pair_keys = np.sort(doc_indices << 2 * ID_BITS | batch.pairs())
            distinct_keys = doc_pair_keys.compress(
                np.diff(doc_pair_keys, prepend=-1) != 0
            )
            pairs, counts = np.unique(distinct_keys & _PAIR_MASK, return_counts=True)
            ids = (
                side.astype(np.int32) for side in (pairs >> ID_BITS, pairs & _ID_MASK)
            )
            yield pa.record_batch([*ids, counts], ["a_id", "b_id", "n_docs"])


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the ``(a_id, b_id, n_docs, is_best)`` mapping table between the two vocabularies.

    ``n_docs`` counts the rows, including duplicates, in which the two ids are linked at least once.
    ``is_best`` marks the highest count per A id, including ties. Tasks pre-aggregate their
    documents, so only partial counts are shuffled, and each A id has at most one row per B id.
    """
    partial_counts_df = aligned_df.select(*ALIGNMENT_COLUMNS).mapInArrow(
        _count_pair_docs_by_slice, "a_id int, b_id int, n_docs long"
    )
    counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("n_docs").alias("n_docs")
    )
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", F.col("n_docs") == max_count)


def _collect_top_pairs(counts_df: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect the most frequent pairs that fit within the broadcast threshold.

    Returns one array per column, sorted by pair. A trailing sentinel represents all other pairs.
    """
    bucket = F.floor(F.log2("n_docs"))
    capacity = get_broadcast_threshold(counts_df) // _BROADCAST_PAIR_BYTES
    broadcast_buckets = []
    for bucket_id, size in sorted(
        collect_summary(counts_df.groupBy(bucket).count()), reverse=True
    ):
        if (capacity := capacity - size) >= 0:
            broadcast_buckets.append(bucket_id)
    table = counts_df.filter(bucket.isin(broadcast_buckets)).toArrow().sort_by("pair")
    sentinel = _PAIR_MASK + 1, 0, False
    return tuple(
        np.append(column.to_numpy(), value)
        for column, value in zip(table.columns, sentinel)
    )


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace ``ALIGNMENT_COLUMNS`` with ``n_best`` and ``count_sum``.

    ``counts_df`` is the stored output of ``count_token_pairs``. ``n_best`` counts the links whose
    pair ``is_best``, and ``count_sum`` sums ``n_docs`` over all links; pairs missing from
    ``counts_df`` contribute 0. The most frequent pairs, which cover nearly all links, use a
    broadcast lookup. Pairs beyond the broadcast threshold use a salted join.
    """
    pair = F.expr(f"shiftleft(bigint(a_id), {ID_BITS}) | b_id").alias("pair")
    counts_df = counts_df.select(pair, "n_docs", "is_best")
    broadcast_pairs = aligned_df.sparkSession.sparkContext.broadcast(
        _collect_top_pairs(counts_df)
    )

    def look_up_pairs(batch: _AlignedBatch) -> pa.Array:
        top_pairs, n_docs, is_best = broadcast_pairs.value
        pairs = batch.pairs()
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        positions = np.searchsorted(top_pairs, distinct_pairs)
        lookup_indices = np.where(
            top_pairs[positions] == distinct_pairs, positions, -1
        ).take(encoded.indices.to_numpy())
        unmatched_indices = np.flatnonzero(lookup_indices < 0)
        offsets = np.searchsorted(unmatched_indices, batch.bounds).astype(np.int32)
        sums = (
            _segment_sums(column.take(lookup_indices), batch.bounds)
            for column in (is_best, n_docs)
        )
        unmatched_pairs = pa.ListArray.from_arrays(offsets, pairs[unmatched_indices])
        return pa.StructArray.from_arrays(
            [*sums, unmatched_pairs], ["n_best", "count_sum", "others"]
        )

    weights = _apply_alignment_udf(
        "n_best long, count_sum long, others array<long>", look_up_pairs
    )
    passthrough = F.struct(
        *(
            aligned_df[f"`{n}`"]
            for n in aligned_df.columns
            if n not in ALIGNMENT_COLUMNS
        )
    )
    weights_df = aligned_df.select(passthrough.alias("row"), weights.alias("weights"))
    partial_scores_df = materialize(
        weights_df.selectExpr("row", "weights.*", "monotonically_increasing_id() id")
    )
    joined_df = salted_join(
        partial_scores_df.selectExpr("id", "explode(others) pair"),
        counts_df,
        ["pair"],
        "inner",
    )
    joined_scores_df = joined_df.groupBy("id").agg(
        F.expr("count_if(is_best) best"), F.expr("sum(n_docs) total")
    )
    totals = {
        "n_best": F.expr("n_best + nvl(best, 0)"),
        "count_sum": F.expr("count_sum + nvl(total, 0)"),
    }
    return unpack_row(
        partial_scores_df.join(joined_scores_df, "id", "left").withColumns(totals),
        *totals,
    )
