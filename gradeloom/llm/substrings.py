"""Exact substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of ``min_words`` words an
   anchor: the minimum hash of its ``seed_words``-grams. Identical windows have identical anchors.
2. For each of its anchors, a document is joined to the first document containing that anchor (the
   source), so the number of comparisons is linear in a passage's copies rather than quadratic.
3. The source words around these seeds are fetched in tiles, and each match is extended in both
   directions. Matches of at least ``min_words`` words are duplicates.
4. A window missing from its anchor's source may still occur in another document. These unmatched
   windows are joined again on a 128-bit digest, which makes the result exact.

Each of these joins is salted to handle the skew caused by very common passages.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.llm.batches import to_utf8_bytes, slices_by_size
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.scratch import scratch_tables
from gradeloom.operators.joins import LookupTable, salted_join

_KEY_COLUMNS = ["doc_id", "variant"]
_TILE_WORDS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

Span = tuple[int, int]


def _text_variant_key() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash(text_or_empty()).alias("variant")


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slices_by_size(pc.binary_length(batch["text"]), max_bytes)
        )


def _structs_to_tuples(struct_lists: pa.Array) -> Iterator[list[tuple]]:
    """Convert each row's structs to tuples. Converting by field is much faster than by row."""
    fields = struct_lists.flatten().flatten()
    entries = zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))
    return (
        list(islice(entries, size or 0))
        for size in struct_lists.value_lengths().to_pylist()
    )


def _true_runs(mask: np.ndarray) -> list[Span]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


@dataclass(frozen=True)
class _Matcher:
    """Per-document winnowing and seed-and-extend matching."""

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words in a window on either side of its seed."""
        return self.min_words - self.seed_words

    def winnow(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed hash at each position and the position of each window's anchor."""
        if len(words) < self.min_words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        seeds = np.zeros(len(words) - self.seed_words + 1, np.uint64)
        for shift in range(self.seed_words):
            seeds = seeds * _HASH_MULTIPLIER + word_hashes[shift : shift + len(seeds)]
        min_offsets = sliding_window_view(seeds, self.reach + 1).argmin(axis=1)
        return seeds.view(np.int64), min_offsets + np.arange(len(min_offsets))

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's distinct anchors, with their first position as ``place``.

        ``turn`` is a 1-based row number per anchor within a batch, or 0 if only one document in the
        batch contains the anchor.
        """
        for batch in _split_batches(batches, 16 << 20):
            per_doc = []
            for text in to_utf8_bytes(batch["text"]):
                seeds, positions = self.winnow(text.split())
                distinct, first_idx = np.unique(seeds[positions], return_index=True)
                per_doc.append(
                    (
                        distinct,
                        positions[first_idx],
                        np.full(len(first_idx), len(per_doc)),
                    )
                )
            anchors, positions, doc_idx = map(np.concatenate, zip(*per_doc))
            order = np.argsort(anchors, kind="stable")
            _, starts, counts = np.unique(
                anchors[order], return_index=True, return_counts=True
            )
            row_numbers = np.empty(len(anchors), np.int32)
            row_numbers[order] = np.arange(len(anchors)) - np.repeat(
                starts - (counts > 1), counts
            )
            keys = {name: batch[name].take(doc_idx) for name in _KEY_COLUMNS}
            columns = {
                "anchor": anchors,
                "place": positions.astype(np.int32),
                "turn": row_numbers,
            }
            yield pa.record_batch(columns | keys)

    def extend(
        self, words: list[bytes], pos: int, source: dict[int, bytes], source_pos: int
    ) -> Span:
        """Return the longest span around ``pos`` that matches ``source`` at ``source_pos``."""
        shift, start, end = source_pos - pos, pos, pos
        while start > 0 and words[start - 1] == source.get(start - 1 + shift):
            start -= 1
        while end < len(words) and words[end] == source.get(end + shift):
            end += 1
        return start, end

    def match(
        self,
        doc_id: int,
        variant: int,
        text: bytes,
        seeds: list[tuple],
        tiles: list[tuple],
    ) -> dict[bytes | None, list[Span]]:
        """Return duplicate spans under the key None, and unmatched windows keyed by digest."""
        words, sources = text.split(), defaultdict(dict)
        for source_id, source_variant, tile, tile_text in tiles:
            indexed_words = enumerate(tile_text.split(), tile * _TILE_WORDS)
            sources[source_id, source_variant].update(indexed_words)
        hashes, anchor_positions = self.winnow(words)
        seed_by_anchor = dict(zip(hashes[[seed[0] for seed in seeds]].tolist(), seeds))
        positions, first_idx = np.unique(anchor_positions, return_index=True)
        windows = pairwise([*first_idx.tolist(), len(anchor_positions)])
        is_duplicate, is_candidate, is_matched = np.zeros((3, len(words)), bool)
        last_match = range(0)
        for anchor, pos, (first, stop) in zip(
            hashes[positions].tolist(), positions.tolist(), windows
        ):
            if anchor not in seed_by_anchor or (
                first in last_match and stop - 1 in last_match
            ):
                continue
            _, source_id, source_variant, source_pos = seed_by_anchor[anchor]
            # Skip an anchor's first occurrence: later documents are already compared against it.
            if (source_id, source_variant, source_pos) != (doc_id, variant, pos):
                is_candidate[first:stop] = True
            if source_id < doc_id:
                source = sources[source_id, source_variant]
                start, end = self.extend(words, pos, source, source_pos)
                if end - start >= self.min_words:
                    last_match = range(start, end - self.min_words + 1)
                    is_duplicate[start:end] = is_matched[start : last_match.stop] = True
        spans_by_digest = defaultdict(
            list, {None: _true_runs(is_duplicate)} if last_match else {}
        )
        for start in np.flatnonzero(is_candidate & ~is_matched).tolist():
            end = start + self.min_words
            spans_by_digest[xxhash.xxh3_128_digest(b" ".join(words[start:end]))].append(
                (start, end)
            )
        return spans_by_digest

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply ``match`` to each document and yield rows of ``digest`` and ``spans``."""
        for batch in _split_batches(batches, 1 << 20):
            docs = *(batch[name].to_pylist() for name in _KEY_COLUMNS), to_utf8_bytes(
                batch["text"]
            )
            results = list(
                map(
                    self.match,
                    *docs,
                    _structs_to_tuples(batch["seeds"]),
                    _structs_to_tuples(batch["tiles"]),
                )
            )
            doc_idx = np.repeat(
                np.arange(len(results)), [len(result) for result in results]
            )
            digests = pa.array(
                [digest for result in results for digest in result], pa.binary()
            )
            spans = pa.array(
                [spans for result in results for spans in result.values()], _SPANS
            )
            keys = {name: batch[name].take(doc_idx) for name in _KEY_COLUMNS}
            yield pa.record_batch(keys | {"digest": digests, "spans": spans})


def _find_seed_matches(
    texts: DataFrame, matcher: _Matcher, materialize: Callable
) -> DataFrame:
    """Pair each shared anchor's position in a document with its position in the source document."""
    anchors = texts.mapInArrow(
        matcher.anchors, "anchor long, place int, turn int, doc_id long, variant int"
    )
    # Limit skew: a window partition gets at most one row per batch, however common the anchor is.
    anchor_window = Window.partitionBy("anchor", F.greatest("turn", F.lit(1)))
    with_counts = anchors.withColumn("met", F.count("*").over(anchor_window))
    shared = materialize(with_counts.filter("turn > 0 OR met > 1").drop("turn", "met"))
    sources = shared.groupBy("anchor").agg(
        F.min(F.struct(*_KEY_COLUMNS, "place")).alias("first")
    )
    return salted_join(shared, sources, ["anchor"], "inner").selectExpr(
        *_KEY_COLUMNS,
        "place",
        "first.doc_id AS source_id",
        "first.variant AS source_variant",
        "first.place AS source_place",
    )


def _extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, 4 << 20):
        tiles = []
        for text, tile_ids in zip(
            to_utf8_bytes(batch["text"]), batch["wanted"].to_pylist()
        ):
            words = text.split()
            tiles += [
                b" ".join(words[n * _TILE_WORDS : (n + 1) * _TILE_WORDS])
                for n in tile_ids
            ]
        source_keys = batch.select(_KEY_COLUMNS).take(
            pc.list_parent_indices(batch["wanted"])
        )
        columns = [
            *source_keys.columns,
            batch["wanted"].flatten(),
            pa.array(tiles, pa.binary()),
        ]
        yield pa.record_batch(columns, ["source_id", "source_variant", "tile", "words"])


def _build_source_tiles(
    texts: DataFrame, seeds: DataFrame, matcher: _Matcher, materialize: Callable
) -> DataFrame:
    """For each document, collect the ``tiles`` of words around its seeds in earlier documents."""
    first_tile = f"greatest(source_place - {matcher.reach}, 0) div {_TILE_WORDS}"
    last_tile = f"(source_place + {matcher.min_words - 1}) div {_TILE_WORDS}"
    tile_key = ["source_id", "source_variant", "tile"]
    requests = materialize(
        seeds.filter("source_id < doc_id")
        .withColumn(
            "tile", F.expr(f"explode(sequence(int({first_tile}), int({last_tile})))")
        )
        .select(*_KEY_COLUMNS, *tile_key)
        .distinct()
    )
    source_keys = [
        F.col("source_id").alias("doc_id"),
        F.col("source_variant").alias("variant"),
    ]
    requests_by_source = requests.groupBy(*source_keys).agg(
        F.collect_set("tile").alias("wanted")
    )
    tiles = texts.join(requests_by_source, _KEY_COLUMNS).mapInArrow(
        _extract_tiles, "source_id long, source_variant int, tile int, words binary"
    )
    joined = salted_join(requests, tiles, tile_key, "inner")
    return joined.groupBy(*_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*tile_key, "words")).alias("tiles")
    )


def _find_repeated_spans(docs: DataFrame, matcher: _Matcher) -> LookupTable:
    """Return a lookup table of duplicate word ``spans`` for the documents that have any."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), _text_variant_key(), text_or_empty().alias("text")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        seeds = materialize(_find_seed_matches(texts, matcher, materialize))
        seed = F.struct("place", "source_id", "source_variant", "source_place")
        with_seeds = texts.join(
            seeds.groupBy(*_KEY_COLUMNS).agg(F.collect_set(seed).alias("seeds")),
            _KEY_COLUMNS,
        )
        tiles = _build_source_tiles(texts, seeds, matcher, materialize)
        matches = materialize(
            with_seeds.join(tiles, _KEY_COLUMNS, "left").mapInArrow(
                matcher.matches,
                "doc_id long, variant int, digest binary, spans array<struct<start int, end int>>",
            )
        )
        unmatched = matches.filter("digest IS NOT NULL")
        min_doc_ids = unmatched.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
        digest_matches = salted_join(
            unmatched, min_doc_ids, ["digest"], "inner"
        ).filter("doc_id > earliest")
        spans = matches.filter("digest IS NULL").unionByName(
            digest_matches.drop("earliest")
        )
        exploded = spans.select(*_KEY_COLUMNS, F.explode("spans").alias("span"))
        return LookupTable(
            exploded.groupBy(*_KEY_COLUMNS).agg(F.collect_set("span").alias("spans")),
            _KEY_COLUMNS,
        )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes, int, int, list[Span]]:
    if not spans:
        return text, len(text.split()), 0, []
    data = np.frombuffer(text, np.uint8)
    word_starts = np.flatnonzero(np.diff(_WHITE_SPACE[data], prepend=True))[::2]
    is_removed = np.zeros(len(word_starts), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    keep_mask = np.repeat(
        np.r_[True, ~is_removed], np.diff(word_starts, prepend=0, append=len(data))
    )
    return (
        data[keep_mask].tobytes(),
        len(is_removed),
        int(is_removed.sum()),
        _true_runs(is_removed),
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, seed_words: int = 5
) -> DataFrame:
    """Remove ``text`` spans of at least ``min_words`` words also found under a smaller ``doc_id``.

    Duplicates are detected on the original input, and repeats within one document are kept. Each
    word is removed with its trailing whitespace; the rest is unchanged, and null text becomes
    empty. Adds ``n_words``, ``n_removed`` and ``removed``, the maximal ``(start, end)`` ranges of
    removed words. Rows with the same ``doc_id`` are not deduplicated against each other, and rows
    with a null ``doc_id`` are kept intact and excluded from matching. ``seed_words`` only affects
    performance: longer seeds produce more anchors but fewer spurious matches.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("A seed must have between one word and min_words.")
    duplicate_spans = _find_repeated_spans(docs, _Matcher(min_words, seed_words))
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    result_type = pa.struct(fields | {"removed": _SPANS})

    @F.arrow_udf(
        "text string, n_words long, n_removed long, removed array<struct<start int, end int>>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_spans, to_utf8_bytes(texts), spans.to_pylist())),
            result_type,
        )

    with_spans = duplicate_spans.attach(
        pack_row(docs, doc_id=F.col("doc_id").cast("long"), variant=_text_variant_key())
    )
    deduplicated = with_spans.withColumn(
        "cut", remove_spans_udf(text_or_empty("row.text"), "spans")
    )
    return unpack_row(deduplicated.select("row", "cut.*"), *result_type.names)
