"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

For any set of ``radius`` bits, a covering family has a mask that excludes them all. Two fingerprints
within that Hamming distance therefore match under some mask and share a bucket, so there are no
false negatives. Oversized buckets are split recursively on their unmasked bits, which bounds the
work per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import materialize, materialize_with_size, union_all
from gradeloom.llm.batches import to_utf8_bytes, map_texts
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.components import connected_components, union_components
from gradeloom.operators.joins import LookupTable, join_lookup

HASH_SEED = 42
MAX_RADIUS = 7
_ALL_BITS = (1 << 64) - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(
        [xxhash.xxh64_digest(b" ".join(shingle), HASH_SEED) for shingle in shingles]
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(bits)).tobytes()


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(buffer, ">i8").astype(np.int64))

    return map_texts(text, "long", lambda: compute_fingerprints)


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks that extend ``base_mask``, such that any ``radius`` free bits lie outside one.

    The free bits are labelled with non-zero vectors of ``radius + 1`` bits. Each such vector
    defines a mask of the bits whose labels are not orthogonal to it. The family is covering because
    for any ``radius`` labels, some vector is orthogonal to all of them.
    """
    free_bits = [
        1 << position for position in range(64) if not base_mask >> position & 1
    ]
    vectors = range(1, 2 << radius)
    # Put unit vectors first so every mask gains a bit as long as over ``radius`` bits are free.
    labels = sorted(vectors, key=int.bit_count) * 64
    extensions = (
        sum(
            bit
            for bit, label in zip(free_bits, labels)
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return sorted({base_mask | extension for extension in extensions})


def _expand_to_buckets(df: DataFrame, radius: int) -> DataFrame:
    """Explode each ``(mask, fingerprint)`` into one bucket per covering mask that extends its own."""

    @F.arrow_udf("array<long>")
    def extend_masks(masks: pa.Array) -> pa.Array:
        encoded_masks = masks.dictionary_encode()
        families = [
            np.array(covering_masks(mask & _ALL_BITS, radius), np.uint64).view(np.int64)
            for mask in encoded_masks.dictionary.to_pylist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(encoded_masks.indices)

    exploded_df = df.select(
        "fingerprint", F.explode(extend_masks("mask")).alias("mask")
    )
    return exploded_df.withColumn("bucket", F.expr("fingerprint & mask"))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within sorted buckets and link each only to its component's root."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        batch_columns = [
            batch[name].to_numpy() for name in ("mask", "bucket", "fingerprint")
        ]
        rows = np.hstack([carryover, batch_columns])
        bucket_ids = np.cumsum(np.r_[0, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0), 1])
        fingerprints = rows[2]
        indices = np.arange(rows.shape[1])
        roots, left, offset = indices.copy(), indices, 1
        while len(left := left[bucket_ids[left + offset] == bucket_ids[left]]):
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(diff_bits) <= radius]
            union_components(roots, matches, matches + offset)
            offset += 1
        is_linked = roots != indices
        yield pa.record_batch(
            {"a": fingerprints[roots[is_linked]], "b": fingerprints[is_linked]}
        )
        carryover = rows[:, bucket_ids[:-1] == bucket_ids[-2]]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = 1_024
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all pairs of distinct
    ``fingerprints`` within Hamming distance ``radius``.

    ``max_bucket`` only affects load balancing: larger buckets are split, never truncated.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket < 1 << radius:
        raise ValueError(
            f"Expected a radius of 0 to {MAX_RADIUS} and buckets of 2 ** radius."
        )
    bucket_keys, edge_dfs = ["mask", "bucket"], []
    pending_df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while pending_df is not None:
        bucketed_df = _expand_to_buckets(pending_df, radius)
        pending_df = None
        oversized_counts = (
            bucketed_df.groupBy(*bucket_keys)
            .count()
            .filter(F.col("count") > max_bucket)
        )
        oversized_buckets, n_oversized = materialize_with_size(oversized_counts)
        if n_oversized:
            flagged_df = join_lookup(bucketed_df, oversized_buckets, bucket_keys)
            bucketed_df = flagged_df.filter("count IS NULL").drop("count")
            to_split_df = flagged_df.filter("count IS NOT NULL").select(
                "fingerprint", "mask"
            )
            pending_df = materialize(to_split_df.distinct())
        sorted_df = bucketed_df.repartition(*bucket_keys).sortWithinPartitions(
            *bucket_keys, "fingerprint"
        )
        edge_dfs.append(
            sorted_df.mapInArrow(
                partial(_find_spanning_edges, radius=radius), "a long, b long"
            )
        )
    return union_all(edge_dfs)


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> DataFrame:
    """Return ``(fingerprint, first)`` for connected components with at least two rows.

    ``first`` is the component's minimum ``sort_key``.
    """
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(find_hamming_edges(distinct_df, radius))
    clustered_df = (
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("rows > 1 OR leader IS NOT NULL")
        .withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    representatives = clustered_df.groupBy("leader").agg(F.min("first").alias("first"))
    return join_lookup(
        clustered_df.select("fingerprint", "leader"), representatives, ["leader"]
    ).drop("leader")


def assign_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, without shuffling the text.

    ``component_id`` is the minimum ``doc_id`` reachable through fingerprints within Hamming
    distance ``radius`` of each other. Texts with no words share fingerprint 0. Rows with a null
    ``doc_id`` are linked as usual; ``component_id`` is null if the component has no non-null id.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    clustered_df = join_lookup(
        fingerprints,
        _cluster_fingerprints(fingerprints, F.col("doc_id"), radius),
        ["fingerprint"],
    )
    return clustered_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per group from ``assign_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last and ties broken by text hash.
    """
    row_key = F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty())).alias("identity")
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", row_key, fingerprint))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "identity")
    cluster_members = join_lookup(
        fingerprints,
        _cluster_fingerprints(fingerprints, sort_key, radius),
        ["fingerprint"],
        "inner",
    )
    duplicate_keys = (
        cluster_members.groupBy(
            "identity", F.expr("identity = first.identity").alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    duplicate_lookup = LookupTable(duplicate_keys.drop("count"), ["identity"])
    packed_df = pack_row(docs, identity=row_key)
    unique_df = duplicate_lookup.attach(packed_df).filter("stays IS NULL")
    repeated_df = join_lookup(
        packed_df, duplicate_lookup.table.filter("stays"), ["identity"], "inner"
    )
    return unpack_row(unique_df.unionByName(repeated_df.dropDuplicates(["identity"])))
