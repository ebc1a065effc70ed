"""Longest-processing-time (LPT) sharding: assign the largest group to the least-loaded shard.

LPT scheduling is sequential, but groups of equal size are interchangeable. The scheduler therefore
runs on the histogram of group sizes, which has at most sqrt(2 * total size) rows, and computes a
per-shard quota for each size. Groups are then assigned to those quotas in parallel.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import materialize
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.layout import assign_shuffled_offsets
from gradeloom.operators.joins import join_lookup


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Assign ``count`` groups of ``size`` to shards and return the number assigned to each.

    Updates the (load, shard) min-heap in place. With more groups than shards, first fills the
    shards in bulk to the highest reachable load level, which gives the same result as assigning
    the groups one at a time.
    """
    assigned = Counter()
    if count > len(heap):

        def count_groups_needed(level: int) -> list[int]:
            return [max(0, -((load - level) // size)) for load, _ in heap]

        levels = range(heap[0][0], heap[0][0] + count * size + 1)
        fill_level = levels[
            bisect_right(
                levels, count, key=lambda level: sum(count_groups_needed(level))
            )
            - 1
        ]
        assigned += {
            shard: n_groups
            for (_, shard), n_groups in zip(heap, count_groups_needed(fill_level))
        }
        heap[:] = sorted((load + size * assigned[shard], shard) for load, shard in heap)
    for _ in range(count - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assigned[shard] += 1
    return assigned


def _compute_shard_quotas(histogram: DataFrame, n_shards: int) -> DataFrame:
    """Return the target shards for each group size, with each shard's exclusive end rank."""

    def schedule_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heap = [(0, shard) for shard in range(n_shards)]
        for batch in batches:
            quotas = []
            for size, count in zip(batch["load"].tolist(), batch["total"].tolist()):
                stop, assigned = 0, sorted(
                    assign_to_least_loaded(heap, size, count).items()
                )
                quotas.append(
                    [
                        {"shard": shard, "stop": (stop := stop + n)}
                        for shard, n in assigned
                    ]
                )
            yield pd.DataFrame({"load": batch["load"], "quotas": quotas})

    sorted_histogram = histogram.repartition(1).sortWithinPartitions(F.desc("load"))
    return sorted_histogram.mapInPandas(
        schedule_groups, "load long, quotas array<struct<shard: int, stop: long>>"
    )


def assign_shards(
    docs: DataFrame, n_shards: int, group: Column, size: Column, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot`` index within each shard.

    Slots are consecutive from 0, in seeded shuffle order. Rows with the same ``group`` go to the
    same shard; null and the empty string count as one group. A group's load is the sum of its
    rows' ``size``, with a minimum of 1. Shard loads differ by at most the largest group's load.
    Ties go to the lower shard id, and the result is independent of the input partitioning.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    group_key = F.coalesce(group.cast("string"), F.lit(""))
    packed_df = pack_row(
        docs, doc_id=F.col("doc_id"), group=group_key, size=size.cast("long")
    )
    group_loads = materialize(
        packed_df.groupBy("group").agg(F.expr("greatest(sum(size), 1L) AS load"))
    )
    ranked_groups, histogram = assign_shuffled_offsets(
        group_loads, ["load"], ["group"], F.lit(1), seed
    )
    group_shards = join_lookup(
        ranked_groups, _compute_shard_quotas(histogram, n_shards), ["load"]
    ).selectExpr(
        "group", "filter(quotas, quota -> offset < quota.stop)[0].shard AS shard"
    )
    sharded_df = join_lookup(packed_df, group_shards, ["group"])
    indexed_df = assign_shuffled_offsets(
        sharded_df, ["shard"], ["doc_id", "group"], F.lit(1), seed
    ).rows
    return unpack_row(indexed_df.withColumnRenamed("offset", "slot"), "shard", "slot")


def _text_group_key() -> Column:
    return F.sha2(text_or_empty(), 256)


def _text_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + 1


def build_shard_manifest(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for shards balanced by byte size.

    The text column is not shuffled. Identical texts go to the same shard. A document's size is its
    UTF-8 byte length plus one for a separator.
    """
    metadata_df = docs.select(
        "doc_id",
        _text_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        _text_group_key().alias("group"),
    )
    return assign_shards(
        materialize(metadata_df), n_shards, F.col("group"), F.col("size")
    ).drop("group")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents to a new Parquet table, partitioned by their ``build_shard_manifest`` shard."""
    assign_shards(docs, n_shards, _text_group_key(), _text_size()).write.parquet(
        path, partitionBy="shard"
    )
