"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. For each shard,
blocks are allocated to sources by the highest-quotient method. Each source then fills its quotas
with consecutive blocks from a seeded starting block, wrapping around when it is oversampled. As a
result, only the documents at the two ends of that range are partially sampled.
"""

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import collect_summary, create_local_df, materialize
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row, words
from gradeloom.llm.layout import assign_shuffled_offsets, shuffle_key
from gradeloom.operators.joins import join_lookup

_MIN_BLOCKS_PER_SOURCE = 256
_SOURCE_KEY_COLUMNS = ("is_null", "name")
_IDENTITY_COLUMNS = ("doc_id", "size")


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. Sources not in ``weights`` are excluded; the key None is the null source.

    The budget is ``share`` times the total word count, with each source capped at ``max_repeats``
    times its own. Blocks hold ``block_words`` words, or fewer if any source would otherwise get
    under 256 blocks.
    """

    weights: Mapping[str | None, float]
    share: float = 1.0
    max_repeats: int = 2
    shards: int = 8
    block_words: int = 2_048
    seed: int = 42


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap."""
    targets = [Fraction(0)] * len(weights)
    candidates = [
        (Fraction(weight), i) for i, weight in enumerate(weights) if weight > 0
    ]
    remaining_weight = sum(weight for weight, _ in candidates)
    for weight, i in sorted(
        candidates, key=lambda candidate: caps[candidate[1]] / candidate[0]
    ):
        targets[i] = min(Fraction(caps[i]), budget * weight / remaining_weight)
        budget -= targets[i]
        remaining_weight -= weight
    return targets


def allocate_sainte_lague(
    weights: Sequence[Fraction], caps: Sequence[int], n_units: int
) -> list[int]:
    """Allocate each unit to the entry below its cap with the highest weight / (2 * allocated + 1).

    Ties go to the first entry. All quotients above a safe divisor are allocated up front, so the
    running time does not depend on ``n_units``.
    """
    safe_scale = Fraction(max(0, n_units - len(weights))) / (sum(weights) or 1)
    allocated = [
        min(cap, math.floor(w * safe_scale + Fraction(1, 2)))
        for w, cap in zip(weights, caps)
    ]
    quotients = []

    def push_quotient(i: int) -> None:
        if weights[i] and allocated[i] < caps[i]:
            heapq.heappush(
                quotients, (-Fraction(weights[i]) / (2 * allocated[i] + 1), i)
            )

    for i in range(len(weights)):
        push_quotient(i)
    for _ in range(n_units - sum(allocated)):
        if quotients:
            _, i = heapq.heappop(quotients)
            allocated[i] += 1
            push_quotient(i)
    return allocated


def _build_source_plans(totals: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target and shard boundaries within its repeating word stream."""
    sources = sorted(collect_summary(totals))
    weights = [
        config.weights.get(None if row.is_null else row.name, 0) for row in sources
    ]
    caps = [config.max_repeats * row.total for row in sources]
    budget = Fraction(config.share) * sum(row.total for row in sources)
    targets = allocate_capped_targets(weights, caps, budget)
    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(config.block_words, min_target // _MIN_BLOCKS_PER_SOURCE))
    n_blocks = round(sum(targets) / block_size)
    block_caps = [cap // block_size for cap in caps]
    # Allocations never shrink as blocks are added, so shard quotas are consecutive differences.
    cumulative_allocations = [
        allocate_sainte_lague(targets, block_caps, n_blocks * shard // config.shards)
        for shard in range(config.shards + 1)
    ]
    plans = []
    for row, target, allocations in zip(sources, targets, zip(*cumulative_allocations)):
        start_block = random.Random(f"{config.seed}:{row.name}").randrange(
            max(1, row.total // block_size)
        )
        plans.append(
            (
                *row,
                float(target),
                [(start_block + count) * block_size for count in allocations],
            )
        )
    schema = "is_null boolean, name string, source_size long, target double, bounds array<long>"
    return create_local_df(totals.sparkSession, plans, schema)


def _with_source_keys(docs: DataFrame, size: Column) -> DataFrame:
    return pack_row(
        docs,
        doc_id=F.col("doc_id"),
        is_null=F.isnull("source"),
        name=text_or_empty("source"),
        size=F.coalesce(size.cast("long"), F.lit(0)),
    )


def _with_mix_plan(
    keyed_docs: DataFrame, config: MixConfig, length: Column
) -> DataFrame:
    """Join rows of ``length`` words to their source's plan and add the sampled excerpts."""
    with_offsets, totals = assign_shuffled_offsets(
        keyed_docs, _SOURCE_KEY_COLUMNS, _IDENTITY_COLUMNS, length, config.seed
    )

    def build_excerpt(epoch: Column, shard: Column) -> Column:
        stream_offset = F.col("offset") + epoch * F.col("source_size")
        start = F.greatest(F.col("bounds")[shard] - stream_offset, F.lit(0))
        end = F.least(F.col("bounds")[shard + 1] - stream_offset, length)
        return F.struct(shard.alias("shard"), start.alias("start"), end.alias("end"))

    epochs = F.sequence(F.lit(0), F.lit(config.max_repeats))
    shards = F.sequence(F.lit(0), F.lit(config.shards - 1))
    overlaps = F.transform(
        epochs,
        lambda epoch: F.transform(shards, lambda shard: build_excerpt(epoch, shard)),
    )
    return (
        join_lookup(
            with_offsets, _build_source_plans(totals, config), _SOURCE_KEY_COLUMNS
        )
        .withColumn(
            "excerpts", F.filter(F.flatten(overlaps), lambda e: e["start"] < e["end"])
        )
        .withColumn(
            "taken", F.expr("aggregate(excerpts, 0L, (n, e) -> n + e.end - e.start)")
        )
    )


def word_count() -> Column:
    """Return the word count of ``text``, the default measure of document size."""
    return F.size(words(text_or_empty())).cast("long")


def plan_mix(docs: DataFrame, config: MixConfig, size: Column) -> DataFrame:
    """Add each document's sampling plan based on its ``source``. A null ``size`` counts as 0.

    ``size``, ``source_size`` and the per-source ``target`` are in words. ``excerpts`` lists word
    ranges ``(shard, start, end)``, and ``taken`` is their total length. Each source, however small,
    meets its target to within a few blocks, and each shard has the same mix. Results are
    deterministic regardless of partitioning. If only the plan is needed, drop the text column first.
    """
    planned = _with_mix_plan(_with_source_keys(docs, size), config, F.col("size"))
    return unpack_row(planned, "size", "source_size", "target", "taken", "excerpts")


def _compute_copy_thresholds(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``steps``: shuffle key lower bounds and their number of ``copies``.

    The number of copies changes at most once on either side of a source's starting block, so each
    source has only a few steps regardless of its size.
    """
    lengths = keyed_docs.groupBy(*_SOURCE_KEY_COLUMNS, *_IDENTITY_COLUMNS).agg(
        F.sum("size").alias("length")
    )
    planned = _with_mix_plan(materialize(lengths), config, F.col("length")).filter(
        "length > 0"
    )
    side_of_start = F.expr(
        "int(offset >= bounds[0]) + int(offset + length > bounds[0])"
    )
    copy_groups = planned.groupBy(
        *_SOURCE_KEY_COLUMNS,
        side_of_start,
        F.expr("int(round(taken / length))").alias("copies"),
    )
    thresholds = copy_groups.agg(
        F.min(shuffle_key(_IDENTITY_COLUMNS, config.seed)).alias("first")
    )
    return thresholds.groupBy(*_SOURCE_KEY_COLUMNS).agg(
        F.collect_list(F.struct("first", "copies")).alias("steps")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole, unchanged documents, with one row per copy sampled by ``plan_mix``.

    Partial documents are rounded half up, and documents without words are dropped. Rows with the
    same source, ``doc_id`` and size are rounded together as one document. No text is shuffled: the
    plan is computed from sizes, and each row looks up its copy count by its own shuffle key.
    """
    keyed_docs = _with_source_keys(docs, word_count())
    key = shuffle_key(_IDENTITY_COLUMNS, config.seed)
    threshold = F.array_max(F.filter("steps", lambda step: step["first"] <= key))
    copies = F.array_repeat(F.lit(0), F.when(F.col("size") > 0, threshold["copies"]))
    with_thresholds = join_lookup(
        keyed_docs, _compute_copy_thresholds(keyed_docs, config), _SOURCE_KEY_COLUMNS
    )
    return unpack_row(with_thresholds.withColumn("copy", F.explode(copies)))
