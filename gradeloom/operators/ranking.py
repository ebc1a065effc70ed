"""Exact ranks and quantiles within groups that are far too large for one task.

A quantile sketch splits each group's scores into buckets: one per boundary value, and one per
interval between boundaries. Cumulative bucket counts give each bucket's offset. Interval buckets
are small by construction and are sorted independently. A heavily tied score is always a boundary
value, so its bucket needs no sorting and is salted across many tasks. The sketch only affects load
balancing; the results are exact.

All functions require finite scores and non-null group ``keys``, and scan their input three times.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.execution import (
    collect_summary,
    materialize,
    materialize_repartitioned,
    get_parallelism,
)
from gradeloom.functions.arrays import with_optimizer_barrier
from gradeloom.operators.joins import join_lookup

MIN_BUCKETS = 255
_SEARCH_FANOUT = 4


def bucket_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each bucket's ``_size``, preceding row count ``_offset`` and group size ``n``."""
    window = Window.partitionBy(*keys)
    sizes = df.groupBy(*keys, *order_by).agg(F.count("*").alias("_size"))
    offset = F.sum("_size").over(window.orderBy(*order_by)) - F.col("_size")
    return sizes.withColumns({"_offset": offset, "n": F.sum("_size").over(window)})


def with_bin(scores: DataFrame, edges_col: str, max_edges: int) -> DataFrame:
    """Add ``bin``: the number of entries in the sorted array ``edges_col`` below the score.

    The search is unrolled into a few projections that support code generation. An array lambda
    would be interpreted and would require copying the whole array into every row.
    """
    df = scores.withColumn("bin", F.lit(0))
    for level in reversed(range(math.ceil(math.log(max_edges + 1, _SEARCH_FANOUT)))):
        stride = _SEARCH_FANOUT**level
        probes = range(
            stride - 1, min(max_edges, stride * (_SEARCH_FANOUT - 1)), stride
        )
        steps = " + ".join(
            f"if(get({edges_col}, bin + {probe}) < score, 1, 0)" for probe in probes
        )
        df = df.withColumn("bin", F.expr(f"bin + {stride} * ({steps})"))
    return df.withColumn("bin", with_optimizer_barrier(F.col("bin")))


def _with_bucket(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_bucket`` index in score order. Odd buckets contain a single distinct score."""
    n_edges = max(MIN_BUCKETS, 2 * get_parallelism(scores.sparkSession))
    fractions = ", ".join(f"{step / n_edges!r}D" for step in range(1, n_edges + 1))
    sketch = F.expr(f"percentile_approx(score, array({fractions}), {4 * n_edges})")
    edges = scores.groupBy(*keys).agg(F.array_distinct(sketch).alias("_edges"))
    return (
        with_bin(join_lookup(scores, edges, keys), "_edges", n_edges)
        .withColumn("_bucket", F.expr("2 * bin + int(get(_edges, bin) <=> score)"))
        .drop("_edges", "bin")
    )


def with_ranks(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add columns that rank each row by score within its group.

    ``n`` is the group size. ``below`` and ``through`` count the scores strictly below and at or
    below the row's score. ``rank`` is 1-based with ties averaged, and ``pct_rank`` is rank / n.
    """
    df = _with_bucket(materialize_repartitioned(scores), keys)
    df = join_lookup(df, bucket_offsets(df, keys, ["_bucket"]), [*keys, "_bucket"])
    is_tie = F.col("_bucket") % 2 == 1
    salt = F.when(
        is_tie, F.pmod(F.xxhash64("id"), F.lit(get_parallelism(scores.sparkSession)))
    )
    window = Window.partitionBy(*keys, "_bucket", "_salt").orderBy("score")
    running_count = F.when(is_tie, F.col("_size")).otherwise(F.count("*").over(window))
    counted = df.withColumn("_salt", salt).select(
        *scores.columns,
        "n",
        (F.col("_offset") + F.rank().over(window) - 1).alias("below"),
        (F.col("_offset") + running_count).alias("through"),
    )
    rank = F.expr("(below + 1 + through) / 2")
    return counted.withColumns({"rank": rank, "pct_rank": rank / F.col("n")})


def exact_quantiles(
    scores: DataFrame, keys: Sequence[str], points: Sequence[float], out_of: int = 1
) -> DataFrame:
    """Return ``(*keys, point, score)``: linearly interpolated quantiles at ``point / out_of``.

    Pass percentiles with ``out_of=100`` to keep integer positions exact. Only buckets containing a
    requested position are shuffled. Materialize ``scores`` first if it is expensive to recompute.
    """

    def overlaps_quantile(start: Column, size: Column) -> Column:
        """Check whether interpolating ``point`` needs a score in ``[start, start + size)``."""
        return (position > start - 1) & (position < start + size)

    position = (F.col("n") - 1) * F.col("point") / out_of
    bucketed = _with_bucket(scores, keys)
    target_buckets = (
        bucket_offsets(bucketed, keys, ["_bucket"])
        .withColumn("point", F.explode(F.lit(sorted(set(points)))))
        .filter(overlaps_quantile(F.col("_offset"), F.col("_size")))
        .groupBy(*keys, "_bucket", "_offset", "n")
        .agg(F.collect_list("point").alias("points"))
    )
    score_counts = (
        join_lookup(bucketed, target_buckets, [*keys, "_bucket"], "inner")
        .groupBy(*target_buckets.columns, "score")
        .agg(F.count("*").alias("ties"))
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*keys, "_bucket").orderBy("score")
    )
    # At most two rows per point remain. Partitioning by the group keys saves callers a shuffle.
    neighbours = (
        score_counts.withColumn(
            "below", F.col("_offset") + running_count - F.col("ties")
        )
        .withColumn("point", F.explode("points"))
        .filter(overlaps_quantile(F.col("below"), F.col("ties")))
        .repartition(*keys)
    )
    low, high = F.min("score"), F.max("score")
    fraction = F.first(position % 1)
    return neighbours.groupBy(*keys, "point").agg(
        (low + (high - low) * fraction).alias("score")
    )


def build_dictionary_codes(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Map the sorted distinct values of ``column`` to consecutive 0-based codes in ``code_col``.

    Each task sorts and indexes one range partition. Only per-partition statistics are collected.
    """
    ordered = materialize(
        df.select(column)
        .distinct()
        .orderBy(column)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = [0] * max(1, ordered.rdd.getNumPartitions())
    running_count = 0
    partition_stats = ordered.groupBy("_range").agg(F.min("_place"), F.count("*"))
    for partition_id, min_row_id, size in sorted(
        collect_summary(partition_stats, len(offsets))
    ):
        offsets[partition_id] = running_count - min_row_id
        running_count += size
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return ordered.select(column, (F.col("_place") + offset).alias(code_col))
