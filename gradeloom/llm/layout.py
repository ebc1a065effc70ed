"""Cumulative row offsets within arbitrarily large groups, computed with bucketed prefix sums."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.execution import get_parallelism
from gradeloom.operators.joins import LookupTable

_BUCKETS_PER_TASK = 4


class OffsetLayout(NamedTuple):
    """The input ``rows`` with an ``offset`` column, and each group's keys and ``total``."""

    rows: DataFrame
    totals: DataFrame


def assign_offsets(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    size: Column,
) -> OffsetLayout:
    """Add ``offset``, the sum of ``size`` over the preceding rows in each group.

    Rows are ordered by ``bucket``, then ``order_by``. Each bucket is sorted independently, and only
    the bucket totals are combined. Keys must not be null. ``df`` is scanned twice.
    """
    df = df.withColumns({"_bucket": bucket, "_amount": size.cast("long")})
    bucket_totals = df.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_sum"))
    bucket_offset = F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    ) - F.col("_sum")
    buckets = LookupTable(
        bucket_totals.withColumn("_before", bucket_offset), [*keys, "_bucket"]
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    running_total = F.sum("_amount").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = buckets.attach(df).withColumn(
        "offset", running_total + F.expr("_before - _amount")
    )
    return OffsetLayout(
        with_offsets.drop("_bucket", "_amount", "_sum", "_before"),
        buckets.table.groupBy(*keys).agg(F.sum("_sum").alias("total")),
    )


def shuffle_key(id_columns: Sequence[str], seed: int) -> Column:
    """Return the seeded hash that ``assign_shuffled_offsets`` uses as its sort key."""
    return F.xxhash64(F.lit(seed), *id_columns)


def assign_shuffled_offsets(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    size: Column,
    seed: int,
) -> OffsetLayout:
    """Run ``assign_offsets`` in a pseudorandom order determined only by ``seed`` and ``id_columns``.

    Buckets are the leading bits of the sort key, so the bucket count does not affect the result.
    """
    sort_key = shuffle_key(id_columns, seed)
    bits = (_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    return assign_offsets(
        df, keys, F.shiftright(sort_key, 64 - bits), [sort_key, *id_columns], size
    )
