"""Skew-tolerant joins of a large DataFrame to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from gradeloom.execution import materialize_with_size, get_parallelism

BROADCAST_CONF_KEY = "spark.gradeloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 1 / 64


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum broadcast table size, in bytes, configured for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _value_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_expr(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8 + 8 * greatest(size({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_expr("element", data_type.elementType)
        return f"8 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8"


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a row of numbers, strings, structs and arrays."""
    field_sizes = (
        _value_size_expr(f"`{field.name}`", field.dataType) for field in schema
    )
    return F.expr(" + ".join(["8L", *field_sizes]))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average partition, and their number of salt buckets.

    There are always fewer hot keys than partitions. Counts are estimated from a sample; they
    affect only load balancing, never the join result.
    """
    n_partitions = min(get_parallelism(df.sparkSession), MAX_HOT_KEYS)
    sample_df = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample_df.groupingSets([keys, []], *keys).agg(
        F.count("*").alias("_rows"), (F.grouping_id() != 0).alias("_is_total")
    )
    top_counts, total_rows = materialize_with_size(
        counts.orderBy(F.desc("_rows")).limit(n_partitions + 1),
        F.expr("if(_is_total, _rows, 0)"),
    )
    n_salts = (
        F.ceil(F.col("_rows") / max(1.0, total_rows / n_partitions))
        .cast("int")
        .alias("_ways")
    )
    return top_counts.filter("NOT _is_total").select(*keys, n_salts).filter("_ways > 1")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted ``left`` or ``inner`` shuffle join to a table with one row per key.

    Each key with more rows than an average partition is split over several tasks. The salt comes
    from the source partition id, so it is independent of row values, spreads even identical rows,
    and is deterministic across task retries. ``df`` is read twice.
    """
    hot_keys = F.broadcast(_find_hot_keys(df, keys))
    n_salts = F.coalesce("_ways", F.lit(1))
    partition_id = F.spark_partition_id()
    # Null keys never match, so their rows can go to any partition.
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = F.when(has_null_key, partition_id).otherwise(partition_id % n_salts)
    salted_df = df.join(hot_keys, list(keys), "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


class LookupTable:
    """A table with one row per key, materialized and sized once for joins to larger DataFrames.

    It is broadcast if it fits within the session's broadcast threshold, and otherwise joined with
    ``salted_join``.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, size_bytes = materialize_with_size(
            lookup_df, estimate_row_bytes(lookup_df.schema)
        )
        self._is_small = size_bytes <= get_broadcast_threshold(lookup_df)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup table's columns to ``df`` with a ``left`` or ``inner`` join."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, using ``LookupTable``."""
    return LookupTable(lookup_df, keys).attach(df, how)
