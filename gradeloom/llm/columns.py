"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.arrays import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Doubling the stride takes O(n log n) steps; appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return bind_once(values, scan)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing fields of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    return df.select(
        *(columns | {name: F.col(name) for name in result_columns}).values()
    )
