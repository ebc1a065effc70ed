"""Column expressions for arrays and embedding vectors."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``func``, instead of per element in array lambdas."""
    return F.transform(F.array(value), func)[0]


def explode_named_values(
    values: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Unpivot ``values`` into one ``(name_col, value_col)`` row per entry."""
    stack_args = [arg for key, column in values.items() for arg in (F.lit(key), column)]
    return F.stack(F.lit(len(values)), *stack_args).alias(name_col, value_col)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimiser cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def array_argmax(values: Column) -> Column:
    """Return the one-based index of the largest element, taking the first on ties."""
    return F.array_position(values, F.array_max(values)).cast("int")


def all_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    non_finite_checks = [
        F.array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return (
        non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2]
    ).eqNullSafe(False)


def unit_vector(vector: Column) -> Column:
    """L2-normalise the vector in double precision. A zero vector stays zero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda sum_squares: bind_once(
            F.when(sum_squares > 0, F.sqrt(sum_squares)).otherwise(1.0),
            lambda norm: F.transform(vector, lambda x: x / norm),
        ),
    )
