"""Test that the driver keeps no in-memory copy of a high-dimensional model during Spark jobs."""

import tracemalloc

import numpy as np
import pytest

from gradeloom.operators import blocks


@pytest.fixture
def held_bytes():
    """Yield a function that returns the bytes allocated during the test and not yet freed."""
    tracemalloc.start()
    yield lambda: tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()


def test_large_sum_is_not_retained_in_driver_memory(spark, held_bytes):
    def compute_partial_sums(factor, _):
        yield "total", factor * np.arange(1_500_000.0).reshape(3, -1).T

    factors = spark.sparkContext.parallelize(range(4), 4)
    total = blocks.sum_over_blocks(factors, {}, compute_partial_sums, 12_000_000)[
        "total"
    ]
    assert held_bytes() < total.nbytes / 4
    assert np.array_equal(total, 6 * np.arange(1_500_000.0).reshape(3, -1).T)
