"""Test that tasks build term matrices in blocks of bounded size."""

import numpy as np
import pyarrow as pa
import pytest

from gradeloom.operators import blocks


def test_rows_are_rebatched_by_size():
    batches = [
        pa.record_batch({"size": sizes}) for sizes in ([1, 2], [1, 9, 2, 2, 1], [1])
    ]
    tables = blocks.rebatch_by_size(batches, lambda batch: batch["size"].to_numpy(), 4)
    assert [table["size"].to_pylist() for table in tables] == [
        [1, 2, 1],
        [9],
        [2, 2],
        [1, 1],
    ]
