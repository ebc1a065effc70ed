"""Test that large sums are aggregated on the executors without accumulating shuffle files."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from gradeloom.operators.blocks import sum_over_blocks


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the total bytes of the arrays that each job collects to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        parts = original_collect(rdd)
        sizes.append(sum(array.nbytes for part in parts for array in part.values()))
        return parts

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def test_large_sum_is_collected_to_driver_only_once(spark, collected_bytes):
    point = np.arange(1_200_000.0).reshape(-1, 3)

    def compute_partial_sums(factor, state):
        yield "scaled", factor * state["point"]
        if factor % 2:
            yield "odd", np.array([factor])

    blocks = spark.sparkContext.parallelize(range(5), 7)
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.toString()) for folder in disk_manager.localDirs()]
    old_files = {
        file for folder in local_dirs for file in folder.rglob("shuffle_*.data")
    }
    for _ in range(3):
        totals = sum_over_blocks(blocks, {"point": point}, compute_partial_sums)
        assert np.array_equal(totals["scaled"], 10 * point) and totals[
            "odd"
        ].tolist() == [4]
    assert collected_bytes == [point.nbytes + 8] * 3
    new_files = {
        file for folder in local_dirs for file in folder.rglob("shuffle_*.data")
    } - old_files
    assert len(new_files) <= blocks.getNumPartitions()
