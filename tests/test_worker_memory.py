"""Test that text model and stacking tasks use little memory and workers release it afterwards."""

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gradeloom.execution import materialize_repartitioned
from gradeloom.operators import blocks, stacking


@pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="Needs glibc and /proc.")
def test_worker_releases_memory_after_building_blocks(spark, monkeypatch):
    df = spark.range(1)
    tasks = []
    retained_arrays = []
    rss_samples = []

    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def fragment_heap(_):
        # Retain a few arrays so the allocator cannot trim the heap automatically.
        scratch = [np.ones(8_000) for _ in range(2_000)]
        retained_arrays.extend(scratch[49::50])
        rss_samples.append(get_rss_mb())
        yield len(scratch)

    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, task, __: tasks.append(task) or df
    )
    blocks.map_batches(df, fragment_heap)
    assert len(list(tasks[0](iter([])))) == 1 and get_rss_mb() < rss_samples[0] - 90


def test_each_stacking_partition_contains_only_one_alpha(spark):
    df = spark.range(300).selectExpr(
        "id",
        "'oof' AS half",
        "int(1 + id % 5) AS label",
        "array(id % 5 + sin(id)) AS features",
    )
    stacks_df = materialize_repartitioned(
        stacking.fit_repeated_stack(df, stacking.ALPHAS)
    )
    partition_alphas = (
        stacks_df.selectExpr("spark_partition_id() AS task", "alpha")
        .distinct()
        .collect()
    )
    assert len({row.task for row in partition_alphas}) == len(partition_alphas)
    assert dict(stacks_df.groupBy("alpha").count().collect()) == dict.fromkeys(
        stacking.ALPHAS, 300
    )
