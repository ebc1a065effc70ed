"""Checkpointing, size-limited collection and task sizing utilities shared by all operators."""

import math
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from itertools import cycle
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 100_000
WIDE_MODEL_BYTES = 4 << 20
_MIN_TASK_ROWS = 10_000
_WIDE_MODEL_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, and use it for checkpoints if none is set yet.

    Prefers ``spark.checkpoint.dir``, then the current checkpoint directory, then a subdirectory of
    the warehouse. The warehouse fallback raises an error if it is a local path on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        shared_dir = (
            spark.conf.get("spark.sql.warehouse.dir", "file:").rstrip("/")
            + "/checkpoints"
        )
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_size(
    rows: DataFrame, size: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the row count, or the sum of ``size``, in the same pass.

    The metric is observed in the job's final stage, where Spark counts a retried task only once.
    """
    observed_df = rows.observe("measure", F.sum(F.lit(1) if size is None else size))
    materialized_df = materialize(observed_df)
    # In Spark 4.1, an Observation object leaves the session unable to serialize MLlib classifiers.
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    return materialized_df, metrics.apply("measure").get(0) or 0


class IterationCheckpoint:
    """A DataFrame stored in the shared directory and replaced on each loop iteration.

    Regular checkpoints would accumulate, and would retain a size estimate that every join
    multiplies until query planning stalls. This alternates between two Parquet directories instead.
    """

    def __init__(self, initial_df: DataFrame):
        base_dir = f"{get_shared_dir(initial_df.sparkSession)}/gradeloom/loop-{uuid.uuid4().hex}"
        self._paths = cycle([f"{base_dir}/even", f"{base_dir}/odd"])
        self.replace(initial_df)

    def replace(self, rows: DataFrame) -> None:
        """Checkpoint ``rows``, which may depend on the current checkpoint but not on older ones."""
        path = next(self._paths)
        # Rows may be large, so use small row groups to limit how many are read at a time.
        rows.write.option("parquet.block.row.count.limit", 2).parquet(path, "overwrite")
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_summary(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = summary_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {summary_df.columns}.")
    return rows


def collect_distinct_values(rows: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct values of a low-cardinality column, such as models or tags."""
    return sorted(value for (value,) in collect_summary(rows.select(column).distinct()))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimiser."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_num_tasks(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that gives each task at most ``max_per_task`` work units.

    Within that limit, use as many cores as can each get at least ``min_per_task`` units.
    """
    preferred_tasks = min(
        spark.sparkContext.defaultParallelism, work_units // min_per_task
    )
    return max(1, preferred_tasks, math.ceil(work_units / max_per_task))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition scanned or materialized rows across all cores before compute-heavy work.

    A large DataFrame already has enough partitions and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > 2 * num_cores
        else rows.repartition(num_cores, "id")
    )


def materialize_repartitioned(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, repartitioning if Spark produced too few partitions."""
    materialized_df, row_count = materialize_with_size(rows)
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    if num_tasks > 3 and num_tasks > 3 * materialized_df.rdd.getNumPartitions():
        return materialize(materialized_df.repartition(num_tasks, "id"))
    return materialized_df


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run independent steps concurrently in driver threads to improve cluster utilisation."""
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def driver_memory_lock(model_bytes: int) -> AbstractContextManager:
    """Return a shared lock for wide models, or a no-op context manager otherwise.

    Wide models are fitted one at a time because each fit holds several copies in driver memory.
    """
    return _WIDE_MODEL_LOCK if model_bytes > WIDE_MODEL_BYTES else nullcontext()
