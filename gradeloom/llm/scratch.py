"""Temporary tables in shared storage for large intermediate results."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources import files


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Parquet is much smaller than a checkpoint. The tables survive executor loss and are deleted
    when the context exits.
    """
    # Spark only cleans up a completed write's shuffle files after a JVM garbage collection.
    run_jvm_gc = spark.sparkContext._jvm.System.gc
    with files.scratch_folder(spark) as scratch_dir:

        def write_scratch_table(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path, compression="zstd")
            run_jvm_gc()
            return spark.read.schema(df.schema).parquet(path)

        yield write_scratch_table
    run_jvm_gc()
