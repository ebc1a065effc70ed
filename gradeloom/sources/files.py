"""File and directory utilities for any Hadoop-compatible file system."""

import json
import math
import os
import time
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import accumulate
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import Row, SparkSession

from gradeloom.execution import get_shared_dir

STRIPE_BYTES = 128 << 20

_MOUNTED_SCHEME = "file"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 20


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _concatenate_in_tasks(spark: SparkSession, sources: list[str], target: str) -> None:
    """Concatenate files on a shared mount, with each task writing one stripe of a new file in place.

    Stripes are page-aligned, so write caches on different nodes cannot overwrite each other's data.
    Task retries are idempotent.
    """
    *offsets, total_size = 0, *accumulate(map(os.path.getsize, sources))
    with open(target, "xb") as output:
        output.truncate(total_size)

    def write_stripe(stripe: Row) -> None:
        position = stripe.id
        end = min(stripe.id + STRIPE_BYTES, total_size)
        with open(target, "r+b") as output:
            output.seek(position)
            while position < end:
                source_index = bisect_right(offsets, position) - 1
                with open(sources[source_index], "rb") as part:
                    part.seek(position - offsets[source_index])
                    chunk = part.read(min(_COPY_BUFFER_BYTES, end - position))
                if not chunk:
                    raise EOFError(f"{sources[source_index]} is shorter than it was.")
                position += output.write(chunk)

    spark.range(
        0, total_size, STRIPE_BYTES, max(1, math.ceil(total_size / STRIPE_BYTES))
    ).foreach(write_stripe)


def _concatenate(spark: SparkSession, sources: list, target) -> None:
    """Concatenate files with Spark tasks on a shared mount, or with native concat (e.g. on HDFS).

    Falls back to a streaming copy if the file system supports neither.
    """
    hadoop = spark._jvm.org.apache.hadoop
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == _MOUNTED_SCHEME:
        local_target, *local_sources = (
            fs.makeQualified(path).toUri().getPath() for path in (target, *sources)
        )
        _concatenate_in_tasks(spark, local_sources, local_target)
        return
    if is_instance_of(spark.sparkContext._gateway, fs, hadoop.fs.ChecksumFileSystem):
        fs = fs.getRawFileSystem()
    with closing(fs.create(target, False)) as output:
        if not fs.hasPathCapability(target, _CONCAT_CAPABILITY):
            for source in sources:
                with closing(fs.open(source)) as part:
                    hadoop.io.IOUtils.copyBytes(part, output, _COPY_BUFFER_BYTES)
            return
    source_array = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(sources))
    for index, source in enumerate(sources):
        source_array[index] = source
    fs.concat(target, source_array)


def merge_part_files(spark: SparkSession, folder: str, header: str, path: str) -> None:
    """Merge ``header`` and the part files just written to a scratch directory into a single file.

    The file is published atomically. Any existing file is backed up next to it as ``*.replaced-*``.
    """
    fs, target = _resolve_path(spark, path)
    target = fs.makeQualified(target)
    if fs.isDirectory(target):
        raise IsADirectoryError(path)
    parts = [name for name in list_names(spark, folder) if name.startswith("part-")]
    names = [
        "joined",
        "header",
        *sorted(parts, key=lambda name: int(name.split("-")[1])),
    ]
    merged_path, *sources = (
        _resolve_path(spark, f"{folder}/{name}")[1] for name in names
    )
    with closing(fs.create(sources[0], False)) as stream:
        stream.write(header.encode())
    _concatenate(spark, sources, merged_path)
    fs.mkdirs(target.getParent())
    _, backup_path = _resolve_path(spark, f"{path}.replaced-{time.time_ns()}")
    is_target_available = not fs.exists(target) or fs.rename(target, backup_path)
    if not is_target_available or not fs.rename(merged_path, target):
        raise OSError(f"Could not put a file at {path}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new temporary directory under ``parent`` or the shared directory, deleted on exit."""
    parent = parent or f"{get_shared_dir(spark)}/gradeloom"
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
