"""Job output locations and run reports."""

import logging
import time
import uuid
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from gradeloom.execution import run_in_parallel, get_shared_dir
from gradeloom.sources import files
from gradeloom.sources.versions import VersionedTable

logger = logging.getLogger("gradeloom")

MAX_INLINE_ROWS = 1_000
_MAX_LOGGED_CHARACTERS = 4_000


class JobRun:
    """Context manager for a single job run. Saves the report on exit, even on failure.

    Outputs are written to ``output_dir``, which defaults to a new directory under the cluster's
    shared directory. Rerun a job with the same ``output_dir`` to resume it or replace its outputs.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = (
            output_dir or f"{get_shared_dir(spark)}/gradeloom/{job}-{uuid.uuid4().hex}"
        )
        self._sections: dict[str, Any] = {}

    def __enter__(self) -> Self:
        logger.info("%s writes to %s", self.job, self.folder)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self._sections["failed"] = str(exc_value)
        if self._sections:
            path = self.path(f"reports/{self.job}/{time.time_ns()}.json")
            files.write_json(self.spark, path, self._sections)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the run's output directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return the run's versioned output table with the given name."""
        return VersionedTable(self.spark, self.path(name), file_format)

    def report(self, **sections: Any) -> None:
        """Log values or DataFrames and add them to the run report.

        A DataFrame too large to inline is written in full to a table, and the report records its
        location.
        """
        tasks = (partial(self._render, name, value) for name, value in sections.items())
        for name, value in zip(sections, run_in_parallel(self.spark, tasks)):
            self._sections[name] = value
            logger.info("%s, %s: %.*s", self.job, name, _MAX_LOGGED_CHARACTERS, value)

    def _render(self, name: str, value: Any) -> Any:
        if not isinstance(value, DataFrame):
            return value
        rows = value.take(MAX_INLINE_ROWS + 1)
        if len(rows) <= MAX_INLINE_ROWS:
            return [row.asDict(recursive=True) for row in rows]
        table = self.table(f"report_tables/{self.job}/{name}")
        return {"stored_at": table.location(table.write(value))}


def read_report(spark: SparkSession, output_dir: str, job: str) -> dict[str, Any]:
    """Read the latest report for ``job`` from ``output_dir``."""
    report_dir = f"{output_dir}/reports/{job}"
    names = [
        name for name in files.list_names(spark, report_dir) if name.endswith(".json")
    ]
    if not names:
        raise FileNotFoundError(f"No report under {report_dir}")
    return files.read_json(spark, f"{report_dir}/{names[-1]}")
