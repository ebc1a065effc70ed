"""Test file reads and output durability across failures and reruns."""

import csv
import json

import pytest
from pyspark.errors import PySparkException

from gradeloom.execution import collect_summary, create_local_df
from gradeloom.reporting import MAX_INLINE_ROWS, JobRun, read_report
from gradeloom.sources.tables import read_table
from gradeloom.sources.versions import VersionedTable
from tests.sample_data import write_tables
from tests.support import load


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    rows = [("", 1), ("007", 2), ("a/b=c", 3)]
    table.write(
        create_local_df(spark, rows, "split string, id bigint"), ["split"], note="first"
    )
    with pytest.raises(PySparkException):
        table.write(
            spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) AS id")
        )
    assert sorted(table.read().collect()) == rows and table.latest().details == {
        "note": "first"
    }
    table.write(table.read().limit(0), ["split"])
    assert table.read().isEmpty() and [
        version.number for version in table.history()
    ] == [2, 1]


def test_report_table_over_inline_limit_is_stored_in_full(spark, tmp_path):
    df = spark.range(MAX_INLINE_ROWS + 1)
    with pytest.raises(ValueError), JobRun(spark, "job", str(tmp_path)) as run:
        run.report(long=df)
        collect_summary(df, MAX_INLINE_ROWS)
    report = read_report(spark, str(tmp_path), "job")
    assert spark.read.parquet(report["long"]["stored_at"]).count() == df.count()
    assert "at most" in report["failed"]
