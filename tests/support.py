"""Test helpers for reading tables and comparing results."""

import math
import shutil
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gradeloom.sources.tables import SCHEMAS
from gradeloom.sources.versions import VersionedTable


def load(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str, value: str | None = None) -> dict:
    """Collect rows, or just the ``value`` column, into a dict. Keys must be unique."""
    records = collect_records(df)
    by_key = {itemgetter(*keys)(row): row[value] if value else row for row in records}
    assert len(by_key) == len(records), f"repeated {keys}"
    return by_key


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = f"{path}/*" if path.is_dir() else str(path)
                connection.read_parquet(files).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _values_match(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float | list)])

    actual_rows = sorted(
        (tuple(row.values()) for row in collect_records(actual_df)), key=sort_key
    )
    assert len(actual_rows) == len(expected)
    for row, expected_row in zip(actual_rows, sorted(expected, key=sort_key)):
        assert _values_match(
            list(row), list(expected_row)
        ), f"{row} is not {expected_row}"


def read_csv_lines(folder: str) -> list[str]:
    """Read CSV part files in filename order and return one header followed by all data lines."""
    parts = [
        part.read_text().splitlines() for part in sorted(Path(folder).glob("*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def copy_live_folders(table: VersionedTable, target_dir: Path) -> VersionedTable:
    """Copy only the table's live folders, simulating expiry of all the others."""
    for path in map(Path, table.live_folders()):
        shutil.copytree(path, target_dir / path.name)
    return VersionedTable(table.spark, str(target_dir))
