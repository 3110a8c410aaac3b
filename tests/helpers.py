"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from loadbay.storage import Location


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset in which NaN values compare equal."""
    if isinstance(rows, DataFrame):
        rows = zip(*(values.to_pylist() for values in rows.toArrow().columns))

    def normalize_nan(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return Counter(tuple(map(normalize_nan, row)) for row in rows)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over views of the tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)


def write_bucket(root: Path, files: dict[str, str | bytes]) -> Path:
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return root


def make_fake_remote_location(local_dir: Path) -> Location:
    """Wrap a local directory in a Location that the library treats as remote storage."""
    filesystem = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    return Location(local_dir.as_uri(), filesystem, str(local_dir).lstrip("/"))


def list_file_keys(root: Path) -> list[str]:
    """List all file keys under ``root``, excluding the .crc checksums Hadoop writes on local disk."""
    files = (
        path for path in root.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return sorted(str(path.relative_to(root)) for path in files)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
