"""Test helpers for building DataFrames, running reference SQL and comparing unordered rows."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyguard.queries.catalog import build_reference_sql


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping naive timestamps as TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_dataframe(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a multi-partition DataFrame from the given columns."""
    return from_arrow(spark, pa.table(columns)).repartition(3)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def list_parquet_files(folder: str) -> set[Path]:
    """List the Parquet files under a folder recursively. Rewritten files get new names."""
    return set(Path(folder).rglob("*.parquet"))


def run_duckdb_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table of the extract registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def table(folder: str, name: str) -> pd.DataFrame:
    """Run the named reference query on an extract, for brute-force checks in pandas."""
    return run_duckdb_sql(folder, build_reference_sql(name)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicates.

    Row order is ignored, and floating-point values are compared with a small tolerance.
    """
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return mine == theirs
