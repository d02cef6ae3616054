"""Shared fixtures for the Spark session and test extracts."""

import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyguard.queries.catalog import discover_queries, build_reference_sql
from tallyguard.runtime.session import create_session
from tallyguard.sources.feeds import SOURCES
from tallyguard.sources.lakehouse import Lakehouse
from tests.extracts import generate_edge_case_tables, write_extract
from tests.support import run_duckdb_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Cost tests look up every stage they ran, and Spark retains only 1,000 by default.
        "spark.ui.retainedStages": "100000",
        # Results must not depend on the time zone. This one has a DST transition in the test data.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the input directories: two with sample data, one with edge cases and one with no rows."""
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "medium": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_extract(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def result(
    spark: SparkSession, extracts: dict[str, str]
) -> Callable[[str, str], pa.Table]:
    """Return a function that runs a query on an extract and caches the result across tests."""
    return cache(
        lambda query_name, extract_name: discover_queries()[query_name](
            spark, extracts[extract_name]
        ).toArrow()
    )


@pytest.fixture(scope="session")
def grown(extracts: dict[str, str], tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case raw tables with their pending landing files appended using plain SQL."""
    tables = {}
    for source in SOURCES:
        fields = ", ".join(
            f"fields[list_position(names, '{name}')]" for name in source.columns
        )
        query = f"""
            SELECT * FROM {source.raw_table} UNION ALL SELECT {fields}, landed_at
            FROM ({build_reference_sql("landed_records")}) WHERE src = '{source.name}'"""
        records = run_duckdb_sql(extracts["odd"], query).to_pylist()
        tables[source.raw_table] = [tuple(record.values()) for record in records]
    return write_extract(tmp_path_factory.mktemp("grown"), **tables)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))
