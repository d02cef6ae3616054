"""Test that reports expressible in SQL return the same rows as their reference SQL."""

import pytest

from tallyguard.llm import plain_sql, queries
from tests.llm.support import get_sample_folder
from tests.support import assert_same_rows, run_duckdb_sql

REFERENCE_SQL_BY_QUERY = {
    queries.near_duplicates: plain_sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: plain_sql.BENCHMARK_OVERLAP_SQL,
    queries.archive_round_trip: plain_sql.ARCHIVE_ROUND_TRIP_SQL,
}


@pytest.mark.parametrize("report", REFERENCE_SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, report):
    folder = get_sample_folder()
    assert_same_rows(
        report(spark, folder).toArrow(),
        run_duckdb_sql(folder, REFERENCE_SQL_BY_QUERY[report]),
    )
