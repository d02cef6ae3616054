"""Test that jobs that build or count the medallion layers keep rows per task bounded."""

import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyguard.plans.silver import rebuild_silver_table
from tallyguard.queries.bank import Bank
from tallyguard.queries.catalog import discover_queries, build_reference_sql
from tallyguard.sources.feeds import TRANSACTIONS
from tests.support import assert_same_rows, list_parquet_files, run_duckdb_sql, settings
from tests.test_scale import (
    count_read_and_shuffled_rows,
    make_raw_transactions,
    get_executed_plan,
)
from tests.test_task_sizes import UNTUNED_CONF

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, UNTUNED_CONF), patch(
        "tallyguard.runtime.tuning.TASK_ROWS", TASK_ROWS
    ):
        yield


@pytest.fixture
def run(lake, extracts):
    """Yield a function that runs a named query in the test lakehouse and returns an Arrow table."""
    original_lakehouse = Bank.lakehouse
    with patch.object(
        Bank, "lakehouse", lambda bank, root=None: original_lakehouse(bank, lake.root)
    ):
        yield lambda name: discover_queries()[name](
            lake.spark, extracts["small"]
        ).toArrow()


def max_rows_per_task(files):
    """Return the maximum rows written by one task, identifying tasks by Parquet part number."""
    rows_per_task = Counter()
    for file in map(str, files):
        rows_per_task[re.search(r"/part-(\d+)", file)[1]] += pq.read_metadata(
            file
        ).num_rows
    return max(rows_per_task.values())


def assert_silver_was_built_in_small_tasks(lake):
    assert (
        max_rows_per_task(list_parquet_files(lake.silver(TRANSACTIONS).path))
        < 2 * TASK_ROWS
    )


@pytest.mark.parametrize("hot", ["'repeated'", "NULL"])
def test_hot_key_is_partially_deduplicated_before_shuffle(lake, hot):
    key_expr = (
        f"if(int(transaction_id) < 1000, transaction_id, {hot}) AS transaction_id"
    )
    skewed_df = make_raw_transactions(lake.spark, 0, 6000, 1).selectExpr(
        key_expr, "* EXCEPT (transaction_id)"
    )
    lake.bronze(TRANSACTIONS).append(skewed_df)
    assert (
        count_read_and_shuffled_rows(
            lake.spark, lambda: rebuild_silver_table(lake, TRANSACTIONS)
        )[1]
        < 2500
    )
    assert_silver_was_built_in_small_tasks(lake)
    account_ids = [
        int(row.account_id) for row in lake.silver(TRANSACTIONS).read().collect()
    ]
    assert sorted(account_ids) == [*range(1000), 5999]


def test_resumed_job_builds_silver_in_small_tasks(lake, run):
    resumed = [
        row for row in run("medallion_resume").to_pylist() if row["attempt"] == 2
    ]
    assert [row["status"] for row in resumed] == ["succeeded"] * 3
    assert_silver_was_built_in_small_tasks(lake)


def test_backlog_and_ingested_rows_are_combined_in_small_tasks(lake, run):
    gold_ids = run("medallion_run")["transaction_id"].to_pylist()
    bronze_ids = (
        lake.bronze(TRANSACTIONS).read().toArrow()["transaction_id"].to_pylist()
    )
    assert len(gold_ids) == len(set(gold_ids)) and set(bronze_ids) < set(gold_ids)
    assert_silver_was_built_in_small_tasks(lake)


def test_delivery_counts_avoid_partition_coalescing(spark, extracts, grown):
    deliveries_df = discover_queries()["sql_by_path"](spark, extracts["odd"])
    exchanges = [
        line
        for line in get_executed_plan(deliveries_df).splitlines()
        if "Exchange" in line
    ]
    assert ["REPARTITION_BY_NUM" in line for line in exchanges] == [True] * 3
    expected_sql = """
        SELECT transaction_id, count(*) AS deliveries,
            min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
        FROM raw_transactions GROUP BY transaction_id"""
    expected = run_duckdb_sql(grown, expected_sql)
    assert_same_rows(deliveries_df.toArrow().select(expected.column_names), expected)


def test_gold_built_directly_from_raw_rows_cleans_them_in_small_tasks(spark, extracts):
    gold_df = Bank(spark, extracts["small"]).gold()
    cleaned_files = [file for file in gold_df.inputFiles() if "/rows/part-" in file]
    assert max_rows_per_task(cleaned_files) < 2 * TASK_ROWS
    assert_same_rows(
        gold_df.toArrow(),
        run_duckdb_sql(extracts["small"], build_reference_sql("gold_transactions")),
    )


def test_gold_matches_reference_when_silver_is_built_in_small_tasks(
    lake, run, extracts
):
    name = "gold_transactions"
    assert_same_rows(
        run(name), run_duckdb_sql(extracts["small"], build_reference_sql(name))
    )
    assert_silver_was_built_in_small_tasks(lake)


def test_key_counts_avoid_partition_coalescing(spark, extracts):
    counts_df = discover_queries()["layer_row_counts"](spark, extracts["odd"])
    exchanges = re.findall(
        r"Exchange hashpartitioning\(key.*REPARTITION_BY_NUM",
        get_executed_plan(counts_df),
    )
    assert len(exchanges) >= 3
    assert_same_rows(
        counts_df.toArrow(),
        run_duckdb_sql(extracts["odd"], build_reference_sql("layer_row_counts")),
    )


def test_layers_built_in_small_tasks_reconcile(lake, run, extracts):
    name = "daily_reconciliation"
    assert_same_rows(
        run(name), run_duckdb_sql(extracts["small"], build_reference_sql(name))
    )
    assert_silver_was_built_in_small_tasks(lake)
