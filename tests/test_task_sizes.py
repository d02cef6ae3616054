"""Steps that buffer rows in memory get a bounded row count per task, regardless of session config."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyguard.plans.gold import build_gold_rows
from tallyguard.queries import layers, signals
from tallyguard.queries.bank import Bank
from tallyguard.queries.catalog import build_reference_sql
from tests.support import assert_same_rows, run_duckdb_sql, settings
from tests.test_scale import get_executed_plan

TASK_ROWS = 100
UNTUNED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    task_rows_patch = patch(
        "tallyguard.runtime.tuning.TASK_ROWS", TASK_ROWS, create=True
    )
    with settings(spark, UNTUNED_CONF), task_rows_patch:
        yield


def test_trailing_window_partitions_are_not_coalesced_by_aqe(spark, extracts):
    velocity_df = signals.transaction_velocity(spark, extracts["odd"])
    (exchange,) = [
        line
        for line in get_executed_plan(velocity_df).splitlines()
        if "partitioning(_key_hash" in line
    ]
    assert "REPARTITION_BY_NUM" in exchange
    assert_same_rows(
        velocity_df.toArrow(),
        run_duckdb_sql(extracts["odd"], build_reference_sql("transaction_velocity")),
    )


@pytest.mark.parametrize("hot", ["'settlement'", "NULL"])
def test_gold_rows_for_skewed_account_are_spread_across_partitions(
    spark, extracts, hot
):
    transactions_df = spark.range(30 * TASK_ROWS).selectExpr(
        "string(id) AS transaction_id",
        f"if(id % 2 = 0, {hot}, string(id % 997)) AS account_id",
        "date'2024-01-01' AS txn_date",
        "double(id % 100) AS amount",
        "'transfer' AS txn_type",
    )
    gold_df = build_gold_rows(
        transactions_df, Bank(spark, extracts["odd"]).account_details()
    )
    rows = gold_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(rows) == rows.transaction_id.nunique() == 30 * TASK_ROWS
    assert rows.task.value_counts().max() < 3 * TASK_ROWS


def test_gold_matches_reference_when_accounts_are_split_across_partitions(
    spark, extracts
):
    rows = layers.gold_transactions(spark, extracts["odd"]).toArrow()
    assert_same_rows(
        rows, run_duckdb_sql(extracts["odd"], build_reference_sql("gold_transactions"))
    )
