"""Properties of the physical plans that keep the jobs balanced on large and skewed data."""

import re
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyguard.operators.joins import BROADCAST_MAX_BYTES, FEW_ROWS, broadcast_if_small
from tallyguard.operators.ordered import with_previous_row
from tallyguard.plans.gold import build_account_profiles, with_profile
from tallyguard.plans.silver import merge_into_silver
from tallyguard.queries import layers, risk, signals, streams
from tallyguard.queries.bank import Bank
from tallyguard.runtime.tuning import temporary_defaults, tune_session
from tallyguard.sources.feeds import BANK_DETAILS, TRANSACTIONS
from tallyguard.sources.tables import KeyedTable, to_sql_identifier
from tallyguard.streaming import live_tables
from tallyguard.streaming.jobs import (
    STREAM_SETTINGS,
    append_new_keys,
    append_and_read_slice,
)
from tests.support import make_dataframe, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}
NUM_ROWS = 3_000_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_task_row_fraction(df):
    """Return the fraction of all rows processed by the largest task in the final stage."""
    partition_sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size for _, size, _ in partition_sizes) / NUM_ROWS


def count_scanned_rows(df):
    """Return the number of rows Spark scans from Parquet files to compute ``df``."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_read_and_shuffled_rows(spark, action):
    """Run ``action`` and return its input and shuffle write record counts."""
    spark_context = spark.sparkContext._jsc.sc()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    action()
    spark_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, spark_context.dagScheduler().nextStageId())
    stages = [
        spark_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(s.inputRecords() for s in stages), sum(
        s.shuffleWriteRecords() for s in stages
    )


def make_raw_transactions(spark, start_id, end_id, day):
    """Build synthetic transactions with consecutive IDs, landed on the given day of January."""
    column_exprs = [f"string(id) AS {name}" for name in TRANSACTIONS.columns]
    return spark.range(start_id, end_id).selectExpr(
        *column_exprs, f"timestamp_ntz'2024-01-{day}' AS landed_at"
    )


@pytest.fixture
def skewed(spark):
    """Yield skewed transactions in which one account holds a third of the rows."""
    with settings(spark, NO_BROADCAST_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "hex(xxhash64(id)) AS transaction_id",
            "cast(if(id % 3 = 0, 0, id % 9973) AS string) AS account_id",
            "id % 1000 / 4 AS amount",
        )


def test_profile_join_splits_skewed_key_across_tasks(skewed):
    assert (
        max_task_row_fraction(with_profile(skewed, build_account_profiles(skewed)))
        < 0.15
    )


def test_with_previous_row_splits_skewed_key_across_tasks(skewed):
    assert (
        max_task_row_fraction(
            with_previous_row(skewed, "account_id", ["transaction_id"], ["amount"])
        )
        < 0.2
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, extracts):
    plan = get_executed_plan(layers.account_amount_profile(spark, extracts["small"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_unused_description_column_is_pruned(spark, extracts):
    assert "description" not in get_executed_plan(
        layers.gold_fact(spark, extracts["small"])
    )


def test_batch_scans_only_recent_log_rows(lake):
    for batch_id, month in enumerate([1, 2, 3]):
        batch_df = make_dataframe(
            lake.spark, key=["k"] * 100, time=[datetime(2024, month, 1)] * 100
        )
        log_slice = append_and_read_slice(
            lake.live("log"), batch_df, batch_id, "key", "time", reach=3600
        )
    assert count_scanned_rows(log_slice.rows) == 100


def test_incremental_merge_does_not_scan_older_rows(lake):
    def clients(day):
        columns = dict.fromkeys(BANK_DETAILS.columns, ["K1", "K2"])
        return make_dataframe(
            lake.spark, **columns, landed_at=[datetime(2024, 1, day)] * 2
        )

    merge_into_silver(lake, BANK_DETAILS, clients(day=1))
    with patch.object(KeyedTable, "upsert") as mock_upsert:
        for day in (1, 2):
            merge_into_silver(lake, BANK_DETAILS, clients(day))
    assert [
        count_scanned_rows(call.args[0]) for call in mock_upsert.call_args_list
    ] == [2, 0]


@pytest.mark.parametrize(
    "query",
    [
        risk.rule_hits,
        risk.rule_backtest,
        layers.risk_at_transaction_date,
        signals.transactions_after_failed_logins,
    ],
)
def test_rule_and_time_range_matching_uses_equi_joins(spark, extracts, query):
    with settings(spark, NO_BROADCAST_CONF), patch(
        "tallyguard.operators.joins.FEW_ROWS", 0
    ):
        plan = get_executed_plan(query(spark, extracts["small"]))
    assert not re.search("Cartesian|Broadcast|Python", plan)


@pytest.mark.parametrize(
    ("rows", "width", "is_broadcast"),
    [
        (0, 1, True),
        (FEW_ROWS, 1, True),
        (FEW_ROWS + 1, 1, False),
        (4, BROADCAST_MAX_BYTES // 4, False),
    ],
)
def test_table_is_broadcast_only_within_row_and_byte_limits(
    spark, rows, width, is_broadcast
):
    lookup_df = spark.range(rows).selectExpr(
        "id", f"repeat(string(id % 10), {width}) AS text"
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            spark.range(9).join(broadcast_if_small(lookup_df), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_small_batch_does_not_shuffle_large_history(lake):
    history_df = make_raw_transactions(lake.spark, 0, 20_000, 2)
    batch_df = make_raw_transactions(lake.spark, -5, 5, 1)
    alerts = lake.live("alerts")
    alerts.append(history_df, batch=0)
    merge_into_silver(lake, TRANSACTIONS, history_df)
    for action in (
        lambda: append_new_keys(alerts, batch_df, ["transaction_id"], 1),
        lambda: merge_into_silver(lake, TRANSACTIONS, batch_df),
    ):
        with settings(lake.spark, NO_BROADCAST_CONF):
            assert count_read_and_shuffled_rows(lake.spark, action)[1] < 200
    assert alerts.read().count() == lake.silver(TRANSACTIONS).read().count() == 20_005


def test_correction_batch_reads_only_affected_ledger_days(lake):
    feed = lake.live("feed")
    feed.append(make_raw_transactions(lake.spark, 0, 20_000, 1))
    job = live_tables.profile_job(lake, feed.stream())
    job.catch_up()
    for day in (2, 3):
        feed.append(make_raw_transactions(lake.spark, -10, 0, day))
        assert max(count_read_and_shuffled_rows(lake.spark, job.catch_up)) < 200


def test_deduplication_state_stores_hashes_instead_of_strings(lake):
    feed = lake.live("feed")
    feed.append(make_raw_transactions(lake.spark, 0, 10, 1))
    job = live_tables.deduplication_job(lake, feed.stream(), TRANSACTIONS)
    job.catch_up()
    with temporary_defaults(lake.spark, STREAM_SETTINGS):
        state_df = lake.spark.read.format("statestore").load(
            job.output.checkpoint(job.reads)
        )
        assert "string" not in state_df.schema.simpleString() and state_df.count() == 10


def test_month_filter_prunes_gold_partitions(lake, extracts):
    gold_df = lake.gold().overwrite(Bank(lake.spark, extracts["small"]).gold())
    by_path_df = lake.spark.sql(f"SELECT * FROM {to_sql_identifier(lake.gold().path)}")
    march_df = by_path_df.filter("txn_month = '2024-03'")
    assert (
        count_scanned_rows(march_df)
        == gold_df.filter("month(txn_date) = 3").count()
        > 0
    )


def test_queries_do_not_modify_session_config(spark, extracts):
    session = spark.newSession()
    original_conf = session.conf.getAll
    for query in (layers.gold_transactions, streams.stream_failed_logins):
        query(session, extracts["small"]).collect()
    assert session.conf.getAll == original_conf


def test_tune_session_preserves_explicit_settings(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(overridden_key, "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tune_session(session)
    assert session.conf.get(overridden_key) == "7"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1m"


def test_tune_session_keeps_sort_merge_joins_when_cluster_memory_per_core_is_unknown(
    spark,
):
    session = spark.newSession()
    with patch("tallyguard.runtime.tuning.is_local", return_value=False):
        tune_session(session)
    assert (
        session.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold")
        == "0"
    )
