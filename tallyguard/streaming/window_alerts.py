"""Streaming jobs that count events over time windows.

Counts only increase, so an alert is written as soon as it fires and updated when late rows raise
its count. The jobs never wait for a window to close.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.dates import HOUR, arrived_within, epoch_microsecond
from tallyguard.functions.once import with_pushdown_barrier
from tallyguard.operators.unions import union_all
from tallyguard.plans.silver import clean_records
from tallyguard.signals.customers import with_customer
from tallyguard.signals.frequency import BURST_SECONDS, find_bursts
from tallyguard.signals.logins import (
    FAILURE_LOOKBACK_SECONDS,
    MIN_FAILURES,
    find_transactions_after_failures,
    is_failure,
)
from tallyguard.sources.feeds import TRANSACTIONS
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming.jobs import StreamJob, append_and_read_slice

LOGIN_LATENESS = HOUR
FILE_LATENESS = 72 * HOUR

# The raw transaction columns that these jobs read.
TIMING_INPUTS = ("transaction_id", "account_id", "txn_date", "txn_time", "landed_at")


def failed_login_job(
    lake: Lakehouse, logins: DataFrame, allowed_lateness: int = LOGIN_LATENESS
) -> StreamJob:
    """Alert on days with too many failed logins received at most ``allowed_lateness`` seconds late.

    ``logins`` must arrive in ``received_at`` order. The watermark then evicts the state of past
    days without dropping any on-time rows.
    """
    alerts = lake.live_keyed(
        "failed_login_days", ["customer_id", "login_date"], "login_date"
    )
    dedup_key = ["attempt_id", "event_time"]
    daily_counts = (
        _get_on_time_failures(logins, allowed_lateness)
        .withColumn("event_time", F.timestamp_micros(epoch_microsecond("attempted_at")))
        .withWatermark("event_time", f"{allowed_lateness + 1} seconds")
        # Deduplicate per input partition first to limit skew from a heavily duplicated attempt.
        .withColumn("split", F.spark_partition_id())
        .dropDuplicates([*dedup_key, "split"])
        .dropDuplicates(dedup_key)
        .groupBy(
            "customer_id",
            F.to_date("attempted_at").alias("login_date"),
            F.window("event_time", "1 day"),
        )
        .agg(F.count("*").alias("failed_count"))
    )
    flagged_df = daily_counts.filter(F.col("failed_count") >= MIN_FAILURES).drop(
        "window"
    )
    return StreamJob(flagged_df, alerts, alerts.upsert)


def burst_job(
    lake: Lakehouse, raw_transactions: DataFrame, allowed_lateness: int = FILE_LATENESS
) -> StreamJob:
    """Alert on bursts (see `find_bursts`) of transactions at most ``allowed_lateness`` seconds late."""
    event_log = lake.live("transaction_times")
    alerts = lake.live_keyed(
        "frequency_bursts", ["account_id", "window_start"], "window_start"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_slice = append_and_read_slice(
            event_log, batch_df, batch_id, "account_id", "txn_ts", BURST_SECONDS
        )
        overlaps_batch = (F.col("window_end") > log_slice.first) & (
            F.col("window_start") <= log_slice.last
        )
        alerts.upsert(
            find_bursts(log_slice.touched(log_slice.rows)).filter(overlaps_batch),
            batch_id,
        )

    return StreamJob(
        _get_on_time_transactions(raw_transactions, allowed_lateness),
        alerts,
        write_batch,
    )


def takeover_job(
    lake: Lakehouse,
    raw_transactions: DataFrame,
    logins: DataFrame,
    account_owners: DataFrame,
    allowed_lateness: int = FILE_LATENESS,
) -> StreamJob:
    """Alert on transactions that follow repeated failed logins, regardless of which stream lags.

    A stream-stream join would pair each of a high-volume customer's transactions with each of their
    failures. Instead, both streams are appended to one event log, and counts are recomputed for the
    time range that each batch affects.
    """
    event_log = lake.live("customer_events")
    alert_key = ["transaction_id", "customer_id", "txn_ts"]
    alerts = lake.live_keyed("takeover_alerts", alert_key, dated_by="txn_ts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_slice = append_and_read_slice(
            event_log,
            batch_df,
            batch_id,
            "customer_id",
            "time",
            FAILURE_LOOKBACK_SECONDS,
        )
        logged_transactions = log_slice.rows.select(
            "transaction_id", "customer_id", F.col("time").alias("txn_ts")
        )
        logged_failures = log_slice.rows.select(
            "attempt_id", "customer_id", F.col("time").alias("attempted_at")
        )
        affected_df = logged_transactions.dropna().filter(
            F.col("txn_ts") >= log_slice.first
        )
        flagged_df = find_transactions_after_failures(
            affected_df, log_slice.touched(logged_failures.dropna().distinct())
        )
        alerts.upsert(flagged_df.drop("last_failed_at").distinct(), batch_id)

    transactions = with_customer(
        _get_on_time_transactions(raw_transactions, allowed_lateness), account_owners
    )
    events = union_all(
        [
            transactions.select(
                "customer_id", F.col("txn_ts").alias("time"), "transaction_id"
            ),
            _get_on_time_failures(logins, allowed_lateness).withColumnRenamed(
                "attempted_at", "time"
            ),
        ]
    )
    return StreamJob(events, alerts, write_batch)


def _get_on_time_transactions(
    raw_transactions: DataFrame, allowed_lateness: int
) -> DataFrame:
    return (
        clean_records(
            raw_transactions,
            TRANSACTIONS,
            ["transaction_id", "account_id", "txn_ts", "landed_at"],
        )
        .withColumn("txn_ts", with_pushdown_barrier("txn_ts"))
        .filter(arrived_within("txn_ts", "landed_at", allowed_lateness))
        .drop("landed_at")
        .dropna()
    )


def _get_on_time_failures(logins: DataFrame, allowed_lateness: int) -> DataFrame:
    on_time_df = logins.filter(
        is_failure() & arrived_within("attempted_at", "received_at", allowed_lateness)
    )
    return on_time_df.select("attempt_id", "customer_id", "attempted_at").dropna()
