"""Detect failed login patterns. The log contains duplicates; each ``attempt_id`` is counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.dates import HOUR
from tallyguard.functions.text import normalize_category
from tallyguard.operators.ordered import with_sums_before
from tallyguard.operators.trailing import filter_by_recent_event_count

MIN_FAILURES = 3
MIN_CUSTOMERS_PER_DEVICE = 3
FAILURE_LOOKBACK_SECONDS = HOUR


def is_failure() -> Column:
    """Return a predicate for failed login attempts. Timeouts do not count as failures."""
    return normalize_category("outcome") == "failed"


def is_success() -> Column:
    """Return a predicate for successful login attempts."""
    return normalize_category("outcome") == "success"


def get_failed_logins(logins: DataFrame) -> DataFrame:
    """Return deduplicated failed attempts with a non-null ID, customer and timestamp."""
    attempts = logins.filter(is_failure()).select(
        "attempt_id", "customer_id", "attempted_at"
    )
    return attempts.dropna().distinct()


def find_failed_login_days(
    logins: DataFrame, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Find calendar days on which a customer had at least ``min_failures`` failed logins."""
    return (
        get_failed_logins(logins)
        .groupBy("customer_id", F.to_date("attempted_at").alias("login_date"))
        .agg(
            F.count("*").alias("failed_count"),
            F.min("attempted_at").alias("first_failed_at"),
            F.max("attempted_at").alias("last_failed_at"),
        )
        .filter(F.col("failed_count") >= min_failures)
    )


def find_probing_devices(
    logins: DataFrame, min_customers: int = MIN_CUSTOMERS_PER_DEVICE
) -> DataFrame:
    """Find days when a device had failed logins for at least ``min_customers`` distinct customers."""
    attempts = (
        logins.filter((F.col("device_id") != "") & F.col("attempted_at").isNotNull())
        .withColumns({"login_date": F.to_date("attempted_at"), "failed": is_failure()})
        .select("attempt_id", "device_id", "login_date", "customer_id", "failed")
        .distinct()
    )
    failed_customer_id = F.when(F.col("failed"), F.col("customer_id"))
    return (
        attempts.groupBy("device_id", "login_date")
        .agg(
            F.count_distinct(failed_customer_id).alias("failed_customers"),
            F.count_if("failed").alias("failed_count"),
            F.count("*").alias("attempt_count"),
        )
        .filter(F.col("failed_customers") >= min_customers)
    )


def find_successes_after_failures(
    logins: DataFrame, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Find successful logins that follow at least ``min_failures`` consecutive failures.

    A customer's attempts are grouped into runs by their count of prior successes, with no time limit.
    """
    order_cols = ["attempted_at", "attempt_id"]
    attempts = (
        logins.dropna(subset=["customer_id", "attempted_at"])
        .filter(is_failure() | is_success())
        .select("customer_id", *order_cols, "device_id", is_success().alias("success"))
        .distinct()
    )
    success = F.col("success")
    runs = (
        with_sums_before(
            attempts, "customer_id", order_cols, {"run": success.cast("long")}
        )
        .groupBy(F.hash("customer_id", "run"), "customer_id", "run")
        .agg(
            F.max(F.when(success, F.struct(*order_cols, "device_id"))).alias("end"),
            F.count_if(~success).alias("failed_count"),
            F.min(F.when(~success, F.col("attempted_at"))).alias("first_failed_at"),
        )
    )
    return runs.filter(
        F.col("end").isNotNull() & (F.col("failed_count") >= min_failures)
    ).select(
        "end.attempt_id",
        "customer_id",
        "end.attempted_at",
        "end.device_id",
        "failed_count",
        "first_failed_at",
    )


def find_transactions_after_failures(
    transactions: DataFrame, failed_logins: DataFrame, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Find transactions whose customer had at least ``min_failures`` failed logins in the prior hour."""
    events = failed_logins.select(
        "customer_id", F.col("attempted_at").alias("event_time")
    )
    flagged_txns = filter_by_recent_event_count(
        transactions,
        "txn_ts",
        events,
        "customer_id",
        FAILURE_LOOKBACK_SECONDS,
        min_failures,
    )
    column_renames = {
        "event_count": "failed_count",
        "last_event_time": "last_failed_at",
    }
    return flagged_txns.withColumnsRenamed(column_renames)
