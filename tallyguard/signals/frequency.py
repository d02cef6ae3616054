"""Detect spikes in transaction frequency per customer or account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.dates import DAY, HOUR, epoch_second
from tallyguard.functions.money import from_units, rest, to_units
from tallyguard.operators.joins import lookup_join
from tallyguard.operators.moments import (
    collect_single_band,
    exceeds,
    merge_moments,
    moments_over,
    with_moments,
    with_statistics,
)
from tallyguard.operators.trailing import (
    rolling_float_sum,
    rolling_sum,
    with_rolling_measures,
)
from tallyguard.runtime.tuning import estimate_task_count
from tallyguard.signals.customers import with_customer

MIN_PRIOR_DAYS = 5
BURST_SIZE = 5
BURST_SECONDS = HOUR
BURST_STEP_SECONDS = HOUR // 4


def count_daily_transactions(
    transactions: DataFrame, account_owners: DataFrame
) -> DataFrame:
    """Return the transaction count (``day_count``) and its moments per customer and active day."""
    customer_txns = with_customer(
        transactions.select("account_id", "txn_date").dropna(), account_owners
    )
    daily_counts = customer_txns.groupBy("customer_id", "txn_date").agg(
        F.count("*").alias("day_count")
    )
    return with_moments(daily_counts, "day_count")


def compute_spike_thresholds(
    transactions: DataFrame, account_owners: DataFrame
) -> DataFrame:
    """Compute the daily count spike ``threshold`` for each customer with enough active days."""
    history = collect_single_band(
        merge_moments(
            count_daily_transactions(transactions, account_owners), ["customer_id"]
        )
    )
    eligible_customers = history.filter(F.col("amount_count") >= MIN_PRIOR_DAYS)
    return with_statistics(eligible_customers).select("customer_id", "threshold")


def find_spike_days(
    transactions: DataFrame,
    account_owners: DataFrame,
    min_prior_days: int = MIN_PRIOR_DAYS,
) -> DataFrame:
    """Find days when a customer's count is over two standard deviations above their prior mean."""
    customer_window = Window.partitionBy("customer_id").orderBy("txn_date")
    history = (
        count_daily_transactions(transactions, account_owners).withColumns(
            moments_over(customer_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        # Most active days have a single transaction and can never exceed the mean, so skip them.
        .filter((F.col("amount_count") >= min_prior_days) & (F.col("day_count") > 1))
    )
    return (
        with_statistics(collect_single_band(history))
        .filter(exceeds("day_count"))
        .select(
            "customer_id",
            "txn_date",
            "day_count",
            F.col("amount_count").alias("prior_days"),
            F.col("mean").alias("prior_avg"),
            "threshold",
        )
    )


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 1-hour and 24-hour account activity for each timestamped transaction."""
    keys = ["account_id", "second"]
    timestamped_txns = transactions.withColumn("second", epoch_second("txn_ts")).dropna(
        subset=keys
    )
    per_second = timestamped_txns.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count("amount").alias("amounts"),
        F.sum(to_units(F.col("amount")).cast("decimal(18,0)")).alias("units"),
        F.sum(rest(F.col("amount"))).alias("rest"),
    )
    measures = {
        "count_1h": rolling_sum("rows", HOUR),
        "count_24h": rolling_sum("rows", DAY),
        **{f"{name}_24h": rolling_sum(name, DAY) for name in ("amounts", "units")},
        "rest_24h": rolling_float_sum("rest", DAY, "account_id"),
        "previous": lambda window: F.lag("second").over(window),
    }
    amount_24h = from_units(F.col("units_24h"), F.col("rest_24h"))
    activity = with_rolling_measures(
        per_second, "account_id", DAY, measures, estimate_task_count(transactions)
    ).select(
        *keys,
        "count_1h",
        "count_24h",
        F.when(F.col("amounts_24h") > 0, amount_24h).alias("amount_24h"),
        (F.col("second") - F.col("previous")).alias("seconds_since_previous"),
    )
    return lookup_join(
        timestamped_txns.select("transaction_id", *keys, "txn_ts"), activity, keys
    ).drop("second")


def find_bursts(transactions: DataFrame, min_txns: int = BURST_SIZE) -> DataFrame:
    """Find sliding windows in which an account has at least ``min_txns`` distinct transaction IDs."""
    # A window overlaps at most two hourly buckets, so one holds at least half of a burst. Prefilter
    # to those buckets and their neighbours to avoid expanding every row into all of its windows.
    bucketed_txns = transactions.withColumn(
        "hour", F.floor(epoch_second("txn_ts") / BURST_SECONDS)
    )
    busy_hours = (
        bucketed_txns.groupBy("account_id", "hour")
        .count()
        .filter(F.col("count") >= min_txns / 2)
    )
    hour_range = F.sequence(F.col("hour") - 1, F.col("hour") + 1)
    candidate_hours = busy_hours.select(
        "account_id", F.explode(hour_range).alias("hour")
    )
    candidates = lookup_join(
        bucketed_txns, candidate_hours, ["account_id", "hour"], "left_semi"
    )
    window = F.window(
        "txn_ts", f"{BURST_SECONDS} seconds", f"{BURST_STEP_SECONDS} seconds"
    )
    return (
        candidates.groupBy("account_id", window)
        .agg(F.count_distinct("transaction_id").alias("txn_count"))
        .filter(F.col("txn_count") >= min_txns)
        .select(
            "account_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "txn_count",
        )
    )
