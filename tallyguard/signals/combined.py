"""Combine fraud signals into transaction flags, customer scorecards and a review queue."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.joins import lookup_join
from tallyguard.operators.moments import exceeds
from tallyguard.operators.ranking import top_n_per_key
from tallyguard.operators.unions import union_all
from tallyguard.signals.amounts import find_customer_outliers
from tallyguard.signals.countries import (
    has_country,
    find_rare_countries,
    find_usual_countries,
)
from tallyguard.signals.customers import compute_amount_statistics
from tallyguard.signals.frequency import find_spike_days
from tallyguard.signals.logins import find_failed_login_days

REVIEW_QUEUE_SIZE = 20

# Silver columns required by the signals, in addition to the transaction and account IDs.
SIGNAL_INPUTS = ("txn_date", "amount", "country")
FLAGS = ("high_amount", "frequency_spike", "unusual_country", "failed_logins")


class Activity(NamedTuple):
    """Input DataFrames for the signals. Each signal rescans them, so materialize them first."""

    transactions: DataFrame
    owners: DataFrame
    logins: DataFrame


# Each signal returns one row per hit, including customer_id. Signals can be added independently.
Signals = Mapping[str, Callable[[Activity], DataFrame]]
SIGNALS: Signals = {
    "high_amount": lambda activity: find_customer_outliers(
        activity.transactions, activity.owners
    ),
    "frequency_spike": lambda activity: find_spike_days(
        activity.transactions, activity.owners
    ),
    "unusual_country": lambda activity: find_rare_countries(
        activity.transactions, activity.owners
    ),
    "failed_logins": lambda activity: find_failed_login_days(activity.logins),
}


def flag_transactions(activity: Activity) -> DataFrame:
    """Add ``customer_id``, the 0/1 `FLAGS` and their sum, ``signal_count``, to every transaction.

    Baselines are combined into one row per account, so transactions are joined only once.
    """
    baselines = lookup_join(
        activity.owners, _build_customer_baselines(activity), ["customer_id"], "inner"
    )
    conditions = {
        "high_amount": exceeds("amount"),
        "frequency_spike": F.array_contains("spike_days", F.col("txn_date")),
        "unusual_country": has_country()
        & ~F.array_contains("usual_countries", F.col("country")),
        "failed_logins": F.array_contains("failure_days", F.col("txn_date")),
    }
    flags = [F.when(conditions[name], 1).otherwise(0).alias(name) for name in FLAGS]
    return (
        lookup_join(activity.transactions, baselines, ["account_id"])
        .select(*activity.transactions.columns, "customer_id", *flags)
        .withColumn("signal_count", sum(map(F.col, FLAGS)))
    )


def build_scorecard(
    activity: Activity, customers: DataFrame, signals: Signals = SIGNALS
) -> DataFrame:
    """Return the triggered signals, hit count and risk category for each customer with a hit."""
    hits = union_all(
        find_hits(activity).select("customer_id", F.lit(name).alias("signal"))
        for name, find_hits in signals.items()
    )
    triggered_signals = [
        F.when(F.bool_or(F.col("signal") == name), name) for name in sorted(signals)
    ]
    per_customer = hits.groupBy("customer_id").agg(
        F.count("*").alias("hit_count"),
        F.array_compact(F.array(*triggered_signals)).alias("names"),
    )
    return lookup_join(per_customer, customers, ["customer_id"]).select(
        "customer_id",
        "risk_category",
        F.size("names").alias("signal_count"),
        "hit_count",
        F.array_join("names", ",").alias("signals"),
    )


def build_review_queue(
    flagged_df: DataFrame, daily_limit: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return each day's top flagged transactions by signal count, then amount, with ``queue_rank``."""
    candidates = flagged_df.filter(
        F.col("txn_date").isNotNull() & (F.col("signal_count") > 0)
    )
    order_by = [
        F.desc("signal_count"),
        F.desc("amount"),
        F.asc_nulls_last("transaction_id"),
    ]
    return top_n_per_key(candidates, ["txn_date"], order_by, daily_limit, "queue_rank")


def _build_customer_baselines(activity: Activity) -> DataFrame:
    """Build one baseline row per customer with transactions. The date arrays have no duplicates."""
    transactions, owners, logins = activity

    def collect_dates(df: DataFrame, date_column: str, alias: str) -> DataFrame:
        return df.groupBy("customer_id").agg(F.collect_list(date_column).alias(alias))

    spikes = collect_dates(
        find_spike_days(transactions, owners), "txn_date", "spike_days"
    )
    failures = collect_dates(
        find_failed_login_days(logins), "login_date", "failure_days"
    )
    return (
        compute_amount_statistics(transactions, owners)
        .join(find_usual_countries(transactions, owners), "customer_id", "left")
        .join(spikes, "customer_id", "left")
        .join(failures, "customer_id", "left")
    )
