"""Detect unusually high transaction amounts for an account or customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.joins import lookup_join
from tallyguard.operators.moments import (
    BAND_COLUMNS,
    band_set,
    exceeds,
    collect_bands,
    fill_missing_bands,
    merge_moments,
    moments_over,
    with_moments,
    with_statistics,
    exclude_own_amount,
)
from tallyguard.operators.ranking import latest_per_key
from tallyguard.operators.unions import union_all
from tallyguard.runtime.scratch import materialize
from tallyguard.signals.customers import compute_amount_statistics

CLIPPING_PASSES = 5
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# An amount with a leave-one-out z-score of 2 has a z-score above 0.98 when included in the sample.
_CANDIDATE_STDDEVS = 0.9


def find_customer_outliers(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return transactions more than two standard deviations above the customer's mean.

    Statistics are computed across all of the customer's accounts.
    """
    baselines = lookup_join(
        owners,
        compute_amount_statistics(transactions, owners),
        ["customer_id"],
        "inner",
    )
    return lookup_join(
        transactions, baselines, ["account_id"], "inner", where=exceeds("amount")
    ).select(
        "transaction_id",
        "customer_id",
        "account_id",
        "amount",
        F.col("mean").alias("avg_amount"),
        F.col("stddev").alias("stddev_amount"),
        F.try_divide(F.col("amount") - F.col("mean"), "stddev").alias("z_score"),
    )


def find_leave_one_out_outliers(transactions: DataFrame) -> DataFrame:
    """Return transactions more than two standard deviations above the account's leave-one-out mean.

    An outlier inflates any standard deviation that includes it, so the standard flag needs at least
    six amounts to fire; this one needs three. Leave-one-out moments are computed by subtracting
    the row's contribution from the account's moments.
    """
    valid_df = transactions.dropna(subset=["account_id", "amount"])
    lower_bound = (F.col("mean") + _CANDIDATE_STDDEVS * F.col("stddev")).alias("floor")
    account_stats = _compute_account_statistics(valid_df).select(
        "account_id", "bands", lower_bound
    )
    is_candidate = (F.col("amount") > F.col("floor")) | (F.size("bands") > 1)
    candidates = lookup_join(
        valid_df, account_stats, ["account_id"], "inner", where=is_candidate
    )
    return (
        with_statistics(exclude_own_amount(candidates))
        .filter(exceeds("amount"))
        .select(
            *transactions.columns,
            F.col("amount_count").alias("other_count"),
            F.col("mean").alias("other_avg"),
            "threshold",
        )
    )


def with_prior_statistics(transactions: DataFrame) -> DataFrame:
    """Add statistics and a high-value flag based on all earlier days for the account.

    Rows without an account or date are dropped. The window runs over one row per account and day,
    regardless of daily transaction volume.
    """
    daily_keys = ["account_id", "txn_date"]
    valid_df = transactions.dropna(subset=daily_keys)
    # Shuffle by account once; all subsequent steps reuse that partitioning.
    daily_moments = merge_moments(with_moments(valid_df), daily_keys).withColumn(
        "all_bands", band_set().over(Window.partitionBy("account_id"))
    )
    date_window = Window.partitionBy("account_id", *BAND_COLUMNS).orderBy("txn_date")
    prior_moments = moments_over(date_window.rowsBetween(Window.unboundedPreceding, -1))
    history = collect_bands(
        fill_missing_bands(daily_moments, daily_keys, "all_bands").withColumns(
            prior_moments
        ),
        daily_keys,
    )
    prior_stats = with_statistics(history).select(
        *daily_keys,
        F.col("amount_count").alias("prior_count"),
        F.col("mean").alias("prior_avg"),
        "threshold",
    )
    return lookup_join(valid_df, prior_stats, daily_keys).withColumn(
        "is_high_value", exceeds("amount").cast("int")
    )


def build_clipped_profiles(
    transactions: DataFrame, max_passes: int = CLIPPING_PASSES
) -> DataFrame:
    """Build account baselines by sigma clipping high amounts for up to ``max_passes`` passes.

    An upper bound defines each account's retained amounts, so a pass stores one row per account.
    Only accounts that still have an amount above their threshold continue to the next pass.
    """
    amounts = materialize(transactions.select("account_id", "amount")).dropna()
    history = [_build_clipping_state(amounts, 0)]
    for pass_number in range(1, max_passes + 1):
        thresholds = (
            history[-1].filter(exceeds("largest")).select("account_id", "threshold")
        )
        if thresholds.isEmpty():
            break
        clipped_df = lookup_join(
            amounts, thresholds, ["account_id"], "left_semi", where=~exceeds("amount")
        )
        history.append(_build_clipping_state(clipped_df, pass_number))

    initial_count = F.max("kept_count").over(Window.partitionBy("account_id"))
    states = union_all(history).withColumn(
        "removed_count", initial_count - F.col("kept_count")
    )
    return latest_per_key(states, ["account_id"], ["rounds"]).select(
        "account_id",
        "kept_count",
        "removed_count",
        "rounds",
        "clipped_avg",
        "threshold",
    )


def compute_amount_quantiles(
    transactions: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate amount ``quantiles`` per account, with relative rank error up to 1/``accuracy``."""
    estimates = F.percentile_approx("amount", list(quantiles.values()), accuracy)
    return (
        transactions.dropna(subset=["account_id", "amount"])
        .groupBy("account_id")
        .agg(
            F.count("*").alias("amount_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _compute_account_statistics(amounts: DataFrame) -> DataFrame:
    keys = ["account_id"]
    return with_statistics(
        collect_bands(merge_moments(with_moments(amounts), keys), keys)
    )


def _build_clipping_state(amounts: DataFrame, completed_passes: int) -> DataFrame:
    max_amounts = amounts.groupBy("account_id").agg(F.max("amount").alias("largest"))
    return materialize(
        max_amounts.join(_compute_account_statistics(amounts), "account_id").select(
            "account_id",
            F.col("amount_count").alias("kept_count"),
            F.lit(completed_passes).alias("rounds"),
            F.col("mean").alias("clipped_avg"),
            "threshold",
            "largest",
        )
    )
