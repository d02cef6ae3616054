"""Country-based signals: rare countries, impossible travel and activity spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.dates import HOUR
from tallyguard.functions.once import with_pushdown_barrier
from tallyguard.operators.ordered import with_previous_row
from tallyguard.signals.customers import with_customer

MIN_CUSTOMER_COUNT = 20
RARE_PERCENT = 5

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def has_country() -> Column:
    """Check that the transaction's country is neither null nor empty."""
    return F.col("country") != ""


def count_by_customer_country(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Count transactions per customer and country as ``country_count``."""
    per_account = (
        transactions.groupBy("account_id", "country").count().filter(has_country())
    )
    by_country = with_customer(per_account, owners).groupBy("customer_id", "country")
    return by_country.agg(F.sum("count").alias("country_count"))


def sum_counts_by_customer(counts: DataFrame) -> DataFrame:
    """Sum the output of `count_by_customer_country` per customer as ``customer_count``."""
    return counts.groupBy("customer_id").agg(
        F.sum("country_count").alias("customer_count")
    )


def is_rare() -> Column:
    """Check whether a country accounts for less than `RARE_PERCENT` of a customer's transactions.

    Only applies to customers with at least `MIN_CUSTOMER_COUNT` transactions.
    """
    has_low_share = (
        F.zeroifnull("country_count") * 100 < F.col("customer_count") * RARE_PERCENT
    )
    return _has_min_transactions() & has_low_share


def find_rare_countries(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the customer-country pairs that satisfy `is_rare`, with the country's ``share``."""
    rare_df = _with_customer_count(
        count_by_customer_country(transactions, owners)
    ).filter(is_rare())
    return rare_df.withColumn("share", F.col("country_count") / F.col("customer_count"))


def find_usual_countries(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """List the non-rare countries of each customer with at least `MIN_CUSTOMER_COUNT` transactions.

    Unlike a list of rare countries, this is bounded: each has a share of at least `RARE_PERCENT`.
    """
    counts = _with_customer_count(count_by_customer_country(transactions, owners))
    usual_countries = F.collect_list(F.when(~is_rare(), F.col("country"))).alias(
        "usual_countries"
    )
    return (
        counts.filter(_has_min_transactions())
        .groupBy("customer_id")
        .agg(usual_countries)
    )


def find_rapid_country_changes(
    transactions: DataFrame, owners: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Return transactions made in a different country from the customer's previous transaction.

    The two transactions must be at most ``within_seconds`` apart.
    """
    order_by = ["txn_ts", "transaction_id"]
    valid_df = transactions.withColumn(
        "txn_ts", with_pushdown_barrier("txn_ts")
    ).dropna(subset="txn_ts")
    customer_txns = with_customer(valid_df.filter(has_country()), owners).drop(
        "account_id"
    )
    transitions = with_previous_row(
        customer_txns, "customer_id", order_by, ["country"]
    ).select(
        "transaction_id",
        "customer_id",
        "txn_ts",
        "country",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        F.col("previous.country").alias("previous_country"),
        (F.col("txn_ts") - F.col("previous.txn_ts")).cast("long").alias("gap_seconds"),
    )
    country_changed = F.col("country") != F.col("previous_country")
    return transitions.filter(
        country_changed & (F.col("gap_seconds") <= within_seconds)
    )


def estimate_active_accounts(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate 1-day and rolling 7-day distinct accounts per country and day.

    Each day is aggregated into a HyperLogLog sketch once; the 7-day estimate unions those sketches.
    """
    daily_sketches = (
        transactions.dropna(subset=["account_id", "txn_date"])
        .filter(has_country())
        .groupBy("country", F.col("txn_date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("account_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("day") == F.col("txn_date")
    return (
        daily_sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("txn_date", F.date_add("day", "ahead"))
        .groupBy("country", "txn_date")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("txn_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "accounts_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts_7d"),
        )
        .dropna(subset="txn_count")
    )


def _with_customer_count(counts: DataFrame) -> DataFrame:
    """Add each customer's total transaction count as ``customer_count``.

    Each window partition holds one row per country, regardless of transaction volume.
    """
    total = F.sum("country_count").over(Window.partitionBy("customer_id"))
    return counts.withColumn("customer_count", total)


def _has_min_transactions() -> Column:
    return F.col("customer_count") >= MIN_CUSTOMER_COUNT
