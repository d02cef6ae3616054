"""Data quality checks for the source feeds and the layers built from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions import dates
from tallyguard.functions.money import total_amount
from tallyguard.functions.text import is_blank
from tallyguard.operators.joins import lookup_join
from tallyguard.operators.reducing import reduce_by_key_balanced
from tallyguard.operators.unions import union_all
from tallyguard.plans.silver import clean_records, get_dedup_columns, dedup_order
from tallyguard.runtime.scratch import materialize
from tallyguard.runtime.session import run_concurrently
from tallyguard.sources.feeds import TRANSACTIONS, Source
from tallyguard.sources.lakehouse import Lakehouse


def failed_checks() -> Column:
    """Return the comma-separated names of the checks that a raw transaction fails."""
    cleaning_exprs = TRANSACTIONS.cleaning()
    checks = {
        "no_transaction_id": is_blank("transaction_id"),
        "no_account_id": is_blank("account_id"),
        "bad_date": cleaning_exprs["txn_date"].isNull(),
        "bad_amount": cleaning_exprs["amount"].isNull(),
    }
    return F.concat_ws(",", *[F.when(failed, name) for name, failed in checks.items()])


def validate_transactions(lake: Lakehouse) -> None:
    """Write each bronze transaction to the accepted table or, with ``reasons``, to quarantine."""
    checked = lake.read_bronze(TRANSACTIONS).withColumn("reasons", failed_checks())
    is_valid = F.col("reasons") == ""
    outputs = {
        lake.quarantine(TRANSACTIONS): checked.filter(~is_valid),
        lake.accepted(TRANSACTIONS): checked.filter(is_valid).drop("reasons"),
    }
    run_concurrently(lake.spark, lambda table: table.overwrite(outputs[table]), outputs)


def find_duplicate_keys(bronze: DataFrame, source: Source) -> DataFrame:
    """Return duplicate keys with their row counts and distinct version counts."""
    versions = bronze.groupBy(*source.columns).agg(
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    return (
        versions.groupBy(
            F.lit(source.name).alias("src"), F.col(source.key).alias("key_value")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def parse_distinct_dates(
    bronze: DataFrame,
    columns: Sequence[str],
    formats: Sequence[dates.DateFormat] = (dates.DAY_FIRST, dates.YEAR_FIRST),
) -> DataFrame:
    """Parse each distinct value of the date ``columns`` using the first matching format."""
    values = (
        bronze.unpivot([], list(columns), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    return values.select(
        "column_name",
        "raw_value",
        dates.parse_date("raw_value", *formats).alias("parsed_date"),
        dates.detect_date_format("raw_value", *formats).alias("layout"),
        "row_count",
    )


def find_orphan_references(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return orphaned account and customer foreign keys in silver, with row counts and amounts."""
    totals = F.count("*").alias("rows"), total_amount("amount").alias("amount")
    account_totals = materialize(transactions.groupBy("account_id").agg(*totals))
    unknown_accounts = lookup_join(
        account_totals, accounts, ["account_id"], "left_anti"
    ).select(
        F.lit("transaction_account").alias("relation"),
        F.col("account_id").alias("missing_id"),
        F.col("rows").alias("referring_rows"),
        F.col("rows").alias("transaction_rows"),
        F.col("amount").alias("total_amount"),
    )
    orphan_accounts = lookup_join(accounts, customers, ["customer_id"], "left_anti")
    unknown_customers = (
        lookup_join(orphan_accounts, account_totals, ["account_id"])
        .withColumns(
            {"relation": F.lit("account_customer"), "missing_id": F.col("customer_id")}
        )
        .groupBy("relation", "missing_id")
        .agg(
            F.count("*").alias("referring_rows"),
            F.zeroifnull(F.sum("rows")).alias("transaction_rows"),
            total_amount("amount").alias("total_amount"),
        )
    )
    return unknown_accounts.unionByName(unknown_customers)


def reconcile_daily_totals(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compare daily row counts and amounts across layers, and count gold rows with no customer."""

    def aggregate_daily(layer: str, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        amount = total_amount("amount").alias(f"{layer}_amount")
        return df.groupBy("txn_date").agg(
            F.count("*").alias(f"{layer}_rows"), amount, *extra_aggs
        )

    orphan_count = F.count_if(F.col("customer_id").isNull()).alias(
        "rows_without_customer"
    )
    daily_totals = union_all(
        [
            aggregate_daily(
                "bronze", clean_records(bronze, TRANSACTIONS, ["txn_date", "amount"])
            ),
            aggregate_daily("silver", silver),
            aggregate_daily("gold", gold, orphan_count),
        ]
    )
    names = [
        f"{layer}_{metric}"
        for metric in ("rows", "amount")
        for layer in ("bronze", "silver", "gold")
    ]
    return daily_totals.groupBy("txn_date").agg(
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in (*names, "rows_without_customer")
        ]
    )


def compute_delay_distribution(bronze: DataFrame) -> DataFrame:
    """Count transactions by days from ``txn_date`` to first arrival, with the cumulative share."""
    version = F.struct(
        *dedup_order(TRANSACTIONS, get_dedup_columns(TRANSACTIONS, ["txn_date"]))
    )
    transactions = (
        bronze.dropna(subset="transaction_id")
        .groupBy(F.hash("transaction_id"), "transaction_id")
        .agg(
            F.max(version)["txn_date"].alias("txn_date"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    delays = (
        clean_records(transactions, TRANSACTIONS, ["txn_date", "landed_at"])
        .groupBy(F.date_diff(F.to_date("landed_at"), "txn_date").alias("delay_days"))
        .agg(F.count("txn_date").alias("txn_count"))
        .filter(F.col("txn_count") > 0)
    )
    # An unpartitioned window is safe: there is one row per delay in days, whatever the data volume.
    delay_window = Window.orderBy("delay_days")
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("txn_count").over(delay_window) / F.sum("txn_count").over(full_window)
    return delays.withColumn("cumulative_share", share)


def count_rows_and_keys(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count rows and keys in each ``(layer, source)`` table, using its first column as the key."""
    return union_all(
        _count_rows_per_key(df).agg(
            F.lit(layer).alias("layer"),
            F.lit(src).alias("src"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.count("key").alias("distinct_keys"),
            F.zeroifnull(F.sum(F.when(F.isnull("key"), F.col("rows")))).alias(
                "null_key_rows"
            ),
        )
        for (layer, src), df in tables.items()
    )


def _count_rows_per_key(stored: DataFrame) -> DataFrame:
    keys = stored.select(F.col(stored.columns[0]).alias("key"), F.lit(1).alias("rows"))
    total = F.sum("rows").alias("rows")
    return reduce_by_key_balanced(
        keys, ["key"], lambda df: df.groupBy("key").agg(total)
    )
