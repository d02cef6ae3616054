"""Customer risk category history (SCD Type 2) and point-in-time lookups for transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.joins import lookup_join
from tallyguard.operators.ranking import latest_per_key
from tallyguard.plans.silver import clean_records, dedup_order
from tallyguard.sources.feeds import CUSTOMERS


def build_risk_periods(bronze: DataFrame) -> DataFrame:
    """Build contiguous risk category periods from customer versions; ``valid_to`` is exclusive.

    Versions are ordered by ``updated_at``, not by arrival time. They are deduplicated to one per
    day, which bounds the size of each customer's window partition.
    """
    daily_latest = latest_per_key(
        bronze, ["customer_id", "updated_at"], dedup_order(CUSTOMERS, CUSTOMERS.columns)
    )
    versions = clean_records(
        daily_latest, CUSTOMERS, ["customer_id", "updated_at", "risk_category"]
    )
    window = Window.partitionBy("customer_id").orderBy("updated_at")
    is_unchanged = F.col("risk_category").eqNullSafe(
        F.lag("risk_category").over(window)
    )
    next_change = F.lead("updated_at").over(window)
    return (
        versions.dropna(subset=["customer_id", "updated_at"])
        .withColumn("starts_period", (F.row_number().over(window) == 1) | ~is_unchanged)
        .filter("starts_period")
        .select(
            "customer_id",
            F.col("updated_at").alias("valid_from"),
            next_change.alias("valid_to"),
            "risk_category",
            next_change.isNull().alias("is_current"),
        )
    )


def with_point_in_time_risk(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``risk_then`` and ``valid_from`` from the customer's period that contains ``txn_date``.

    Periods are first binned by the months in which the customer transacted, so the range join
    compares a transaction with at most 31 periods, regardless of the length of the history.
    """
    binned = transactions.withColumn("month", F.trunc("txn_date", "month"))
    periods_by_month = lookup_join(
        binned.select("customer_id", "month").distinct(),
        periods.drop("is_current").withColumnRenamed("risk_category", "risk_then"),
        ["customer_id"],
        "inner",
        where=_overlaps_date_range(F.col("month"), F.last_day("month")),
    )
    covers_txn_date = _overlaps_date_range(F.col("txn_date"), F.col("txn_date"))
    joined = lookup_join(
        binned, periods_by_month, ["customer_id", "month"], where=covers_txn_date
    )
    return joined.drop("month", "valid_to")


def _overlaps_date_range(first_day: Column, last_day: Column) -> Column:
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > first_day)
    return (F.col("valid_from") <= last_day) & not_expired
