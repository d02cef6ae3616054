"""Map account-level data to customers.

``owners`` maps each ``account_id`` to its ``customer_id``, which is null for unknown customers.
Rows are pre-aggregated by account before the join wherever that reduces the row count.
"""

from pyspark.sql import DataFrame

from tallyguard.operators.joins import lookup_join
from tallyguard.operators.moments import (
    collect_bands,
    merge_moments,
    with_moments,
    with_statistics,
)


def with_customer(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``customer_id``, dropping rows whose account has no known customer."""
    known_owners = owners.select("account_id", "customer_id").dropna()
    return lookup_join(df, known_owners, ["account_id"], "inner")


def compute_amount_statistics(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute the amount ``mean``, ``stddev`` and ``threshold`` per customer with transactions."""
    per_account = with_customer(
        merge_moments(with_moments(transactions), ["account_id"]), owners
    )
    moments = collect_bands(
        merge_moments(per_account, ["customer_id"]), ["customer_id"]
    )
    return with_statistics(moments).select("customer_id", "mean", "stddev", "threshold")
