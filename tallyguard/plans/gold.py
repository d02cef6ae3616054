"""The gold layer: transactions enriched with account and customer data and account statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.joins import (
    balanced_lookup_join,
    semi_join_keys,
    lookup_join,
    prefilter_by_keys,
)
from tallyguard.operators.moments import (
    exceeds,
    collect_bands,
    merge_moments,
    with_moments,
    with_statistics,
)
from tallyguard.operators.unions import union_all
from tallyguard.plans.silver import merge_into_silver, build_silver_rows
from tallyguard.runtime.scratch import materialize, scratch_scope
from tallyguard.runtime.session import run_concurrently
from tallyguard.sources.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Source
from tallyguard.sources.lakehouse import Lakehouse

GOLD_SOURCES = (TRANSACTIONS, ACCOUNTS, CUSTOMERS)

TRANSACTION_COLUMNS = ("account_id", "txn_date", "amount", "txn_type")
ACCOUNT_COLUMNS = ("account_type", "status", "customer_id")
CUSTOMER_COLUMNS = ("dob", "risk_category")
FACT_COLUMNS = (
    "transaction_id",
    *TRANSACTION_COLUMNS,
    *ACCOUNT_COLUMNS,
    *CUSTOMER_COLUMNS,
)
GOLD_COLUMNS = (
    *FACT_COLUMNS,
    "avg_txn_amount",
    "stddev_txn_amount",
    "txn_count",
    "is_high_value",
)
PROFILE_COLUMNS = (
    "account_id",
    "txn_count",
    "amount_count",
    "avg_txn_amount",
    "stddev_txn_amount",
)


def join_account_customers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join accounts to customers, setting ``customer_id`` to null where there is no match."""
    known_customers = customers.withColumn("_known", F.lit(True))
    return (
        lookup_join(accounts, known_customers, ["customer_id"])
        .withColumn("customer_id", F.when(F.col("_known"), F.col("customer_id")))
        .drop("_known")
    )


def account_details(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Denormalize gold's account and customer columns so that transactions need only one join."""
    return join_account_customers(
        accounts.select("account_id", *ACCOUNT_COLUMNS),
        customers.select("customer_id", *CUSTOMER_COLUMNS),
    )


def build_fact_rows(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Left join transactions to `account_details`, returning one row per transaction."""
    return lookup_join(transactions, details, ["account_id"]).select(*FACT_COLUMNS)


def compute_account_moments(transactions: DataFrame) -> DataFrame:
    """Compute each account's amount moments and ``txn_count`` (non-null transaction ids)."""
    amounts = transactions.filter("account_id IS NOT NULL").selectExpr(
        "account_id", "amount", "int(transaction_id IS NOT NULL) AS txn_count"
    )
    key = ["account_id"]
    return collect_bands(
        merge_moments(with_moments(amounts), key, "txn_count"), key, "txn_count"
    )


def build_profiles_from_moments(moments: DataFrame) -> DataFrame:
    """Derive `PROFILE_COLUMNS` and the high-value ``threshold`` from `compute_account_moments`."""
    renames = {"mean": "avg_txn_amount", "stddev": "stddev_txn_amount"}
    return (
        with_statistics(moments)
        .withColumnsRenamed(renames)
        .select(*PROFILE_COLUMNS, "threshold")
    )


def build_account_profiles(transactions: DataFrame) -> DataFrame:
    """Compute per-account counts, amount mean and sample standard deviation, and ``threshold``."""
    return build_profiles_from_moments(compute_account_moments(transactions))


def with_profile(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the account's profile and ``is_high_value``: 1 if the amount is above its threshold."""
    return _with_high_value_flag(lookup_join(transactions, profiles, ["account_id"]))


def build_gold_rows(
    transactions: DataFrame,
    details: DataFrame,
    extra_columns: Sequence[str] = (),
    *,
    lazy: bool = False
) -> DataFrame:
    """Build gold rows with `GOLD_COLUMNS` and ``extra_columns`` from silver ``transactions``.

    The input must contain every transaction of the accounts it covers. It is counted eagerly to
    size the join's partitions, so materialize it first. With ``lazy`` (e.g. for a view), no job is
    triggered and partition sizing is left to Spark.
    """
    account_lookup = lookup_join(
        build_account_profiles(transactions), details, ["account_id"]
    )
    projected = transactions.select(
        "transaction_id", *TRANSACTION_COLUMNS, *extra_columns
    )
    if lazy:
        enriched = with_profile(projected, account_lookup)
    else:
        enriched = _with_high_value_flag(
            balanced_lookup_join(
                projected, account_lookup, ["account_id"], "transaction_id"
            )
        )
    return enriched.select(*GOLD_COLUMNS, *extra_columns)


def build_gold_preview(bronze: DataFrame, details: DataFrame, limit: int) -> DataFrame:
    """Build the first ``limit`` gold rows by transaction id (nulls last) directly from ``bronze``.

    Only transactions that ever referenced one of those rows' accounts are cleaned and aggregated.
    """
    key = [TRANSACTIONS.key]
    id_order = F.asc_nulls_last(TRANSACTIONS.key)
    preview = prefilter_by_keys(
        bronze, bronze.select(key).distinct().orderBy(id_order).limit(limit), key
    )
    related = prefilter_by_keys(
        bronze, prefilter_by_keys(bronze, preview, ["account_id"]), key
    )
    transactions = materialize(
        build_silver_rows(related, TRANSACTIONS, TRANSACTION_COLUMNS)
    )
    return build_gold_rows(transactions, details).orderBy(id_order).limit(limit)


def read_account_details(lake: Lakehouse) -> DataFrame:
    """Build `account_details` from the stored silver tables."""
    return account_details(lake.silver(ACCOUNTS).read(), lake.silver(CUSTOMERS).read())


def rebuild_gold(lake: Lakehouse) -> DataFrame:
    """Overwrite the gold table from the three stored silver tables, and return it."""
    transactions = lake.silver(TRANSACTIONS).read()
    return lake.gold().overwrite(
        build_gold_rows(transactions, read_account_details(lake))
    )


def refresh_gold(lake: Lakehouse, batches: Mapping[Source, DataFrame]) -> None:
    """Merge new `GOLD_SOURCES` batches into silver and recompute gold for the affected accounts.

    Affected accounts are derived from the batches, not from the rows the merge changed, so a
    refresh that fails between the silver and gold writes can be completed by rerunning it.
    """
    run_concurrently(
        lake.spark,
        lambda source: merge_into_silver(lake, source, batches[source]),
        GOLD_SOURCES,
    )
    with scratch_scope(lake.spark):
        affected_accounts = materialize(_get_affected_accounts(lake, batches))
        silver = (
            lake.silver(TRANSACTIONS)
            .read()
            .select("transaction_id", *TRANSACTION_COLUMNS)
        )
        # The prefilter keeps whole accounts, so its few false positives recompute to the same rows.
        affected_transactions = materialize(
            prefilter_by_keys(silver, affected_accounts, ["account_id"])
        )
        lake.gold().upsert(
            build_gold_rows(affected_transactions, read_account_details(lake))
        )


def snapshot_flags(gold: DataFrame, batch: DataFrame) -> DataFrame:
    """Snapshot ``gold`` flags for `with_previous_flag` before a transaction ``batch`` is merged.

    Returns the currently flagged ids, plus the batch ids not yet in gold, marked ``is_new``.
    """
    key = [TRANSACTIONS.key]
    batch_ids = batch.select(key).distinct()
    new_ids = lookup_join(
        batch_ids,
        prefilter_by_keys(gold, batch, key),
        key,
        "left_anti",
        null_matches=True,
    )
    flagged_ids = gold.filter("is_high_value = 1").select(
        *key, F.lit(False).alias("is_new")
    )
    return flagged_ids.unionByName(new_ids.withColumn("is_new", F.lit(True)))


def with_previous_flag(gold: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``was_high_value`` from `snapshot_flags`. Rows not in the snapshot skip the shuffle."""
    key = [TRANSACTIONS.key]
    joined = lookup_join(
        prefilter_by_keys(gold, flags, key), flags, key, null_matches=True
    )
    combined = union_all([joined, prefilter_by_keys(gold, flags, key, matching=False)])
    previous_flag = F.when(F.isnull("is_new"), 0).when(~F.col("is_new"), 1)
    return combined.withColumn("was_high_value", previous_flag).drop("is_new")


def _with_high_value_flag(profiled: DataFrame) -> DataFrame:
    return profiled.withColumn("is_high_value", exceeds("amount").cast("int"))


def _get_affected_accounts(
    lake: Lakehouse, batches: Mapping[Source, DataFrame]
) -> DataFrame:
    def filter_by_batch_keys(source: Source, df: DataFrame) -> DataFrame:
        return semi_join_keys(df, batches[source], [source.key])

    previous_transactions = filter_by_batch_keys(TRANSACTIONS, lake.gold().read())
    customer_accounts = filter_by_batch_keys(CUSTOMERS, lake.silver(ACCOUNTS).read())
    dfs = [
        batches[TRANSACTIONS],
        batches[ACCOUNTS],
        previous_transactions,
        customer_accounts,
    ]
    return union_all(df.select("account_id") for df in dfs).distinct()
