"""Queries that build, refresh and read the silver and gold tables of an extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.dates import instant
from tallyguard.functions.sampling import in_sample
from tallyguard.medallion import run_medallion
from tallyguard.ml.examples import SAMPLE_FRACTION, SEED
from tallyguard.operators.joins import lookup_join
from tallyguard.plans import gold, risk_history, silver
from tallyguard.queries.bank import CUTOFF, Bank
from tallyguard.runtime.scratch import materialize, scratch_folder
from tallyguard.runtime.session import run_concurrently
from tallyguard.runtime.tuning import estimate_task_count
from tallyguard.sources.archive import restore_landing_files
from tallyguard.sources.feeds import (
    ACCOUNTS,
    BANK_DETAILS,
    CUSTOMERS,
    SOURCES,
    TRANSACTIONS,
    Source,
)
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.sources.tables import to_sql_identifier
from tallyguard.streaming.ingest import bootstrap_bronze_table

# The repartition hints limit rows per task. Bronze is pre-aggregated on a salted key, so that one
# transaction's duplicates do not skew a single task. ``id`` is a null-safe join key.
_GOLD_INPUT_SQL = """
    WITH dealt AS (
        SELECT /*+ REPARTITION({tasks}, id, piece) */
            coalesce('=' || transaction_id, '') AS id, landed_at,
            _metadata.row_index % {tasks} AS piece
        FROM {bronze}
    ), pieces AS (
        SELECT /*+ REPARTITION({tasks}, id) */
            id, count(*) AS deliveries, min(landed_at) AS earliest, max(landed_at) AS latest
        FROM dealt
        GROUP BY id, piece
    )
    SELECT transaction_id, account_id, amount, txn_count, is_high_value,
        deliveries, first_landed_at, last_landed_at
    FROM (
        SELECT /*+ REPARTITION({tasks}, id) */ *, coalesce('=' || transaction_id, '') AS id
        FROM {gold}
    )
    LEFT JOIN (
        SELECT id, sum(deliveries) AS deliveries,
            min(earliest) AS first_landed_at, max(latest) AS last_landed_at
        FROM pieces
        GROUP BY id
    ) USING (id)
"""


def medallion_run(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Run the full pipeline, from landing files through bronze and silver, and return gold.

    Bronze is initialized from the extract's raw tables, then its archived files are appended. These
    may contain new transactions, corrections, and late-arriving accounts.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    restore_landing_files(lake, bank, sources)
    run_medallion(lake, sources)
    return lake.gold().read()


def sql_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold transaction to its bronze records, using SQL that queries tables by path.

    Bronze and gold are first built from the raw tables. The daily job then appends to bronze and
    overwrites gold, and plain SQL on the two directories reads only the current rows.
    """
    bank = Bank(spark, data_dir)
    lake = Lakehouse(spark, scratch_folder(spark))
    run_concurrently(
        spark,
        lambda source: bootstrap_bronze_table(lake, source, bank.bronze(source)),
        SOURCES,
    )
    silver.rebuild_silver(lake, gold.GOLD_SOURCES)
    gold.rebuild_gold(lake)
    restore_landing_files(lake, bank, SOURCES)
    run_medallion(lake)
    tables = {"gold": lake.gold(), "bronze": lake.bronze(TRANSACTIONS)}
    num_partitions = (
        estimate_task_count(tables["bronze"].read())
        or spark.sparkContext.defaultParallelism
    )
    identifiers = {
        name: to_sql_identifier(table.path) for name, table in tables.items()
    }
    return spark.sql(_GOLD_INPUT_SQL.format(tasks=num_partitions, **identifiers))


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per transaction to ``stg_transactions``.

    Deduplication keeps the last record to land. Dates must be ``yyyy-MM-dd``, times ``HH:mm:ss``;
    amounts may use commas as thousands separators. Unparseable values become null; the row is kept.
    """
    return silver.rebuild_silver_table(Bank(spark, data_dir).lakehouse(), TRANSACTIONS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per customer to ``stg_customers``.

    Deduplication keeps the version with the latest ``updated_at``, even if an older one landed
    after it. Dates must be ``dd-MM-yyyy``; email and risk category are trimmed and lower-cased.
    """
    return silver.rebuild_silver_table(Bank(spark, data_dir).lakehouse(), CUSTOMERS)


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per account to ``stg_accounts``.

    Deduplication keeps the last record to land. ``opened_at`` must be ``yyyy-MM-dd``; type and
    status are trimmed and lower-cased.
    """
    return silver.rebuild_silver_table(Bank(spark, data_dir).lakehouse(), ACCOUNTS)


def silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per client to ``stg_clients``.

    Deduplication keeps the last record to land. ``joined_bank`` is parsed as year-first, falling
    back to day-first and then month-first, with or without leading zeros.
    """
    return silver.rebuild_silver_table(Bank(spark, data_dir).lakehouse(), BANK_DETAILS)


def silver_refresh(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Rebuild all silver tables and return a summary of each.

    ``unreadable_rows`` counts the stored rows in which a raw date or amount was parsed to null, an
    early sign that a feed has changed its format.
    """
    lake = Bank(spark, data_dir).lakehouse()
    silver.rebuild_silver(lake, sources)
    return silver.build_silver_report(lake, sources)


def silver_transactions_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    newest_from: str = "2024-03-16",
) -> DataFrame:
    """Upsert later batches into a silver table built as of ``cutoff``, instead of rebuilding it.

    Batches arrive out of order, as they might after an outage: the latest, then the delayed one,
    then a replay of the latest. ``merge_result`` shows whether a row was kept, updated or inserted.
    """
    bank = Bank(spark, data_dir)
    lake = bank.before(cutoff).lakehouse()
    initial_ids_df = materialize(
        silver.rebuild_silver_table(lake, TRANSACTIONS).select("transaction_id")
    )
    latest_batch = bank.since(newest_from)
    delayed_batch = bank.since(cutoff).before(newest_from)
    for batch in (latest_batch, delayed_batch, latest_batch):
        silver.merge_into_silver(lake, TRANSACTIONS, batch.bronze(TRANSACTIONS))

    merged_df = lake.silver(TRANSACTIONS).read().drop(silver.RAW_VALUES_COLUMN)
    is_before_cutoff = F.col("landed_at") < instant(cutoff)
    existing_df = initial_ids_df.select(
        "transaction_id", F.lit("updated").alias("merge_result")
    )
    upserted_df = lookup_join(
        merged_df.filter(~is_before_cutoff),
        existing_df,
        ["transaction_id"],
        null_matches=True,
    )
    unchanged_df = merged_df.filter(is_before_cutoff).withColumn(
        "merge_result", F.lit("kept")
    )
    return unchanged_df.unionByName(
        upserted_df.fillna("inserted", subset="merge_result")
    )


def gold_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then gold: transactions enriched with account, customer and amount statistics.

    ``is_high_value`` flags amounts more than two standard deviations above their account's mean.
    """
    lake = Bank(spark, data_dir).lakehouse()
    silver.rebuild_silver(lake, gold.GOLD_SOURCES)
    return gold.rebuild_gold(lake)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01"
) -> DataFrame:
    """Refresh a gold table built as of ``cutoff``, recomputing only accounts affected by new rows.

    ``was_high_value`` is the flag before the refresh, or null for a new transaction.
    """
    bank = Bank(spark, data_dir)
    lake = bank.before(cutoff).lakehouse()
    silver.rebuild_silver(lake, gold.GOLD_SOURCES)
    increment = bank.since(cutoff)
    previous_flags_df = materialize(
        gold.snapshot_flags(gold.rebuild_gold(lake), increment.bronze(TRANSACTIONS))
    )
    gold.refresh_gold(
        lake, {source: increment.bronze(source) for source in gold.GOLD_SOURCES}
    )
    return gold.with_previous_flag(lake.gold().read(), previous_flags_df)


def gold_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction, left-joined to its account and customer.

    Join keys must match exactly. A transaction with an unknown account keeps its ``account_id``;
    one whose account references an unknown customer has a null ``customer_id``.
    """
    bank = Bank(spark, data_dir)
    return gold.build_fact_rows(
        bank.transactions(*gold.TRANSACTION_COLUMNS), bank.account_details()
    )


def gold_preview(
    spark: SparkSession, data_dir: str, rows: int = 10, view: str = "gold_transactions"
) -> DataFrame:
    """Register gold as the temp view ``view`` and return its first ``rows`` by transaction id."""
    bank = Bank(spark, data_dir)
    transactions_df = bank.transactions(*gold.TRANSACTION_COLUMNS)
    account_details_df = bank.account_details()
    gold.build_gold_rows(
        transactions_df, account_details_df, lazy=True
    ).createOrReplaceTempView(view)
    return gold.build_gold_preview(bank.bronze(TRANSACTIONS), account_details_df, rows)


def gold_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic random sample of gold that does not depend on partitioning."""
    return (
        Bank(spark, data_dir).gold().filter(in_sample("transaction_id", fraction, seed))
    )


def account_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's counts and the mean and sample standard deviation of its amounts.

    This is the baseline for the high-value flag. ``txn_count`` counts transactions with an id and
    ``amount_count`` those with an amount; the standard deviation is null with fewer than two
    amounts.
    """
    profiles_df = gold.build_account_profiles(
        Bank(spark, data_dir).transactions("amount")
    )
    return profiles_df.select(*gold.PROFILE_COLUMNS)


def customer_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk category history as SCD Type 2 validity periods.

    A period begins on the date of an update that changed the category and ends when the next one
    begins. The latest has a null ``valid_to`` and is marked ``is_current``.
    """
    return risk_history.build_risk_periods(Bank(spark, data_dir).bronze(CUSTOMERS))


def risk_at_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its customer's point-in-time and current risk categories.

    The current category often reflects fraud detected later, so backtests should use ``risk_then``,
    the category as of the transaction date. It is null before the customer's first dated version.
    """
    bank = Bank(spark, data_dir)
    customer_txns_df = lookup_join(
        bank.transactions("txn_date"), bank.owners("risk_category"), ["account_id"]
    )
    periods_df = risk_history.build_risk_periods(bank.bronze(CUSTOMERS))
    txn_risk_df = risk_history.with_point_in_time_risk(
        materialize(customer_txns_df.drop("account_id")), periods_df
    )
    current_risk = F.col("risk_category").alias("risk_now")
    return txn_risk_df.select(
        "transaction_id",
        "customer_id",
        "txn_date",
        "risk_then",
        "valid_from",
        current_risk,
    )
