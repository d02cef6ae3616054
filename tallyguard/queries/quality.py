"""Data quality reports on an extract."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators.unions import union_all
from tallyguard.plans import quality
from tallyguard.plans.gold import GOLD_SOURCES, rebuild_gold
from tallyguard.plans.silver import rebuild_silver
from tallyguard.queries.bank import Bank
from tallyguard.sources.feeds import ACCOUNTS, CUSTOMERS, SOURCES, TRANSACTIONS
from tallyguard.sources.tables import to_sql_identifier

_DATE_COLUMNS = {
    CUSTOMERS: ["dob", "updated_at"],
    ACCOUNTS: ["opened_at"],
    TRANSACTIONS: ["txn_date"],
}


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid transaction records and return them with their failure ``reasons``.

    A record is invalid if its transaction or account id is blank, or if its date or amount is
    missing or unparseable. Raw values are returned, and duplicates are retained.
    """
    lake = Bank(spark, data_dir).lakehouse()
    quality.validate_transactions(lake)
    output_columns = (
        "transaction_id",
        "account_id",
        "txn_date",
        "amount",
        "landed_at",
        "reasons",
    )
    return lake.quarantine(TRANSACTIONS).read().select(*output_columns)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's duplicate keys, which explain the rows that silver deduplication drops.

    A ``version_count`` of 1 means harmless duplicates; a higher count means the records conflict.
    """
    bank = Bank(spark, data_dir)
    return union_all(
        quality.find_duplicate_keys(bank.bronze(source), source) for source in SOURCES
    )


def parse_dates_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw date as ``dd-MM-yyyy``, falling back to ``yyyy-MM-dd``.

    Silver accepts one format per column. This shows, per distinct value, how many rows a fallback
    format would recover and which fail to parse in both formats.
    """
    bank = Bank(spark, data_dir)
    return union_all(
        quality.parse_distinct_dates(bank.bronze(source), columns)
        for source, columns in _DATE_COLUMNS.items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced accounts and customers that are missing, with the transactions affected.

    Together they account for every gold row that has no customer.
    """
    bank = Bank(spark, data_dir)
    return quality.find_orphan_references(
        bank.transactions("amount"),
        bank.silver(ACCOUNTS, "customer_id"),
        bank.silver(CUSTOMERS),
    )


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile daily row counts and amounts across the three layers.

    Bronze totals also include duplicates and superseded versions. Gold must equal silver; a
    difference means that a join dropped or duplicated transactions.
    """
    lake = Bank(spark, data_dir).lakehouse()
    rebuild_silver(lake, GOLD_SOURCES)
    return quality.reconcile_daily_totals(
        lake.read_bronze(TRANSACTIONS),
        lake.silver(TRANSACTIONS).read(),
        rebuild_gold(lake),
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, to show when a day's data is complete.

    The delay is measured from a transaction's date to when it first landed. ``cumulative_share`` is
    the fraction of transactions that landed within that delay.
    """
    return quality.compute_delay_distribution(
        Bank(spark, data_dir).bronze(TRANSACTIONS)
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then count the rows and keys of every table in every layer.

    The tables are queried by path in SQL. A source must have the same number of distinct keys in
    each layer.
    """
    lake = Bank(spark, data_dir).lakehouse()
    rebuild_silver(lake, SOURCES)
    rebuild_gold(lake)
    paths = {
        **{
            ("bronze", source.name): lake.backlog.path(source.raw_table)
            for source in SOURCES
        },
        **{("silver", source.name): lake.silver(source).path for source in SOURCES},
        ("gold", TRANSACTIONS.name): lake.gold().path,
    }
    return quality.count_rows_and_keys(
        {
            name: spark.sql(f"SELECT * FROM {to_sql_identifier(path)}")
            for name, path in paths.items()
        }
    )
