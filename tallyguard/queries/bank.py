"""Cleaned views of an extract, used as query inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyguard.ml.examples import (
    EXAMPLE_COLUMNS,
    LABEL_COLUMN,
    select_labelled_examples,
    with_latest_label,
)
from tallyguard.operators.ranking import hash_column_name
from tallyguard.plans import gold
from tallyguard.plans.silver import build_silver_rows
from tallyguard.runtime.scratch import materialize, scratch_folder
from tallyguard.runtime.session import run_concurrently
from tallyguard.signals.combined import SIGNAL_INPUTS, Activity
from tallyguard.sources.extract import LABELS, LOGINS, Extract
from tallyguard.sources.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Source
from tallyguard.sources.lakehouse import Lakehouse

# Default cutoff: records that arrived before this date are training history; the rest are new.
CUTOFF = "2024-03-01"


@dataclass(frozen=True)
class Bank(Extract):
    """Silver and gold views computed on demand, reading only the required columns."""

    def lakehouse(self, root: str | None = None) -> Lakehouse:
        """Create a lakehouse with bronze seeded from the raw tables, in scratch space by default."""
        return Lakehouse(self.spark, root or scratch_folder(self.spark), backlog=self)

    def bronze(self, source: Source) -> DataFrame:
        """Return the source's raw records."""
        return self.table(source.raw_table)

    def silver(self, source: Source, *columns: str, even: bool = False) -> DataFrame:
        """Return the source's key and requested ``columns`` using `build_silver_rows`."""
        return build_silver_rows(self.bronze(source), source, columns, even=even)

    def transactions(self, *columns: str, even: bool = False) -> DataFrame:
        """Return transaction and account ids with the requested silver ``columns``.

        If ``columns`` includes `LABEL_COLUMN`, ``even`` is ignored, because the transactions are
        co-partitioned with their labels.
        """
        silver_columns = [
            name for name in columns if name not in ("account_id", LABEL_COLUMN)
        ]
        if LABEL_COLUMN not in columns:
            return self.silver(TRANSACTIONS, "account_id", *silver_columns, even=even)
        df = self.silver(
            TRANSACTIONS,
            "account_id",
            *silver_columns,
            hash_column_name([TRANSACTIONS.key])
        )
        return with_latest_label(df, self.table(LABELS))

    def owners(self, *columns: str) -> DataFrame:
        """Return each account's ``customer_id`` (null if unmatched) and customer ``columns``."""
        accounts = self.silver(ACCOUNTS, "customer_id")
        return gold.join_account_customers(accounts, self.silver(CUSTOMERS, *columns))

    def activity(self, *columns: str) -> Activity:
        """Build the signal inputs, with additional ``columns`` from `transactions`."""
        inputs = [self.owners(), self.transactions(*SIGNAL_INPUTS, *columns)]
        owners, transactions = run_concurrently(self.spark, materialize, inputs)
        return Activity(transactions, owners, self.table(LOGINS))

    def account_details(self) -> DataFrame:
        """Return gold's account and customer columns, one row per account."""
        accounts = self.silver(ACCOUNTS, *gold.ACCOUNT_COLUMNS)
        return gold.account_details(
            accounts, self.silver(CUSTOMERS, *gold.CUSTOMER_COLUMNS)
        )

    def gold(self, *columns: str) -> DataFrame:
        """Build the gold rows, with additional ``columns`` from `transactions`."""
        transactions = self.transactions(*gold.TRANSACTION_COLUMNS, *columns, even=True)
        return gold.build_gold_rows(
            materialize(transactions), self.account_details(), columns
        )

    def labelled_profiles(self) -> DataFrame:
        """Return each transaction's amount and label joined to its account profile."""
        transactions = materialize(self.transactions("amount", LABEL_COLUMN))
        return gold.with_profile(
            transactions, gold.build_account_profiles(transactions)
        )

    def examples(self) -> DataFrame:
        """Return the labelled examples for the fraud classifier."""
        return select_labelled_examples(self.labelled_profiles()).select(
            *EXAMPLE_COLUMNS
        )
