"""Storage layout of a deployment, and the single source of truth for job paths."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators.unions import union_all
from tallyguard.runtime.files import Folder
from tallyguard.sources.extract import Extract
from tallyguard.sources.feeds import SOURCES, TRANSACTIONS, Feed, Source
from tallyguard.sources.tables import AppendTable, KeyedTable, Partitioning, Table

_MONTHLY_PARTITIONING = Partitioning("txn_month", "date_format(txn_date, 'yyyy-MM')")


@dataclass(frozen=True)
class Lakehouse:
    """Landing folders and bronze, silver, gold and live tables under one root folder.

    ``backlog`` holds historical raw tables that predate this deployment. They seed the bronze
    layer and are read in place. A live table with no partition date is hash-partitioned by key
    into ``buckets`` buckets; each batch rewrites only the affected buckets.
    """

    spark: SparkSession
    root: str
    backlog: Extract | None = None
    buckets: int = 8

    def landing(self, source: Feed) -> str:
        """Return the landing folder for the source's CSV files."""
        return f"{self.root}/landing/{source.name}"

    def bronze(self, source: Feed) -> AppendTable:
        """Return the table of all lines ingested from the source's landing folder, as strings."""
        return AppendTable(self.spark, f"{self.root}/bronze/{source.name}/data")

    def read_bronze(self, source: Source) -> DataFrame:
        """Read all raw records of the source: the union of its backlog and bronze table."""
        bronze_table = self.bronze(source)
        if not self.backlog:
            return bronze_table.read()
        backlog = self.backlog.table(source.raw_table)
        return (
            union_all([backlog, bronze_table.read()])
            if bronze_table.exists()
            else backlog
        )

    def ingest_history(self, source: Feed) -> AppendTable:
        """Return the source's bronze ingestion log, with one row per appended file or overwrite."""
        return AppendTable(self.spark, f"{self.root}/bronze/{source.name}/history")

    def silver(self, source: Source) -> KeyedTable:
        """Return the source's cleaned table, one row per key. Transactions are partitioned like gold."""
        path = f"{self.root}/silver/{source.silver_table}"
        partitioning = (
            _MONTHLY_PARTITIONING if source.name == TRANSACTIONS.name else None
        )
        return KeyedTable(self.spark, path, [source.key], partitioning)

    def quarantine(self, source: Source) -> Table:
        """Return the table of source records that failed validation."""
        return Table(self.spark, f"{self.root}/validated/{source.name}/quarantine")

    def accepted(self, source: Source) -> Table:
        """Return the table of source records that passed validation."""
        return Table(self.spark, f"{self.root}/validated/{source.name}/accepted")

    def gold(self) -> KeyedTable:
        """Return the gold transactions table, partitioned by ``txn_month``.

        Each transaction is enriched with its account, customer, statistics and flag.
        """
        path = f"{self.root}/gold/transactions"
        return KeyedTable(
            self.spark,
            path,
            ["transaction_id"],
            _MONTHLY_PARTITIONING,
            group=["account_id"],
        )

    def profiles(self) -> Table:
        """Return the table of baseline account statistics used to evaluate incoming transactions."""
        return Table(self.spark, f"{self.root}/gold/account_profiles")

    def model(self) -> Table:
        """Return the table of fraud classifier coefficients."""
        return Table(self.spark, f"{self.root}/gold/fraud_model")

    def predictions(self) -> Table:
        """Return the table of predictions from the classifier's latest training run."""
        return Table(self.spark, f"{self.root}/gold/fraud_predictions")

    def scores(self) -> Table:
        """Return the table of classifier scores for all transactions."""
        return Table(self.spark, f"{self.root}/gold/fraud_scores")

    def evaluations(self) -> AppendTable:
        """Return the table of holdout ROC AUC for each trained classifier."""
        return AppendTable(self.spark, f"{self.root}/gold/fraud_evaluations")

    def live(self, name: str) -> AppendTable:
        """Return a table that a streaming job appends to or reads from."""
        return AppendTable(self.spark, f"{self.root}/live/{name}")

    def live_keyed(
        self, name: str, key_cols: Sequence[str], dated_by: str | None = None
    ) -> KeyedTable:
        """Return a table that a streaming job upserts into by ``key_cols``.

        It is partitioned by day if ``dated_by`` is set, and by hash bucket otherwise.
        """
        by_day = Partitioning("day", f"to_date({dated_by})")
        by_bucket = Partitioning(
            "bucket", f"pmod(hash({', '.join(key_cols)}), {self.buckets})"
        )
        path = f"{self.root}/live/{name}"
        return KeyedTable(self.spark, path, key_cols, by_day if dated_by else by_bucket)

    def create_views(self, sources: Sequence[Source] = SOURCES) -> None:
        """Register temporary SQL views over the current bronze, silver and gold data."""
        tables = {
            "gold_transactions": self.gold(),
            "fraud_model": self.model(),
            "fraud_predictions": self.predictions(),
            "fraud_scores": self.scores(),
            "fraud_evaluations": self.evaluations(),
        }
        tables |= {source.silver_table: self.silver(source) for source in sources}
        for name in Folder(self.spark, f"{self.root}/bronze").names():
            tables[f"bronze_{name}"] = self.bronze(Feed(name))
            tables[f"history_{name}"] = self.ingest_history(Feed(name))
        paths = {name: table.path for name, table in tables.items() if table.exists()}
        views = {name: self.spark.read.parquet(path) for name, path in paths.items()}
        if self.backlog:
            views |= {
                f"bronze_{source.name}": self.read_bronze(source) for source in sources
            }
        for name, df in views.items():
            df.createOrReplaceTempView(f"`{name}`")
