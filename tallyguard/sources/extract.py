"""Read an extract of the bank's tables, each a Parquet file or folder named ``<name>.parquet``."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.dates import instant
from tallyguard.functions.text import with_clean_names
from tallyguard.sources.feeds import SOURCES

LANDING_ARCHIVE = "landing_lines"
LOGINS = "login_attempts"
LABELS = "fraud_labels"
RULES = "fraud_rules"

# Arrival timestamp column (when the bank received the row) for each incremental table.
ARRIVAL_COLUMNS = {
    **{source.raw_table: "landed_at" for source in SOURCES},
    LANDING_ARCHIVE: "landed_at",
    LOGINS: "received_at",
    LABELS: "labelled_at",
}


@dataclass(frozen=True)
class Extract:
    """The tables in ``folder``, optionally filtered to an arrival time range."""

    spark: SparkSession
    folder: str
    arrived_from: str | None = None
    arrived_before: str | None = None

    def before(self, timestamp: str) -> Self:
        """Return a copy limited to rows that arrived strictly before ``timestamp``."""
        return replace(self, arrived_before=timestamp)

    def since(self, timestamp: str) -> Self:
        """Return a copy limited to rows that arrived at or after ``timestamp``."""
        return replace(self, arrived_from=timestamp)

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, normalize its column names and apply any arrival time filters."""
        df = with_clean_names(self.spark.read.parquet(self.path(name)))
        arrival_col = ARRIVAL_COLUMNS.get(name)
        if arrival_col and self.arrived_from:
            df = df.filter(F.col(arrival_col) >= instant(self.arrived_from))
        if arrival_col and self.arrived_before:
            df = df.filter(F.col(arrival_col) < instant(self.arrived_before))
        return df
