"""Definitions of the bank's feeds: raw columns and per-column cleaning rules.

To add a feed, define a `Source` and include it in the list passed to the job.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tallyguard.functions import dates
from tallyguard.functions.money import parse_amount
from tallyguard.functions.text import normalize_category


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed of CSV files ingested into one bronze table.

    Attributes:
        name: the name of the feed's landing folder and bronze table.
        columns: the raw string columns. If empty, they are inferred from the first files' headers.
    """

    name: str
    columns: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False, kw_only=True)
class Source(Feed):
    """A feed that is also cleaned into a silver table. Its first column is the primary key.

    Attributes:
        raw_table: the name of the feed's table in an extract.
        silver_table: the name of the cleaned table.
        silver_columns: the columns of the cleaned table, excluding any added by schema evolution.
        cleaning: returns the expression for each silver column that is not passed through as is.
        parsed: the cleaned columns in which unparseable values become null.
        version_date: a parsed column that orders versions, taking precedence over landing time.
        built_from: maps each derived silver column to the last raw column it depends on.
    """

    raw_table: str
    silver_table: str
    silver_columns: tuple[str, ...]
    cleaning: Callable[[], dict[str, Column]]
    parsed: tuple[str, ...] = ()
    version_date: str | None = None
    built_from: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key column, which identifies a record across versions."""
        return self.columns[0]


# The bank's four feeds. Folder, column and table names and date formats follow its conventions.
ACCOUNTS = Source(
    name="account",
    columns=("account_id", "customer_id", "account_type", "status", "opened_at"),
    raw_table="raw_accounts",
    silver_table="stg_accounts",
    silver_columns=("account_id", "customer_id", "account_type", "status", "opened_at"),
    cleaning=lambda: {
        "account_type": normalize_category("account_type"),
        "status": normalize_category("status"),
        "opened_at": dates.parse_date("opened_at", dates.YEAR_FIRST),
    },
    parsed=("opened_at",),
)

BANK_DETAILS = Source(
    name="bank_details",
    columns=("client_id", "joined_bank", "gender", "country"),
    raw_table="raw_bank_details",
    silver_table="stg_clients",
    silver_columns=("client_id", "joined_bank", "gender", "country"),
    cleaning=lambda: {
        "joined_bank": dates.parse_date(
            "joined_bank",
            dates.UNPADDED_YEAR_FIRST,
            dates.UNPADDED_DAY_FIRST,
            dates.UNPADDED_MONTH_FIRST,
        ),
        "gender": normalize_category("gender"),
        "country": normalize_category("country"),
    },
    parsed=("joined_bank",),
)

CUSTOMERS = Source(
    name="customer",
    columns=("customer_id", "full_name", "email", "dob", "risk_category", "updated_at"),
    raw_table="raw_customers",
    silver_table="stg_customers",
    silver_columns=(
        "customer_id",
        "full_name",
        "email",
        "dob",
        "risk_category",
        "updated_at",
    ),
    cleaning=lambda: {
        "email": normalize_category("email"),
        "dob": dates.parse_date("dob", dates.DAY_FIRST),
        "risk_category": normalize_category("risk_category"),
        "updated_at": dates.parse_date("updated_at", dates.DAY_FIRST),
    },
    parsed=("dob", "updated_at"),
    version_date="updated_at",
)

TRANSACTIONS = Source(
    name="transactions",
    columns=(
        "transaction_id",
        "account_id",
        "txn_date",
        "txn_type",
        "amount",
        "txn_time",
        "country",
        "description",
    ),
    raw_table="raw_transactions",
    silver_table="stg_transactions",
    silver_columns=(
        "transaction_id",
        "account_id",
        "txn_date",
        "txn_ts",
        "txn_type",
        "amount",
        "country",
        "description",
    ),
    cleaning=lambda: {
        "txn_date": dates.parse_date("txn_date", dates.YEAR_FIRST),
        "txn_ts": dates.parse_timestamp("txn_date", "txn_time"),
        "txn_type": normalize_category("txn_type"),
        "amount": parse_amount("amount"),
        "country": normalize_category("country"),
    },
    parsed=("txn_date", "amount"),
    built_from={"txn_ts": "txn_time"},
)

SOURCES = (ACCOUNTS, BANK_DETAILS, CUSTOMERS, TRANSACTIONS)


def get_feed(name: str) -> Feed:
    """Look up a feed by name in `SOURCES`, falling back to a `Feed` with no declared columns."""
    return next((source for source in SOURCES if source.name == name), Feed(name))
