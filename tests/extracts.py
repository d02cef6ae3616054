"""Builders for small test extracts. All people, accounts and corrupt values are synthetic."""

import csv
import io
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyguard.sources.extract import ARRIVAL_COLUMNS
from tallyguard.sources.feeds import SOURCES

_TEXT, _TIME = pa.string(), pa.timestamp("us")
SCHEMAS = {
    **{
        s.raw_table: {**dict.fromkeys(s.columns, _TEXT), "landed_at": _TIME}
        for s in SOURCES
    },
    "landing_lines": {
        "line_id": pa.int64(),
        "src": _TEXT,
        "file_name": _TEXT,
        "landed_at": _TIME,
        "header": _TEXT,
        "line": _TEXT,
    },
    "login_attempts": {
        "attempt_id": pa.int64(),
        "customer_id": _TEXT,
        "attempted_at": _TIME,
        "outcome": _TEXT,
        "device_id": _TEXT,
        "received_at": _TIME,
    },
    "fraud_labels": {
        "transaction_id": _TEXT,
        "fraud_label": pa.int32(),
        "labelled_at": _TIME,
    },
    "fraud_rules": {
        "rule_id": pa.int64(),
        **dict.fromkeys(("rule_name", "txn_type", "account_type", "status"), _TEXT),
        "risk_category": _TEXT,
        "min_amount": pa.float64(),
        "max_txn_count": pa.int64(),
        "high_value_only": pa.bool_(),
        "enabled": pa.bool_(),
    },
}

# Covers the cutoff dates, a leap day, a DST transition and a gap of several months.
_DAYS = [
    datetime(2023, 9, 30),
    *[datetime(2024, 2, day) for day in (1, 2, 17, 18, 19, 20, 27, 28, 29)],
    *[datetime(2024, 3, day) for day in (1, 10, 15, 16, 31)],
]
# Offsets from midnight that produce ties and gaps of exactly 3,600 or 3,601 seconds.
_SECONDS = [0, 0, 1, 899, 900, 3599, 3600, 3601, 7200, 9000, 10800, 84600, 86399]
_EDGE_CASE_IDS = [None, "", " ", "a1", "A1 ", "Ａ", "\U0001d400"]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "$5.00",
        "(5.00)",
        "5d",
        "0x10",
        "1 0",
    ),
    *("1e3", ".5", "+7", " 12\t", "1,2,3", "-40.25", "0", "9,999,999.99", "0.0001"),
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "30-02-2024",
    "2024-2-1",
    " 2024-02-01",
    "2024-02-01\n",
]
_LOGIN_OUTCOMES = [
    "failed",
    " FAILED ",
    "Failed",
    "failed\t",
    "success ",
    "timeout",
    None,
]
_FRAUD_LABEL_VALUES = [0, 0, 0, 1, 2, None]


def write_extract(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_extract_before(extract_dir: str, cutoff_date: str, output_dir: Path) -> str:
    """Copy an extract, excluding rows that arrived on or after ``cutoff_date``."""
    for name in SCHEMAS:
        arrival_column = ARRIVAL_COLUMNS.get(name)
        filters = (
            [(arrival_column, "<", datetime.fromisoformat(cutoff_date))]
            if arrival_column
            else None
        )
        table = pq.read_table(f"{extract_dir}/{name}.parquet", filters=filters)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's schema."""
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def format_csv_line(
    values: Sequence[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Format one CSV record using the standard library's writer."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality banking data with frequent ties, duplicates and boundary values."""
    rng = Random(seed)
    raw_tables = {
        "raw_accounts": _accounts(rng),
        "raw_bank_details": _generate_clients(rng),
        "raw_customers": _generate_customers(rng),
        "raw_transactions": _generate_transactions(rng),
    }
    tables = {
        **raw_tables,
        "login_attempts": _generate_logins(rng),
        "fraud_labels": _generate_labels(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return {
        **tables,
        "landing_lines": _generate_landing_lines(rng, raw_tables),
        "fraud_rules": _RULES,
    }


def _maybe_edge_case(
    rng: Random, default: str | None, edge_cases: Sequence[str | None]
) -> str | None:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_skewed_id(rng: Random, prefix: str, count: int) -> str:
    """Generate a skewed ID. The first ID is a hot key that gets over a third of all draws."""
    return f"{prefix}{1 if rng.random() < 0.35 else int(count ** rng.random()) + 1}"


def _generate_transactions(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        txn_ts = rng.choice(_DAYS) + timedelta(seconds=rng.choice(_SECONDS))
        midnight = txn_ts.replace(hour=0, minute=0, second=0)
        late_arrivals = [
            txn_ts + timedelta(hours=72, seconds=offset) for offset in (0, 1, 3_000_000)
        ]
        amount = rng.choice(
            ["0.10", "19.99", "20", f"{rng.lognormvariate(4, 1.5):,.2f}"]
        )
        rows.append(
            (
                _maybe_edge_case(
                    rng, f"T{rng.randrange(2500)}", [*_EDGE_CASE_IDS, "T1"]
                ),
                _maybe_edge_case(
                    rng, _generate_skewed_id(rng, "A", 60), _EDGE_CASE_IDS
                ),
                _maybe_edge_case(
                    rng, f"{txn_ts:%Y-%m-%d}", [*_EDGE_CASE_DATES, "01-02-2024"]
                ),
                rng.choice(
                    ["Purchase", " purchase ", "TRANSFER", "transfer\t", "", None]
                ),
                _maybe_edge_case(rng, amount, _EDGE_CASE_AMOUNTS),
                _maybe_edge_case(
                    rng, f"{txn_ts:%H:%M:%S}", [None, "24:00:00", "1:00:00", "10:00:60"]
                ),
                _maybe_edge_case(
                    rng, "Estavia", [None, "", " ", "ÉSTAVIA ", "Дальния", "Isle, The"]
                ),
                rng.choice([None, "", 'the "best", café', "x" * 3000]),
                rng.choice(
                    [
                        txn_ts,
                        midnight,
                        *[midnight + timedelta(days=1)] * 4,
                        *late_arrivals,
                    ]
                ),
            )
        )
    # One account has a constant amount; in another, the last amount is exactly at the threshold.
    constant_amounts = [("STEADY", "0.1")] * 12
    boundary_amounts = [
        ("BORDER", amount) for amount in ["0.1"] * 4 + ["0.2"] * 3 + ["0.3", "0.4"]
    ]
    for i, (account_id, amount) in enumerate(constant_amounts + boundary_amounts):
        day = _DAYS[i % len(_DAYS)]
        rows.append(
            (
                f"S{i}",
                account_id,
                f"{day:%Y-%m-%d}",
                "fee",
                amount,
                "08:00:00",
                "X",
                "",
                day,
            )
        )
    return rows


def _accounts(rng: Random) -> list[tuple]:
    rows = [
        (
            _maybe_edge_case(rng, f"A{rng.randrange(2, 50)}", _EDGE_CASE_IDS),
            _maybe_edge_case(rng, f"C{rng.randrange(1, 24)}", _EDGE_CASE_IDS),
            rng.choice(["Savings", "savings ", "checking", " loan", "", None]),
            rng.choice(["active", "ACTIVE", " Frozen", "  ", None]),
            _maybe_edge_case(rng, "2019-05-06", _EDGE_CASE_DATES),
            rng.choice([*_DAYS[:2], datetime(2024, 4, 1)]),
        )
        for _ in range(110)
    ]
    return [*rows, ("A1", "C1", "business", "active", "2001-01-01", _DAYS[0])]


def _generate_customers(rng: Random) -> list[tuple]:
    return [
        (
            _maybe_edge_case(rng, _generate_skewed_id(rng, "C", 40), _EDGE_CASE_IDS),
            rng.choice(["Ann Example", " Bo Sample ", None]),
            rng.choice([f"User{rng.randrange(25)}@mail.test ", "none", "", None]),
            _maybe_edge_case(rng, "29-02-1980", [*_EDGE_CASE_DATES, "01-01-1500"]),
            rng.choice(["Low", "low ", "HIGH", "", None]),
            _maybe_edge_case(rng, f"{rng.choice(_DAYS):%d-%m-%Y}", _EDGE_CASE_DATES),
            rng.choice([*_DAYS[:2], datetime(2024, 4, 1)]),
        )
        for _ in range(170)
    ]


def _generate_clients(rng: Random) -> list[tuple]:
    dates = [
        "5-6-2012",
        "06-25-2012",
        "2012-6-5",
        "13-13-2012",
        "5/6/2012",
        "5-6-12",
        *_EDGE_CASE_DATES,
    ]
    return [
        (
            _maybe_edge_case(rng, f"K{rng.randrange(40)}", _EDGE_CASE_IDS),
            rng.choice(dates),
            rng.choice(["F", " m", "", None]),
            rng.choice(["ÉSTAVIA", "Isle, The", None]),
            rng.choice(_DAYS[:2]),
        )
        for _ in range(80)
    ]


def _generate_logins(rng: Random) -> list[tuple]:
    rows = []
    for attempt_id in rng.sample(range(10**12), 1100):
        offset = timedelta(
            seconds=rng.choice(_SECONDS), microseconds=rng.choice([0, 1, -1])
        )
        attempted_at = rng.choice(_DAYS) + offset
        delay = rng.choice(
            [0, 5, 5, 5, 3600, 3600.000001, 72 * 3600, 72 * 3600 + 1, -1, -(10**6)]
        )
        rows.append(
            (
                attempt_id,
                _maybe_edge_case(
                    rng, _generate_skewed_id(rng, "C", 45), _EDGE_CASE_IDS
                ),
                attempted_at if rng.random() < 0.95 else None,
                rng.choice(_LOGIN_OUTCOMES),
                _maybe_edge_case(
                    rng, f"D{rng.randrange(900)}", [None, "", " ", *["SHARED"] * 9]
                ),
                attempted_at + timedelta(seconds=delay),
            )
        )
    return rows


def _generate_labels(rng: Random) -> list[tuple]:
    return [
        (
            f"T{rng.randrange(2600)}",
            rng.choice(_FRAUD_LABEL_VALUES),
            rng.choice(_DAYS[8:12]),
        )
        for _ in range(4000)
    ]


def _generate_landing_lines(
    rng: Random, raw_tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate landing files for each source with malformed headers and lines, but valid quoting."""
    files = []
    for source in SOURCES:
        key_column, *other_columns = source.columns
        headers = {
            "plain.csv": source.columns,
            "_50% {odd}+name é/*.csv": [
                f" ({name.upper().replace('_', '-')}) " for name in other_columns
            ],
            "wider.csv": [
                *reversed(other_columns),
                key_column,
                "Channel",
                "Fee (Local)",
            ],
            "twice.csv": [
                key_column,
                "",
                'say "hi", twice',
                *other_columns,
                key_column.title(),
            ],
        }
        for day, (name, header) in enumerate(headers.items(), start=3):
            lines = ["", "   ", "\t", ",", format_csv_line(header)]
            for row in rng.sample(raw_tables[source.raw_table], 25):
                values = dict(zip(source.columns, row))
                fields = [values.get(column, rng.choice(row[:-1])) for column in header]
                fields = rng.choice([fields] * 4 + [fields[:2], [*fields, "surplus"]])
                line = format_csv_line(
                    fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
                )
                lines += [line.replace("\n", "")] * rng.choice([1, 1, 2])
            files.append(
                (
                    source.name,
                    name,
                    datetime(2024, 4, day),
                    format_csv_line(header),
                    lines,
                )
            )
    files += [
        (
            "transactions",
            "blank.csv",
            datetime(2024, 4, 2),
            "transaction_id",
            ["", " "],
        ),
        (
            "transactions",
            "plain.csv",
            datetime(2024, 4, 7),
            "amount,transaction_id",
            ["5,T1"],
        ),
        ("Transactions", "foreign.csv", datetime(2024, 4, 2), "transaction_id", ["T2"]),
    ]
    lines = [
        (*file_metadata, line) for *file_metadata, lines in files for line in lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


_RULES = [
    (1, "everything", None, None, None, None, None, None, None, False),
    (2, "at the limit", None, None, None, None, 20.0, None, False, True),
    (3, "padded", " Transfer ", "SAVINGS", None, None, None, None, None, True),
    (4, "blank status", None, None, " ", None, None, None, None, True),
    (5, "outsized", None, None, None, "high", None, None, True, True),
    (6, "short history", None, None, None, None, None, 3, None, True),
    (7, "draft", "purchase", None, "active", None, 0.1, None, None, None),
    (8, "never", "cheque", None, None, None, None, None, None, True),
]
