"""Test helpers for building small tables of synthetic text."""

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}
EDGE_CASE_TEXTS = [
    *(None, "", " \t\n\x0b\x0c\r", "one"),
    *("Ünï \U0001f600\xa0x\x1cy \u2028 İ", "a\x00b", "a " * 9),
]


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema. Omitted columns are null."""
    records = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame, adding string ``extra_columns`` to test name collisions."""
    table = to_arrow_table(table_name, rows)
    for column in extra_columns:
        table = table.append_column(column, pa.array(["clash"] * len(rows), _TEXT))
    return spark.createDataFrame(table).repartition(3)


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Enumerate ``texts`` and `EDGE_CASE_TEXTS`, then add a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (len(rows) - 1, "another text under the same id"),
        (None, texts[0]),
    ]


def get_sample_folder(scale_factor: str = "sf0.01") -> str:
    """Return the directory of the sample corpus tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def read_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    table = pq.read_table(
        f"{get_sample_folder(scale_factor)}/{table_name}.parquet",
        columns=list(SCHEMAS[table_name]),
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate text from random synthetic words that rarely repeat."""
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def sha256(content: str | bytes) -> str:
    """Return the lowercase SHA-256 hex digest."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_rows_equal(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)
