"""Queries that ingest an extract's archived CSV files into bronze and inspect those files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators.joins import lookup_join
from tallyguard.operators.unions import union_all
from tallyguard.plans import bronze
from tallyguard.queries.bank import Bank
from tallyguard.runtime.scratch import scratch_folder
from tallyguard.runtime.session import create_literal_df, run_concurrently
from tallyguard.sources.archive import restore_landing_files
from tallyguard.sources.extract import LANDING_ARCHIVE, Extract
from tallyguard.sources.feeds import SOURCES, TRANSACTIONS, Feed, get_feed
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming import ingest

# Columns added to the transaction feed since its original schema.
NEW_COLUMNS = ("channel", "fee_local")


def bronze_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    src: str = TRANSACTIONS.name,
    files_per_batch: int = 1,
) -> DataFrame:
    """Stream one source's files into an empty bronze table and return that table.

    Each non-blank line becomes one row of strings. A line that does not match the source's schema
    is also preserved in full in ``rescued``, so schema drift never fails the load.
    """
    source = get_feed(src)
    lake = _ingest_into_lakehouse(Bank(spark, data_dir), [source], files_per_batch)
    return lake.bronze(source).read().drop("landed_at")


def bronze_ingest_all_sources(
    spark: SparkSession, data_dir: str, sources: Sequence[Feed] = SOURCES
) -> DataFrame:
    """Ingest all sources concurrently, each with its own table and checkpoint, and profile them.

    Returns one row per source and column, with the table's total and rescued row counts and the
    column's populated and distinct value counts. This exposes columns a feed no longer populates.
    """
    lake = _ingest_into_lakehouse(Bank(spark, data_dir), sources)
    summaries = {
        feed.name: bronze.summarize_columns(lake.bronze(feed).read())
        for feed in sources
    }
    return union_all(
        df.select(F.lit(src).alias("src"), "*") for src, df in summaries.items()
    )


def bronze_ingest_inferred(
    spark: SparkSession, data_dir: str, src: str = TRANSACTIONS.name
) -> DataFrame:
    """Ingest a feed with no declared schema and profile each column of the result.

    The schema is inferred from the headers of the files present on the first run and reused
    afterwards. Use this to explore a new feed. A feed with no files yields an empty profile.
    """
    bank, feed = Bank(spark, data_dir), Feed(src)
    if bank.table(LANDING_ARCHIVE).filter(F.col("src") == src).isEmpty():
        return create_literal_df(spark, bronze.SUMMARY_COLUMNS, [])
    lake = _ingest_into_lakehouse(bank, [feed], ingest.CATCH_UP_FILES)
    return bronze.summarize_columns(lake.bronze(feed).read())


def ingest_history(
    spark: SparkSession, data_dir: str, sources: Sequence[Feed] = SOURCES
) -> DataFrame:
    """Ingest all sources one file at a time and report how many rows each file added to bronze.

    ``version`` numbers a source's files from 0 in load order, and ``total_rows`` is the table's row
    count after that file. A file containing only blank lines is listed with zero rows.
    """
    archive_df = Bank(spark, data_dir).table(LANDING_ARCHIVE)
    lake = Lakehouse(spark, scratch_folder(spark))
    run_concurrently(
        spark, lambda source: ingest.ingest_archive(lake, source, archive_df), sources
    )
    return ingest.list_loaded_files(lake, sources).drop("committed_at")


def overwrite_with_new_columns(
    spark: SparkSession, data_dir: str, new_columns: Sequence[str] = NEW_COLUMNS
) -> DataFrame:
    """Ingest the transaction files, then overwrite the bronze table with ``new_columns`` added.

    Lines that were rescued only because of those columns are no longer rescued.
    """
    lake = _ingest_into_lakehouse(
        Bank(spark, data_dir), [TRANSACTIONS], ingest.CATCH_UP_FILES
    )
    return ingest.add_columns(lake, TRANSACTIONS, new_columns).drop("landed_at")


def table_write_history(
    spark: SparkSession,
    data_dir: str,
    widened_on: str = "2024-04-07",
    new_columns: Sequence[str] = NEW_COLUMNS,
) -> DataFrame:
    """Return the write history of a bronze table overwritten with new columns between two loads.

    File names that first landed before ``widened_on`` are appended before the overwrite, the others
    after it. The totals are the table's row count and rescued row count after each write.
    """
    bank = Bank(spark, data_dir)
    lake = Lakehouse(spark, scratch_folder(spark))
    archive_df = bank.table(LANDING_ARCHIVE)
    join_keys = ["src", "file_name"]
    early_files_df = (
        bank.before(widened_on).table(LANDING_ARCHIVE).select(join_keys).distinct()
    )
    ingest.ingest_archive(
        lake,
        TRANSACTIONS,
        lookup_join(archive_df, early_files_df, join_keys, "left_semi"),
    )
    ingest.add_columns(lake, TRANSACTIONS, new_columns)
    ingest.ingest_archive(
        lake,
        TRANSACTIONS,
        lookup_join(archive_df, early_files_df, join_keys, "left_anti"),
    )
    return ingest.get_write_history(lake, TRANSACTIONS).drop("committed_at")


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw name in each file header with its normalized column name.

    Names are trimmed and lower-cased; spaces, hyphens and equals signs become underscores;
    brackets, semicolons and commas are removed. ``collides`` flags names in one header that are
    equal after normalization; only the first of them is loaded.
    """
    return bronze.parse_header_columns(Bank(spark, data_dir).table(LANDING_ARCHIVE))


def rescued_fields(
    spark: SparkSession, data_dir: str, sources: Sequence[Feed] = SOURCES
) -> DataFrame:
    """Return the field values that map to no bronze column, so that they can be recovered.

    ``reason`` indicates whether the field is beyond the end of the header (``surplus``), is not in
    the source's schema (``unknown_column``), or has a duplicate column name (``repeated_column``).
    """
    archive_df = Bank(spark, data_dir).table(LANDING_ARCHIVE)
    return bronze.find_unmapped_fields(
        archive_df, {source.name: source.columns for source in sources}
    )


def schema_drift(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Feed] = SOURCES,
    root: str | None = None,
) -> DataFrame:
    """Report each file's added, missing and reordered columns against its source's stored schema.

    Schemas are read from the lakehouse at ``root``; if it is omitted, a new lakehouse is created.
    """
    lake = Lakehouse(spark, root or scratch_folder(spark))
    stored_schemas = run_concurrently(
        spark,
        lambda source: (source.name, ingest.get_or_create_schema(lake, source)),
        sources,
    )
    return bronze.detect_header_drift(
        Bank(spark, data_dir).table(LANDING_ARCHIVE), dict(stored_schemas)
    )


def _ingest_into_lakehouse(
    extract: Extract, sources: Sequence[Feed], files_per_batch: int = 1
) -> Lakehouse:
    lake = Lakehouse(extract.spark, scratch_folder(extract.spark))
    restore_landing_files(lake, extract, sources)
    ingest.ingest_sources(lake, sources, files_per_batch)
    return lake
