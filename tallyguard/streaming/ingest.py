"""Incremental, exactly-once ingestion of CSV files from landing folders into bronze tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.operators.unions import union_all
from tallyguard.plans.bronze import (
    INGEST_METADATA_COLUMNS,
    build_bronze_rows,
    get_source_columns,
    infer_columns,
)
from tallyguard.runtime.scratch import materialize, scratch_scope
from tallyguard.runtime.session import create_literal_df, run_concurrently
from tallyguard.sources import landing
from tallyguard.sources.archive import restore_files
from tallyguard.sources.feeds import Feed
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming.jobs import StreamJob

# Files per batch for jobs that favor throughput over one commit per file.
CATCH_UP_FILES = 1000

_FILE_COLUMNS = ("file_name", "landed_at")
_HISTORY_SCHEMA = {
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "rows_added": "long",
    "rescued_rows": "long",
    "operation": "string",
    "batch": "long",
    "committed_at": "timestamp",
}


def get_or_create_schema(lake: Lakehouse, source: Feed) -> list[str]:
    """Return the columns used to load the source, as defined by its bronze table.

    The first call creates an empty table. After that, only `add_columns` changes the schema.
    """
    bronze = lake.bronze(source)
    if not bronze.exists():
        column_names = source.columns or _infer_source_columns(lake, source)
        schema = {**dict.fromkeys(column_names, "string"), **INGEST_METADATA_COLUMNS}
        return get_source_columns(
            bronze.append(create_literal_df(lake.spark, schema, []))
        )
    return get_source_columns(bronze.read())


def ingest_job(lake: Lakehouse, source: Feed, files_per_batch: int = 1) -> StreamJob:
    """Build a job that appends new files to bronze and records each in the ingest history."""
    lines = landing.stream_lines(lake.spark, lake.landing(source), files_per_batch)
    return StreamJob(lines, lake.bronze(source), _make_batch_writer(lake, source))


def ingest_sources(
    lake: Lakehouse, sources: Sequence[Feed], files_per_batch: int = 1
) -> int:
    """Ingest new files from all ``sources`` concurrently and return the number of rows added.

    Waits for every source to finish and raises if any of them failed.
    """

    def ingest_source(source: Feed) -> int:
        initial_count = _count_loaded_rows(lake, source)
        ingest_job(lake, source, files_per_batch).catch_up()
        return _count_loaded_rows(lake, source) - initial_count

    return sum(run_concurrently(lake.spark, ingest_source, sources))


def ingest_archive(lake: Lakehouse, source: Feed, archive: DataFrame) -> None:
    """Restore and ingest the source's archived files with exactly one commit per file name.

    The stream reads one receipt per restored file name, so a file stored in multiple parts (because
    it is very large or landed twice) is loaded like any other. Load a bronze table with either this
    function or `ingest_job`, not both.
    """
    landing_dir = lake.landing(source)
    write_lines = _make_batch_writer(lake, source)
    restore_files(archive.filter(F.col("src") == source.name), landing_dir)

    def write_batch(file_receipts: DataFrame, batch_id: int) -> None:
        write_lines(
            landing.read_restored(lake.spark, landing_dir, file_receipts), batch_id
        )

    receipts = landing.stream_receipts(lake.spark, landing_dir)
    StreamJob(receipts, lake.bronze(source), write_batch, reads="receipts").catch_up()


def bootstrap_bronze_table(lake: Lakehouse, source: Feed, raw_df: DataFrame) -> None:
    """Initialize the source's bronze table with records that were ingested elsewhere."""
    if lake.bronze(source).exists():
        raise FileExistsError(f"{lake.bronze(source).path} has been started already")
    schema = {
        **dict.fromkeys(get_source_columns(raw_df), "string"),
        **INGEST_METADATA_COLUMNS,
    }
    _overwrite_bronze(
        lake, source, union_all([create_literal_df(lake.spark, schema, []), raw_df])
    )


def add_columns(lake: Lakehouse, source: Feed, new_columns: Sequence[str]) -> DataFrame:
    """Add columns to the source's schema and rebuild its bronze table from the ingested files.

    Previously rescued values move into their new columns. The files must still be in the landing
    folder; files that have not been ingested yet are left for the next run.
    """
    columns = list(dict.fromkeys([*get_or_create_schema(lake, source), *new_columns]))
    landing_dir = lake.landing(source)
    loaded_files = lake.bronze(source).read().select(*_FILE_COLUMNS).distinct()
    history_files = _read_history(lake, source).select(*_FILE_COLUMNS)
    with scratch_scope(lake.spark):
        lines = materialize(
            landing.with_line_number(landing.read_lines(lake.spark, landing_dir))
        )
        landing_headers = materialize(landing.extract_file_headers(lines, landing_dir))
        missing_file = lookup_join(
            loaded_files, landing_headers, _FILE_COLUMNS, "left_anti"
        ).first()
        if missing_file:
            raise FileNotFoundError(
                f"{missing_file.file_name or 'an adopted file'} is not in {landing_dir}"
            )
        headers = broadcast_if_small(
            materialize(
                lookup_join(landing_headers, history_files, _FILE_COLUMNS, "left_semi")
            )
        )
        return _overwrite_bronze(
            lake, source, build_bronze_rows(lines, headers, columns)
        )


def get_write_history(lake: Lakehouse, source: Feed) -> DataFrame:
    """Return one row per appended file or overwrite of the bronze table, versioned from 0.

    ``total_rows`` and ``total_rescued`` are the table's counts after the write.
    """
    order_columns = ("batch", "operation", "committed_at", "file_name")
    writes = (
        _read_history(lake, source)
        .groupBy(*order_columns)
        .agg(
            F.sum("rows_added").alias("rows_written"),
            F.sum("rescued_rows").alias("rescued_rows"),
        )
    )
    # These windows stay small: they contain only one row per write.
    commit_window = Window.orderBy(*order_columns)
    since_overwrite_window = Window.partitionBy("overwrites").orderBy("version")
    return writes.withColumns(
        {
            "version": (F.row_number().over(commit_window) - 1).cast("long"),
            "overwrites": F.count_if(F.col("operation") == "overwrite").over(
                commit_window
            ),
        }
    ).select(
        "version",
        "operation",
        "file_name",
        "rows_written",
        "rescued_rows",
        F.sum("rows_written").over(since_overwrite_window).alias("total_rows"),
        F.sum("rescued_rows").over(since_overwrite_window).alias("total_rescued"),
        "committed_at",
    )


def list_loaded_files(lake: Lakehouse, sources: Sequence[Feed]) -> DataFrame:
    """Return the ingest history by source and file name, versioned from 0 in load order."""
    history = union_all(
        _read_append_history(lake, source).withColumn("src", F.lit(source.name))
        for source in sources
    )
    files = history.groupBy("src", "file_name").agg(
        F.max("batch").alias("batch"),
        F.sum("rows_added").alias("rows_added"),
        F.sum("rescued_rows").alias("rescued_rows"),
        F.max("committed_at").alias("committed_at"),
    )
    load_window = Window.partitionBy("src").orderBy("batch", "file_name")
    return files.select(
        "src",
        "file_name",
        (F.row_number().over(load_window) - 1).cast("long").alias("version"),
        "rows_added",
        "rescued_rows",
        F.sum("rows_added").over(load_window).alias("total_rows"),
        "committed_at",
    )


def _make_batch_writer(
    lake: Lakehouse, source: Feed
) -> Callable[[DataFrame, int], None]:
    """Return a callback that appends a batch of lines to bronze, then updates the history."""
    columns = get_or_create_schema(lake, source)
    bronze = lake.bronze(source)
    history = lake.ingest_history(source)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        if history.has_batch(batch_id):
            return
        # Cache the lines so the files are read only once for both headers and rows.
        lines = landing.with_line_number(lines).cache()
        try:
            headers = landing.collect_batch_headers(lines, lake.landing(source))
            written_df = bronze.append(
                build_bronze_rows(lines, F.broadcast(headers), columns), batch_id
            )
        finally:
            lines.unpersist()
        # Include the headers so that files with no data rows still get a history entry.
        file_rows = union_all(
            [
                headers.select(*_FILE_COLUMNS),
                written_df.select(*_FILE_COLUMNS, *_row_count_columns()),
            ]
        )
        history.append(_build_history_entries(file_rows, "append", batch_id), batch_id)

    return write_batch


def _overwrite_bronze(lake: Lakehouse, source: Feed, df: DataFrame) -> DataFrame:
    """Overwrite the bronze table and add a history entry ordered after the last batch."""
    written_df = lake.bronze(source).overwrite(df)
    last_batch_id = (
        _read_history(lake, source)
        .agg(F.coalesce(F.max("batch"), F.lit(-1)))
        .first()[0]
    )
    placeholder_df = create_literal_df(
        lake.spark,
        {name: _HISTORY_SCHEMA[name] for name in _FILE_COLUMNS},
        [[None, None]],
    )
    rows_to_count = union_all(
        [placeholder_df, written_df.select(*_row_count_columns())]
    )
    lake.ingest_history(source).append(
        _build_history_entries(rows_to_count, "overwrite", last_batch_id)
    )
    return written_df


def _infer_source_columns(lake: Lakehouse, source: Feed) -> list[str]:
    lines = landing.with_line_number(
        landing.read_lines(lake.spark, lake.landing(source))
    )
    column_names = infer_columns(
        landing.extract_file_headers(lines, lake.landing(source))
    )
    if not column_names:
        raise FileNotFoundError(
            f"no file in {lake.landing(source)} names the feed's columns"
        )
    return column_names


def _read_history(lake: Lakehouse, source: Feed) -> DataFrame:
    table = lake.ingest_history(source)
    return (
        table.read()
        if table.exists()
        else create_literal_df(lake.spark, _HISTORY_SCHEMA, [])
    )


def _read_append_history(lake: Lakehouse, source: Feed) -> DataFrame:
    return _read_history(lake, source).filter(F.col("operation") == "append")


def _count_loaded_rows(lake: Lakehouse, source: Feed) -> int:
    if not lake.ingest_history(source).exists():
        return 0
    return _read_append_history(lake, source).agg(F.sum("rows_added")).first()[0] or 0


def _row_count_columns() -> list[Column]:
    return [F.col("rescued"), F.lit(True).alias("is_row")]


def _build_history_entries(df: DataFrame, operation: str, batch_id: int) -> DataFrame:
    return df.groupBy(*_FILE_COLUMNS).agg(
        F.count("is_row").alias("rows_added"),
        F.count("rescued").alias("rescued_rows"),
        F.lit(operation).alias("operation"),
        F.lit(batch_id).cast("long").alias("batch"),
        F.current_timestamp().alias("committed_at"),
    )
