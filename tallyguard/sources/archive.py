"""Restore archived landing lines to CSV files for ingestion."""

from collections.abc import Sequence
from secrets import randbits

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.runtime.scratch import materialize
from tallyguard.runtime.session import run_concurrently
from tallyguard.runtime.tuning import estimate_task_count
from tallyguard.sources import landing
from tallyguard.sources.extract import LANDING_ARCHIVE, Extract
from tallyguard.sources.feeds import Source
from tallyguard.sources.lakehouse import Lakehouse

LINES_PER_PART = 2_000_000

_FILE_COLUMNS = ("file_name", "landed_at", "header")


def restore_landing_files(
    lake: Lakehouse, extract: Extract, sources: Sequence[Source]
) -> None:
    """Restore the extract's archived lines as CSV files in each source's landing folder."""
    archive = extract.table(LANDING_ARCHIVE)

    def restore_source(source: Source) -> None:
        restore_files(archive.filter(F.col("src") == source.name), lake.landing(source))

    run_concurrently(lake.spark, restore_source, sources)


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Rebuild the original CSV files from archived lines and write them to a landing folder.

    ``archive`` must have ``file_name``, ``landed_at``, ``header``, ``line_id`` and ``line``. Files
    with more than ``lines_per_part`` lines are split into parts, each with the header, so that no
    single task writes a huge file. Records must be single-line, so line breaks become spaces.

    Once all files are written, a receipt marks each as restored, and later runs skip it. Stop
    ingestion for the folder while restoring. Rerun a failed restore to resume it: parts that were
    already committed are kept.
    """
    num_parts = F.ceil(F.count("*") / lines_per_part).alias("parts")
    labels = {"delivery": landing.delivery_label(), "landing": landing.landing_label()}
    archived_files = archive.groupBy(*_FILE_COLUMNS).agg(num_parts).withColumns(labels)
    restored_files = landing.read_receipts(archive.sparkSession, folder)
    pending_files = lookup_join(
        archived_files, restored_files, restored_files.columns, "left_anti"
    )
    existing_parts = landing.list_existing_parts(archive.sparkSession, folder)
    files = materialize(lookup_join(pending_files, existing_parts, list(labels)))

    part_label = F.concat_ws("_", "landing", "part").alias("piece")
    is_missing = "array_contains(in_place, part) IS NOT TRUE"
    headers = (
        files.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter(is_missing)
        .select("delivery", part_label, F.col("header").alias("line"))
    )
    lines = (
        lookup_join(archive, broadcast_if_small(files), _FILE_COLUMNS, "inner")
        .withColumn("part", F.pmod(F.xxhash64("line_id"), "parts"))
        .filter(is_missing)
        .select("delivery", part_label, "line", "line_id")
        .unionByName(headers, allowMissingColumns=True)
        .transform(_repartition_by_part, estimate_task_count(archive))
        .sortWithinPartitions("delivery", "piece", F.asc_nulls_first("line_id"))
        .select(
            "delivery", "piece", F.regexp_replace("line", r"[\r\n]", " ").alias("line")
        )
    )
    _create_append_writer(lines).partitionBy("delivery", "piece").text(folder)
    receipts = files.select("delivery", *restored_files.columns).repartition("delivery")
    _create_append_writer(receipts).partitionBy("delivery").json(
        landing.receipts_folder(folder)
    )


def _repartition_by_part(lines: DataFrame, tasks: int | None) -> DataFrame:
    """Colocate the lines of each file part, using range partitioning if ``tasks`` is set.

    Range partitioning limits each task to an even share plus at most one part. Hash partitioning
    can put several large parts in one task, and Spark coalesces partitions by compressed size.
    """
    partition_cols = ("delivery", "piece")
    return (
        lines.repartitionByRange(tasks, *partition_cols)
        if tasks
        else lines.repartition(*partition_cols)
    )


def _create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append writer with a random application attempt ID.

    A separate ID prevents the write from committing pending files left by a failed write.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", randbits(31)
    )
