"""Read and write indexed WARC archives, deduplicating payloads with revisit records.

An archive is a directory containing ``records/*.warc.gz``, with one gzip member per record, and the
two-level ``index`` built by `capture_index`. Executors read and write the files directly, so the
directory must be on a file system accessible to both Spark and Arrow.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.capture_index import (
    LOCATION_SCHEMA,
    find_captures,
    url_key,
    write_index,
)
from tallyguard.llm.columns import null_to_empty
from tallyguard.llm.gzip_members import read_members, write_members
from tallyguard.llm.tasks import map_rows
from tallyguard.llm.warc_records import (
    CAPTURE_SCHEMA,
    build_capture_record,
    build_warcinfo_record,
    parse_capture,
)
from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.runtime.scratch import materialize
from tallyguard.runtime.tuning import get_shuffle_partitions

# Records that start in the same chunk of a file are read by the same task.
_CHUNK_BYTES = 2**20


def write_archive(
    pages_df: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**28,
    block_lines: int = 1000,
) -> None:
    """Write every row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new archive at ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is stored as a
    response record and the rest as revisit records. Rows tied for that ID are all stored as
    responses, and a revisit never references a null ID. Null IDs and URLs are read back as null.
    Other columns are ignored. ``date`` is the crawl timestamp.
    """
    payload = F.col("payload")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn(
        "digest", F.when(F.length(payload) >= min_revisit_bytes, F.sha2(payload, 256))
    )
    originals_df = materialize(
        payloads_df.filter(F.length(payload) >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter((F.col("copies") > 1) & F.col("original.page_id").isNotNull())
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records_df = lookup_join(
        payloads_df, broadcast_if_small(originals_df), ["digest"]
    ).select(
        url_key("url").alias("key"),
        "page_id",
        "url",
        "payload",
        F.when(~is_original, F.col("original")).alias("original"),
    )
    write_partition = partial(_write_records, f"{folder}/records", date, file_bytes)
    captures_df = materialize(
        map_rows(records_df, write_partition, f"key string, {LOCATION_SCHEMA}")
    )
    write_index(captures_df, f"{folder}/index", block_lines)


def read_captures(urls_df: DataFrame, folder: str) -> DataFrame:
    """Read the archive records that match a ``url`` in ``urls_df`` on `url_key`, each exactly once.

    The output columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1), plus ``payload`` for responses and ``refers_to`` and
    ``refers_to_url`` for revisits. A null ``url`` matches pages archived without a URL. Only the
    byte ranges of matching records are read.
    """
    locations_df = find_captures(
        urls_df.select(url_key("url").alias("key")), f"{folder}/index"
    )
    # Each small location row expands to a full record, so partitions must not be coalesced by size.
    repartitioned_df = locations_df.repartition(
        get_shuffle_partitions(urls_df.sparkSession),
        "file",
        F.floor(F.col("offset") / _CHUNK_BYTES),
    )
    read_partition = partial(_read_records, f"{folder}/records")
    return map_rows(
        repartitioned_df.sortWithinPartitions("file", "offset"),
        read_partition,
        CAPTURE_SCHEMA,
    )


def _write_records(
    folder: str, date: str, size: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    records = ((key, build_capture_record(date, *page)) for key, *page in rows)
    return write_members(
        folder, ".warc.gz", records, size, lead=build_warcinfo_record(date)
    )


def _read_records(folder: str, places: Iterator[tuple]) -> Iterator[tuple]:
    return (parse_capture(record) for _, record in read_members(folder, places))
