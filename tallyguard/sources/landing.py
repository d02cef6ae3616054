"""Read the CSV files in a source's landing folder line by line.

A file added directly to the folder keeps its name and uses its modification time as landing time.
Files restored from an archive are stored under ``delivery=<name hash>/piece=<landing time>_...``.
The original name may be too long or unsafe for a path, so it is recorded in a receipt (a JSON
completion marker) in a sibling folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.dates import epoch_microsecond, from_epoch_microsecond
from tallyguard.operators.joins import lookup_join
from tallyguard.runtime.files import Folder

_RESTORED_PATH_PATTERN = r"/delivery=(\w+)/piece=(-?\d+)_[^/]*/[^/]+\z"
_PART_PATH_PATTERN = r"/delivery=(\w+)/piece=([^/]+)_(\d+)/[^/]+\z"
_RECEIPT_SCHEMA = "file_name string, landing string"
# By default Spark silently skips files that are a week older than the newest one it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of the folder's files, including headers. Large files are split."""
    Folder(spark, folder).create()
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **_FILE_SOURCE_OPTIONS
    )
    return _with_file_metadata(reader.schema("value string").text(folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files currently in the folder. This is the batch equivalent of `stream_lines`."""
    Folder(spark, folder).create()
    return _with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))


def stream_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows of `read_receipts`, with one file name per micro-batch."""
    Folder(spark, receipts_folder(folder)).create()
    reader = spark.readStream.options(
        maxFilesPerTrigger=1, **_FILE_SOURCE_OPTIONS
    ).schema(_RECEIPT_SCHEMA)
    return reader.json(receipts_folder(folder))


def read_restored(spark: SparkSession, folder: str, receipts: DataFrame) -> DataFrame:
    """Read all parts of the files listed in a batch of ``receipts``, with the `read_lines` schema."""
    part_globs = receipts.select(
        F.format_string("delivery=%s/piece=%s_*", delivery_label(), "landing")
    )
    paths = [f"{folder}/{pattern}" for (pattern,) in part_globs.collect()]
    return _with_file_metadata(spark.read.text(paths, recursiveFileLookup=True))


def with_line_number(lines: DataFrame) -> DataFrame:
    """Add a ``line_number`` that increases in read order and is stable when a split is reread."""
    return lines.withColumn("line_number", F.monotonically_increasing_id())


def extract_file_headers(lines: DataFrame, folder: str) -> DataFrame:
    """Return each file's ``header``, ``file_name`` and ``landed_at`` from `with_line_number` output."""
    return _with_file_name(
        _get_first_lines(lines), read_receipts(lines.sparkSession, folder)
    )


def collect_batch_headers(lines: DataFrame, folder: str) -> DataFrame:
    """Return the same rows as `extract_file_headers`, collected in driver memory.

    Intended for a batch with few files. Only the receipts for those files are read.
    """
    spark = lines.sparkSession
    first_lines = _get_first_lines(lines)
    first_lines_arrow = first_lines.toArrow()
    delivery_labels = set(first_lines_arrow["delivery"].to_pylist()) - {""}
    receipt_paths = [
        f"{receipts_folder(folder)}/delivery={label}" for label in delivery_labels
    ]
    receipts = (
        spark.read.schema(_RECEIPT_SCHEMA)
        .json(receipt_paths, recursiveFileLookup=True)
        .coalesce(1)
    )
    headers = _with_file_name(
        spark.createDataFrame(first_lines_arrow, first_lines.schema), receipts
    )
    return spark.createDataFrame(headers.toArrow(), headers.schema)


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join `with_line_number` output to ``headers`` by file path, excluding the header lines."""
    is_data_line = F.col("line_number") != F.col("header_number")
    return lookup_join(lines, headers, ["file_path"], "inner", where=is_data_line)


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and `landing_label` of every file restored to a landing folder."""
    Folder(spark, receipts_folder(folder)).create()
    return spark.read.schema(_RECEIPT_SCHEMA).json(
        receipts_folder(folder), recursiveFileLookup=True
    )


def list_existing_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing part numbers (``in_place``) per ``delivery`` and ``landing`` label."""
    Folder(spark, folder).create()
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    labels = files.select(
        [F.regexp_extract("path", _PART_PATH_PATTERN, group) for group in (1, 2, 3)]
    )
    return (
        labels.toDF("delivery", "landing", "part")
        .groupBy("delivery", "landing")
        .agg(F.collect_set(F.col("part").try_cast("long")).alias("in_place"))
    )


def receipts_folder(folder: str) -> str:
    """Return the path of the receipts for files restored to a landing folder."""
    return f"{folder}_receipts"


def delivery_label() -> Column:
    """Return the SHA-256 hash of ``file_name`` as a path-safe label."""
    return F.sha2("file_name", 256)


def landing_label() -> Column:
    """Return a path-safe label built from a file's ``landed_at`` and a hash of its ``header``."""
    return F.concat_ws("_", epoch_microsecond("landed_at"), F.xxhash64("header"))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_modification_time",
    )


def _get_first_lines(lines: DataFrame) -> DataFrame:
    path_micros = F.regexp_extract("file_path", _RESTORED_PATH_PATTERN, 2).try_cast(
        "long"
    )
    landed_at_micros = F.coalesce(path_micros, F.unix_micros("file_modification_time"))
    # The modification time is constant per file. Aggregating it with `mode` makes Spark keep one
    # row per file while scanning; with `min` alone it would first sort every line in the split.
    modified_at = F.mode("file_modification_time").alias("file_modification_time")
    return (
        lines.filter(F.col("file_block_start") == 0)
        .groupBy("file_path")
        .agg(F.min(F.struct("line_number", "line")).alias("first"), modified_at)
        .select(
            "file_path",
            F.col("first.line_number").alias("header_number"),
            F.col("first.line").alias("header"),
            F.regexp_extract("file_path", _RESTORED_PATH_PATTERN, 1).alias("delivery"),
            from_epoch_microsecond(landed_at_micros).alias("landed_at"),
        )
    )


def _with_file_name(first_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    receipts = receipts.select("file_name").distinct()
    basename = F.substring_index("file_path", "/", -1)
    decoded_basename = F.url_decode(F.replace(basename, F.lit("+"), F.lit("%2B")))
    return first_lines.join(
        receipts, F.col("delivery") == delivery_label(), "left"
    ).withColumn("file_name", F.coalesce("file_name", decoded_basename))
