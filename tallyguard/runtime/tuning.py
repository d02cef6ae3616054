"""Shuffle and join defaults, applied by `create_session` or the caller and never by a query."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Target rows per task for stages that widen rows and sort them multiple times.
TASK_ROWS = 400_000

_settings_lock = Lock()


def tune_session(spark: SparkSession) -> None:
    """Tune a session for skewed data, where one key may account for a third of all rows.

    Explicitly configured settings are not overridden.
    """
    apply_defaults(
        spark,
        {
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
            **_get_skew_settings(spark),
        },
    )

    # Spark estimates sizes from compressed files, which can be 50x smaller than the decoded rows.
    # Broadcast only tiny tables based on estimates, and let AQE use runtime sizes for the rest.
    if apply_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        apply_defaults(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "16m"})

    # Use a shuffled hash join to avoid sorting when every build-side partition fits well in memory.
    hash_join_threshold = str(_get_heap_bytes_per_core(spark) // 64)
    apply_defaults(
        spark,
        {
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_join_threshold
        },
    )


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for the duration of a block. The block holds a lock, so keep it short."""
    with _settings_lock:
        applied_keys = apply_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_task_count(materialized_df: DataFrame) -> int | None:
    """Return a task count that gives each at most `TASK_ROWS` rows, or None if one task is enough.

    Spark sizes tasks by compressed shuffle bytes, which can be 20x smaller than the data in memory.
    """
    min_tasks = ceil(materialized_df.count() / TASK_ROWS)
    return (
        max(min_tasks, materialized_df.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else None
    )


def _get_skew_settings(spark: SparkSession) -> dict[str, str]:
    """Return AQE settings that split join partitions larger than twice the median.

    The split size depends on whether Spark runs locally or on a cluster. With Spark's defaults
    (5x the median and 256 MB), a hot key such as a settlement account can stall a stage.
    """
    partition_size = "1m" if is_local(spark) else "64m"
    return {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
    }


def _get_heap_bytes_per_core(spark: SparkSession) -> int:
    """Return the heap size per core in bytes, or zero if the executor core count is unknown."""
    context = spark.sparkContext
    if is_local(spark):
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // context.defaultParallelism
        )
    cores = int(spark.conf.get("spark.executor.cores", "0"))
    return context._jsc.sc().executorMemory() * 2**20 // cores if cores else 0
