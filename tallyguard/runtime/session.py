"""Spark session setup and small helpers that depend only on a session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.runtime.tuning import tune_session

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Avoid sorting by month when a task writes to only a few month partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # These two settings let a stream reuse generated code across micro-batches and restarts.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("tallyguard")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    tune_session(spark)
    return spark


def run_concurrently(
    spark: SparkSession,
    task: Callable[[Item], Result],
    items: Iterable[Item],
    foreground_task: Callable[[], object] = lambda: None,
) -> list[Result]:
    """Run ``task`` on each item in a thread pool, wait for all, then raise the first error, if any.

    ``foreground_task`` runs on the calling thread before it starts waiting.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task), item
            )
            for item in items
        ]
        foreground_task()
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame, such as a report, from literal expressions.

    Unlike a DataFrame created from a Python list, it needs no Python workers.
    """
    row_type = ",".join(f"c{i}:{dtype}" for i, dtype in enumerate(columns.values()))
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{row_type}>") for row in rows]
    struct_array = F.array(*structs).cast(f"array<struct<{row_type}>>")
    return spark.range(1, numPartitions=1).select(F.inline(struct_array)).toDF(*columns)
