"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached: they survive executor loss, downstream steps
benefit from column pruning, and Spark knows their size when it chooses a join strategy.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyguard.runtime.files import ManagedFolder
from tallyguard.runtime.tuning import is_local

_PREFIX = "tallyguard"
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder and return its path.

    It is deleted when the active `scratch_scope` exits, or at application exit if there is none.
    """
    scope = _scope.get()
    folder = ManagedFolder(
        spark, scope.path if scope else get_scratch_root(spark), _PREFIX
    )
    folder.create()
    if not scope:
        folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a `scratch_folder` and return a DataFrame that reads them back."""
    scope = _scope.get()
    spark = scope.spark if scope else rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch data it wrote."""
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Long-running jobs need this to free up storage.

    DataFrames materialized within the block are read back through ``spark``.
    """
    folder = ManagedFolder(spark, get_scratch_root(spark), _PREFIX)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
