"""Parquet tables with atomic, idempotent writes.

A table's path contains only its current rows, so any Parquet reader can read it. Writes are
staged under ``<path>_work`` and then renamed into place. Replaced data is moved to
``<path>_work/replaced`` and is never deleted by the library. Each table supports one writer at a
time, and queries that were reading the replaced files must be rerun.
"""

from collections.abc import Sequence
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyguard.operators.joins import (
    semi_join_keys,
    anti_join_keys,
    lookup_join,
    prefilter_by_keys,
)
from tallyguard.operators.unions import union_all
from tallyguard.runtime.files import Folder
from tallyguard.runtime.scratch import materialize, scratch_scope

_swap_lock = Lock()

# Marks a full overwrite: no partitions are carried over from the previous version.
_COMPLETE_MARKER = "_WHOLE"
_NULL_PARTITION_VALUE = "none"


def to_sql_identifier(path: str) -> str:
    """Return the Spark SQL identifier for the Parquet table at ``path``."""
    return "parquet.`" + path.replace("`", "``") + "`"


class Table:
    """A Parquet table that supports atomic full overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._work = Folder(spark, f"{self.path}_work")

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        self._finish_swap()
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read the table, excluding its partition columns."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(self.path, recursiveFileLookup=True)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the stored rows."""
        self._swap_in(self._draft(df), _COMPLETE_MARKER)
        return self._stored(self._folder, df.schema)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        df.write.parquet(folder.path)

    def _unused_folder(self, kind: str) -> Folder:
        return self._work / f"{kind}/{uuid4().hex}"

    def _draft(self, df: DataFrame) -> Folder:
        staging_dir = self._unused_folder("drafts")
        self._write(df, staging_dir)
        return staging_dir

    def _stored(self, folder: Folder, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def _swap_in(self, staging_dir: Folder, *markers: str) -> None:
        for marker in markers:
            staging_dir.touch(marker)
        self._finish_swap()
        staging_dir.move_to(self._work / "next")
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Publish the pending write, which is committed once it is renamed to ``next``.

        If a crash interrupts the swap, the next access to the table completes it.
        """
        with _swap_lock:
            next_dir = self._work / "next"
            if not next_dir.exists():
                return
            old_dir = next_dir / "_old"
            if self._folder.exists():
                self._folder.move_to(old_dir)
            if old_dir.exists():
                unchanged = (
                    set()
                    if (next_dir / _COMPLETE_MARKER).exists()
                    else old_dir.names() - next_dir.names()
                )
                for partition in filter(lambda name: "=" in name, unchanged):
                    (old_dir / partition).move_to(next_dir / partition)
                old_dir.move_to(self._unused_folder("replaced"))
            next_dir.move_to(self._folder)


class StreamTable(Table):
    """A sink table for a single stream that tracks which micro-batches are committed."""

    _batch_prefix: str

    def checkpoint(self, name: str) -> str:
        """Return the location of the stream checkpoint with the given name."""
        return f"{self._work.path}/checkpoints/{name}"

    def claim(self, stream_id: str) -> None:
        """Register the first stream as owner and reject others, whose batch IDs would collide."""
        streams_dir = self._work / "streams"
        if (streams_dir / stream_id).exists():
            return
        has_batches = any(
            name.startswith(self._batch_prefix) for name in self._folder.names()
        )
        if streams_dir.exists() or has_batches:
            raise RuntimeError(
                f"another stream wrote {self.path}; was its checkpoint lost?"
            )
        streams_dir.touch(stream_id)

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the stream's current ``batch`` is already committed, i.e. is a replay."""
        return (
            self.exists() and (self._folder / f"{self._batch_prefix}{batch}").exists()
        )


class AppendTable(StreamTable):
    """A table that adds one ``_load=...`` partition per append."""

    _batch_prefix = "_load=batch-"

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``df`` unless ``batch`` is already committed, and return the stored rows."""
        partition = (
            f"_load=added-{uuid4().hex}"
            if batch is None
            else f"{self._batch_prefix}{batch}"
        )
        if not self.has_batch(batch):
            staging_dir = self._unused_folder("drafts")
            df.write.parquet(staging_dir.path)
            staging_dir.move_to(self._folder / partition)
        return self._stored(self._folder / partition, df.schema)

    def stream(self) -> DataFrame:
        """Read existing and future rows as a stream. An overwrite re-emits all rows."""
        reader = self.spark.readStream.schema(self.read().schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        super()._write(df, folder / "_load=initial")


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that computes its short, path-safe value."""

    column: str
    formula: str


class KeyedTable(StreamTable):
    """A table that upserts by ``key`` (null-safe), rewriting data at the partition level.

    If upserts are large because they recompute whole groups, such as accounts, pass the grouping
    columns as ``group``. The result is the same, but only the keys of replaced rows are shuffled.
    """

    _batch_prefix = "_batch-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: Partitioning | None,
        group: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._by = partitioning
        self._group = group

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored rows that share its keys, ready for aggregation by key."""
        if not self.exists():
            return df
        return union_all([df, semi_join_keys(self.read(), df, self.key)])

    def upsert(self, updates: DataFrame, batch: int | None = None) -> None:
        """Upsert ``updates`` by key, unless ``batch`` is already committed.

        Only partitions that gain or lose rows are rewritten, and they are not shuffled.
        """
        if self.has_batch(batch):
            return
        markers = [] if batch is None else [f"{self._batch_prefix}{batch}"]
        if not self.exists():
            self._swap_in(self._draft(updates), _COMPLETE_MARKER, *markers)
            return
        with scratch_scope(self.spark):
            updates, existing = materialize(updates), self.read()
            if updates.isEmpty():
                return
            if self._by and set(updates.columns) <= set(existing.columns):
                self._swap_in(
                    self._draft_of_changed_partitions(existing, updates), *markers
                )
            else:
                self._swap_in(
                    self._draft(self._merged(existing, updates)),
                    _COMPLETE_MARKER,
                    *markers,
                )

    def _merged(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return union_all([anti_join_keys(existing, updates, self.key), updates])

    def _unpaired_keys(
        self, existing: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``updates`` keys new to their partition and the ``existing`` keys to retain."""
        key_and_partition = [*self.key, self._by.column]
        tagged_keys = union_all(
            self._partitioned(df).select(
                *key_and_partition, F.lit(is_new).alias("_new")
            )
            for df, is_new in ((existing, False), (updates, True))
        )
        key_flags = tagged_keys.groupBy(key_and_partition).agg(
            F.min("_new").alias("_new"), F.max("_new").alias("_any")
        )
        unmatched = materialize(key_flags.filter("_new = _any"))
        incoming, existing_only = (
            unmatched.filter(condition).select(self.key)
            for condition in ("_new", "NOT _new")
        )
        return incoming, lookup_join(
            existing_only, incoming, self.key, "left_anti", null_matches=True
        )

    def _draft_of_changed_partitions(
        self, existing: DataFrame, updates: DataFrame
    ) -> Folder:
        incoming, group = updates, self._group
        if group:
            incoming, retained_keys = self._unpaired_keys(
                prefilter_by_keys(existing, updates, group), updates
            )
        changed = self._partitioned(
            union_all([updates, semi_join_keys(existing, incoming, self.key)])
        )
        partition_values = changed.select(self._by.column).distinct().collect()
        partitions = {f"{self._by.column}={value}" for (value,) in partition_values}
        paths = [f"{self.path}/{name}" for name in partitions & self._folder.names()]
        affected = self.spark.read.schema(existing.schema).parquet(*paths)
        if group:
            other_groups = prefilter_by_keys(affected, updates, group, matching=False)
            unchanged = anti_join_keys(other_groups, incoming, self.key)
            staging_dir = self._draft(
                union_all(
                    [
                        unchanged,
                        semi_join_keys(affected, retained_keys, self.key),
                        updates,
                    ]
                )
            )
        else:
            staging_dir = self._draft(self._merged(affected, updates))
        for empty_partition in partitions - staging_dir.names():
            (staging_dir / empty_partition).create()
        return staging_dir

    def _partitioned(self, df: DataFrame) -> DataFrame:
        partition_value = F.expr(
            f"coalesce(string({self._by.formula}), '{_NULL_PARTITION_VALUE}')"
        )
        return df.withColumn(self._by.column, partition_value)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        if not self._by:
            super()._write(df, folder)
            return
        self._partitioned(df).write.partitionBy(self._by.column).parquet(folder.path)
        if not any("=" in name for name in folder.names()):
            # An empty partitioned write produces no files, so write one to preserve the schema.
            super()._write(
                df.limit(0), folder / f"{self._by.column}={_NULL_PARTITION_VALUE}"
            )
