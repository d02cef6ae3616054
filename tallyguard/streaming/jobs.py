"""Shared utilities for running streaming jobs and keeping state across micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyguard.functions.dates import instant, interval_seconds
from tallyguard.operators.joins import lookup_join, prefilter_by_keys
from tallyguard.runtime.scratch import materialize, scratch_scope
from tallyguard.runtime.tuning import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    temporary_defaults,
)
from tallyguard.sources.replay import Replay
from tallyguard.sources.tables import AppendTable, StreamTable

DEFAULT_WAVES = 2

# RocksDB keeps state on executor disks rather than on the heap. No job waits for a watermark to
# emit rows, so no-data micro-batches are disabled.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of ``rows`` to the ``output`` table.

    On restart, Spark replays the last batch with the same ID. ``write_batch`` passes that ID to
    every table it writes, giving exactly-once output. ``reads`` is the checkpoint name. If the
    checkpoint is lost, the job fails instead of reprocessing into its existing table.
    """

    rows: DataFrame
    output: StreamTable
    write_batch: Callable[[DataFrame, int], object]
    reads: str = "rows"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with the given trigger, e.g. ``processingTime="1 minute"``."""
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.output.claim(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            )
            if self.output.has_batch(batch_id):
                # The write will be skipped, but stateful operators must still see the full batch.
                batch_df.write.format("noop").mode("append").save()
            with scratch_scope(spark):
                self.write_batch(batch_df, batch_id)

        writer = self.rows.writeStream.outputMode("update").trigger(**trigger)
        checkpoint = self.output.checkpoint(self.reads)
        # The query clones the session on start, so only the clone retains these settings.
        settings = {
            **STREAM_SETTINGS,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
        }
        with temporary_defaults(spark, settings):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=checkpoint
            )

    def catch_up(self) -> None:
        """Resume the job, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(self, *replays: Replay, waves: int = DEFAULT_WAVES) -> DataFrame:
        """Release the input ``replays`` in ``waves`` steps, process each, and return the output."""
        for cutoff in [*replays[0].pauses(waves), None]:
            for replay in replays:
                replay.release(before=cutoff)
            self.catch_up()
        return self.output.read()


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with ``aggregates`` over that batch.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and lets the caller
    choose which values to keep. Keys are never evicted from the state store, since a duplicate can
    arrive at any time; the cost of a batch is proportional to its own size.

    Spark does not adaptively handle skew in stateful streams. Materialize each batch before
    joining it, which also ensures the stateful operator runs only once.
    """
    # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    aggregated = timestamped.groupBy(*key_columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new"), *aggregates
    )
    return aggregated.filter("_is_new").drop("_is_new")


def append_new_keys(
    table: AppendTable,
    df: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
    day: str | None = None,
) -> None:
    """Append the rows whose key is not yet in the table. ``df`` must have one row per key.

    Stored keys are prefiltered against the batch before the shuffle. If the key includes a ``day``
    column, only files with the batch's dates are read. This suits low-volume output such as alerts;
    use `deduplicate_stream` for a full feed.
    """
    if table.exists():
        df, existing_keys = materialize(df), table.read().select(*key_columns)
        if day:
            batch_days = [value for (value,) in df.select(day).distinct().collect()]
            matches_null_day = F.col(day).isNull() & F.lit(None in batch_days)
            existing_keys = existing_keys.filter(
                F.col(day).isin(*filter(None, batch_days)) | matches_null_day
            )
        df = lookup_join(
            df,
            prefilter_by_keys(existing_keys, df, key_columns),
            key_columns,
            "left_anti",
            null_matches=True,
        )
    table.append(df, batch_id)


class LogSlice(NamedTuple):
    """The log ``rows`` in a time window around a ``batch``, and that batch's time range."""

    rows: DataFrame
    batch: DataFrame
    key: str
    first: Column
    last: Column

    def touched(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose key appears in the batch."""
        join_keys = [self.key]
        return lookup_join(
            df, self.batch.select(join_keys).distinct(), join_keys, "left_semi"
        )


def append_and_read_slice(
    log: AppendTable,
    df: DataFrame,
    batch_id: int,
    key_column: str,
    time_column: str,
    reach: int,
) -> LogSlice:
    """Append a batch and return the log rows within ``reach`` seconds of its time range.

    Each write spans a few days, so Parquet statistics let Spark skip the rest of the log. Spark
    does not use them for ``timestamp_ntz`` columns, so the log also stores each row's date.
    """
    written_df = log.append(df.withColumn("_day", F.to_date(time_column)), batch_id)
    time_range = written_df.agg(
        F.min(time_column).cast("string"), F.max(time_column).cast("string")
    ).first()
    min_time, max_time = map(instant, time_range)
    bounds = min_time - interval_seconds(reach), max_time + interval_seconds(reach)
    in_range = F.col("_day").between(*map(F.to_date, bounds)) & F.col(
        time_column
    ).between(*bounds)
    return LogSlice(
        log.read().filter(in_range).drop("_day"),
        written_df,
        key_column,
        min_time,
        max_time,
    )
