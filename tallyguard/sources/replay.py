"""Replay historical data through a file stream in arrival order to backfill a streaming job."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import functions as F

from tallyguard.runtime.scratch import scratch_folder
from tallyguard.sources.extract import ARRIVAL_COLUMNS, Extract

WAVE_ROWS = 200_000_000

# History is clustered by time, so few tasks write each batch. Small row groups allow parallel reads.
_WAVE_OPTIONS = {"parquet.block.size": 4 * 1024 * 1024}


class Replay:
    """Replays one table to `stream` in batches, optionally selecting only some ``columns``."""

    def __init__(
        self, extract: Extract, table_name: str, columns: Sequence[str] = ("*",)
    ):
        self._pending = extract
        self._table = table_name
        self._columns = columns
        self._inbox = scratch_folder(extract.spark)
        schema = extract.table(table_name).select(*columns).schema
        self.stream = extract.spark.readStream.schema(schema).parquet(self._inbox)

    def pauses(self, num_batches: int) -> list[str]:
        """Return cutoff timestamps that split pending rows into ``num_batches`` of similar size.

        The batch count is increased if needed to limit each batch to about `WAVE_ROWS` rows.
        """
        pending_df = self._pending.table(self._table)
        num_batches = max(num_batches, ceil(pending_df.count() / WAVE_ROWS))
        if num_batches == 1:
            return []
        quantiles = [i / num_batches for i in range(num_batches)]
        start_times = pending_df.agg(
            F.percentile_approx(ARRIVAL_COLUMNS[self._table], quantiles)
        ).first()[0]
        return [str(start_time) for start_time in sorted(set(start_times or []))[1:]]

    def release(self, before: str | None = None) -> None:
        """Write pending rows that arrived earlier than ``before`` to the stream's input folder.

        Omit ``before`` only on the final call, to write all remaining rows.
        """
        batch_extract = self._pending.before(before) if before else self._pending
        batch_df = batch_extract.table(self._table).select(*self._columns)
        batch_df.write.mode("append").options(**_WAVE_OPTIONS).parquet(self._inbox)
        if before:
            self._pending = self._pending.since(before)
