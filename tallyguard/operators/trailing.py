"""Trailing time windows (e.g. the last hour), partitioned by time block to bound task size.

Input rows are pre-aggregated to one row per key and ``second``. Time is split into 30-day blocks,
and each block overlaps the end of the previous one. Regardless of key skew, a task therefore
processes fewer than three million rows per key.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyguard.functions.dates import DAY, epoch_second
from tallyguard.functions.once import with_pushdown_barrier
from tallyguard.operators.joins import lookup_join

BLOCK_SECONDS = 30 * DAY
_SLOT_SECONDS = 120

WindowMeasure = Callable[[WindowSpec], Column]


def rolling_sum(column: str, seconds: int) -> WindowMeasure:
    """Return a measure that sums an integer column over ``(second - seconds, second]``.

    Uses the difference of two cumulative sums, because Spark would recompute a sliding frame for
    every row.
    """

    def measure(time_window: WindowSpec) -> Column:
        cumulative = F.sum(column).over(
            time_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired = F.sum(column).over(
            time_window.rangeBetween(Window.unboundedPreceding, -seconds)
        )
        return cumulative - F.coalesce(expired, F.lit(0))

    return measure


def rolling_float_sum(column: str, seconds: int, key: str) -> WindowMeasure:
    """Return a `rolling_sum` for doubles that loses no precision to large expired values.

    To avoid subtraction, time is split into periods of ``seconds``, and each frame is a prefix of
    the current period plus a suffix of the previous one. Adjacent periods are paired at both even
    and odd offsets.
    """
    period = F.floor(F.col("second") / seconds)
    offset = F.pmod("second", F.lit(seconds))
    prefix_sum = F.sum(column).over(_block_window(key, period).orderBy("second"))

    def prev_suffix_sum(shift: int) -> Column:
        is_earlier = F.pmod(period + shift, F.lit(2)) == 0
        pair_window = _block_window(key, F.floor((period + shift) / 2)).orderBy(
            offset.desc()
        )
        suffix_frame = pair_window.rangeBetween(Window.unboundedPreceding, -1)
        return F.when(
            ~is_earlier, F.sum(F.when(is_earlier, F.col(column))).over(suffix_frame)
        )

    return lambda _: prefix_sum + F.coalesce(
        prev_suffix_sum(0), prev_suffix_sum(1), F.lit(0.0)
    )


def with_rolling_measures(
    per_second: DataFrame,
    key: str,
    reach: int,
    measures: Mapping[str, WindowMeasure],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``measures`` computed per key over a lookback of ``reach`` seconds.

    The window also includes the ``second`` of the preceding row, regardless of its age. Blocks are
    repartitioned into ``num_partitions`` if given; otherwise Spark chooses the partition count.
    """
    current_block = _block_index(F.col("second"))
    target_blocks = F.sequence(current_block, _block_index(F.col("second") + reach))
    block_ends = per_second.groupBy(key, current_block.alias("_block")).agg(
        F.max("second").alias("second")
    )
    next_block = F.lead("_block").over(Window.partitionBy(key).orderBy("_block"))
    carryover = block_ends.withColumn("_block", next_block).dropna(subset="_block")
    time_window = _block_window(key).orderBy("second")
    blocks = (
        per_second.withColumn("_block", F.explode(target_blocks))
        .unionByName(carryover, allowMissingColumns=True)
        .withColumn("_key_hash", F.hash(key))
    )
    if num_partitions:
        blocks = blocks.repartition(num_partitions, "_key_hash", key, "_block")
    return (
        blocks.withColumns(
            {name: measure(time_window) for name, measure in measures.items()}
        )
        .filter(F.col("_block") == current_block)
        .drop("_block", "_key_hash")
    )


def filter_by_recent_event_count(
    df: DataFrame,
    time_column: str,
    events: DataFrame,
    key: str,
    reach: int,
    at_least: int,
) -> DataFrame:
    """Keep rows whose key has ``at_least`` or more ``events`` in the preceding ``reach`` seconds.

    An event counts if its ``event_time`` is in ``[time_column - reach, time_column)``, where
    ``time_column`` holds whole seconds. Adds ``event_count`` and ``last_event_time``. Instead of
    joining to individual events, each row joins to at most one interval of constant event count.
    """
    intervals = _build_event_count_intervals(events, key, reach).filter(
        F.col("event_count") >= at_least
    )
    slots = F.sequence(_slot_index(F.col("_from")), _slot_index(F.col("_until") - 1))
    second = F.col("_second")
    timestamped = df.withColumn(
        "_second", with_pushdown_barrier(epoch_second(time_column))
    )
    return lookup_join(
        timestamped.withColumn("_slot", _slot_index(second)),
        intervals.withColumn("_slot", F.explode(slots)),
        [key, "_slot"],
        "inner",
        where=(second >= F.col("_from")) & (second < F.col("_until")),
    ).drop("_second", "_slot", "_from", "_until")


def _build_event_count_intervals(events: DataFrame, key: str, reach: int) -> DataFrame:
    """Build per-key intervals of constant event count; events expire after ``reach`` seconds."""
    start = epoch_second("event_time") + 1
    end = start + reach
    block_start = F.col("_block") * BLOCK_SECONDS
    increment = F.struct(
        F.greatest(start, block_start).alias("_from"), F.lit(1).alias("step")
    )
    decrement = F.struct(
        F.least(end, block_start + BLOCK_SECONDS).alias("_from"),
        F.lit(-1).alias("step"),
    )
    deltas = (
        events.withColumn(
            "_block", F.explode(F.sequence(_block_index(start), _block_index(end - 1)))
        )
        .select(key, "_block", "event_time", F.inline(F.array(increment, decrement)))
        .groupBy(key, "_block", "_from")
        .agg(
            F.sum("step").alias("step"),
            F.max(F.when(F.col("step") > 0, F.col("event_time"))).alias("event_time"),
        )
    )
    time_window = Window.partitionBy(key, "_block").orderBy("_from")
    return deltas.select(
        key,
        "_from",
        F.lead("_from").over(time_window).alias("_until"),
        F.sum("step").over(time_window).alias("event_count"),
        F.max("event_time").over(time_window).alias("last_event_time"),
    )


def _block_window(key: str, *extra_keys: Column) -> WindowSpec:
    return Window.partitionBy("_key_hash", key, "_block", *extra_keys)


def _block_index(second: Column) -> Column:
    return F.floor(second / BLOCK_SECONDS)


def _slot_index(second: Column) -> Column:
    return F.floor(second / _SLOT_SECONDS)
