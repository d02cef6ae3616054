"""Running sums and lag that scale to heavily skewed keys.

A window partitioned by key sends all of a key's rows to one task. These operators instead range
partition the rows evenly by (key, order) and scan each partition independently. The one key that
may continue from the previous partition gets a carry-over value. The partitions are materialized
so that the scan and the carry-overs see the same boundaries even if tasks are retried.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyguard.runtime.scratch import materialize
from tallyguard.runtime.tuning import get_shuffle_partitions


def with_sums_before(
    df: DataFrame, key: str, order: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive running sum per key for each entry of ``sums`` (0 for the key's first row).

    The key must not be null, and ``order`` must be unique within a key.
    """
    partitioned = _range_partition(df, key, order)
    preceding = _partition_window(key, order).rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.zeroifnull(F.sum(value).over(preceding)) + F.zeroifnull(F.col(name))
        for name, value in sums.items()
    }
    return (
        _with_prefix_aggregates(partitioned, key, F.sum, sums)
        .withColumns(totals)
        .drop("_slice")
    )


def with_previous_row(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``order`` and ``columns`` of the key's previous row, or null.

    The key must not be null, and ``order`` must be unique within a key.
    """
    partitioned = _range_partition(df, key, order)
    row_struct = F.struct(*order, *columns)
    local_lag = F.lag(row_struct).over(_partition_window(key, order))
    with_prefix = _with_prefix_aggregates(
        partitioned, key, F.max, {"previous": row_struct}
    )
    return with_prefix.withColumn("previous", F.coalesce(local_lag, "previous")).drop(
        "_slice"
    )


def _range_partition(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(key, *order)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def _partition_window(key: str, order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(F.hash(key), key, "_slice").orderBy(*order)


def _with_prefix_aggregates(
    partitioned: DataFrame,
    key: str,
    agg_fn: Callable[[Column | str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value aggregated over the key's preceding partitions, or null if there are none."""
    partials = partitioned.groupBy("_slice", key).agg(
        *[agg_fn(value).alias(name) for name, value in values.items()]
    )
    window = Window.partitionBy(key).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        partials.withColumns({name: agg_fn(name).over(preceding) for name in values})
        .withColumn("_continued", F.row_number().over(window) > 1)
        .filter("_continued")
        .drop("_continued")
    )
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(partitioned.sparkSession), "_slice"
    )
    # Safe to broadcast: at most one row per partition, as only its first key can be carried over.
    return repartitioned.join(F.broadcast(prefix_aggregates), ["_slice", key], "left")
