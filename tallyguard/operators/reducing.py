"""Reduce high-cardinality data to one row per key, with bounded task sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.runtime import tuning

# Keys are counted in hash buckets; use enough that few other keys collide with a hot key.
_BUCKETS_PER_TASK = 64


def reduce_by_key_balanced(
    df: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` with about `TASK_ROWS` rows per task, regardless of file layout or config.

    ``reduce_fn`` must return one row per ``key``, preserve the schema and be idempotent.

    Spark's own map-side reduction saves nothing when there are few duplicates, yet makes each task
    hold its entire file split, which may be many millions of rows. This counts the keys of the
    materialized ``df`` first and pre-aggregates only the hot keys.
    """
    num_tasks = tuning.estimate_task_count(df)
    if not num_tasks:
        return reduce_fn(df)
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_tasks * _BUCKETS_PER_TASK))
    skewed_counts = (
        df.groupBy(bucket).count().filter(F.col("count") > tuning.TASK_ROWS / 2)
    )
    if hot_buckets := [bucket_id for bucket_id, _ in skewed_counts.collect()]:
        is_hot = bucket.isin(hot_buckets)
        df = df.filter(~is_hot).unionByName(reduce_fn(df.filter(is_hot)))
    return reduce_fn(df.repartition(num_tasks, *key))
