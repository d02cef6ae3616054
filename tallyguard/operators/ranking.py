"""Top-N and latest-row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.reducing import reduce_by_key_balanced


def hash_column_name(key: Sequence[str]) -> str:
    """Return the name of the column that `with_hash` adds."""
    return "_".join(["", *key, "hash"])


def with_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a key hash column unless it already exists.

    Ids share long prefixes, so sorting is faster when the hash is compared first. Keeping the
    column between steps also preserves partitioning and sort order.
    """
    hash_col = hash_column_name(key)
    return rows if hash_col in rows.columns else rows.withColumn(hash_col, F.hash(*key))


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Null keys form one group. For ``n`` up to 1000, Spark also applies the limit before the
    shuffle, so each task shuffles at most ``n`` rows for a hot key.
    """
    window = Window.partitionBy(hash_column_name(key), *key).orderBy(*order)
    ranked = with_hash(rows, key).withColumn(rank_col, F.row_number().over(window))
    top_n = ranked.filter(F.col(rank_col) <= n)
    return (
        top_n
        if hash_column_name(key) in rows.columns
        else top_n.drop(hash_column_name(key))
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls rank lowest."""
    descending = [F.desc_nulls_last(column) for column in order]
    return top_n_per_key(rows, key, descending, 1, "_rank").drop("_rank")


def even_latest_per_key(
    stored: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Run `latest_per_key` with bounded task sizes. Eagerly counts the materialized input."""
    return reduce_by_key_balanced(
        stored, key, lambda df: latest_per_key(df, key, order)
    )
