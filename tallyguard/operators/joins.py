"""Lookup, semi and anti joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.runtime import tuning

FEW_ROWS = 10_000
BROADCAST_MAX_BYTES = 2**24
# Maximum number of 64-bit words in the `prefilter_by_keys` bitmap.
SIEVE_WORDS = 2**20
# Salt buckets are hash partitioned, so keep them small enough for several to share a task.
_SPLITS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_matches: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key.

    Null keys match only if ``null_matches`` is set; ``where`` is an additional join condition.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions
    across tasks. That skew join optimization is skipped if an adjacent aggregate or join relies on
    the same partitioning, as in the common "aggregate by account, join back" pattern. Adding a key
    hash to the condition gives this join its own partitioning, so it can always be split.
    """
    key_hash = f"hash({', '.join(on)})"
    eq_op = "<=>" if null_matches else "="
    key_aliases = {name: f"_table_{name}" for name in on}
    key_conditions = [f"{name} {eq_op} {alias}" for name, alias in key_aliases.items()]
    condition = F.expr(" AND ".join(["_route = _table_route", *key_conditions]))
    hashed_lookup = lookup_df.selectExpr(
        "*", f"{key_hash} AS _table_route"
    ).withColumnsRenamed(key_aliases)
    joined = df.selectExpr("*", f"{key_hash} AS _route").join(
        hashed_lookup, condition if where is None else condition & where, how
    )
    return joined.drop("_route", "_table_route", *key_aliases.values())


def balanced_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], row_id: str
) -> DataFrame:
    """Left `lookup_join` with about `TASK_ROWS` rows per task, regardless of skew or Spark config.

    Spark only splits a skewed partition above a compressed size threshold (256 MB by default), too
    high for a task that then sorts the joined rows. This counts the keys of the materialized ``df``
    first, salts hot keys by ``row_id`` and replicates their lookup rows for each salt value.
    """
    num_tasks = tuning.estimate_task_count(df)
    if not num_tasks:
        return lookup_join(df, lookup_df, on)
    key_hash = F.xxhash64(*on)
    salted_key = [*on, "_piece"]
    salts_needed = F.ceil(F.count("*") * _SPLITS_PER_TASK / tuning.TASK_ROWS).alias(
        "_pieces"
    )
    hot_keys = (
        df.groupBy(key_hash.alias("_digest")).agg(salts_needed).filter("_pieces > 1")
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def salt_and_repartition(side_df: DataFrame, salt: Column) -> DataFrame:
        with_counts = side_df.withColumn("_digest", key_hash).join(
            F.broadcast(hot_keys), "_digest", "left"
        )
        salted = with_counts.withColumn("_piece", salt).drop("_digest", "_pieces")
        return salted.repartition(num_tasks, *salted_key)

    replicated = salt_and_repartition(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    joined = salt_and_repartition(df, F.pmod(F.xxhash64(row_id), num_salts)).join(
        replicated, salted_key, "left"
    )
    return joined.select(*df.columns, *lookup_df.drop(*on).columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; otherwise let Spark decide.

    Small means at most `FEW_ROWS` rows and at most `BROADCAST_MAX_BYTES` when serialized as JSON.
    """
    row_sizes = df.selectExpr("octet_length(to_json(struct(*)))").take(FEW_ROWS + 1)
    is_small = (
        len(row_sizes) <= FEW_ROWS
        and sum(size for (size,) in row_sizes) <= BROADCAST_MAX_BYTES
    )
    return F.broadcast(df) if is_small else df


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], matching: bool = True
) -> DataFrame:
    """Return the rows that may match ``keys`` or, if ``matching`` is false, those that cannot.

    This avoids shuffling rows that cannot match in a join. The keys are hashed into a bounded,
    broadcast bitmap (a single-hash Bloom filter), so more keys mean more false positives.
    The ``on`` columns must have the same types on both sides.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(*on), 6), F.lit(SIEVE_WORDS))
    bit_index = F.pmod(F.xxhash64(*on), F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    might_match = F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    return joined.filter(might_match == matching).drop("_word", "_bits")


def semi_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Null-safe semi join to a small set of ``keys``, shuffling only rows that pass the prefilter."""
    keys = keys.select(*on)
    return lookup_join(
        prefilter_by_keys(df, keys, on), keys, on, "left_semi", null_matches=True
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that `semi_join_keys` excludes. Scans ``df`` twice but shuffles few rows."""
    keys = keys.select(*on)
    false_positives = lookup_join(
        prefilter_by_keys(df, keys, on), keys, on, "left_anti", null_matches=True
    )
    return prefilter_by_keys(df, keys, on, matching=False).union(false_positives)
