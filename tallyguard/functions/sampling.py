"""Deterministic sampling and splitting based on a hash of the row key and a seed.

Unlike ``sample`` and ``randomSplit``, the selection is stable across repartitioning, task retries
and the addition of other rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uniform_hash(key: str, seed: int, salt: str) -> Column:
    """Hash the key to a value in [0, 1). Different salts give independent values for one seed."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def in_sample(key: str, fraction: float, seed: int) -> Column:
    """Return true with probability ``fraction``. Larger samples are supersets of smaller ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return _uniform_hash(key, seed, "sample") < fraction


def assign_split(key: str, weights: Mapping[str, float], seed: int) -> Column:
    """Assign each row a split name from ``weights``, with probability proportional to its weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"shares must not be negative, and one must be positive: {weights}"
        )
    scaled_hash = _uniform_hash(key, seed, "split") * total_weight
    *leading_splits, last_split = weights
    branches, cumulative_weight = [], 0.0
    for name in leading_splits:
        cumulative_weight += weights[name]
        branches.append(F.when(scaled_hash < cumulative_weight, name))
    return F.coalesce(*branches, F.lit(last_split))
