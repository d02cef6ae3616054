"""Table-driven alert rules that analysts can add without code changes.

Null rule conditions are ignored. A null transaction value fails any condition set on that column.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.text import normalize_category
from tallyguard.operators.joins import broadcast_if_small, lookup_join

CATEGORY_CONDITIONS = ("txn_type", "account_type", "status", "risk_category")
CONDITIONS = (*CATEGORY_CONDITIONS, "min_amount", "max_txn_count", "high_value_only")

_BUCKETS_PER_CATEGORY = 4
_STRIDES = {
    name: _BUCKETS_PER_CATEGORY**i for i, name in enumerate(CATEGORY_CONDITIONS)
}
_CELLS = _BUCKETS_PER_CATEGORY ** len(CATEGORY_CONDITIONS)


def match_rules(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each gold row once per matching rule, with ``rule_id``, ``rule_name`` and ``enabled``.

    The four category columns are hashed into a grid of 256 cells, and the cell is the join key.
    Each transaction maps to one cell, while each rule is exploded into every cell it can match.
    Only rules are replicated, and each transaction is evaluated only against the rules in its cell.
    """
    normalized_rules = rules.withColumns(
        {name: normalize_category(name) for name in CATEGORY_CONDITIONS}
    )
    rule_index = normalized_rules.select(
        F.explode(_rule_cells()).alias("_cell"),
        "rule_id",
        "rule_name",
        F.coalesce("enabled", F.lit(False)).alias("enabled"),
        F.struct(*CONDITIONS).alias("_rule"),
    )
    keyed_txns = gold.withColumn("_cell", _transaction_cell())
    is_match = _matches_rule(F.col("_rule"))
    matches = lookup_join(
        keyed_txns, broadcast_if_small(rule_index), ["_cell"], "inner", where=is_match
    )
    return matches.drop("_cell", "_rule")


def match_enabled_rules(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply `match_rules` using only the enabled rules."""
    return match_rules(gold, rules.filter("enabled")).drop("enabled")


def _bucket_sql(column: str) -> str:
    return f"pmod(hash({column}), {_BUCKETS_PER_CATEGORY})"


def _transaction_cell() -> Column:
    return F.expr(
        " + ".join(
            f"{_bucket_sql(name)} * {stride}" for name, stride in _STRIDES.items()
        )
    )


def _rule_cells() -> Column:
    cell_predicate = " AND ".join(
        f"({name} IS NULL OR {_bucket_sql(name)} = cell DIV {stride} % {_BUCKETS_PER_CATEGORY})"
        for name, stride in _STRIDES.items()
    )
    return F.expr(f"filter(sequence(0, {_CELLS - 1}), cell -> {cell_predicate})")


def _matches_rule(rule: Column) -> Column:
    predicates = {
        **{name: F.col(name) == rule[name] for name in CATEGORY_CONDITIONS},
        "min_amount": F.col("amount") >= rule["min_amount"],
        "max_txn_count": F.col("txn_count") <= rule["max_txn_count"],
        "high_value_only": ~rule["high_value_only"] | (F.col("is_high_value") == 1),
    }
    return reduce(
        and_,
        [rule[name].isNull() | predicate for name, predicate in predicates.items()],
    )
