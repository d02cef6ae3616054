"""Backtest rules, signals and thresholds against analyst labels.

Inputs include ``fraud_label``: 1 for fraud, 0 for normal and null if unlabelled. Ratios with a
zero denominator are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.money import total_amount
from tallyguard.operators.joins import lookup_join
from tallyguard.operators.moments import exceeds, with_statistics
from tallyguard.operators.unions import union_all
from tallyguard.runtime.scratch import materialize
from tallyguard.runtime.session import create_literal_df
from tallyguard.signals.combined import FLAGS
from tallyguard.signals.rules import CATEGORY_CONDITIONS, match_rules

THRESHOLD_MULTIPLIERS = (1, 2, 3, 4, 5)


def backtest_rules(labelled_gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute hit counts, precision and recall for each rule, whether enabled or draft.

    ``unique_fraud_hits`` counts the fraudulent transactions that no other enabled rule matches.
    """
    # A catch-all rule with no ID or conditions matches all fraud, giving its total in the same pass.
    catch_all = create_literal_df(rules.sparkSession, {"rule_id": "long"}, [[None]])
    has_rule_id = F.col("rule_id").isNotNull()
    # Keep fraud hits at transaction level; aggregate all other hits into counts.
    fraud_txn_id = F.when(_has_label(1), F.col("transaction_id")).alias(
        "transaction_id"
    )
    hits = materialize(
        match_rules(labelled_gold, union_all([rules, catch_all]))
        .filter(has_rule_id | _has_label(1))
        .groupBy("rule_id", "enabled", fraud_txn_id, "fraud_label")
        .count()
    )
    hit_counts = hits.groupBy("rule_id").agg(
        F.sum("count").alias("hit_count"),
        F.count_if(_has_label(1)).alias("fraud_hits"),
        F.sum(F.when(_has_label(0), F.col("count"))).alias("normal_hits"),
    )
    enabled_match_count = F.count_if("enabled").over(
        Window.partitionBy("transaction_id")
    )
    unique_hit_counts = (
        hits.filter(_has_label(1))
        .withColumn("alone", enabled_match_count == F.col("enabled").cast("long"))
        .groupBy("rule_id")
        .agg(F.count_if("alone").alias("unique_fraud_hits"))
    )
    return (
        rules.select("rule_id")
        .join(hit_counts, "rule_id", "left")
        .join(unique_hit_counts, "rule_id", "left")
        .fillna(0)
        .withColumn("precision", _share("fraud_hits", "normal_hits"))
        .withColumn(
            "recall",
            F.try_divide("fraud_hits", hits.agg(F.count_if(~has_rule_id)).scalar()),
        )
    )


def backtest_signals(
    flagged_df: DataFrame, signals: Sequence[str] = FLAGS
) -> DataFrame:
    """Compute the fraud rate and share of total fraud for each observed combination of flags."""
    combinations = flagged_df.groupBy(*signals).agg(*_row_counts())
    # The unpartitioned window holds only one row per combination of flags.
    total_fraud_count = F.sum("fraud_rows").over(Window.partitionBy())
    return combinations.select(
        "*",
        _fraud_rate(),
        F.try_divide("fraud_rows", total_fraud_count).alias("fraud_share"),
    )


def backtest_thresholds(
    labelled_df: DataFrame,
    moments: DataFrame,
    multipliers: Sequence[int] = THRESHOLD_MULTIPLIERS,
) -> DataFrame:
    """Compute a confusion matrix for each threshold ``mean + multiplier * stddev``.

    The mean and standard deviation are derived from the per-account ``moments``.
    """
    exploded_moments = moments.withColumn(
        "multiple", F.explode(F.lit(list(multipliers)))
    )
    statistics = with_statistics(exploded_moments, "multiple")
    thresholds = statistics.select("account_id", "multiple", "threshold")
    examples = labelled_df.dropna(subset=["amount", "fraud_label"])
    is_flagged = exceeds("amount")
    matrices = (
        lookup_join(examples, thresholds, ["account_id"], "inner")
        .groupBy("multiple")
        .agg(
            F.count_if(is_flagged & _has_label(1)).alias("true_positives"),
            F.count_if(is_flagged & _has_label(0)).alias("false_positives"),
            F.count_if(~is_flagged & _has_label(1)).alias("false_negatives"),
            F.count_if(~is_flagged & _has_label(0)).alias("true_negatives"),
        )
    )
    return (
        create_literal_df(
            labelled_df.sparkSession, {"multiple": "int"}, [[k] for k in multipliers]
        )
        .join(matrices, "multiple", "left")
        .fillna(0)
        .withColumn("precision", _share("true_positives", "false_positives"))
        .withColumn("recall", _share("true_positives", "false_negatives"))
    )


def summarize_segments(
    labelled_gold: DataFrame, dimensions: Sequence[str] = CATEGORY_CONDITIONS
) -> DataFrame:
    """Summarize volume, high-value flags and confirmed fraud for each value of each dimension."""
    per_account = labelled_gold.groupBy("account_id", *dimensions).agg(
        F.sum("is_high_value").alias("high_value_rows"),
        total_amount("amount").alias("amount"),
        *_row_counts(),
    )
    id_columns = [name for name in per_account.columns if name not in dimensions]
    return (
        per_account.unpivot(id_columns, list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.sum("high_value_rows").alias("high_value_rows"),
            total_amount("amount").alias("total_amount"),
            F.sum("labelled_rows").alias("labelled_rows"),
            F.sum("fraud_rows").alias("fraud_rows"),
        )
        .select("*", _fraud_rate())
    )


def _has_label(label: int) -> Column:
    return F.col("fraud_label") == label


def _row_counts() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count("fraud_label").alias("labelled_rows"),
        F.count_if(_has_label(1)).alias("fraud_rows"),
    ]


def _fraud_rate() -> Column:
    return F.try_divide("fraud_rows", "labelled_rows").alias("fraud_rate")


def _share(count_column: str, complement_column: str) -> Column:
    return F.try_divide(count_column, F.col(count_column) + F.col(complement_column))
