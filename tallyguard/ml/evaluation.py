"""Exact ROC curves and AUC of scores against ``fraud_label``, without a single-partition sort."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.ordered import with_sums_before
from tallyguard.operators.unions import union_all
from tallyguard.runtime.scratch import materialize, scratch_scope
from tallyguard.runtime.session import create_literal_df

CURVE_POINTS = 1000

_log = logging.getLogger(__name__)


def compute_auc_by_feature(examples: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Return the class counts and ``auc`` for each of ``score_cols``, keyed by ``feature``.

    AUC is the fraction of (fraud, normal) pairs in which the fraud row scores higher, with ties
    counting as half. It is null if either class is missing.
    """
    frauds_ranked_higher = F.col("frauds_above") + F.col("frauds") / 2
    steps = _compute_roc_steps(examples, score_cols).withColumn(
        "pairs_won", F.col("normals") * frauds_ranked_higher
    )
    all_features = create_literal_df(
        examples.sparkSession, {"feature": "string"}, [[c] for c in score_cols]
    )
    pair_count = F.sum("frauds").cast("double") * F.sum("normals")
    return (
        union_all([steps, all_features])
        .groupBy("feature")
        .agg(
            F.zeroifnull(F.sum("frauds")).alias("fraud_rows"),
            F.zeroifnull(F.sum("normals")).alias("normal_rows"),
            F.try_divide(F.sum("pairs_won"), pair_count).alias("auc"),
        )
    )


def report_auc(scored: DataFrame, subject: str) -> float | None:
    """Log and return the area under the ROC curve of a model's ``probability``."""
    with scratch_scope(scored.sparkSession):
        auc = compute_auc_by_feature(scored, ["probability"]).first().auc
    _log.info("area under the ROC curve on %s: %s", subject, auc)
    return auc


def downsample_roc_curve(
    examples: DataFrame, score_col: str, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Return about ``num_points`` exact ROC points, with an AUC error of at most 1/``num_points``.

    The curve is split into equal-length segments and both endpoints of each are kept, so steep
    regions and large ties are sampled at the same resolution as the long flat tail.
    """
    examples = materialize(examples.select(score_col, "fraud_label").dropna())

    def cumulative_rate(count_col: str, label: int) -> Column:
        total = examples.agg(F.count_if(F.col("fraud_label") == label)).scalar()
        return F.try_divide(F.col(f"{count_col}_above") + F.col(count_col), total)

    curve = _compute_roc_steps(examples, [score_col]).select(
        F.col("score").alias("threshold"),
        cumulative_rate("frauds", 1).alias("true_positive_rate"),
        cumulative_rate("normals", 0).alias("false_positive_rate"),
    )
    # Divide by 4: the curve has a Manhattan length of 2, and each segment yields two points.
    segment = F.floor(
        (F.col("true_positive_rate") + F.col("false_positive_rate")) * num_points / 4
    )
    rates = ("true_positive_rate", "false_positive_rate")
    first = F.struct(
        F.max("threshold").alias("threshold"), *[F.min(r).alias(r) for r in rates]
    )
    last = F.struct(
        F.min("threshold").alias("threshold"), *[F.max(r).alias(r) for r in rates]
    )
    segments = (
        curve.dropna()
        .groupBy(segment)
        .agg(F.array_distinct(F.array(first, last)).alias("ends"))
    )
    return segments.select(F.inline("ends"))


def _compute_roc_steps(examples: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Count the rows of each class at, and above, each distinct ``score`` per ``feature``."""
    counts = (
        examples.unpivot(["fraud_label"], list(score_cols), "feature", "score")
        .dropna()
        .groupBy("feature", "score")
        .agg(
            F.count_if(F.col("fraud_label") == 1).alias("frauds"),
            F.count_if(F.col("fraud_label") == 0).alias("normals"),
        )
        .withColumn("descending", -F.col("score"))
    )
    running_sums = {"frauds_above": F.col("frauds"), "normals_above": F.col("normals")}
    return with_sums_before(counts, "feature", ["descending"], running_sums)
