"""Detect and redact credentials using high-recall rules and a random forest false-positive filter."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.columns import null_to_empty
from tallyguard.llm.secret_candidates import CONTEXT_CHARS, find_candidates, features
from tallyguard.llm.tasks import with_computed_columns
from tallyguard.runtime.scratch import materialize, scratch_folder

REDACTION_PLACEHOLDER = "[SECRET]"

_SCAN_SCHEMA = """
    n_candidates long,
    secrets array<struct<start: int, end: int, rule: string, probability: double>>,
    redacted string
"""


class Node(NamedTuple):
    """A node of a decision tree; a leaf has no children."""

    secret_share: float
    feature: int
    threshold: float | None
    left: int
    right: int


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest stored as plain data, so one task can both find and score candidates."""

    trees: list[list[Node]]

    def probability(self, feature_vector: Sequence[float]) -> float:
        """Return the fraction of secrets in the matching leaf, averaged over all trees."""
        total = 0.0
        for tree in self.trees:
            node = tree[0]
            while node.left >= 0:
                node = tree[
                    (
                        node.left
                        if feature_vector[node.feature] <= node.threshold
                        else node.right
                    )
                ]
            total += node.secret_share
        return total / len(self.trees)


def train_filter(
    findings_df: DataFrame,
    max_findings: int = 100_000,
    num_trees: int = 30,
    max_depth: int = 10,
) -> SecretFilter:
    """Train a random forest on ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses at most ``max_findings`` distinct findings, sampled by hash. Rows with a null or empty value
    or a null label are dropped, and other nulls are treated as empty strings. If no findings remain,
    the returned filter classifies every candidate as a secret.
    """
    input_cols = ["value", "before", "after", "path"]
    sampled_df = (
        findings_df.filter((F.length("value") > 0) & F.col("is_secret").isNotNull())
        .select(
            *[null_to_empty(name).alias(name) for name in input_cols],
            F.col("is_secret").cast("double"),
        )
        .distinct()
        .orderBy(F.xxhash64(*input_cols, "is_secret"))
        .limit(max_findings)
    )
    features_df = with_computed_columns(
        sampled_df,
        lambda: lambda *finding: (features(*finding),),
        input_cols,
        "features array<double>",
    )
    examples_df = materialize(
        features_df.select("is_secret", array_to_vector("features").alias("x"))
    )
    if examples_df.isEmpty():
        return SecretFilter([[Node(1.0, -1, None, -1, -1)]])
    classifier = RandomForestClassifier(
        featuresCol="x",
        labelCol="is_secret",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=0,
    )
    return _export_forest(findings_df.sparkSession, classifier.fit(examples_df))


def scan_secrets(
    docs_df: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full ``text`` of each document for credentials. ``path`` names a file path column.

    Adds or replaces three columns: ``n_candidates``; ``secrets``, the candidates with a probability
    of at least ``threshold`` (end-exclusive offsets in code points); and ``redacted``, the text with
    each secret replaced by `REDACTION_PLACEHOLDER`. Null text has no candidates and stays null. A
    null path is treated as an empty string. All input rows are preserved, including duplicates.
    """
    input_cols = [null_to_empty("text"), null_to_empty(path) if path else F.lit("")]
    scan_fn = partial(_scan_text, secret_filter, threshold)
    scanned_df = with_computed_columns(
        docs_df, lambda: scan_fn, input_cols, _SCAN_SCHEMA
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def _scan_text(
    secret_filter: SecretFilter, threshold: float, text: str, path: str
) -> tuple:
    """Return the candidate count, detected secrets and redacted text.

    The redacted text is None if there are no secrets, to avoid sending unchanged text to the JVM.
    """
    candidates = list(find_candidates(text))
    secrets, clean_segments, last_end = [], [], 0
    for start, end, rule in candidates:
        if start < last_end:
            continue
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        probability = secret_filter.probability(
            features(text[start:end], before, after, path)
        )
        if probability >= threshold:
            secrets.append((start, end, rule, probability))
            clean_segments.append(text[last_end:start])
            last_end = end
    return (
        len(candidates),
        secrets,
        (
            REDACTION_PLACEHOLDER.join([*clean_segments, text[last_end:]])
            if secrets
            else None
        ),
    )


def _export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> SecretFilter:
    """Convert a Spark ML random forest to a `SecretFilter` by saving it and reading back its nodes.

    Spark saves one row per node, with node IDs starting at 0 within each tree.
    """
    model_path = f"{scratch_folder(spark)}/forest"
    model.save(model_path)
    trees = [[] for _ in range(model.getNumTrees)]
    for tree_id, node in (
        spark.read.parquet(f"{model_path}/data").orderBy("nodeData.id").collect()
    ):
        secret_share = sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)
        threshold = next(iter(node.split.leftCategoriesOrThreshold), None)
        split = node.split.featureIndex, threshold, node.leftChild, node.rightChild
        trees[tree_id].append(Node(secret_share, *split))
    return SecretFilter(trees)
