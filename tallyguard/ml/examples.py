"""Labelled examples for the fraud classifier: gold features joined to the latest analyst label."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.sampling import assign_split
from tallyguard.operators.ranking import hash_column_name, with_hash

# Gold columns used as model features, in feature vector order.
FEATURES = (
    "amount",
    "txn_count",
    "avg_txn_amount",
    "stddev_txn_amount",
    "is_high_value",
)
LABEL_COLUMN = "fraud_label"
EXAMPLE_COLUMNS = ("transaction_id", *FEATURES, LABEL_COLUMN)

# Default random seed, sample fraction and train/test split weights.
SEED = 42
SAMPLE_FRACTION = 0.2
SPLIT_WEIGHTS = {"train": 0.8, "test": 0.2}


def with_latest_label(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each transaction's latest 0/1 label, or null. Timestamp ties resolve to fraud.

    Freshly deduplicated transactions that still have their id hash column are already partitioned
    and sorted for this join. Labels grow with transaction volume, so they are never broadcast.
    """
    key = ["transaction_id"]
    join_keys = [hash_column_name(key), *key]
    last_fraud_at = F.max(F.when(F.col(LABEL_COLUMN) == 1, F.col("labelled_at")))
    latest_labels = (
        with_hash(labels.filter(F.col(LABEL_COLUMN).isin(0, 1)), key)
        .groupBy(join_keys)
        .agg(
            last_fraud_at.eqNullSafe(F.max("labelled_at"))
            .cast("int")
            .alias(LABEL_COLUMN)
        )
    )
    joined = with_hash(transactions, key).join(
        latest_labels.hint("merge"), join_keys, "left"
    )
    return joined.drop(hash_column_name(key))


def with_features(df: DataFrame) -> DataFrame:
    """Cast `FEATURES` to double and fill the null standard deviation of a single amount with 0."""
    features = {name: F.col(name).cast("double") for name in FEATURES}
    return df.withColumns(features).fillna(0.0, subset="stddev_txn_amount")


def select_labelled_examples(transactions: DataFrame) -> DataFrame:
    """Keep transactions with all features and a label. Profiles and labels must be joined first."""
    return with_features(
        transactions.dropna(subset=["amount", "avg_txn_amount", LABEL_COLUMN])
    )


def with_feature_vector(
    examples: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble ``feature_cols``, in order, into a ``features`` vector for Spark ML estimators."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)


def with_split(
    examples: DataFrame, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Add a deterministic ``split`` column based only on the transaction id and ``seed``."""
    return examples.withColumn("split", assign_split("transaction_id", weights, seed))


def filter_by_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples that `with_split` assigned to the given ``split``."""
    return examples.filter(F.col("split") == split).drop("split")
