"""Queries that train, evaluate and apply the fraud classifier on an extract."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.medallion import run_medallion
from tallyguard.ml import jobs
from tallyguard.ml.evaluation import (
    CURVE_POINTS,
    compute_auc_by_feature,
    downsample_roc_curve,
    report_auc,
)
from tallyguard.ml.examples import (
    EXAMPLE_COLUMNS,
    FEATURES,
    LABEL_COLUMN,
    SAMPLE_FRACTION,
    SEED,
    SPLIT_WEIGHTS,
    select_labelled_examples,
    filter_by_split,
    with_feature_vector,
    with_split,
)
from tallyguard.ml.model import FraudModel
from tallyguard.plans.gold import build_account_profiles, with_profile
from tallyguard.queries.bank import CUTOFF, Bank
from tallyguard.runtime.scratch import materialize, materialize_result
from tallyguard.signals.combined import FLAGS, flag_transactions
from tallyguard.sources.archive import restore_landing_files
from tallyguard.sources.extract import LABELS
from tallyguard.sources.feeds import SOURCES

_SAMPLE_ITERATIONS = 50


def model_features(
    spark: SparkSession, data_dir: str, as_vector: bool = False
) -> DataFrame:
    """Return the labelled examples: five gold features and the latest fraud label.

    A transaction is an example if it has an account, an amount and a label of 0 or 1. With
    ``as_vector`` the rows also include the ``features`` vector used to fit the classifier.
    """
    examples_df = Bank(spark, data_dir).examples()
    return with_feature_vector(examples_df) if as_vector else examples_df


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    shares: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each example to train or test by its id, so the split is stable as data grows."""
    examples_df = Bank(spark, data_dir).transactions("amount", LABEL_COLUMN).dropna()
    return with_split(examples_df.select("transaction_id", LABEL_COLUMN), shares, seed)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature used on its own as a fraud score."""
    return compute_auc_by_feature(Bank(spark, data_dir).examples(), FEATURES)


def approx_roc_curve(
    spark: SparkSession, data_dir: str, points: int = CURVE_POINTS
) -> DataFrame:
    """Return a downsampled ROC curve of amount as a fraud score, for choosing alert thresholds."""
    examples_df = Bank(spark, data_dir).transactions("amount", LABEL_COLUMN).dropna()
    return downsample_roc_curve(examples_df, "amount", points)


def fraud_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all examples and return its intercept and coefficients."""
    examples_df = materialize(Bank(spark, data_dir).examples().drop("transaction_id"))
    example_count, fraud_count = examples_df.agg(
        F.count("*"), F.count_if(F.col(LABEL_COLUMN) == 1)
    ).first()
    count_columns = {
        "example_rows": F.lit(example_count).cast("long"),
        "fraud_rows": F.lit(fraud_count).cast("long"),
    }
    return FraudModel.fit(examples_df).terms(spark).withColumns(count_columns)


def fraud_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split and score all examples; ``test_auc`` is the held-out ROC AUC."""
    return _train_and_evaluate(spark, Bank(spark, data_dir).examples, FEATURES)


def fraud_model_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate as in `fraud_model_evaluate`, with the four fraud signals as additional features."""

    def build_examples() -> DataFrame:
        activity = Bank(spark, data_dir).activity(LABEL_COLUMN)
        profiles_df = build_account_profiles(activity.transactions)
        return select_labelled_examples(
            with_profile(flag_transactions(activity), profiles_df)
        )

    return _train_and_evaluate(spark, build_examples, [*FEATURES, *FLAGS])


def fraud_model_sample_predictions(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    root: str | None = None,
) -> DataFrame:
    """Run a quick fit on a sample of the stored gold table and write its held-out predictions.

    Their ROC AUC is recorded in the evaluations of the lakehouse at ``root``.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse(root)
    lake.gold().overwrite(bank.gold())
    jobs.train_on_gold(lake, bank.table(LABELS), fraction, seed, _SAMPLE_ITERATIONS)
    return lake.predictions().read()


def fraud_model_score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifier, then write a score for every transaction, labelled or not."""
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    transactions_df = materialize(bank.labelled_profiles().select(*EXAMPLE_COLUMNS))
    FraudModel.fit(select_labelled_examples(transactions_df)).save(lake.model())
    return jobs.store_scores(lake, transactions_df)


def fraud_model_time_split(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, root: str | None = None
) -> DataFrame:
    """Score examples on or after ``cutoff`` using profiles and a model built from earlier data.

    This estimates production performance better than a random split, which leaks future data into
    training. The ROC AUC is recorded in the evaluations of the lakehouse at ``root``.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse(root)
    jobs.train_streaming_model(
        lake, materialize(bank.before(cutoff).transactions("amount", LABEL_COLUMN))
    )
    holdout_df = bank.transactions("txn_date", "amount", LABEL_COLUMN).filter(
        F.col("txn_date") >= cutoff
    )
    examples_df = select_labelled_examples(
        with_profile(holdout_df, lake.profiles().read())
    )
    scored_df = FraudModel.load(lake.model()).score(examples_df)
    predictions_df = lake.predictions().overwrite(
        scored_df.select(*EXAMPLE_COLUMNS, "probability")
    )
    jobs.record_auc(lake, predictions_df, f"the transactions from {cutoff} on")
    return predictions_df


def files_to_fraud_predictions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from landing files to a stored fraud prediction per transaction.

    Bronze, silver and gold are refreshed, and the classifier is fitted on the train split of the
    new gold table. A failed stage stops all downstream stages. Rerunning on the same ``root`` skips
    files that were already ingested and overwrites the predictions.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse(root)
    restore_landing_files(lake, bank, SOURCES)
    run_medallion(lake)
    return jobs.predict_all(lake, bank.table(LABELS))


def _train_and_evaluate(
    spark: SparkSession, build: Callable[[], DataFrame], features: Sequence[str]
) -> DataFrame:
    columns = ["transaction_id", LABEL_COLUMN, *features]
    examples_df = materialize_result(spark, lambda: with_split(build().select(columns)))
    scored_df = FraudModel.fit(filter_by_split(examples_df, "train"), features).score(
        examples_df
    )
    auc = report_auc(filter_by_split(scored_df, "test"), "the test split")
    return scored_df.select(
        "transaction_id",
        LABEL_COLUMN,
        "split",
        "probability",
        F.lit(auc).cast("double").alias("test_auc"),
    )
