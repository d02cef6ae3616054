"""Training and scoring jobs that write their results to a lakehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.sampling import in_sample
from tallyguard.ml.evaluation import report_auc
from tallyguard.ml.examples import (
    EXAMPLE_COLUMNS,
    FEATURES,
    LABEL_COLUMN,
    SEED,
    select_labelled_examples,
    filter_by_split,
    with_features,
    with_split,
    with_latest_label,
)
from tallyguard.ml.model import MAX_ITERATIONS, FraudModel
from tallyguard.plans.gold import build_account_profiles, with_profile
from tallyguard.runtime.scratch import materialize, scratch_scope
from tallyguard.runtime.session import create_literal_df
from tallyguard.sources.lakehouse import Lakehouse


def train_on_gold(
    lake: Lakehouse,
    labels: DataFrame,
    fraction: float = 1.0,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> float | None:
    """Sample a ``fraction`` of the gold table, fit on its train split and save the model.

    Also write the test split's predictions, then record and return their AUC.
    """
    sample = lake.gold().read().filter(in_sample("transaction_id", fraction, seed))
    labelled = select_labelled_examples(with_latest_label(sample, labels)).select(
        *EXAMPLE_COLUMNS
    )
    with scratch_scope(lake.spark):
        examples = materialize(with_split(labelled, seed=seed))
        model = FraudModel.fit(
            filter_by_split(examples, "train"), max_iterations=max_iterations
        )
        model.save(lake.model())
        predictions = lake.predictions().overwrite(
            model.score(filter_by_split(examples, "test"))
        )
        return record_auc(lake, predictions, "the test split")


def predict_all(lake: Lakehouse, labels: DataFrame) -> DataFrame:
    """Fit on the train split of the gold table and write a prediction for every gold row.

    ``split`` is null for rows missing a feature or label. ``test_auc`` is the test split's AUC.
    """
    with scratch_scope(lake.spark):
        gold = lake.gold().read().select("transaction_id", "customer_id", *FEATURES)
        has_features = F.col("amount").isNotNull() & F.col("avg_txn_amount").isNotNull()
        split = F.when(has_features & F.col(LABEL_COLUMN).isNotNull(), F.col("split"))
        dataset = materialize(
            with_split(with_latest_label(gold, labels)).withColumn("split", split)
        )
        model = FraudModel.fit(with_features(filter_by_split(dataset, "train")))
        model.save(lake.model())

        scored = model.score(
            with_features(dataset.withColumn("unchanged", F.struct("*")))
        )
        auc = record_auc(lake, filter_by_split(scored, "test"), "the test split")
        test_auc = F.lit(auc).cast("double").alias("test_auc")
        return lake.predictions().overwrite(
            scored.select("unchanged.*", "probability", "prediction", test_auc)
        )


def record_auc(lake: Lakehouse, scored: DataFrame, subject: str) -> float | None:
    """Append the AUC of the ``scored`` rows to the evaluations table and return it."""
    auc = report_auc(scored, subject)
    entry = create_literal_df(
        lake.spark, {"subject": "string", "auc": "double"}, [(subject, auc)]
    )
    lake.evaluations().append(entry.withColumn("evaluated_at", F.current_timestamp()))
    return auc


def train_streaming_model(lake: Lakehouse, labelled: DataFrame) -> None:
    """Build and save the account profiles and the model needed to score new transactions.

    ``labelled`` holds silver transactions with their labels and is scanned twice.
    """
    profiles = lake.profiles().overwrite(build_account_profiles(labelled))
    examples = select_labelled_examples(with_profile(labelled, profiles)).select(
        *FEATURES, LABEL_COLUMN
    )
    with scratch_scope(lake.spark):
        FraudModel.fit(materialize(examples)).save(lake.model())


def store_scores(lake: Lakehouse, gold: DataFrame) -> DataFrame:
    """Score labelled ``gold`` rows with the saved model and overwrite the scores table."""
    scored = FraudModel.load(lake.model()).score(with_features(gold))
    columns = ("transaction_id", LABEL_COLUMN, "probability", "prediction")
    return lake.scores().overwrite(scored.select(*columns))
