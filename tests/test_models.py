"""Check the classifier against a Newton's method reference fit and a brute-force pairwise AUC."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from tallyguard.cli import main
from tallyguard.ml.examples import FEATURES, SPLIT_WEIGHTS
from tallyguard.ml.model import FraudModel
from tallyguard.queries import models
from tallyguard.queries.bank import CUTOFF
from tallyguard.queries.catalog import build_reference_sql
from tallyguard.signals.combined import FLAGS
from tallyguard.sources.feeds import TRANSACTIONS
from tallyguard.streaming.profile_alerts import AMOUNT_EVENT_COLUMNS
from tests.extracts import (
    generate_edge_case_tables,
    write_extract,
    write_extract_before,
)
from tests.support import assert_same_rows, make_dataframe, run_duckdb_sql, table

EXTRACTS = ["medium", "odd"]
MODEL_QUERIES = [
    "fraud_model_coefficients",
    "fraud_model_evaluate",
    "fraud_model_sample_predictions",
    "fraud_model_score_all",
    "fraud_model_time_split",
    "fraud_model_with_signals",
    "stream_fraud_scoring",
]


@pytest.fixture(scope="module")
def result(result):
    """Precompute the model queries concurrently, since Spark planning dominates small fits."""
    with ThreadPoolExecutor(4) as pool:
        for name, extract in product(MODEL_QUERIES, [*EXTRACTS, "empty"]):
            pool.submit(result, name, extract)
    return result


def build_design_matrix(pdf, features=FEATURES):
    return np.column_stack(
        [np.ones(len(pdf)), pdf[list(features)].astype(float).fillna(0)]
    )


def predict_probabilities(pdf, weights, features=FEATURES):
    return 1 / (
        1 + np.exp(-np.clip(build_design_matrix(pdf, features) @ weights, -700, 700))
    )


def log_loss(pdf, probabilities):
    return -np.log(
        np.where(pdf.fraud_label == 1, probabilities, 1 - probabilities)
    ).mean()


def fit_reference_model(pdf, features=FEATURES):
    design_matrix = build_design_matrix(pdf, features)
    scale = np.abs(design_matrix).max(axis=0).clip(min=1)
    scaled = design_matrix / scale
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probabilities = predict_probabilities(pdf, weights, features)
        hessian = scaled.T * (probabilities * (1 - probabilities)) @ scaled
        weights += (
            np.linalg.lstsq(hessian, scaled.T @ (pdf.fraud_label - probabilities))[0]
            / scale
            / 2
        )
    return weights


def assert_near_optimal_loss(pdf, probabilities, features=FEATURES):
    optimal_loss = log_loss(
        pdf, predict_probabilities(pdf, fit_reference_model(pdf, features), features)
    )
    assert log_loss(pdf, probabilities) == pytest.approx(optimal_loss, abs=1e-4)


def compute_pairwise_auc(pdf, scores):
    positives, negatives = (
        np.asarray(scores)[pdf.fraud_label == label] for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("extract", EXTRACTS)
def test_coefficients_minimize_log_loss(result, extracts, extract):
    examples = table(extracts[extract], "model_features")
    terms = result("fraud_model_coefficients", extract).to_pandas()
    assert list(terms.term) == ["intercept", *FEATURES]
    assert set(terms.example_rows) == {len(examples)}
    assert set(terms.fraud_rows) == {sum(examples.fraud_label)}
    assert_near_optimal_loss(
        examples, predict_probabilities(examples, terms.coefficient)
    )


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize(
    ("name", "features"),
    [
        ("fraud_model_evaluate", FEATURES),
        ("fraud_model_with_signals", FEATURES + FLAGS),
    ],
)
def test_fits_on_train_split_and_computes_auc_on_test_split(
    result, extracts, extract, name, features
):
    signals = table(extracts[extract], "transaction_signals").drop(columns="amount")
    examples = table(extracts[extract], "model_features").merge(signals)
    split = result("train_test_split", extract).to_pandas()
    predictions = result(name, extract).to_pandas().merge(split).merge(examples)
    assert len(predictions) == len(examples) == result(name, extract).num_rows
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert_near_optimal_loss(train, train.probability, features)
    assert predictions.test_auc.unique() == pytest.approx(
        [compute_pairwise_auc(test, test.probability)]
    )


def test_holdout_auc_beats_random_and_improves_with_signals(result):
    baseline_auc, signals_auc = (
        result(name, "medium")["test_auc"][0].as_py()
        for name in ("fraud_model_evaluate", "fraud_model_with_signals")
    )
    assert 0.55 < baseline_auc < signals_auc


@pytest.mark.parametrize("extract", EXTRACTS)
def test_every_transaction_with_features_is_scored(result, extracts, extract):
    gold = table(extracts[extract], "gold_transactions")
    predictions = result("fraud_model_score_all", extract).to_pandas().merge(gold)
    assert len(predictions) == len(gold)
    labels = (
        table(extracts[extract], "latest_verdicts")
        .set_index("transaction_id")
        .fraud_label
    )
    np.testing.assert_array_equal(
        predictions.fraud_label, predictions.transaction_id.map(labels)
    )
    assert predictions.probability.isna().equals(
        predictions.amount.isna() | predictions.account_id.isna()
    )
    assert predictions.prediction.isna().equals(predictions.probability.isna())
    assert (predictions.prediction == 1).equals(predictions.probability > 0.5)
    examples = predictions.dropna(subset=["probability", "fraud_label"])
    assert_near_optimal_loss(examples, examples.probability)


def get_sampled_train_test_split(result, extracts, extract):
    """Return the train and test splits of the sampled examples."""
    sampled_ids = result("gold_sample", extract).select(["transaction_id"]).to_pandas()
    split = result("train_test_split", extract).to_pandas()
    sample = table(extracts[extract], "model_features").merge(sampled_ids).merge(split)
    return [
        sample[sample.split == split_name].sort_values("transaction_id")
        for split_name in SPLIT_WEIGHTS
    ]


@pytest.mark.parametrize("extract", EXTRACTS)
def test_sample_predictions_match_sampled_test_split(result, extracts, extract):
    _, test = get_sampled_train_test_split(result, extracts, extract)
    num_examples = result("train_test_split", extract).num_rows
    predictions = (
        result("fraud_model_sample_predictions", extract)
        .sort_by("transaction_id")
        .to_pandas()
    )
    assert list(predictions.transaction_id) == list(test.transaction_id)
    assert abs(len(predictions) - 0.04 * num_examples) <= num_examples**0.5
    np.testing.assert_allclose(
        build_design_matrix(predictions), build_design_matrix(test), atol=1e-9
    )
    assert all(
        predictions.probability.between(0, 1)
        & (predictions.prediction == (predictions.probability > 0.5))
    )


def test_sample_model_converges_on_typical_data(result, extracts):
    """Omit the "odd" extract: 50 iterations may not converge on a tiny sample with extreme amounts."""
    train, test = get_sampled_train_test_split(result, extracts, "medium")
    predictions = (
        result("fraud_model_sample_predictions", "medium")
        .sort_by("transaction_id")
        .to_pandas()
    )
    assert (
        np.abs(
            predictions.probability
            - predict_probabilities(test, fit_reference_model(train))
        ).mean()
        < 1e-3
    )


@pytest.fixture(scope="module", params=EXTRACTS)
def early_model(request, extracts, tmp_path_factory):
    """Return the extract name and a scoring function fitted on data from before the March cutoff."""
    history_dir = write_extract_before(
        extracts[request.param], CUTOFF, tmp_path_factory.mktemp("early")
    )
    profiles = table(history_dir, "account_amount_profile").dropna(
        subset="avg_txn_amount"
    )
    weights = fit_reference_model(table(history_dir, "model_features"))

    def score(transactions):
        scored = transactions.merge(profiles).sort_values(list(AMOUNT_EVENT_COLUMNS))
        threshold = scored.avg_txn_amount + 2 * scored.stddev_txn_amount
        scored["is_high_value"] = scored.amount > threshold + 1e-9
        return scored.assign(probability=predict_probabilities(scored, weights))

    return request.param, score


def test_time_split_scores_later_transactions_with_pre_cutoff_model(
    result, extracts, early_model
):
    extract, score = early_model
    silver = table(extracts[extract], "silver_transactions").dropna(
        subset=["txn_date", "amount"]
    )
    post_cutoff = silver[silver.txn_date >= datetime(2024, 3, 1).date()]
    expected = score(post_cutoff.merge(table(extracts[extract], "latest_verdicts")))
    predictions = (
        result("fraud_model_time_split", extract).sort_by("transaction_id").to_pandas()
    )
    assert list(predictions.transaction_id) == list(expected.transaction_id)
    assert list(predictions.fraud_label) == list(expected.fraud_label)
    np.testing.assert_allclose(
        build_design_matrix(predictions), build_design_matrix(expected), atol=1e-9
    )
    assert np.abs(predictions.probability.values - expected.probability).mean() < 1e-3


def test_streaming_transactions_are_scored_exactly_once(result, extracts, early_model):
    extract, score = early_model
    key_columns = list(AMOUNT_EVENT_COLUMNS)
    deliveries = table(extracts[extract], "transaction_deliveries")
    events = (
        deliveries[deliveries.landed_at >= "2024-03-01"][key_columns]
        .dropna()
        .drop_duplicates()
    )
    predictions = (
        result("stream_fraud_scoring", extract).to_pandas().sort_values(key_columns)
    )
    assert (
        predictions[key_columns].values.tolist()
        == events.sort_values(key_columns).values.tolist()
    )
    assert predictions.has_profile.equals(predictions.probability.notna())
    scored = predictions[predictions.has_profile]
    expected = score(events)
    assert scored[key_columns].values.tolist() == expected[key_columns].values.tolist()
    assert np.abs(scored.probability.values - expected.probability).mean() < 1e-3


@pytest.mark.parametrize(
    "query", [models.fraud_model_time_split, models.fraud_model_sample_predictions]
)
def test_holdout_auc_is_written_to_evaluations_table(lake, extracts, query):
    predictions = (
        query(lake.spark, extracts["medium"], root=lake.root).toArrow().to_pandas()
    )
    (evaluation,) = lake.evaluations().read().collect()
    assert evaluation.auc == pytest.approx(
        compute_pairwise_auc(predictions, predictions.probability)
    )


def test_landing_files_yield_one_prediction_per_transaction_across_reruns(
    lake, extracts, grown
):
    labels = (
        table(extracts["odd"], "latest_verdicts")
        .set_index("transaction_id")
        .fraud_label
    )
    gold = run_duckdb_sql(grown, build_reference_sql("gold_transactions"))
    passthrough_columns = ["transaction_id", "customer_id", *FEATURES]
    bronze_counts = []
    for _ in range(2):
        output = models.files_to_fraud_predictions(
            lake.spark, extracts["odd"], lake.root
        ).toArrow()
        assert_same_rows(
            output.select(passthrough_columns), gold.select(passthrough_columns)
        )
        bronze_counts.append(lake.bronze(TRANSACTIONS).read().count())
    assert bronze_counts[0] == bronze_counts[1]

    predictions = output.to_pandas().merge(
        gold.select(["transaction_id", "account_id"]).to_pandas()
    )
    np.testing.assert_array_equal(
        predictions.fraud_label, predictions.transaction_id.map(labels)
    )
    assert predictions.probability.isna().equals(
        predictions.amount.isna() | predictions.account_id.isna()
    )
    assert predictions.split.isna().equals(
        predictions.probability.isna() | predictions.fraud_label.isna()
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert_near_optimal_loss(train, train.probability)
    assert predictions.test_auc.unique() == pytest.approx(
        [compute_pairwise_auc(test, test.probability)]
    )


@pytest.mark.parametrize("only_label", [0, 1])
def test_single_class_labels_yield_null_predictions(spark, tmp_path, only_label):
    tables = generate_edge_case_tables()
    tables["fraud_labels"] = [
        row for row in tables["fraud_labels"] if row[1] == only_label
    ]
    extract_dir = write_extract(tmp_path, **tables)
    scores_df = models.fraud_model_evaluate(spark, extract_dir).select(
        "probability", "test_auc"
    )
    assert scores_df.distinct().collect() == [(None, None)]
    assert models.approx_roc_curve(spark, extract_dir).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "files_to_fraud_predictions",
        "fraud_model_sample_predictions",
        "fraud_model_score_all",
        "fraud_model_time_split",
        "fraud_model_with_signals",
        "stream_fraud_scoring",
    ],
)
def test_empty_input_yields_no_scores(result, name):
    assert result(name, "empty").num_rows == 0


def test_empty_input_yields_null_coefficients(result):
    assert (
        result("fraud_model_coefficients", "empty")["coefficient"].to_pylist()
        == [None] * 6
    )


def test_saved_model_handles_separable_and_constant_features(lake):
    labels = [0, 0, 0, 1, 1]
    df = make_dataframe(
        lake.spark, size=[1.0, 2.0, 3.0, 8.0, 9.0], same=[4.0] * 5, fraud_label=labels
    )
    FraudModel.fit(df, ["size", "same"]).save(lake.model())
    scored = FraudModel.load(lake.model()).score(df).orderBy("size").collect()
    assert [row.probability for row in scored] == pytest.approx(labels, abs=1e-4)


def test_feature_vector_preserves_feature_order(spark, extracts):
    for row in models.model_features(spark, extracts["odd"], as_vector=True).collect():
        assert list(row.features.toArray()) == [row[name] for name in FEATURES]


def test_cli_run_train_and_sql_end_to_end(lake, extracts):
    labels_path = f"{extracts['odd']}/fraud_labels.parquet"
    counts_path = f"{lake.root}/counts"
    counts_sql = """
        SELECT count(*), count_if(probability + fraud_label IS NOT NULL)
        FROM fraud_scores s JOIN gold_transactions g ON s.transaction_id <=> g.transaction_id"""
    main(["run", lake.root, "--backlog", extracts["odd"]])
    main(["train", lake.root, labels_path])
    main(["sql", lake.root, counts_sql, "--output", counts_path])
    expected_counts = [
        len(table(extracts["odd"], name))
        for name in ("gold_transactions", "model_features")
    ]
    assert list(lake.spark.read.parquet(counts_path).first()) == expected_counts
