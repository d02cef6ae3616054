"""Test that approximate results and random samples stay within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from tallyguard.queries.catalog import build_reference_sql
from tallyguard.signals.amounts import QUANTILES, compute_amount_quantiles
from tallyguard.signals.countries import estimate_active_accounts
from tests.support import assert_same_rows, run_duckdb_sql, table


@pytest.fixture(params=["medium", "odd"])
def extract(request):
    return request.param


@pytest.fixture
def silver(extracts, extract):
    return table(extracts[extract], "silver_transactions")


def assert_twenty_percent_sampled(is_sampled, *groupings):
    for groups in (np.zeros(len(is_sampled)), *groupings):
        counts = is_sampled.groupby(groups).agg(["sum", "size"])
        assert all(
            abs(counts["sum"] - 0.2 * counts["size"]) <= 2 * counts["size"] ** 0.5 + 1
        )


def test_approx_quantiles_are_within_rank_error_bound(result, extract, silver):
    amounts_by_account = (
        silver.dropna(subset="amount").groupby("account_id").amount.apply(sorted)
    )
    rows = result("approx_amount_quantiles", extract).to_pylist()
    assert sorted(row["account_id"] for row in rows) == list(amounts_by_account.index)
    for row in rows:
        amounts = amounts_by_account[row["account_id"]]
        assert row["amount_count"] == len(amounts)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.equal(amounts, row[name])) + 1
            assert min(abs(ranks - quantile * len(amounts))) <= 0.001 * len(amounts) + 1


def test_approx_active_accounts_are_close_to_exact_distinct_counts(
    result, extract, silver
):
    valid_df = silver[silver.country != ""].dropna(
        subset=["account_id", "txn_date", "country"]
    )
    daily_accounts = (
        valid_df.groupby(["country", "txn_date"]).account_id.apply(list).to_dict()
    )
    rows = result("approx_active_accounts", extract).to_pylist()
    assert sorted((row["country"], row["txn_date"]) for row in rows) == sorted(
        daily_accounts
    )
    for row in rows:
        country, day = row["country"], row["txn_date"]
        window = [
            daily_accounts.get((country, day - timedelta(lag)), []) for lag in range(7)
        ]
        assert row["txn_count"] == len(window[0])
        assert row["accounts_1d"] == pytest.approx(len(set(window[0])), rel=0.05)
        assert row["accounts_7d"] == pytest.approx(len(set().union(*window)), rel=0.05)


def test_sketches_stay_within_error_bounds_on_large_groups(spark):
    df = spark.range(300_000).selectExpr(
        "cast(id AS string) AS account_id",
        "cast(id * 7919 % 300000 + 1 AS double) AS amount",
        "'estavia' AS country",
        "date_add(DATE'2024-01-01', cast(id % 3 AS int)) AS txn_date",
    )
    daily_counts = estimate_active_accounts(df).orderBy("txn_date").collect()
    assert [row.accounts_7d for row in daily_counts] == pytest.approx(
        [1e5, 2e5, 3e5], rel=0.03
    )
    estimates = compute_amount_quantiles(
        df.selectExpr("country AS account_id", "amount")
    ).first()
    for name, quantile in QUANTILES.items():
        assert estimates[name] == pytest.approx(quantile * 300_000, abs=100)


def test_approx_roc_curve_has_exact_points_and_auc_within_tolerance(
    result, extracts, extract
):
    examples = table(extracts[extract], "model_features")
    curve = (
        result("approx_roc_curve", extract)
        .sort_by([("threshold", "descending")])
        .to_pandas()
    )
    assert len(curve) <= 1002 and curve.threshold.is_unique
    assert set(curve.threshold) <= set(examples.amount)
    assert curve.threshold.min() == examples.amount.min()
    for rate, label in {"true_positive_rate": 1, "false_positive_rate": 0}.items():
        scores = examples.amount[examples.fraud_label == label]
        np.testing.assert_allclose(
            curve[rate], [(scores >= threshold).mean() for threshold in curve.threshold]
        )
    feature_auc = table(extracts[extract], "feature_auc").set_index("feature")
    approx_auc = np.trapezoid(
        [0, *curve.true_positive_rate], [0, *curve.false_positive_rate]
    )
    assert approx_auc == pytest.approx(feature_auc.auc["amount"], abs=0.001)


def test_gold_sample_is_uniform_twenty_percent_with_rows_unchanged(
    result, extracts, extract
):
    gold = run_duckdb_sql(extracts[extract], build_reference_sql("gold_transactions"))
    sample = result("gold_sample", extract)
    is_sampled = pc.is_in(gold["transaction_id"], sample["transaction_id"])
    assert_same_rows(sample, gold.filter(is_sampled))
    df = gold.to_pandas()
    months = df.txn_date.astype(str).str[:7]
    assert_twenty_percent_sampled(
        is_sampled.to_pandas(), df.txn_type, months, df.account_id
    )


def test_train_test_split_holds_out_uniform_twenty_percent(
    result, extracts, extract, silver
):
    examples = run_duckdb_sql(extracts[extract], build_reference_sql("model_features"))
    split = result("train_test_split", extract)
    labels = examples.select(["transaction_id", "fraud_label"])
    assert_same_rows(split.drop_columns("split"), labels)
    df = split.to_pandas().merge(silver)
    assert set(df.split) == {"train", "test"}
    assert_twenty_percent_sampled(
        df.split == "test", df.fraud_label, df.txn_date.astype(str).str[:7]
    )
