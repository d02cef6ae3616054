"""Numerical accuracy tests on synthetic amounts of all magnitudes, against exact fractions."""

from datetime import datetime, timedelta
from fractions import Fraction
from math import isfinite
from random import Random
from statistics import mean, stdev, variance

import pytest

from tallyguard.queries import layers, models, signals, streams
from tests.extracts import write_extract

# The last value is exactly two standard deviations above the mean.
THRESHOLD_AMOUNTS = [1, 1, 1, 1, 2, 2, 2, 3, 4]
START_TIME = datetime(2024, 1, 1)


def generate_random_accounts():
    rng = Random(1)
    for _ in range(40):
        base = rng.choice([0, 10 ** rng.randrange(14), -rng.randrange(10**14)])
        exponent, spread = rng.choice([-300, -9, -5, -2, 0, 3, 150]), rng.choice(
            [3, 999]
        )
        offsets = [*rng.choices(range(-2, spread), k=rng.randrange(1, 9)), 4 * spread]
        yield [f"{base + offset}e{exponent}" for offset in offsets]


ACCOUNT_AMOUNTS = [
    ["200000000000", "200000001000", "200000002000"],
    ["99999999999", "100000000000", "100000000001"],
    ["1e200", "5", "7"],
    ["5", "7", "6", "5", "6", "1e200", "0.000001", "900"],
    ["1e15", "1000000000000001", "1000000000000002"],
    ["0", "1e-30", "3e-30"],
    ["1e307", "-1e307", "5"],
    *[
        [f"{value}e{exponent}" for value in THRESHOLD_AMOUNTS]
        for exponent in (-7, -1, 11, 100)
    ],
    [f"1000.0000{value}" for value in THRESHOLD_AMOUNTS],
    *generate_random_accounts(),
]
EXACT_AMOUNTS = [
    [Fraction(amount) for amount in amounts] for amounts in ACCOUNT_AMOUNTS
]


def make_raw_transaction(account, index, amount, landed_at):
    event_time = START_TIME + timedelta(hours=10 * index)
    day = f"{event_time:%Y-%m-%d}"
    time = f"{event_time:%H:%M:%S}"
    return (
        f"{account} {index}",
        str(account),
        day,
        None,
        amount,
        time,
        None,
        None,
        landed_at,
    )


RAW_TRANSACTIONS = [
    make_raw_transaction(account, index, amount, START_TIME + timedelta(days=index))
    for account, amounts in enumerate(ACCOUNT_AMOUNTS)
    for index, amount in enumerate(amounts)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [
        (row[0], index % 2, START_TIME) for index, row in enumerate(RAW_TRANSACTIONS)
    ]
    path = tmp_path_factory.mktemp("amounts")
    return write_extract(path, raw_transactions=RAW_TRANSACTIONS, fraud_labels=labels)


def place(row):
    account, index = map(int, row.transaction_id.split())
    return EXACT_AMOUNTS[account], index


def is_high_outlier(amount, baseline):
    if len(baseline) < 2:
        return False
    return amount > mean(baseline) and (amount - mean(baseline)) ** 2 > 4 * variance(
        baseline
    )


def find_high_outlier_ids(get_baseline):
    return {
        f"{account} {index}"
        for account, amounts in enumerate(EXACT_AMOUNTS)
        for index, amount in enumerate(amounts)
        if is_high_outlier(amount, get_baseline(amounts, index))
    }


def assert_profile_matches(row, amounts):
    expected = pytest.approx((float(mean(amounts)), stdev(amounts)), rel=1e-11, abs=0)
    assert (row.avg_txn_amount, row.stddev_txn_amount) == expected, amounts


def test_gold_statistics_and_flags_match_exact_values(spark, folder):
    for row in layers.gold_transactions(spark, folder).collect():
        amounts, index = place(row)
        assert_profile_matches(row, amounts)
        assert row.is_high_value == is_high_outlier(amounts[index], amounts), amounts


def test_streaming_profiles_are_accurate_after_extreme_amount_is_corrected(
    spark, tmp_path
):
    earlier = START_TIME - timedelta(days=9)
    stale_rows = [
        make_raw_transaction(account, 0, "3e250", earlier)
        for account in range(len(EXACT_AMOUNTS))
    ]
    folder = write_extract(
        tmp_path, raw_transactions=[*stale_rows * 9, *RAW_TRANSACTIONS]
    )
    profiles = streams.stream_account_profiles(spark, folder, waves=4).collect()
    assert len(profiles) == len(EXACT_AMOUNTS)
    for row in profiles:
        assert_profile_matches(row, EXACT_AMOUNTS[int(row.account_id)])


def test_leave_one_out_outliers_match_exact_arithmetic(spark, folder):
    rows = signals.high_amounts_leave_one_out(spark, folder).collect()
    outlier_ids = {row.transaction_id for row in rows}
    assert outlier_ids == find_high_outlier_ids(
        lambda amounts, i: amounts[:i] + amounts[i + 1 :]
    )


def test_outliers_against_prior_amounts_match_exact_arithmetic(spark, folder):
    alerts = streams.stream_running_anomalies(spark, folder).collect()
    expected = find_high_outlier_ids(lambda amounts, i: amounts[:i] if i >= 5 else [])
    assert {row.transaction_id for row in alerts} == expected

    def get_prior_days_amounts(amounts, index):
        return [
            amount
            for i, amount in enumerate(amounts)
            if i * 10 // 24 < index * 10 // 24
        ]

    flagged = (
        signals.account_prior_features(spark, folder)
        .filter("is_high_value = 1")
        .collect()
    )
    assert {row.transaction_id for row in flagged} == find_high_outlier_ids(
        get_prior_days_amounts
    )


def test_rolling_24h_sum_is_unaffected_by_amounts_outside_window(spark, folder):
    for row in signals.transaction_velocity(spark, folder).collect():
        amounts, index = place(row)
        window = amounts[max(0, index - 2) : index + 1]
        tolerance = 1e-14 * float(max(map(abs, window)))
        assert row.amount_24h == pytest.approx(
            float(sum(window)), rel=0, abs=tolerance
        ), window


def test_classifier_coefficients_are_finite_for_extreme_amounts(spark, folder):
    terms = models.fraud_model_coefficients(spark, folder).collect()
    assert all(isfinite(term.coefficient) for term in terms)
