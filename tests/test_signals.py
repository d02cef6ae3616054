"""Check the fraud signals against hand-computed edge cases for synthetic customers."""

from datetime import date, datetime, timedelta

from tallyguard.plans.gold import build_account_profiles, with_profile
from tallyguard.queries.risk import risk_scorecard
from tallyguard.signals import amounts, countries, frequency
from tallyguard.signals.combined import SIGNALS
from tallyguard.signals.customers import with_customer
from tests.support import make_dataframe


def make_account_transactions(spark, **amounts_by_account):
    pairs = [
        (account_id, float(amount))
        for account_id, series in amounts_by_account.items()
        for amount in series
    ]
    account_ids, values = zip(*pairs)
    return make_dataframe(
        spark, transaction_id=range(len(pairs)), account_id=account_ids, amount=values
    )


def make_transactions_and_owners(spark, customers, **columns):
    """Return transactions and owners DataFrames, giving each customer one account with the same ID."""
    customer_ids = sorted(set(customers))
    owners_df = make_dataframe(spark, account_id=customer_ids, customer_id=customer_ids)
    return make_dataframe(spark, account_id=customers, **columns), owners_df


def test_high_value_flag_requires_six_amounts_and_leave_one_out_requires_three(spark):
    df = make_account_transactions(
        spark, two=[0, 9], three=[0, 0, 9], five=[0] * 4 + [9], six=[0] * 5 + [9]
    )
    flagged_df = with_profile(df, build_account_profiles(df)).filter(
        "is_high_value = 1"
    )
    assert [row.account_id for row in flagged_df.collect()] == ["six"]
    outliers_df = amounts.find_leave_one_out_outliers(df).select(
        "account_id", "other_count", "threshold"
    )
    assert sorted(outliers_df.collect()) == [
        ("five", 4, 0),
        ("six", 5, 0),
        ("three", 2, 0),
    ]


def test_leave_one_out_flags_amount_just_above_threshold_at_minimum_sample_size(spark):
    outliers_df = amounts.find_leave_one_out_outliers(
        make_account_transactions(spark, under=[0, 1, 1.9142], over=[0, 1, 1.9143])
    )
    assert [row.account_id for row in outliers_df.collect()] == ["over"]


def test_clipping_removes_outliers_for_at_most_five_iterations(spark):
    df = make_account_transactions(
        spark, tiers=[1] * 20 + [10**power for power in range(1, 8)], single=[3]
    )
    profiles = (
        amounts.build_clipped_profiles(df).drop("clipped_avg", "threshold").collect()
    )
    assert sorted(profiles) == [("single", 1, 0, 0), ("tiers", 22, 5, 5)]


def test_daily_count_equal_to_threshold_is_not_a_spike(spark):
    baseline_counts = [1, 1, 2, 3, 3]
    transactions = [
        (customer, date(2024, 1, 1) + timedelta(weeks=week))
        for customer, last_count in {"on": 4, "over": 5}.items()
        for week, count in enumerate([*baseline_counts, last_count])
        for _ in range(count)
    ]
    customers, dates = zip(*transactions)
    spikes_df = frequency.find_spike_days(
        *make_transactions_and_owners(spark, customers, txn_date=dates)
    )
    assert spikes_df.drop("txn_date").collect() == [("over", 5, 5, 2.0, 4.0)]


def test_country_is_rare_only_below_five_percent(spark):
    customers = ["twenty"] * 20 + ["more"] * 21
    txn_countries = ["abroad", *["home"] * 39, "abroad"]
    rare_countries_df = countries.find_rare_countries(
        *make_transactions_and_owners(spark, customers, country=txn_countries)
    )
    assert rare_countries_df.collect() == [("more", "abroad", 1, 21, 1 / 21)]


def test_burst_across_hour_boundary_counts_distinct_ids(spark):
    start = datetime(2024, 1, 1, 23, 30)
    minutes = [0, 29, 30, 45, 59, 59, 60]
    df = make_dataframe(
        spark,
        account_id=["A1"] * 7,
        transaction_id=list("abcdeeb"),
        txn_ts=[start + timedelta(minutes=minute) for minute in minutes],
    )
    assert frequency.find_bursts(df).collect() == [
        ("A1", start, start + timedelta(hours=1), 5)
    ]


def test_adding_signal_leaves_existing_signals_unchanged(spark, extracts, result):
    def find_refunds(activity):
        return with_customer(
            activity.transactions.filter("amount < 0"), activity.owners
        )

    extended_signals = dict([*reversed(SIGNALS.items()), ("a_refund", find_refunds)])
    scorecard_df = risk_scorecard(spark, extracts["odd"], extended_signals).select(
        "customer_id", "signals"
    )
    signals_by_customer = {
        customer: signals.split(",") for customer, signals in scorecard_df.collect()
    }
    assert any(signals[0] == "a_refund" for signals in signals_by_customer.values())
    for baseline in result("risk_scorecard", "odd").to_pylist():
        existing_signals = [
            name
            for name in signals_by_customer[baseline["customer_id"]]
            if name != "a_refund"
        ]
        assert ",".join(existing_signals) == baseline["signals"]
