"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from inspect import signature
from itertools import count
from pathlib import Path
from threading import local
from unittest.mock import patch

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyguard.ml.examples import LABEL_COLUMN
from tallyguard.ml.model import FraudModel
from tallyguard.queries import streams
from tallyguard.queries.bank import CUTOFF, Bank
from tallyguard.queries.catalog import discover_queries, has_sql, build_reference_sql
from tallyguard.queries.models import fraud_model_coefficients
from tallyguard.runtime.files import Folder
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.sources.replay import Replay
from tallyguard.streaming import live_tables, risk_feed, running_alerts, window_alerts
from tallyguard.streaming.jobs import StreamJob
from tests.extracts import to_arrow_table, write_extract, write_extract_before
from tests.support import assert_same_rows, from_arrow, run_duckdb_sql, table

STREAMING_QUERIES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == streams.__name__
]


class InputStream:
    """A file-based streaming source that tests feed with rows of an input table."""

    def __init__(self, spark, base_dir: Path, table_name: str):
        self._folder = base_dir / table_name
        self._numbers = count()
        self._folder.mkdir()
        schema = from_arrow(spark, to_arrow_table(table_name, [])).schema
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def send(self, rows):
        hidden_staging_path = self._folder / "_incoming"
        pq.write_table(rows, hidden_staging_path)
        hidden_staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


@pytest.fixture(scope="module")
def with_crashes(spark, extracts):
    """Run each streaming query with a crash injected after every rename.

    Every table write is committed by a rename. The queries run concurrently in a small thread
    pool. Returns a mapping from query name to a future of (rows, crash count).
    """
    original_move_to = Folder.move_to
    original_catch_up = StreamJob.catch_up
    crash_counter = local()

    def move_and_crash(folder, target):
        original_move_to(folder, target)
        if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            raise OSError("power cut")

    def restart_until_done(job):
        while True:
            try:
                return original_catch_up(job)
            except StreamingQueryException as exc:
                assert "power cut" in str(exc)
                crash_counter.count += 1

    def run_query(name):
        query, crash_counter.count = discover_queries()[name], 0
        replay_options = {"waves": 3, "refreshes": [CUTOFF]}
        kwargs = {
            key: replay_options[key]
            for key in replay_options.keys() & signature(query).parameters
        }
        return query(spark, extracts["odd"], **kwargs).toArrow(), crash_counter.count

    with (
        patch.object(Folder, "move_to", move_and_crash),
        patch.object(StreamJob, "catch_up", restart_until_done),
        ThreadPoolExecutor(4) as pool,
    ):
        return {name: pool.submit(run_query, name) for name in STREAMING_QUERIES}


@pytest.fixture(scope="module")
def odd_feed(spark, extracts):
    """Return the risk feed's alerts for the edge-case extract, with one refresh."""
    return streams.stream_live_risk_alerts(
        spark, extracts["odd"], refreshes=[CUTOFF]
    ).toArrow()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_are_unchanged_by_crash_after_every_write(
    request, with_crashes, extracts, name
):
    rows, crash_count = with_crashes[name].result()
    assert crash_count >= 2
    if has_sql(name):
        assert_same_rows(
            rows, run_duckdb_sql(extracts["odd"], build_reference_sql(name))
        )
    elif name == "stream_live_risk_alerts":
        assert_same_rows(rows, request.getfixturevalue("odd_feed"))
    else:
        assert_same_rows(rows, request.getfixturevalue("result")(name, "odd"))


def test_rows_with_same_landing_time_can_span_micro_batches(lake, extracts, tmp_path):
    deliveries = run_duckdb_sql(
        extracts["odd"], "FROM raw_transactions ORDER BY landed_at"
    )
    source = InputStream(lake.spark, tmp_path, "raw_transactions")
    anomaly_job = running_alerts.running_anomaly_job(lake, source.stream)
    profile_job = live_tables.profile_job(lake, source.stream)
    landing_times = deliveries["landed_at"].to_pylist()
    peak_start = landing_times.index(max(landing_times, key=landing_times.count))
    for start, end in [
        (0, peak_start + 20),
        (peak_start + 20, peak_start + 40),
        (peak_start + 40, None),
    ]:
        source.send(deliveries[start:end])
        anomaly_job.catch_up()
        profile_job.catch_up()
    current_profiles_df = live_tables.compute_current_profiles(
        profile_job.output.read()
    )
    actual_by_query = {
        "stream_running_anomalies": anomaly_job.output.read(),
        "account_amount_profile": current_profiles_df.drop("threshold"),
    }
    for name, df in actual_by_query.items():
        assert_same_rows(
            df.toArrow(), run_duckdb_sql(extracts["odd"], build_reference_sql(name))
        )


@pytest.mark.parametrize("logins_first", [True, False])
def test_takeover_job_tolerates_lag_in_either_stream(lake, extracts, logins_first):
    bank = Bank(lake.spark, extracts["odd"])
    txn_replay = Replay(bank, "raw_transactions")
    login_replay = Replay(bank, "login_attempts")
    job = window_alerts.takeover_job(
        lake, txn_replay.stream, login_replay.stream, bank.owners()
    )
    for replay in (
        (login_replay, txn_replay) if logins_first else (txn_replay, login_replay)
    ):
        job.backfill(replay)
    expected = run_duckdb_sql(
        extracts["odd"], build_reference_sql("stream_login_transaction_alerts")
    )
    assert_same_rows(job.output.read().toArrow(), expected)


def test_risk_feed_emits_each_alert_once_and_applies_new_rules(lake, tmp_path):
    """A synthetic customer pays 10 or 12 a day in February, then triggers every signal on 1 March."""

    def make_transaction(transaction_id, day, amount, country="Estavia"):
        return (
            transaction_id,
            "A1",
            f"{day:%Y-%m-%d}",
            "transfer",
            amount,
            "12:00:00",
            country,
            None,
            day,
        )

    def make_rule(rule_id, min_amount):
        return (rule_id, "large", None, None, None, None, min_amount, None, None, True)

    def refresh_feed(*rules):
        history_df = bank.transactions(*risk_feed.EVALUATED_COLUMNS, LABEL_COLUMN)
        rules_df = from_arrow(lake.spark, to_arrow_table("fraud_rules", rules))
        risk_feed.RiskFeed(lake).refresh(history_df, bank.account_details(), rules_df)

    def collect_alerts():
        query.processAllAvailable()
        alerts = job.output.read().collect()
        assert {(row.customer_id, row.event_date) for row in alerts} == {
            ("C1", date(2024, 3, 1))
        }
        return sorted((row.signal, row.transaction_id, row.rule_id) for row in alerts)

    february_days = [datetime(2024, 2, day) for day in range(1, 25)]
    march_first = datetime(2024, 3, 1)
    extract_dir = write_extract(
        tmp_path / "extract",
        raw_transactions=[
            make_transaction(f"T{d.day}", d, str(10 + d.day % 2 * 2))
            for d in february_days
        ],
        fraud_labels=[(f"T{day.day}", day.day % 2, day) for day in february_days],
        raw_accounts=[("A1", "C1", "checking", "active", None, february_days[0])],
        raw_customers=[("C1", None, None, None, "low", None, february_days[0])],
    )
    bank = Bank(lake.spark, extract_dir)
    txn_source = InputStream(lake.spark, tmp_path, "raw_transactions")
    login_source = InputStream(lake.spark, tmp_path, "login_attempts")
    anomalous_txns = [
        make_transaction("large", march_first, "900"),
        make_transaction("abroad", march_first, "10", "Dalnia"),
    ]
    failed_logins = [
        (attempt, "C1", march_first, "failed", None, march_first)
        for attempt in range(4)
    ]

    refresh_feed(make_rule(1, 500.0))
    job = risk_feed.RiskFeed(lake).job(txn_source.stream, login_source.stream)
    query = job.start(processingTime="0 seconds")
    try:
        txn_source.send(to_arrow_table("raw_transactions", anomalous_txns[:1] * 2))
        login_source.send(to_arrow_table("login_attempts", failed_logins[:2] * 2))
        initial_alerts = [
            ("high_amount", "large", None),
            ("model", "large", None),
            ("rule", "large", 1),
        ]
        assert collect_alerts() == initial_alerts

        refresh_feed(make_rule(1, 500.0), make_rule(2, 5.0))
        txn_source.send(to_arrow_table("raw_transactions", anomalous_txns[1:]))
        login_source.send(to_arrow_table("login_attempts", failed_logins[1:3]))
        new_alerts = [
            ("failed_logins", None, None),
            ("frequency_spike", None, None),
            ("rule", "abroad", 2),
            ("unusual_country", "abroad", None),
        ]
        assert collect_alerts() == sorted(initial_alerts + new_alerts)

        txn_source.send(to_arrow_table("raw_transactions", anomalous_txns[1:]))
        login_source.send(to_arrow_table("login_attempts", failed_logins))
        assert collect_alerts() == sorted(initial_alerts + new_alerts)
    finally:
        query.stop()


def test_risk_feed_matches_individual_signals_on_full_extract(lake, extracts):
    alerts_df = streams.stream_live_risk_alerts(
        lake.spark, extracts["medium"], root=lake.root
    )
    alerts = alerts_df.toArrow().to_pandas()
    assert not alerts.duplicated(list(risk_feed.ALERT_KEY)).any()
    assert alerts.signal.nunique() == 6
    threshold_alerts = alerts[~alerts.signal.isin(["rule", "unusual_country"])]
    assert all(threshold_alerts.observed > threshold_alerts.threshold)
    failed_login_days = table(extracts["medium"], "failed_login_days")
    login_alerts = alerts[alerts.signal == "failed_logins"]
    expected = set(zip(failed_login_days.customer_id, failed_login_days.login_date))
    assert set(zip(login_alerts.customer_id, login_alerts.event_date)) == expected
    assert alerts[alerts.signal == "rule"].arrived_at.min() < datetime(2024, 1, 3)

    latest_edition = lake.live("risk_editions").read().orderBy("number").tail(1)[0].name
    edition_lake = Lakehouse(
        lake.spark, f"{lake.root}/live/risk_editions_tables/{latest_edition}"
    )
    batch_coefficients = fraud_model_coefficients(
        lake.spark, extracts["medium"]
    ).collect()
    expected = {
        row.term: pytest.approx(row.coefficient, rel=0.01) for row in batch_coefficients
    }
    assert FraudModel.load(edition_lake.model()).coefficients == expected


def test_risk_feed_matches_brute_force_on_edge_cases(odd_feed, extracts, tmp_path):
    def compute_thresholds(by_customer, min_count):
        stats = by_customer.agg(["mean", "std", "count"]).query(f"count >= {min_count}")
        return stats["mean"] + 2 * stats["std"] + 1e-9

    pre_cutoff_extract = write_extract_before(extracts["odd"], CUTOFF, tmp_path)
    owners = table(extracts["odd"], "account_owners")[
        ["account_id", "customer_id"]
    ].dropna()
    history = table(pre_cutoff_extract, "silver_transactions").merge(owners)
    deliveries = table(extracts["odd"], "transaction_deliveries").fillna(
        {"transaction_id": "none"}
    )
    new_txns = deliveries[deliveries.landed_at >= CUTOFF].merge(owners)
    txn_key = ["customer_id", "transaction_id"]
    day_key = ["customer_id", "txn_date"]

    amount_thresholds = compute_thresholds(history.groupby("customer_id").amount, 2)
    spike_thresholds = compute_thresholds(
        history.groupby(day_key).size().groupby("customer_id"), 5
    )
    # Attribute each transaction to the account's owner at the time it was streamed.
    pre_cutoff_owners = table(pre_cutoff_extract, "account_owners")[
        owners.columns
    ].dropna()
    pre_cutoff_txns = deliveries[deliveries.landed_at < CUTOFF].merge(pre_cutoff_owners)
    all_day_counts = (
        pd.concat([pre_cutoff_txns, new_txns])
        .groupby(day_key, as_index=False)
        .transaction_id.nunique()
    )
    day_counts = all_day_counts.merge(new_txns[day_key].drop_duplicates())
    country_history = (
        history[history.country > ""].groupby("customer_id").country.apply(list)
    )
    is_rare_country = [
        len(countries := country_history.get(customer, [])) >= 20
        and countries.count(country) * 20 < len(countries)
        for customer, country in zip(new_txns.customer_id, new_txns.country)
    ]
    expected_by_signal = {
        "high_amount": new_txns[
            new_txns.amount > new_txns.customer_id.map(amount_thresholds)
        ][txn_key],
        "frequency_spike": day_counts[
            day_counts.transaction_id > day_counts.customer_id.map(spike_thresholds)
        ][day_key],
        "unusual_country": new_txns[is_rare_country].query("country > ''")[txn_key],
    }

    alerts = odd_feed.to_pandas().rename(columns={"event_date": "txn_date"})
    alerts = alerts.fillna({"transaction_id": "none"})
    for signal, expected in expected_by_signal.items():
        actual = alerts[alerts.signal == signal][expected.columns]
        assert len(expected) and set(map(tuple, actual.values)) == set(
            map(tuple, expected.values)
        ), signal


def test_risk_feed_alerts_are_independent_of_replay_batch_size(
    spark, odd_feed, extracts
):
    bank = Bank(spark, extracts["odd"])
    max_row_count = max(
        bank.table(name).count() for name in ("raw_transactions", "login_attempts")
    )
    with patch("tallyguard.sources.replay.WAVE_ROWS", max_row_count - 1):
        alerts_df = streams.stream_live_risk_alerts(
            spark, extracts["odd"], refreshes=[CUTOFF]
        )
    assert_same_rows(alerts_df.toArrow(), odd_feed)


def test_risk_feed_emits_no_alerts_for_empty_input(result):
    assert result("stream_live_risk_alerts", "empty").num_rows == 0
