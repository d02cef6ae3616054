"""Streaming queries. Each runs a job over an extract until caught up and returns its output table.

Rows are replayed in arrival order in ``waves`` batches, with the job stopped and resumed between.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.ml.examples import LABEL_COLUMN
from tallyguard.ml.jobs import train_streaming_model
from tallyguard.plans.gold import (
    PROFILE_COLUMNS,
    TRANSACTION_COLUMNS,
    build_account_profiles,
)
from tallyguard.plans.silver import RAW_VALUES_COLUMN
from tallyguard.queries.bank import CUTOFF, Bank
from tallyguard.runtime.scratch import materialize
from tallyguard.sources.archive import restore_landing_files
from tallyguard.sources.extract import LOGINS, RULES
from tallyguard.sources.feeds import CUSTOMERS, TRANSACTIONS
from tallyguard.sources.replay import Replay
from tallyguard.streaming import (
    live_tables,
    profile_alerts,
    running_alerts,
    window_alerts,
)
from tallyguard.streaming.ingest import CATCH_UP_FILES, ingest_job
from tallyguard.streaming.jobs import DEFAULT_WAVES
from tallyguard.streaming.risk_feed import FEED_INPUTS, EVALUATED_COLUMNS, RiskFeed

_RAW_TRANSACTIONS_TABLE = TRANSACTIONS.raw_table


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Deduplicate the transaction feed, regardless of how late duplicates arrive.

    A row is a duplicate if all of its raw values match an earlier row. Corrections have different
    values, so they are kept.
    """
    bank = Bank(spark, data_dir)
    replay = Replay(bank, _RAW_TRANSACTIONS_TABLE)
    job = live_tables.deduplication_job(bank.lakehouse(), replay.stream, TRANSACTIONS)
    return job.backfill(replay, waves=waves)


def stream_enrich_transactions(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Clean each incoming transaction and enrich it with account and customer details.

    Duplicates and corrections remain separate rows. Account and customer details come from a
    snapshot taken before the stream starts.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    details = lake.live("account_details").overwrite(bank.account_details())
    replay = Replay(
        bank,
        _RAW_TRANSACTIONS_TABLE,
        ["transaction_id", *TRANSACTION_COLUMNS, "landed_at"],
    )
    return live_tables.enrichment_job(lake, replay.stream, details).backfill(
        replay, waves=waves
    )


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Upsert streamed customers into silver, never overwriting a record with a stale version.

    The final table matches a full rebuild. ``rows_seen`` counts the rows received per customer.
    """
    bank = Bank(spark, data_dir)
    replay = Replay(bank, CUSTOMERS.raw_table)
    job = live_tables.upsert_job(bank.lakehouse(), replay.stream, CUSTOMERS)
    return job.backfill(replay, waves=waves).drop(RAW_VALUES_COLUMN)


def stream_account_profiles(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Update account profiles incrementally from the transaction stream.

    A correction retracts the version it replaces, even if that belonged to another account, so the
    profiles always match a full rebuild.
    """
    bank = Bank(spark, data_dir)
    replay = Replay(
        bank,
        _RAW_TRANSACTIONS_TABLE,
        [*live_tables.get_profile_input_columns(), "landed_at"],
    )
    aggregates = live_tables.profile_job(bank.lakehouse(), replay.stream).backfill(
        replay, waves=waves
    )
    return live_tables.compute_current_profiles(aggregates).select(*PROFILE_COLUMNS)


def stream_amount_anomalies(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Alert on incoming amounts more than two standard deviations above the account mean.

    Static profiles are built from rows that landed before ``cutoff``; later rows are streamed.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    lake.profiles().overwrite(
        build_account_profiles(bank.before(cutoff).transactions("amount"))
    )
    replay = Replay(
        bank.since(cutoff), _RAW_TRANSACTIONS_TABLE, profile_alerts.AMOUNT_EVENT_COLUMNS
    )
    return profile_alerts.amount_anomaly_job(lake, replay.stream).backfill(
        replay, waves=waves
    )


def stream_landed_file_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on high amounts in pending CSV landing files, without waiting for the gold layer.

    This runs the streaming pipeline end to end: one stream ingests the files into bronze, and a
    second reads the bronze table and checks its rows against profiles of previously loaded data.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    lake.profiles().overwrite(build_account_profiles(bank.transactions("amount")))
    restore_landing_files(lake, bank, [TRANSACTIONS])
    bronze_job = ingest_job(lake, TRANSACTIONS, CATCH_UP_FILES)
    alert_job = profile_alerts.amount_anomaly_job(lake, bronze_job.output.stream())
    bronze_job.catch_up()
    alert_job.catch_up()
    return alert_job.output.read()


def stream_running_anomalies(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Alert on amounts that are high relative to a running baseline updated from the stream.

    Each amount is compared with those that landed earlier for its account, once there are at least
    five. Duplicates are not counted again; corrected amounts are.
    """
    bank = Bank(spark, data_dir)
    replay = Replay(
        bank,
        _RAW_TRANSACTIONS_TABLE,
        [*profile_alerts.AMOUNT_EVENT_COLUMNS, "landed_at"],
    )
    job = running_alerts.running_anomaly_job(bank.lakehouse(), replay.stream)
    return job.backfill(replay, waves=waves)


def stream_unusual_countries(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Alert on incoming transactions from a country the customer has rarely or never used.

    Country profiles are built from rows that landed before ``cutoff``; later rows are streamed.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    owners = lake.live("owners").overwrite(bank.owners())
    profile_alerts.get_country_profile(lake).store(
        bank.before(cutoff).transactions("country"), owners
    )
    replay = Replay(
        bank.since(cutoff),
        _RAW_TRANSACTIONS_TABLE,
        profile_alerts.COUNTRY_EVENT_COLUMNS,
    )
    return profile_alerts.unusual_country_job(lake, replay.stream, owners).backfill(
        replay, waves=waves
    )


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Score transactions from ``cutoff`` onward with a model trained on earlier data.

    An account without earlier amounts has no features, so ``has_profile`` is false and the score is
    null.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    train_streaming_model(
        lake, materialize(bank.before(cutoff).transactions("amount", LABEL_COLUMN))
    )
    replay = Replay(
        bank.since(cutoff), _RAW_TRANSACTIONS_TABLE, profile_alerts.AMOUNT_EVENT_COLUMNS
    )
    return profile_alerts.scoring_job(lake, replay.stream).backfill(replay, waves=waves)


def stream_frequency_bursts(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Find one-hour windows in which an account made five or more transactions.

    Windows slide every 15 minutes. Only rows that landed within 72 hours are counted, and each
    transaction is counted once per window.
    """
    bank = Bank(spark, data_dir)
    replay = Replay(bank, _RAW_TRANSACTIONS_TABLE, window_alerts.TIMING_INPUTS)
    return window_alerts.burst_job(bank.lakehouse(), replay.stream).backfill(
        replay, waves=waves
    )


def stream_failed_logins(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Find days on which a customer had three or more failed logins in the login stream.

    Attempts logged more than an hour late are ignored, so the job can evict state for past days.
    """
    bank = Bank(spark, data_dir)
    replay = Replay(bank, LOGINS)
    return window_alerts.failed_login_job(bank.lakehouse(), replay.stream).backfill(
        replay, waves=waves
    )


def stream_login_transaction_alerts(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Alert on transactions made within an hour of three failed logins.

    Rows from the transaction and login streams are counted if they arrive within 72 hours,
    regardless of which stream delivers first.
    """
    bank = Bank(spark, data_dir)
    lake = bank.lakehouse()
    owners = lake.live("owners").overwrite(bank.owners())
    txn_replay = Replay(bank, _RAW_TRANSACTIONS_TABLE, window_alerts.TIMING_INPUTS)
    login_replay = Replay(bank, LOGINS)
    job = window_alerts.takeover_job(
        lake, txn_replay.stream, login_replay.stream, owners
    )
    return job.backfill(txn_replay, login_replay, waves=waves)


def stream_live_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    refreshes: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Apply all four signals, the rules and the model to every incoming row, as one alert feed.

    At each time in ``refreshes`` (by default, the start of each month), profiles are rebuilt and
    the model is retrained on all data received so far. Before the first refresh, only rules and
    failed logins raise alerts. Rows that land between two refreshes are evaluated against accounts
    and customers as of the end of that interval, regardless of how many batches they arrive in. A
    final refresh picks up late labels and leaves the lakehouse at ``root`` ready for later runs.

    ``signal`` is ``high_amount``, ``unusual_country``, ``rule`` or ``model`` for transaction-level
    alerts, and ``frequency_spike`` or ``failed_logins`` for customer-day alerts. Each alert is
    raised once, with the ``observed`` amount, share, probability or count and its ``threshold``.
    """
    bank = Bank(spark, data_dir)
    risk_feed = RiskFeed(bank.lakehouse(root))
    txn_replay = Replay(bank, _RAW_TRANSACTIONS_TABLE, FEED_INPUTS)
    login_replay = Replay(bank, LOGINS)
    job = risk_feed.job(txn_replay.stream, login_replay.stream)
    refreshes = _get_monthly_cutoffs(bank) if refreshes is None else refreshes
    batch_cutoffs = sorted({*txn_replay.pauses(1), *login_replay.pauses(1)})

    def get_training_data(snapshot: Bank) -> DataFrame:
        return snapshot.transactions(*EVALUATED_COLUMNS, LABEL_COLUMN)

    def stream_interval(start: str, end: str | None) -> None:
        for cutoff in [
            *(ts for ts in batch_cutoffs if start < ts and (not end or ts < end)),
            end,
        ]:
            txn_replay.release(before=cutoff)
            login_replay.release(before=cutoff)
            job.catch_up()

    # Stream each interval while the profiles and model for the next one are being built.
    training_df = get_training_data(bank).limit(0)
    stream_pending = lambda: None
    for start, end in pairwise(["", *sorted(set(refreshes)), None]):
        end_snapshot = bank.before(end) if end else bank
        risk_feed.refresh(
            training_df,
            end_snapshot.account_details(),
            bank.table(RULES),
            stream_pending,
        )
        training_df = get_training_data(end_snapshot)
        stream_pending = partial(stream_interval, start, end)
    risk_feed.refresh(
        training_df, bank.account_details(), bank.table(RULES), stream_pending
    )
    return job.output.read()


def _get_monthly_cutoffs(bank: Bank) -> list[str]:
    """Return the start date of each month in which transactions landed, except the first."""
    months = (
        bank.bronze(TRANSACTIONS)
        .select(F.trunc(F.to_date("landed_at"), "month"))
        .distinct()
    )
    return sorted(str(month) for (month,) in months.collect())[1:]
