"""A unified alert stream for all four fraud signals, the rule table and the model."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.ml.examples import LABEL_COLUMN, with_features
from tallyguard.ml.jobs import train_streaming_model
from tallyguard.ml.model import DECISION_THRESHOLD, FraudModel
from tallyguard.operators.joins import lookup_join, prefilter_by_keys
from tallyguard.operators.moments import exceeds
from tallyguard.operators.ranking import top_n_per_key
from tallyguard.operators.unions import union_all
from tallyguard.plans.gold import TRANSACTION_COLUMNS, with_profile
from tallyguard.plans.silver import clean_records
from tallyguard.runtime.scratch import materialize, scratch_scope
from tallyguard.runtime.session import create_literal_df, run_concurrently
from tallyguard.signals.countries import RARE_PERCENT
from tallyguard.signals.customers import compute_amount_statistics
from tallyguard.signals.frequency import compute_spike_thresholds
from tallyguard.signals.logins import MIN_FAILURES, is_failure
from tallyguard.signals.rules import match_enabled_rules
from tallyguard.sources.feeds import TRANSACTIONS
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming.jobs import StreamJob, append_new_keys, append_and_read_slice
from tallyguard.streaming.profile_alerts import get_country_profile

# The silver transaction columns that the feed evaluates, excluding the transaction ID.
EVALUATED_COLUMNS = (*TRANSACTION_COLUMNS, "country")
FEED_INPUTS = ("transaction_id", *EVALUATED_COLUMNS, "landed_at")

# transaction_id is null for daily customer alerts; rule_id is only set for rule alerts.
ALERT_KEY = ("signal", "rule_id", "customer_id", "event_date", "transaction_id")
ALERT_COLUMNS = (
    *ALERT_KEY,
    "account_id",
    "amount",
    "observed",
    "threshold",
    "arrived_at",
)

_DAILY_KEY = ("signal", "customer_id", "day")


class RiskFeed:
    """Generates alerts on live transactions and logins using versioned reference data.

    Each `refresh` writes a new snapshot of the reference data, then publishes it atomically. Each
    micro-batch of `job` uses the latest snapshot throughout, so the two can run concurrently.
    """

    def __init__(self, lake: Lakehouse):
        self._lake = lake
        self._editions = lake.live("risk_editions")

    def refresh(
        self,
        labelled_df: DataFrame,
        account_details: DataFrame,
        rules: DataFrame,
        concurrent_task: Callable[[], object] = lambda: None,
    ) -> None:
        """Train on labelled silver transactions, and publish ``account_details`` and ``rules``.

        Without history, only rules and failed logins raise alerts. ``concurrent_task`` runs in
        parallel with training, and the new snapshot is published only after both have finished.
        """

        def build_snapshot(snapshot: _Knowledge) -> None:
            snapshot.learn(labelled_df, account_details, rules)

        snapshot_id = uuid4().hex
        run_concurrently(
            self._lake.spark,
            build_snapshot,
            [self._edition(snapshot_id)],
            concurrent_task,
        )
        version = self._editions.read().count() if self._editions.exists() else 0
        schema = {"number": "long", "name": "string"}
        self._editions.append(
            create_literal_df(self._lake.spark, schema, [(version, snapshot_id)])
        )

    def job(self, raw_transactions: DataFrame, logins: DataFrame) -> StreamJob:
        """Build a job that appends each alert once, with its ``observed`` value and ``threshold``."""
        alerts = self._lake.live("risk_alerts")
        event_log = self._lake.live("risk_occurrences")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            snapshot = self._edition(
                self._editions.read().orderBy(F.desc("number")).first().name
            )
            # Materialize the batch so that each scan does not re-read and re-clean both streams.
            enriched_df = materialize(snapshot.as_gold(batch_df))
            gold_df = enriched_df.filter(F.col("attempt_id").isNull())
            failures_df = enriched_df.filter(F.col("attempt_id").isNotNull())
            signal_events = _build_signal_events(
                gold_df, failures_df.withColumn("customer_id", F.col("attempted_by"))
            )
            log_slice = append_and_read_slice(
                event_log, signal_events, batch_id, "customer_id", "day", reach=0
            )
            daily_alerts = snapshot.day_alerts(
                prefilter_by_keys(log_slice.rows, log_slice.batch, _DAILY_KEY),
                log_slice.batch,
            )
            batch_alerts = union_all(
                [*snapshot.transaction_alerts(gold_df), daily_alerts]
            )
            sort_order = [
                F.asc(name)
                for name in ("arrived_at", "account_id", "amount", "observed")
            ]
            earliest_alerts = top_n_per_key(
                batch_alerts.select(*ALERT_COLUMNS), ALERT_KEY, sort_order, 1, "rank"
            )
            append_new_keys(
                alerts,
                earliest_alerts.drop("rank"),
                ALERT_KEY,
                batch_id,
                day="event_date",
            )

        transactions = clean_records(
            raw_transactions, TRANSACTIONS, FEED_INPUTS
        ).withColumnsRenamed({"txn_date": "event_date", "landed_at": "arrived_at"})
        failed_logins = logins.filter(is_failure()).select(
            "attempt_id",
            F.col("customer_id").alias("attempted_by"),
            F.to_date("attempted_at").alias("event_date"),
            F.col("received_at").alias("arrived_at"),
        )
        return StreamJob(union_all([transactions, failed_logins]), alerts, write_batch)

    def _edition(self, snapshot_id: str) -> "_Knowledge":
        return _Knowledge(
            Lakehouse(self._lake.spark, f"{self._editions.path}_tables/{snapshot_id}")
        )


class _Knowledge:
    """An immutable snapshot of the accounts, thresholds, profiles, rules and model."""

    def __init__(self, lake: Lakehouse):
        self._lake = lake
        self._accounts = lake.live("account_details")
        self._amount_limits = lake.live("customer_amount_limits")
        self._day_limits = lake.live("customer_day_limits")
        self._countries = get_country_profile(lake)
        self._rules = lake.live("fraud_rules")

    def learn(
        self, labelled_df: DataFrame, account_details: DataFrame, rules: DataFrame
    ) -> None:
        """Train the model and write the snapshot's tables."""
        spark = self._lake.spark
        account_owners = self._accounts.overwrite(account_details)
        # The ID is the most expensive column to store, and profiles only check it for null.
        id_placeholder = F.when(F.col("transaction_id").isNotNull(), "").alias(
            "transaction_id"
        )
        with scratch_scope(spark):
            history = materialize(
                labelled_df.select(id_placeholder, *EVALUATED_COLUMNS, LABEL_COLUMN)
            )
            tasks = [
                lambda: train_streaming_model(self._lake, history),
                lambda: self._amount_limits.overwrite(
                    compute_amount_statistics(history, account_owners)
                ),
                lambda: self._day_limits.overwrite(
                    compute_spike_thresholds(history, account_owners)
                ),
                lambda: self._countries.store(history, account_owners),
                lambda: self._rules.overwrite(rules),
            ]
            run_concurrently(spark, lambda task: task(), tasks)

    def as_gold(self, transactions: DataFrame) -> DataFrame:
        """Enrich incoming transactions with their account, customer and account profile."""
        joined_df = lookup_join(transactions, self._accounts.read(), ["account_id"])
        return with_profile(joined_df, self._lake.profiles().read()).drop("threshold")

    def transaction_alerts(self, gold_df: DataFrame) -> list[DataFrame]:
        """Return transaction-level alerts, one DataFrame per signal."""

        def with_alert_columns(
            df: DataFrame, signal: str, observed: Column, threshold: Column
        ) -> DataFrame:
            columns = {
                "signal": F.lit(signal),
                "observed": observed,
                "threshold": threshold,
            }
            return df.withColumns(columns)

        thresholds = self._amount_limits.read()
        model = FraudModel.load(self._lake.model())
        high_amount_df = lookup_join(
            gold_df, thresholds, ["customer_id"], "inner", where=exceeds("amount")
        )
        unusual_country_df = self._countries.unusual(gold_df)
        country_share = F.col("country_count") / F.col("customer_count")
        predicted_fraud_df = model.score(with_features(gold_df)).filter(
            F.col("prediction") == 1
        )
        return [
            with_alert_columns(
                high_amount_df, "high_amount", F.col("amount"), F.col("threshold")
            ),
            with_alert_columns(
                unusual_country_df,
                "unusual_country",
                country_share,
                F.lit(RARE_PERCENT / 100),
            ),
            with_alert_columns(
                predicted_fraud_df,
                "model",
                F.col("probability"),
                F.lit(DECISION_THRESHOLD),
            ),
            match_enabled_rules(gold_df, self._rules.read()).withColumn(
                "signal", F.lit("rule")
            ),
        ]

    def day_alerts(self, events: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return alerts where a customer's daily distinct event count exceeds the signal's threshold.

        The running count is checked at each arrival, starting from the day's first in ``batch_df``,
        so the earliest alert does not depend on batch boundaries. Days that stay within the
        threshold even before deduplication cannot alert and are filtered out first.
        """
        upper_bounds = events.groupBy(*_DAILY_KEY).agg(F.count("*").alias("observed"))
        # Add the batch rows with null IDs to mark where the batch starts on each day.
        events_with_markers = union_all(
            [events, batch_df.select(*_DAILY_KEY, "arrived_at")]
        )
        running_window = Window.partitionBy(*_DAILY_KEY).orderBy("arrived_at")
        running_counts = (
            prefilter_by_keys(
                events_with_markers, self._above_day_limit(upper_bounds), _DAILY_KEY
            )
            .groupBy(*_DAILY_KEY, "id")
            .agg(F.min("arrived_at").alias("arrived_at"))
            .groupBy(*_DAILY_KEY, "arrived_at")
            .agg(F.count("id").alias("new"), F.bool_or(F.isnull("id")).alias("starts"))
            .select(
                "signal",
                "customer_id",
                F.to_date("day").alias("event_date"),
                "arrived_at",
                F.sum("new").over(running_window).alias("observed"),
                F.bool_or("starts").over(running_window).alias("started"),
            )
        )
        return self._above_day_limit(running_counts.filter("started"))

    def _above_day_limit(self, daily_counts: DataFrame) -> DataFrame:
        login_threshold = F.when(F.col("signal") == "failed_logins", MIN_FAILURES - 1)
        return (
            lookup_join(
                daily_counts.filter(F.col("observed") > 1),
                self._day_limits.read(),
                ["customer_id"],
            )
            .withColumn("threshold", F.coalesce(login_threshold, "threshold"))
            .filter(exceeds("observed"))
        )


def _build_signal_events(
    transactions: DataFrame, failed_logins: DataFrame
) -> DataFrame:
    """Return the events each daily signal counts. Duplicates and corrections share an ``id``."""
    events_by_signal = {
        "frequency_spike": transactions.withColumn(
            "id", F.to_json(F.array("transaction_id"))
        ),
        "failed_logins": failed_logins.withColumn(
            "id", F.col("attempt_id").cast("string")
        ),
    }
    day = F.col("event_date").cast("timestamp_ntz").alias("day")
    return union_all(
        df.select(
            F.lit(signal).alias("signal"), "customer_id", day, "id", "arrived_at"
        ).dropna()
        for signal, df in events_by_signal.items()
    )
