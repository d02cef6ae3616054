"""Streaming jobs that evaluate incoming transactions against stored profiles.

``bronze_stream`` is a stream of bronze transactions. Duplicates produce no new output; corrections
are evaluated independently and do not retract earlier results. Profiles and the model are reloaded
for every micro-batch, so they can be replaced between batches.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.ml.examples import with_features
from tallyguard.ml.model import FraudModel
from tallyguard.operators.joins import lookup_join
from tallyguard.operators.moments import exceeds
from tallyguard.plans.gold import with_profile
from tallyguard.plans.silver import clean_records
from tallyguard.runtime.scratch import materialize
from tallyguard.signals.countries import (
    count_by_customer_country,
    sum_counts_by_customer,
    has_country,
    is_rare,
)
from tallyguard.signals.customers import with_customer
from tallyguard.sources.feeds import TRANSACTIONS
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.sources.tables import Table
from tallyguard.streaming.jobs import StreamJob, append_new_keys, deduplicate_stream

AMOUNT_EVENT_COLUMNS = ("transaction_id", "account_id", "amount")
COUNTRY_EVENT_COLUMNS = ("transaction_id", "account_id", "country")


class CountryProfile(NamedTuple):
    """Transaction counts for each customer, by country and in total."""

    counts: Table
    totals: Table

    def store(self, transactions: DataFrame, account_owners: DataFrame) -> None:
        """Recompute the profile from silver ``transactions`` and overwrite its tables."""
        country_counts = self.counts.overwrite(
            count_by_customer_country(transactions, account_owners)
        )
        self.totals.overwrite(sum_counts_by_customer(country_counts))

    def unusual(self, transactions: DataFrame) -> DataFrame:
        """Return transactions whose country is rare or new for the customer, with both counts."""
        with_country = transactions.filter(has_country())
        with_totals = lookup_join(
            with_country, self.totals.read(), ["customer_id"], "inner"
        )
        with_counts = lookup_join(
            with_totals, self.counts.read(), ["customer_id", "country"]
        )
        return with_counts.filter(is_rare()).fillna(0, subset="country_count")


def get_country_profile(lake: Lakehouse) -> CountryProfile:
    """Return the `CountryProfile` backed by the lakehouse's live tables."""
    return CountryProfile(lake.live("country_counts"), lake.live("customer_counts"))


def amount_anomaly_job(lake: Lakehouse, bronze_stream: DataFrame) -> StreamJob:
    """Build a job that alerts on amounts above the account's profile threshold."""
    alerts = lake.live("amount_alerts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        thresholds = lake.profiles().read().select("account_id", "threshold")
        anomalies = lookup_join(
            batch_df, thresholds, ["account_id"], "inner", where=exceeds("amount")
        )
        append_new_keys(alerts, anomalies.distinct(), AMOUNT_EVENT_COLUMNS, batch_id)

    return StreamJob(
        clean_records(bronze_stream, TRANSACTIONS, AMOUNT_EVENT_COLUMNS).dropna(),
        alerts,
        write_batch,
    )


def unusual_country_job(
    lake: Lakehouse, bronze_stream: DataFrame, account_owners: DataFrame
) -> StreamJob:
    """Build a job that alerts on countries rare or absent in the customer's `CountryProfile`."""
    alerts = lake.live("country_alerts")
    profile = get_country_profile(lake)
    key_columns = ["transaction_id", "customer_id", "country"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        anomalies = profile.unusual(batch_df).select(
            *key_columns, "country_count", "customer_count"
        )
        append_new_keys(alerts, anomalies.distinct(), key_columns, batch_id)

    events = clean_records(bronze_stream, TRANSACTIONS, COUNTRY_EVENT_COLUMNS).dropna()
    return StreamJob(with_customer(events, account_owners), alerts, write_batch)


def scoring_job(lake: Lakehouse, bronze_stream: DataFrame) -> StreamJob:
    """Build a job that scores each transaction with the saved model.

    The score is null if the account has no profile.
    """
    scores = lake.live("fraud_scores")
    has_profile = F.col("avg_txn_amount").isNotNull().alias("has_profile")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = with_features(
            with_profile(materialize(batch_df), lake.profiles().read())
        )
        scored_df = FraudModel.load(lake.model()).score(features_df)
        scores.append(
            scored_df.select(
                *AMOUNT_EVENT_COLUMNS, has_profile, "probability", "prediction"
            ),
            batch_id,
        )

    events = clean_records(bronze_stream, TRANSACTIONS, AMOUNT_EVENT_COLUMNS).dropna()
    return StreamJob(
        deduplicate_stream(events, AMOUNT_EVENT_COLUMNS), scores, write_batch
    )
