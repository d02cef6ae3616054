"""A streaming anomaly job that incrementally updates account baselines from its own input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators import moments
from tallyguard.operators.joins import lookup_join, prefilter_by_keys
from tallyguard.operators.ordered import with_sums_before
from tallyguard.plans.silver import clean_records
from tallyguard.runtime.scratch import materialize
from tallyguard.sources.feeds import TRANSACTIONS
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming.jobs import StreamJob, deduplicate_stream
from tallyguard.streaming.profile_alerts import AMOUNT_EVENT_COLUMNS

MIN_PRIOR_EVENTS = 5
# Maximum landing times per account that one task scans sequentially. Longer series are partitioned.
SHORT_SERIES = 10_000

_LANDING_KEY = ("account_id", "landed_at")


def running_anomaly_job(
    lake: Lakehouse,
    raw_transactions: DataFrame,
    min_prior_events: int = MIN_PRIOR_EVENTS,
) -> StreamJob:
    """Alert on amounts more than two standard deviations above their account's prior mean.

    ``raw_transactions`` must arrive in ``landed_at`` order. An account's baseline stores the moments
    for its latest landing time separately, because the next batch may contain more rows with that
    timestamp. All earlier moments are merged under a null ``landed_at``.
    """
    alerts = lake.live("running_amount_alerts")
    baselines = lake.live_keyed("running_baselines", ["account_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        landing_moments, prior_moments = _build_histories(
            baselines.with_stored(moments.with_moments(events))
        )
        eligible_moments = prior_moments.filter(
            F.col("amount_count") >= min_prior_events
        )
        thresholds = moments.with_statistics(eligible_moments).select(
            *_LANDING_KEY, F.col("amount_count").alias("prior_count"), "threshold"
        )
        high_amount_df = lookup_join(
            events, thresholds, _LANDING_KEY, "inner", where=moments.exceeds("amount")
        )
        alerts.append(high_amount_df, batch_id)
        landed_at_if_latest = F.when(
            F.col("landed_at") == F.col("latest"), F.col("landed_at")
        )
        compacted_moments = moments.merge_moments(
            landing_moments.withColumn("landed_at", landed_at_if_latest), _LANDING_KEY
        )
        baselines.upsert(compacted_moments, batch_id)

    events = clean_records(
        raw_transactions, TRANSACTIONS, [*AMOUNT_EVENT_COLUMNS, "landed_at"]
    ).dropna()
    deduplicated_df = deduplicate_stream(
        events, AMOUNT_EVENT_COLUMNS, F.min("landed_at").alias("landed_at")
    )
    return StreamJob(deduplicated_df, alerts, write_batch)


def _build_histories(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the moments at each landing time, with the account's ``latest``, and the prior moments.

    A short, single-band series needs only one window. Only the other accounts are partitioned further.
    """
    landing_moments = materialize(moments.merge_moments(df, _LANDING_KEY))
    account_key = ["account_id"]
    is_single_band = F.expr(
        " AND ".join(f"min({name}) = max({name})" for name in moments.BAND_COLUMNS)
    )
    fits_single_window = (is_single_band & (F.count("*") <= SHORT_SERIES)).alias(
        "is_plain"
    )
    complex_accounts = materialize(
        landing_moments.groupBy(account_key)
        .agg(fits_single_window)
        .filter("NOT is_plain")
    )
    if complex_accounts.isEmpty():
        return _build_short_histories(landing_moments)
    short_df, prior_moments = _build_short_histories(
        prefilter_by_keys(
            landing_moments, complex_accounts, account_key, matching=False
        )
    )
    complex_df = _with_account_summary(
        materialize(prefilter_by_keys(landing_moments, complex_accounts, account_key))
    )
    return short_df.unionByName(
        complex_df.drop("all_bands")
    ), prior_moments.unionByName(_compute_prior_moments(complex_df))


def _build_short_histories(landing_moments: DataFrame) -> tuple[DataFrame, DataFrame]:
    account_window = Window.partitionBy("account_id")
    prior_window = account_window.orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_moments = moments.collect_single_band(
        landing_moments.withColumns(moments.moments_over(prior_window))
    )
    return (
        landing_moments.withColumn("latest", F.max("landed_at").over(account_window)),
        prior_moments.select(*_LANDING_KEY, "bands", "amount_count"),
    )


def _with_account_summary(landing_moments: DataFrame) -> DataFrame:
    """Add the account's ``latest`` landing time and ``all_bands``."""
    account_summary = landing_moments.groupBy("account_id").agg(
        F.max("landed_at").alias("latest"), moments.band_set().alias("all_bands")
    )
    return lookup_join(landing_moments, account_summary, ["account_id"], "inner")


def _compute_prior_moments(landing_moments: DataFrame) -> DataFrame:
    """For each account and landing time, aggregate the moments of all earlier landing times."""
    series = moments.fill_missing_bands(
        landing_moments, _LANDING_KEY, "all_bands"
    ).withColumn("series", F.struct("account_id", *moments.BAND_COLUMNS))
    sum_columns = {f"before_{name}": F.col(name) for name in moments.MOMENT_COLUMNS}
    prior_moments = with_sums_before(
        series, "series", ["landed_at"], sum_columns
    ).withColumns({name: F.col(f"before_{name}") for name in moments.MOMENT_COLUMNS})
    return moments.collect_bands(prior_moments, _LANDING_KEY)
