"""Streaming jobs that incrementally maintain cleaned tables from a stream of bronze rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.money import parse_amount
from tallyguard.operators.joins import lookup_join, prefilter_by_keys
from tallyguard.operators.moments import (
    MOMENT_COLUMNS,
    collect_bands,
    merge_moments,
    with_moments,
)
from tallyguard.operators.unions import union_all
from tallyguard.plans.gold import (
    FACT_COLUMNS,
    TRANSACTION_COLUMNS,
    build_profiles_from_moments,
)
from tallyguard.plans.silver import (
    clean_records,
    get_dedup_columns,
    dedup_order,
    to_stored_schema,
    stored_dedup_order,
)
from tallyguard.runtime.scratch import materialize
from tallyguard.sources.feeds import TRANSACTIONS, Source
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.sources.tables import AppendTable
from tallyguard.streaming.jobs import StreamJob, deduplicate_stream

_COUNT_COLUMNS = ("row_count", "txn_count")


def deduplication_job(
    lake: Lakehouse, bronze_stream: DataFrame, source: Source
) -> StreamJob:
    """Build a job that appends each distinct record once, with the time it first landed.

    Corrections count as distinct records. The state store holds only a SHA-256 digest per record;
    full rows bypass it and are matched to the new digests within each batch.
    """
    output = lake.live(f"first_deliveries_{source.name}")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*source.columns)), 256))
    hashed_stream = bronze_stream.withColumn("_digest", digest)
    new_digests = deduplicate_stream(hashed_stream, ["_digest"]).withColumn(
        "_is_new", F.lit(True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = [
            F.min(name).alias(name)
            for name in (*source.columns, "landed_at", "_is_new")
        ]
        new_records = batch_df.groupBy("_digest").agg(*aggregates).filter("_is_new")
        output.append(new_records.drop("_digest", "_is_new"), batch_id)

    return StreamJob(union_all([hashed_stream, new_digests]), output, write_batch)


def enrichment_job(
    lake: Lakehouse, bronze_stream: DataFrame, account_details: DataFrame
) -> StreamJob:
    """Build a job that appends every transaction, cleaned and joined to ``account_details``."""
    output = lake.live("enriched_transactions")
    transactions = clean_records(
        bronze_stream,
        TRANSACTIONS,
        ["transaction_id", *TRANSACTION_COLUMNS, "landed_at"],
    )
    enriched = lookup_join(transactions, account_details, ["account_id"]).select(
        *FACT_COLUMNS, "landed_at"
    )
    return StreamJob(enriched, output, output.append)


def upsert_job(lake: Lakehouse, bronze_stream: DataFrame, source: Source) -> StreamJob:
    """Build a job that upserts silver rows, counting records received per key in ``rows_seen``."""
    output = lake.live_keyed(source.silver_table, [source.key])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = materialize(to_stored_schema(batch_df, source))
        value_struct = F.struct(*versions.drop(source.key).columns)
        latest_records = (
            output.with_stored(versions.withColumn("rows_seen", F.lit(1)))
            .groupBy(source.key)
            .agg(
                F.max_by(value_struct, stored_dedup_order(versions, source)).alias(
                    "winner"
                ),
                F.sum("rows_seen").alias("rows_seen"),
            )
        )
        output.upsert(
            latest_records.select(source.key, "winner.*", "rows_seen"), batch_id
        )

    return StreamJob(bronze_stream, output, write_batch)


def profile_job(lake: Lakehouse, bronze_stream: DataFrame) -> StreamJob:
    """Build a job that appends per-account deltas for `compute_current_profiles` to aggregate.

    The state store holds the latest version of each transaction. When a correction supersedes it,
    the old version is subtracted from its account and the new version is added to its own. The old
    version is looked up in a ledger, reading only the days referenced by the state.
    """
    ledger = lake.live("counted_versions")
    account_sums = lake.live("account_sums")

    def write_batch(latest_versions: DataFrame, batch_id: int) -> None:
        changes = ledger.append(
            _get_version_changes(ledger, materialize(latest_versions)), batch_id
        )
        account_sums.append(
            merge_moments(
                _compute_moment_deltas(changes), ["account_id"], *_COUNT_COLUMNS
            ),
            batch_id,
        )

    return StreamJob(_get_latest_versions(bronze_stream), account_sums, write_batch)


def get_profile_input_columns() -> Sequence[str]:
    """Return the bronze columns that `profile_job` reads, excluding ``landed_at``."""
    return get_dedup_columns(TRANSACTIONS, ["account_id", "amount"])


def compute_current_profiles(account_sums: DataFrame) -> DataFrame:
    """Aggregate `profile_job` output into profiles for accounts that still have transactions."""
    totals = merge_moments(account_sums, ["account_id"], *_COUNT_COLUMNS).filter(
        F.col("row_count") > 0
    )
    return build_profiles_from_moments(
        collect_bands(totals, ["account_id"], "txn_count")
    )


def _get_latest_versions(bronze_stream: DataFrame) -> DataFrame:
    """Return each transaction's latest ``version`` and the landing date of its previous version."""
    version = F.struct(*dedup_order(TRANSACTIONS, get_profile_input_columns()))
    arrival = F.struct(
        F.current_timestamp().alias("batch"), F.to_date("landed_at").alias("day")
    )
    previous_arrivals = F.filter("sightings", lambda x: x["batch"] < F.col("batch"))
    return (
        bronze_stream.select(
            "transaction_id", version.alias("version"), arrival.alias("sighting")
        )
        .groupBy("transaction_id")
        .agg(
            F.max("version").alias("version"),
            F.max("sighting.batch").alias("batch"),
            F.collect_set("sighting").alias("sightings"),
        )
        .select(
            "transaction_id",
            "version",
            F.array_max(previous_arrivals["day"]).alias("former_day"),
        )
    )


def _get_version_changes(ledger: AppendTable, latest_versions: DataFrame) -> DataFrame:
    """Return transactions whose latest ``version`` changed, with the ``replaced`` one, if any."""
    previous_days = [
        day
        for (day,) in latest_versions.select("former_day").dropna().distinct().collect()
    ]
    ledger_df = (
        ledger.read().filter(F.col("day").isin(previous_days))
        if previous_days
        else latest_versions.limit(0)
    )
    previous_versions = (
        prefilter_by_keys(
            ledger_df, latest_versions.dropna(subset="former_day"), ["transaction_id"]
        )
        .groupBy("transaction_id")
        .agg(F.max("version").alias("replaced"))
    )
    return (
        lookup_join(
            latest_versions, previous_versions, ["transaction_id"], null_matches=True
        )
        .filter(~F.col("version").eqNullSafe(F.col("replaced")))
        .select("transaction_id", "version", "replaced")
        .withColumn("day", F.to_date("version.landed_at"))
    )


def _compute_moment_deltas(changes: DataFrame) -> DataFrame:
    """Compute count and moment deltas that add new versions and retract replaced ones."""
    signs = {"version": 1, "replaced": -1}
    signed_entries = [
        F.struct(F.lit(sign).alias("sign"), f"{column}.account_id", f"{column}.amount")
        for column, sign in signs.items()
    ]
    sign = F.col("sign")
    amounts = (
        changes.select("transaction_id", F.inline(F.array(*signed_entries)))
        .dropna(subset="account_id")
        .withColumn("amount", parse_amount("amount"))
    )
    return with_moments(amounts).withColumns(
        {
            "row_count": sign,
            "txn_count": F.when(F.col("transaction_id").isNull(), 0).otherwise(sign),
            **{
                name: F.when(sign > 0, F.col(name)).otherwise(-F.col(name))
                for name in MOMENT_COLUMNS
            },
        }
    )
