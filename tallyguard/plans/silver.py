"""The silver layer: one cleaned, typed row per source key.

Deduplication keeps the record that ranks highest by `dedup_order`. Unparseable values become null;
they never drop a row or fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.text import quoted_col
from tallyguard.operators.joins import lookup_join, prefilter_by_keys
from tallyguard.operators.ranking import even_latest_per_key, latest_per_key, with_hash
from tallyguard.operators.unions import union_all, align_columns
from tallyguard.plans.bronze import get_source_columns
from tallyguard.runtime.session import run_concurrently
from tallyguard.sources.feeds import Source
from tallyguard.sources.lakehouse import Lakehouse

# Struct in stored silver tables holding the raw values of transformed columns and the arrival date.
# Later merges need the raw values to break ties as a rebuild would; they also explain null values.
RAW_VALUES_COLUMN = "as_delivered"


def clean_records(
    bronze: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Select the cleaned silver ``columns`` without deduplicating. Supports streaming input."""
    cleaning_exprs = source.cleaning()
    values = [
        cleaning_exprs.get(name, quoted_col(name)).alias(name) for name in columns
    ]
    return bronze.select(*values)


def dedup_order(source: Source, raw_columns: Sequence[str]) -> list[Column]:
    """Return the deduplication sort order: version date, arrival time, then raw values."""
    version_date = (
        [source.cleaning()[source.version_date].alias("dated")]
        if source.version_date
        else []
    )
    tiebreakers = [quoted_col(name) for name in raw_columns if name != source.key]
    return [*version_date, F.col("landed_at"), *tiebreakers]


def get_dedup_columns(source: Source, columns: Sequence[str]) -> tuple[str, ...]:
    """Return the source columns up to the last one needed to derive the silver ``columns``.

    Later columns only break ties between records with the same requested values, so can be pruned.
    """
    required = {source.key, *[source.built_from.get(name, name) for name in columns]}
    last_index = max(i for i, name in enumerate(source.columns) if name in required)
    return source.columns[: last_index + 1]


def build_silver_rows(
    bronze: DataFrame, source: Source, columns: Sequence[str], *, even: bool = False
) -> DataFrame:
    """Return the key and cleaned silver ``columns`` of the latest record for each key.

    ``columns`` may include the key's hash column. With ``even``, the input is counted eagerly to
    bound the number of rows per task.
    """
    key = [source.key]
    order = dedup_order(source, get_dedup_columns(source, columns))
    deduplicate = even_latest_per_key if even else latest_per_key
    return clean_records(
        deduplicate(with_hash(bronze, key), key, order), source, [*key, *columns]
    )


def to_stored_schema(deduplicated: DataFrame, source: Source) -> DataFrame:
    """Convert deduplicated records to the stored silver schema, keeping columns the feed added."""
    added_columns = _get_added_columns(deduplicated, source)
    raw_values = F.struct(
        *_get_transformed_columns(source), F.to_date("landed_at").alias("landed_on")
    )
    with_raw = deduplicated.withColumn(RAW_VALUES_COLUMN, raw_values)
    return clean_records(
        with_raw,
        source,
        [*source.silver_columns, "landed_at", *added_columns, RAW_VALUES_COLUMN],
    )


def stored_dedup_order(stored: DataFrame, source: Source) -> Column:
    """Return `dedup_order` as a comparable struct for rows produced by `to_stored_schema`."""
    transformed = _get_transformed_columns(source)
    version_date = (
        [F.col(source.version_date).alias("dated")] if source.version_date else []
    )
    tiebreakers = [
        f"{RAW_VALUES_COLUMN}.{name}" if name in transformed else name
        for name in source.columns[1:]
    ]
    known_columns = (*source.silver_columns, "landed_at", RAW_VALUES_COLUMN)
    added_columns = [
        quoted_col(name) for name in stored.columns if name not in known_columns
    ]
    return F.struct(*version_date, "landed_at", *tiebreakers, *added_columns)


def rebuild_silver_table(lake: Lakehouse, source: Source) -> DataFrame:
    """Overwrite one silver table from its bronze table, and return its cleaned columns."""
    deduplicated = _deduplicate_for_storage(lake.read_bronze(source), source)
    return lake.silver(source).overwrite(deduplicated).drop(RAW_VALUES_COLUMN)


def rebuild_silver(lake: Lakehouse, sources: Sequence[Source]) -> list[DataFrame]:
    """Run `rebuild_silver_table` concurrently for all ``sources``."""
    return run_concurrently(
        lake.spark, lambda source: rebuild_silver_table(lake, source), sources
    )


def merge_into_silver(lake: Lakehouse, source: Source, batch: DataFrame) -> None:
    """Upsert the ``batch`` records that have a new key or supersede the stored row.

    The merge is idempotent and independent of batch order: the result matches a full rebuild.
    """
    table = lake.silver(source)
    incoming = _deduplicate_for_storage(batch, source)
    if not table.exists():
        table.overwrite(incoming)
        return
    existing = prefilter_by_keys(table.read(), batch, [source.key])
    if not source.version_date:
        # Rows that arrived before the whole batch cannot outrank any of it, so skip their files.
        # Spark supports data skipping on dates, but not on timestamp_ntz.
        min_landed_date = batch.agg(F.to_date(F.min("landed_at"))).first()[0]
        existing = existing.filter(
            F.col(RAW_VALUES_COLUMN)["landed_on"] >= min_landed_date
        )
    existing, incoming = align_columns(existing, incoming)
    sort_key = stored_dedup_order(incoming, source)
    table.upsert(
        lookup_join(
            incoming,
            existing.select(source.key, sort_key.alias("rival")),
            [source.key],
            "left_anti",
            where=F.col("rival") >= sort_key,
            null_matches=True,
        )
    )


def build_silver_report(lake: Lakehouse, sources: Sequence[Source]) -> DataFrame:
    """Count rows read, rows written and rows with parse errors for each stored silver table."""
    counts = []
    for source in sources:
        table_name = F.lit(source.silver_table).alias("table_name")
        parse_errors = [
            F.col(c).isNull() & F.col(RAW_VALUES_COLUMN)[c].isNotNull()
            for c in source.parsed
        ]
        error_count = F.count_if(
            F.array_contains(F.array(F.lit(False), *parse_errors), True)
        )
        silver_aggs = [
            F.count("*").alias("rows_written"),
            error_count.alias("unreadable_rows"),
        ]
        counts.append(
            lake.read_bronze(source).agg(table_name, F.count("*").alias("rows_read"))
        )
        counts.append(lake.silver(source).read().agg(table_name, *silver_aggs))
    metrics = ("rows_read", "rows_written", "unreadable_rows")
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(*[F.sum(c).alias(c) for c in metrics])
    )


def _deduplicate_for_storage(bronze: DataFrame, source: Source) -> DataFrame:
    order = dedup_order(source, [*source.columns, *_get_added_columns(bronze, source)])
    return to_stored_schema(even_latest_per_key(bronze, [source.key], order), source)


def _get_added_columns(bronze: DataFrame, source: Source) -> list[str]:
    return [name for name in get_source_columns(bronze) if name not in source.columns]


def _get_transformed_columns(source: Source) -> list[str]:
    passthrough_columns = set(source.silver_columns) - set(source.cleaning())
    return [name for name in source.columns if name not in passthrough_columns]
