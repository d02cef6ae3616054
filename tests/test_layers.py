"""Full pipeline runs, merges and incremental refreshes all match a full rebuild."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyguard.cli import main
from tallyguard.medallion import StageFailed, run_medallion
from tallyguard.plans.gold import GOLD_SOURCES, rebuild_gold, refresh_gold
from tallyguard.plans.quality import validate_transactions
from tallyguard.plans.silver import RAW_VALUES_COLUMN, merge_into_silver, rebuild_silver
from tallyguard.queries.bank import Bank
from tallyguard.queries.catalog import discover_queries, build_reference_sql
from tallyguard.queries.drills import with_broken_cleaning
from tallyguard.queries.layers import gold_preview, silver_clients
from tallyguard.sources.archive import restore_landing_files
from tallyguard.sources.feeds import BANK_DETAILS, CUSTOMERS, SOURCES, TRANSACTIONS
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.sources.tables import KeyedTable
from tests.extracts import write_extract
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_dataframe,
    run_duckdb_sql,
)


def assert_gold_matches_sql(extract_dir, lake):
    assert_same_rows(
        lake.gold().read().toArrow(),
        run_duckdb_sql(extract_dir, build_reference_sql("gold_transactions")),
    )


def test_pipeline_builds_gold_from_backlog_and_new_files(result, grown):
    assert_same_rows(
        result("medallion_run", "odd"),
        run_duckdb_sql(grown, build_reference_sql("gold_transactions")),
    )
    assert result("medallion_run", "empty").num_rows == 0


def test_sql_by_path_reads_updated_gold_and_all_raw_records(result, grown):
    expected_sql = f"""
        SELECT g.transaction_id, g.account_id, g.amount, txn_count, is_high_value,
            count(*) AS deliveries,
            min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
        FROM ({build_reference_sql("gold_transactions")}) g
        JOIN raw_transactions r ON g.transaction_id IS NOT DISTINCT FROM r.transaction_id
        GROUP BY ALL"""
    assert_same_rows(result("sql_by_path", "odd"), run_duckdb_sql(grown, expected_sql))
    assert result("sql_by_path", "empty").num_rows == 0


def test_failed_pipeline_writes_no_gold_and_resumes_on_rerun(spark, extracts, grown):
    bank = Bank(spark, extracts["odd"])
    lake = bank.lakehouse()
    restore_landing_files(lake, bank, SOURCES)
    with pytest.raises(StageFailed, match="silver"):
        run_medallion(lake, with_broken_cleaning(SOURCES))
    assert [lake.silver(source).exists() for source in SOURCES] == [
        True,
        False,
        False,
        False,
    ]
    assert not lake.gold().exists()
    for _ in range(2):
        main(["run", lake.root, "--backlog", extracts["odd"]])
        assert_gold_matches_sql(grown, lake)


def test_medallion_resume_reports_each_stage(result, extracts, grown):
    report_sql = build_reference_sql("silver_refresh")
    counts_sql = (
        f"SELECT sum(rows_read)::INT, sum(rows_written)::INT FROM ({report_sql})"
    )
    backlog_count, _ = (
        run_duckdb_sql(extracts["odd"], counts_sql).to_pylist()[0].values()
    )
    bronze_count, silver_count = (
        run_duckdb_sql(grown, counts_sql).to_pylist()[0].values()
    )
    assert [
        tuple(row.values()) for row in result("medallion_resume", "odd").to_pylist()
    ] == [
        (1, "bronze", "succeeded", bronze_count - backlog_count),
        (1, "silver", "failed", None),
        (1, "gold", "skipped", None),
        (2, "bronze", "succeeded", 0),
        (2, "silver", "succeeded", silver_count),
        (
            2,
            "gold",
            "succeeded",
            run_duckdb_sql(grown, build_reference_sql("gold_fact")).num_rows,
        ),
    ]


@pytest.mark.parametrize(
    ("source", "rebuilt"),
    [(TRANSACTIONS, "silver_transactions"), (CUSTOMERS, "silver_customers")],
)
def test_merge_is_order_independent_with_ties_across_batches(
    lake, extracts, source, rebuilt
):
    bronze_df = Bank(lake.spark, extracts["odd"]).bronze(source)
    table = lake.silver(source)
    for batch_id in (2, 0, 1, 2):
        files_before = list_parquet_files(table.path)
        merge_into_silver(
            lake, source, bronze_df.filter(F.pmod(F.hash("*"), 3) == batch_id)
        )
    merged = table.read().drop(RAW_VALUES_COLUMN).toArrow()
    assert_same_rows(
        merged, run_duckdb_sql(extracts["odd"], build_reference_sql(rebuilt))
    )
    assert list_parquet_files(table.path) == files_before


def make_clients(spark, key, day, **extra_columns):
    columns = dict.fromkeys(BANK_DETAILS.columns, [key])
    return make_dataframe(
        spark, **columns, landed_at=[datetime(2024, 1, day)], **extra_columns
    )


def test_merge_preserves_columns_missing_from_some_batches(lake):
    merge_into_silver(lake, BANK_DETAILS, make_clients(lake.spark, "K1", 1))
    merge_into_silver(
        lake, BANK_DETAILS, make_clients(lake.spark, "K2", 2, tier=["gold"])
    )
    merge_into_silver(lake, BANK_DETAILS, make_clients(lake.spark, "K3", 3))
    tiers_df = lake.silver(BANK_DETAILS).read().select("client_id", "tier")
    assert dict(tiers_df.collect()) == {"K1": None, "K2": "gold", "K3": None}


def test_silver_normalizes_column_names_and_keeps_new_columns(spark, tmp_path):
    raw_df = make_clients(spark, "K1", 1, **{"Service-Tier": ["gold"]})
    raw_df = raw_df.withColumnRenamed("client_id", "Client ID")
    raw_df.write.parquet(f"{tmp_path}/raw_bank_details.parquet")
    silver_df = silver_clients(spark, str(tmp_path))
    assert silver_df.select("client_id", "service_tier").collect() == [("K1", "gold")]


def test_refresh_recovers_from_failure_before_gold_and_is_idempotent(spark, extracts):
    bank = Bank(spark, extracts["odd"])
    lake = bank.before("2024-04-01").lakehouse()
    rebuild_silver(lake, GOLD_SOURCES)
    rebuild_gold(lake)
    new_batches = {
        source: bank.since("2024-04-01").bronze(source) for source in GOLD_SOURCES
    }
    with patch.object(Lakehouse, "gold", side_effect=OSError), pytest.raises(OSError):
        refresh_gold(lake, new_batches)
    for _ in range(2):
        refresh_gold(lake, new_batches)
        assert_gold_matches_sql(extracts["odd"], lake)


def test_refresh_upserts_only_accounts_affected_by_correction(spark, tmp_path):
    def make_raw_row(txn_id, account_id, month):
        return (
            txn_id,
            account_id,
            "2024-01-01",
            "fee",
            "5",
            None,
            None,
            None,
            datetime(2024, month, 1),
        )

    initial_rows = [
        make_raw_row(f"T{i}", account_id, 1) for i, account_id in enumerate("AABBCC")
    ]
    extract_dir = write_extract(
        tmp_path, raw_transactions=[*initial_rows, make_raw_row("T0", "B", 5)]
    )
    bank = Bank(spark, extract_dir)
    lake = bank.before("2024-04-01").lakehouse()
    rebuild_silver(lake, GOLD_SOURCES)
    rebuild_gold(lake)
    original_upsert = KeyedTable.upsert
    upserted_rows = {}

    def spy_upsert(table, df):
        upserted_rows[table.path] = df.collect()
        original_upsert(table, df)

    updates = bank.since("2024-04-01")
    with patch.object(KeyedTable, "upsert", spy_upsert):
        refresh_gold(lake, {source: updates.bronze(source) for source in GOLD_SOURCES})
    assert_gold_matches_sql(extract_dir, lake)
    assert sorted(row.account_id for row in upserted_rows[lake.gold().path]) == list(
        "ABBB"
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, extracts):
    lake = Bank(spark, extracts["odd"]).lakehouse()
    validate_transactions(lake)
    accepted_df = lake.accepted(TRANSACTIONS).read()
    quarantined_df = lake.quarantine(TRANSACTIONS).read()
    combined = accepted_df.union(quarantined_df.drop("reasons")).toArrow()
    assert_same_rows(combined, run_duckdb_sql(extracts["odd"], "FROM raw_transactions"))


def test_gold_preview_registers_full_table_as_view(spark, extracts):
    gold_preview(spark, extracts["odd"], view="gold")
    expected = run_duckdb_sql(extracts["odd"], build_reference_sql("gold_transactions"))
    assert_same_rows(spark.sql("SELECT * FROM gold").toArrow(), expected)


def test_cli_lists_queries_and_writes_results(spark, extracts, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    main(
        ["query", "failed_login_days", extracts["odd"], "--output", f"{tmp_path}/days"]
    )
    expected = run_duckdb_sql(extracts["odd"], build_reference_sql("failed_login_days"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/days").toArrow(), expected)
