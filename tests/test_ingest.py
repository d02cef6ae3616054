"""Test CSV ingestion using synthetic files, including malformed ones."""

import gzip
import os
import shutil
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyguard.cli import main
from tallyguard.queries.catalog import build_reference_sql
from tallyguard.queries.drills import fail_before_commit
from tallyguard.queries.ingest import schema_drift
from tallyguard.runtime.files import Folder
from tallyguard.sources.archive import restore_files
from tallyguard.sources.feeds import ACCOUNTS, BANK_DETAILS, get_feed
from tallyguard.streaming.ingest import (
    add_columns,
    ingest_archive,
    ingest_job,
    ingest_sources,
    list_loaded_files,
    get_write_history,
)
from tallyguard.streaming.jobs import StreamJob
from tests.extracts import to_arrow_table, write_extract
from tests.support import assert_same_rows, from_arrow, run_duckdb_sql, settings

LANDED_AT = datetime(2024, 4, 2, 2)


def write_landing_file(lake, name, content, landed=LANDED_AT, source=BANK_DETAILS):
    file = Path(lake.landing(source), name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(file, (landed.replace(tzinfo=UTC).timestamp(),) * 2)
    return file


def bronze(lake, *columns):
    return sorted(lake.bronze(BANK_DETAILS).read().select(*columns).collect())


def test_external_files_load_with_original_name_and_landing_time(lake):
    write_landing_file(
        lake, "a+b 100%.csv", '\ufeffCountry,Client ID\r\n"Isle, The",K1\r\n'
    )
    write_landing_file(lake, "packed.csv.gz", gzip.compress(b"client_id\nK2"))
    assert ingest_sources(lake, [BANK_DETAILS]) == 2
    assert bronze(
        lake, "client_id", "country", "rescued", "file_name", "landed_at"
    ) == [
        ("K1", "Isle, The", None, "a+b 100%.csv", LANDED_AT),
        ("K2", None, None, "packed.csv.gz", LANDED_AT),
    ]


def test_malformed_quoting_does_not_drop_rows(lake):
    write_landing_file(
        lake, "a.csv", 'client_id,country\nK1,"open\nK2,in"side"\n"K3"x,",\nK4,fine\n'
    )
    assert ingest_sources(lake, [BANK_DETAILS]) == 4
    assert ("K4", "fine") in bronze(lake, "client_id", "country")


def test_file_with_multiple_input_splits_uses_single_header(lake):
    ids = [f"K{number:04d}" for number in range(2000)]
    write_landing_file(
        lake, "a.csv", "\n".join(["gender,client_id", *[f"f,{key}" for key in ids]])
    )
    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ingest_sources(lake, [BANK_DETAILS])
    assert bronze(lake, "client_id") == [(key,) for key in ids]


def test_late_file_with_old_modification_time_is_not_skipped(lake):
    write_landing_file(lake, "new.csv", "client_id\nK1")
    ingest_sources(lake, [BANK_DETAILS])
    write_landing_file(lake, "old.csv", "client_id\nK2", landed=datetime(2020, 1, 1))
    assert [ingest_sources(lake, [BANK_DETAILS]) for _ in range(2)] == [1, 0]


def test_batch_replay_does_not_duplicate_rows_or_history(lake):
    write_landing_file(lake, "a.csv", "client_id\nK1\nK1")
    write_landing_file(
        lake, "b.csv", "client_id\nK2,surplus", landed=datetime(2024, 4, 3)
    )
    job = ingest_job(lake, BANK_DETAILS)
    fail_before_commit(job)
    assert bronze(lake, "client_id") == [("K1",), ("K1",)]
    job.catch_up()
    assert bronze(lake, "client_id") == [("K1",), ("K1",), ("K2",)]
    history_df = list_loaded_files(lake, [BANK_DETAILS]).drop("src", "committed_at")
    assert sorted(history_df.collect()) == [
        ("a.csv", 0, 2, 0, 2),
        ("b.csv", 1, 1, 1, 3),
    ]


def test_source_failure_is_raised_after_other_sources_finish(lake):
    write_landing_file(lake, "a.csv.gz", b"this is not compressed", source=ACCOUNTS)
    write_landing_file(lake, "a.csv", "client_id\nK1")
    with pytest.raises(Exception, match="a.csv.gz"):
        ingest_sources(lake, [ACCOUNTS, BANK_DETAILS])
    assert bronze(lake, "client_id") == [("K1",)]


def test_added_columns_persist_and_pending_files_load_once(lake, tmp_path):
    write_landing_file(lake, "a.csv", "client_id,Tier\nK1,gold")
    ingest_sources(lake, [BANK_DETAILS])
    assert bronze(lake, "rescued") == [("K1,gold",)]
    write_landing_file(lake, "b.csv", "tier,client_id\nbasic,K2")
    assert add_columns(lake, BANK_DETAILS, ["tier"]).count() == 1
    ingest_sources(lake, [BANK_DETAILS])
    expected = [("K1", "gold", None), ("K2", "basic", None)]
    assert bronze(lake, "client_id", "tier", "rescued") == expected

    line = (1, "bank_details", "c.csv", LANDED_AT, ",".join(BANK_DETAILS.columns), "")
    extract = write_extract(tmp_path / "extract", landing_lines=[line])
    drift_df = schema_drift(lake.spark, extract, [BANK_DETAILS], root=lake.root)
    assert drift_df.collect() == [("bank_details", "c.csv", "tier", "missing")]


def test_undeclared_feed_keeps_schema_inferred_from_first_files(lake):
    cards = get_feed("cards")
    with pytest.raises(FileNotFoundError):
        ingest_sources(lake, [cards])
    write_landing_file(lake, "a.csv", "Card No.,Line\n1,a", source=cards)
    write_landing_file(lake, "b.csv", "`Limit`,Card No.\n500,2", source=cards)
    main(["ingest", lake.root, "cards"])
    write_landing_file(lake, "c.csv", "Card No.,Colour\n3,red", source=cards)
    main(["ingest", lake.root, "cards"])
    bronze_df = lake.bronze(cards).read().drop("file_name", "landed_at")
    assert bronze_df.columns == ["card_no.", "line", "`limit`", "rescued"]
    expected = [
        ("1", "a", None, None),
        ("2", None, "500", None),
        ("3", None, None, "3,red"),
    ]
    assert sorted(bronze_df.collect()) == expected


def test_add_columns_fails_without_data_loss_when_source_file_is_missing(lake):
    file = write_landing_file(lake, "a.csv", "client_id\nK1")
    ingest_sources(lake, [BANK_DETAILS])
    file.unlink()
    with pytest.raises(FileNotFoundError, match="a.csv"):
        add_columns(lake, BANK_DETAILS, ["tier"])
    assert bronze(lake, "client_id") == [("K1",)]


def test_large_archived_file_is_restored_in_parts_and_ingested_as_one_file(lake):
    lines = [
        (i, "bank_details", "big.csv", LANDED_AT, "client_id", f"K{i:02d}")
        for i in range(50)
    ]
    archive_df = from_arrow(lake.spark, to_arrow_table("landing_lines", lines))
    restore_files(archive_df, lake.landing(BANK_DETAILS), lines_per_part=20)
    assert len(list(Path(lake.landing(BANK_DETAILS)).glob("*/*/part-*"))) == 3
    ingest_sources(lake, [BANK_DETAILS])
    assert bronze(lake, "client_id", "landed_at") == [
        (line[-1], LANDED_AT) for line in lines
    ]
    history_df = list_loaded_files(lake, [BANK_DETAILS]).select(
        "file_name", "version", "rows_added"
    )
    assert history_df.collect() == [("big.csv", 0, 50)]


def test_partially_committed_restore_resumes_without_duplicates(lake, tmp_path):
    lines = [
        (i, "bank_details", "big.csv", LANDED_AT, "client_id", f"K{i:02d}")
        for i in range(50)
    ]
    archive_df = from_arrow(lake.spark, to_arrow_table("landing_lines", lines))
    complete_dir = tmp_path / "whole"
    landing_dir = Path(lake.landing(BANK_DETAILS))
    restore_files(archive_df, str(complete_dir), lines_per_part=20)
    committed, pending, _ = complete_dir.glob("*/piece=*")
    shutil.copytree(committed, landing_dir / committed.relative_to(complete_dir))
    shutil.copytree(
        pending, landing_dir / "_temporary/0/task_1" / pending.relative_to(complete_dir)
    )

    restore_files(archive_df, str(landing_dir), lines_per_part=20)
    ingest_sources(lake, [BANK_DETAILS], files_per_batch=9)
    assert bronze(lake, "client_id", "file_name") == [
        (line[-1], "big.csv") for line in lines
    ]


def test_files_with_same_name_are_committed_together_in_their_own_batch(lake):
    files = [
        ("a.csv", "client_id"),
        ("b.csv", "client_id"),
        ("a.csv", "Client ID"),
        ("c.csv", "x"),
    ]
    lines = [
        (i, "bank_details", name, LANDED_AT, header, "K1")
        for i, (name, header) in enumerate(files)
    ]
    ingest_archive(
        lake,
        BANK_DETAILS,
        from_arrow(lake.spark, to_arrow_table("landing_lines", lines)),
    )
    history = lake.ingest_history(BANK_DETAILS).read().orderBy("file_name").collect()
    assert [row.rows_added for row in history] == [2, 1, 1]
    assert sorted(row.batch for row in history) == [0, 1, 2]

    lines.append((4, "bank_details", "a.csv", datetime(2024, 5, 1), "client_id", "K2"))
    ingest_archive(
        lake,
        BANK_DETAILS,
        from_arrow(lake.spark, to_arrow_table("landing_lines", lines)),
    )
    assert len(bronze(lake, "file_name")) == len(lines)


def test_multipart_files_are_ingested_by_single_streaming_query(lake):
    lines = [
        (i, "bank_details", f"{i % 4}.csv", LANDED_AT, "client_id", "K")
        for i in range(120)
    ]
    restore_in_parts = partial(restore_files, lines_per_part=10)
    with (
        patch(
            "tallyguard.streaming.ingest.restore_files", wraps=restore_in_parts
        ) as mock_restore,
        patch.object(
            StreamJob, "start", autospec=True, side_effect=StreamJob.start
        ) as mock_start,
    ):
        ingest_archive(
            lake,
            BANK_DETAILS,
            from_arrow(lake.spark, to_arrow_table("landing_lines", lines)),
        )
    assert mock_restore.call_count == mock_start.call_count == 1
    history_df = lake.ingest_history(BANK_DETAILS).read().select("batch", "rows_added")
    assert sorted(history_df.collect()) == [(batch, 30) for batch in range(4)]


def test_restore_and_ingest_are_idempotent_for_unusual_file_names(lake):
    names = ["выписка_" * 25 + ".csv", "", "../\n*?[a]{b}%20\U0001f600"]
    lines = [
        (i, "bank_details", name, LANDED_AT, "client_id", "K")
        for i, name in enumerate(names)
    ]
    archive_df = from_arrow(lake.spark, to_arrow_table("landing_lines", lines))
    for _ in range(2):
        restore_files(archive_df, lake.landing(BANK_DETAILS))
        ingest_sources(lake, [BANK_DETAILS], files_per_batch=2)
    assert bronze(lake, "file_name") == sorted((name,) for name in names)


def test_micro_batch_reads_each_line_once_without_listing_previous_writes(lake):
    write_landing_file(lake, "a.csv", "client_id\nK0")
    ingest_sources(lake, [BANK_DETAILS])
    write_landing_file(lake, "b.csv", "client_id\nK1\nK2")
    job = ingest_job(lake, BANK_DETAILS)
    with (
        patch.object(Folder, "names") as mock_names,
        patch.object(type(job.output), "read") as mock_read,
    ):
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert not mock_names.called and not mock_read.called


def test_batch_replay_after_overwrite_does_not_duplicate_rows(lake):
    write_landing_file(lake, "a.csv", "client_id,tier\nK1,gold")
    fail_before_commit(ingest_job(lake, BANK_DETAILS))
    add_columns(lake, BANK_DETAILS, ["tier"])
    ingest_sources(lake, [BANK_DETAILS])
    assert bronze(lake, "client_id", "tier") == [("K1", "gold")]
    history_df = get_write_history(lake, BANK_DETAILS).select(
        "operation", "total_rows", "total_rescued"
    )
    assert sorted(history_df.collect()) == [("append", 1, 1), ("overwrite", 1, 0)]


def test_schema_inference_rejects_files_that_appear_headerless(lake):
    cards = get_feed("cards")
    write_landing_file(lake, "a.csv", "1,2,3,4", source=cards)
    with patch("tallyguard.plans.bronze.MAX_INFERRED_COLUMNS", 3):
        with pytest.raises(ValueError, match="headers"):
            ingest_sources(lake, [cards])


@pytest.mark.parametrize("extract", ["small", "odd", "empty"])
def test_write_history_matches_table_row_counts_at_each_version(
    result, extracts, extract
):
    file_stats_sql = f"""
        SELECT l.file_name, min(l.landed_at) < '2024-04-07' AS early, count(fits) AS size,
            count(*) FILTER (NOT fits) AS narrow, count(*) FILTER (
                NOT (is_regular AND list_has_all(expected || ['channel', 'fee_local'], names))
            ) AS wide
        FROM landing_lines l LEFT JOIN ({build_reference_sql("landed_records")}) USING (line_id)
        WHERE l.src = 'transactions' GROUP BY ALL"""
    files = {
        file["file_name"]: file
        for file in run_duckdb_sql(extracts[extract], file_stats_sql).to_pylist()
    }
    writes = result("table_write_history", extract).sort_by("version").to_pylist()
    assert [write["version"] for write in writes] == list(range(len(files) + 1))
    loaded, schema = [], "narrow"
    for write in writes:
        if write["operation"] == "overwrite":
            assert not any(file["early"] for file in files.values())
            assert all(file["early"] for file in loaded) and write["file_name"] is None
            written, schema = loaded, "wide"
        else:
            loaded.append(files.pop(write["file_name"]))
            written = loaded[-1:]
        counts = [
            sum(file[key] for file in group)
            for group in (written, loaded)
            for key in ("size", schema)
        ]
        assert list(write.values())[3:] == counts


@pytest.mark.parametrize("extract", ["small", "odd", "empty"])
def test_ingest_history_lists_every_file_with_row_counts(result, extracts, extract):
    history = result("ingest_history", extract)
    expected_sql = f"""
        SELECT l.src, l.file_name,
            count(fits) AS rows_added, count(*) FILTER (NOT fits) AS rescued_rows
        FROM landing_lines l LEFT JOIN ({build_reference_sql("landed_records")}) USING (line_id)
        WHERE l.src <> 'Transactions' GROUP BY ALL"""
    counts = history.drop_columns(["version", "total_rows"])
    assert_same_rows(counts, run_duckdb_sql(extracts[extract], expected_sql))
    rows = history.sort_by("version").to_pylist()
    for src in {row["src"] for row in rows}:
        src_rows = [row for row in rows if row["src"] == src]
        totals = accumulate(row["rows_added"] for row in src_rows)
        assert [(row["version"], row["total_rows"]) for row in src_rows] == list(
            enumerate(totals)
        )


@pytest.mark.parametrize("extract", ["odd", "empty"])
def test_ingest_loads_each_line_exactly_once_across_restarts(result, extracts, extract):
    expected_sql = f"""
        WITH lines AS (
            SELECT if(landed_at < '2024-04-05', 1, 2) AS due, fits
            FROM ({build_reference_sql("landed_records")}) WHERE src = 'transactions')
        SELECT run, count(*) FILTER (due = run) AS rows_added, count(due) AS total_rows,
            count(*) FILTER (NOT fits) AS total_rescued
        FROM (VALUES (1), (2), (3)) runs (run) LEFT JOIN lines ON due <= run GROUP BY run"""
    assert_same_rows(
        result("bronze_ingest_restart", extract),
        run_duckdb_sql(extracts[extract], expected_sql),
    )
