"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyguard.runtime.files import Folder
from tallyguard.runtime.scratch import (
    materialize,
    scratch_folder,
    get_scratch_root,
    scratch_scope,
)
from tallyguard.runtime.session import run_concurrently
from tallyguard.sources.tables import (
    AppendTable,
    KeyedTable,
    Partitioning,
    Table,
    to_sql_identifier,
)
from tallyguard.streaming.jobs import StreamJob
from tests.support import list_parquet_files, make_dataframe


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def read_via_sql(table, columns):
    return sorted(
        table.spark.sql(
            f"SELECT {columns} FROM {to_sql_identifier(table.path)}"
        ).collect()
    )


def test_failed_write_leaves_table_unchanged(spark, path):
    table = AppendTable(spark, path)
    table.overwrite(spark.range(3))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "disk full").isNull()
    )
    for write in (table.overwrite, table.append):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert table.read().count() == len(read_via_sql(table, "id")) == 3


def test_overwrite_can_read_from_same_table_and_add_columns(spark, path):
    table = Table(spark, path)
    original_df = table.overwrite(spark.range(3))
    table.overwrite(original_df.filter("id > 0").withColumn("twice", F.col("id") * 2))
    assert (
        sorted(Table(spark, path).read().collect())
        == read_via_sql(table, "*")
        == [(1, 2), (2, 4)]
    )
    assert spark.read.parquet(f"{path}_work/replaced/*").count() == 3


def test_sql_batch_and_new_stream_reads_match_after_overwrite(lake):
    source = lake.live("table")
    sink = lake.live("copy")
    source.append(lake.spark.range(5), batch=0)
    source.overwrite(lake.spark.range(10, 12))
    source.append(lake.spark.range(20, 21), batch=1)
    source.append(lake.spark.range(99), batch=1)
    StreamJob(source.stream(), sink, sink.append).catch_up()
    for rows in (
        read_via_sql(source, "id"),
        source.read().collect(),
        sink.read().collect(),
    ):
        assert sorted(rows) == [(10,), (11,), (20,)]


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, path, ["key"], None).read()


@pytest.mark.parametrize("by", [None, Partitioning("part", "value")])
def test_upsert_replaces_by_key_across_partitions_and_ignores_replayed_batches(
    spark, path, by
):
    table = KeyedTable(spark, path, ["key"], by)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None], ["b", None], ["a", "b"], ["", None], ["a"], ["c"]]
    ):
        table.upsert(
            make_dataframe(spark, key=keys, value=[-batch_id] * len(keys)), batch_id
        )
        table.upsert(make_dataframe(spark, key=["replayed"], value=[99]), batch_id)
        expected.update(dict.fromkeys(keys, -batch_id))
        stored_rows = spark.sql(
            f"SELECT key, value FROM {to_sql_identifier(path)}"
        ).collect()
        assert dict(stored_rows) == expected and len(stored_rows) == len(expected)
    union_df = table.with_stored(
        make_dataframe(spark, key=["a", "a", None], value=[7, 8, 9])
    )
    assert sorted(row.value for row in union_df.collect()) == [-4, -3, 7, 8, 9]


@pytest.mark.parametrize("renames", range(5))
def test_upsert_is_atomic_when_any_rename_fails(spark, path, renames):
    table = KeyedTable(spark, path, ["key"], Partitioning("part", "value"))
    table.overwrite(make_dataframe(spark, key=["moves", "stays"], value=[1, 2]))
    original_files = list_parquet_files(f"{path}/part=2")
    original_move_to = Folder.move_to
    renames_left = list(range(renames))

    def move_or_fail(folder, target):
        renames_left.pop()
        original_move_to(folder, target)

    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(IndexError):
        table.upsert(make_dataframe(spark, key=["moves"], value=[3]))
    assert sorted(table.read().collect()) == [
        ("moves", 3 if renames else 1),
        ("stays", 2),
    ]
    assert list_parquet_files(f"{path}/part=2") == original_files


@pytest.mark.parametrize("lost", ["_work/checkpoints", "_work"])
def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    lake, tmp_path, lost
):
    source = lake.live("source")
    sink = lake.live("copy")
    source.append(lake.spark.range(1))
    job = StreamJob(source.stream(), sink, sink.append)
    job.catch_up()
    Path(sink.path + lost).rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="checkpoint lost"):
        job.catch_up()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope(spark):
        scoped_dir = Path(*run_concurrently(spark, scratch_folder, [spark]))
        assert scoped_dir.is_dir() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 5


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
