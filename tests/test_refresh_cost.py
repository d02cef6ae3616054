"""Refreshing large accounts shuffles only their keys, not their stored rows."""

from pyspark.sql import functions as F

from tallyguard.plans.gold import snapshot_flags, with_previous_flag
from tallyguard.runtime.scratch import materialize
from tallyguard.sources.tables import KeyedTable, Partitioning
from tests.support import list_parquet_files, make_dataframe, settings
from tests.test_scale import NO_BROADCAST_CONF, count_read_and_shuffled_rows


def test_group_upsert_still_replaces_rows_by_key(spark, tmp_path):
    def make_df(rows):
        keys, owners, values = zip(*rows)
        return make_dataframe(spark, key=keys, owner=owners, value=values)

    retained = [("stays", "a", 1), ("apart", "z", 5), ("beside", "b", 3)]
    replaced = [("same", "a", 1), ("moves", "a", 2), ("joins", "b", 3), (None, None, 4)]
    updates = [
        ("same", "a", 1),
        ("moves", "a", 1),
        ("joins", "a", 1),
        (None, None, 4),
        ("new", "c", 6),
    ]
    partitioning = Partitioning("part", "value")
    table = KeyedTable(
        spark, str(tmp_path / "table"), ["key"], partitioning, group=["owner"]
    )
    table.overwrite(make_df(retained + replaced))
    files_before = list_parquet_files(f"{table.path}/part=5")
    table.upsert(make_df(updates))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        retained + updates, key=str
    )
    assert list_parquet_files(f"{table.path}/part=5") == files_before


def test_previous_flags_are_joined_without_shuffling_unflagged_rows(spark):
    def make_gold(start, end, flagged_id):
        flag_expr = f"int(id = {flagged_id}) AS is_high_value"
        return spark.range(start, end).selectExpr(
            "string(id) AS transaction_id", flag_expr
        )

    flags_df = materialize(
        snapshot_flags(make_gold(0, 20_000, 7), make_gold(-2, 10, 0))
    )
    df = with_previous_flag(make_gold(-2, 20_000, 8), flags_df)
    with settings(spark, NO_BROADCAST_CONF):
        assert count_read_and_shuffled_rows(spark, df.toArrow)[1] < 200
    new_or_flagged_df = df.filter(~F.col("was_high_value").eqNullSafe(0)).drop(
        "is_high_value"
    )
    assert dict(new_or_flagged_df.collect()) == {"-2": None, "-1": None, "7": 1}
    assert df.count() == 20_002
