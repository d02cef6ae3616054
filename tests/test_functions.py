"""Test column expressions on hand-picked inputs. The malformed values are synthetic."""

import csv
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyguard.functions import dates
from tallyguard.functions.csv import parse_header_names, split_fields, unquote
from tallyguard.functions.money import parse_amount, total_amount
from tallyguard.functions.sampling import in_sample, assign_split
from tallyguard.functions.text import normalize_category, clean_name, with_clean_names
from tallyguard.sources.feeds import BANK_DETAILS
from tests.extracts import format_csv_line
from tests.support import make_dataframe


def assert_expression_results(spark, expression, expected, column="x"):
    """Assert that the expression maps each key of ``expected`` in ``column`` to its value."""
    df = make_dataframe(spark, **{column: list(expected)})
    assert dict(df.select(column, expression).collect()) == expected


def test_parse_date_falls_back_to_second_format(spark):
    invalid = [
        "01-22-2008",
        "1-2-2008",
        "31-02-2008",
        " 22-01-2008",
        "2008-01-22\n",
        "",
        None,
    ]
    expected = {
        "22-01-2008": date(2008, 1, 22),
        "2008-01-22": date(2008, 1, 22),
        "03-04-2008": date(2008, 4, 3),
        **dict.fromkeys([*invalid, "２００８-01-22", "0000-01-01", "2008-01-22T00"]),
    }
    assert_expression_results(
        spark, dates.parse_date("x", dates.DAY_FIRST, dates.YEAR_FIRST), expected
    )


def test_joined_bank_uses_month_first_format_as_last_resort(spark):
    expected = {
        "2008-1-2": date(2008, 1, 2),
        "1-2-2008": date(2008, 2, 1),
        "1-22-2008": date(2008, 1, 22),
        "29-02-2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["208-01-02", "12008-01-02", "2008-01-02 ", "29-02-2023", "+2008-01-02"]
        ),
    }
    assert_expression_results(
        spark, BANK_DETAILS.cleaning()["joined_bank"], expected, "joined_bank"
    )


def test_epoch_conversions_ignore_session_time_zone(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        new_york_dst_gap,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 31),
    ]
    epoch_seconds = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in timestamps
    }
    assert_expression_results(spark, dates.epoch_second("x"), epoch_seconds)
    round_trip = dates.from_epoch_microsecond(dates.epoch_microsecond("x"))
    assert_expression_results(spark, round_trip, dict(zip(timestamps, timestamps)))


def test_parse_amount_accepts_only_finite_decimal_numbers(spark):
    invalid = [
        "NaN",
        "-Infinity",
        "1e999",
        "$5",
        "(5)",
        "5f",
        "0x1p3",
        "\u00a05",
        "1e",
        ".",
        "",
    ]
    expected = {"1,234.5": 1234.5, "1e3": 1000.0, " 5\t": 5.0, "-.5": -0.5, "+7.": 7.0}
    assert_expression_results(
        spark, parse_amount("x"), {**expected, **dict.fromkeys(invalid)}
    )


def test_total_amount_does_not_accumulate_rounding_error(spark):
    amounts_df = make_dataframe(spark, amount=[0.1] * 1000 + [None, 1e9, -1e9])
    assert amounts_df.agg(total_amount("amount")).first()[0] == 100.0


def test_normalize_category_trims_spaces_but_not_other_whitespace(spark):
    assert_expression_results(
        spark,
        normalize_category("x"),
        {" ÉSTA ": "ésta", "A\t": "a\t", "  ": "", None: None},
    )


def test_column_and_header_names_are_normalized_consistently(spark):
    expected = {
        " Txn ID\t": "txn_id",
        "Fee (Local)": "fee_local",
        "a=b - {c};,": "a_b___c",
        "": "",
    }
    assert {name: clean_name(name) for name in expected} == expected
    header = format_csv_line(list(expected))
    assert_expression_results(
        spark, parse_header_names(F.col("x")), {header: list(expected.values())}
    )


def test_rejects_column_names_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="a_b"):
        with_clean_names(make_dataframe(spark, **{"a b": [1], "A_B": [2]}))


def test_csv_fields_round_trip(spark):
    rng = Random(1)
    records = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in rng.choices(range(1, 6), k=400)
    ]
    records.append(['say "x", ' * 20_000, "end"])
    quote_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    expected = {
        format_csv_line(record, mode): record
        for record in records
        for mode in quote_modes
    }
    assert_expression_results(
        spark, F.transform(split_fields(F.col("x")), unquote), expected
    )


def test_sampling_is_deterministic_by_key_and_seed(spark):
    def get_sampled_ids(num_rows, num_partitions, fraction=0.2, seed=42):
        keys_df = spark.range(num_rows, numPartitions=num_partitions)
        return {
            row.id for row in keys_df.filter(in_sample("id", fraction, seed)).collect()
        }

    sample = get_sampled_ids(5000, 2)
    assert sample == {key for key in get_sampled_ids(9000, 7) if key < 5000}
    assert sample < get_sampled_ids(5000, 2, fraction=0.3)
    assert sample != get_sampled_ids(5000, 2, seed=43)


def test_split_assignment_is_independent_of_sampling(spark):
    sample_df = spark.range(100_000).filter(in_sample("id", 0.2, 42))
    sizes = (
        sample_df.groupBy(assign_split("id", {"a": 2, "b": 1, "c": 1}, 42))
        .count()
        .collect()
    )
    assert dict(sizes) == pytest.approx({"a": 10_000, "b": 5000, "c": 5000}, rel=0.05)


def test_rejects_invalid_sample_fraction_and_split_weights():
    with pytest.raises(ValueError):
        in_sample("id", 1.5, 42)
    with pytest.raises(ValueError):
        assign_split("id", {"train": 1, "test": -0.2}, 42)
