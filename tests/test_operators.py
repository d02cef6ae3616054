"""Check the operators against brute-force Python implementations."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyguard.operators.components import connected_components
from tallyguard.operators.joins import semi_join_keys, anti_join_keys, lookup_join
from tallyguard.operators.moments import (
    collect_bands,
    merge_moments,
    with_moments,
    with_statistics,
)
from tallyguard.operators.ordered import with_previous_row, with_sums_before
from tallyguard.operators.trailing import (
    BLOCK_SECONDS,
    filter_by_recent_event_count,
    rolling_float_sum,
    rolling_sum,
    with_rolling_measures,
)
from tests.support import make_dataframe, settings


def compute_group_statistics(spark, groups):
    keys = [key for key, amounts in enumerate(groups) for _ in amounts]
    df = make_dataframe(
        spark, key=keys, amount=[float(x) for amounts in groups for x in amounts]
    )
    moments_df = collect_bands(merge_moments(with_moments(df), ["key"]), ["key"])
    return with_statistics(moments_df).orderBy("key").collect()


def test_amount_equal_to_threshold_is_not_an_outlier(spark):
    """The threshold for m - d, m, m + d is exactly m + 2d, which floating-point rounding often misses."""
    rng = Random(2)
    cent = Fraction(1, 100)
    tolerance = Fraction(1, 10_000)
    cases = [
        (rng.randrange(-(10**exponent), 10**exponent) * cent, rng.randrange(999) * cent)
        for exponent in rng.choices(range(1, 12), k=600)
    ]
    actual = compute_group_statistics(
        spark, [[mean - step, mean, mean + step] for mean, step in cases]
    )
    for (mean, step), row in zip(cases, actual):
        assert (
            float(mean + 2 * step) <= row.threshold < float(mean + 2 * step + tolerance)
        ), (mean, step)


@pytest.mark.parametrize(
    "amount", [0.1, -19.99, 0.123456789, 1e-9, 123456789012345.67, 1e100]
)
def test_identical_amounts_have_zero_stddev_and_no_outliers(spark, amount):
    for row in compute_group_statistics(
        spark, [[amount] * size for size in (2, 3, 7, 49, 1000)]
    ):
        assert row.stddev == 0
        assert row.threshold >= amount
        assert (row.mean, row.threshold) == pytest.approx((amount, amount), rel=1e-9)


def test_statistics_are_accurate_across_magnitudes(spark):
    groups = [
        [1e9 + 0.01, 1e9 + 0.02, 1e9 + 0.04],
        [1e-7, 3e-7],
        [5, 1e30, 0.12345],
        [9e10, -9e10],
    ]
    for amounts, row in zip(groups, compute_group_statistics(spark, groups)):
        exact_amounts = [Fraction(str(amount)) for amount in amounts]
        assert row.mean == pytest.approx(
            float(statistics.mean(exact_amounts)), rel=1e-12
        )
        assert row.stddev == pytest.approx(statistics.stdev(exact_amounts), rel=1e-9)


def test_running_sum_and_lag_span_partitions_of_skewed_key(spark):
    rng = Random(3)
    keys = rng.choices("abcd", weights=(1, 30, 1, 8), k=600)
    values = rng.choices(range(-5, 9), k=600)
    df = make_dataframe(spark, key=keys, place=range(600), value=values)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        sums_df = with_sums_before(df, "key", ["place"], {"before": F.col("value")})
        actual = with_previous_row(sums_df, "key", ["place"], ["value"]).collect()
    assert len(actual) == 600
    for row in actual:
        preceding = [(i, values[i]) for i in range(row.place) if keys[i] == row.key]
        assert row.before == sum(value for _, value in preceding)
        assert row.previous == (preceding[-1] if preceding else None)


def sample_times_near_block_boundaries(rng, count):
    block_indices = rng.choices([-1, 0, 1, 7], k=count)
    return [index * BLOCK_SECONDS + rng.randrange(-150, 150) for index in block_indices]


def test_rolling_sums_span_block_boundaries(spark):
    seconds = sorted(set(sample_times_near_block_boundaries(Random(4), 300)))
    df = make_dataframe(
        spark, key=["k"] * len(seconds), second=seconds, one=[1] * len(seconds)
    )
    measures = {
        "recent": rolling_sum("one", 60),
        "as_float": rolling_float_sum("one", 60, "key"),
        "last": F.lag("second").over,
    }
    actual = with_rolling_measures(df, "key", 60, measures).orderBy("second").collect()
    assert [row.last for row in actual] == [None, *seconds[:-1]]
    for row in actual:
        assert row.recent == sum(
            row.second - 60 < other <= row.second for other in seconds
        )
        assert row.as_float == row.recent


def test_recent_event_counts_span_block_boundaries(spark):
    rng = Random(5)
    start = datetime(1970, 1, 1)
    minute = timedelta(minutes=1)
    times = [
        start + timedelta(seconds=second)
        for second in sample_times_near_block_boundaries(rng, 400)
    ]
    event_times = [
        start + timedelta(seconds=second, microseconds=rng.choice([0, 1, 999_999]))
        for second in sample_times_near_block_boundaries(rng, 90)
    ]
    df = make_dataframe(spark, key=["k"] * len(times), time=times)
    events_df = make_dataframe(
        spark, key=["k"] * len(event_times), event_time=event_times
    )
    windows = [
        (time, [ts for ts in event_times if time - minute <= ts < time])
        for time in times
    ]
    expected = [
        ("k", time, len(events), max(events))
        for time, events in windows
        if len(events) >= 3
    ]
    actual_df = filter_by_recent_event_count(
        df, "time", events_df, "key", reach=60, at_least=3
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = Random(6).sample(range(1000), 1000)
    edges = [
        *pairwise(path_nodes),
        *[(2000, leaf) for leaf in range(2001, 2300)],
        (-1, -2),
        (-2, -1),
    ]
    nodes_by_component = defaultdict(list)
    src_nodes, dst_nodes = zip(*edges)
    for row in connected_components(
        make_dataframe(spark, a=src_nodes, b=dst_nodes)
    ).collect():
        nodes_by_component[row.component].append(row.node)
    expected = [[-2, -1], list(range(1000)), list(range(2000, 2300))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@pytest.mark.parametrize(("null_matches", "for_null"), [(False, None), (True, 2)])
def test_lookup_join_is_null_safe_only_when_enabled(spark, null_matches, for_null):
    df = make_dataframe(spark, key=["a", None, ""])
    lookup_df = make_dataframe(spark, key=["a", None], value=[1, 2])
    actual = lookup_join(df, lookup_df, ["key"], null_matches=null_matches).collect()
    assert dict(actual) == {"a": 1, None: for_null, "": None}


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_semi_and_anti_joins_are_exact_even_with_bitmap_collisions(spark, bitmap_words):
    matching_keys = {None, *range(0, 500, 7)}
    df = make_dataframe(spark, key=[None, *range(500)])
    keys_df = make_dataframe(spark, key=[*matching_keys, *matching_keys, -1])
    with patch("tallyguard.operators.joins.SIEVE_WORDS", bitmap_words):
        matched = semi_join_keys(df, keys_df, ["key"]).collect()
        unmatched = anti_join_keys(df, keys_df, ["key"]).collect()
    assert {row.key for row in matched} == matching_keys and len(matched) + len(
        unmatched
    ) == 501
    assert {row.key for row in unmatched} == set(range(500)) - matching_keys
