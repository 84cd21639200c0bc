"""Test distributed ordering and skew-aware joins against plain Python, using data with one hot key."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins, ordering
from holdfast.operators.periods import collect_active_periods
from holdfast.runtime import create_small_df
from tests.support import collect_by_member, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RNG = random.Random(1)
GROUP_SIZES = {"a": 1, "hot": 900, "m": 40, "z": 2}
GROUPS = {
    key: sorted(RNG.sample(range(-5000, 5000), size))
    for key, size in GROUP_SIZES.items()
}


@pytest.fixture
def rows(spark):
    records = [(key, value) for key, group in GROUPS.items() for value in group]
    return create_small_df(spark, records, "member_id string, value int").repartition(5)


def test_running_totals(rows):
    expected = [
        (key, value, running_total, sum(group))
        for key, group in GROUPS.items()
        for value, running_total in zip(
            group[::-1], accumulate(group[::-1]), strict=True
        )
    ]
    totals_df = ordering.with_running_totals(
        rows, ["member_id"], [F.desc("value")], ["value"]
    )
    assert sorted(
        collect_rows(
            totals_df.select("member_id", "value", "running_value", "total_value")
        )
    ) == sorted(expected)


def test_large_group_is_ranked_across_multiple_partitions(rows):
    ranked = (
        ordering.with_group_rank(rows, ["member_id"], ["value"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(GROUPS[row.member_id][row.place] == row.value for row in ranked)
    assert len({row.task for row in ranked if row.member_id == "hot"}) > 3


def test_consecutive_rows_are_paired_across_partition_boundaries(rows):
    expected = [
        (key, *pair) for key, group in GROUPS.items() for pair in pairwise(group)
    ]
    assert (
        sorted(
            collect_rows(
                ordering.pair_consecutive_rows(rows, ["member_id"], ["value"], "value")
            )
        )
        == expected
    )


@pytest.mark.parametrize("count", [3, 2000])
def test_top_n_per_group(rows, count):
    expected = [
        (key, value, rank)
        for key, group in GROUPS.items()
        for rank, value in enumerate(group[:count], 1)
    ]
    assert (
        sorted(
            collect_rows(
                ordering.top_n_per_group(rows, ["member_id"], ["value"], count)
            )
        )
        == expected
    )


def test_active_periods_round_trip_through_bitmap_encoding(rows):
    periods_df = collect_active_periods(
        rows.union(rows), F.when(F.col("member_id") != "z", F.col("value"))
    )
    assert collect_by_member(periods_df, "periods") == GROUPS | {"z": []}


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, rows):
    lookup = {"hot": 1, "a": 2, "absent": 3}
    lookup_df = create_small_df(spark, lookup.items(), "member_id string, fact int")
    joined_df = joins.skew_aware_join(rows, lookup_df, "member_id", "left")
    result = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:3] for row in result) == [
        (key, value, lookup.get(key))
        for key, group in GROUPS.items()
        for value in group
    ]
    assert max(Counter(row[3] for row in result).values()) < len(result) / 3
