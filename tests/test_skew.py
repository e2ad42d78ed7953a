"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rolebook.functions.frames import literal_rows
from rolebook.operators import contacts
from rolebook.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    sum_before,
)
from rolebook.operators.skew import filter_small_groups, salted_join, skew_join
from rolebook.session import MAX_GROUP_ROWS
from tests.support import to_multiset, get_executed_plan, values


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame in which a third of the rows have key 0, and scale the session's skew thresholds to fit."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(15_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_with_aggregate_splits_hot_key(hot_rows, how):
    counts_df = hot_rows.groupBy("key").count().filter("count > 1 OR key < 100")
    joined_df = skew_join(hot_rows, counts_df, ["key"], how)
    assert "skew=true" in get_executed_plan(joined_df)
    assert to_multiset(joined_df.collect()) == to_multiset(
        hot_rows.join(counts_df, "key", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_from_single_partition(
    spark, hot_rows, configure, how
):
    configure({"spark.sql.adaptive.enabled": False})
    lookup_df = spark.range(10_000).selectExpr("id AS key", "string(id) AS text")
    joined_df = salted_join(hot_rows.coalesce(1), lookup_df, "key", "payload", how)
    assert to_multiset(joined_df.collect()) == to_multiset(
        hot_rows.join(lookup_df, "key", how).collect()
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert partition_sizes[-1] < 0.15 * sum(partition_sizes)


def test_both_load_joins_handle_skew_from_group_policy_with_null_addresses(
    spark, hot_rows
):
    parties_df = hot_rows.selectExpr(
        "1 AS list_id", "key AS policy_id", "nullif(key, 0) AS address_id", "payload"
    )
    policies_df = spark.range(15_000).selectExpr(
        "id AS policy_id", "0 AS liability_state"
    )
    addresses_df = spark.range(15_000).selectExpr(
        "id AS address_id", "string(id) AS address_1"
    )
    joined_df = contacts.with_address(
        contacts.join_policies_in_force(parties_df, policies_df), addresses_df
    )
    assert get_executed_plan(joined_df).count("skew=true") == 2


def test_filter_small_groups_keeps_sizes_from_two_to_limit(spark):
    df = literal_rows(
        spark, [(size,) for size in (1, 2, 3, 4) for _ in range(size)], "size int"
    )
    assert values(filter_small_groups(df, ["size"], 3), "size") == [2, 2, 3, 3, 3]


@pytest.mark.parametrize("max_group_rows", [1, 100, 100_000])
def test_ordered_scans_match_python_reference(spark, configure, max_group_rows):
    configure(
        {
            MAX_GROUP_ROWS: max_group_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(0)
    groups = {
        key: [
            rng.choice([None, rng.randrange(-9, 9)]) for _ in range(rng.randrange(1, 9))
        ]
        for key in range(30)
    }
    # The run of nulls is longer than a slice, so values must propagate across entire slices.
    groups[30] = [5, *[None] * 300, *range(200), None]

    expected = []
    for key, group in groups.items():
        for position, value in enumerate(group):
            preceding, following = (
                [x for x in window if x is not None]
                for window in (group[:position], group[position + 1 :])
            )
            expected.append(
                (
                    key,
                    position,
                    value,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    sum(preceding),
                )
            )

    df = literal_rows(
        spark,
        rng.sample([row[:3] for row in expected], len(expected)),
        "key int, place int, value int",
    )
    value = col("value")
    result_df = OrderedGroups(df, ["key"], ["place"]).scan(
        df,
        before=previous_non_null(value),
        after=next_non_null(value),
        total=sum_before(value),
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)
    assert ("_slice" in get_executed_plan(result_df)) == (max_group_rows < 500)
