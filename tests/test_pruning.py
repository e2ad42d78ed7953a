"""Tests that runtime filters prune scans of large tables for small batches without dropping matching rows."""

import random

import pytest
from pyspark.sql.functions import explode, expr, lit

from rolebook.functions.frames import literal_rows
from rolebook.operators import pruning
from rolebook.operators.ranges import sum_overlapping_weights, filter_overlapping
from rolebook.plans.scratch import create_target_from_rows
from rolebook.session import INDEX_FILE_ROWS, MAX_GROUP_ROWS
from rolebook.targets.indexes import PAGE_ROWS
from tests.support import (
    to_multiset,
    contact,
    make_df,
    measured_reading,
    generate_contacts,
    values,
)

SPAN_DDL = "low long, high long"


def test_covering_ranges_are_exact_for_few_spans(spark):
    spans = [
        (5, 9),
        (7, 8),
        (9, 12),
        (20, 20),
        (20, 20),
        (4, 3),
        (None, 1),
        (-(2**63), -(2**63)),
        (99, 2**63 - 1),
    ]
    ranges = pruning.compute_covering_ranges(literal_rows(spark, spans, SPAN_DDL))
    assert ranges == [(-(2**63), -(2**63)), (5, 12), (20, 20), (99, 2**63 - 1)]
    assert (
        pruning.compute_covering_ranges(literal_rows(spark, spans[5:7], SPAN_DDL)) == []
    )


@pytest.mark.parametrize("per_cluster", [50, 5000])
def test_covering_ranges_exclude_widest_gaps_for_many_keys(spark, per_cluster):
    cluster_starts = [-(2**63), -(2**55), 0, 2**60, 2**63 - per_cluster]
    keys_df = spark.range(per_cluster).select(
        (explode(lit(cluster_starts).cast("array<long>"))).alias("start"), "id"
    )
    ranges = pruning.compute_covering_ranges(
        pruning.to_point_spans(keys_df.selectExpr("start + id AS key"), "key")
    )
    assert len(ranges) <= pruning.MAX_RANGES
    assert [key for low, high in ranges for key in range(low, high + 1)] == [
        start + offset for start in cluster_starts for offset in range(per_cluster)
    ]


@pytest.mark.parametrize("count", [3, 300, 6000])
@pytest.mark.parametrize(
    "value",
    [
        "string(unhex(md5(string(id))))",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(0, int(id))",
    ],
)
def test_pushdown_filter_keeps_all_matches_including_invalid_utf8_and_dst_gaps(
    spark, value, count
):
    df = spark.range(10_000).selectExpr("id", f"{value} AS value")
    filtered_df = df.filter(
        pruning.build_pushdown_filter(
            pruning.to_point_spans(df.filter(f"id < {count}"), "value"), "value"
        )
    )
    matched_ids = values(filtered_df, "id")
    assert matched_ids[:count] == list(range(count)) and (
        count > pruning.MAX_RANGES or len(matched_ids) == count
    )


@pytest.mark.parametrize("max_group_rows", [20, 100_000])
def test_overlap_filter_and_weight_sums_match_brute_force(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS: max_group_rows})
    rng = random.Random(0)
    endpoints = [None, *range(25)]
    spans, other_spans = (
        [tuple(rng.choices(endpoints, k=2)) for _ in range(300)] for _ in range(2)
    )

    def overlaps(*pair):
        lows, highs = zip(*pair)
        return None not in (*lows, *highs) and max(lows) <= min(highs)

    weighted_df = literal_rows(
        spark,
        [(*span, weight) for weight, span in enumerate(other_spans)],
        f"{SPAN_DDL}, weight long",
    )
    assert to_multiset(
        sum_overlapping_weights(
            literal_rows(spark, spans, SPAN_DDL), weighted_df, ["weight"]
        ).collect()
    ) == to_multiset(
        (
            *span,
            sum(
                weight
                for weight, other in enumerate(other_spans)
                if overlaps(span, other)
            ),
        )
        for span in set(spans)
    )
    filter_spans = [
        (3, 3),
        (3, 3),
        (3, 6),
        (5, 5),
        (12, 13),
        (20, 8),
        (None, 24),
        (24, 24),
    ]
    overlapping_df = filter_overlapping(
        *(literal_rows(spark, rows, SPAN_DDL) for rows in (spans, filter_spans))
    )
    assert to_multiset(overlapping_df.collect()) == to_multiset(
        span for span in spans if any(overlaps(span, other) for other in filter_spans)
    )


def test_small_append_reads_at_most_one_index_page_per_row(spark, configure):
    configure({INDEX_FILE_ROWS: 50_000})
    target = create_target_from_rows(
        generate_contacts(spark, 400_000).filter("list_id != 200000")
    )
    assert target.add_primary_key().added
    with measured_reading(spark) as read_metrics:
        target.append(
            make_df(spark, "stored_contacts", map(contact, (7, 200_000, 399_990)))
        )
    assert 3 < read_metrics.rows < 3 * PAGE_ROWS + 500
    assert (
        values(target.quarantine(), "list_id") == [7, 399_990]
        and target.read().count() == 400_000
    )

    with measured_reading(spark) as read_metrics:
        target.append(
            make_df(spark, "stored_contacts", map(contact, (500_000, 500_001, 500_002)))
        )
    assert read_metrics.rows < 100 and target.read().count() == 400_003


def test_primary_key_stays_in_sync_after_delete_reload_and_truncate(spark, target):
    def try_insert(*keys):
        batch_df = make_df(
            spark,
            "stored_contacts",
            [contact(list_id, role_type=role) for role, list_id in keys],
        )
        return values(
            target.append(batch_df).filter("reason IS NULL"), "role_type", "list_id"
        )

    keys = [(1, 1), (1, 2), (2, 1)]
    target.add_primary_key()
    assert try_insert(*keys) == keys
    target.update(
        lambda stored_df: stored_df.withColumns(
            {"deleted": expr("list_id = 2"), "changed": lit(True)}
        )
    )
    assert try_insert(*keys) == [(1, 2)]
    target.replace(make_df(spark, "stored_contacts", []), role_type=2)
    assert try_insert(*keys) == [(2, 1)]
    target.truncate()
    assert try_insert(*keys) == keys
    target.drop_primary_key()
    assert try_insert(*keys) == keys and not target.add_primary_key().added
