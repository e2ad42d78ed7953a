"""Index lookups must return the same rows as a full scan while reading only the relevant data."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rolebook.functions.frames import literal_rows
from rolebook.plans.scratch import create_target_from_rows
from rolebook.schemas import CONTACT_SCHEMA, INDEXED_COLUMNS
from rolebook.session import INDEX_FILE_ROWS, run_concurrently, overridden
from rolebook.targets import indexes
from rolebook.targets.base import TableError
from rolebook.targets.batches import BatchTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    contact,
    list_table_files,
    get_executed_plan,
    make_df,
    measured_reading,
    generate_contacts,
    values,
)

LARGE, BUCKETS = 400_000, 40


@pytest.fixture
def rows(spark):
    return lambda *contacts: make_df(spark, "stored_contacts", contacts)


@pytest.fixture(scope="module")
def awkward(spark):
    """A fully indexed edge-case table with many buckets per index, after an append and an update."""
    with overridden(spark, {INDEX_FILE_ROWS: 25}):
        target = create_target_from_rows(
            make_df(
                spark,
                "stored_contacts",
                generate_edge_case_tables(seed=3)["stored_contacts"],
            )
        )
        target.create_indexes()
        target.append(
            make_df(
                spark,
                "stored_contacts",
                generate_edge_case_tables(seed=4)["stored_contacts"],
            )
        )
        update_exprs = {
            "deleted": "list_id % 5 = 1",
            "changed": "list_id % 5 = 2",
            "email": "name",
            "policy_id": "scn",
        }
        target.update(
            lambda df: df.withColumns(
                {name: F.expr(expr) for name, expr in update_exprs.items()}
            )
        )
    return target


@pytest.fixture(scope="module")
def large(spark):
    column_exprs = (
        "md5(string(id)) AS email",
        "sha1(string(id)) AS name",
        "id * 7 AS policy_id",
    )
    with overridden(spark, {INDEX_FILE_ROWS: LARGE // BUCKETS}):
        update_time_expr = "DATE '2020-01-01' + int(id % 2000) AS update_time"
        target = create_target_from_rows(
            generate_contacts(spark, LARGE, *column_exprs, update_time_expr)
        )
        target.create_indexes(["email", "policy_id", "update_time"])
    return target


def count_scanned_buckets(df):
    """Execute a lookup that has not run yet and return the number of index partitions scanned after pruning."""

    def iter_partition_counts(plan):
        if plan.nodeName().startswith("Scan parquet") and "__by_" in plan.nodeName():
            yield plan.longMetric("numPartitions").value()
        elif plan.nodeName() == "AdaptiveSparkPlan" or plan.nodeName().endswith(
            "QueryStage"
        ):
            yield from iter_partition_counts(
                plan.executedPlan()
                if plan.nodeName() == "AdaptiveSparkPlan"
                else plan.plan()
            )
        for i in range(plan.children().size()):
            yield from iter_partition_counts(plan.children().apply(i))

    assert "dynamicpruningexpression(bucket" in get_executed_plan(df)
    return max(iter_partition_counts(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})


def list_index_files(target, column):
    return [
        file
        for file in list_table_files(target)
        if f"indexes/by_{column}/" in str(file)
    ]


def test_all_lookup_types_match_brute_force_scan(spark, awkward):
    all_rows = awkward.read().collect()

    def check_index(column):
        index = awkward.index(column)
        non_null_rows = [row for row in all_rows if row[column] is not None]
        rng = random.Random(column)
        value_type = CONTACT_SCHEMA[column].dataType.simpleString()
        keys = sorted({row[column] for row in non_null_rows})
        ranges = [
            (None, keys[0]),
            (keys[-1], keys[0]),
            (keys[-1], keys[-1]),
            *[(keys[0], keys[1])] * 2,
        ]
        ranges += [
            tuple(rng.choices(keys[: len(keys) // 2 + 1], k=2)) for _ in range(6)
        ]
        numbered_ranges = [(i, *bounds) for i, bounds in enumerate(ranges)]
        ranges_df = literal_rows(
            spark, numbered_ranges, f"n int, low {value_type}, high {value_type}"
        )
        rows_by_range = [
            [
                row
                for row in non_null_rows
                if low is not None and low <= row[column] <= high
            ]
            for low, high in ranges
        ]

        assert to_multiset(index.rows().collect()) == to_multiset(non_null_rows)
        assert to_multiset(index.between(*ranges[3]).collect()) == to_multiset(
            rows_by_range[3]
        )
        assert to_multiset(index.within(ranges_df).collect()) == to_multiset(
            row
            for row in non_null_rows
            if any(row in matches for matches in rows_by_range)
        )
        lookup_df = ranges_df.selectExpr("n", f"low AS {column}")
        assert to_multiset(index.matching(lookup_df).collect()) == to_multiset(
            row for row in non_null_rows if row[column] in dict(ranges)
        )
        assert values(index.value_counts(lookup_df), "n", "contact_rows") == [
            (i, sum(row[column] == low for row in non_null_rows))
            for i, low, _ in numbered_ranges
        ]
        assert values(
            index.counts(ranges_df), "n", "contact_rows", "distinct_values"
        ) == [
            (i, len(matches), len({row[column] for row in matches}))
            for i, matches in enumerate(rows_by_range)
        ]

    run_concurrently(spark, check_index, INDEXED_COLUMNS)


def test_index_is_regular_table_with_sorted_files(spark, awkward):
    for column in INDEXED_COLUMNS:
        assert spark.table(f"{awkward.name}__by_{column}").columns == [
            *CONTACT_SCHEMA.names,
            "sign",
            "batch",
            "bucket",
        ]
        keys_by_file = [
            pq.ParquetFile(file).read([column])[column].to_pylist()
            for file in list_index_files(awkward, column)
        ]
        assert len(keys_by_file) > 3 and keys_by_file == list(map(sorted, keys_by_file))


def test_find_returns_same_rows_with_and_without_index(rows):
    target = create_target_from_rows(
        rows(*generate_edge_case_tables(seed=3)["stored_contacts"])
    )
    for find_args in (
        ("Mobile_Tel", "0911"),
        ("update_time", date(2023, 1, 1), date(2024, 2, 9)),
        ("update_timestamp", datetime(2024, 3, 10, 2, 30)),
    ):
        full_scan_rows = to_multiset(target.find(*find_args).collect())
        target.create_index(find_args[0])
        assert (
            full_scan_rows
            and to_multiset(target.find(*find_args).collect()) == full_scan_rows
        )
    assert "GreaterThanOrEqual(mobile_tel,0911)" in get_executed_plan(
        target.find("mobile_tel", "0911")
    )
    assert target.find("mobile_tel", None).isEmpty()
    with pytest.raises(ValueError, match="cannot be indexed"):
        target.create_index("name")
    with pytest.raises(TableError, match="no index on email"):
        target.index("email")


@pytest.mark.parametrize("count", [1, 5])
def test_random_point_lookups_read_one_bucket_and_page_each(spark, large, count):
    expected_ids = sorted(random.Random(count).sample(range(LARGE), count))
    lookup_df = literal_rows(
        spark, [(key,) for key in expected_ids], "id long"
    ).selectExpr("md5(string(id)) AS email")
    with measured_reading(spark) as metrics:
        result_df = large.index("email").matching(lookup_df)
        assert 0 < count_scanned_buckets(result_df) <= count
    bucket_bytes = (
        sum(file.stat().st_size for file in list_index_files(large, "email")) / BUCKETS
    )
    assert (
        0 < metrics.bytes < count * bucket_bytes
        and metrics.rows < count * indexes.PAGE_ROWS + 500
    )
    assert values(result_df, "list_id") == expected_ids


def test_lookup_too_large_for_filter_pushdown_still_prunes_buckets(spark, large):
    lookup_df = (
        spark.range(LARGE)
        .selectExpr("md5(string(id)) AS email")
        .filter("email < '04' OR email >= 'fc'")
    )
    result_df = large.index("email").matching(lookup_df)
    assert (
        count_scanned_buckets(result_df) == 2
        and result_df.count() == lookup_df.count() > 10_000
    )


def test_narrow_range_scans_only_overlapping_buckets(spark, large):
    bounds = values(large.index("policy_id").bounds(), "low", "high")
    assert len(bounds) == BUCKETS and all(
        high < low for (_, high), (low, _) in zip(bounds, bounds[1:])
    )
    boundary = bounds[17][0]
    for start, expected_buckets in [(boundary + 7, 1), (boundary - 350, 2)]:
        with measured_reading(spark) as metrics:
            result_df = large.find("policy_id", start, start + 699)
            assert count_scanned_buckets(result_df) == expected_buckets
        assert 100 < metrics.rows < 2 * indexes.PAGE_ROWS + 500
        assert values(result_df, "policy_id") == list(range(start, start + 700, 7))

    start_date = date(2022, 2, 2)
    date_range_df = large.find("update_time", start_date, start_date + timedelta(1))
    assert count_scanned_buckets(date_range_df) <= 2 and date_range_df.count() == 400


def test_multi_range_lookup_prunes_buckets_between_ranges(spark, large):
    ranges_df = literal_rows(
        spark,
        [(0, 70), (35, 140), (7 * LARGE - 7, 2**63 - 1), (900_000, 5)],
        "low long, high long",
    )
    result_df = large.index("policy_id").within(ranges_df)
    assert count_scanned_buckets(result_df) == 2 and values(result_df, "list_id") == [
        *range(21),
        LARGE - 1,
    ]
    with measured_reading(spark) as metrics:
        assert values(large.index("policy_id").counts(ranges_df), "contact_rows") == [
            0,
            1,
            11,
            16,
        ]
    assert metrics.rows < 2 * indexes.PAGE_ROWS + 500


def test_skewed_key_is_spread_across_evenly_sized_buckets(
    spark, configure, monkeypatch
):
    configure({INDEX_FILE_ROWS: 1000})
    monkeypatch.setattr(indexes, "MAX_BUCKETS", 6)
    hot_key_df = generate_contacts(spark, 4000, "0L AS policy_id").withColumn(
        "list_id", lit(0).cast("long")
    )
    target = create_target_from_rows(
        hot_key_df.union(generate_contacts(spark, 8000, "id + 1 AS policy_id"))
    )
    target.create_index("policy_id")
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_index_files(target, "policy_id")
    ]
    assert (
        len(row_counts) == 12
        and max(row_counts) < 1500
        and target.index("policy_id").bounds().count() == 6
    )
    assert target.find("policy_id", 0).count() == 4000


def test_index_shuffle_and_storage_are_smaller_than_raw_text(spark, configure):
    configure({INDEX_FILE_ROWS: 10_000})
    target = create_target_from_rows(
        generate_contacts(
            spark, 40_000, "md5(string(id)) AS email", "sha1(string(id)) AS name"
        )
    )
    with measured_reading(spark) as metrics:
        target.create_index("email")
    text_bytes = 40_000 * (32 + 40)
    assert metrics.shuffled_bytes < 0.75 * text_bytes
    assert (
        sum(file.stat().st_size for file in list_index_files(target, "email"))
        < 0.75 * text_bytes
    )
    assert to_multiset(target.index("email").rows().collect()) == to_multiset(
        target.read().collect()
    )


@pytest.mark.parametrize("searched", [0, 3, 600])
def test_matching_handles_any_number_of_lookup_keys(spark, rows, searched):
    target = create_target_from_rows(
        rows(*(contact(policy_id=policy_id) for policy_id in (2, 2, 599, 600, None)))
    )
    target.create_index("policy_id")
    result_df = target.index("policy_id").matching(
        spark.range(searched).toDF("policy_id")
    )
    assert result_df.schema.names == CONTACT_SCHEMA.names
    assert values(result_df, "policy_id") == [
        policy_id for policy_id in (2, 2, 599) if policy_id < searched
    ]


def test_all_write_types_update_index_without_rewriting_existing_files(target, rows):
    target.append(rows(contact(1, email="a"), contact(2, role_type=2, email="a")))
    target.create_index("email")
    initial_files = list_table_files(target)
    initial_index = target.index("email")
    initial_holder_files = {
        file for file in target.read().inputFiles() if "role_type=1" in file
    }

    target.append(
        rows(contact(3, email="a"), contact(4, email="a"), contact(5, email="a"))
    )
    target.replace(rows(contact(6, role_type=2, email="b")), role_type=2)
    update_exprs = {
        "deleted": F.expr("list_id = 3"),
        "changed": F.expr("list_id = 4"),
        "email": F.expr("if(list_id = 4, 'c', email)"),
    }
    target.update(
        lambda df: df.withColumns(update_exprs), additions=rows(contact(7, email="d"))
    )

    expected = [(1, "a"), (4, "c"), (5, "a"), (6, "b"), (7, "d")]
    for result_df in (
        target.read(),
        target.spark.table(target.name),
        target.find("email", "a", "z"),
    ):
        assert values(result_df, "list_id", "email") == expected
    assert initial_files.items() < list_table_files(target).items()
    assert (
        set()
        < set(values(initial_index.bounds(), "bucket"))
        < set(values(target.index("email").bounds(), "bucket"))
    )
    assert set() < initial_holder_files < set(target.read().inputFiles())
    assert values(initial_index.rows(), "list_id") == [1, 2]

    target.compact()
    assert values(target.find("email", "a", "z"), "list_id", "email") == expected
    assert sum("/indexes/" in directory for directory in target.unused_folders()) == 4
    target.truncate()
    assert target.index("email").rows().isEmpty() and target.indexed_columns() == [
        "email"
    ]


def test_deleting_one_duplicate_row_keeps_other_index_entries(target, rows):
    target.create_index("email")
    duplicate_df = rows(contact(1, email="a"))
    for load_id in "xyz":
        target.append(duplicate_df.withColumn("load_id", lit(load_id)))
    target.update(lambda df: df.withColumn("deleted", F.expr("load_id = 'y'")))
    assert values(target.find("email", "a"), "list_id") == [1, 1]


def test_index_entries_from_failed_write_are_not_visible(target, rows, monkeypatch):
    def fail_publish(*_, **__):
        raise OSError("catalog is down")

    target.append(rows(contact(1, email="a")))
    for write, expected in [
        (lambda: target.create_index("email"), 1),
        (lambda: target.append(target.read()), 2),
    ]:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(BatchTable, "publish", fail_publish)
            write()
        assert target.find("email", "a").count() == 1
        write()
        assert target.index("email").rows().count() == expected


def test_indexes_are_dropped_with_table_and_unrelated_tables_are_protected(
    spark, target, rows
):
    target.append(rows(contact(1, email="a")))
    target.create_indexes(["email", "policy_id"])
    target.add_primary_key()
    target.drop_index("EMAIL")
    target.append(rows(contact(2, email="a")))
    assert target.indexed_columns() == ["policy_id"]
    target.create_index("email")
    assert values(target.find("email", "a"), "list_id") == [1, 2]

    spark.range(1).write.saveAsTable(f"{target.name}__by_address_1")
    with pytest.raises(TableError, match="not created by this library"):
        target.create_index("address_1")
    spark.sql(f"DROP TABLE {target.name}__by_address_1")
    target.drop()
    assert spark.catalog.listTables(pattern=f"{target.name}*") == []
