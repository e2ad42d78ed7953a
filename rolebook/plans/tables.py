"""Pipelines that manage the contact table's lifecycle, primary key and indexes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from rolebook.functions.frames import literal_rows, union_all
from rolebook.jobs import upkeep
from rolebook.jobs.load import LoadJob, rebuild
from rolebook.operators import contacts, keys
from rolebook.plans.scratch import (
    LOAD_TIME,
    create_keyed_target,
    copy_stored_target,
    allocate_scratch_table,
)
from rolebook.schemas import INDEXED_COLUMNS, INSURED_LIST_LOG, POLICY_HOLDER_LOG
from rolebook.session import run_concurrently
from rolebook.sources.files import Extracts, open_source
from rolebook.targets.base import TableError
from rolebook.targets.catalog import ContactTable

_LIFE_CYCLE = (
    "create",
    "append",
    "create",
    "append",
    "truncate",
    "append",
    "drop",
    "drop",
)


def rebuild_target(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Truncate and reload the contact table, try to add the primary key and build the indexes.

    Returns a summary per role. Duplicate keys prevent the primary key from being added, but no rows are dropped and
    the indexes are still built.
    """
    source = open_source(spark, extracts)
    return rebuild(source, copy_stored_target(source), load_time)


def target_lifecycle(
    spark: SparkSession, extracts: Extracts, target_name: str | None = None
) -> DataFrame:
    """Create, append to, truncate and drop a table, and return its row and column counts after each step.

    This is a smoke test that the catalog and its storage behave as the jobs expect. The second create and the second
    drop must fail without side effects.
    """
    stored_df = open_source(spark, extracts).table("stored_contacts")
    scratch_table = allocate_scratch_table(spark, "contacts")
    target = ContactTable(
        spark, target_name or scratch_table.name, scratch_table.location
    )
    if target.exists():
        raise TableError(
            f"table {target.name} exists, and this run would empty and drop it"
        )
    actions = {
        "create": target.create,
        "append": lambda: target.append(stored_df),
        "truncate": target.truncate,
        "drop": target.drop,
    }
    results = []
    for step, action in enumerate(_LIFE_CYCLE, start=1):
        try:
            actions[action]()
            succeeded = True
        except TableError:
            succeeded = False
        shape = (
            (target.read().count(), len(target.read().columns))
            if target.exists()
            else (None, None)
        )
        results.append((step, action, succeeded, *shape))
    return literal_rows(
        spark,
        results,
        "step int, action string, succeeded boolean, row_count bigint, column_count int",
    )


def add_primary_key(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Try to add the primary key to the existing contact table and return the duplicate keys that violate it.

    Duplicates with identical content are harmless; conflicting versions need manual resolution. An empty result means
    the primary key is now enforced.
    """
    return (
        copy_stored_target(open_source(spark, extracts)).add_primary_key().repeated_keys
    )


def create_indexes(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Build all seven indexes on the existing contact table and return row and distinct value counts for each.

    Statistics are read from the stored indexes. Nulls are not indexed. A high ``max_rows_per_value`` indicates skew
    from a placeholder or a group policy, which makes lookups of that value expensive.
    """
    target = copy_stored_target(open_source(spark, extracts))
    target.create_indexes()
    return _compute_index_stats(target)


def apply_feed_to_indexed_target(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Apply the change feed to a table with all seven indexes and return the same statistics as :func:`create_indexes`.

    Indexes are not rebuilt: inserts, updates and deletes are applied incrementally to keep them in sync with the table.
    """
    source = open_source(spark, extracts)
    target = copy_stored_target(source)
    target.create_indexes()
    upkeep.apply_feed(*source.tables("change_feed", "t_address"), target, load_time)
    return _compute_index_stats(target)


def _compute_index_stats(target: ContactTable) -> DataFrame:
    def count_rows_per_value(name: str) -> DataFrame:
        return (
            target.index(name)
            .rows_per_value()
            .selectExpr(f"'{name}' AS column_name", "contact_rows AS count")
        )

    zero_counts_df = literal_rows(
        target.spark,
        [(name, 0) for name in INDEXED_COLUMNS],
        "column_name string, count bigint",
    )
    return (
        union_all(
            [
                zero_counts_df,
                *run_concurrently(target.spark, count_rows_per_value, INDEXED_COLUMNS),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("indexed_rows"),
            expr("count_if(count > 0) AS distinct_values"),
            F.max("count").alias("max_rows_per_value"),
        )
    )


def load_into_indexed_target(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the insured list log into a table with an index on ``email``.

    Returns the number of index matches for each loaded email, before and after the load.
    """
    source = open_source(spark, extracts)
    target = copy_stored_target(source)
    target.create_index("email")
    index_before = target.index("email")
    appended_df = contacts.accepted(
        LoadJob.plan(source, target, [INSURED_LIST_LOG]).run(load_time)
    )

    matches_before_df = index_before.matching(appended_df).withColumn(
        "is_before", lit(True)
    )
    matches_df = union_all(
        [matches_before_df, target.index("email").matching(appended_df)]
    )
    return matches_df.groupBy("email").agg(
        count("is_before").alias("rows_before"),
        count_if(isnull("is_before")).alias("rows_after"),
    )


def load_into_keyed_target(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the policy holder log into a table with an enforced primary key and return insert outcomes per key.

    The table is seeded with one arbitrary stored row per key. Rows with an existing key are rejected, and one row is
    inserted for each new key. Rejected rows are quarantined.
    """
    source = open_source(spark, extracts)
    written_df = LoadJob.plan(
        source, create_keyed_target(source), [POLICY_HOLDER_LOG]
    ).run(load_time)
    return keys.summarize_insert_outcomes(written_df).drop("role_type")
