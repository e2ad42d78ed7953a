"""Deduplicate, upsert and reconcile record versions in the contact table.

The version to keep for a key is selected with ``max`` over a struct, which is partially aggregated before the shuffle.
A hot key with millions of versions therefore costs no more than millions of distinct keys. Nulls rank lowest.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when

from rolebook.functions.frames import union_all
from rolebook.operators import contacts, pruning
from rolebook.operators.skew import semi_join, salted_join, skew_join
from rolebook.schemas import (
    CHANNEL_COLUMNS,
    CONTACT_COLUMNS,
    IN_FORCE,
    MISSING_ID,
    RECORD_KEY,
    TRACED_SCHEMA,
)

LOST_RECORD_ID = "lost_record_id"
SUPERSEDED = "superseded"


def _ranking_columns(*leading: str) -> list[str]:
    """Return the columns that rank versions: ``leading``, then the other non-key ones in table order as tiebreakers."""
    return [
        *leading,
        *(name for name in CONTACT_COLUMNS if name not in (*RECORD_KEY, *leading)),
    ]


def has_lost_id() -> Column:
    return col("list_id") == MISSING_ID


def reject_lost_ids(df: DataFrame) -> DataFrame:
    """Reject rows with a missing record id. They belong to different records, so they cannot be merged by key."""
    return contacts.reject_where(df, has_lost_id(), LOST_RECORD_ID)


def find_duplicate_keys(stored: DataFrame) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return stored.groupBy(*RECORD_KEY).count().filter("count > 1").select(*RECORD_KEY)


def newest_versions(stored: DataFrame) -> DataFrame:
    """Return the ``newest_position`` of each duplicated record, with the number of other rows as ``rows_dropped``.

    ``stored`` must have a unique ``position`` column, which breaks ties between identical rows.
    """
    return (
        stored.filter(~has_lost_id())
        .groupBy(*RECORD_KEY)
        .agg(
            F.max(struct(*_ranking_columns("scn", "update_timestamp"), "position"))[
                "position"
            ].alias("newest_position"),
            (count("*") - 1).alias("rows_dropped"),
        )
        .filter("rows_dropped > 0")
    )


def reject_superseded(stored: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Reject rows that have no record id or are superseded by a version from :func:`newest_versions`."""
    with_latest = reject_lost_ids(
        skew_join(stored, latest_versions, RECORD_KEY, "left")
    )
    flagged = contacts.reject_where(
        with_latest, expr("position != newest_position"), SUPERSEDED
    )
    return flagged.selectExpr(
        *TRACED_SCHEMA.names, "coalesce(rows_dropped, 0) AS rows_dropped"
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``stored``, keeping each record's highest-SCN version and preferring stored on ties.

    ``action`` is ``inserted``, ``updated`` or ``unchanged``. An updated record keeps its original insert timestamp,
    and an unchanged record keeps the ``position`` of its stored row.
    """
    candidates = union_all(
        [
            stored.withColumn("is_stored", lit(True)),
            incoming.withColumn("is_stored", lit(False)),
        ]
    )
    merged = candidates.groupBy(*RECORD_KEY).agg(
        F.max(
            struct(
                *_ranking_columns("scn", "is_stored"),
                "load_id",
                *contacts.LINEAGE_COLUMNS,
                "position",
            )
        ).alias("winner"),
        bool_or("is_stored").alias("was_stored"),
        expr("min(if(is_stored, insert_timestamp, NULL)) AS first_inserted"),
    )
    latest = merged.selectExpr(
        *RECORD_KEY,
        "winner.*",
        "first_inserted",
        "CASE WHEN winner.is_stored THEN 'unchanged' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action",
    )
    insert_timestamp = expr("if(action = 'updated', first_inserted, insert_timestamp)")
    return latest.withColumn("insert_timestamp", insert_timestamp).drop(
        "is_stored", "first_inserted"
    )


def filter_newer_than_stored(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the changes (one per record) whose SCN is higher than that of every stored row for the record."""
    matching_stored = semi_join(stored.select(*RECORD_KEY, "scn"), changes, RECORD_KEY)
    max_stored_scns = matching_stored.groupBy(*RECORD_KEY).agg(
        F.max("scn").alias("stored_scn")
    )
    joined = changes.join(max_stored_scns, list(RECORD_KEY), "left")
    return joined.filter("stored_scn IS NULL OR stored_scn < scn").drop("stored_scn")


def join_address_texts(
    stored: DataFrame, address_texts: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Inner-join ``stored``, which must have a ``position`` column, to ``address_texts`` and apply the new text.

    ``changed`` flags the rows whose text changed, and ``old_address_1`` holds their previous value. A pushdown filter
    skips id ranges absent from ``address_texts``, and address ids in ``hot_keys`` are salted to spread them over tasks.
    """
    pruned = stored.filter(
        pruning.build_pushdown_filter(
            pruning.to_point_spans(address_texts, "address_id"), "address_id"
        )
    )
    new_texts = address_texts.selectExpr("address_id", "address_1 AS fresh")
    joined = salted_join(pruned, new_texts, "address_id", "position", hot=hot_keys)
    return set_address(joined, col("fresh"), lit(True)).drop("fresh")


def set_address(stored: DataFrame, new_address: Column, condition: Column) -> DataFrame:
    """Set ``address_1`` where ``condition`` holds, recording actual changes in ``changed`` and ``old_address_1``."""
    flagged = stored.withColumn(
        "changed", condition & ~new_address.eqNullSafe(col("address_1"))
    )
    return flagged.withColumns(
        {
            "old_address_1": expr("if(changed, address_1, NULL)"),
            "address_1": when(col("changed"), new_address).otherwise(col("address_1")),
        }
    )


def reject_lapsed(stored: DataFrame, policies: DataFrame) -> DataFrame:
    """Set a rejection reason on every row whose policy is missing or not in force."""
    policy_states = policies.groupBy("policy_id").agg(
        expr(f"bool_or(liability_state <=> {IN_FORCE}) AS in_force")
    )
    reason = expr("""CASE WHEN policy_id IS NULL THEN 'no_policy_id'
                WHEN in_force IS NULL THEN 'policy_missing'
                WHEN NOT in_force THEN 'not_in_force' END""")
    return (
        skew_join(stored, policy_states, ["policy_id"], "left")
        .withColumn("reason", reason)
        .select(*stored.columns)
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare ``stored`` with ``expected`` and return a status for each record. Dates and SCNs are ignored."""
    compared_columns = (
        *RECORD_KEY,
        "policy_id",
        "name",
        "certi_code",
        "address_id",
        *CHANNEL_COLUMNS,
    )
    combined = expected.selectExpr(*compared_columns, "true AS is_fresh").union(
        stored.selectExpr(*compared_columns, "false AS is_fresh")
    )
    per_content = combined.groupBy(*compared_columns).agg(
        expr("count_if(is_fresh) AS fresh_rows"),
        expr("count_if(NOT is_fresh) AS stored_rows"),
    )
    per_record = per_content.groupBy(*RECORD_KEY).agg(
        expr("bool_and(fresh_rows > 0 AND stored_rows > 0) AS all_shared"),
        F.sum("fresh_rows").alias("fresh_rows"),
        F.sum("stored_rows").alias("stored_rows"),
    )
    return per_record.selectExpr(
        *RECORD_KEY,
        """CASE WHEN stored_rows = 0 THEN 'missing'
                WHEN fresh_rows = 0 THEN 'surplus'
                WHEN all_shared THEN 'same'
                ELSE 'different' END AS status""",
        "fresh_rows",
        "stored_rows",
    )
