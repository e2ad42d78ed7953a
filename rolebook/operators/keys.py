"""Detect, diagnose and prevent duplicates of the primary key (role_type, list_id)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    struct,
)

from rolebook.functions.frames import file_row_position, union_all
from rolebook.operators import contacts
from rolebook.operators.skew import skew_join
from rolebook.schemas import CHANNEL_COLUMNS, LOG_TABLES, RECORD_KEY
from rolebook.workspace import materialize

KEY_STORED = "key_already_stored"
KEY_REPEATED = "key_repeated_in_load"

_DETAIL_COLUMNS = ("name", "certi_code", *CHANNEL_COLUMNS)


def repeated_keys(df: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count, number of distinct contents and SCN range."""
    return (
        df.groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct("policy_id", *_DETAIL_COLUMNS)).alias(
                "distinct_contents"
            ),
            F.min("scn").alias("min_scn"),
            F.max("scn").alias("max_scn"),
        )
        .filter("row_count > 1")
    )


def explain_duplicate_keys(validated: DataFrame) -> DataFrame:
    """Return the keys that loading ``validated`` would duplicate, with a breakdown of their source rows.

    Differing details are detected by comparing min and max, so no task has to hold a set of distinct values. Rows
    are first repartitioned by source row, which spreads a hot key across all tasks.
    """
    from_log = col("table_name").isin([table.name for table in LOG_TABLES])
    accepted = contacts.accepted(validated).withColumns(
        {"from_log": from_log, "details": struct(*_DETAIL_COLUMNS)}
    )
    source_row_key = (*RECORD_KEY, "from_log", "row_id")
    per_source_row = (
        accepted.repartition(*source_row_key)
        .groupBy(*source_row_key)
        .agg(
            count("*").alias("copies"),
            F.min("details").alias("low"),
            F.max("details").alias("high"),
        )
    )
    return (
        per_source_row.groupBy(*RECORD_KEY)
        .agg(
            expr("sum(if(from_log, 0, copies)) AS current_rows"),
            expr("sum(if(from_log, copies, 0)) AS log_rows"),
            count("*").alias("source_rows"),
            expr("min(low) != max(high) AS contacts_differ"),
        )
        .filter("current_rows + log_rows > 1")
    )


def reject_key_conflicts(
    incoming: DataFrame,
    find_stored_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Reject validated rows whose key is already stored, and all but one of the rows that share a new key.

    ``find_stored_keys`` receives the incoming keys and returns those already stored, so it can skip all other keys.
    """
    rows = materialize(incoming, "offered_rows").withColumn(
        "_position", file_row_position()
    )
    keys = contacts.accepted(rows).select(*RECORD_KEY, "_position")
    if find_stored_keys is not None:
        keys = union_all([keys, find_stored_keys(keys.select(*RECORD_KEY))])
    key_status = keys.groupBy(*RECORD_KEY).agg(
        expr("bool_or(_position IS NULL) AS _taken"), F.min("_position").alias("_first")
    )
    flagged = skew_join(rows, key_status, RECORD_KEY, "left")
    flagged = contacts.reject_where(flagged, col("_taken"), KEY_STORED)
    return contacts.reject_where(
        flagged, expr("_position != _first"), KEY_REPEATED
    ).select(*incoming.columns)


def summarize_insert_outcomes(written: DataFrame) -> DataFrame:
    """Count, per incoming key, the rows inserted and the rows rejected by the primary key constraint."""
    attempted = written.filter(
        col("reason").isNull() | col("reason").isin(KEY_STORED, KEY_REPEATED)
    )
    return attempted.groupBy(*RECORD_KEY).agg(
        bool_or(col("reason").eqNullSafe(KEY_STORED)).alias("already_stored"),
        count("*").alias("rows_offered"),
        count_if(isnull("reason")).alias("rows_inserted"),
        count("reason").alias("rows_refused"),
    )
