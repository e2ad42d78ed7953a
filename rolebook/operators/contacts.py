"""Transform raw party records into contact table rows: filtering, cleaning and length validation.

A *validated row* has the fifteen contact columns, lineage columns (``table_name``, ``range_key``) and a ``reason``.
The reason is null for an accepted row; otherwise it explains why the row is quarantined.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rolebook.functions.frames import union_all
from rolebook.functions.text import lower_trimmed, trim_to_null
from rolebook.schemas import (
    BENEFICIARY,
    BYTE_LIMITS,
    EFFECTIVE,
    IN_FORCE,
    LAST_COMMIT,
    MISSING_ID,
    PartyTable,
)

TOO_LONG = "too_long"
LINEAGE_COLUMNS = ("table_name", "range_key")


def union_party_tables(dfs_by_table: Mapping[PartyTable, DataFrame]) -> DataFrame:
    """Union several party tables, tagging each row with its table, role and range key."""
    return union_all(
        df.selectExpr(
            "*",
            f"'{table.name}' AS table_name",
            f"{table.role_type} AS role_type",
            f"{table.is_log} AS is_log",
            f"{table.key} AS range_key",
        )
        for table, df in dfs_by_table.items()
    )


def in_force(policies: DataFrame) -> DataFrame:
    """Return the ids of in-force policies, without deduplicating."""
    return policies.filter(col("liability_state") == IN_FORCE).select("policy_id")


def get_effective_change_ids(changes: DataFrame) -> DataFrame:
    """Return the ids of effective policy changes, without deduplicating."""
    return changes.filter(col("policy_chg_status") == EFFECTIVE).select("policy_chg_id")


def filter_committed(logs: DataFrame) -> DataFrame:
    """Keep log rows that have a ``log_id`` and are the last committed image of their record within a change."""
    return logs.filter(f"log_id IS NOT NULL AND last_cmt_flg = '{LAST_COMMIT}'")


def join_policies_in_force(parties: DataFrame, policies: DataFrame) -> DataFrame:
    """Select the current records to load by joining to in-force policies. Duplicate policies fan out their records."""
    return parties.filter("list_id IS NOT NULL").join(in_force(policies), "policy_id")


def join_effective_changes(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Select the log rows to load by joining to effective changes. Duplicate changes fan out their rows."""
    return filter_committed(logs).join(
        get_effective_change_ids(changes), "policy_chg_id"
    )


def with_address(parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``address_1``, which is null for unknown addresses. Duplicate addresses fan out their records.

    In this join and the two above, both sides come directly from a shuffle, so adaptive query execution can split
    skewed partitions (a group policy, a company address or the null address) across many tasks.
    """
    return parties.join(addresses, "address_id", "left")


def address_texts(addresses: DataFrame) -> DataFrame:
    """Deduplicate addresses to one cleaned text per id, keeping the lexicographic maximum."""
    keyed_addresses = addresses.filter("address_id IS NOT NULL")
    return keyed_addresses.groupBy("address_id").agg(
        F.max(trim_to_null("address_1")).alias("address_1")
    )


def contact_email() -> Column:
    """Return the normalized email. It is null for beneficiaries: they are never asked for one, so it is unreliable."""
    return when(col("role_type") != BENEFICIARY, lower_trimmed("email"))


def wall_clock(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def length_violation_reason(byte_limits: Mapping[str, int]) -> Column:
    """Return a rejection reason listing every column over its byte limit, or null if there are none."""
    violations = ", ".join(
        f"if(octet_length({name}) > {limit}, '{name}', NULL)"
        for name, limit in byte_limits.items()
    )
    return expr(f"'{TOO_LONG}: ' || nullif(concat_ws(', ', {violations}), '')")


def clean_and_validate(
    parties: DataFrame,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean tagged party records that include ``address_1``, and validate them against the byte limits.

    ``commit_scn`` falls back to ``scn`` if the input has no such column. The columns in ``keep`` are passed through.
    """
    commit_scn_column = "commit_scn" if "commit_scn" in parties.columns else "scn"
    load_timestamp = wall_clock(load_time)
    cleaned = parties.select(
        "role_type",
        expr(f"coalesce(list_id, {MISSING_ID}) AS list_id"),
        "policy_id",
        "name",
        "certi_code",
        "mobile_tel",
        contact_email().alias("email"),
        expr("CAST(update_time AS date) AS update_time"),
        "address_id",
        trim_to_null("address_1").alias("address_1"),
        load_timestamp.alias("insert_timestamp"),
        load_timestamp.alias("update_timestamp"),
        expr("coalesce(scn, 0) AS scn"),
        expr(f"coalesce({commit_scn_column}, 0) AS commit_scn"),
        "row_id",
        *LINEAGE_COLUMNS,
        *keep,
    )
    return cleaned.withColumn("reason", length_violation_reason(byte_limits))


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on the rows that match ``condition`` and are not already rejected."""
    existing_reason = col("reason") if "reason" in df.columns else lit(None)
    return df.withColumn("reason", coalesce(existing_reason, when(condition, reason)))


def accepted(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NOT NULL")
