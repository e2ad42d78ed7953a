"""Maintenance jobs that update an existing contact table without a full rebuild.

Each job commits its changes atomically, so a failed job leaves the table unchanged. All jobs are idempotent: a rerun
on the same input changes nothing, and only a role reload rewrites its rows.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from rolebook.functions.frames import union_all
from rolebook.operators import contacts, feed, merging
from rolebook.operators.skew import semi_join, salted_join, skew_join
from rolebook.schemas import (
    BYTE_LIMITS,
    CONTACT_COLUMNS,
    LOG_TABLES,
    PARTY_TABLES,
    RECORD_KEY,
    ROLE_NAMES,
)
from rolebook.sources.base import Source
from rolebook.targets.base import TableError
from rolebook.targets.catalog import ContactTable
from rolebook.workspace import materialize


def get_high_water_marks(target: ContactTable) -> dict[int, int]:
    """Return the maximum stored system change number (SCN) for each role, or 0 if there is none.

    The marks are read from the table itself, so they advance exactly when rows are committed.
    """
    scn_df = (
        target.read()
        .filter(col("role_type").isin(*ROLE_NAMES))
        .groupBy("role_type")
        .agg(F.max("scn"))
    )
    max_scn_by_role = dict(scn_df.collect())
    return {role: max_scn_by_role.get(role) or 0 for role in ROLE_NAMES}


def load_increment(
    source: Source,
    target: ContactTable,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> DataFrame:
    """Append and return the loadable rows whose SCN is above their role's high-water mark."""
    # A null SCN counts as 0. The null check is explicit so that the predicate is pushed down to the source scan.
    is_new = " OR ".join(
        f"role_type = {role} AND (scn > {mark} OR scn IS NULL AND 0 > {mark})"
        for role, mark in get_high_water_marks(target).items()
    )
    validated_df = contacts.clean_and_validate(
        source.loadable().filter(is_new), load_time, byte_limits
    )
    return contacts.accepted(
        target.append(validated_df, quarantine_once=True)
    ).selectExpr(*CONTACT_COLUMNS)


def reload_role(
    source: Source,
    target: ContactTable,
    role_type: int,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> None:
    """Overwrite one role's rows from its current table and change log. Other roles' files are not rewritten."""
    tables = [table for table in PARTY_TABLES if table.role_type == role_type]
    if not tables:
        raise ValueError(
            f"{role_type} is not a role; choose from {', '.join(map(str, ROLE_NAMES))}"
        )
    target.replace(
        contacts.clean_and_validate(source.loadable(tables), load_time, byte_limits),
        role_type,
    )


def deduplicate(target: ContactTable) -> DataFrame:
    """Keep the latest row for each record key and quarantine the rest. Return the retained rows.

    The table is rewritten only if there are rows to remove.
    """
    stored_df = target.traced()
    latest_df = materialize(merging.newest_versions(stored_df), "newest_versions")
    if latest_df.isEmpty() and stored_df.filter(merging.has_lost_id()).isEmpty():
        return stored_df.selectExpr(*CONTACT_COLUMNS, "0L AS rows_dropped")
    written_df = target.replace(merging.reject_superseded(stored_df, latest_df))
    if not merging.find_duplicate_keys(target.read()).isEmpty():
        raise TableError(
            f"table {target.name} still has repeated keys; was it written to meanwhile?"
        )
    return contacts.accepted(written_df).selectExpr(*CONTACT_COLUMNS, "rows_dropped")


def merge_logs(
    source: Source,
    target: ContactTable,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> DataFrame:
    """Upsert the three change logs, leaving one row per record key. Return those rows with their ``action``.

    Versions are compared only for keys that appear in the logs or are duplicated in the table.
    """
    validated_df = contacts.clean_and_validate(
        source.loadable(LOG_TABLES), load_time, byte_limits
    )
    incoming_df = materialize(merging.reject_lost_ids(validated_df), "log_rows")
    updates_df = contacts.accepted(incoming_df)
    existing_df = target.traced().filter(~merging.has_lost_id())
    keys_df = updates_df.select(*RECORD_KEY)
    if not target.has_primary_key():
        keys_df = keys_df.union(merging.find_duplicate_keys(existing_df))
    latest_df = materialize(
        merging.upsert(semi_join(existing_df, keys_df, RECORD_KEY), updates_df),
        "merged_records",
    )

    def mark_superseded(stored_df: DataFrame) -> DataFrame:
        retained_df = latest_df.selectExpr(*RECORD_KEY, "action", "position AS kept")
        joined_df = skew_join(
            _mark_for_quarantine(merging.reject_lost_ids(stored_df)),
            retained_df,
            RECORD_KEY,
            "left",
        )
        is_superseded = expr("action IS NOT NULL AND NOT position <=> kept")
        return joined_df.withColumn("deleted", is_superseded).drop("action", "kept")

    new_versions_df = latest_df.filter("action != 'unchanged'").drop(
        "action", "position"
    )
    target.update(
        mark_superseded,
        union_all([new_versions_df, contacts.filter_rejected(incoming_df)]),
    )
    merged_df = skew_join(
        target.read(), latest_df.select(*RECORD_KEY, "action"), RECORD_KEY, "left"
    )
    return merged_df.selectExpr(
        *CONTACT_COLUMNS, "coalesce(action, 'unchanged') AS action"
    )


def apply_feed(
    events_df: DataFrame,
    addresses_df: DataFrame,
    target: ContactTable,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> None:
    """Apply the latest valid event for each record, unless the table already has that version or a newer one.

    Invalid party events are quarantined with their event ID as the range key.
    """
    party_events_df = (
        feed.party_events(events_df)
        .drop("address_1")
        .withColumn("range_key", col("event_id"))
    )
    joined_df = skew_join(
        party_events_df, contacts.address_texts(addresses_df), ["address_id"], "left"
    )
    cleaned_df = contacts.clean_and_validate(
        joined_df, load_time, byte_limits, keep=("event_id", "op_type", "status")
    )
    # Deletes write no text, so length limits do not apply to them.
    reason = when(col("status") != feed.ACCEPTED, col("status")).when(
        col("op_type") != feed.DELETE, col("reason")
    )
    validated_df = cleaned_df.withColumn("reason", reason).drop("status")

    # Give each invalid event its own group, so one aggregation returns both these and each record's latest event.
    keyed_df = validated_df.withColumn(
        "unusable_event", expr("nvl2(reason, event_id, NULL)")
    )
    latest_df = feed.last_events(
        keyed_df, (*RECORD_KEY, "unusable_event"), validated_df.columns
    ).drop("unusable_event")
    latest_df = materialize(latest_df, "last_events")
    cdc_df = materialize(
        merging.filter_newer_than_stored(contacts.accepted(latest_df), target.read()),
        "applied_events",
    )

    def mark_superseded(stored_df: DataFrame) -> DataFrame:
        return stored_df.join(cdc_df, list(RECORD_KEY), "left_semi").withColumn(
            "deleted", lit(True)
        )

    inserts_df = union_all(
        [
            cdc_df.filter(col("op_type") != feed.DELETE),
            contacts.filter_rejected(latest_df),
        ]
    )
    target.update(mark_superseded, inserts_df.drop("event_id", "op_type"))


def refresh_addresses(
    addresses_df: DataFrame,
    target: ContactTable,
    run_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> DataFrame:
    """Update the table with the source's current address texts and return the changed rows.

    Addresses missing from the source have their text cleared. Addresses that exceed the byte limit keep their old
    text and are listed in the ``refused_addresses`` report.
    """
    lookup = materialize(
        contacts.address_texts(addresses_df).withColumnRenamed("address_1", "text"),
        "address_texts",
    )
    is_too_long = zeroifnull(octet_length("text")) > byte_limits["address_1"]
    target.save_report("refused_addresses", lookup.filter(is_too_long))

    def update_addresses(stored_df: DataFrame) -> DataFrame:
        joined_df = salted_join(
            stored_df.filter("address_id IS NOT NULL"),
            lookup,
            "address_id",
            "position",
            "left",
        )
        updated_df = merging.set_address(joined_df, col("text"), ~is_too_long).drop(
            "text"
        )
        updated_at = when(col("changed"), contacts.wall_clock(run_time)).otherwise(
            col("update_timestamp")
        )
        return updated_df.withColumn("update_timestamp", updated_at)

    changed_df = target.update(update_addresses).filter("changed")
    return changed_df.selectExpr(
        *RECORD_KEY,
        "address_id",
        "old_address_1",
        "address_1 AS new_address_1",
        "update_timestamp",
    )


def purge_lapsed_policies(policies_df: DataFrame, target: ContactTable) -> DataFrame:
    """Quarantine the rows of policies that are not in force. Return counts per role and outcome."""
    purged_df = target.update(
        lambda stored_df: _mark_for_quarantine(
            merging.reject_lapsed(stored_df, policies_df)
        )
    )
    grouped = union_all([purged_df, target.read()]).groupBy(
        "role_type", expr("coalesce(reason, 'kept') AS outcome")
    )
    return grouped.agg(
        count("*").alias("contact_rows"), count_distinct("policy_id").alias("policies")
    )


def _mark_for_quarantine(df: DataFrame) -> DataFrame:
    """Flag stored rows that have a rejection reason as changed, so that an update quarantines them."""
    return df.withColumn("changed", isnotnull("reason"))
