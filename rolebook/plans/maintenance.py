"""Plans that update a copy of the existing contact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rolebook.jobs import upkeep
from rolebook.operators import contacts, merging
from rolebook.plans.scratch import LOAD_TIME, copy_stored_target
from rolebook.schemas import BENEFICIARY, CURRENT_TABLES
from rolebook.sources.files import Extracts, open_source


def incremental_load(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append the source rows that changed since the last load, and return them.

    The watermark is the SCN rather than the update time, so backdated updates are captured too. Existing rows are
    never overwritten.
    """
    source = open_source(spark, extracts)
    return upkeep.load_increment(source, copy_stored_target(source), load_time)


def dedupe_stored_contacts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Deduplicate the table to the latest row per record, and return those rows with the count of duplicates dropped.

    The latest row has the highest SCN, with ties broken by write time. Rows with a missing record ID are also
    removed. The primary key can be added afterwards.
    """
    return upkeep.deduplicate(copy_stored_target(open_source(spark, extracts)))


def upsert_log_changes(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the three log tables into the contact table by record key, and return its rows with their merge action.

    The version with the highest SCN is kept, and ties keep the existing row. Each record is marked "inserted",
    "updated" or "unchanged".
    """
    source = open_source(spark, extracts)
    return upkeep.merge_logs(source, copy_stored_target(source), load_time)


def apply_change_feed(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the table, and return it.

    Only a record's latest valid event is applied, and only if it is newer than all of the record's existing rows. This
    makes late, duplicate and replayed events safe to process.
    """
    source = open_source(spark, extracts)
    target = copy_stored_target(source)
    upkeep.apply_feed(*source.tables("change_feed", "t_address"), target, load_time)
    return target.read()


def refresh_addresses(
    spark: SparkSession, extracts: Extracts, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Refresh the table's addresses from the source, and return the changed rows with their old and new values."""
    source = open_source(spark, extracts)
    return upkeep.refresh_addresses(
        source.table("t_address"), copy_stored_target(source), run_time
    )


def purge_lapsed_contacts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Delete the contacts of policies that are not in force, and return counts per role and outcome.

    A row is kept if any source row shows its policy in force. Rows with a null or unknown policy ID are also deleted.
    """
    source = open_source(spark, extracts)
    return upkeep.purge_lapsed_policies(
        source.table("t_contract_master"), copy_stored_target(source)
    )


def reload_one_role(
    spark: SparkSession,
    extracts: Extracts,
    role_type: int = BENEFICIARY,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Overwrite one role's rows with a full reload, and return the whole table."""
    source = open_source(spark, extracts)
    target = copy_stored_target(source)
    upkeep.reload_role(source, target, role_type, load_time)
    return target.read()


def reconcile_stored_contacts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Reconcile the existing contact table, record by record, against a fresh load of the current party tables.

    A record's status is "missing" (source only), "surplus" (target only), "same" or "different".
    """
    source = open_source(spark, extracts)
    expected = contacts.accepted(
        contacts.clean_and_validate(source.loadable(CURRENT_TABLES), LOAD_TIME)
    )
    return merging.reconcile(expected, source.table("stored_contacts"))
