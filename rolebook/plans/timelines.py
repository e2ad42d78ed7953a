"""Pipelines that reconstruct record history from the change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rolebook.operators import history
from rolebook.schemas import (
    CONTRACT_BENE_LOG,
    CURRENT_TABLES,
    LOG_TABLES,
    POLICY_HOLDER_LOG,
    PartyTable,
)
from rolebook.sources.base import Source
from rolebook.sources.files import Extracts, open_source
from rolebook.workspace import save, new_scratch_path

AUDIT_DAYS = tuple(date(year, 12, 31) for year in range(2021, 2025))


def _read_versions(
    source: Source, log_tables: Sequence[PartyTable] = LOG_TABLES
) -> DataFrame:
    return history.get_committed_versions(
        source.parties(log_tables), source.table("t_policy_change")
    )


def contact_history(
    spark: SparkSession, extracts: Extracts, history_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each record's contact details.

    Versions are ordered by update time, and those that change no contact field extend the previous validity period.
    Each period ends where the next begins, and the last is open-ended.
    """
    periods_df = history.build_validity_periods(
        _read_versions(open_source(spark, extracts))
    )
    return save(periods_df, history_dir or new_scratch_path(spark, "contact_history"))


def contacts_as_of(
    spark: SparkSession, extracts: Extracts, days: Sequence[date] = AUDIT_DAYS
) -> DataFrame:
    """Return a point-in-time snapshot of each record's logged details as of the end of each date in ``days``."""
    return history.get_states_as_of(_read_versions(open_source(spark, extracts)), days)


def contact_field_changes(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the contact fields modified by each policy change, with their old and new values.

    Versions are compared in log order. A record's first version has no predecessor and produces no changes.
    """
    return history.get_field_changes(_read_versions(open_source(spark, extracts)))


def log_current_drift(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find records that were updated or deleted without a corresponding log entry.

    The raw fields of a record's last logged version are compared with those of its latest row in the current table.
    """
    source = open_source(spark, extracts)
    return history.detect_drift(_read_versions(source), source.parties(CURRENT_TABLES))


def holder_edit_before_bene_change(
    spark: SparkSession, extracts: Extracts, within_days: int = 30
) -> DataFrame:
    """Match each beneficiary change to the latest holder edit in the preceding ``within_days`` days.

    A match can indicate a policy takeover. The holder columns are null if there is no match. ``same_change``
    indicates whether both belong to the same policy change.
    """
    versions_df = _read_versions(
        open_source(spark, extracts), [POLICY_HOLDER_LOG, CONTRACT_BENE_LOG]
    )
    return history.find_holder_edits_before_beneficiary_changes(
        versions_df, within_days
    )
