"""Reconstruct record history from the change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from rolebook.operators import contacts
from rolebook.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    sum_before,
)
from rolebook.operators.skew import semi_join
from rolebook.schemas import BENEFICIARY, HOLDER, RECORD_KEY

TRACKED_FIELDS = ("name", "certi_code", "mobile_tel", "email", "address_id")

_LOG_ORDER = ("log_id", "row_id")
_TIME_ORDER = ("update_time", *_LOG_ORDER)


def get_committed_versions(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the committed log rows of effective changes. Each row is an actual version of its record."""
    return semi_join(
        contacts.filter_committed(logs),
        contacts.get_effective_change_ids(changes),
        ["policy_chg_id"],
    )


def _clean_versions(versions: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    return versions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    ).withColumn("email", contacts.contact_email())


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a record's tracked fields were unchanged."""
    details = struct(*TRACKED_FIELDS).alias("details")
    states = (
        _clean_versions(versions, ["list_id", "update_time"])
        .select(*RECORD_KEY, *_TIME_ORDER, details)
        .distinct()
    )
    record_groups = OrderedGroups(states, RECORD_KEY, _TIME_ORDER)
    period_starts = (
        record_groups.scan(states, before=previous_non_null(col("details")))
        .filter("NOT details <=> before")
        .drop("before")
    )
    periods = record_groups.scan(
        period_starts,
        earlier=sum_before(lit(1)),
        valid_to=next_non_null(col("update_time")),
    )
    return periods.selectExpr(
        *RECORD_KEY,
        "int(earlier + 1) AS period_no",
        "details.*",
        "update_time AS valid_from",
        "valid_to",
    )


def get_states_as_of(versions: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each record's latest version as of the end of each date in ``as_of_dates``, using a single aggregation."""
    state = struct(*_TIME_ORDER, "policy_id", *TRACKED_FIELDS)
    update_date = col("update_time").cast("date")
    snapshots = (
        struct(
            lit(as_of).alias("as_of"),
            F.max(when(update_date <= as_of, state)).alias("state"),
        )
        for as_of in set(as_of_dates)
    )
    per_record = (
        _clean_versions(versions, ["list_id", "update_time"])
        .groupBy(*RECORD_KEY)
        .agg(array(*snapshots).alias("all"))
    )
    output_columns = ("log_id", "policy_id", *TRACKED_FIELDS, "update_time")
    return (
        per_record.selectExpr(*RECORD_KEY, "inline(all)")
        .filter("state IS NOT NULL")
        .selectExpr("as_of", *RECORD_KEY, *(f"state.{name}" for name in output_columns))
    )


def get_field_changes(versions: DataFrame) -> DataFrame:
    """Return one row per version and tracked field that changed from the record's previous version."""
    details = struct(*TRACKED_FIELDS).alias("details")
    states = (
        _clean_versions(versions, ["list_id"])
        .select(*RECORD_KEY, *_LOG_ORDER, "policy_chg_id", details)
        .distinct()
    )
    with_previous = OrderedGroups(states, RECORD_KEY, _LOG_ORDER).scan(
        states, before=previous_non_null(col("details"))
    )
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string(details.{name})"
        for name in TRACKED_FIELDS
    )
    return (
        with_previous.filter("details != before")
        .selectExpr(
            "*",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .select(
            "role_type",
            "row_id",
            "field",
            "list_id",
            "log_id",
            "policy_chg_id",
            "old_value",
            "new_value",
        )
    )


def detect_drift(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Find logged records whose current row is missing or differs from their latest logged version."""
    latest_logged = (
        versions.filter("list_id IS NOT NULL")
        .groupBy(*RECORD_KEY)
        .agg(F.max(struct(*_LOG_ORDER, *TRACKED_FIELDS)).alias("logged"))
    )
    latest_current = current.groupBy(*RECORD_KEY).agg(
        F.max(struct("scn", "row_id", *TRACKED_FIELDS)).alias("present")
    )
    diff_exprs = ", ".join(
        f"if(present IS NULL OR present.{name} <=> logged.{name}, NULL, '{name}')"
        for name in sorted(TRACKED_FIELDS)
    )
    return (
        latest_logged.join(latest_current, list(RECORD_KEY), "left")
        .selectExpr(
            *RECORD_KEY,
            "logged.log_id",
            "if(present IS NULL, 'deleted', 'differs') AS status",
            f"array_compact(array({diff_exprs})) AS differing_fields",
        )
        .filter("status = 'deleted' OR size(differing_fields) > 0")
    )


def find_holder_edits_before_beneficiary_changes(
    versions: DataFrame, within_days: int
) -> DataFrame:
    """As-of join each beneficiary version to its policy's latest holder version at most ``within_days`` earlier.

    Both roles are sorted into a single timeline per policy to avoid a range join.
    """
    # Holders sort before beneficiaries, so a holder edit with the same timestamp counts as preceding.
    order_columns = ("update_time", "role_type", *_LOG_ORDER)
    events = (
        versions.filter(
            f"role_type IN ({HOLDER}, {BENEFICIARY}) AND policy_id IS NOT NULL AND update_time IS NOT NULL"
        )
        .select("policy_id", *order_columns, "policy_chg_id", "mobile_tel")
        .distinct()
    )
    holder_edit = when(
        col("role_type") == HOLDER,
        struct("row_id", "update_time", "mobile_tel", "policy_chg_id"),
    )
    timeline = OrderedGroups(events, ["policy_id"], order_columns).scan(
        events, holder=previous_non_null(holder_edit)
    )
    recent_holder_edit = expr(
        f"if(holder.update_time >= update_time - INTERVAL {24 * within_days} HOURS, holder, NULL)"
    )
    return (
        timeline.filter(col("role_type") == BENEFICIARY)
        .withColumn("holder", recent_holder_edit)
        .selectExpr(
            "row_id AS bene_row_id",
            "policy_id",
            "update_time AS bene_time",
            "holder.row_id AS holder_row_id",
            "holder.update_time AS holder_time",
            "holder.mobile_tel AS holder_mobile_tel",
            "holder.policy_chg_id = policy_chg_id AS same_change",
        )
    )
