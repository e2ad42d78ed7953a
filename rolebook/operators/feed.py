"""Process the CDC feed: inserts, updates and deletes that may arrive late, duplicated or out of order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, struct, when, zeroifnull

from rolebook.functions.text import trim_to_null
from rolebook.operators.contacts import wall_clock
from rolebook.schemas import BYTE_LIMITS, CURRENT_TABLES, RECORD_KEY

INSERT, UPDATE, DELETE = OPERATIONS = ("INSERT", "UPDATE", "DELETE")
ADDRESS_TABLE = "t_address"

# The order in which events were committed at the source.
COMMIT_ORDER = ("commit_scn", "scn", "event_id")

ACCEPTED = "accepted"


def with_status(events: DataFrame) -> DataFrame:
    """Add each event's ``record_id`` and validation ``status``, which is "accepted" or the rejection reason."""
    known_tables = [ADDRESS_TABLE, *(table.name for table in CURRENT_TABLES)]
    record_id = expr(f"if(table_name = '{ADDRESS_TABLE}', address_id, list_id)")
    status = (
        when(~col("table_name").isin(known_tables), "unknown_table")
        .when(~col("op_type").isin(*OPERATIONS), "unknown_op")
        .when(record_id.isNull(), "no_key")
        .otherwise(ACCEPTED)
    )
    return events.withColumns({"record_id": record_id, "status": status})


def party_events(events: DataFrame) -> DataFrame:
    """Return the events of the three party tables, with ``role_type`` and ``status`` added."""
    role_cases = " ".join(
        f"WHEN '{table.name}' THEN {table.role_type}" for table in CURRENT_TABLES
    )
    party_table_events = events.filter(
        col("table_name").isin([table.name for table in CURRENT_TABLES])
    )
    return with_status(party_table_events).withColumn(
        "role_type", expr(f"CASE table_name {role_cases} END")
    )


def filter_accepted(events: DataFrame) -> DataFrame:
    return events.filter(col("status") == ACCEPTED)


def get_address_events(
    events: DataFrame, byte_limits: Mapping[str, int] = BYTE_LIMITS
) -> DataFrame:
    """Return accepted address events with a cleaned ``address_1`` (null for deletes), dropping any over the limit."""
    accepted_events = filter_accepted(
        with_status(events.filter(col("table_name") == ADDRESS_TABLE))
    )
    cleaned = accepted_events.withColumn(
        "address_1", when(col("op_type") != DELETE, trim_to_null("address_1"))
    )
    return cleaned.filter(
        zeroifnull(octet_length("address_1")) <= byte_limits["address_1"]
    )


def last_events(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``COMMIT_ORDER`` fields and ``columns`` of the latest event per key. Also works on streams."""
    payload_columns = [name for name in columns if name not in (*keys, *COMMIT_ORDER)]
    return (
        events.groupBy(*keys)
        .agg(F.max(struct(*COMMIT_ORDER, *payload_columns)).alias("last"))
        .select(*keys, "last.*")
    )


def find_missed_events(events: DataFrame, current: DataFrame) -> DataFrame:
    """Find records whose state in the feed is behind the source, which indicates a missing event.

    A record's ``problem`` is "missed_delete" if its latest event is not a delete but the source has no row for it, and
    "missed_change" if its latest source row has a higher SCN than that event and different contents. A higher SCN
    alone is not enough, because the source also assigns new SCNs to unchanged rows. A record with no accepted event
    is flagged "no_event" if its latest source row was updated between the feed's first and last commit times.
    """
    contents = struct(
        "policy_id", "name", "certi_code", "mobile_tel", "email", "address_id"
    ).alias("contents")
    latest_events = last_events(
        filter_accepted(party_events(events)).select("*", contents),
        RECORD_KEY,
        ["op_type", "contents"],
    )
    latest_row = F.max(struct("scn", "row_id", "update_time", contents)).alias("source")
    source_records = (
        current.filter("list_id IS NOT NULL").groupBy(*RECORD_KEY).agg(latest_row)
    )

    feed_period = events.agg(F.min("commit_time"), F.max("commit_time")).first()
    in_period = (
        col("source.update_time").between(*map(wall_clock, feed_period))
        if feed_period[0]
        else lit(False)
    )
    problem_expr = f"""CASE WHEN event_id IS NULL AND in_period THEN 'no_event'
                       WHEN source IS NULL AND op_type != '{DELETE}' THEN 'missed_delete'
                       WHEN source.scn > scn AND (op_type = '{DELETE}' OR source.contents != contents)
                       THEN 'missed_change' END AS problem"""
    return (
        latest_events.join(
            source_records.withColumn("in_period", in_period), list(RECORD_KEY), "full"
        )
        .selectExpr(
            *RECORD_KEY,
            problem_expr,
            "event_id AS last_event_id",
            "scn AS feed_scn",
            "source.scn AS source_scn",
        )
        .filter("problem IS NOT NULL")
    )
