"""Pipelines that replay full extracts through a streaming job, with restarts, and return the final sink contents."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rolebook.operators import keys
from rolebook.operators.lookups import MatchCounts
from rolebook.operators.skew import skew_join
from rolebook.plans.scratch import (
    LOAD_TIME,
    create_empty_target,
    create_keyed_target,
    copy_stored_target,
    allocate_scratch_table,
)
from rolebook.schemas import LOG_TABLES, RECORD_KEY
from rolebook.sources.base import Source
from rolebook.sources.files import Extracts, open_source
from rolebook.streaming import feed, logs, monitors, searches
from rolebook.streaming.replay import Replay
from rolebook.targets.catalog import ContactTable
from rolebook.workspace import new_scratch_path


def _replay_feed(
    spark: SparkSession, extracts: Extracts, arrival_order: str | None = None
) -> Replay:
    return Replay(open_source(spark, extracts), ["change_feed"], arrival_order)


def _replay_logs(
    source: Source, target: ContactTable, load_time: datetime
) -> ContactTable:
    changes_df, addresses_df = source.tables("t_policy_change", "t_address")
    replay = Replay(source, [table.name for table in LOG_TABLES])
    log_streams = dict(zip(LOG_TABLES, replay.streams))
    replay.through(
        lambda run: logs.load_logs(
            log_streams, changes_df, addresses_df, target, run, load_time
        )
    )
    return target


def stream_log_load(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Stream the three log tables into an empty contact table and return its contents."""
    return _replay_logs(
        open_source(spark, extracts), create_empty_target(spark), load_time
    ).read()


def stream_keyed_log_load(
    spark: SparkSession, extracts: Extracts, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Stream the three log tables into a table with an enforced primary key and return insert outcomes per key.

    Each micro-batch looks up only its own keys. No rows are inserted for existing keys. Exactly one row is inserted
    for each new key, by the first micro-batch that contains it. All other rows are quarantined.
    """
    source = open_source(spark, extracts)
    target = _replay_logs(source, create_keyed_target(source), load_time)
    return keys.summarize_insert_outcomes(
        target.traced(with_quarantine=True).filter("load_id IS NOT NULL")
    ).drop("already_stored")


def stream_log_with_changes(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Join the holder log and policy change streams and return the log rows whose change has taken effect."""
    replay = Replay(
        open_source(spark, extracts), ["t_policy_holder_log", "t_policy_change"]
    )
    sink = allocate_scratch_table(spark, "released_rows")
    replay.through(lambda run: logs.release_when_effective(*replay.streams, sink, run))
    return spark.table(sink.name)


def stream_land_feed(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Archive the change feed and return each distinct event with its validation status.

    Redelivered events are deduplicated. Events with an unknown table, an unknown operation or no record ID are stored
    separately from accepted events.
    """
    replay = _replay_feed(spark, extracts, arrival_order="event_id")
    archive_dir = new_scratch_path(spark, "feed_archive")
    replay.through(lambda run: feed.archive_events(*replay.streams, archive_dir, run))
    archived_df = feed.read_archive(spark, archive_dir)
    return archived_df.select(
        "event_id", "table_name", "op_type", "record_id", "commit_date", "status"
    )


def stream_latest_records(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the latest state of each party record in the change feed, excluding deleted records."""
    replay = _replay_feed(spark, extracts)
    sink = allocate_scratch_table(spark, "latest_records")
    replay.through(lambda run: feed.keep_latest_records(*replay.streams, sink, run))
    return spark.table(sink.name)


def stream_address_updates(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Apply the feed's address events to the stored contacts and return the affected rows with their final address."""
    source = open_source(spark, extracts)
    replay = Replay(source, ["change_feed"])
    target = copy_stored_target(source)
    address_state = allocate_scratch_table(spark, "addresses")
    target.compact()
    replay.through(
        lambda run: feed.push_addresses(*replay.streams, target, address_state, run)
    )
    updated_df = skew_join(
        target.read(),
        spark.table(address_state.name).select("address_id", "event_id"),
        ["address_id"],
    )
    return updated_df.select(*RECORD_KEY, "address_id", "address_1", "event_id")


def stream_change_counts(
    spark: SparkSession, extracts: Extracts, late_after: timedelta = monitors.LATE_AFTER
) -> DataFrame:
    """Count total and late change events per day, source table and operation.

    Events are grouped by commit date. An event is late if it was captured more than ``late_after`` after its commit.
    """
    replay = _replay_feed(spark, extracts)
    sink = allocate_scratch_table(spark, "change_counts")
    replay.through(
        lambda run: monitors.count_changes(*replay.streams, sink, run, late_after)
    )
    return spark.table(sink.name)


def stream_edit_bursts(
    spark: SparkSession,
    extracts: Extracts,
    max_gap: timedelta = monitors.BURST_GAP,
    min_edits: int = 3,
) -> DataFrame:
    """Detect bursts of updates to the same party record.

    A burst is a session of at least ``min_edits`` updates with no gap longer than ``max_gap``.
    """
    replay = _replay_feed(spark, extracts)
    sink = allocate_scratch_table(spark, "edit_bursts")
    replay.through(
        lambda run: monitors.find_edit_bursts(
            *replay.streams, sink, run, max_gap, min_edits
        )
    )
    return spark.table(sink.name)


def stream_shared_mobile_alerts(
    spark: SparkSession, extracts: Extracts, min_persons: int = 3
) -> DataFrame:
    """Return alerts for mobile numbers entered for at least ``min_persons`` people within four weeks.

    The 28-day window slides every 7 days, so one incident can raise up to four alerts.
    """
    replay = _replay_feed(spark, extracts)
    sink = allocate_scratch_table(spark, "mobile_alerts")
    replay.through(
        lambda run: monitors.alert_on_shared_mobiles(
            *replay.streams, sink, run, min_persons
        )
    )
    return spark.table(sink.name)


def stream_lookup_requests(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the number of matching contact rows for each lookup request, flagging requests on unsearchable columns."""
    source = open_source(spark, extracts)
    sink = allocate_scratch_table(spark, "answers")
    match_counts = MatchCounts.of(source.table("stored_contacts"))
    replay = Replay(source, ["lookup_requests"])
    replay.through(
        lambda run: searches.answer_requests(*replay.streams, match_counts, sink, run)
    )
    return spark.table(sink.name)
