"""Tests for the streaming jobs: stored output after each input file, and idempotency when a micro-batch is rerun."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from rolebook.functions.frames import literal_rows
from rolebook.plans.scratch import create_target_from_rows, allocate_scratch_table
from rolebook.schemas import POLICY_HOLDER_LOG
from rolebook.streaming import feed, logs, monitors, sinks
from rolebook.streaming.replay import Replay
from rolebook.streaming.runtime import StreamRunConfig, read_file_stream
from rolebook.targets.base import TableError
from rolebook.targets.batches import BatchTable
from tests.support import (
    EFFECTIVE_CHANGE,
    NOON,
    make_arrow_table,
    contact,
    event,
    make_df,
    logged,
    measured_reading,
    generate_contacts,
    values,
)


class StreamHarness:
    """Manages the input directories and checkpoint of a streaming job under test."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder
        self.run = StreamRunConfig(str(folder / "checkpoint"), state_partitions=2)

    def stream(self, table_name):
        (self._folder / table_name).mkdir(exist_ok=True)
        return read_file_stream(self._spark, str(self._folder / table_name), table_name)

    def deliver(self, table_name, rows):
        input_dir = self._folder / table_name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), temp_file := self._folder / "draft"
        )
        temp_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")

    def catch_up(self, start_query):
        """Run the job, then rerun its last batch to simulate a failure between the sink write and checkpoint commit."""
        start_query().awaitTermination()
        commits_dir = self._folder / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert restarted_query.lastProgress.batchId == last_batch_id


@pytest.fixture
def bench(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def after_delivering(spark, bench):
    """Return a function that writes events to the change feed, runs a job and returns the job's output table."""
    table = allocate_scratch_table(spark, "streamed")

    def process_events(job, *events):
        bench.deliver("change_feed", events)
        bench.catch_up(lambda: job(bench.stream("change_feed"), table, bench.run))
        return spark.table(table.name)

    return process_events


@pytest.fixture
def spans_read(monkeypatch):
    """Record the number of history partitions that each batch reads."""
    partition_counts = []
    original_around = sinks.HistorySink.around

    def spy_around(*args, **kwargs):
        history_df = original_around(*args, **kwargs)
        partition_counts.append(
            len({file.split("/")[-2] for file in history_df.inputFiles()})
        )
        return history_df

    monkeypatch.setattr(sinks.HistorySink, "around", spy_around)
    return partition_counts


def test_log_rows_are_appended_exactly_once(source, target, bench):
    lookup_dfs = source(**EFFECTIVE_CHANGE).tables("t_policy_change", "t_address")
    log_streams = {POLICY_HOLDER_LOG: bench.stream("t_policy_holder_log")}
    duplicate_row = logged(1, list_id=1)
    for rows, expected in [
        ([duplicate_row, logged(2, list_id=2, name="n" * 301)], [1]),
        ([duplicate_row], [1, 1]),
    ]:
        bench.deliver("t_policy_holder_log", rows)
        bench.catch_up(
            lambda: logs.load_logs(log_streams, *lookup_dfs, target, bench.run)
        )
        assert values(target.read(), "list_id") == expected
        assert values(target.quarantine(), "list_id", "reason") == [
            (2, "too_long: name")
        ]


def test_log_rows_are_buffered_across_restarts_until_change_is_effective(
    spark, bench, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    streams = bench.stream("t_policy_holder_log"), bench.stream("t_policy_change")
    table = allocate_scratch_table(spark, "released")
    steps = [
        ([logged(1, policy_chg_id=1)], [(1, 1), (2, 2)], []),
        (
            [logged(2, policy_chg_id=2), logged(3, policy_chg_id=3)],
            [(1, 2), (2, 4)],
            [1, 2],
        ),
        ([logged(4, policy_chg_id=3)], [(1, 2), (3, 2)], [1, 1, 2, 3, 4]),
    ]
    for rows, changes, expected in steps:
        bench.deliver("t_policy_holder_log", rows)
        bench.deliver(
            "t_policy_change",
            [
                {"policy_chg_id": key, "policy_chg_status": status}
                for key, status in changes
            ],
        )
        bench.catch_up(lambda: logs.release_when_effective(*streams, table, bench.run))
        assert values(spark.table(table.name), "log_id") == expected


def test_old_and_new_changes_read_only_matching_partitions_of_buffered_rows(
    spark, bench, spans_read
):
    streams = (bench.stream("t_policy_holder_log"), bench.stream("t_policy_change"))
    table = allocate_scratch_table(spark, "released")
    change_ids = [partition * logs.CHANGE_IDS_PER_PARTITION for partition in range(20)]
    for table_name, rows in [
        (
            "t_policy_holder_log",
            [
                logged(log_id, policy_chg_id=key)
                for log_id, key in enumerate(change_ids)
            ],
        ),
        (
            "t_policy_change",
            [
                {"policy_chg_id": key, "policy_chg_status": 2}
                for key in (change_ids[0], change_ids[-1])
            ],
        ),
    ]:
        bench.deliver(table_name, rows)
        bench.catch_up(lambda: logs.release_when_effective(*streams, table, bench.run))
    assert values(spark.table(table.name), "log_id") == [0, 19] and spans_read == [0, 2]


def test_archive_deduplicates_events_and_preserves_raw_values(spark, bench, tmp_path):
    first_event = event(1, name=" Ana ")
    folder = tmp_path / "archive"
    for events in (
        [first_event, first_event, event(2, table_name="../elsewhere")],
        [first_event, event(3, minutes=-(10**7), op_type="x")],
    ):
        bench.deliver("change_feed", events)
        bench.catch_up(
            lambda: feed.archive_events(
                bench.stream("change_feed"), str(folder), bench.run
            )
        )
    assert values(
        feed.read_archive(spark, str(folder)), "event_id", "status", "name"
    ) == [
        (1, "accepted", " Ana "),
        (2, "unknown_table", None),
        (3, "unknown_op", None),
    ]
    assert (
        folder / "status=accepted" / "source=t_policy_holder" / "commit_date=2024-06-01"
    ).is_dir()


def test_late_event_does_not_overwrite_newer_record_or_undo_delete(after_delivering):
    job = feed.keep_latest_records
    assert values(
        after_delivering(job, event(5, name="new"), event(1, list_id=2, name="b")),
        "name",
    ) == ["b", "new"]
    assert values(
        after_delivering(
            job, event(4, name="old"), event(7, list_id=2, op_type="DELETE")
        ),
        "name",
    ) == ["new"]
    assert values(after_delivering(job, event(6, list_id=2, name="late")), "name") == [
        "new"
    ]


def test_address_changes_propagate_to_referencing_rows(spark, bench):
    target = create_target_from_rows(
        make_df(
            spark,
            "stored_contacts",
            [contact(key, address_id=key, address_1="old") for key in (1, 1, 2, 3)],
        )
    )
    address_table = allocate_scratch_table(spark, "addresses")

    def make_address_event(event_id, address_id, address, **overrides):
        return event(
            event_id,
            table_name="t_address",
            address_id=address_id,
            address_1=address,
            **overrides,
        )

    steps = [
        ([make_address_event(5, 1, " new ")], ["new", "new", "old", "old"]),
        (
            [
                make_address_event(4, 1, "stale"),
                make_address_event(6, 1, "路" * 201),
                make_address_event(7, 2, "x", op_type="DELETE"),
            ],
            ["new", "new", None, "old"],
        ),
    ]
    for events, expected in steps:
        bench.deliver("change_feed", events)
        bench.catch_up(
            lambda: feed.push_addresses(
                bench.stream("change_feed"), target, address_table, bench.run
            )
        )
        assert [
            address for _, address in values(target.read(), "list_id", "address_1")
        ] == expected


def test_single_address_batch_reads_one_page_of_compacted_table(spark, bench):
    target = create_target_from_rows(
        generate_contacts(
            spark, 400_000, "id DIV 2 AS address_id", "'old' AS address_1"
        )
    )
    target.compact()
    run_config = replace(bench.run, interval="100 milliseconds")
    query = feed.push_addresses(
        bench.stream("change_feed"),
        target,
        allocate_scratch_table(spark, "addresses"),
        run_config,
    )
    try:
        with measured_reading(spark) as read_metrics:
            bench.deliver(
                "change_feed",
                [event(1, table_name="t_address", address_id=77_777, address_1="new")],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        values(target.find("address_1", "new"), "list_id") == [155_554, 155_555]
        and read_metrics.rows < 21_000
    )


def test_change_counts_include_late_events_and_ignore_duplicates(after_delivering):
    first_event = event(1, captured_at=NOON + timedelta(minutes=10))
    next_year_event = event(9, minutes=365 * 24 * 60)
    assert values(
        after_delivering(monitors.count_changes, first_event, next_year_event),
        "events",
        "late_events",
    ) == [
        (1, 0),
        (1, 0),
    ]
    counts_df = after_delivering(
        monitors.count_changes,
        first_event,
        event(2, captured_at=NOON + timedelta(days=400)),
    )
    assert values(counts_df, "commit_date", "events", "late_events") == [
        (date(2024, 6, 1), 2, 1),
        (date(2025, 6, 1), 1, 0),
    ]


def test_late_edit_merges_two_bursts(after_delivering):
    events = [event(minute, minutes=minute) for minute in (1, 2, 32, 92, 93, 94)]
    assert values(after_delivering(monitors.find_edit_bursts, *events), "edits") == [
        3,
        3,
    ]
    merged_df = after_delivering(
        monitors.find_edit_bursts, event(62, minutes=62), events[0]
    )
    assert values(merged_df, "first_commit", "edits") == [
        (NOON + timedelta(minutes=1), 7)
    ]


def test_shared_mobile_alert_fires_on_third_distinct_person(after_delivering):
    person_a, person_a_again, person_b, person_c = (
        event(key, mobile_tel="09", certi_code=code) for key, code in enumerate("AABC")
    )
    assert after_delivering(
        monitors.alert_on_shared_mobiles, person_a, person_a_again, person_b
    ).isEmpty()
    assert (
        values(
            after_delivering(monitors.alert_on_shared_mobiles, person_c, person_a),
            "persons",
            "events",
        )
        == [(3, 4)] * 4
    )


def test_late_mobile_event_is_windowed_with_earlier_and_later_events(after_delivering):
    def make_mobile_event(code, days):
        return event(
            ord(code), minutes=days * 24 * 60, mobile_tel="09", certi_code=code
        )

    assert after_delivering(
        monitors.alert_on_shared_mobiles,
        make_mobile_event("A", -2),
        make_mobile_event("B", 25),
        make_mobile_event("C", 90),
    ).isEmpty()
    alerts_df = after_delivering(
        monitors.alert_on_shared_mobiles, make_mobile_event("D", 10)
    )
    assert alerts_df.collect() == [(datetime(2024, 5, 30), "09", 3, 3)]


def test_old_and_new_mobile_events_read_only_nearby_history_partitions(
    after_delivering, spans_read
):
    def make_mobile_event(code, period):
        return event(
            100 * period + ord(code),
            minutes=period * 28 * 24 * 60,
            mobile_tel="09",
            certi_code=code,
        )

    job = monitors.alert_on_shared_mobiles
    assert after_delivering(
        job, *(make_mobile_event(code, period) for period in range(20) for code in "AB")
    ).isEmpty()
    assert (
        values(
            after_delivering(
                job, make_mobile_event("C", 1), make_mobile_event("C", 18)
            ),
            "persons",
            "events",
        )
        == [(3, 3)] * 8
    )
    assert spans_read == [0, 6]


def test_upsert_sink_compaction_keeps_latest_rows(spark, bench, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    table = allocate_scratch_table(spark, "folded")
    batches = [
        literal_rows(spark, rows, "key int, value int")
        for rows in ([(1, 1), (2, 1)], [(1, None), (3, 2)], [(3, 3)])
    ]
    sink = sinks.UpsertSink(spark, table, bench.run, batches[0].schema, ["key"])
    for batch_id in (0, 1, 1, 2):
        sink.write(batches[batch_id], batch_id)
    assert sorted(spark.table(table.name).collect()) == [(1, None), (2, 1), (3, 3)]
    assert len(BatchTable(spark, table.name).partitions()) == 2


def test_rejects_mismatched_table_and_checkpoint(spark, bench, tmp_path):
    events_df = bench.stream("change_feed")
    table = allocate_scratch_table(spark, "counts")
    bench.deliver("change_feed", [event(1)])
    monitors.count_changes(events_df, table, bench.run).awaitTermination()
    with pytest.raises(TableError, match="filled by another stream"):
        monitors.count_changes(
            events_df, table, StreamRunConfig(str(tmp_path / "another"))
        )
    with pytest.raises(TableError, match="is missing"):
        monitors.count_changes(
            events_df, allocate_scratch_table(spark, "counts"), bench.run
        )


def test_replay_delivers_rows_exactly_once_across_batches_and_restart(source):
    replay = Replay(source(change_feed=map(event, range(30))), ["change_feed"])
    batches = []
    queries = []

    def start_query(run_config):
        (events_df,) = replay.streams
        writer = events_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: batches.append(values(batch_df, "event_id"))
        )
        queries.append(run_config.start(events_df.sparkSession, writer))
        return queries[-1]

    replay.through(start_query)
    assert len(batches) == 3 and sorted(
        event_id for batch in batches for event_id in batch
    ) == list(range(30))
    assert len(queries) == 2 and queries[0].id == queries[1].id
