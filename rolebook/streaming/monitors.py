"""Streaming monitors for the change feed. Each counts an event exactly once, even with late or duplicate delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rolebook.functions.frames import union_all
from rolebook.functions.text import is_filled
from rolebook.operators import feed
from rolebook.operators.skew import semi_join
from rolebook.streaming.runtime import StreamRunConfig, deduplicate_stream
from rolebook.streaming.sinks import HistorySink, StreamTable, UpsertSink

LATE_AFTER = timedelta(minutes=10)
BURST_GAP = timedelta(minutes=30)


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(events.select("event_id", *columns), ["event_id"])


def _format_duration(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"


def count_changes(
    events: DataFrame,
    table: StreamTable,
    run: StreamRunConfig,
    late_after: timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Maintain total and late event counts in ``table`` per commit date, source table and operation."""
    spark = events.sparkSession
    counts_df = (
        _deduplicate_events(
            events, "table_name", "op_type", "commit_time", "captured_at", "commit_scn"
        )
        .groupBy(expr("date(commit_time) AS commit_date"), "table_name", "op_type")
        .agg(
            count("*").alias("events"),
            expr(
                f"count_if(captured_at > commit_time + INTERVAL {_format_duration(late_after)}) AS late_events"
            ),
            F.max("commit_scn").alias("max_commit_scn"),
        )
    )
    sink = UpsertSink(
        spark, table, run, counts_df.schema, ["commit_date", "table_name", "op_type"]
    )
    return run.start(spark, sink.writer(counts_df))


def find_edit_bursts(
    events: DataFrame,
    table: StreamTable,
    run: StreamRunConfig,
    max_gap: timedelta = BURST_GAP,
    min_edits: int = 3,
) -> StreamingQuery:
    """Maintain edit bursts in ``table``: ``min_edits`` or more updates to a record with no gap above ``max_gap``.

    The stream counts each record's updates in tumbling windows of length ``max_gap``, so each window belongs to one
    burst, and the table's view sessionizes the windows. A late event therefore updates only one window, even if it
    merges two bursts. A session window would require a watermark or re-emit all bursts in every micro-batch.
    """
    spark = events.sparkSession
    gap = _format_duration(max_gap)
    updates_df = events.filter(f"op_type = '{feed.UPDATE}' AND list_id IS NOT NULL")
    windowed_df = (
        _deduplicate_events(updates_df, "table_name", "list_id", "commit_time")
        .groupBy(
            "table_name", "list_id", F.window("commit_time", gap).start.alias("cell")
        )
        .agg(
            F.min("commit_time").alias("first"),
            F.max("commit_time").alias("last"),
            count("*").alias("edits"),
        )
    )
    over_clause = "OVER (PARTITION BY table_name, list_id ORDER BY cell)"
    view_query = f"""
        SELECT table_name, list_id, min(first) AS first_commit, max(last) AS last_commit, sum(edits) AS edits
        FROM (SELECT *, count_if(after_gap) {over_clause} AS burst
              FROM (SELECT *, first > lag(last) {over_clause} + INTERVAL {gap} AS after_gap FROM latest))
        GROUP BY table_name, list_id, burst
        HAVING sum(edits) >= {min_edits}"""
    sink = UpsertSink(
        spark,
        table,
        run,
        windowed_df.schema,
        ["table_name", "list_id", "cell"],
        view_query,
    )
    return run.start(spark, sink.writer(windowed_df))


def alert_on_shared_mobiles(
    events: DataFrame,
    table: StreamTable,
    run: StreamRunConfig,
    min_persons: int = 3,
    window: timedelta = timedelta(days=28),
    slide: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Maintain alerts in ``table`` for mobile numbers entered for ``min_persons`` or more people in a sliding window.

    Tracking every person in every window would make the state many times larger than the feed. Instead, entries are
    stored as Parquet alongside the alerts, and each micro-batch recomputes only the numbers and windows it affects.
    """
    is_entry = (
        col("op_type").isin(feed.INSERT, feed.UPDATE)
        & is_filled("mobile_tel")
        & is_filled("certi_code")
    )
    entries_df = events.filter(is_entry).selectExpr(
        "event_id", "commit_time", "mobile_tel", "certi_code", "'entry' AS part"
    )
    schema = StructType.fromDDL(
        f"{entries_df.schema.toDDL()}, window_start timestamp_ntz, persons bigint, events bigint"
    )
    # A window's counts never decrease, so the maximum is the latest value.
    view_query = """SELECT window_start, mobile_tel, max(persons) AS persons, max(events) AS events
                 FROM {store} WHERE part = 'alert' GROUP BY window_start, mobile_tel"""
    # Each span is one window long, so an entry's windows overlap only its own span and the two adjacent ones.
    span_sql = f"(commit_time - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL {_format_duration(window)}"
    sink = HistorySink(
        events.sparkSession, table, run, schema, view_query, span=expr(span_sql)
    )

    def add_alerts(new_df: DataFrame) -> DataFrame:
        old_df = semi_join(sink.around(new_df, reach=1), new_df, ["mobile_tel"])
        alerts_df = (
            union_all([new_df.withColumn("is_new", lit(True)), old_df])
            .groupBy(*new_df.columns)
            .agg(bool_or("is_new").alias("is_new"))
            .withColumn(
                "window_start",
                F.window(
                    "commit_time", _format_duration(window), _format_duration(slide)
                ).start,
            )
            .groupBy("window_start", "mobile_tel")
            .agg(
                *map(
                    expr,
                    (
                        "count(DISTINCT certi_code) AS persons",
                        "count(*) AS events",
                        "any(is_new) AS grew",
                    ),
                )
            )
            .filter(col("grew") & (col("persons") >= min_persons))
            .drop("grew")
        )
        return union_all([new_df, alerts_df.withColumn("part", lit("alert"))])

    return run.start(events.sparkSession, sink.writer(entries_df, add_alerts))
