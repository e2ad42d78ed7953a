"""Streaming jobs that archive and apply the change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rolebook.operators import contacts, feed, merging
from rolebook.operators.skew import find_hot_keys
from rolebook.schemas import BYTE_LIMITS, RECORD_KEY, SCHEMAS
from rolebook.session import max_group_rows, get_shuffle_partitions
from rolebook.streaming.runtime import StreamRunConfig, deduplicate_stream
from rolebook.streaming.sinks import StreamTable, UpsertSink
from rolebook.targets.catalog import ContactTable

_RECORD_COLUMNS = (
    "policy_id",
    "name",
    "certi_code",
    "mobile_tel",
    "email",
    "address_id",
    "scn",
    "commit_scn",
    "row_id",
)


def archive_events(
    events: DataFrame, archive_dir: str, run: StreamRunConfig
) -> StreamingQuery:
    """Archive deduplicated events in full to ``archive_dir/status=<status>/source=<table>/commit_date=<day>``.

    Partitions with a status other than "accepted" form the quarantine. Events from unknown tables share one
    partition, so that untrusted text from the feed never becomes part of a path.
    """
    spark = events.sparkSession
    partition_columns = ("status", "source", "commit_date")
    archive_df = feed.with_status(deduplicate_stream(events, ["event_id"])).selectExpr(
        "*",
        "if(status = 'unknown_table', 'unknown', table_name) AS source",
        "date(commit_time) AS commit_date",
    )
    # One task per output partition limits the file count; high-volume days are split across tasks by event ID range.
    event_id_bucket = expr(f"event_id DIV {max_group_rows(spark)}")
    repartitioned_df = archive_df.repartition(
        get_shuffle_partitions(spark), *partition_columns, event_id_bucket
    )
    writer = (
        repartitioned_df.writeStream.format("parquet")
        .partitionBy(*partition_columns)
        .option("path", archive_dir)
    )
    return run.start(spark, writer)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the events committed by :func:`archive_events`, including quarantined ones."""
    schema = StructType(list(SCHEMAS["change_feed"])).add("record_id", "long")
    schema = (
        schema.add("status", "string")
        .add("source", "string")
        .add("commit_date", "date")
    )
    return spark.read.schema(schema).parquet(archive_dir)


def keep_latest_records(
    events: DataFrame, table: StreamTable, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain the latest state of every non-deleted party record in ``table``.

    Deletes are retained as tombstones, so an older event that arrives late cannot restore a deleted record.
    """
    spark = events.sparkSession
    accepted_df = feed.filter_accepted(feed.party_events(events)).withColumn(
        "email", contacts.contact_email()
    )
    latest_df = feed.last_events(accepted_df, RECORD_KEY, ("op_type", *_RECORD_COLUMNS))
    view_query = f"SELECT {', '.join((*RECORD_KEY, *_RECORD_COLUMNS))} FROM latest WHERE op_type != '{feed.DELETE}'"
    return run.start(
        spark,
        UpsertSink(spark, table, run, latest_df.schema, RECORD_KEY, view_query).writer(
            latest_df
        ),
    )


def push_addresses(
    events: DataFrame,
    target: ContactTable,
    address_table: StreamTable,
    run: StreamRunConfig,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> StreamingQuery:
    """Propagate each address's latest text to its contact rows. ``address_table`` stores the latest event per address.

    Each micro-batch writes only rows whose text differs, so retries are idempotent. On a compacted table it reads
    only the pages that may contain its addresses. Hot address keys are estimated once, when the stream starts.
    """
    latest_df = feed.last_events(
        feed.get_address_events(events, byte_limits), ["address_id"], ["address_1"]
    )
    sink = UpsertSink(
        target.spark, address_table, run, latest_df.schema, ["address_id"]
    )
    hot_keys = find_hot_keys(target.traced(), "address_id", "position")

    def apply_address_updates(batch_df: DataFrame, epoch: int) -> None:
        updates_df = sink.write(batch_df, epoch)
        target.update(
            lambda stored_df: merging.join_address_texts(
                stored_df, updates_df, hot_keys
            )
        )

    return run.start(
        target.spark,
        latest_df.writeStream.outputMode("update").foreachBatch(apply_address_updates),
    )
