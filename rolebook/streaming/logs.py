"""Streaming jobs for the three change log tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from rolebook.functions.frames import union_all
from rolebook.operators import contacts
from rolebook.operators.skew import semi_join
from rolebook.schemas import BYTE_LIMITS, MISSING_ID, PartyTable
from rolebook.streaming.runtime import StreamRunConfig
from rolebook.streaming.sinks import HistorySink, StreamTable
from rolebook.targets.catalog import ContactTable

CHANGE_IDS_PER_PARTITION = 1 << 20


def load_logs(
    logs: Mapping[PartyTable, DataFrame],
    changes: DataFrame,
    addresses: DataFrame,
    target: ContactTable,
    run: StreamRunConfig,
    load_time: datetime | None = None,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> StreamingQuery:
    """Append incoming log rows to the contact table exactly once, using the same logic as a batch load.

    If ``load_time`` is omitted, each micro-batch is stamped with its processing time.
    """
    is_first_batch = True

    def append_batch(batch_df: DataFrame, epoch: int) -> None:
        nonlocal is_first_batch
        load_id = lit(f"{run.stream_id(target.spark)}_{epoch}")
        # Only the first micro-batch after a restart can be a retry of one published just before a failure.
        if (
            not is_first_batch
            or target.traced(with_quarantine=True)
            .filter(col("load_id") == load_id)
            .isEmpty()
        ):
            # Pre-filter: a left join cannot broadcast its left side, so each small batch would shuffle all addresses.
            batch_addresses = semi_join(
                addresses, contacts.filter_committed(batch_df), ["address_id"]
            )
            eligible_df = contacts.with_address(
                contacts.join_effective_changes(batch_df, changes), batch_addresses
            )
            validated_df = contacts.clean_and_validate(
                eligible_df, load_time or datetime.now(), byte_limits
            )
            target.append(validated_df.withColumn("load_id", load_id))
        is_first_batch = False

    return run.start(
        target.spark,
        contacts.union_party_tables(logs).writeStream.foreachBatch(append_batch),
    )


def release_when_effective(
    log: DataFrame, changes: DataFrame, table: StreamTable, run: StreamRunConfig
) -> StreamingQuery:
    """Emit each committed log row to ``table`` once its policy change is effective, regardless of arrival order.

    Either side can be arbitrarily late, so all input is retained as Parquet alongside the released rows. A
    stream-stream join would hold the same history in its state store and could not split a skewed bulk change.
    """
    committed_df = contacts.filter_committed(log).selectExpr(
        "log_id",
        "policy_chg_id",
        f"coalesce(list_id, {MISSING_ID}) AS list_id",
        "policy_id",
        "coalesce(scn, 0) AS scn",
        "row_id",
    )
    input_df = union_all(
        [
            _with_part(committed_df, "log"),
            _with_part(contacts.get_effective_change_ids(changes), "change"),
        ]
    )
    view_query = f"SELECT {', '.join(committed_df.columns)} FROM {{store}} WHERE part = 'released'"
    span = expr(
        f"if(part = 'released', NULL, policy_chg_id DIV {CHANGE_IDS_PER_PARTITION})"
    )
    sink = HistorySink(log.sparkSession, table, run, input_df.schema, view_query, span)

    def add_released_rows(new_df: DataFrame) -> DataFrame:
        old_df = sink.around(new_df)
        return union_all(
            [
                new_df,
                _join_logs_to_changes(new_df, union_all([old_df, new_df])),
                _join_logs_to_changes(old_df, new_df),
            ]
        )

    return run.start(log.sparkSession, sink.writer(input_df, add_released_rows))


def _with_part(df: DataFrame, part: str) -> DataFrame:
    return df.withColumn("part", lit(part))


def _join_logs_to_changes(logs_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    change_ids_df = changes_df.filter("part = 'change'").select("policy_chg_id")
    return _with_part(
        logs_df.filter("part = 'log'").join(change_ids_df, "policy_chg_id"), "released"
    )
