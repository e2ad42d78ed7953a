"""Streaming job that answers search requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rolebook.operators.lookups import MatchCounts
from rolebook.streaming.runtime import StreamRunConfig
from rolebook.streaming.sinks import AppendSink, StreamTable


def answer_requests(
    requests: DataFrame, counts: MatchCounts, table: StreamTable, run: StreamRunConfig
) -> StreamingQuery:
    """Append one response row per request to ``table``."""
    spark = requests.sparkSession
    schema = StructType.fromDDL("request_id bigint, status string, contact_rows bigint")
    return run.start(
        spark, AppendSink(spark, table, run, schema).writer(requests, counts.answer)
    )
