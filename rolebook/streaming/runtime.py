"""Helpers for reading streams and starting streaming queries."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rolebook import storage
from rolebook.functions import kernels
from rolebook.schemas import SCHEMAS
from rolebook.session import overridden

MAX_BATCH_BYTES = 64 << 30

# Jobs must not drop late events, so they use no watermark and their state is unbounded. RocksDB keeps it on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config when it starts, so queries with their own overrides must start one at a time.
_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files of ``table`` recursively from ``input_dir``, reading backlogs in bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    ).parquet(input_dir)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys`` with no time limit. Rows with the same keys must be identical.

    Streaming deduplication has no map-side partial aggregation, so all copies of a row would be shuffled to one
    task. To limit this skew, each input task removes duplicates locally first.
    """
    return df.mapInArrow(kernels.distinct_rows, df.schema.toNullable()).dropDuplicates(
        list(keys)
    )


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for a streaming query. Restarting with the same ``checkpoint`` resumes where it stopped.

    With an ``interval`` such as "5 minutes" the query keeps running; without one, it processes all available data and
    stops. ``state_partitions`` defaults to the session's shuffle partitions and is fixed at the first start. Keep it
    low: every micro-batch must open and commit one state store per partition, and AQE does not coalesce them.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def stream_id(self, spark: SparkSession) -> str | None:
        """Return the query ID, which is stable across restarts, or None if the query has never started."""
        metadata_files = storage.matching(spark, self.checkpoint, "metadata")
        return (
            storage.read_json(spark, f"{self.checkpoint}/metadata")["id"]
            if metadata_files
            else None
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _start_lock:
            overrides = {
                key: value
                for key, value in _ROCKSDB_STATE_CONF.items()
                if spark.conf.get(key, None) is None
            }
            if self.state_partitions:
                overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
            with overridden(spark, overrides):
                return (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger)
                    .start()
                )
