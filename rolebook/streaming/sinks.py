"""Streaming sinks backed by catalog tables. Write cost scales with the micro-batch size rather than the table size,
and retrying a micro-batch after a failure is idempotent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rolebook.streaming.runtime import StreamRunConfig
from rolebook.targets.base import TableError
from rolebook.targets.batches import BatchTable, Partition

# Compaction interval in micro-batches, which keeps long-running queries from accumulating small files.
FOLD_EVERY = 50
# Span numbers are taken modulo this value, which bounds the partitions per micro-batch however scattered its rows are.
_SPANS = 1024


@dataclass(frozen=True)
class StreamTable:
    """The catalog name and storage location of a table maintained by a streaming query."""

    name: str
    location: str

    def open(
        self,
        spark: SparkSession,
        run: StreamRunConfig,
        schema: StructType,
        view_query: str,
        partition_by: Sequence[str] = (),
    ) -> BatchTable:
        """Open the table, creating it if the stream is new. Its ``epoch`` column holds each row's micro-batch ID.

        A table and its checkpoint must be used together: resuming with only one of them would lose rows.
        """
        table = BatchTable(spark, self.name, partition_by)
        is_new_stream = run.stream_id(spark) is None
        if not table.exists():
            if not is_new_stream:
                raise TableError(
                    f"the stream at {run.checkpoint} has run before, but table {self.name} is missing"
                )
            table.create(
                self.location, StructType(list(schema)).add("epoch", "long"), view_query
            )
        elif is_new_stream and table.partitions():
            raise TableError(
                f"table {self.name} was filled by another stream than the one at {run.checkpoint}"
            )
        return table


class AppendSink:
    """An append-only sink. ``view_query`` defines the view that readers see; ``{store}`` refers to all stored rows."""

    def __init__(
        self,
        spark: SparkSession,
        table: StreamTable,
        run: StreamRunConfig,
        schema: StructType,
        view_query: str = "SELECT * EXCEPT (batch, epoch) FROM {store}",
        partition_by: Sequence[str] = (),
    ):
        self._table = table.open(
            spark, run, schema, view_query, ["epoch", *partition_by]
        )

    def writer(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that applies ``transform`` to each micro-batch of ``stream`` and appends the result."""

        def append_batch(batch: DataFrame, epoch: int) -> None:
            if all(
                int(partition["epoch"]) < epoch
                for partition in self._table.partitions()
            ):
                self._table.publish(
                    self._table.write(transform(batch), epoch=str(epoch)).partitions
                )
            if (epoch + 1) % FOLD_EVERY == 0:
                self._fold(epoch)

        return stream.writeStream.foreachBatch(append_batch)

    def _fold(self, epoch: int) -> None:
        def is_recent(partition: Partition) -> bool:
            return int(partition["epoch"]) > epoch - FOLD_EVERY

        compacted = self._table.write(
            self._table.published(is_recent).drop("batch", "epoch"), epoch=str(epoch)
        )
        self._table.publish(compacted.partitions, retire=is_recent)


class HistorySink(AppendSink):
    """A sink that stores input rows alongside results, distinguished by ``part``, for later micro-batches to look up.

    Rows are partitioned by ``span``, a bucket number for their ID or time range. Each micro-batch reads only the
    spans it touches, so a very late row adds one span to the scan rather than every span in between.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: StreamTable,
        run: StreamRunConfig,
        schema: StructType,
        view_query: str,
        span: Column,
    ):
        super().__init__(
            spark,
            table,
            run,
            StructType(list(schema)).add("span", "long"),
            view_query,
            ["part", "span"],
        )
        self._span = span

    def around(self, batch: DataFrame, reach: int = 0) -> DataFrame:
        """Return previously stored rows from the spans in ``batch`` and up to ``reach`` spans on either side."""
        batch_spans = batch.agg(collect_set(pmod(self._span, _SPANS))).first()[0]
        spans_to_read = {
            str((span + offset) % _SPANS)
            for span in batch_spans
            for offset in range(-reach, reach + 1)
        }
        return self._table.published(
            lambda partition: partition["span"] in spans_to_read
        ).drop("batch", "epoch", "span")

    def writer(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        def transform_and_partition(batch: DataFrame) -> DataFrame:
            return (
                transform(batch)
                .withColumn("span", pmod(self._span, _SPANS))
                .hint("rebalance", "part", "span")
            )

        return super().writer(stream, transform_and_partition)


class UpsertSink:
    """A merge-on-read sink for the updated rows of a streaming aggregation.

    Each micro-batch is appended, and the row with the highest epoch is the current one for its key. ``view_query``
    defines the view that readers see; ``latest`` refers to those current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: StreamTable,
        run: StreamRunConfig,
        schema: StructType,
        keys: Sequence[str],
        view_query: str = "SELECT * FROM latest",
    ):
        keys_sql = ", ".join(keys)
        values_sql = ", ".join(name for name in schema.names if name not in keys)
        self._keys = keys
        self._newest = f"max_by(struct({values_sql}), epoch) AS newest"
        latest_query = f"SELECT {keys_sql}, newest.* FROM (SELECT {keys_sql}, {self._newest} FROM {{store}} GROUP BY ALL)"
        self._table = table.open(
            spark, run, schema, f"WITH latest AS ({latest_query}) {view_query}"
        )

    def write(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Write a micro-batch and return its rows as stored."""
        batch = self._table.write(rows.withColumn("epoch", lit(epoch).cast("long")))
        self._table.publish(batch.partitions)
        if (epoch + 1) % FOLD_EVERY == 0:
            self._fold()
        return batch.rows.drop("epoch")

    def writer(self, changed: DataFrame) -> DataStreamWriter:
        return changed.writeStream.outputMode("update").foreachBatch(self.write)

    def _fold(self) -> None:
        latest_df = (
            self._table.published()
            .groupBy(*self._keys)
            .agg(expr(self._newest), F.max("epoch").alias("epoch"))
        )
        compacted = self._table.write(
            latest_df.select(*self._keys, "newest.*", "epoch")
        )
        self._table.publish(compacted.partitions, retire=lambda partition: True)
