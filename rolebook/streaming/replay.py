"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, when
from pyspark.sql.streaming import StreamingQuery

from rolebook import storage
from rolebook.session import run_concurrently
from rolebook.sources.base import Source
from rolebook.streaming.runtime import (
    MAX_BATCH_BYTES,
    StreamRunConfig,
    read_file_stream,
)
from rolebook.workspace import new_scratch_path

_NUM_PARTS = 3

# Bounds on input bytes per state partition. Below the minimum, state store overhead outweighs the useful work.
_LEAST_BYTES, _MOST_BYTES = 256 << 10, 256 << 20


class Replay:
    """Splits tables into a few parts and delivers them on ``streams`` in separate micro-batches.

    If ``arrival_order`` names a numeric column, rows are range-partitioned by it. Otherwise they are assigned
    round-robin, so that most arrive out of order and duplicates are spread across micro-batches.
    """

    def __init__(
        self, source: Source, tables: Sequence[str], arrival_order: str | None = None
    ):
        self._spark = source.spark
        self._folder = new_scratch_path(self._spark, "replay")

        def prepare_stream(name: str) -> DataFrame:
            df = source.table(name)
            staging_dir = f"{self._folder}/waiting/{name}"
            input_dir = f"{self._folder}/arrived/{name}"
            df.withColumn(
                "part", _assign_part_number(df, arrival_order)
            ).write.partitionBy("part").parquet(staging_dir)
            parts = storage.matching(self._spark, staging_dir, "part=*")
            max_part_bytes = max(
                (
                    storage.size_in_bytes(self._spark, f"{staging_dir}/{part}")
                    for part in parts
                ),
                default=1,
            )
            storage.make_folder(self._spark, input_dir)
            return read_file_stream(
                self._spark, input_dir, name, min(max_part_bytes, MAX_BATCH_BYTES)
            )

        self.streams = run_concurrently(self._spark, prepare_stream, tables)

    def through(self, start_query: Callable[[StreamRunConfig], StreamingQuery]) -> None:
        """Run the job to completion on the first part, then deliver the rest and restart it from its checkpoint."""
        run = StreamRunConfig(
            f"{self._folder}/checkpoint", state_partitions=self._state_partitions()
        )
        for pattern in ("*/part=0", "*/part=*"):
            for part in storage.matching(
                self._spark, f"{self._folder}/waiting", pattern
            ):
                storage.rename(
                    self._spark,
                    f"{self._folder}/waiting/{part}",
                    f"{self._folder}/arrived/{part}",
                )
            start_query(run).awaitTermination()

    def _state_partitions(self) -> int:
        """Return the number of state partitions: one per core, adjusted for very small or very large inputs."""
        input_bytes = storage.size_in_bytes(self._spark, f"{self._folder}/waiting")
        return max(
            min(
                self._spark.sparkContext.defaultParallelism,
                input_bytes // _LEAST_BYTES + 2,
            ),
            input_bytes // _MOST_BYTES,
        )


def _assign_part_number(df: DataFrame, arrival_order: str | None) -> Column:
    if arrival_order is None:
        return pmod(monotonically_increasing_id(), _NUM_PARTS)
    boundaries = df.approxQuantile(
        arrival_order, [part / _NUM_PARTS for part in range(1, _NUM_PARTS)], 0.01
    )
    return sum(
        (
            when(col(arrival_order) > boundary, 1).otherwise(0)
            for boundary in boundaries
        ),
        lit(0),
    )
