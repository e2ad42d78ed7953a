"""Covering indexes: plain Parquet tables that hold a copy of a table's rows, sorted by one column.

Each write is range-partitioned into *buckets*, whose number grows with the row count. The minimum and maximum values of
a bucket are its *bounds*. A lookup joins the requested values or ranges against the bounds, so that Spark's dynamic
partition pruning scans only the matching buckets. Within those, a runtime filter skips non-matching Parquet pages.

Indexes are append-only. A deletion is recorded as a tombstone: a copy of the row with the opposite ``sign``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    format_string,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from rolebook import storage
from rolebook.functions import kernels
from rolebook.operators import pruning
from rolebook.operators.ranges import sum_overlapping_weights, filter_overlapping
from rolebook.operators.skew import semi_join, skew_join
from rolebook.session import get_index_file_rows, max_group_rows
from rolebook.targets.base import TableError, sql_literal
from rolebook.workspace import materialize

# More partitions than this per write slow down the catalog. Above the limit, each bucket holds multiple files.
MAX_BUCKETS = 20_000
PAGE_ROWS = 4_000
# With more files than this, a block has too few rows per file to benefit from columnar compression.
MAX_COMPRESSED_RANGES = 500
_SAMPLED_PER_FILE = 200


@dataclass(frozen=True)
class IndexTable:
    """An index stored as the catalog table ``name`` in ``folder``, covering ``schema`` and sorted by ``column``."""

    spark: SparkSession
    name: str
    folder: str
    column: str
    schema: StructType

    def create(self) -> None:
        """Create the empty table, replacing any left over from an incomplete build."""
        self.drop()
        storage.make_folder(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.schema.toDDL()}, sign int, batch string, bucket string) USING parquet "
            f"PARTITIONED BY (batch, bucket) LOCATION {sql_literal(self.folder)} COMMENT '{self._description}'"
        )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists. Its data files are not deleted."""
        if not self.spark.catalog.tableExists(self.name):
            return
        if self.spark.catalog.getTable(self.name).description != self._description:
            raise TableError(f"table {self.name} was not created by this library")
        self.spark.sql(f"DROP TABLE {self.name}")

    def add(self, changes_df: DataFrame, count: int, batch: str) -> DataFrame:
        """Write the ``count`` rows of ``changes_df`` with a non-null value as a new ``batch`` and return their bounds.

        Each row needs a ``sign`` and a ``serial``, a tiebreaker that spreads the rows of a skewed value across as many
        files as needed. Bounds are returned per bucket and role, with ``low`` and ``high`` as strings.
        """
        num_files = max(ceil(count / get_index_file_rows(self.spark)), 1)
        folder = f"{self.folder}/batch={batch}"
        bucket = format_string(
            f"{batch}_%05d", floor(spark_partition_id() / ceil(num_files / MAX_BUCKETS))
        )
        entries_df = (
            self._in_ranges(changes_df.filter(isnotnull(self.column)), count, num_files)
            .select(*self.schema.names, "sign", bucket.alias("bucket"))
            .sortWithinPartitions("bucket", self.column)
        )
        writer = entries_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.partitionBy("bucket").parquet(folder, compression="zstd")

        buckets = (
            name.removeprefix("bucket=")
            for name in storage.matching(self.spark, folder, "bucket=*")
        )
        if clauses := " ".join(
            f"PARTITION (batch = '{batch}', bucket = '{name}')" for name in buckets
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD {clauses}")
        grouped = (
            self.spark.read.schema(entries_df.schema)
            .parquet(folder)
            .groupBy("bucket", "role_type")
        )
        return grouped.agg(
            expr(f"string(min({self.column})) AS low"),
            expr(f"string(max({self.column})) AS high"),
        )

    def at(
        self, batch_ids: Sequence[str], bounds_df: DataFrame, has_tombstones: bool
    ) -> "Index":
        """Return an index snapshot over ``batch_ids``, restricted to the buckets and roles in ``bounds_df``."""
        entries_df = self.spark.table(self.name).filter(col("batch").isin(*batch_ids))
        return Index(
            self.column, self.schema.names, entries_df, bounds_df, has_tombstones
        )

    def _in_ranges(
        self, entries_df: DataFrame, count: int, num_files: int
    ) -> DataFrame:
        """Range-partition the ``count`` entries into one partition per file, in ascending ranges of similar row count.

        Every index shuffles all columns of its rows. Compressed columnar blocks are less than half the size of the
        row format, so the data is shuffled in that form. Sampling only determines the range boundaries.
        """
        sort_columns = [self.column, "serial"]
        payload_schema = entries_df.select(*self.schema.names, "sign").schema
        if not 1 < num_files <= MAX_COMPRESSED_RANGES:
            return entries_df.repartitionByRange(num_files, *sort_columns)
        is_sampled = (
            pmod(xxhash64("serial"), max(count // (num_files * _SAMPLED_PER_FILE), 1))
            == 0
        )
        sample = (
            entries_df.filter(is_sampled)
            .select(*sort_columns)
            .toArrow()
            .sort_by([(name, "ascending") for name in sort_columns])
        )
        split_points = sample.take(
            [len(sample) * file_no // num_files for file_no in range(1, num_files)]
        )
        compress = partial(
            kernels.compressed_ranges,
            cuts=split_points,
            carried=payload_schema.names,
            rows_per_block=max_group_rows(self.spark),
        )
        compressed_df = entries_df.select(*payload_schema.names, "serial").mapInArrow(
            compress, "range_no int, rows binary"
        )
        return compressed_df.repartitionById(num_files, "range_no").mapInArrow(
            kernels.decompressed, payload_schema.toNullable()
        )

    @property
    def _description(self) -> str:
        return f"rolebook index on {self.column}"


@dataclass(frozen=True)
class Index:
    """A point-in-time snapshot of an index, unaffected by later writes.

    A *range* is a row with inclusive ``low`` and ``high`` endpoints. A range that is reversed or has a null endpoint
    is empty. Lookups accept any number of ranges, which may overlap.
    """

    column: str
    carried: Sequence[str]
    _entries: DataFrame
    _bounds: DataFrame
    _has_removals: bool

    def bounds(self) -> DataFrame:
        """Return the minimum and maximum value for each ``bucket`` and role."""
        return self._typed(self._bounds.select("bucket", "role_type", "low", "high"))

    def rows(self) -> DataFrame:
        """Return all rows with a non-null value in the indexed column."""
        return self._present(self._opened(self.bounds()))

    def rows_per_value(self) -> DataFrame:
        """Return each distinct value with its row count in ``contact_rows``."""
        return self._per_value(self._opened(self.bounds()))

    def between(self, low: Any, high: Any) -> DataFrame:
        """Return the rows whose value is between ``low`` and ``high``, inclusive."""
        low = pruning.literal(low)
        high = pruning.literal(high)
        entries_df = self._opened(
            self.bounds().filter((col("low") <= high) & (col("high") >= low))
        )
        return self._present(entries_df.filter(col(self.column).between(low, high)))

    def matching(self, lookup_df: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
        """Return the rows that match any row of ``lookup_df`` on the indexed column and the ``also_by`` columns."""
        return self._present(
            semi_join(
                self._around_values(lookup_df), lookup_df, [self.column, *also_by]
            )
        )

    def value_counts(self, lookup_df: DataFrame) -> DataFrame:
        """Return ``lookup_df`` with ``contact_rows``, the number of rows that match on the indexed column."""
        counts_df = skew_join(
            lookup_df,
            self._per_value(self._around_values(lookup_df)),
            [self.column],
            "left",
        )
        return counts_df.fillna(0, ["contact_rows"])

    def within(self, ranges_df: DataFrame) -> DataFrame:
        """Return the rows whose value falls in any range of ``ranges_df``. Overlapping ranges do not duplicate rows."""
        entries_df = self._around(ranges_df := self._typed(ranges_df))
        values_df = filter_overlapping(
            self._value_spans(entries_df), ranges_df
        ).selectExpr(f"low AS {self.column}")
        return self._present(
            skew_join(entries_df, values_df, [self.column], "left_semi")
        )

    def counts(self, ranges_df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``ranges_df``, each with its ``contact_rows`` and ``distinct_values`` counts."""
        values_df = self._value_spans(
            self._around(ranges_df := self._typed(ranges_df))
        ).withColumn("distinct_values", lit(1))
        return sum_overlapping_weights(
            ranges_df, values_df, ["contact_rows", "distinct_values"]
        )

    def _around(self, ranges_df: DataFrame) -> DataFrame:
        """Return the candidate entries from the buckets and pages that overlap the ranges."""
        return self._opened(filter_overlapping(self.bounds(), ranges_df)).filter(
            pruning.build_pushdown_filter(ranges_df, self.column)
        )

    def _around_values(self, lookup_df: DataFrame) -> DataFrame:
        return self._around(self._typed(pruning.to_point_spans(lookup_df, self.column)))

    def _opened(self, bounds_df: DataFrame) -> DataFrame:
        buckets_df = bounds_df.selectExpr("bucket AS wanted", "role_type AS role")
        # With plain equality on the role, Spark would try to prune the bounds too and end up pruning neither side.
        join_condition = expr("bucket = wanted AND role_type <=> role")
        # Dynamic partition pruning needs a broadcast. It has one row per role for each partition the scan lists anyway.
        return self._entries.join(broadcast(buckets_df), join_condition, "left_semi")

    def _per_value(self, entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.groupBy(self.column)
            .agg(F.sum("sign").alias("contact_rows"))
            .filter("contact_rows > 0")
        )

    def _value_spans(self, entries_df: DataFrame) -> DataFrame:
        values_df = materialize(self._per_value(entries_df), "index_values")
        return values_df.selectExpr(
            f"{self.column} AS low", f"{self.column} AS high", "contact_rows"
        )

    def _present(self, entries_df: DataFrame) -> DataFrame:
        if self._has_removals:
            net_counts_df = (
                entries_df.groupBy(*self.carried)
                .agg(F.sum("sign").alias("copies"))
                .filter("copies > 0")
            )
            entries_df = net_counts_df.withColumn(
                "copy", expr("explode(sequence(1, copies))")
            )
        return entries_df.select(*self.carried)

    def _typed(self, ranges_df: DataFrame) -> DataFrame:
        value_type = self._entries.schema[self.column].dataType
        return ranges_df.withColumns(
            {endpoint: col(endpoint).cast(value_type) for endpoint in ("low", "high")}
        )
