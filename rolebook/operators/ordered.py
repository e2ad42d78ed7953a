"""Skew-resistant window functions over ordered groups of any size.

A regular window function processes a whole group in one task. Here, large groups are range-partitioned into slices
instead. Each slice is windowed separately, then combined with values carried over from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rolebook.session import max_group_rows, get_shuffle_partitions
from rolebook.workspace import materialize

# Caps the number of large-group keys to broadcast. Any group beyond the cap has under 1/10,000 of the rows.
_MAX_SPLIT_GROUPS = 10_000
_SAMPLES_PER_LARGE_GROUP = 50


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and combined across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    per_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value before the current row."""
    return WindowMeasure(
        value,
        over=lambda value, window: last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        per_slice=lambda value, order: max_by(value, when(value.isNotNull(), order)),
        combine=coalesce,
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the first non-null value after the current row."""
    return WindowMeasure(
        value,
        over=lambda value, window: call_function(
            "lead", value, lit(1), lit(None), lit(True)
        ).over(window),
        per_slice=lambda value, order: min_by(value, when(value.isNotNull(), order)),
        combine=coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the running sum of the preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        over=lambda value, window: zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        per_slice=lambda value, order: F.sum(value),
        combine=lambda slice_sum, carried_sum: slice_sum + carried_sum,
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the running maximum of the preceding rows (null for the first row)."""
    return WindowMeasure(
        value,
        over=lambda value, window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        per_slice=lambda value, order: F.max(value),
        combine=greatest,
    )


class OrderedGroups:
    """Evaluate window measures over ``rows``, partitioned by ``keys`` and sorted by ``order_by``.

    Keys must not be null, and ``order_by`` must be unique within each group. Large groups are estimated once, and
    the estimate is reused by every scan over the same rows or a subset of them.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        identity: Sequence[str] = (),
    ):
        """If ``rows`` lacks the ordering columns so far, pass columns that are unique per group as ``identity``."""
        self._keys = list(keys)
        self._order = list(order_by)
        self._large = self._large_groups(rows, identity or order_by)

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Return ``rows`` with an additional column for each measure."""
        if self._large is None:
            return self._windowed(rows, self._keys, measures)
        rows = materialize(rows, "ordered_rows")
        small_group_rows = rows.join(broadcast(self._large), self._keys, "left_anti")
        large_group_rows = rows.join(broadcast(self._large), self._keys, "left_semi")
        return self._windowed(small_group_rows, self._keys, measures).unionByName(
            self._sliced(large_group_rows, measures)
        )

    def _large_groups(
        self, rows: DataFrame, identity: Sequence[str]
    ) -> DataFrame | None:
        """Estimate the keys of groups too large for one task from a fixed-rate hash sample. Affects performance only."""
        max_rows = max_group_rows(rows.sparkSession)
        rows_per_sample = max(1, max_rows // _SAMPLES_PER_LARGE_GROUP)
        sampled = rows.filter(
            xxhash64(*self._keys, *identity) >= 2**63 - 2**64 // rows_per_sample
        )
        large_group_counts = (
            sampled.groupBy(*self._keys)
            .count()
            .filter(col("count") * rows_per_sample > max_rows)
        )
        largest_groups = (
            large_group_counts.orderBy(desc("count"))
            .limit(_MAX_SPLIT_GROUPS)
            .select(*self._keys)
        )
        keys = largest_groups.toArrow()
        return (
            rows.sparkSession.createDataFrame(keys, largest_groups.schema)
            if len(keys)
            else None
        )

    def _windowed(
        self, rows: DataFrame, keys: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )

    def _sliced(self, rows: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        slice_key = [*self._keys, "_slice"]
        slice_count = get_shuffle_partitions(rows.sparkSession)
        range_partitioned = rows.repartitionByRange(
            slice_count, *self._keys, *self._order
        )
        # Range boundaries are nondeterministic across evaluations, so materialize the slice ids before using them.
        sliced = materialize(
            range_partitioned.withColumn("_slice", spark_partition_id()), "sliced_rows"
        )

        order_key = struct(*self._order)
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        summaries = sliced.groupBy(*slice_key).agg(
            *(
                measure.per_slice(measure.value, order_key).alias(name)
                for name, measure in measures.items()
            )
        )
        carry_columns = (
            measure.over(col(name), cross_slice_window).alias(name)
            for name, measure in measures.items()
        )
        carry_values = summaries.select(
            *slice_key, struct(*carry_columns).alias("_carried")
        )

        within_slices = self._windowed(
            sliced.repartitionById(slice_count, "_slice"), slice_key, measures
        )
        # Safe to broadcast: there is at most one summary row per slice, plus one per large group.
        joined = within_slices.join(broadcast(carry_values), slice_key)
        return joined.withColumns(
            {
                name: measure.combine(col(name), col("_carried")[name])
                for name, measure in measures.items()
            }
        ).drop("_slice", "_carried")
