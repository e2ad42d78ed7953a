"""Aggregations over any number of overlapping ranges, without a range join between rows and ranges.

For repeated batches of ranges over 64-bit positions, weights are pre-aggregated once into a tree of cells: level 0
holds single positions, and each higher cell covers 256 adjacent cells. The prefix sum at a position is the sum of its
cell's preceding siblings on each of the eight levels, found with an equi-join. A single batch, over values of any type,
needs only one sweep-line pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from rolebook.functions.frames import union_all
from rolebook.operators.ordered import OrderedGroups, max_before, sum_before

_LEVELS, _BITS_PER_LEVEL = 8, 8
_SIBLING_KEYS = ["axis", "level", "parent"]
# Sweep-line event types, in processing order for equal values: interval start, query, interval end.
_BEGINS, _ASKS, _ENDS = range(3)


def _explode_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one per tree level, with the ``cell`` containing ``position`` and its ``parent``."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {_LEVELS - 1})) AS level"
    ).selectExpr(
        "*",
        f"shiftright(position, {_BITS_PER_LEVEL} * level) AS cell",
        f"if(level = {_LEVELS - 1}, 0, shiftright(position, {_BITS_PER_LEVEL} * (level + 1))) AS parent",
    )


def build_weight_tree(points: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum ``weight_cols`` per tree cell. ``points`` must have ``axis`` and ``position`` columns."""
    cells = _explode_levels(points.filter("position IS NOT NULL"))
    return cells.groupBy(*_SIBLING_KEYS, "cell").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def decompose_ranges(
    ranges: DataFrame, tree: DataFrame, key: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Return signed partial sums that add up, per ``key``, to the weights in the half-open range ``[start, stop)``.

    Ranges that are empty, reversed or have a null bound produce no rows.
    """
    bounds = ranges.filter("start < stop").selectExpr(
        key, "axis", "stack(2, start, -1, stop, 1) AS (position, sign)"
    )
    siblings = (
        _explode_levels(bounds)
        .withColumnRenamed("cell", "own_cell")
        .join(tree, _SIBLING_KEYS)
    )
    return siblings.filter("cell < own_cell").selectExpr(
        key, *(f"sign * {name} AS {name}" for name in weight_cols)
    )


def filter_overlapping(spans: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the rows of ``spans`` that overlap at least one row of ``intervals``.

    Both inputs have inclusive ``low`` and ``high`` bounds. Rows with reversed or null bounds overlap nothing. A span
    matches if any interval that starts at or before its ``high`` ends at or after its ``low``.
    """
    spans = spans.filter("low <= high")
    intervals = intervals.filter("low <= high")
    starts = intervals.selectExpr("0 AS axis", "low AS value", "high AS reach")
    queries = spans.selectExpr(
        "0 AS axis", "high AS value", "struct(*) AS span", "xxhash64(*) AS turn"
    )
    # Start events have a null tie-breaker (`turn`), so they sort before queries at the same value.
    ordered_groups = OrderedGroups(
        union_all([starts, queries]), ["axis"], ["value", "turn"]
    )
    events = union_all(
        [starts.groupBy("axis", "value").agg(F.max("reach").alias("reach")), queries]
    )
    scanned = ordered_groups.scan(events, farthest=max_before(col("reach")))
    return scanned.filter("farthest >= span.low").select("span.*")


def sum_overlapping_weights(
    spans: DataFrame, intervals: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``spans``, each with ``weight_cols`` summed over the ``intervals`` that overlap it.

    Bounds are treated as in :func:`filter_overlapping`. Each total is the weight of the intervals that start at or
    before the span's ``high``, minus the weight of those that end before its ``low``.
    """
    boundaries = (
        intervals.filter("low <= high")
        .selectExpr(
            *weight_cols, f"stack(2, low, {_BEGINS}, high, {_ENDS}) AS (value, event)"
        )
        .groupBy("value", "event")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
    )
    queries = spans.selectExpr(
        "struct(*) AS span", f"{_ASKS} AS event", "xxhash64(*) AS turn"
    )
    queries = queries.selectExpr(
        "*", "stack(2, span.low, false, span.high, true) AS (value, is_high)"
    )
    events = union_all([boundaries, queries]).withColumn("axis", lit(0))
    running_sums = {
        f"{name}_{event}": sum_before(when(col("event") == event, col(name)))
        for name in weight_cols
        for event in (_BEGINS, _ENDS)
    }
    scanned = OrderedGroups(events, ["axis"], ["value", "event", "turn"]).scan(
        events, **running_sums
    )
    difference_sql = (
        f"max_by({{0}}_{_BEGINS}, is_high) - min_by({{0}}_{_ENDS}, is_high)".format
    )
    totals = (
        expr(f"if(span.low <= span.high, {difference_sql(name)}, 0) AS {name}")
        for name in weight_cols
    )
    return (
        scanned.filter(col("event") == _ASKS)
        .groupBy("span")
        .agg(*totals)
        .select("span.*", *weight_cols)
    )
