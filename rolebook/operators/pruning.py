"""Runtime filters that express a batch's keys as range predicates for pushdown and data skipping.

A join does not push the other side's keys down to the scan, so even three keys cost a full table scan. Here the keys
are first summarized as a few ranges. Parquet can then skip the files and pages between them, and a database can use
index range scans. The ranges may include extra keys but never miss one, so the join is still required.
"""

from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import IntegralType, StringType

from rolebook.operators.contacts import wall_clock

# A longer predicate would make the stage's generated code too large for the JVM to compile.
MAX_RANGES = 32
_GRID_BITS = 12
_TEXT_BYTES_COMPARED = 16

Range = tuple[Any, Any]


def to_point_spans(df: DataFrame, column: str) -> DataFrame:
    """Convert each value of ``column`` to a single-point span, with ``low`` equal to ``high``."""
    return df.selectExpr(f"{column} AS low", f"{column} AS high")


def build_pushdown_filter(spans: DataFrame, column: str) -> Column:
    """Build a predicate that Spark can push down and that matches every ``column`` value within any of ``spans``."""
    ranges = compute_covering_ranges(spans)
    return reduce(
        or_,
        (col(column).between(literal(low), literal(high)) for low, high in ranges),
        lit(False),
    )


def compute_covering_ranges(spans: DataFrame) -> list[Range]:
    """Return at most ``MAX_RANGES`` ascending ranges that cover all ``spans`` and exclude the widest gaps.

    Bounds are inclusive; a span with reversed or null bounds is empty. Strings are returned as UTF-8 bytes. At most
    about four thousand rows are collected to the driver: beyond that, Spark first merges neighboring spans.
    """
    spans = spans.filter("low <= high").select("low", "high")
    max_spans = 2**_GRID_BITS
    if isinstance(spans.schema["low"].dataType, StringType):
        spans = spans.selectExpr("binary(low) AS low", "binary(high) AS high")
    collected = spans.distinct().take(max_spans + 1)
    ranges = _merge_overlapping_spans(
        collected if len(collected) <= max_spans else _coarsen_spans(spans).collect()
    )
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: _gap_size(ranges[i - 1][1], ranges[i][0]),
        reverse=True,
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip(split_points, split_points[1:])
        if ranges
    ]


def literal(value: Any) -> Column:
    """Build a literal column, converting datetimes to timezone-naive timestamps and bytes to strings."""
    if isinstance(value, datetime):
        return wall_clock(value)
    return (
        lit(value).cast("string")
        if isinstance(value, bytes | bytearray)
        else lit(value)
    )


def _coarsen_spans(spans: DataFrame) -> DataFrame:
    """Merge integer spans into one span per non-empty fixed-width bucket, and spans of other types into one span."""
    bucket_columns = []
    if isinstance(spans.schema["low"].dataType, IntegralType):
        min_low, max_low = spans.agg(F.min("low"), F.max("low")).first()
        bucket_columns = [
            shiftright("low", max((max_low - min_low).bit_length() - _GRID_BITS, 0))
        ]
    return (
        spans.groupBy(*bucket_columns)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .select("low", "high")
    )


def _merge_overlapping_spans(spans: list[Range]) -> list[Range]:
    ranges = []
    for low, high in sorted(spans):
        if ranges and low <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(ranges[-1][1], high)
        else:
            ranges.append((low, high))
    return ranges


def _gap_size(prev_high: Any, next_low: Any) -> Any:
    if isinstance(prev_high, bytes | bytearray):
        prev_high, next_low = (
            int.from_bytes(
                bound[:_TEXT_BYTES_COMPARED].ljust(_TEXT_BYTES_COMPARED, b"\0")
            )
            for bound in (prev_high, next_low)
        )
    return next_low - prev_high
