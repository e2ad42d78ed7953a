"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, e.g. for report rows that must appear even on empty input."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=schema.names), schema)


def file_row_position() -> Column:
    """Return a row's Parquet file hash and row index, which distinguish duplicates and are stable across retries."""
    return expr(
        "struct(xxhash64(_metadata.file_path) AS file_no, _metadata.row_index AS row_no)"
    )
