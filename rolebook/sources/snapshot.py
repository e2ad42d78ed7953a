"""Immutable snapshots of the nine source tables, so that multiple loads see the same source state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from rolebook import storage
from rolebook.functions.frames import literal_rows, union_all
from rolebook.schemas import SOURCE_TABLES
from rolebook.session import run_concurrently
from rolebook.sources.base import Source
from rolebook.sources.files import FolderSource
from rolebook.workspace import generate_id, save


def stage_snapshot(source: Source, base_dir: str) -> DataFrame:
    """Copy the source tables unchanged into a new snapshot under ``base_dir`` and return its manifest.

    The manifest is written after all nine tables are copied. Only then does the snapshot replace the previous one.
    """
    spark, snapshot_id = source.spark, generate_id()
    tables = dict(zip(SOURCE_TABLES, source.tables(*SOURCE_TABLES)))
    staged_dfs = run_concurrently(
        spark,
        lambda name: save(tables[name], f"{base_dir}/{snapshot_id}/{name}.parquet"),
        tables,
    )
    manifest = save(
        _compute_table_stats(dict(zip(tables, staged_dfs))),
        f"{base_dir}/{snapshot_id}/manifest",
    )
    storage.write_next_version(
        spark, f"{base_dir}/published", {"snapshot": snapshot_id}
    )
    return manifest


def open_snapshot(spark: SparkSession, base_dir: str) -> FolderSource:
    """Open the latest complete snapshot under ``base_dir``."""
    latest_version = storage.read_latest_version(spark, f"{base_dir}/published")
    if latest_version is None:
        raise FileNotFoundError(f"{base_dir} holds no complete snapshot")
    return FolderSource(spark, f"{base_dir}/{latest_version['snapshot']}")


def _compute_table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row counts, key counts and the maximum SCN per table. Each table's first column is its key."""
    keys_df = union_all(
        df.select(
            lit(name).alias("table_name"),
            col(df.columns[0]).alias("key"),
            lit(1).alias("weight"),
            *({"scn"} & set(df.columns)),
        )
        for name, df in tables.items()
    )
    placeholders_df = literal_rows(
        keys_df.sparkSession,
        [(name, 0) for name in tables],
        "table_name string, weight int",
    )
    return (
        union_all([keys_df, placeholders_df])
        .groupBy("table_name")
        .agg(
            F.sum("weight").alias("row_count"),
            expr("sum(if(key IS NULL, weight, 0)) AS null_keys"),
            count_distinct("key").alias("distinct_keys"),
            F.max("scn").alias("max_scn"),
        )
    )
