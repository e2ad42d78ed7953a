"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS = "spark.rolebook.maxGroupRows"
INDEX_FILE_ROWS = "spark.rolebook.indexFileRows"


def create_session_builder(app_name: str = "rolebook") -> SparkSession.Builder:
    """Return a session builder with the configuration that the jobs are tuned for."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Avoid rendering a verbose plan on every AQE update, since the UI is disabled.
            "spark.sql.ui.explainMode": "simple",
            # No job adds classes to its session, and a per-session class loader slows down all code generation.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. Larger groups are split without affecting results."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def get_index_file_rows(spark: SparkSession) -> int:
    """Return the target row count per index file, which is roughly the number of rows scanned per lookup value."""
    return int(spark.conf.get(INDEX_FILE_ROWS, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
