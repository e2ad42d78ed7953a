"""Scratch storage for intermediate results, kept in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rolebook import storage

_scratch_folders: dict[str, str] = {}


def generate_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dt%H%M%S}_{uuid.uuid4().hex[:12]}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rolebook-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch folder under the shared folder."""
    shared_folder = get_shared_folder(spark)
    scratch_folder = _scratch_folders.setdefault(
        shared_folder, f"{shared_folder}/rolebook_{generate_id()}"
    )
    return f"{scratch_folder}/{prefix}_{uuid.uuid4().hex[:12]}"


def delete_scratch_folders(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames that read from them become unusable."""
    while _scratch_folders:
        file_system, path = storage.get_filesystem_and_path(
            spark, _scratch_folders.popitem()[1]
        )
        file_system.delete(path, True)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute ``rows`` once into scratch storage. This truncates the lineage and gives downstream steps column pruning
    and accurate size statistics for join planning."""
    return save(rows, new_scratch_path(rows.sparkSession, prefix))
