"""Helpers for small files and directory listings on any Hadoop file system that Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which resolves to the same location in every process."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``directory`` that match the glob ``pattern``."""
    file_system, path = get_filesystem_and_path(spark, f"{directory}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return sorted("/".join(full_path.split("/")[-depth:]) for full_path in matches)


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    file_system, path = get_filesystem_and_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory, raising if the destination already exists."""
    file_system, src_path = get_filesystem_and_path(spark, src)
    _, dst_path = get_filesystem_and_path(spark, dst)
    if file_system.exists(dst_path):
        raise FileExistsError(dst)
    file_system.mkdirs(dst_path.getParent())
    if not file_system.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file by writing a temporary file and renaming it, so readers never see a partial write."""
    temp_file = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, temp_path = get_filesystem_and_path(spark, temp_file)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    rename(spark, temp_file, path)


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_next_version(spark: SparkSession, directory: str, document: Any) -> None:
    """Write ``document`` as the next versioned JSON file in ``directory``."""
    versions = matching(spark, directory, "*.json")
    next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 0
    write_json(spark, f"{directory}/{next_version:010d}.json", document)


def read_latest_version(spark: SparkSession, directory: str) -> Any | None:
    """Read the latest versioned JSON file in ``directory``, or return None if there is none."""
    versions = matching(spark, directory, "*.json")
    return read_json(spark, f"{directory}/{versions[-1]}") if versions else None
