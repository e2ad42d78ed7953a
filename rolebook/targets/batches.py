"""Atomic publishing of Parquet data through the Spark catalog, so that readers never see a partial write.

Readers query a view over an external *backing table* (the store), which has one group of partitions per written batch.
A batch becomes visible when its partitions are registered. To remove partitions, a new version of the backing table is
created with the retained ones and the view is repointed to it. Files are never modified or deleted, so running queries
are unaffected.
"""

import json
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from rolebook import storage
from rolebook.targets.base import TableError, validate_table_name, sql_literal
from rolebook.workspace import generate_id

# Spark registers up to this many partitions per catalog call. Larger batches are published via a new backing table.
_PARTITIONS_PER_CALL = 100
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STORE_NAME = re.compile(r"[\w.]+__store_(\d+)")

# Threads within a process may publish concurrently. Across processes, a table must have one writer at a time.
_catalog_lock = threading.Lock()

Partition = dict[str, str | None]
PartitionFilter = Callable[[Partition], bool]


@dataclass(frozen=True)
class Batch:
    """The output of a single write. ``rows`` reads it back, including any columns not in the table schema."""

    partitions: list[Partition]
    rows: DataFrame


@dataclass(frozen=True)
class TableSnapshot:
    """A point-in-time snapshot of the published partitions, unaffected by later changes to the table."""

    partitions: list[Partition]
    _reader: DataFrameReader
    _data_folder: str

    def rows(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the partitions that match ``partition_filter``, including their partition columns."""
        paths = (
            f"{self._data_folder}/{_format_partition_path(partition)}"
            for partition in filter(partition_filter, self.partitions)
        )
        return self._reader.option("basePath", self._data_folder).parquet(*paths)


@dataclass(frozen=True)
class _ViewMetadata:
    query: str
    properties: dict[str, str]
    store_no: int

    @property
    def data_folder(self) -> str:
        return f"{self.properties['folder']}/data"


class BatchTable:
    def __init__(
        self, spark: SparkSession, name: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.name = validate_table_name(name)
        self._partition_by = tuple(partition_by)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(
        self, location: str, schema: StructType, view_query: str, **properties: str
    ) -> None:
        """Create the empty table. ``view_query`` defines the view, with ``{store}`` in place of the backing table."""
        if self.exists():
            raise TableError(f"table {self.name} already exists")
        folder = storage.qualify_path(self.spark, location)
        view = _ViewMetadata(
            view_query.format(store=self._store(0)),
            {"folder": folder, **properties},
            store_no=0,
        )
        storage.make_folder(self.spark, view.data_folder)
        self._create_store(0, schema, view.data_folder)
        self.spark.sql(
            f"CREATE VIEW {self.name} TBLPROPERTIES ({_format_properties(view.properties)}) AS {view.query}"
        )

    def drop(self) -> None:
        """Drop the view and its backing tables from the catalog."""
        current_version = self._view().store_no
        self.spark.sql(f"DROP VIEW {self.name}")
        for version in range(max(current_version - 1, 0), current_version + 2):
            self._forget_store(version)

    def properties(self) -> dict[str, str]:
        return self._view().properties

    def set_properties(self, **properties: str) -> None:
        with _catalog_lock:
            self.spark.sql(
                f"ALTER VIEW {self.name} SET TBLPROPERTIES ({_format_properties(properties)})"
            )

    def partitions(self) -> list[Partition]:
        with _catalog_lock:
            return self._partitions_of(self._view().store_no)

    def state(self) -> TableSnapshot:
        with _catalog_lock:
            view = self._view()
            reader = self.spark.read.schema(
                self.spark.table(self._store(view.store_no)).schema
            )
            return TableSnapshot(
                self._partitions_of(view.store_no), reader, view.data_folder
            )

    def published(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        return self.state().rows(partition_filter)

    def write(self, df: DataFrame, **static_partitions: str) -> Batch:
        """Write a new batch, which is not visible to readers until it is published.

        Pass leading partition columns with a constant value as ``static_partitions``. Otherwise Spark sorts by them
        and loses the existing row order. A ``batch`` ID is generated unless one is passed the same way.
        """
        data_folder = self._view().data_folder
        static_spec = {"batch": generate_id(), **static_partitions}
        dynamic_columns = [
            name for name in self._partition_by if name not in static_spec
        ]
        folder = f"{data_folder}/{_format_partition_path(static_spec)}"
        df.write.partitionBy(*dynamic_columns).parquet(folder, compression="zstd")
        written_paths = storage.matching(
            self.spark,
            data_folder,
            _format_partition_path(static_spec | dict.fromkeys(dynamic_columns, "*")),
        )
        return Batch(
            [_parse_partition_path(path) for path in written_paths],
            self.spark.read.schema(df.schema).parquet(folder),
        )

    def publish(
        self, new_partitions: Sequence[Partition], retire: PartitionFilter | None = None
    ) -> None:
        """Atomically add ``new_partitions`` and remove the published partitions that match ``retire``."""
        with _catalog_lock:
            view = self._view()
            version = view.store_no
            existing = (
                self._partitions_of(version)
                if retire or len(new_partitions) > _PARTITIONS_PER_CALL
                else []
            )
            retained = [
                partition
                for partition in existing
                if not (retire and retire(partition))
            ]
            if retained == existing and len(new_partitions) <= _PARTITIONS_PER_CALL:
                self._add(version, new_partitions)
                return
            self._create_store(
                version + 1,
                self.spark.table(self._store(version)).drop("batch").schema,
                view.data_folder,
            )
            self._add(version + 1, [*retained, *new_partitions])
            self.spark.sql(
                f"ALTER VIEW {self.name} AS {_STORE_NAME.sub(self._store(version + 1), view.query)}"
            )
            # Keep the backing table that was just superseded for queries already planned against it.
            if version > 0:
                self._forget_store(version - 1)

    def unused_folders(self) -> list[str]:
        """List orphaned partition folders: those that were retired, or written but never published."""
        data_folder = self._view().data_folder
        active_paths = set(map(_format_partition_path, self.partitions()))
        all_paths = storage.matching(
            self.spark,
            data_folder,
            _format_partition_path(dict.fromkeys(("batch", *self._partition_by), "*")),
        )
        return [
            f"{data_folder}/{path}" for path in all_paths if path not in active_paths
        ]

    def _view(self) -> _ViewMetadata:
        if not self.exists():
            raise TableError(f"table {self.name} does not exist")
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )
        raw_properties = metadata.get("table_properties", {})
        if "rolebook.folder" not in raw_properties:
            raise TableError(f"table {self.name} was not created by this library")
        query = metadata["view_text"]
        properties = {
            key.removeprefix("rolebook."): raw_properties[key] for key in raw_properties
        }
        return _ViewMetadata(query, properties, int(_STORE_NAME.search(query)[1]))

    def _store(self, version: int) -> str:
        return f"{self.name}__store_{version}"

    def _partitions_of(self, version: int) -> list[Partition]:
        return [
            _parse_partition_path(row.partition)
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._store(version)}"
            ).collect()
        ]

    def _create_store(self, version: int, schema: StructType, data_folder: str) -> None:
        # A job killed while publishing may have left an orphaned backing table with this version.
        self._forget_store(version)
        self.spark.sql(
            f"CREATE TABLE {self._store(version)} ({schema.toNullable().toDDL()}, batch string) USING parquet "
            f"PARTITIONED BY ({', '.join(['batch', *self._partition_by])}) LOCATION {sql_literal(data_folder)}"
        )

    def _forget_store(self, version: int) -> None:
        backing_table = self._store(version)
        if not self.spark.catalog.tableExists(backing_table):
            return
        if self.spark.catalog.getTable(backing_table).tableType != "EXTERNAL":
            raise TableError(f"table {backing_table} was not created by this library")
        self.spark.sql(f"DROP TABLE {backing_table}")

    def _add(self, version: int, partitions: Sequence[Partition]) -> None:
        specs = (
            ", ".join(
                f"{name} = {sql_literal(value)}" for name, value in partition.items()
            )
            for partition in partitions
        )
        if clauses := " ".join(f"PARTITION ({spec})" for spec in specs):
            self.spark.sql(f"ALTER TABLE {self._store(version)} ADD {clauses}")


def _format_partition_path(partition: Partition) -> str:
    return "/".join(
        f"{name}={_NULL_PARTITION if value is None else value}"
        for name, value in partition.items()
    )


def _parse_partition_path(path: str) -> Partition:
    pairs = (folder.split("=", 1) for folder in path.split("/"))
    return {name: None if value == _NULL_PARTITION else value for name, value in pairs}


def _format_properties(properties: dict[str, str]) -> str:
    return ", ".join(
        f"'rolebook.{key}' = {sql_literal(value)}" for key, value in properties.items()
    )
