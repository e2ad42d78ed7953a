"""Contact table backed by Parquet data in the Spark catalog.

Accepted and quarantined rows share one batch table, partitioned by ``part`` and role. A single write therefore splits a
load between the two, and a single catalog operation publishes both. Updates are merge-on-read: they write only the new
row versions plus *positional deletes* (the ``gone_*`` parts), which readers apply with an anti join.

Each index is a separate table, ``<name>__by_<column>``, and the primary key is a key-only index on ``list_id``. Index
bounds are published atomically with the rows, so a lookup never sees entries from a failed write.
"""

import threading
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from rolebook import storage
from rolebook.functions.frames import union_all
from rolebook.operators import contacts, keys, pruning
from rolebook.operators.skew import anti_join, semi_join
from rolebook.schemas import (
    CONTACT_COLUMNS,
    CONTACT_SCHEMA,
    INDEXED_COLUMNS,
    KEY_SCHEMA,
    RECORD_KEY,
    TRACED_SCHEMA,
    indexed_column,
)
from rolebook.session import run_concurrently
from rolebook.targets.base import TableError, Target
from rolebook.targets.batches import (
    Batch,
    BatchTable,
    Partition,
    PartitionFilter,
    TableSnapshot,
)
from rolebook.targets.indexes import Index, IndexTable
from rolebook.workspace import materialize, generate_id

_ROWS = "rows"
_QUARANTINE = "quarantine"
_GONE = "gone_"
_PARTITION_BY = ("part", "role_type")
_LAYOUT_DDL = (
    "file_no bigint, row_no bigint, bucket string, low string, high string, part string"
)
_AUDIT_COLUMNS = ("load_id", "insert_timestamp", "update_timestamp")
_KEY_COLUMN = "list_id"
_INDEXABLE_COLUMNS = (*INDEXED_COLUMNS, _KEY_COLUMN)
# Spark's output file names are unique per task and write.
_FILE_NO_EXPR = "xxhash64(_metadata.file_name)"
_VIEW_QUERY = f"""SELECT {", ".join(CONTACT_COLUMNS)}
    FROM (SELECT *, {_FILE_NO_EXPR} AS own_file FROM {{store}} WHERE part = '{_ROWS}')
    ANTI JOIN (SELECT file_no AS gone_file, row_no AS gone_row FROM {{store}} WHERE part = '{_GONE}{_ROWS}')
    ON own_file = gone_file AND row_no = gone_row"""


class ContactTable(Target):
    """A contact table with snapshot reads: each DataFrame reflects the table as of when the DataFrame was created.

    ``location`` is only used by :meth:`create` and defaults to a folder in the session's warehouse directory.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        super().__init__(spark, name)
        self._location = location
        self._table = BatchTable(spark, name, _PARTITION_BY)
        self._key_lock = threading.Lock()

    @property
    def records(self) -> str:
        properties = self._table.properties()
        return f"{properties['folder']}/records/{properties['emptied']}"

    def exists(self) -> bool:
        return self._table.exists()

    def create(self) -> None:
        self._table.create(
            self._location
            or f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name}",
            StructType([*TRACED_SCHEMA, *StructType.fromDDL(_LAYOUT_DDL)]),
            _VIEW_QUERY,
            emptied=generate_id(),
        )

    def drop(self) -> None:
        index_tables = self._index_tables(_INDEXABLE_COLUMNS)
        self._table.drop()
        for table in index_tables:
            table.drop()

    def truncate(self) -> None:
        self._table.publish([], retire=lambda partition: True)
        # Switch to a new job metadata folder so that an earlier load cannot resume as if its rows still existed.
        self._table.set_properties(emptied=generate_id())

    def read(self) -> DataFrame:
        return self.traced().selectExpr(*CONTACT_COLUMNS)

    def traced(self, with_quarantine: bool = False) -> DataFrame:
        """Return the table's rows with their lineage and storage location (``segment`` and ``position``)."""
        return _present(
            self._table.state(), [_ROWS, _QUARANTINE] if with_quarantine else [_ROWS]
        )

    def quarantine(self) -> DataFrame:
        return _present(self._table.state(), [_QUARANTINE]).selectExpr(
            *TRACED_SCHEMA.names
        )

    def append(self, df: DataFrame, quarantine_once: bool = False) -> DataFrame:
        """Append rows. With ``quarantine_once``, rejected rows that are already quarantined are not added again."""
        df = self._validated(df)
        if not self.has_primary_key():
            return self._store(df, quarantine_once=quarantine_once)
        # Without the lock, two concurrent loads could both pass the key check and insert the same key.
        with self._key_lock:
            return self._store(
                keys.reject_key_conflicts(df, self.taken_keys),
                quarantine_once=quarantine_once,
            )

    def replace(self, df: DataFrame, role_type: int | None = None) -> DataFrame:
        """Atomically overwrite all rows, or those of one role, with ``df``. The quarantine is only appended to."""
        df = self._validated(df)
        if self.has_primary_key():
            df = keys.reject_key_conflicts(df)

        def should_overwrite(partition: Partition) -> bool:
            matches_role = role_type is None or partition["role_type"] == str(role_type)
            return matches_role and not partition["part"].endswith(_QUARANTINE)

        return self._store(df, quarantine_once=True, retire=should_overwrite)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        additions: DataFrame | None = None,
        with_quarantine: bool = False,
    ) -> DataFrame:
        """Atomically update, delete and insert rows. Only affected rows are written, and the written rows are returned.

        ``transform`` maps each row of :meth:`traced` to its new state and flags it in a boolean ``changed`` or
        ``deleted`` column. It may omit unflagged rows.
        """
        snapshot = self._table.state()
        parts = [_ROWS, _QUARANTINE] if with_quarantine else [_ROWS]
        before_image = struct(
            *(CONTACT_COLUMNS if self.indexed_columns() else RECORD_KEY)
        )
        # Existing positional deletes are applied afterwards, to the few flagged rows rather than the whole table.
        flagged_df = _with_marker_columns(
            transform(
                _with_row_position(_read_parts(snapshot, parts)).withColumn(
                    "was", before_image
                )
            )
        )
        # Deleted rows have no new state. Nulling their columns keeps a second copy out of the transform's joins.
        flagged_df = flagged_df.withColumns(
            {name: F.expr(f"if(deleted, NULL, {name})") for name in TRACED_SCHEMA.names}
        )
        affected_df = _exclude_deleted(
            materialize(flagged_df.filter("changed OR deleted"), "touched_rows"),
            snapshot,
            parts,
        )
        updated_df = affected_df.filter("NOT deleted").drop(
            "segment", "position", "deleted", "was"
        )

        def find_existing_keys_after_update(candidates_df: DataFrame) -> DataFrame:
            unaffected_keys_df = anti_join(
                self.taken_keys(candidates_df),
                _to_index_tombstones(affected_df),
                RECORD_KEY,
            )
            updated_keys_df = semi_join(
                contacts.accepted(updated_df).select(*RECORD_KEY),
                candidates_df,
                RECORD_KEY,
            )
            return union_all([unaffected_keys_df, updated_keys_df])

        output_dfs = [updated_df]
        if additions is not None:
            additions = self._validated(additions)
            output_dfs.append(
                keys.reject_key_conflicts(additions, find_existing_keys_after_update)
                if self.has_primary_key()
                else additions
            )
        return self._store(
            union_all(output_dfs), affected_df, quarantine_once=not with_quarantine
        )

    def compact(self) -> None:
        """Rewrite the table, its quarantine and its indexes into full-size files, purging deleted rows.

        Run this after many small appends, or once updates have affected more than a small fraction of the rows. The
        output is sorted by ``address_id``, so that updating a few addresses reads only a few Parquet pages.
        """
        df = self.traced(with_quarantine=True).repartitionByRange(
            "segment", "address_id", "position"
        )
        df = df.drop("segment", "position")
        self._store(
            df,
            quarantine_once=False,
            retire=lambda partition: True,
            sort_by="address_id",
        )

    def unused_folders(self) -> list[str]:
        """List orphaned data and index folders. They are safe to delete while no job is reading or writing the table."""
        folder = f"{self._table.properties()['folder']}/indexes"
        active_paths = {
            f"{partition['part']}/batch={partition['batch']}"
            for partition in self._table.partitions()
        }
        all_paths = storage.matching(self.spark, folder, "*/batch=*")
        return [
            *self._table.unused_folders(),
            *(f"{folder}/{path}" for path in all_paths if path not in active_paths),
        ]

    def has_primary_key(self) -> bool:
        return _KEY_COLUMN in self._maintained()

    def drop_primary_key(self) -> None:
        self._stop_maintaining(_KEY_COLUMN)

    def taken_keys(self, candidates_df: DataFrame) -> DataFrame:
        return self._index(_KEY_COLUMN).matching(candidates_df, also_by=["role_type"])

    def _enforce_primary_key(self) -> None:
        self._start_maintaining([_KEY_COLUMN])

    def indexed_columns(self) -> list[str]:
        return [column for column in self._maintained() if column != _KEY_COLUMN]

    def create_index(self, column: str) -> None:
        """Build a covering index sorted by ``column``. Later writes update it incrementally."""
        self.create_indexes([column])

    def create_indexes(self, columns: Sequence[str] = INDEXED_COLUMNS) -> None:
        self._start_maintaining([indexed_column(column) for column in columns])

    def drop_index(self, column: str) -> None:
        """Drop the index on ``column`` if it exists."""
        self._stop_maintaining(indexed_column(column))

    def index(self, column: str) -> Index:
        """Return a snapshot of the index on ``column``, for lookups by any number of values or ranges."""
        return self._index(indexed_column(column))

    def find(self, column: str, low: Any, high: Any = None) -> DataFrame:
        """Return rows where ``column`` equals ``low``, or is in ``[low, high]``. Uses an index if one exists."""
        column = indexed_column(column)
        bounds = (low, low if high is None else high)
        if column in self.indexed_columns():
            return self._index(column).between(*bounds)
        return self.read().filter(col(column).between(*map(pruning.literal, bounds)))

    def _maintained(self) -> list[str]:
        properties = self._table.properties()
        return [
            column
            for column in _INDEXABLE_COLUMNS
            if properties.get(_index_part_name(column)) == "current"
        ]

    def _start_maintaining(self, columns: Sequence[str]) -> None:
        if missing := sorted(set(columns) - set(self._maintained())):
            run_concurrently(self.spark, IndexTable.create, self._index_tables(missing))
            parts = [_index_part_name(column) for column in missing]
            entries_df = self.traced().selectExpr(
                *CONTACT_COLUMNS, "xxhash64(position) AS serial", "1 AS sign"
            )
            self._table.publish(
                self._enter(entries_df, missing),
                retire=lambda partition: partition["part"] in parts,
            )
            self._table.set_properties(**dict.fromkeys(parts, "current"))

    def _stop_maintaining(self, column: str) -> None:
        if column in self._maintained():
            part, (table,) = _index_part_name(column), self._index_tables([column])
            self._table.set_properties(**{part: "dropped"})
            self._table.publish([], retire=lambda partition: partition["part"] == part)
            table.drop()

    def _index_tables(self, columns: Sequence[str]) -> list[IndexTable]:
        folder = f"{self._table.properties()['folder']}/indexes"

        def get_index_table(column: str) -> IndexTable:
            part = _index_part_name(column)
            schema = KEY_SCHEMA if column == _KEY_COLUMN else CONTACT_SCHEMA
            return IndexTable(
                self.spark, f"{self.name}__{part}", f"{folder}/{part}", column, schema
            )

        return list(map(get_index_table, columns))

    def _index(self, column: str) -> Index:
        if column not in self._maintained():
            raise TableError(f"table {self.name} has no index on {column}")
        snapshot, part, (table,) = (
            self._table.state(),
            _index_part_name(column),
            self._index_tables([column]),
        )
        batch_ids = sorted(
            {
                partition["batch"]
                for partition in snapshot.partitions
                if partition["part"] == part
            }
        )
        return table.at(
            batch_ids,
            _read_parts(snapshot, [part]),
            _has_part(snapshot, [_GONE + _ROWS]),
        )

    def _enter(self, changes_df: DataFrame, columns: Sequence[str]) -> list[Partition]:
        """Write ``changes_df`` to the indexes on ``columns``. The entries become visible once the returned bounds
        partitions are published."""
        batch_id = generate_id()
        non_null_counts = changes_df.agg(
            *(count(column).alias(column) for column in columns)
        ).first()

        def write_entries(table: IndexTable) -> DataFrame:
            return table.add(
                changes_df, non_null_counts[table.column], batch_id
            ).withColumn("part", lit(_index_part_name(table.column)))

        bounds_dfs = run_concurrently(
            self.spark,
            write_entries,
            self._index_tables(
                [column for column in columns if non_null_counts[column]]
            ),
        )
        return (
            self._table.write(union_all(bounds_dfs), batch=batch_id).partitions
            if bounds_dfs
            else []
        )

    def _store(
        self,
        df: DataFrame,
        *replaced_dfs: DataFrame,
        quarantine_once: bool,
        retire: PartitionFilter | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Write validated rows and positional deletes for ``replaced_dfs``, update the indexes with both, and
        publish everything atomically, replacing the partitions that match ``retire``.
        """
        routed_df = df.selectExpr(
            "*", f"if(reason IS NULL, '{_ROWS}', '{_QUARANTINE}') AS part"
        )
        if sort_by:
            routed_df = routed_df.sortWithinPartitions(*_PARTITION_BY, sort_by)
        delete_exprs = (
            f"'{_GONE}' || segment.part AS part",
            "segment.role_type",
            "position.*",
        )
        delete_dfs = (
            replaced_df.selectExpr(*delete_exprs) for replaced_df in replaced_dfs
        )
        batch = self._table.write(
            union_all(
                [
                    routed_df.withColumn("row_no", monotonically_increasing_id()),
                    *delete_dfs,
                ]
            )
        )
        new_partitions = (
            self._without_known_refusals(batch) if quarantine_once else batch.partitions
        )
        if columns := self._maintained():
            new_entries_df = batch.rows.filter(col("part") == _ROWS).selectExpr(
                *CONTACT_COLUMNS, "row_no AS serial", "1 AS sign"
            )
            new_partitions = [
                *new_partitions,
                *self._enter(
                    union_all(
                        [new_entries_df, *map(_to_index_tombstones, replaced_dfs)]
                    ),
                    columns,
                ),
            ]
        self._table.publish(new_partitions, retire)
        return batch.rows.filter(col("part").isin(_ROWS, _QUARANTINE)).select(
            *df.columns
        )

    def _without_known_refusals(self, batch: Batch) -> list[Partition]:
        """Return the batch's partitions, with its rejected rows deduplicated against the existing quarantine."""
        other_partitions = [
            partition
            for partition in batch.partitions
            if partition["part"] != _QUARANTINE
        ]
        if other_partitions == batch.partitions or all(
            partition["part"] != _QUARANTINE for partition in self._table.partitions()
        ):
            return batch.partitions
        dedup_key = struct(
            *(name for name in TRACED_SCHEMA.names if name not in _AUDIT_COLUMNS)
        ).alias("refusal")
        rejected_df = batch.rows.filter(f"part = '{_QUARANTINE}'").select(
            "*", dedup_key
        )
        newly_rejected_df = anti_join(
            rejected_df, self.quarantine().select(dedup_key), ["refusal"]
        ).drop("refusal")
        return [*other_partitions, *self._table.write(newly_rejected_df).partitions]


def _index_part_name(column: str) -> str:
    return f"by_{column}"


def _read_parts(snapshot: TableSnapshot, parts: Sequence[str]) -> DataFrame:
    return snapshot.rows(lambda partition: partition["part"] in parts)


def _has_part(snapshot: TableSnapshot, parts: Sequence[str]) -> bool:
    return any(partition["part"] in parts for partition in snapshot.partitions)


def _with_row_position(df: DataFrame) -> DataFrame:
    position_expr = f"struct({_FILE_NO_EXPR} AS file_no, row_no) AS position"
    return df.selectExpr(
        *TRACED_SCHEMA.names, "struct(part, role_type) AS segment", position_expr
    )


def _exclude_deleted(
    df: DataFrame, snapshot: TableSnapshot, parts: Sequence[str]
) -> DataFrame:
    delete_parts = [_GONE + part for part in parts]
    if not _has_part(snapshot, delete_parts):
        return df
    join_condition = F.expr("position.file_no = file_no AND position.row_no = row_no")
    return df.join(
        _read_parts(snapshot, delete_parts).select("file_no", "row_no"),
        join_condition,
        "left_anti",
    )


def _present(snapshot: TableSnapshot, parts: Sequence[str]) -> DataFrame:
    return _exclude_deleted(
        _with_row_position(_read_parts(snapshot, parts)), snapshot, parts
    )


def _with_marker_columns(df: DataFrame) -> DataFrame:
    flag_exprs = {
        name: f"coalesce({name}, false)" if name in df.columns else "false"
        for name in ("changed", "deleted")
    }
    return df.withColumns({name: F.expr(expr) for name, expr in flag_exprs.items()})


def _to_index_tombstones(replaced_df: DataFrame) -> DataFrame:
    """Convert the before images of replaced rows into tombstones that cancel their index entries."""
    accepted_df = replaced_df.filter(col("segment.part") == _ROWS)
    return accepted_df.selectExpr("was.*", "xxhash64(position) AS serial", "-1 AS sign")
