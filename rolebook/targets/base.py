"""Common interface that every contact table backend exposes to jobs."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rolebook.database import DatabaseErrorInfo
from rolebook.operators import contacts, keys
from rolebook.operators.chunks import Chunk, ChunkPlan
from rolebook.schemas import INDEXED_COLUMNS, check_schema
from rolebook.workspace import generate_id, save

log = logging.getLogger(__name__)

NULL_KEY = "null_key"


class TableError(RuntimeError):
    """Raised when a table is missing or conflicts with an existing one."""


def validate_table_name(name: str) -> str:
    """Validate and lowercase a table name. Names are interpolated into SQL, so only unquoted, optionally qualified
    identifiers are allowed."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid table name")
    return name.lower()


def sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


@dataclass(frozen=True)
class KeyCheckResult:
    """The result of an attempt to add the primary key."""

    added: bool
    repeated_keys: DataFrame


class Target(ABC):
    """A persistent contact table with its quarantine and a folder for job metadata."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = validate_table_name(name)

    @property
    @abstractmethod
    def records(self) -> str:
        """The job metadata folder, which holds plans, progress and reports."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def create(self) -> None:
        """Create the empty table with its fifteen columns. Fails if it already exists."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the table. Fails if it does not exist."""

    @abstractmethod
    def truncate(self) -> None:
        """Delete all rows, including quarantined ones. The schema, primary key and indexes are preserved."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's rows."""

    @abstractmethod
    def quarantine(self) -> DataFrame:
        """Return the rows rejected by or removed from the table, with their lineage and rejection reason."""

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame:
        """Append rows atomically and return them as written, each with its ``reason``.

        Rows that already have a rejection reason, have a null key or violate an enforced primary key are quarantined.
        """

    @abstractmethod
    def create_index(self, column: str) -> None:
        """Create an index on a searchable column (case-insensitive) if it does not already exist."""

    @abstractmethod
    def has_primary_key(self) -> bool: ...

    @abstractmethod
    def drop_primary_key(self) -> None:
        """Drop the primary key constraint if it exists."""

    @abstractmethod
    def taken_keys(self, candidates_df: DataFrame) -> DataFrame:
        """Return the keys in ``candidates_df`` that already exist in the table. Requires an enforced primary key."""

    @abstractmethod
    def _enforce_primary_key(self) -> None: ...

    def append_chunks(
        self, df: DataFrame, load_id: str, plans: Sequence[ChunkPlan]
    ) -> tuple[DataFrame, dict[Chunk, DatabaseErrorInfo]]:
        """Append the rows of a load. Return the written rows and the database error for each failed chunk."""
        return self.append(df), {}

    def add_primary_key(self) -> KeyCheckResult:
        """Enforce (role_type, list_id) as the primary key unless there are duplicate keys. Never modifies rows."""
        duplicate_keys_df = self.save_report(
            "repeated_keys", keys.repeated_keys(self.read())
        )
        added = duplicate_keys_df.isEmpty()
        if added and not self.has_primary_key():
            self._enforce_primary_key()
        log.info(
            "primary key of %s %s",
            self.name,
            "added" if added else "not added, as some keys are repeated",
        )
        return KeyCheckResult(added, duplicate_keys_df)

    def create_indexes(self) -> None:
        """Create indexes on all seven searchable columns."""
        for column in INDEXED_COLUMNS:
            self.create_index(column)

    def save_report(self, report_type: str, report_df: DataFrame) -> DataFrame:
        """Write a report to the job metadata folder and return the persisted copy."""
        return save(report_df, f"{self.records}/{report_type}/{generate_id()}")

    @staticmethod
    def _validated(df: DataFrame) -> DataFrame:
        check_schema("stored_contacts", df.schema)
        return contacts.reject_where(
            df, expr("role_type IS NULL OR list_id IS NULL"), NULL_KEY
        )
