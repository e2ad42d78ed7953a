"""Scratch tables and the fixed load timestamp that pipelines use by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rolebook.schemas import RECORD_KEY
from rolebook.sources.base import Source
from rolebook.streaming.sinks import StreamTable
from rolebook.targets.catalog import ContactTable
from rolebook.workspace import new_scratch_path

# A fixed load time makes two runs on the same extract comparable row by row.
LOAD_TIME = datetime(2025, 1, 1)

_scratch_table_names: list[str] = []


def allocate_scratch_table(spark: SparkSession, purpose: str) -> StreamTable:
    """Allocate an unused table name and storage location, and register the name for cleanup."""
    location = new_scratch_path(spark, purpose)
    name = location.rsplit("/", 1)[1]
    _scratch_table_names.append(name)
    return StreamTable(name, location)


def drop_scratch_tables(spark: SparkSession) -> None:
    """Drop the scratch tables created by this process from the catalog, along with their indexes."""
    while _scratch_table_names:
        table = ContactTable(spark, _scratch_table_names.pop())
        if table.exists():
            table.drop()


def create_empty_target(
    spark: SparkSession, name: str | None = None, location: str | None = None
) -> ContactTable:
    """Create an empty contact table, as a scratch table if ``name`` is omitted."""
    if name is None:
        scratch_table = allocate_scratch_table(spark, "contacts")
        name = scratch_table.name
        location = location or scratch_table.location
    target = ContactTable(spark, name, location)
    target.create()
    return target


def create_target_from_rows(df: DataFrame) -> ContactTable:
    target = create_empty_target(df.sparkSession)
    target.append(df)
    return target


def copy_stored_target(source: Source) -> ContactTable:
    """Create a scratch copy of the existing contact table from the ``stored_contacts`` extract."""
    return create_target_from_rows(source.table("stored_contacts"))


def create_keyed_target(source: Source) -> ContactTable:
    """Create a scratch table with one arbitrary stored row per key and the primary key enforced."""
    target = create_target_from_rows(
        source.table("stored_contacts").dropDuplicates(list(RECORD_KEY))
    )
    target.add_primary_key()
    return target
