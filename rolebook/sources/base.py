"""Base class for data sources."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rolebook.database import DatabaseErrorInfo
from rolebook.functions.frames import union_all
from rolebook.operators import chunks, contacts
from rolebook.operators.chunks import CHUNK_SIZE, Chunk, ChunkPlan
from rolebook.schemas import PARTY_TABLES, SCHEMAS, PartyTable, check_schema
from rolebook.session import run_concurrently


class Source(ABC):
    """Reads the policy system's tables using their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str) -> DataFrame: ...

    def table(self, name: str) -> DataFrame:
        """Return a full table. The DataFrame is memoized, so all steps of a job see the same files."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        run_concurrently(self.spark, self.table, set(names) - set(self._opened))
        return [self.table(name) for name in names]

    def require(self, *names: str) -> None:
        """Raise if any of the tables is missing or fails schema validation."""
        self.tables(*names)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Override a table with ``df``, for example to use a live contact table as ``stored_contacts``."""
        check_schema(name, df.schema)
        self._opened[name] = df.selectExpr(*SCHEMAS[name].names)

    def parties(self, tables: Sequence[PartyTable] = PARTY_TABLES) -> DataFrame:
        """Union the raw party tables, tagging each row with its table, role and range key."""
        return contacts.union_party_tables(
            dict(zip(tables, self.tables(*(table.name for table in tables))))
        )

    def plan_chunks(
        self, tables: Sequence[PartyTable] = PARTY_TABLES, size: int = CHUNK_SIZE
    ) -> list[ChunkPlan]:
        """Return one chunk plan per table, covering its full unfiltered key range."""
        bounds = {
            row.table_name: row
            for row in chunks.key_bounds(self.parties(tables), tables).collect()
        }
        return [
            ChunkPlan(
                table, bounds[table.name].min_key, bounds[table.name].max_key, size
            )
            for table in tables
        ]

    def loadable(self, tables: Sequence[PartyTable] = PARTY_TABLES) -> DataFrame:
        """Return the raw rows of ``tables`` that are eligible for loading, joined with their address text.

        The tables are unioned before the joins, so each lookup table is read and shuffled only once.
        """
        self.tables(*(name for table in tables for name in table.needs))
        eligible_dfs = []
        if current_tables := [table for table in tables if not table.is_log]:
            eligible_dfs.append(
                contacts.join_policies_in_force(
                    self.parties(current_tables), self.table("t_contract_master")
                )
            )
        if log_tables := [table for table in tables if table.is_log]:
            eligible_dfs.append(
                contacts.join_effective_changes(
                    self.parties(log_tables), self.table("t_policy_change")
                )
            )
        return contacts.with_address(union_all(eligible_dfs), self.table("t_address"))

    def extract(self, plans: Sequence[ChunkPlan]) -> DataFrame:
        """Return the loadable rows within the planned key ranges."""
        return self.loadable([plan.table for plan in plans]).filter(
            chunks.is_in_planned_range(plans)
        )

    def read_chunks(
        self, plans: Sequence[ChunkPlan], only: DataFrame | None = None
    ) -> tuple[DataFrame, dict[Chunk, DatabaseErrorInfo]]:
        """Return the planned chunks' loadable rows and any per-chunk database errors. ``only`` selects a subset of chunks."""
        df = self.extract(plans)
        return df if only is None else chunks.within(df, only, plans), {}

    def chunk_query(self, plan: ChunkPlan, start: int) -> str:
        """Return the SQL that selects one chunk, for use in its failure record."""
        return f"SELECT * FROM {plan.table.name} WHERE {plan.condition(start)}"
