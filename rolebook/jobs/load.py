"""Chunked loads of party tables into a contact table."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rolebook import storage
from rolebook.database import DatabaseErrorInfo
from rolebook.functions.frames import literal_rows, union_all
from rolebook.operators import chunks, contacts
from rolebook.operators.chunks import CHUNK_SIZE, Chunk, ChunkPlan
from rolebook.schemas import (
    BYTE_LIMITS,
    PARTY_TABLES,
    ROLE_NAMES,
    SOURCE_TABLES,
    PartyTable,
    party_table,
)
from rolebook.sources.base import Source
from rolebook.targets.base import Target
from rolebook.workspace import generate_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadProgress:
    """Load checkpoint: the number of completed chunks, counted from the start of each table, and their report names."""

    chunks_done: int = 0
    reports: Sequence[str] = ()


class LoadJob:
    """A single load of party tables. Its plan, progress and chunk reports are stored under ``target.records``."""

    def __init__(self, source: Source, target: Target, load_id: str):
        """Open an existing load from its saved plan, which may have been created by another process."""
        self.source = source
        self.target = target
        self.load_id = load_id
        self._spark = target.spark
        self._folder = f"{target.records}/loads/{load_id}"
        self.plans = [
            ChunkPlan(**{**plan_dict, "table": party_table(plan_dict["table"])})
            for plan_dict in storage.read_json(self._spark, f"{self._folder}/plan.json")
        ]

    @classmethod
    def plan(
        cls,
        source: Source,
        target: Target,
        tables: Sequence[PartyTable] = PARTY_TABLES,
        chunk_size: int = CHUNK_SIZE,
    ) -> Self:
        """Split each table's key range into chunks and save the plan under a new load ID."""
        load_id = generate_id()
        plans = [
            {**asdict(plan), "table": plan.table.name}
            for plan in source.plan_chunks(tables, chunk_size)
        ]
        storage.write_json(
            target.spark, f"{target.records}/loads/{load_id}/plan.json", plans
        )
        log.info("planned load %s into %s", load_id, target.name)
        return cls(source, target, load_id)

    @property
    def chunk_count(self) -> int:
        """The maximum number of chunks in any table."""
        return max(plan.chunks for plan in self.plans)

    def run(
        self, load_time: datetime, byte_limits: Mapping[str, int] = BYTE_LIMITS
    ) -> DataFrame:
        """Load all chunks in one pass and return the validated rows as written.

        A source or target database error fails only the affected chunk and is recorded in the chunk report.
        """
        if self.progress() is not None:
            raise RuntimeError(f"load {self.load_id} was started before")
        return self._run_chunks(range(self.chunk_count), load_time, byte_limits)

    def write_chunks(
        self,
        chunk_range: range,
        load_time: datetime,
        byte_limits: Mapping[str, int] = BYTE_LIMITS,
    ) -> tuple[DataFrame, dict[Chunk, DatabaseErrorInfo]]:
        """Append the given chunks without marking them complete. Return the written rows and any database errors."""
        if self.progress() is None:
            self._record(LoadProgress())
        plans = [
            plan.limited_to(chunk_range)
            for plan in self.plans
            if plan.chunks > chunk_range.start
        ]
        parties_df, read_errors = self.source.read_chunks(plans)
        validated_df = self._checked(parties_df, load_time, byte_limits)
        written_df, write_errors = self.target.append_chunks(
            validated_df, self.load_id, plans
        )
        return written_df, read_errors | write_errors

    def progress(self) -> LoadProgress | None:
        """Return the latest checkpoint, or None if the load has not started."""
        checkpoint = storage.read_latest_version(
            self._spark, f"{self._folder}/progress"
        )
        return checkpoint and LoadProgress(**checkpoint)

    def chunk_report(self) -> DataFrame:
        """Return row counts and failures for each completed, non-empty chunk."""
        reports = (self.progress() or LoadProgress()).reports
        return self._spark.read.schema(chunks.OUTCOME_DDL).parquet(
            *(f"{self._folder}/{name}" for name in reports)
        )

    def table_report(self) -> DataFrame:
        """Return chunk, row and failure counts per table."""
        return chunks.aggregate_table_outcomes(self.chunk_report(), self.plans)

    def _run_chunks(
        self, chunk_range: range, load_time: datetime, byte_limits: Mapping[str, int]
    ) -> DataFrame:
        written_df, chunk_errors = self.write_chunks(
            chunk_range, load_time, byte_limits
        )
        report_name = self._save_report(
            chunks.compute_chunk_outcomes(written_df, self.plans), chunk_errors
        )
        self._record(
            LoadProgress(chunk_range.stop, [*self.progress().reports, report_name])
        )
        return written_df

    def _checked(
        self, df: DataFrame, load_time: datetime, byte_limits: Mapping[str, int]
    ) -> DataFrame:
        return contacts.clean_and_validate(df, load_time, byte_limits).withColumn(
            "load_id", lit(self.load_id)
        )

    def _save_report(
        self, outcomes_df: DataFrame, chunk_errors: Mapping[Chunk, DatabaseErrorInfo]
    ) -> str:
        """Save and log the chunk outcomes and database errors, and return the report name."""
        report_name = f"chunks/{generate_id()}"
        observation = Observation()
        table_plans = {plan.table.name: plan for plan in self.plans}
        error_rows = []
        for (table, start), error in chunk_errors.items():
            log.error(
                "load %s, %s: the chunk from %d failed: %s",
                self.load_id,
                table,
                start,
                error.error_message,
            )
            query = self.source.chunk_query(table_plans[table], start)
            error_rows.append(
                (
                    table,
                    table_plans[table].table.role_type,
                    start,
                    self.target.name,
                    query,
                    *error,
                )
            )
        outcomes_df = chunks.apply_chunk_errors(outcomes_df, error_rows, self.plans)
        metric_exprs = (
            expr(
                f"coalesce(sum(if(table_name = '{table}', rows_{kind}, 0)), 0) AS {table}_{kind}"
            )
            for table in table_plans
            for kind in ("ok", "rejected")
        )
        outcomes_df.observe(observation, *metric_exprs).write.parquet(
            f"{self._folder}/{report_name}"
        )
        metrics = observation.get
        for table in table_plans:
            written = metrics.get(f"{table}_ok", 0)
            quarantined = metrics.get(f"{table}_rejected", 0)
            log.info(
                "load %s, %s: %d rows written, %d quarantined",
                self.load_id,
                table,
                written,
                quarantined,
            )
        return report_name

    def _record(self, progress: LoadProgress) -> None:
        storage.write_next_version(
            self._spark, f"{self._folder}/progress", asdict(progress)
        )


def load_table(
    source: Source,
    target: Target,
    table_name: str,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> DataFrame:
    """Load the party table ``table_name`` (case-insensitive) and return its row of the table report."""
    table = party_table(table_name)
    start_time = time.monotonic()
    job = LoadJob.plan(source, target, [table])
    job.run(load_time, byte_limits)
    log.info(
        "loaded %s into %s in %.1f s",
        table.name,
        target.name,
        time.monotonic() - start_time,
    )
    return job.table_report()


def rebuild(
    source: Source,
    target: Target,
    load_time: datetime,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> DataFrame:
    """Truncate the target, load all six tables, try to add the primary key and create indexes. Report per role."""
    # Fail on a missing or malformed source table before the target is truncated.
    source.require(*SOURCE_TABLES)
    rows_before = dict(
        target.read()
        .filter(col("role_type").isin(*ROLE_NAMES))
        .groupBy("role_type")
        .count()
        .collect()
    )

    target.truncate()
    target.drop_primary_key()
    job = LoadJob.plan(source, target)
    job.run(load_time, byte_limits)
    key_check = target.add_primary_key()
    target.create_indexes()

    role_counts = [(role, rows_before.get(role, 0), 0) for role in ROLE_NAMES]
    counts_df = union_all(
        [
            literal_rows(
                target.spark,
                role_counts,
                "role_type int, rows_before bigint, rows_ok bigint",
            ),
            job.chunk_report().select("role_type", "rows_ok"),
            key_check.repeated_keys.selectExpr(
                "role_type", "row_count - 1 AS surplus_rows"
            ),
        ]
    )
    return counts_df.groupBy("role_type").agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_ok").alias("rows_after"),
        expr("sum(rows_ok) - coalesce(sum(surplus_rows), 0) AS distinct_keys"),
        count("surplus_rows").alias("repeated_keys"),
        lit(key_check.added).alias("key_added"),
    )
