"""Key ranges ("chunks") used to report, resume and retry a load.

A chunk is a grouping column rather than a separate Spark job, so a load makes one pass regardless of the chunk count.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    lit,
    pmod,
    try_add,
    zeroifnull,
)

from rolebook.functions.frames import literal_rows, union_all
from rolebook.schemas import PartyTable

# The number of keys per chunk, and the return code reported for a failed chunk.
CHUNK_SIZE = 100_000
FAILURE_CODE = -999

CHUNK_KEY = ("table_name", "start_seq")
Chunk = tuple[str, int]

DATABASE_ERROR = "database_error"
# Error details for a chunk that hit a database error. All four columns are null for other chunks.
ERROR_DDL = (
    "sink_table string, failed_sql string, error_message string, stack_trace string"
)
OUTCOME_DDL = (
    "table_name string, role_type int, start_seq bigint, end_seq bigint, rows_ok bigint, rows_rejected bigint, "
    f"status string, return_code int, reason string, {ERROR_DDL}"
)
_CHUNK_COLUMNS = ("table_name", "role_type", "start_seq", "end_seq")
_MAX_PUSHDOWN_RANGES = 64


@dataclass(frozen=True)
class ChunkPlan:
    """Consecutive half-open ranges of ``size`` keys, covering ``min_key`` through ``max_key``."""

    table: PartyTable
    min_key: int
    max_key: int
    size: int = CHUNK_SIZE

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a chunk must span at least one key")

    @property
    def chunks(self) -> int:
        return (self.max_key - self.min_key) // self.size + 1

    def start_of(self, chunk_index: int) -> int:
        return self.min_key + chunk_index * self.size

    def last_key_of(self, start: int) -> int:
        return min(start + self.size - 1, self.max_key)

    def chunk_of(self, key: int) -> int:
        return (key - self.min_key) // self.size

    def ranges(self) -> Iterator[tuple[int, int]]:
        return (
            (start, start + self.size)
            for start in range(self.min_key, self.max_key + 1, self.size)
        )

    def condition(self, start: int) -> str:
        """Return the SQL predicate for the chunk that begins at ``start``."""
        return f"{self.table.key} >= {start} AND {self.table.key} < {start + self.size}"

    def limited_to(self, chunk_indices: range) -> "ChunkPlan":
        """Return the plan restricted to a contiguous range of zero-based chunk indices."""
        last_key = min(self.max_key, self.start_of(chunk_indices.stop) - 1)
        return replace(
            self, min_key=self.start_of(chunk_indices.start), max_key=last_key
        )


def key_bounds(parties: DataFrame, tables: Sequence[PartyTable]) -> DataFrame:
    """Return the minimum and maximum range key of each table; both are 0 for a table without keys."""
    table_roles = [(table.name, table.role_type) for table in tables]
    all_tables = literal_rows(
        parties.sparkSession, table_roles, "table_name string, role_type int"
    )
    keys = union_all(
        [parties.select("table_name", "role_type", "range_key"), all_tables]
    )
    key_column_by_table = create_map(
        *(lit(text) for table in tables for text in (table.name, table.key))
    )
    return keys.groupBy("table_name", "role_type").agg(
        key_column_by_table[col("table_name")].alias("key_column"),
        zeroifnull(F.min("range_key")).alias("min_key"),
        zeroifnull(F.max("range_key")).alias("max_key"),
    )


def _lookup_by_table(values: dict[str, int]) -> Column:
    cases = " ".join(f"WHEN '{name}' THEN {value}L" for name, value in values.items())
    return expr(f"CASE table_name {cases} END")


def is_in_planned_range(plans: Sequence[ChunkPlan]) -> Column:
    """Check whether a row's range key is within its table's plan. The bounds are pushed down to each table's scan."""
    return col("range_key").between(
        _lookup_by_table({plan.table.name: plan.min_key for plan in plans}),
        _lookup_by_table({plan.table.name: plan.max_key for plan in plans}),
    )


def with_chunk_bounds(df: DataFrame, plans: Sequence[ChunkPlan]) -> DataFrame:
    """Add the ``start_seq`` and ``end_seq`` of each row's chunk. ``end_seq`` is null on 64-bit overflow."""
    size = _lookup_by_table({plan.table.name: plan.size for plan in plans})
    offset = _lookup_by_table(
        {plan.table.name: plan.min_key % plan.size for plan in plans}
    )
    # Modular arithmetic avoids overflowing ``key - min_key`` when the keys span the full 64-bit range.
    start = col("range_key") - pmod(pmod("range_key", size) - offset, size)
    return df.withColumns({"start_seq": start, "end_seq": try_add(start, size)})


def within(
    df: DataFrame, selected_chunks: DataFrame, plans: Sequence[ChunkPlan]
) -> DataFrame:
    """Return the rows in the ``selected_chunks`` of ``plans``, with their chunk bounds.

    Nearby chunks are merged into a bounded number of range predicates per table, so scans can skip the gaps.
    """
    plan_by_table = {plan.table.name: plan for plan in plans}
    bucket_width = _lookup_by_table(
        {
            name: (plan.max_key - plan.min_key) // _MAX_PUSHDOWN_RANGES + 1
            for name, plan in plan_by_table.items()
        }
    )
    planned_chunks = selected_chunks.withColumn("width", bucket_width).dropna(
        subset="width"
    )
    buckets = planned_chunks.groupBy("table_name", expr("start_seq DIV width"))
    range_predicates = (
        f"table_name = '{name}' AND range_key BETWEEN {min_start}L AND {plan_by_table[name].last_key_of(max_start)}L"
        for name, _, min_start, max_start in buckets.agg(
            F.min("start_seq"), F.max("start_seq")
        ).collect()
    )
    prefiltered = df.filter(" OR ".join(range_predicates) or "false")
    return with_chunk_bounds(prefiltered, plans).join(
        selected_chunks, list(CHUNK_KEY), "left_semi"
    )


def exclude_chunks(df: DataFrame, excluded: Collection[Chunk]) -> DataFrame:
    """Drop the rows whose chunk is in ``excluded``."""
    if not excluded:
        return df
    excluded_df = literal_rows(
        df.sparkSession, excluded, "table_name string, start_seq bigint"
    )
    return df.join(excluded_df, list(CHUNK_KEY), "left_anti")


def generate_chunks(spark: SparkSession, plans: Sequence[ChunkPlan]) -> DataFrame:
    """Generate one row per planned chunk, in parallel."""
    chunk_starts = union_all(
        spark.range(plan.chunks, numPartitions=plan.chunks // 1_000_000 + 1).selectExpr(
            f"'{plan.table.name}' AS table_name",
            f"{plan.table.role_type} AS role_type",
            f"CAST({plan.min_key}BD + id * {plan.size}BD AS bigint) AS range_key",
        )
        for plan in plans
    )
    return with_chunk_bounds(chunk_starts, plans).select(*_CHUNK_COLUMNS)


def count_rows_per_chunk(parties: DataFrame, plans: Sequence[ChunkPlan]) -> DataFrame:
    """Count the raw rows in each planned chunk, including empty chunks."""
    keyed_rows = with_chunk_bounds(
        parties.select("table_name", "role_type", "range_key").filter(
            "range_key IS NOT NULL"
        ),
        plans,
    )
    chunks = union_all([keyed_rows, generate_chunks(parties.sparkSession, plans)])
    return chunks.groupBy(*_CHUNK_COLUMNS).agg(count("range_key").alias("source_rows"))


def compute_chunk_outcomes(
    validated: DataFrame, plans: Sequence[ChunkPlan], include_empty: bool = False
) -> DataFrame:
    """Count accepted and rejected rows per chunk. A chunk with any rejected row fails and reports one row's reason.

    Empty chunks are included only if ``include_empty`` is set: a single outlier key can add trillions to a plan.
    """
    df = with_chunk_bounds(
        validated.select("table_name", "role_type", "range_key", "reason"), plans
    )
    if include_empty:
        df = union_all([df, generate_chunks(validated.sparkSession, plans)])
    counts_by_reason = df.groupBy(*_CHUNK_COLUMNS, "reason").agg(
        count("range_key").alias("row_count")
    )
    return counts_by_reason.groupBy(*_CHUNK_COLUMNS).agg(
        expr("sum(if(reason IS NULL, row_count, 0)) AS rows_ok"),
        expr("sum(if(reason IS NULL, 0, row_count)) AS rows_rejected"),
        expr("if(count(reason) > 0, 'FAILED', 'OK') AS status"),
        expr(f"if(count(reason) > 0, {FAILURE_CODE}, NULL) AS return_code"),
        F.min("reason").alias("reason"),
    )


def apply_chunk_errors(
    outcomes: DataFrame, errors: Sequence[tuple], plans: Sequence[ChunkPlan]
) -> DataFrame:
    """Mark the chunks in ``errors`` as failed. Each error holds the table, role, start key and ``ERROR_DDL`` fields."""
    if not errors:
        return outcomes
    schema = f"table_name string, role_type int, range_key bigint, {ERROR_DDL}"
    errors_df = with_chunk_bounds(
        literal_rows(outcomes.sparkSession, errors, schema), plans
    ).drop("range_key")
    with_counts = errors_df.join(
        outcomes.select(*CHUNK_KEY, "rows_ok", "rows_rejected"), list(CHUNK_KEY), "left"
    )
    failures = with_counts.fillna(0, ["rows_ok", "rows_rejected"]).selectExpr(
        "*",
        "'FAILED' AS status",
        f"{FAILURE_CODE} AS return_code",
        f"'{DATABASE_ERROR}' AS reason",
    )
    return union_all([outcomes.join(errors_df, list(CHUNK_KEY), "left_anti"), failures])


def filter_failed(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("status = 'FAILED'")


def aggregate_table_outcomes(
    outcomes: DataFrame, plans: Sequence[ChunkPlan]
) -> DataFrame:
    """Aggregate chunk outcomes per table. ``rows_counted`` excludes the accepted rows of failed chunks."""
    planned_tables = literal_rows(
        outcomes.sparkSession,
        [(plan.table.name, plan.table.role_type, plan.chunks, 0, 0) for plan in plans],
        "table_name string, role_type int, chunks bigint, rows_ok bigint, rows_rejected bigint",
    )
    return (
        union_all([outcomes, planned_tables])
        .groupBy("table_name", "role_type")
        .agg(
            F.max("chunks").alias("chunks"),
            expr("count_if(status = 'FAILED') AS failed_chunks"),
            F.sum("rows_ok").alias("rows_written"),
            F.sum("rows_rejected").alias("rows_quarantined"),
            expr("sum(if(status = 'OK', rows_ok, 0)) AS rows_counted"),
        )
    )
