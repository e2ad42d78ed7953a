"""Relational database access over JDBC."""

import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import batched, pairwise
from typing import Any, NamedTuple

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from rolebook.functions.frames import file_row_position
from rolebook.operators.chunks import CHUNK_SIZE
from rolebook.schemas import make_schema

# Limits on database load: concurrent connections, and rows per insert batch, commit or fetch.
MAX_CONNECTIONS = 15
BATCH_SIZE = 3000
# Number of chunks read or staged by a single Spark job.
CHUNKS_PER_WAVE = 1000

# The ledger table is a commit log with one row per commit made by :meth:`Database.insert_in_commits`.
LEDGER_SCHEMA = make_schema(
    delivery=StringType(), start_seq=LongType(), commit_no=IntegerType()
)


class DatabaseErrorInfo(NamedTuple):
    """Message and stack trace of a database error."""

    error_message: str
    stack_trace: str


@dataclass(frozen=True)
class Dialect:
    """SQL dialect: column type mappings, plus the row ID and system change number (SCN) expressions for alias ``p``."""

    types: Mapping[str, str]
    max_text_width: int
    row_id: str = "p.row_id"
    scn: str = "p.scn"

    def columns(
        self,
        schema: StructType,
        widths: Mapping[str, int],
        not_null: Sequence[str] = (),
    ) -> str:
        """Return the column definitions for a CREATE TABLE statement."""
        return ", ".join(
            f"{column.name} "
            + self.types[column.dataType.simpleString()].format(
                width=widths.get(column.name, self.max_text_width)
            )
            + (" NOT NULL" if column.name in not_null else "")
            for column in schema
        )


STANDARD = Dialect(
    {
        "int": "INTEGER",
        "bigint": "BIGINT",
        "string": "VARCHAR({width})",
        "date": "DATE",
        "timestamp_ntz": "TIMESTAMP",
    },
    max_text_width=32_000,
)
ORACLE = Dialect(
    {
        **STANDARD.types,
        "int": "NUMBER(10)",
        "bigint": "NUMBER(19)",
        "string": "VARCHAR2({width} BYTE)",
    },
    max_text_width=4000,
    row_id="ROWIDTOCHAR(p.ROWID)",
    scn="CAST(p.ORA_ROWSCN AS NUMBER(19))",
)


@dataclass(frozen=True)
class Database:
    """JDBC database client. ``properties`` (user, password, driver class, etc.) are passed to JDBC unchanged."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS
    batch_size: int = BATCH_SIZE

    @property
    def dialect(self) -> Dialect:
        return ORACLE if self.url.startswith("jdbc:oracle") else STANDARD

    @contextmanager
    def transaction(self) -> Iterator[Any]:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, *statements: str) -> None:
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def read(
        self, query: str, schema: StructType, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read the result of ``query``, cast to ``schema``, with one partition per predicate."""
        options = {
            **self.properties,
            "fetchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
        }
        df = self.spark.read.jdbc(
            self.url, f"({query}) q", predicates=predicates, properties=options
        )
        return df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in schema
            )
        )

    def key_bounds(self, table: str, key: str) -> tuple[int, int]:
        """Return the min and max key, computed in the database, or (0, 0) if the table has no non-null keys."""
        with self.transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COALESCE(MIN({key}), 0), COALESCE(MAX({key}), 0) FROM {table}"
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    def occupied_ranges(
        self, table: str, key: str, low: int, high: int, size: int
    ) -> DataFrame:
        """Return ``start_seq`` and ``row_count`` for each non-empty range of ``size`` keys from ``low`` to ``high``."""
        # Modular arithmetic avoids overflow when the keys span the full 64-bit range.
        start_expr = (
            f"{key} - MOD(MOD({key}, {size}) + {2 * size - low % size}, {size})"
        )
        starts_sql = f"SELECT {start_expr} AS start_seq FROM {table} WHERE {key} BETWEEN {low} AND {high}"
        counts_sql = f"SELECT start_seq, COUNT(*) AS row_count FROM ({starts_sql}) s GROUP BY start_seq"
        return self.read(
            counts_sql, make_schema(start_seq=LongType(), row_count=LongType())
        )

    def read_table(
        self, table: str, select_list: str, schema: StructType, key: str
    ) -> DataFrame:
        """Read a full table, aliased as ``p`` in ``select_list``, in key-range partitions of similar row counts."""
        ranges_df = self.occupied_ranges(
            table, key, *self.key_bounds(table, key), CHUNK_SIZE
        )
        fractions = [
            i / (self.max_connections - 1) for i in range(1, self.max_connections - 1)
        ]
        quantiles = ranges_df.agg(
            percentile("start_seq", [0.0, *fractions], col("row_count"))
        ).first()[0]
        boundaries = sorted({int(quantile) for quantile in quantiles or [0]})
        predicates = [
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(boundaries)
        ]
        predicates += [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            f"{key} >= {boundaries[-1]}",
        ]
        return self.read(
            f"SELECT {select_list} FROM {table} p", schema, predicates
        ).coalesce(self.max_connections)

    def fault_of(
        self, action: Callable[..., object], *args: Any
    ) -> DatabaseErrorInfo | None:
        """Run ``action`` and return its database error, or None on success. Other exceptions propagate."""
        try:
            action(*args)
        except (Py4JJavaError, PySparkException) as error:
            cause = getattr(error, "java_exception", None) or getattr(
                error, "_origin", None
            )
            while cause and not is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            ):
                cause = cause.getCause()
            if cause is None:
                raise
            return DatabaseErrorInfo(cause.toString(), traceback.format_exc())
        return None

    def isolating_faults(
        self, action: Callable[[Sequence[int]], object], chunk_starts: Sequence[int]
    ) -> dict[int, DatabaseErrorInfo]:
        """Run ``action`` on a batch of chunks. On a database error, bisect the batch to isolate the failing chunks."""
        if (error := self.fault_of(action, chunk_starts)) is None:
            return {}
        if len(chunk_starts) == 1:
            return {chunk_starts[0]: error}
        # Connectivity check: fail fast if the database is unreachable, instead of failing each chunk in turn.
        self.execute()
        mid = len(chunk_starts) // 2
        return self.isolating_faults(
            action, chunk_starts[:mid]
        ) | self.isolating_faults(action, chunk_starts[mid:])

    def insert(self, rows: DataFrame, table: str) -> None:
        """Insert ``rows`` atomically and exactly once, in one transaction. ``rows`` must be read from Parquet files."""
        with _Staging(self, rows) as staging:
            staging.fill()
            self.execute(staging.copy_statement(table, rows.columns))

    def insert_in_commits(
        self, rows: DataFrame, table: str, ledger_table: str, delivery_id: str
    ) -> dict[int, DatabaseErrorInfo]:
        """Insert ``rows``, which must be read from Parquet, in one transaction per ``start_seq`` and ``commit_no``.

        Each transaction also writes a row to ``ledger_table``, which therefore records exactly what was committed. A
        database error aborts only the remaining commits of its chunk; errors are returned by ``start_seq``. Executors
        write the rows to a staging table, one batch of chunks at a time, and the driver only issues the statements
        that copy them to the target table.
        """
        errors = {}
        commit_counts_df = (
            rows.groupBy("start_seq").agg(F.max("commit_no") + 1).orderBy("start_seq")
        )
        for chunk_batch in batched(commit_counts_df.toLocalIterator(), CHUNKS_PER_WAVE):
            with _Staging(self, rows) as staging:
                errors |= self._commit_wave(
                    staging, dict(chunk_batch), table, ledger_table, delivery_id
                )
        return errors

    def _commit_wave(
        self,
        staging: "_Staging",
        commit_counts: Mapping[int, int],
        table: str,
        ledger_table: str,
        delivery_id: str,
    ) -> dict[int, DatabaseErrorInfo]:
        columns = [name for name in staging.columns if name not in LEDGER_SCHEMA.names]
        copy_sql = staging.copy_statement(
            table, columns, "start_seq = ? AND commit_no = ?"
        )
        ledger_sql = f"INSERT INTO {ledger_table} VALUES ('{delivery_id}', ?, ?)"

        def stage_chunks(chunk_starts: Sequence[int]) -> None:
            staging.fill(f"start_seq BETWEEN {chunk_starts[0]} AND {chunk_starts[-1]}")

        def commit_chunk(start: int) -> None:
            with self.transaction() as connection:
                statements = [
                    connection.prepareStatement(sql) for sql in (copy_sql, ledger_sql)
                ]
                for commit_no in range(commit_counts[start]):
                    for statement in statements:
                        statement.setLong(1, start)
                        statement.setInt(2, commit_no)
                        statement.execute()
                    connection.commit()

        errors = self.isolating_faults(stage_chunks, list(commit_counts))
        self.execute(
            f"CREATE INDEX {staging.name}_c ON {staging.name} (start_seq, commit_no)"
        )
        staged_starts = [start for start in commit_counts if start not in errors]
        with ThreadPoolExecutor(self.max_connections) as pool:
            results = zip(
                staged_starts,
                pool.map(
                    lambda start: self.fault_of(commit_chunk, start), staged_starts
                ),
            )
        return errors | {start: error for start, error in results if error}


class _Staging:
    """Context manager for a temporary staging table that tasks write to instead of the target table.

    A task that is lost after committing is retried and would insert its rows twice. To make retries idempotent, each
    staged row includes its source file position, and rows are deduplicated when copied to the target.
    """

    def __init__(self, database: Database, rows: DataFrame):
        self.name = f"rolebook_stage_{uuid.uuid4().hex[:12]}"
        self.columns = rows.columns
        self._database = database
        # Spark binds a null string as a CLOB, which some databases reject for VARCHAR, so encode nulls in flag columns.
        self._texts = [
            column.name for column in rows.schema if column.dataType == StringType()
        ]
        self._rows = rows.withColumn("position", file_row_position()).selectExpr(
            "position.*",
            *(
                f"coalesce({name}, '') AS {name}" if name in self._texts else name
                for name in rows.columns
            ),
            *(f"int({name} IS NULL) AS {name}_null" for name in self._texts),
        )

    def __enter__(self) -> "_Staging":
        self._database.execute(
            f"CREATE TABLE {self.name} ({self._database.dialect.columns(self._rows.schema, {})})"
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._database.execute(f"DROP TABLE {self.name}")

    def fill(self, condition: str = "true") -> None:
        database = self._database
        options = {
            "batchsize": str(database.batch_size),
            "numPartitions": str(database.max_connections),
        }
        self._rows.filter(condition).write.jdbc(
            database.url, self.name, "append", {**database.properties, **options}
        )

    def copy_statement(
        self, table: str, columns: Sequence[str], condition: str = "1 = 1"
    ) -> str:
        values = (
            (
                f"CASE WHEN {name}_null = 0 THEN {name} END"
                if name in self._texts
                else name
            )
            for name in columns
        )
        distinct_sql = f"SELECT DISTINCT * FROM {self.name} WHERE {condition}"
        return f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(values)} FROM ({distinct_sql}) s"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for dry runs. Tasks can only access it in ``local`` mode."""
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:rolebook_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            # Derby signals a successful drop by failing the connection with SQLState 08006.
            if error.java_exception.getSQLState() != "08006":
                raise
