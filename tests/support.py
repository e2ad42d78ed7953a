"""Helpers for building test inputs and comparing results. All personal data in the tests is synthetic."""

import itertools
import json
import tempfile
import unicodedata
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from rolebook.schemas import SCHEMAS
from rolebook.session import overridden

NOON = datetime(2024, 6, 1, 12)
PADDING = "".join(map(chr, range(33)))

_id_counter = itertools.count(1)


def make_party(list_id=1, **overrides):
    """Build a current party record for policy 1."""
    return {
        "list_id": list_id,
        "policy_id": 1,
        "row_id": f"r{next(_id_counter):08d}",
        "scn": 10,
        **overrides,
    }


def logged(log_id=1, **overrides):
    """Build a committed log row for policy change 1."""
    return make_party(
        **{
            "log_id": log_id,
            "policy_chg_id": 1,
            "last_cmt_flg": "Y",
            "update_time": NOON,
            **overrides,
        }
    )


def contact(list_id=1, **overrides):
    """Build a stored policy holder contact for policy 1."""
    return make_party(list_id, **{"role_type": 1, **overrides})


def event(event_id, minutes=0, **overrides):
    """Build a CDC update event for holder 1, with commit order given by its ID and no capture lag."""
    timestamp = NOON + timedelta(minutes=minutes)
    sequences = {"event_id": event_id, "scn": event_id, "commit_scn": event_id}
    times = {"commit_time": timestamp, "captured_at": timestamp}
    return make_party(
        **{
            "table_name": "t_policy_holder",
            "op_type": "UPDATE",
            **sequences,
            **times,
            **overrides,
        }
    )


IN_FORCE_POLICY = {"t_contract_master": [{"policy_id": 1, "liability_state": 0}]}
EFFECTIVE_CHANGE = {"t_policy_change": [{"policy_chg_id": 1, "policy_chg_status": 2}]}


def address_form(address):
    normalized = unicodedata.normalize("NFKC", address).lower()
    return "".join(char for char in normalized if char.isalpha() or char.isdecimal())


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_extracts(directory, tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def read_extract(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def run_sql(directory, query):
    """Run a DuckDB query against a directory of extracts and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def values(df, *columns):
    """Collect one column as a list of values, or several as a list of tuples, sorted with nulls first."""
    rows = sorted(
        df.select(*columns).collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_table_files(target):
    """Map each data and index file of a catalog table to its modification time."""
    table_dir = Path(urlparse(target.records).path).parents[1]
    files = (
        file
        for subdir in ("data", "indexes")
        for file in (table_dir / subdir).rglob("*.parquet")
    )
    return {file: file.stat().st_mtime_ns for file in files}


@dataclass
class ReadMetrics:
    rows: int = 0
    bytes: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured_reading(spark):
    """Measure the rows and bytes read from files and databases in a ``with`` block, using a temporary event log.

    Also records total shuffle bytes written and the peak execution memory (joins, sorts, aggregations) of any task.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ReadMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    # Disable vectored reads because Hadoop does not count their bytes.
    with tempfile.TemporaryDirectory() as log_dir, overridden(
        spark, {"parquet.hadoop.vectored.io.enabled": False}
    ):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(f"file:{log_dir}"),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.rows += task_metrics["Input Metrics"]["Records Read"]
                metrics.bytes += task_metrics["Input Metrics"]["Bytes Read"]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.task_memory = max(
                    metrics.task_memory, task_metrics["Peak Execution Memory"]
                )


def generate_contacts(spark, count, *column_exprs):
    """Generate ``count`` holder rows in pseudorandom ID order. ``column_exprs`` are SQL expressions over ``id``."""
    df = spark.range(count).repartition(4).sortWithinPartitions(xxhash64("id"))
    df = df.selectExpr("1 AS role_type", "id AS list_id", *column_exprs)
    return make_df(spark, "stored_contacts", []).unionByName(
        df, allowMissingColumns=True
    )


def count_rows_on_disk(target):
    """Count all data rows, index entries and bucket bounds ever written for a catalog table."""
    return sum(pq.read_metadata(file).num_rows for file in list_table_files(target))


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
