"""Approximate statistics for planning loads and indexes, from fixed-size sketches built in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
)

from rolebook.functions.frames import literal_rows
from rolebook.schemas import INDEXED_COLUMNS, ROLE_NAMES

# Sketch sizes. The respective errors are 0.1% in rank, 0.6% of the distinct count and 0.1% of the row count.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 15
_TRACKED_KEYS = 4000


def estimate_partition_bounds(parties: DataFrame, num_readers: int) -> DataFrame:
    """Estimate the keys that split each table into roughly equal partitions for ``num_readers`` parallel readers."""
    quantiles = array(*(lit(i / num_readers) for i in range(1, num_readers)))
    # The KLL sketch preserves 64-bit keys exactly, whereas ``percentile_approx`` would convert them to doubles.
    sketch = kll_sketch_agg_bigint("range_key", _QUANTILE_SKETCH_SIZE)
    return (
        parties.filter("range_key IS NOT NULL")
        .groupBy("table_name")
        .agg(
            kll_sketch_get_quantile_bigint(sketch, quantiles).alias("cuts"),
            count("*").alias("keyed_rows"),
        )
        .selectExpr("table_name", "posexplode(cuts) AS (place, cut_key)", "keyed_rows")
        .selectExpr("table_name", "place + 1 AS cut_no", "cut_key", "keyed_rows")
    )


def estimate_index_cardinalities(contacts: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each indexed column, per role and overall."""
    stats_by_role = contacts.groupBy("role_type").agg(
        *(
            expr(
                f"named_struct('filled_rows', count({name}), 'sketch', "
                f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_DISTINCT_SKETCH_BITS})) AS {name}"
            )
            for name in INDEXED_COLUMNS
        )
    )
    role_cases = " ".join(
        f"WHEN {role} THEN '{name}'" for role, name in ROLE_NAMES.items()
    )
    sketches = stats_by_role.unpivot(
        "role_type", INDEXED_COLUMNS, "column_name", "figures"
    ).selectExpr(
        "column_name",
        f"explode(array_compact(array('all', CASE role_type {role_cases} END))) AS scope",
        "figures.*",
    )
    default_rows = [
        (name, scope, 0)
        for name in INDEXED_COLUMNS
        for scope in (*ROLE_NAMES.values(), "all")
    ]
    defaults = literal_rows(
        contacts.sparkSession,
        default_rows,
        "column_name string, scope string, filled_rows bigint",
    )
    return (
        sketches.unionByName(defaults, allowMissingColumns=True)
        .groupBy("column_name", "scope")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_hot_join_keys(parties: DataFrame, min_share: float) -> DataFrame:
    """Find the policy and address ids that account for about ``min_share`` or more of each table's non-null rows."""
    top_k_expr = f"approx_top_k(key_value, {min(int(1 / min_share) + 1, _TRACKED_KEYS)}, {_TRACKED_KEYS})"
    return (
        parties.unpivot(
            "table_name", ["policy_id", "address_id"], "column_name", "key_value"
        )
        .filter("key_value IS NOT NULL")
        .groupBy("table_name", "column_name")
        .agg(expr(top_k_expr).alias("most_frequent"), count("*").alias("filled_rows"))
        .selectExpr(
            "table_name",
            "column_name",
            "inline(most_frequent) AS (key_value, rows_estimate)",
            "filled_rows",
        )
        .filter(col("rows_estimate") >= col("filled_rows") * min_share)
    )


def estimate_capture_lags(events: DataFrame) -> DataFrame:
    """Estimate percentiles of commit-to-capture lag in milliseconds, per source table and month."""
    lags = events.selectExpr(
        "event_id",
        "table_name",
        "trunc(date(commit_time), 'month') AS commit_month",
        "bigint(floor(CAST(captured_at - commit_time AS decimal(20, 6)) * 1000)) AS lag_ms",
    ).distinct()
    return (
        lags.groupBy("table_name", "commit_month")
        .agg(
            count("*").alias("events"),
            percentile_approx("lag_ms", [0.5, 0.95, 0.99]).alias("lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
        )
    )
