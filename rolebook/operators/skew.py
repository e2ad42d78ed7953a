"""Joins and aggregations that keep tasks balanced under data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rolebook.session import get_shuffle_partitions

_ROWS_PER_SAMPLE = 50
_MAX_SALTED_KEYS = 100


def skew_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate so that a hot key's rows can be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate just grouped by the join keys does not, so a plain join would send all rows of a hot key to one task.
    Adding a hash of the keys to the join condition forces a separate shuffle of the aggregate. If that shuffle turns
    out to be small, Spark broadcasts it instead.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    return (
        df.select("*", key_hash)
        .join(agg_df.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    Spark estimates exploded rows to be no larger than their compressed source files, and would otherwise collect many
    times the broadcast threshold into one process.
    """
    return df.hint("merge")


def find_hot_keys(df: DataFrame, key: str, id_col: str) -> dict[int, int]:
    """Map each key with more than one task's share of the rows to the number of salt buckets it needs.

    Shares are estimated from a fixed-rate sample taken by hashing ``id_col``, a column that distinguishes the rows.
    """
    sample = df.filter(
        isnotnull(key) & (pmod(xxhash64(xxhash64(id_col)), _ROWS_PER_SAMPLE) == 0)
    )
    counts = dict(
        sample.rollup(key).count().orderBy(desc("count")).take(_MAX_SALTED_KEYS)
    )
    total = counts.pop(None, 0)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    return {
        value: count * num_tasks // total + 1
        for value, count in counts.items()
        if count * num_tasks > total
    }


def salted_join(
    df: DataFrame,
    agg_df: DataFrame,
    key: str,
    id_col: str,
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key in proportion to its share of the rows.

    AQE cannot split the output of a single map task, which is where a key's rows end up if they were stored together.
    Rows are instead salted by hashing ``id_col``, a column that distinguishes them, and ``agg_df`` is replicated per
    salt. Multiple joins can reuse one :func:`find_hot_keys` estimate, since it only affects load balancing.
    """
    hot = find_hot_keys(df, key, id_col) if hot is None else hot
    buckets = coalesce(
        *(when(col(key) == value, count) for value, count in hot.items()), lit(1)
    ).cast("long")
    replicas = agg_df.withColumn("_salt", explode(sequence(lit(0), buckets - 1)))
    return (
        df.withColumn("_salt", pmod(xxhash64(id_col), buckets))
        .join(replicas, [key, "_salt"], how)
        .drop("_salt")
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in ``other_df``. Either side may be skewed."""
    return skew_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not appear in ``other_df``. Either side may be skewed."""
    return skew_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def filter_small_groups(df: DataFrame, keys: Sequence[str], max_size: int) -> DataFrame:
    """Return the rows in groups of 2 to ``max_size`` rows. Groups are only counted, never collected."""
    small_groups = df.groupBy(*keys).count().filter(col("count").between(2, max_size))
    return skew_join(df, small_groups.select(*keys), keys, "left_semi")
