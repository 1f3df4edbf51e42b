"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import MAX_BROADCAST_ROWS, get_shuffle_partitions
from claimsift.functions.columns import unique_column_name

# A key is salted once it exceeds this fraction of the average rows per task.
_MAX_TASK_FRACTION = 0.25
_MIN_ROWS_PER_SALT_BUCKET = 100


def salt_buckets_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salt buckets each row's key needs to avoid overloading a task.

    The skew threshold scales with rows per task, so it decreases as the cluster grows. The number
    of hot keys is bounded by the total bucket count, so only that many key counts are collected.
    """
    key_hash = F.xxhash64(*join_keys)
    n_buckets = math.ceil(get_shuffle_partitions(df.sparkSession) / _MAX_TASK_FRACTION)
    counts_df = df.select(key_hash.alias("key")).rollup("key").count()
    top_counts = dict(counts_df.orderBy(F.desc("count"), "key").take(n_buckets + 1))
    limit = max(top_counts.pop(None, 0) / n_buckets, _MIN_ROWS_PER_SALT_BUCKET)
    hot_keys = {
        key: math.ceil(count / limit)
        for key, count in top_counts.items()
        if count > limit
    }
    if not hot_keys:
        return F.lit(1)
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(list(hot_keys)), buckets_by_key[key_hash]).otherwise(1)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread: str | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table with few rows per key, salting hot keys.

    The salt is derived from the ``spread`` column if given, or else from the input partition id.
    Only lookup rows for hot keys are replicated. Adaptive query execution alone is not enough: it
    cannot split a skewed join whose other side comes directly from an aggregate on the join keys.
    """
    n_salts = salt_buckets_per_key(df, join_keys)
    salt_col = unique_column_name(df, "_salt")
    # Unlike a random salt, both sources are stable across task retries.
    salt_source = F.xxhash64(spread) if spread else F.spark_partition_id()
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        df.withColumn(salt_col, F.pmod(salt_source, n_salts).cast("int"))
        .join(lookup_df.withColumn(salt_col, all_salts), [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread: str | None = None,
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast if small, otherwise use a salted join."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, spread)
