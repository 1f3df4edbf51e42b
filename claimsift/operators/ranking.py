"""Skew-tolerant deduplication, top-k selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.cluster.workspace import checkpoint

RANGE_COL = "_range"


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order``, plus any aggregates over all of the key's rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select(*keys, "_latest.*", *aggregates)
    )


def get_top_k_rows(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= k)


def compute_range_offsets(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each group and ``RANGE_COL``, count the rows in preceding ranges and the whole group."""
    group_window = Window.partitionBy(*group_cols)
    counts_df = rows.groupBy(*group_cols, RANGE_COL).count()
    return counts_df.select(
        F.struct(*group_cols, RANGE_COL).alias("_slot"),
        (F.sum("count").over(group_window.orderBy(RANGE_COL)) - F.col("count")).alias(
            "_rows_before"
        ),
        F.sum("count").over(group_window).alias("group_rows"),
    )


def add_row_numbers_by_range(
    rows: DataFrame, offsets_df: DataFrame, group_cols: Sequence[str], order: Sequence
) -> DataFrame:
    """Add each row's 0-based ``row_pos`` within its group, and the group size ``group_rows``.

    ``RANGE_COL`` must be non-decreasing along ``order``. Each range is sorted separately and
    shifted by its offset, so no single task has to process a whole group.
    """
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, RANGE_COL).orderBy(*order)
    )
    return (
        rows.withColumns(
            {"_within": local_row_number, "_slot": F.struct(*group_cols, RANGE_COL)}
        )
        .join(offsets_df, "_slot")
        .withColumn("row_pos", F.col("_rows_before") + F.col("_within") - 1)
        .drop("_slot", "_within", "_rows_before", RANGE_COL)
    )


def rank_rows(rows: DataFrame, group_cols: Sequence[str], order: Sequence) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``. Null keys form their own group."""
    # Range boundaries are sampled, so checkpoint to give the count and sort the same partitions.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            RANGE_COL, F.spark_partition_id()
        )
    )
    numbered_df = add_row_numbers_by_range(
        partitioned_df,
        compute_range_offsets(partitioned_df, group_cols),
        group_cols,
        order,
    )
    return numbered_df.withColumn("place", F.col("row_pos") + 1).drop(
        "row_pos", "group_rows"
    )
