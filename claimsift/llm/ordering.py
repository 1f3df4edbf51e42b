"""Seeded random ordering and exact ranking without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import materialize
from claimsift.operators.joins import salt_buckets_per_key
from claimsift.operators.ranking import (
    RANGE_COL,
    add_row_numbers_by_range,
    compute_range_offsets,
)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / 2.0**53


def rank_by_random_key(
    df: DataFrame, group_col: str, random_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``row_pos`` within its group, and the group size ``group_rows``.

    Rows are ordered by ``random_col``, which must be uniformly distributed between 0 and 1. A large
    group can then be split into similarly sized ranges without sampling, and is shuffled only once.
    """
    bucketed = df.withColumn(
        RANGE_COL, F.floor(F.col(random_col) * salt_buckets_per_key(df, [group_col]))
    )
    offsets = materialize(compute_range_offsets(bucketed, [group_col]), "offsets")
    return add_row_numbers_by_range(
        bucketed, broadcast_if_small(offsets), [group_col], [random_col, *tiebreakers]
    )
