"""Seeded random splits, folds and samples of exact sizes, without sorting or shuffling the rows.

Each row's key is hashed with the seed. A few small histograms of the hashes locate the thresholds
that give buckets of the requested sizes, so assigning a row is a simple comparison. The result
depends only on the keys and the seed, so it is stable across repartitioning and task retries.
Rows with the same key are assigned to the same bucket.
"""

import bisect
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import get_shuffle_partitions

SPLITS = ("train", "val", "test")
DEFAULT_SEED = 42
DEFAULT_TRAIN_SHARE = 0.5

HASH_BITS = 62
_BITS_PER_PASS = 12


def draw(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed integer in ``[0, 2 ** HASH_BITS)``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *keys), 64 - HASH_BITS
    )


def _compute_histogram(
    hashes_df: DataFrame, starts: set[int], range_bits: int, bin_bits: int
) -> list[tuple[int, int]]:
    """Return sorted (start, count) bins of width ``2 ** bin_bits``.

    Only the ranges of width ``2 ** range_bits`` that begin at ``starts`` are counted.
    """
    in_range = F.shiftright("draw", range_bits).isin(
        [start >> range_bits for start in starts]
    )
    bins_df = (
        hashes_df.where(in_range)
        .groupBy(F.shiftleft(F.shiftright("draw", bin_bits), bin_bits))
        .count()
    )
    return sorted(zip(*(column.to_pylist() for column in bins_df.toArrow().columns)))


def _find_bin(bins: list[tuple[int, int]], start: int, rank: int) -> tuple[int, int]:
    """Return (bin start, rank within bin) for the hash at 0-based ``rank`` from ``start``."""
    bins = [(bin_start, count) for bin_start, count in bins if bin_start >= start]
    offsets = [0, *itertools.accumulate(count for _, count in bins)]
    index = bisect.bisect_right(offsets, rank) - 1
    return (
        (bins[index][0], rank - offsets[index])
        if index < len(bins)
        else (1 << HASH_BITS, 0)
    )


def find_split_thresholds(
    df: DataFrame, key_hash: Column, get_sizes: Callable[[int], Sequence[int]]
) -> tuple[int, list[int]]:
    """Return the row count n and a hash threshold for each size in ``get_sizes(n)``.

    Each threshold has that many hashes below it.
    """
    hashes_df = df.select(key_hash.alias("draw")).persist()
    try:
        bin_bits = HASH_BITS - _BITS_PER_PASS
        bins = _compute_histogram(hashes_df, {0}, HASH_BITS, bin_bits)
        n_rows = sum(count for _, count in bins)
        candidates = [_find_bin(bins, 0, size) for size in get_sizes(n_rows)]
        while bin_bits and (
            unresolved_starts := {start for start, rank in candidates if rank}
        ):
            range_bits, bin_bits = bin_bits, max(bin_bits - _BITS_PER_PASS, 0)
            bins = _compute_histogram(
                hashes_df, unresolved_starts, range_bits, bin_bits
            )
            candidates = [
                _find_bin(bins, *candidate) if candidate[1] else candidate
                for candidate in candidates
            ]
    finally:
        hashes_df.unpersist()
    return n_rows, [start for start, _ in candidates]


def _bucket_index(key_hash: Column, thresholds: Sequence[int]) -> Column:
    return sum(
        ((key_hash >= threshold).cast("int") for threshold in thresholds), F.lit(0)
    )


def compute_split_sizes(n_rows: int, train_share: float) -> tuple[int, int, int]:
    """Return the train, val and test sizes.

    The train size is rounded down. Val and test split the rest evenly; any extra row goes to test.
    """
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    n_train = int(n_rows * Fraction(str(train_share)))
    n_val = (n_rows - n_train) // 2
    return n_train, n_val, n_rows - n_train - n_val


@dataclass(frozen=True)
class SplitSpec:
    """A reproducible split definition. Reapplying it assigns every key to the same split."""

    seed: int
    cuts: Sequence[int]
    key: str = "example_id"

    def apply(self, rows: DataFrame) -> DataFrame:
        split_index = _bucket_index(draw(self.seed, self.key), self.cuts)
        return rows.withColumn("split", F.lit(list(SPLITS))[split_index])


def create_random_split(
    rows: DataFrame,
    train_share: float = DEFAULT_TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
    key: str = "example_id",
) -> SplitSpec:
    """Create an unstratified train, val and test split with sizes from ``compute_split_sizes``."""

    def get_cumulative_sizes(n_rows: int) -> list[int]:
        n_train, n_val, _ = compute_split_sizes(n_rows, train_share)
        return [n_train, n_train + n_val]

    return SplitSpec(
        seed, find_split_thresholds(rows, draw(seed, key), get_cumulative_sizes)[1], key
    )


def assign_folds(
    rows: DataFrame, n_folds: int, seed: int = DEFAULT_SEED, key: str = "example_id"
) -> DataFrame:
    """Add a random 0-based ``fold``. Fold sizes differ by at most 1."""
    key_hash = draw(seed, key)
    _, thresholds = find_split_thresholds(
        rows, key_hash, lambda n: [n * fold // n_folds for fold in range(1, n_folds)]
    )
    return rows.withColumn("fold", _bucket_index(key_hash, thresholds))


def sample_keys(
    rows: DataFrame, keys: Sequence[str], sample_size: int, seed: int = DEFAULT_SEED
) -> tuple[int, DataFrame]:
    """Sample keys without replacement; return the distinct key count and the sampled keys' rows."""
    key_hash = draw(seed, *keys)
    n_keys, (threshold,) = find_split_thresholds(
        rows.select(*keys).distinct(), key_hash, lambda n: [min(n, sample_size)]
    )
    return n_keys, rows.where(key_hash < threshold)


def with_surrogate_key(
    rows: DataFrame, key_col: str = "example_id", max_copies_in_place: int = 1_000
) -> DataFrame:
    """Add a deterministic surrogate key: a hash of the row's values and its duplicate index.

    Duplicate rows are interchangeable, so they are counted and exploded rather than numbered in a
    single window. To avoid skew, a row with n > ``max_copies_in_place`` copies is repartitioned
    across tasks in chunks of sqrt(n).
    """
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    n_copies = F.col("_copies")
    chunk_start = F.col("_first")
    chunk_size = F.col("_chunk")
    is_skewed = n_copies > max_copies_in_place
    unskewed_df = counts_df.where(~is_skewed).withColumns(
        {"_chunk": n_copies, "_first": F.lit(0)}
    )
    skewed_df = (
        counts_df.where(is_skewed)
        .withColumn("_chunk", F.ceil(F.sqrt(n_copies)))
        .withColumn("_first", F.explode(F.sequence(F.lit(0), n_copies - 1, chunk_size)))
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_first")
    )
    duplicate_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size, n_copies) - 1)
    )
    numbered_df = unskewed_df.unionByName(skewed_df).select(
        *rows.columns, duplicate_index.alias("_copy")
    )
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    surrogate_key = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns), "_copy")
    return numbered_df.select(surrogate_key.alias(key_col), *rows.columns)
