"""Split a corpus into shards stratified by source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.functions.columns import named
from claimsift.llm.ordering import rank_by_random_key, seeded_uniform


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it by proportional interleaving.

    Rows are ranked within each source by a seeded hash of their key. Sorting all rows by rank
    divided by source size interleaves the sources evenly, and the result is split into shards whose
    row counts differ by at most one. Each shard, and each contiguous range of its slots, therefore
    preserves the overall source distribution. The result is independent of row order and
    partitioning.

    Null sources form their own stratum. Rows with duplicate or null keys get distinct slots, with
    ties ordered arbitrarily. Text content is never inspected. Existing ``shard`` and ``slot``
    columns are replaced and all others are preserved. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    passthrough_cols = df.drop("shard", "slot").columns
    keyed_df = df.select(
        F.struct(*map(named, passthrough_cols)).alias("row"),
        F.xxhash64(named(source_col)).alias("stratum"),
        seeded_uniform(seed, *map(named, key_cols)).alias("draw"),
        F.struct(*map(named, key_cols)).alias("key"),
    )
    # Give each source its own random offset so small sources don't all cluster at the midpoint.
    relative_rank = (F.col("row_pos") + seeded_uniform(seed, "stratum")) / F.col(
        "group_rows"
    )
    ranked_df = rank_by_random_key(keyed_df, "stratum", "draw", ["key"]).select(
        "row", "stratum", relative_rank.alias("fraction"), F.lit(0).alias("corpus")
    )
    shard = F.expr(f"row_pos * {n_shards} div group_rows")
    shard_start = F.expr(f"(shard * group_rows + {n_shards - 1}) div {n_shards}")
    return (
        rank_by_random_key(
            materialize(ranked_df, "ranked"), "corpus", "fraction", ["stratum"]
        )
        .withColumn("shard", shard.cast("int"))
        .select("row.*", "shard", (F.col("row_pos") - shard_start).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet partition per shard. Reading its files by name yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
