"""Mini-batch assignment for the train, validation and test splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import MAX_BROADCAST_ROWS, get_shuffle_partitions
from claimsift.operators.ranking import (
    RANGE_COL,
    add_row_numbers_by_range,
    compute_range_offsets,
)
from claimsift.operators.splitting import DEFAULT_SEED, HASH_BITS, SPLITS, draw

DEFAULT_BATCH_SIZE = 16


def assign_batches(
    df: DataFrame,
    n_epochs: int = 1,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
    key_col: str = "example_id",
) -> DataFrame:
    """Return each input row once per ``epoch``, with ``row_pos``, ``batch_idx`` and ``batch_rows``.

    Train rows are reshuffled every epoch; val and test keep a fixed order. A partial last batch is
    kept. Rows are repartitioned once, into ``partitions`` even ranges of the shuffled order, and
    sorted within each partition. Positions do not depend on the number of partitions.
    """
    if n_epochs < 1 or batch_size < 1:
        raise ValueError("n_epochs and batch_size must be at least 1")
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    group_cols = ["epoch", "split"]
    shuffle_epoch = F.when(F.col("split") == "train", F.col("epoch")).otherwise(0)
    range_id = F.shiftright(F.shiftright("_draw", HASH_BITS - 32) * partitions, 32)
    hashed_df = (
        df.withColumn("epoch", F.explode(F.lit(list(range(n_epochs)))))
        .withColumn("_draw", draw(seed, shuffle_epoch, key_col))
        .withColumn(RANGE_COL, range_id.cast("int"))
    )
    offsets_df = compute_range_offsets(hashed_df, group_cols)
    if n_epochs * len(SPLITS) * partitions <= MAX_BROADCAST_ROWS:
        offsets_df = F.broadcast(offsets_df)
    partitioned_df = hashed_df.repartitionById(partitions, RANGE_COL)
    remaining_rows = F.col("group_rows") - F.col("batch_idx") * batch_size
    return (
        add_row_numbers_by_range(
            partitioned_df, offsets_df, group_cols, ["_draw", key_col]
        )
        .withColumn("batch_idx", F.expr(f"row_pos div {batch_size}"))
        .withColumn(
            "batch_rows", F.least(remaining_rows, F.lit(batch_size)).cast("int")
        )
        .drop("_draw", "group_rows")
    )
