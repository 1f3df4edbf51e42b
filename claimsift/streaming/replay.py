"""Replay a stored table into a streaming job in its original arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimsift.cluster import files
from claimsift.cluster.workspace import new_workspace_path
from claimsift.functions.columns import require_column

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame,
    order_col: str,
    landing_dir: str,
    n_batches: int = DEFAULT_NUM_BATCHES,
) -> Iterator[int]:
    """Split all rows, unchanged, into similarly sized batches by a time or numeric column.

    Each step of the returned iterator moves the next batch into ``landing_dir``.
    """
    spark = df.sparkSession
    quantiles = [n / n_batches for n in range(1, n_batches)]
    sort_key = F.col(order_col)
    if not isinstance(require_column(df, order_col), NumericType):
        sort_key = sort_key.cast("timestamp")
    keyed = df.withColumn("_order", sort_key.cast("double"))
    bounds = keyed.approxQuantile("_order", quantiles, 0.01)
    batch_idx = sum(
        ((F.col("_order") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    staging_dir = new_workspace_path(spark, "replay")
    batched = keyed.withColumn("delivery", F.zeroifnull(batch_idx)).drop("_order")
    batched.write.partitionBy("delivery").parquet(staging_dir)
    files.make_directory(spark, landing_dir)

    def publish_batch(n: int) -> int:
        if files.exists(spark, f"{staging_dir}/delivery={n}"):
            files.move(
                spark, f"{staging_dir}/delivery={n}", f"{landing_dir}/delivery-{n}"
            )
        else:
            df.limit(0).write.parquet(f"{landing_dir}/delivery-{n}")
        return n

    return map(publish_batch, range(n_batches))
