"""Size checks that decide when to collect, broadcast or repartition a DataFrame."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000

_ROWS_PER_FILE = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if it has at most ``max_rows`` rows.

    Spark cannot estimate the size of an aggregate up front, so without the hint it would shuffle
    the large side of the join before finding that it could have broadcast the small side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def repartition_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition across all cores only if there are too few rows to fill one file per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if n_rows < n_cores * _ROWS_PER_FILE else df
