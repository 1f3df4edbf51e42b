"""Shared streaming utilities: file sources, deduplication and resuming from checkpoints.

No job uses a watermark, because late rows must never be dropped. State therefore grows with the
number of distinct keys, and is stored on disk in RocksDB rather than on the heap.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsift.cluster.settings import default_settings
from claimsift.cluster.sizing import get_shuffle_partitions

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_SETTINGS_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: str, **options
) -> DataFrame:
    """Stream Parquet files under ``landing_dir``, with options such as ``maxBytesPerTrigger``."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(landing_dir)


def deduplicate_within_batches(
    stream: DataFrame, keys: Sequence[str], order: str | None = None
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``, within each Arrow batch.

    Stateful operators have no partial aggregation and would send all rows of a hot key to one task.
    Only the key and sort columns are serialized to Python.
    """

    @F.arrow_udf("boolean")
    def is_first(batch: pa.Array) -> pa.Array:
        indices = pa.array(np.arange(len(batch)))
        table = pa.Table.from_struct_array(batch).append_column("_n", indices)
        groups = (table.sort_by(order) if order else table).group_by(
            keys, use_threads=False
        )
        return pc.is_in(
            indices, groups.aggregate([("_n", "first")])["_n_first"].combine_chunks()
        )

    input_cols = [*keys, order] if order else keys
    return stream.where(is_first.asNondeterministic()(F.struct(*input_cols)))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and its output reader, checkpointed under ``folder``."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start from the checkpoint with the given trigger, e.g. ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        shuffle_conf = {
            "spark.sql.shuffle.partitions": get_shuffle_partitions(self.spark)
        }
        # A query copies the session configuration when it starts.
        with _SETTINGS_LOCK, default_settings(
            self.spark, _STATE_STORE_DEFAULTS | shuffle_conf
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def with_cached_batch(
    sink: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Cache each batch for reuse by ``sink``. State is updated even if the sink never reads it."""

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        try:
            batch.persist().count()
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return wrapper
