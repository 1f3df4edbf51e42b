"""Cached training data and aggregation of model-sized arrays across its partitions."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_COLLECTED_VALUES = 4_000_000

# Up to this many tasks, collecting their arrays is cheaper than shuffling them.
_MAX_COLLECTED_COPIES = 4
_MIN_SHARD_ROWS = 10_000
_MAX_SHARD_ROWS = 1_000_000
_LANES = [f"lane_{n}" for n in range(8)]
_SLOTS_PER_BATCH = 100_000
_SLOT_SCHEMA = ", ".join(["slot long", *(f"{lane} double" for lane in _LANES)])


def compute_shard_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count: one per core given enough rows, and more for large tables."""
    cores = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_SHARD_ROWS)
    return max(math.ceil(n_rows / _MAX_SHARD_ROWS), cores, 1)


@dataclass(frozen=True)
class Shards:
    """A DataFrame with a known partition count, cached for the duration of a ``with`` block.

    Caching preserves lineage, so partitions are recomputed if an executor is lost.
    """

    rows: DataFrame
    count: int

    def __enter__(self) -> "Shards":
        self.rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    def where(self, condition: Column | str) -> "Shards":
        return Shards(self.rows.where(condition), self.count)

    def select(self, *columns: Column | str) -> "Shards":
        return Shards(self.rows.select(*columns), self.count)

    def sum(
        self,
        partition_fn: Callable[[Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]],
        shapes: Mapping[str, tuple[int, ...]],
        max_collected: int = MAX_COLLECTED_VALUES,
    ) -> dict[str, np.ndarray]:
        """Sum the named arrays that ``partition_fn`` returns for each partition.

        Arrays are split into fixed-size slots, and tasks emit only nonzero slots. A shuffle sums
        them by slot, so each of a fit's many calls collects one copy regardless of the task count.
        The shuffle is skipped only for a few tasks with at most ``max_collected`` values in total.
        """
        offsets = np.cumsum([0, *(math.prod(shape) for shape in shapes.values())])
        n_slots = math.ceil(offsets[-1] / len(_LANES))

        def emit_nonzero_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrays = partition_fn(batches)
            slots = np.zeros((n_slots, len(_LANES)))
            for name, start, end in zip(shapes, offsets, offsets[1:]):
                slots.ravel()[start:end] = np.ravel(arrays[name])
            nonzero_ids = np.flatnonzero(slots.any(axis=1))
            for chunk_ids in np.array_split(
                nonzero_ids, len(nonzero_ids) // _SLOTS_PER_BATCH + 1
            ):
                yield pa.record_batch(
                    [chunk_ids, *slots[chunk_ids].T], names=["slot", *_LANES]
                )

        sums_df = self.rows.mapInArrow(emit_nonzero_slots, _SLOT_SCHEMA)
        if (
            self.count > _MAX_COLLECTED_COPIES
            or self.count * offsets[-1] > max_collected
        ):
            sums_df = sums_df.groupBy("slot").agg(
                *(F.sum(lane).alias(lane) for lane in _LANES)
            )
        slot_ids, *lanes = (column.to_numpy() for column in sums_df.toArrow().columns)
        total = np.stack(
            [np.bincount(slot_ids, lane, n_slots) for lane in lanes], axis=1
        ).ravel()
        return {
            name: total[start:end].reshape(shape)
            for (name, shape), start, end in zip(shapes.items(), offsets, offsets[1:])
        }
