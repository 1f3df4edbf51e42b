"""Merge-on-read tables with one row per key, where write cost scales with the batch size.

Each merge appends a layer, and reads combine the layers. When there are too many layers, the
newest are compacted into one, along with each older layer no larger than those already selected.
Older rows are thus rewritten only when the compaction input is at least twice their layer's size,
and the number of write tasks scales with the size of each layer.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators.ranking import get_latest_rows
from claimsift.sources.versioned import VersionedTable

MAX_LAYERS = 24

_LAYER_COL = "layer"


class _LayeredTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_layers: int = MAX_LAYERS,
    ):
        self.table = VersionedTable(spark, root, _LAYER_COL)
        self.keys = list(keys)
        self.max_layers = max_layers

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame:
        """Reduce rows from multiple layers to one row per key."""

    def read(self) -> DataFrame:
        return self._read(self.table.partitions)

    def _read(self, layers: Sequence) -> DataFrame:
        rows = self.table.read(layers)
        combined = self._combine(rows) if len(layers) > 1 else rows
        return combined.select(rows.drop(_LAYER_COL).columns)

    def _add_layer(self, rows: DataFrame, **properties) -> None:
        self._write(rows, **properties)
        if len(self.table.partitions) <= self.max_layers:
            return
        to_compact = []
        n_rows = 0
        layer_sizes = self.table.read().groupBy(_LAYER_COL).count().collect()
        for layer, size in sorted(layer_sizes, reverse=True):
            if len(to_compact) >= 2 and size > n_rows:
                break
            to_compact = [*to_compact, layer]
            n_rows = n_rows + size
        self._write(self._read(to_compact), dropping=to_compact)

    def _write(self, rows: DataFrame, **options) -> None:
        layer = F.lit(self.table.version + 1)
        self.table.replace_partitions(rows.withColumn(_LAYER_COL, layer), **options)


class UpsertTable(_LayeredTable):
    """Keeps the latest row per key, ordered by ``version_col`` and then by merge order."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        version_col: str | None = None,
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(spark, root, keys, max_layers)
        self.order = [version_col, _LAYER_COL] if version_col else [_LAYER_COL]

    def merge(self, rows: DataFrame) -> None:
        """Upsert rows, keeping an existing row only if its version is higher.

        ``rows`` must have unique keys. The merge is idempotent and atomic: an interrupted merge
        leaves the table unchanged.
        """
        self._add_layer(rows)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self.keys, self.order)


class RunningSumTable(_LayeredTable):
    """Keeps a running sum of every non-key column per key."""

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch unless it was already applied. ``rows`` must have unique keys."""
        if batch_id > self.table.properties.get("batch_id", -1):
            self._add_layer(rows, batch_id=batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in rows.drop(*self.keys, _LAYER_COL).columns
        ]
        return rows.groupBy(*self.keys).agg(*sums)
