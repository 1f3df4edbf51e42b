"""The directory that stores a training run's settings, progress and results.

    run.json            settings, split and base model
    epochs/00003.json   one record per completed epoch: metrics, early stopping state, and
                        paths to the weights and optimizer moments
    tracked.json        the run's ids in the shared tracking tables, if tracking is enabled
    outcome.json        the last epoch, and the reason if the run stopped early
    test.json           the test metrics
    report.json         the per-class test report
    registered.json     the URI of the run's model

An epoch's record is written last and atomically, so an epoch without one is uncommitted.
"""

import math
import uuid
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.models.linear import Weights
from claimsift.models.sequence import load_weights, save_weights


@dataclass(frozen=True)
class Progress:
    """A run's metrics and early stopping state after ``step``, its last completed epoch."""

    step: int = -1
    metrics: dict[str, float] = field(default_factory=dict)
    best_val_loss: float = math.inf
    stale_epochs: int = 0

    @property
    def comparable_val_loss(self) -> float:
        """The epoch's validation loss, or infinity if it is missing or NaN."""
        val_loss = self.metrics.get("val_loss", math.nan)
        return math.inf if math.isnan(val_loss) else val_loss

    def after(self, metrics: dict[str, float]) -> "Progress":
        """Advance by one epoch. Only a strictly lower validation loss counts as an improvement."""
        updated = replace(self, step=self.step + 1, metrics=metrics)
        if updated.comparable_val_loss < self.best_val_loss:
            return replace(
                updated, best_val_loss=updated.comparable_val_loss, stale_epochs=0
            )
        return replace(updated, stale_epochs=self.stale_epochs + 1)


class RunLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.json")

    def read(self, name: str) -> Any:
        return files.read_json(self.spark, f"{self.folder}/{name}.json")

    def write(self, name: str, record: Any) -> None:
        """Write a record, unless an earlier attempt of the run already wrote it."""
        if not self.has(name):
            files.write_json(self.spark, f"{self.folder}/{name}.json", record)

    def save_state(
        self, name: str, arrays: Weights, table_df: DataFrame | None
    ) -> dict:
        """Save a learner's arrays and table under a unique name and return their relative paths."""
        stem = f"weights/{name}-{uuid.uuid4().hex}"
        save_weights(self.spark, f"{self.folder}/{stem}.npz", arrays)
        if table_df is not None:
            table_df.write.parquet(f"{self.folder}/{stem}")
        return {"arrays": f"{stem}.npz", "table": None if table_df is None else stem}

    def load_state(self, state: dict) -> tuple[Weights, DataFrame | None]:
        table_df = state["table"] and self.spark.read.parquet(
            f"{self.folder}/{state['table']}"
        )
        return load_weights(self.spark, f"{self.folder}/{state['arrays']}"), table_df

    def save_epoch(
        self, progress: Progress, arrays: Weights, table_df: DataFrame | None
    ) -> None:
        state = self.save_state(f"{progress.step:05d}", arrays, table_df)
        self.write(f"epochs/{progress.step:05d}", asdict(progress) | {"state": state})

    def last_epoch(self) -> tuple[Progress, dict] | None:
        """Return the progress and checkpoint paths of the last completed epoch, if any."""
        if not (names := files.list_names(self.spark, f"{self.folder}/epochs")):
            return None
        record = self.read(f"epochs/{names[-1].removesuffix('.json')}")
        state = record.pop("state")
        return Progress(**record), state

    def metrics(self) -> DataFrame:
        """Return the run's history, with one ``metric_value`` per ``step`` and ``metric_key``."""
        existing = {"epochs", "test.json"} & set(
            files.list_names(self.spark, self.folder)
        )
        paths = [f"{self.folder}/{name}" for name in sorted(existing)]
        records = self.spark.read.schema("step int, metrics map<string, double>").json(
            paths
        )
        return records.select(
            F.lit(self.read("run")["run_name"]).alias("run_name"),
            "step",
            F.explode("metrics").alias("metric_key", "metric_value"),
        )
