"""Tracking tables shared by all training runs: run settings and per-epoch metrics."""

from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.sources import schemas
from claimsift.sources.loads import LoadedTable
from claimsift.sources.tables import append_table, table_exists

# Five metrics for each of the train, val and test splits.
LOG_IDS_PER_STEP = 15


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _open(spark: SparkSession, table: str, schema: str) -> LoadedTable:
    if not table_exists(spark, table):
        append_table(spark.createDataFrame([], schema), table)
    return LoadedTable(spark, table)


class RunTables:
    """Appends to ``TRAINING_RUNS`` and ``RUN_METRICS`` tables, creating them if absent.

    Appends are idempotent, so a restarted run does not duplicate records.
    """

    def __init__(self, spark: SparkSession, runs_table: str, metrics_table: str):
        self.spark = spark
        self.runs = _open(spark, runs_table, schemas.TRAINING_RUNS)
        self.metrics = _open(spark, metrics_table, schemas.RUN_METRICS)

    def reserve(self, n_steps: int) -> dict[str, int]:
        """Reserve the next ``run_id`` and log ids for ``n_steps``, starting at ``first_log_id``.

        Concurrent runs get distinct ids because each reservation file can only be created once.
        """
        (max_run_id,) = self.runs.read().agg(F.max("run_id")).first()
        max_logged_run_id, max_log_id = (
            self.metrics.read().agg(F.max("run_id"), F.max("log_id")).first()
        )
        run_id = max(
            (n for n in (max_run_id, max_logged_run_id) if n is not None), default=0
        )
        first_log_id = (max_log_id or 0) + 1
        reservations_dir = f"{self.runs.location}/_claims"
        while True:
            if files.exists(
                self.spark, previous_path := f"{reservations_dir}/{run_id}"
            ):
                first_log_id = max(
                    first_log_id, files.read_json(self.spark, previous_path)
                )
            run_id = run_id + 1
            end_log_id = first_log_id + n_steps * LOG_IDS_PER_STEP
            try:
                files.write_json(self.spark, f"{reservations_dir}/{run_id}", end_log_id)
            except FileExistsError:
                continue
            return {"run_id": run_id, "first_log_id": first_log_id}

    def log_run(self, ids: Mapping[str, int], **settings) -> None:
        row = {"run_id": ids["run_id"], "started_at": _utc_now(), **settings}
        self._append(self.runs, f"run-{ids['run_id']}", [row])

    def log_metrics(
        self,
        ids: Mapping[str, int],
        step: int,
        metrics: Mapping[str, float],
        offset: int = 0,
    ) -> None:
        """Append a step's metrics. ``offset`` is the number already logged for that step."""
        start_log_id = ids["first_log_id"] + step * LOG_IDS_PER_STEP + offset
        common_fields = {"run_id": ids["run_id"], "step": step, "logged_at": _utc_now()}
        rows = [
            {
                "log_id": log_id,
                "metric_key": key,
                "metric_value": value,
                **common_fields,
            }
            for log_id, (key, value) in enumerate(sorted(metrics.items()), start_log_id)
        ]
        self._append(self.metrics, f"metrics-from-{start_log_id}", rows)

    def _append(self, table: LoadedTable, load_id: str, rows: list[dict]) -> None:
        if rows and not table.has(load_id):
            table.load(load_id, self._frame(rows, table))

    def _frame(self, rows: list[dict], table: LoadedTable) -> DataFrame:
        schema = table.read().schema
        arrow_table = pa.Table.from_pylist(rows).select(schema.names)
        return self.spark.createDataFrame(arrow_table, schema).coalesce(1)
