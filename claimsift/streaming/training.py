"""Streaming jobs that monitor in-progress training runs."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimsift.operators.experiments import NO_IMPROVEMENT
from claimsift.operators.metrics import aggregate_batch_metrics
from claimsift.operators.outputs import (
    OUTPUT_KEY,
    SPLIT_KEY,
    compute_output_metrics,
    filter_valid_outputs,
)
from claimsift.sources.keyed import UpsertTable, RunningSumTable
from claimsift.streaming.runtime import (
    StreamJob,
    deduplicate_stream,
    deduplicate_within_batches,
    with_cached_batch,
)

_LOG_COLUMNS = ("log_id", "step", "metric_value")
_RUN_STATE_SCHEMA = (
    "n_steps int, last_step int, best_val_loss double, stale_steps int, stopped boolean"
)
_RUN_COLUMNS = [
    "run_id",
    "n_steps",
    "last_step",
    "best_val_loss",
    "stale_steps",
    "stopped",
]


def _compute_epoch_deltas(totals: DataFrame) -> DataFrame:
    """Compute a micro-batch's per-epoch deltas from cumulative and incremental mini-batch sums."""
    sum_cols = ("n_rows", "n_correct", "loss_sum")
    cumulative = (
        f"sum(if(delivery is null, {name}, 0)) as {name}" for name in sum_cols
    )
    incremental = (
        f"sum(if(delivery is null, 0, {name})) as added_{name}" for name in sum_cols
    )
    previous_mean = (
        "zeroifnull(try_divide(loss_sum - added_loss_sum, n_rows - added_n_rows))"
    )
    return (
        totals.groupBy(*SPLIT_KEY, "batch_idx")
        .agg(*map(F.expr, [*cumulative, *incremental]))
        .groupBy(*SPLIT_KEY)
        .agg(
            F.sum("added_n_rows").alias("n_rows"),
            F.sum("added_n_correct").alias("n_correct"),
            F.expr("count_if(n_rows = added_n_rows) as n_batches"),
            F.expr(f"sum(loss_sum / n_rows - {previous_mean}) as sum_of_means"),
        )
    )


def track_epoch_metrics(outputs: DataFrame, job_dir: str) -> StreamJob:
    """Incrementally maintain accuracy and loss per run, epoch and split.

    Each training mini-batch is aggregated both cumulatively and per micro-batch. Together these
    give the change in its mean loss, so the stored sums can be updated without reading them.
    """
    row_metrics = compute_output_metrics(filter_valid_outputs(outputs))
    deduped = deduplicate_stream(
        row_metrics.select(*OUTPUT_KEY, "batch_idx", "correct", "loss"), OUTPUT_KEY
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    exploded = deduped.withColumn("now", F.current_timestamp()).withColumn(
        "delivery", F.explode(F.array("now", F.lit(None)))
    )

    def open_table() -> RunningSumTable:
        return RunningSumTable(outputs.sparkSession, f"{job_dir}/output", SPLIT_KEY)

    @with_cached_batch
    def apply_deltas(totals: DataFrame, batch_id: int) -> None:
        open_table().add(_compute_epoch_deltas(totals), batch_id)

    def read_output() -> DataFrame:
        metric_exprs = (
            "n_correct / n_rows as accuracy",
            "sum_of_means / n_batches as loss",
        )
        return open_table().read().selectExpr(*SPLIT_KEY, "n_rows", *metric_exprs)

    writer = aggregate_batch_metrics(
        exploded, [*SPLIT_KEY, "delivery"]
    ).writeStream.outputMode("update")
    return StreamJob(
        outputs.sparkSession, writer.foreachBatch(apply_deltas), job_dir, read_output
    )


def _get_first_loss_per_step(
    chunks: Iterator[pd.DataFrame],
) -> list[tuple[int, int, float]]:
    """Return the earliest ``(log_id, step, loss)`` per step in log order, ignoring later rows."""
    first_by_step = {}
    for chunk in chunks:
        for log_id, step, loss in zip(*(chunk[name].tolist() for name in _LOG_COLUMNS)):
            if step not in first_by_step or log_id < first_by_step[step][0]:
                first_by_step[step] = log_id, step, loss
    return sorted(first_by_step.values())


def _open_signals_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{job_dir}/signals", ["run_id"])


def read_stop_signals(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the ``step`` and ``reason`` for each run stopped by ``monitor_early_stopping``."""
    return _open_signals_table(spark, job_dir).read()


def monitor_early_stopping(
    metrics_log: DataFrame, patience: int, job_dir: str
) -> StreamJob:
    """Track each run's validation loss and emit one stop signal when ``patience`` is exhausted.

    Steps are processed in strictly increasing order; late and duplicate steps are ignored.
    """
    spark = metrics_log.sparkSession

    def update_run_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        previous_state = state.get if state.exists else (0, None, math.inf, 0, False)
        n_steps, last_step, best_loss, stale_steps, stopped = previous_state
        for _, step, loss in _get_first_loss_per_step(chunks):
            if not stopped and (n_steps == 0 or step > last_step):
                best_loss, stale_steps = (
                    (loss, 0) if loss < best_loss else (best_loss, stale_steps + 1)
                )
                n_steps = n_steps + 1
                last_step = step
                stopped = stale_steps >= patience
        if n_steps > previous_state[0]:
            state.update((n_steps, last_step, best_loss, stale_steps, stopped))
            yield pd.DataFrame([(*key, *state.get)], columns=_RUN_COLUMNS)

    def open_runs_table() -> UpsertTable:
        return UpsertTable(spark, f"{job_dir}/output", ["run_id"], "n_steps")

    @with_cached_batch
    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        signals = updates.where("stopped").select(
            "run_id",
            F.col("last_step").alias("step"),
            F.lit(NO_IMPROVEMENT).alias("reason"),
        )
        _open_signals_table(spark, job_dir).merge(signals)
        open_runs_table().merge(updates)

    losses = metrics_log.where("metric_key = 'val_loss'").select(
        "run_id", *_LOG_COLUMNS
    )
    states = (
        deduplicate_within_batches(losses, ["run_id", "step"], order="log_id")
        .groupBy("run_id")
        .applyInPandasWithState(
            update_run_state,
            outputStructType=f"run_id bigint, {_RUN_STATE_SCHEMA}",
            stateStructType=_RUN_STATE_SCHEMA,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumn("best_val_loss", F.nullif("best_val_loss", F.lit(math.inf)))
    )
    writer = states.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(spark, writer, job_dir, lambda: open_runs_table().read())
