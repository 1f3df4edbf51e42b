"""Analysis of experiment tracking logs: early stopping, leaderboards and loss curves.

A metric may be logged many times, so the log is first deduplicated to one row per run and step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.ranking import rank_rows

# Defaults for settings a run did not log, and the termination reason for early stopping.
DEFAULT_RUN_BATCH_SIZE = 8
DEFAULT_RUN_PATIENCE = 3
NO_IMPROVEMENT = "no_improvement"


def _is_finite(col_name: str) -> Column:
    # Spark orders NaN above infinity, so this is also false for NaN.
    return F.abs(col_name) < float("inf")


def metrics_by_step(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the log to one row per run and step, keeping each metric's last logged value."""
    last_values = [
        F.max_by(
            "metric_value", F.when(F.col("metric_key") == key, F.col("log_id"))
        ).alias(key)
        for key in keys
    ]
    return (
        log_df.where(F.col("metric_key").isin(*keys))
        .groupBy("run_id", "step")
        .agg(*last_values)
    )


def loss_progress(log_df: DataFrame, steps_per_block: int = 4_096) -> DataFrame:
    """Return the running best loss, its step, and steps since improvement per validation step.

    Each run is partitioned into blocks of steps, and each block is combined with a summary of the
    preceding ones, so no single task processes all of a long run.
    """
    block_keys = ["run_id", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("step")
    prior_blocks = (
        Window.partitionBy("run_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Ties go to the earliest step, so only a strictly lower loss counts as an improvement.
    candidate = F.when(
        F.col("val_loss") < float("inf"), F.struct("val_loss", "nth", "step")
    )
    steps_df = (
        metrics_by_step(log_df, ["val_loss"])
        .withColumn("block", F.floor(F.col("step") / steps_per_block))
        .withColumn("nth", F.row_number().over(block_window))
        .withColumn("best", F.min(candidate).over(block_window))
    )
    offset_best = F.col("best").withField("nth", F.col("best.nth") + F.col("n_before"))
    block_summary_df = (
        steps_df.groupBy(*block_keys)
        .agg(F.count("*").alias("n_steps"), F.min("best").alias("best"))
        .withColumn("n_before", F.zeroifnull(F.sum("n_steps").over(prior_blocks)))
        .select(
            *block_keys,
            "n_before",
            F.min(offset_best).over(prior_blocks).alias("best_before"),
        )
    )
    return (
        steps_df.join(block_summary_df, block_keys)
        .withColumn("best", F.least(offset_best, F.col("best_before")))
        .withColumn("nth", F.col("nth") + F.col("n_before"))
        .selectExpr(
            "run_id",
            "step",
            "nth",
            "best.step as best_step",
            "best.val_loss as best_val_loss",
            "nth - zeroifnull(best.nth) as stale_steps",
        )
    )


def _early_stopping_outcomes(progress_df: DataFrame) -> DataFrame:
    """Return the state at the early ``stop``, if any, and at the ``end``, per run and patience."""
    state = F.struct("nth", "step", "best_step", "best_val_loss")
    should_stop = F.col("stale_steps") >= F.greatest("patience", F.lit(1))
    return progress_df.groupBy("run_id", "patience").agg(
        F.min(F.when(should_stop, state)).alias("stop"), F.max(state).alias("end")
    )


def find_early_stopping_points(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Find each run's last step given its own patience, and its best validation loss until then."""
    patience = F.coalesce("early_stopping_patience", F.lit(DEFAULT_RUN_PATIENCE))
    progress_df = (
        loss_progress(log_df)
        .join(runs_df, "run_id", "left")
        .withColumn("patience", patience)
    )
    return (
        _early_stopping_outcomes(progress_df)
        .withColumn("last", F.coalesce("stop", "end"))
        .select(
            "run_id",
            "patience",
            F.col("last.step").alias("last_step"),
            F.when(F.col("stop").isNotNull(), NO_IMPROVEMENT).alias(
                "termination_reason"
            ),
            "last.best_step",
            "last.best_val_loss",
        )
    )


def compare_patiences(log_df: DataFrame, patiences: Sequence[int]) -> DataFrame:
    """Count runs stopped, epochs saved and stops that miss a lower loss, per patience value."""
    patience = F.explode(F.lit(list(patiences))).alias("patience")
    outcomes_df = _early_stopping_outcomes(loss_progress(log_df).select("*", patience))
    # Ensure every patience value has a row, even if no run has logged a validation loss yet.
    placeholders_df = log_df.sparkSession.range(1, numPartitions=1).select(patience)
    return (
        outcomes_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("patience")
        .agg(
            F.count("run_id").alias("n_runs"),
            F.count("stop").alias("n_stopped"),
            F.zeroifnull(F.sum(F.col("end.nth") - F.col("stop.nth"))).alias(
                "epochs_saved"
            ),
            F.count_if(F.col("end.best_step") > F.col("stop.step")).alias("n_too_soon"),
        )
    )


def leaderboard(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Rank runs within each base model by their lowest finite validation loss."""
    keys = ["val_loss", "val_accuracy", "test_accuracy"]
    steps_df = metrics_by_step(log_df, keys).withColumns(
        {key: F.when(_is_finite(key), F.col(key)) for key in keys}
    )
    val_result = F.when(
        F.col("val_loss").isNotNull(), F.struct("val_loss", "step", "val_accuracy")
    )
    test_step = F.when(F.col("test_accuracy").isNotNull(), F.col("step"))
    best_df = (
        steps_df.groupBy("run_id")
        .agg(
            F.min(val_result).alias("best"),
            F.max_by("test_accuracy", test_step).alias("test_accuracy"),
        )
        .where("best is not null")
        .join(runs_df, "run_id")
        .selectExpr(
            "run_id",
            "run_name",
            "base_model",
            "best.val_loss as best_val_loss",
            "best.step as best_step",
            "best.val_accuracy",
            "test_accuracy",
        )
    )
    ranked_df = rank_rows(best_df, ["base_model"], ["best_val_loss", "run_id"])
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def run_overview(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return every run's settings and results, ranked globally by lowest finite validation loss."""
    test_step = F.when(_is_finite("test_accuracy"), F.col("step"))
    results_df = (
        metrics_by_step(log_df, ["val_loss", "test_accuracy"])
        .groupBy("run_id")
        .agg(
            F.min(F.when(_is_finite("val_loss"), F.col("val_loss"))).alias(
                "best_val_loss"
            ),
            F.max_by("test_accuracy", test_step).alias("test_accuracy"),
        )
    )
    overview_df = (
        runs_df.join(
            log_df.groupBy("run_id").agg(F.count("*").alias("n_logged")),
            "run_id",
            "left",
        )
        .join(results_df, "run_id", "left")
        .fillna({"n_logged": 0})
    )
    ranked_df = rank_rows(
        overview_df, [], [F.asc_nulls_last("best_val_loss"), "run_id"]
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def mean_loss_curves(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Average the losses by base model, batch size and step, counting diverged runs separately."""
    both_finite = _is_finite("train_loss") & _is_finite("val_loss")
    train_loss, val_loss = (
        F.when(both_finite, F.col(name)) for name in ("train_loss", "val_loss")
    )
    return (
        metrics_by_step(log_df, ["train_loss", "val_loss"])
        .where("train_loss is not null and val_loss is not null")
        .join(runs_df.fillna({"batch_size": DEFAULT_RUN_BATCH_SIZE}), "run_id")
        .groupBy("base_model", "batch_size", "step")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(~both_finite).alias("n_diverged"),
            F.avg(train_loss).alias("mean_train_loss"),
            F.avg(val_loss).alias("mean_val_loss"),
            F.min(val_loss).alias("min_val_loss"),
            F.max(val_loss).alias("max_val_loss"),
        )
    )
