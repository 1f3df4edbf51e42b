"""Queries that compare training runs using metrics logged by an experiment tracker."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import experiments
from claimsift.sources.tables import load


def _load_metrics_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "run_metrics"), load(spark, data_dir, "training_runs")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's stopping step for its configured patience, and the best val loss up to it."""
    return experiments.find_early_stopping_points(
        *_load_metrics_and_runs(spark, data_dir)
    )


def patience_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count epochs saved and premature stops for each patience value from 1 to 5."""
    return experiments.compare_patiences(
        load(spark, data_dir, "run_metrics"), range(1, 6)
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs per base model by best validation loss, and include their accuracies."""
    return experiments.leaderboard(*_load_metrics_and_runs(spark, data_dir))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean loss curves per base model and batch size to spot overfitting and divergence."""
    return experiments.mean_loss_curves(*_load_metrics_and_runs(spark, data_dir))
