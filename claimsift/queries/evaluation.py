"""Queries that evaluate training runs from their logged raw logits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import new_workspace_path
from claimsift.operators import confidence, metrics, outputs, softmax
from claimsift.operators.bootstrap import bootstrap_intervals
from claimsift.operators.outputs import EPOCH_KEY, OUTPUT_KEY, SPLIT_KEY
from claimsift.operators.splitting import SPLITS
from claimsift.operators.temperature import find_optimal_temperature
from claimsift.plans import reports
from claimsift.sources.tables import load, read_table


def _load_valid_outputs(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return outputs.filter_valid_outputs(load(spark, data_dir, "epoch_logits"), splits)


def _load_evaluated_outputs(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return outputs.evaluate_outputs(load(spark, data_dir, "epoch_logits"), splits)


def softmax_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class probabilities, prediction and score per output; null for invalid logits."""
    deduplicated_df = outputs.deduplicate_logits(load(spark, data_dir, "epoch_logits"))
    scored = softmax.with_probabilities(softmax.nullify_invalid_logits(deduplicated_df))
    return scored.select(*OUTPUT_KEY, "probabilities", "prediction", "score")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per output; null for invalid logits or an out-of-range target class."""
    sanitized_df = softmax.nullify_invalid_logits(load(spark, data_dir, "epoch_logits"))
    losses = softmax.evaluate_logits(sanitized_df).dropDuplicates(OUTPUT_KEY)
    return losses.select(*OUTPUT_KEY, F.round("loss", 6).alias("loss"))


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and validation loss per run and epoch as the mean of the batch means."""
    batch_metrics = metrics.aggregate_batch_metrics(
        _load_evaluated_outputs(spark, data_dir, "train", "val"), SPLIT_KEY
    )
    return metrics.aggregate_epoch_metrics(batch_metrics, SPLIT_KEY).drop("accuracy")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and micro-averaged precision, recall and F1 per run, epoch and split."""
    return metrics.micro_metrics(
        _load_evaluated_outputs(spark, data_dir, *SPLITS), SPLIT_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class test precision, recall, F1 and support, and save as JSON."""
    logits_df = load(spark, data_dir, "epoch_logits")
    return reports.save_test_reports(logits_df, new_workspace_path(spark, "reports"))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's metric series from its outputs, and append them to a metrics table."""
    output_dir = new_workspace_path(spark, "metrics")
    logits_df, runs_df = (
        load(spark, data_dir, name) for name in ("epoch_logits", "training_runs")
    )
    reports.log_metric_history(
        logits_df, runs_df, f"{output_dir}/series", f"{output_dir}/unknown_splits"
    )
    return read_table(spark, f"{output_dir}/series")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at the last epoch of the val and test splits."""
    return outputs.compute_final_confusion_matrix(
        _load_valid_outputs(spark, data_dir, "val", "test")
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten highest-loss test misclassifications per true class, with text."""
    labeled = load(spark, data_dir, "labeled_texts")
    return outputs.get_top_misclassifications(
        _load_valid_outputs(spark, data_dir, "test"), labeled, 10
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of validation scores per confidence bin."""
    return confidence.calibration_bins(
        _load_evaluated_outputs(spark, data_dir, "val"), EPOCH_KEY
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test coverage and accuracy per threshold, to choose a cutoff for manual review."""
    return confidence.threshold_sweep(
        _load_evaluated_outputs(spark, data_dir, "test"), EPOCH_KEY
    )


def per_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest AUC per class, since accuracy hides performance on rare hazards."""
    held_out = outputs.deduplicate_logits(
        _load_valid_outputs(spark, data_dir, "val", "test")
    )
    return confidence.one_vs_rest_auc(held_out, SPLIT_KEY)


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each run's test accuracy and macro F1.

    The intervals help distinguish real improvements from sampling noise.
    """
    confusion_df = metrics.confusion_counts(
        _load_evaluated_outputs(spark, data_dir, "test"), EPOCH_KEY
    )
    return bootstrap_intervals(confusion_df, EPOCH_KEY)


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the softmax temperature that minimizes each run's last-epoch validation loss."""
    last_epoch_df = outputs.last_epoch(_load_valid_outputs(spark, data_dir, "val"))
    return find_optimal_temperature(
        outputs.deduplicate_logits(last_epoch_df), EPOCH_KEY
    )
