"""Publish metrics and reports computed from the raw outputs of training runs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators import metrics
from claimsift.operators.outputs import (
    EPOCH_KEY,
    SPLIT_KEY,
    evaluate_outputs,
    find_unknown_split_rows,
)
from claimsift.sources.tables import append_table, create_table

logger = logging.getLogger(__name__)


def log_metric_history(
    outputs: DataFrame, runs: DataFrame, metrics_table: str, unknown_split_table: str
) -> None:
    """Append each run's metric history. Rows with an unknown split are reported and excluded."""
    if n_unknown := create_table(
        find_unknown_split_rows(outputs), unknown_split_table
    ).count():
        logger.warning(
            "%d rows have an unknown split; see %s", n_unknown, unknown_split_table
        )
    batch_df = metrics.aggregate_batch_metrics(evaluate_outputs(outputs), SPLIT_KEY)
    epoch_df = metrics.aggregate_epoch_metrics(batch_df, SPLIT_KEY).withColumnRenamed(
        "epoch", "step"
    )
    enriched_df = epoch_df.join(runs.select("run_id", "run_name"), "run_id", "left")
    append_table(
        metrics.unpivot_metrics(enriched_df, ["run_id", "run_name", "step"]),
        metrics_table,
    )


def save_test_reports(outputs: DataFrame, folder: str) -> DataFrame:
    """Write the per-class test reports as JSON, one line per run and epoch; return their rows."""
    confusion_df = metrics.confusion_counts(
        evaluate_outputs(outputs, ["test"]), EPOCH_KEY
    )
    reports_df = metrics.nested_classification_report(confusion_df, EPOCH_KEY)
    reports_df.write.json(folder, ignoreNullFields=False)
    saved_df = outputs.sparkSession.read.schema(reports_df.schema).json(folder)
    return saved_df.select(*EPOCH_KEY, F.inline("entries"))
