"""Loss and classification metrics over evaluated rows, computed per group.

Every metric is derived from counts and sums, which are partially aggregated before the shuffle.
Later stages process at most one row per mini-batch or confusion matrix cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Logged for every split. In single-label classification, each micro average equals the accuracy.
MICRO_METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score")

_REPORT_METRIC_NAMES = ("precision_score", "recall_score", "f1_score")


def aggregate_batch_metrics(
    evaluated_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return evaluated_df.groupBy(*group_cols, "batch_idx").agg(
        F.count("*").alias("n_rows"),
        F.count_if("correct").alias("n_correct"),
        F.sum("loss").alias("loss_sum"),
    )


def aggregate_epoch_metrics(
    batch_metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy and loss from the output of ``aggregate_batch_metrics``.

    ``loss`` is the mean of the batch means, as a trainer reports it, so rows in a smaller batch
    carry more weight. ``row_mean_loss`` weights all rows equally.
    """
    n_rows = F.sum("n_rows")
    return batch_metrics_df.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        F.count("*").alias("n_batches"),
        (F.sum("n_correct") / n_rows).alias("accuracy"),
        F.avg(F.col("loss_sum") / F.col("n_rows")).alias("loss"),
        (F.sum("loss_sum") / n_rows).alias("row_mean_loss"),
    )


def aggregate_batch_weighted_metrics(
    evaluated_df: DataFrame, group_cols: Sequence[str], counted_in: str | None = None
) -> DataFrame:
    """Compute ``accuracy`` and ``loss`` as in ``aggregate_epoch_metrics``, using ``batch_rows``.

    Weighting each row by the inverse of its batch size avoids a shuffle by batch. Rows with the
    same batch size may be pre-aggregated, with ``counted_in`` naming the row count column.
    """
    n_rows = F.col(counted_in) if counted_in else F.lit(1)
    correct = F.col("correct").cast("double")
    batch_size = F.col("batch_rows")
    return evaluated_df.groupBy(*group_cols).agg(
        (F.sum(correct) / F.sum(F.when(correct.isNotNull(), n_rows))).alias("accuracy"),
        (F.sum(F.col("loss") / batch_size) / F.sum(n_rows / batch_size)).alias("loss"),
    )


def micro_metrics(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy and micro averages. Each error is a false positive and a false negative."""
    accuracy = F.col("n_correct") / F.col("n_rows")
    metric_names = ("accuracy", "micro_precision", "micro_recall", "micro_f1")
    return (
        evaluated_df.groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), F.count_if("correct").alias("n_correct"))
        .withColumns(dict.fromkeys(metric_names, accuracy))
    )


def unpivot_metrics(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot per-split metrics to ``metric_key`` and ``metric_value`` rows, omitting test loss."""
    map_args_sql = ", ".join(f"'{name}', accuracy" for name in MICRO_METRIC_NAMES)
    return (
        metrics_df.selectExpr(
            "*",
            f"explode(map({map_args_sql}, 'loss', loss)) as (measure, metric_value)",
        )
        .selectExpr(
            *group_cols, "concat(split, '_', measure) as metric_key", "metric_value"
        )
        .where("metric_key != 'test_loss'")
    )


def confusion_counts(
    evaluated_df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``n_rows`` for each observed pair of true and predicted class."""
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = evaluated_df.groupBy(*group_cols, "target_class", "prediction")
    return grouped.agg(F.count("*").alias("n_rows"), *extra_aggs)


def fraction_of_group(count_col: str, group_cols: Sequence[str]) -> Column:
    """Return a count as a fraction of its group total. Intended for small, aggregated inputs."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def per_class_metrics(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for every true or predicted class, treating 0/0 as 0."""
    unpivot_sql = """inline(array(
        struct(target_class as class, n_rows as support, 0L as predicted),
        struct(bigint(prediction) as class, 0L as support, n_rows as predicted)))"""
    return (
        confusion_df.selectExpr(
            *group_cols, "target_class = prediction as hit", unpivot_sql
        )
        .groupBy(*group_cols, "class")
        .agg(
            F.sum(F.expr("if(hit, support, 0)")).alias("hits"),
            F.sum("support").alias("support"),
            F.sum("predicted").alias("predicted"),
        )
        .selectExpr(
            "*",
            "zeroifnull(try_divide(hits, predicted)) as precision_score",
            "zeroifnull(try_divide(hits, support)) as recall_score",
            "2 * hits / (support + predicted) as f1_score",
        )
    )


def nested_classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build ``entries`` per group: each class, ``accuracy``, ``macro avg`` and ``weighted avg``."""

    def build_entry(name: Column, metrics: Sequence[Column], support: Column) -> Column:
        fields = (
            value.alias(metric_name)
            for metric_name, value in zip(_REPORT_METRIC_NAMES, metrics)
        )
        return F.struct(name.alias("entry"), *fields, support.alias("support"))

    metrics = [F.col(name) for name in _REPORT_METRIC_NAMES]
    support = F.col("support")
    total = F.sum("support")
    null_metric = F.lit(None).cast("double")
    class_entries = F.collect_list(
        build_entry(F.col("class").cast("string"), metrics, support)
    )
    summary_entries = F.array(
        build_entry(
            F.lit("accuracy"), [null_metric, null_metric, F.sum("hits") / total], total
        ),
        build_entry(F.lit("macro avg"), [F.avg(value) for value in metrics], total),
        build_entry(
            F.lit("weighted avg"),
            [F.sum(value * support) / total for value in metrics],
            total,
        ),
    )
    return (
        per_class_metrics(confusion_df, group_cols)
        .groupBy(*group_cols)
        .agg(F.concat(F.sort_array(class_entries), summary_entries).alias("entries"))
    )


def classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Flatten ``nested_classification_report`` to one row per ``entry``."""
    return nested_classification_report(confusion_df, group_cols).select(
        *group_cols, F.inline("entries")
    )
