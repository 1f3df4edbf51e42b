"""Model confidence metrics: calibration, review thresholds and ROC AUC.

Probabilities are quantized to integer millionths. This makes bin boundaries and ties exact, and
bounds the number of distinct values per group regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.logits import to_millionths
from claimsift.operators.softmax import softmax_probability, with_softmax_terms


def calibration_bins(
    df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute confidence and accuracy per score bin, and expected calibration error per group."""
    bin_index = F.expr(f"int(least(confidence * {n_bins} div 1000000, {n_bins - 1}))")
    group_window = Window.partitionBy(*group_cols)
    gap = F.abs(F.col("accuracy") - F.col("mean_confidence"))
    ece = F.sum(F.col("n_rows") * gap).over(group_window) / F.sum("n_rows").over(
        group_window
    )
    return (
        df.withColumn("confidence", to_millionths(F.col("score")).cast("long"))
        .withColumn("band", bin_index)
        .groupBy(*group_cols, "band")
        .agg(
            F.count("*").alias("n_rows"),
            (F.avg("confidence") / 1e6).alias("mean_confidence"),
            F.avg(F.col("correct").cast("double")).alias("accuracy"),
        )
        .withColumn("calibration_error", ece)
    )


def threshold_sweep(
    df: DataFrame,
    group_cols: Sequence[str],
    thresholds_pct: Sequence[int] = range(0, 100, 5),
) -> DataFrame:
    """Compute coverage and accuracy for the rows at or above each confidence threshold."""
    accepted = (F.col("whole_pct") >= F.col("threshold_pct")).cast("long")
    n_accepted = F.sum(accepted * F.col("n_rows"))
    return (
        df.groupBy(
            *group_cols,
            F.floor(to_millionths(F.col("score")) / 10_000).alias("whole_pct"),
        )
        .agg(F.count("*").alias("n_rows"), F.count_if("correct").alias("n_correct"))
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            n_accepted.alias("n_accepted"),
            (n_accepted / F.sum("n_rows")).alias("coverage"),
            F.try_divide(F.sum(accepted * F.col("n_correct")), n_accepted).alias(
                "accuracy"
            ),
        )
    )


def one_vs_rest_auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each target class from ``logits``, counting ties as half.

    To avoid materializing pairs, a cumulative sum over each class's probability histogram counts
    the negatives ranked below each positive. A row with no logit for the class is treated as a
    negative with probability 0.
    """
    keys = [*group_cols, "class"]
    is_positive = F.col("target_class") == F.col("class")
    histogram_df = (
        with_softmax_terms(df)
        .select("*", F.posexplode("logits").alias("class", "logit"))
        .groupBy(
            *keys, to_millionths(softmax_probability(F.col("logit"))).alias("value")
        )
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy("value")
    )
    per_class_df = (
        histogram_df.withColumn("beaten", cumulative_negatives - F.col("negatives") / 2)
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_listed"),
            F.sum(F.expr("positives * beaten")).alias("wins"),
            F.sum(F.expr("positives * if(value > 0, 1D, 0.5D)")).alias(
                "wins_over_zero"
            ),
        )
    )
    n_rows = F.sum("n_positive").over(Window.partitionBy(*group_cols))
    return (
        per_class_df.withColumn("n_negative", n_rows - F.col("n_positive"))
        .where("n_positive > 0")
        .selectExpr(
            *group_cols,
            "bigint(class) as target_class",
            "n_positive",
            "n_negative",
            """try_divide(wins + wins_over_zero * (n_negative - n_listed),
                          double(n_positive) * n_negative) as auc""",
        )
    )
