"""Output table monitoring: run summaries, label changes and drift, and recall on human labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.predictions import FALLBACK_LABEL
from claimsift.operators.claims import REVISION_KEY, RUN_KEY
from claimsift.operators.labeled import class_counts, filter_valid_rows
from claimsift.operators.metrics import fraction_of_group
from claimsift.operators.ranking import get_latest_rows

# Sketch sizes for a standard error near 0.6% on distinct counts and under 0.2% on ranks.
_HLL_PRECISION = 15
_KLL_SIZE = 2048


def _is_fallback_label() -> Column:
    return F.col("label") == FALLBACK_LABEL


def summarize_scoring_runs(scored_df: DataFrame) -> DataFrame:
    """Return each scoring run's total, distinct, new, fallback and error counts and mean score."""
    had_text = F.col("narrative").isNotNull().alias("had_text")
    first_scored_date = F.min("rec_create_date").over(Window.partitionBy(*REVISION_KEY))
    valid_score = F.when(
        ~_is_fallback_label() & F.col("score").between(0, 1), F.col("score")
    )
    runs_df = (
        scored_df.groupBy(*REVISION_KEY, *RUN_KEY, "label", "score", had_text)
        .count()
        .withColumn("is_new", F.col("rec_create_date") == first_scored_date)
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.count_if("is_new").alias("n_new"),
            F.count_if(_is_fallback_label()).alias("n_fallback"),
            F.count_if(_is_fallback_label() & F.col("had_text")).alias(
                "n_model_errors"
            ),
            F.avg(valid_score).alias("mean_score"),
        )
    )
    # Only one row per run is left, so an unpartitioned window is safe.
    run_day = F.unix_date("rec_create_date")
    prior_days_window = Window.orderBy(run_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return runs_df.withColumn(
        "days_since_last", run_day - F.max(run_day).over(prior_days_window)
    )


def find_label_changes(scored_df: DataFrame) -> DataFrame:
    """Return the run dates on which a claim's label changed since its previous run date.

    Texts are compared by SHA-256 digest to avoid shuffling them. Rows are deduplicated first, so
    each claim's window holds one row per run date.
    """
    digest = F.unhex(F.sha2("narrative", 256)).alias("digest")
    daily_df = get_latest_rows(
        scored_df.select(*REVISION_KEY, *RUN_KEY, "label", digest),
        keys=["claim_id", "rec_create_date"],
        order=["revision", "rec_create_by"],
    )
    claim_window = Window.partitionBy("claim_id").orderBy("rec_create_date")
    return (
        daily_df.withColumn(
            "before", F.lag(F.struct(*RUN_KEY, "label", "digest")).over(claim_window)
        )
        .where("label != before.label")
        .selectExpr(
            "claim_id",
            "rec_create_date",
            "before.rec_create_date as previous_date",
            "before.label as old_label",
            "label as new_label",
            "digest is distinct from before.digest as text_changed",
            "rec_create_by != before.rec_create_by as model_changed",
        )
    )


def compute_class_recall(scored_df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Compute recall per model and true class from each claim's latest prediction and label."""
    ground_truth_df = (
        labeled_df.where("claim_id is not null and target_class >= 0")
        .groupBy("claim_id")
        .agg(F.max_by("target_class", "example_id").alias("target_class"))
    )
    predictions_df = get_latest_rows(
        scored_df.select(*REVISION_KEY, *RUN_KEY, "label"),
        keys=["claim_id", "rec_create_by"],
        order=["rec_create_date", "revision"],
    )
    is_correct = ~_is_fallback_label() & (F.col("label") == F.col("target_class"))
    return (
        predictions_df.join(ground_truth_df, "claim_id")
        .groupBy("rec_create_by", "target_class")
        .agg(
            F.count("*").alias("n_claims"),
            F.count_if(_is_fallback_label()).alias("n_fallback"),
            F.count_if(is_correct).alias("n_correct"),
        )
        .withColumn("recall_score", F.col("n_correct") / F.col("n_claims"))
    )


def compute_label_drift(scored_df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Return per-run and training label distributions with their total variation distance."""
    counts = class_counts(filter_valid_rows(labeled_df))
    n_labeled = sum(counts.values())
    train_shares = F.map_from_arrays(
        F.lit(list(counts)).cast("array<long>"),
        F.lit([count / n_labeled for count in counts.values()]).cast("array<double>"),
    )
    run_shares = F.collect_list(F.struct(F.col("label").cast("long"), "share"))
    merged_shares = F.map_zip_with(
        "run_shares",
        train_shares,
        lambda _, run_share, train_share: F.struct(
            F.coalesce(run_share, F.lit(0.0)).alias("run_share"),
            F.coalesce(train_share, F.lit(0.0)).alias("train_share"),
        ),
    )
    abs_diff = F.abs(F.col("run_share") - F.col("train_share"))
    return (
        scored_df.where(~_is_fallback_label())
        .select(*REVISION_KEY, *RUN_KEY, "label")
        .distinct()
        .groupBy(*RUN_KEY, "label")
        .count()
        .withColumn("share", fraction_of_group("count", RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(F.map_from_entries(run_shares).alias("run_shares"))
        .select(*RUN_KEY, F.explode(merged_shares).alias("label", "shares"))
        .select(*RUN_KEY, "label", "shares.*")
        .withColumn("distance", F.sum(abs_diff).over(Window.partitionBy(*RUN_KEY)) / 2)
    )


def summarize_with_sketches(scored_df: DataFrame) -> DataFrame:
    """Roll up row count, approximate distinct claims and median score by model and label.

    The table is scanned once into sketches, which are merged for the per-model and grand totals.
    """
    group_cols = ["rec_create_by", "label"]
    sketches_df = (
        scored_df.where(F.col("score").between(0, 1))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("claim_id", _HLL_PRECISION).alias("claims"),
            F.kll_sketch_agg_float("score", _KLL_SIZE).alias("scores"),
        )
    )
    score_sketch = F.kll_merge_agg_float("scores", _KLL_SIZE)
    return sketches_df.rollup(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("claims")).alias("approx_claims"),
        F.kll_sketch_get_quantile_float(score_sketch, F.lit(0.5)).alias("median_score"),
    )
