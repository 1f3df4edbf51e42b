"""Hazard reports for safety teams. Each claim is counted once, using its latest prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import checkpoint
from claimsift.functions.predictions import FALLBACK_LABEL
from claimsift.operators.claims import REVISION_KEY, RUN_KEY, get_latest_predictions
from claimsift.operators.metrics import fraction_of_group
from claimsift.operators.ranking import get_top_k_rows

NO_HAZARD = 0


def _week_start() -> Column:
    return F.trunc(F.col("arrived_at").cast("date"), "week").alias("week_start")


def _get_hazard_claims(scored_df: DataFrame, *columns: str) -> DataFrame:
    """Return claims that have a product code and whose latest prediction is a hazard."""
    latest_df = get_latest_predictions(
        scored_df, "product_code", "label", "arrived_at", *columns
    )
    is_hazard = ~F.col("label").isin(NO_HAZARD, FALLBACK_LABEL)
    return latest_df.where(F.col("product_code").isNotNull() & is_hazard)


def weekly_counts(scored_df: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by product, arrival week and label."""
    return (
        get_latest_predictions(
            scored_df, "product_code", "label", "arrived_at", "amount"
        )
        .groupBy("product_code", _week_start(), "label")
        .agg(F.count("*").alias("n_claims"), F.sum("amount").alias("total_amount"))
        .withColumn(
            "share", fraction_of_group("n_claims", ["product_code", "week_start"])
        )
        .select(
            "product_code", "week_start", "label", "n_claims", "share", "total_amount"
        )
    )


def top_k_predictions(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` claims by score per product and hazard; ties go to the newer claim."""
    hazards_df = _get_hazard_claims(scored_df, "score").where(
        F.col("score").between(0, 1)
    )
    order_by = [F.desc("score"), F.desc("arrived_at"), F.asc("claim_id")]
    return get_top_k_rows(hazards_df, ["product_code", "label"], order_by, k)


def top_k_claims(scored_df: DataFrame, k: int) -> DataFrame:
    """Join ``top_k_predictions`` to their narratives, shuffling only the matching narratives."""
    keys = [*REVISION_KEY, *RUN_KEY]
    top_df = checkpoint(top_k_predictions(scored_df, k))
    top_keys_df = broadcast_if_small(top_df.select(*keys))
    texts_df = (
        scored_df.select(*keys, "narrative")
        .join(top_keys_df, keys, "left_semi")
        .distinct()
    )
    columns = ["product_code", "label", "place", "claim_id", "score", "narrative"]
    return top_df.join(texts_df, keys).select(*columns)


def detect_weekly_spikes(
    scored_df: DataFrame,
    since: date,
    baseline_weeks: int = 4,
    factor: float = 3,
    min_claims: int = 3,
) -> DataFrame:
    """Flag spikes in weekly claims per product and hazard against a trailing calendar-week mean.

    A week without claims counts as 0, so ``since`` should leave enough history for a full baseline.
    """
    baseline_window = (
        Window.partitionBy("product_code", "label")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline = F.zeroifnull(F.sum("n_claims").over(baseline_window)) / baseline_weeks
    threshold = F.greatest(F.col("baseline") * factor, F.lit(min_claims))
    return (
        _get_hazard_claims(scored_df)
        .groupBy("product_code", "label", _week_start())
        .agg(F.count("*").alias("n_claims"))
        .withColumn("baseline", baseline)
        .withColumn("is_spike", F.col("n_claims") >= threshold)
        .where(F.col("week_start") >= since)
    )
