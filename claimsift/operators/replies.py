"""Decoding and joining raw replies from an externally hosted classifier."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.predictions import decode_prediction, is_invalid_prediction
from claimsift.operators.claims import REVISION_KEY
from claimsift.operators.joins import salted_join
from claimsift.operators.ranking import get_latest_rows
from claimsift.operators.scoring import attach_prediction


def with_decoded_prediction(replies_df: DataFrame) -> DataFrame:
    return replies_df.withColumn("prediction", decode_prediction(F.col("prediction")))


def decode_replies(replies_df: DataFrame) -> DataFrame:
    """Return one row per reply with its label, rounded score and fallback flag."""
    decoded_df = with_decoded_prediction(replies_df).withColumn(
        "is_fallback", is_invalid_prediction(F.col("prediction"))
    )
    flattened_df = attach_prediction(decoded_df, "prediction")
    return flattened_df.select(
        "reply_id", "label", "score", "is_fallback"
    ).dropDuplicates(["reply_id"])


def attach_replies(
    claims_df: DataFrame, replies_df: DataFrame, run_date: date
) -> DataFrame:
    """Left join each claim revision to its latest reply, adding label, score and audit columns."""
    keyed_df = replies_df.dropna(subset=REVISION_KEY)
    latest_df = with_decoded_prediction(
        get_latest_rows(keyed_df, REVISION_KEY, ["replied_at", "reply_id"])
    )
    predictions_df = latest_df.select(
        *REVISION_KEY,
        F.col("prediction").alias("_prediction"),
        F.col("model_uri").alias("_model")
    )
    return (
        attach_prediction(
            salted_join(claims_df, predictions_df, REVISION_KEY, "left"), "_prediction"
        )
        .withColumns(
            {"rec_create_date": F.lit(run_date), "rec_create_by": F.col("_model")}
        )
        .drop("_model")
    )


def filter_timely_replies(
    joined_df: DataFrame, max_early: timedelta, max_late: timedelta
) -> DataFrame:
    """Keep replies from ``max_early`` before to ``max_late`` after the request's ``arrived_at``.

    The two timestamps are replaced by their difference, ``wait_seconds``.
    """
    latency = F.col("replied_at") - F.col("arrived_at")
    return (
        joined_df.where(latency.between(-max_early, max_late))
        .withColumn("wait_seconds", latency.cast("decimal(19, 6)").cast("double"))
        .drop("arrived_at", "replied_at")
    )
