"""Operators that select recent rows, score them and add audit columns."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimsift.functions.columns import unique_column_name, named, require_column
from claimsift.functions.predictions import (
    FALLBACK_LABEL,
    prediction_or_fallback,
    round_score,
)
from claimsift.operators.model_api import TextModel

DEFAULT_LOOKBACK_DAYS = 7


@dataclass(frozen=True)
class OutputConfig:
    """Output column names and fallback label. Same-named input columns are replaced in place."""

    label_col: str = "label"
    score_col: str = "score"
    date_col: str = "rec_create_date"
    model_col: str = "rec_create_by"
    fallback_label: int = FALLBACK_LABEL


DEFAULT_OUTPUT_CONFIG = OutputConfig()


def filter_recent(
    df: DataFrame,
    date_col: str,
    run_date: date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Keep rows dated on or after midnight of ``run_date - lookback_days``, dropping null dates.

    Non-string columns are compared without a cast, so the filter prunes partitions and row groups.
    """
    date_expr = named(date_col)
    if isinstance(require_column(df, date_col), StringType):
        date_expr = date_expr.try_cast("date")
    return df.where(date_expr >= F.lit(run_date - timedelta(days=lookback_days)))


def attach_prediction(
    df: DataFrame, prediction_col: str, config: OutputConfig = DEFAULT_OUTPUT_CONFIG
) -> DataFrame:
    """Flatten a prediction struct into a label and rounded score, using the fallback if invalid."""
    prediction = prediction_or_fallback(named(prediction_col), config.fallback_label)
    columns = {
        config.label_col: prediction["label"],
        config.score_col: round_score(prediction["score"]),
    }
    return df.withColumns(columns).drop(prediction_col)


def score_text(
    df: DataFrame,
    model: TextModel,
    text_col: str,
    config: OutputConfig = DEFAULT_OUTPUT_CONFIG,
) -> DataFrame:
    """Add each text's predicted class and its probability, preserving all rows.

    Null text gets the fallback, as does every row if ``text_col`` is not a string column.
    """
    prediction_col = unique_column_name(df, "_prediction")
    if isinstance(require_column(df, text_col), StringType):
        predicted_df = model.with_prediction(df, named(text_col), prediction_col)
    else:
        null_prediction = F.lit(None).cast("struct<label int, score double>")
        predicted_df = df.withColumn(prediction_col, null_prediction)
    return attach_prediction(predicted_df, prediction_col, config)


def add_audit_columns(
    df: DataFrame,
    run_date: date | Column,
    model_uri: str,
    config: OutputConfig = DEFAULT_OUTPUT_CONFIG,
) -> DataFrame:
    return df.withColumns(
        {config.date_col: F.lit(run_date), config.model_col: F.lit(model_uri)}
    )
