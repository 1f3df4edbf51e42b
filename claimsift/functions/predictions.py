"""Decode, validate and round predictions stored as ``struct<label, score>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label for texts that could not be scored, the class name prefix, and the number of decimal
# places in a stored score.
FALLBACK_LABEL = 99
LABEL_PREFIX = "LABEL_"
SCORE_PLACES = 3

_SIGNED_INTEGER = r"\A[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*\z"


def decode_label(class_name: Column) -> Column:
    """Parse the class id from a name like ``LABEL_3``; null unless it is a 32-bit ASCII integer."""
    stripped = F.replace(class_name, F.lit(LABEL_PREFIX), F.lit(""))
    return F.regexp_extract(stripped, _SIGNED_INTEGER, 1).try_cast("int")


def prediction(label: Column, score: Column) -> Column:
    return F.struct(label.alias("label"), score.alias("score"))


def decode_prediction(raw_output: Column) -> Column:
    """Convert raw model output, whose label is a class name, to a prediction struct."""
    return prediction(decode_label(raw_output["label"]), raw_output["score"])


def is_invalid_prediction(predicted: Column) -> Column:
    return predicted["label"].isNull() | predicted["score"].isNull()


def prediction_or_fallback(
    predicted: Column, fallback_label: int = FALLBACK_LABEL
) -> Column:
    """Return the prediction, or the fallback label with score 0 if its label or score is null."""
    fallback = prediction(F.lit(fallback_label), F.lit(0.0))
    return F.when(is_invalid_prediction(predicted), fallback).otherwise(predicted)


def round_score(score: Column) -> Column:
    """Cast a score to a 32-bit float, then round it half-up for storage."""
    return F.round(score.cast("float"), SCORE_PLACES)
