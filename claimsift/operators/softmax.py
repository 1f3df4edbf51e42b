"""Operators that compute probabilities, predictions and losses from a logits column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions import logits as L

MAX_LOGIT_COL = "_top_logit"
SOFTMAX_SUM_COL = "_softmax_sum"


def with_softmax_terms(df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``MAX_LOGIT_COL`` and ``SOFTMAX_SUM_COL``, shared by all of a row's probabilities."""
    logits = F.col(logits_col)
    max_logit_df = df.withColumn(MAX_LOGIT_COL, L.max_logit(logits))
    return max_logit_df.withColumn(
        SOFTMAX_SUM_COL, L.softmax_denominator(logits, F.col(MAX_LOGIT_COL))
    )


def softmax_probability(logit: Column) -> Column:
    """Return the probability for one logit. Requires the columns from ``with_softmax_terms``."""
    return L.probability(logit, F.col(MAX_LOGIT_COL), F.col(SOFTMAX_SUM_COL))


def nullify_invalid_logits(df: DataFrame) -> DataFrame:
    """Set ``logits`` to null where they are empty or not all finite, keeping the row."""
    return df.withColumn(
        "logits", F.when(L.all_finite(F.col("logits")), F.col("logits"))
    )


def with_top_class(df: DataFrame) -> DataFrame:
    """Add the ``prediction`` and its probability ``score``. Both are null for null logits."""
    return with_softmax_terms(df).withColumns(
        {
            "prediction": L.argmax_class(F.col("logits")),
            "score": 1 / F.col(SOFTMAX_SUM_COL),
        }
    )


def with_probabilities(df: DataFrame) -> DataFrame:
    """Apply ``with_top_class`` and add class ``probabilities``, rounded to 6 places for display."""
    probabilities = F.transform(
        "logits", lambda logit: L.round_probability(softmax_probability(logit))
    )
    return with_top_class(df).withColumns(
        {"probabilities": probabilities, "score": L.round_probability(F.col("score"))}
    )


def evaluate_logits(df: DataFrame, target: Column | None = None) -> DataFrame:
    """Add ``prediction``, ``score``, ``loss`` and ``correct``.

    ``target`` is the logit index of the true class and defaults to ``target_class``.
    """
    target = F.col("target_class") if target is None else target
    loss = L.cross_entropy(
        F.col("logits"), target, F.col(MAX_LOGIT_COL), F.col(SOFTMAX_SUM_COL)
    )
    is_correct = F.col("prediction") == target
    return (
        with_top_class(df)
        .withColumns({"loss": loss, "correct": is_correct})
        .drop(MAX_LOGIT_COL, SOFTMAX_SUM_COL)
    )


def get_top_k_classes(
    df: DataFrame, k: int, index_to_label: Callable[[Column], Column]
) -> DataFrame:
    """Explode logits to the top ``k`` classes: 1-based ``place``, ``label`` and ``probability``."""
    ranked_classes = F.sort_array(
        F.transform(
            "logits",
            lambda logit, i: F.struct((-logit).alias("_cost"), i.alias("label")),
        )
    )
    top_k = F.posexplode(F.slice(ranked_classes, 1, k)).alias("_position", "_class")
    return (
        with_softmax_terms(df)
        .select("*", top_k)
        .select(
            *(name for name in df.columns if name != "logits"),
            (F.col("_position") + 1).alias("place"),
            index_to_label(F.col("_class.label")).alias("label"),
            L.round_probability(softmax_probability(-F.col("_class._cost"))).alias(
                "probability"
            ),
        )
    )
