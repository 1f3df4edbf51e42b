"""Column expressions for softmax, argmax and cross-entropy over an array of logits.

Values are computed in double precision after subtracting the maximum logit, so large logits do
not overflow. Except for ``all_finite``, the functions expect finite, non-empty arrays or null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(values: Column) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinity. Never returns null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_missing = ~F.array_contains(values, float("nan"))
    bounded = (F.array_max(values) < float("inf")) & (
        F.array_min(values) > float("-inf")
    )
    return (no_missing & bounded).eqNullSafe(True)


def is_valid_class_index(logits: Column, target: Column) -> Column:
    return (target >= 0) & (target < F.size(logits))


def argmax_class(logits: Column) -> Column:
    """Return the 0-based index of the maximum logit, breaking ties by lowest index."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def max_logit(logits: Column) -> Column:
    return F.array_max(logits).cast("double")


def softmax_denominator(logits: Column, max_value: Column) -> Column:
    """Return the sum of ``exp(logit - max_value)``, the reciprocal of the top class's probability.

    Pass ``max_value`` as a plain column: Spark would evaluate an expression once per element.
    """
    return F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_value)
    )


def probability(logit: Column, max_value: Column, denominator: Column) -> Column:
    return F.exp(logit - max_value) / denominator


def cross_entropy(
    logits: Column, target: Column, max_value: Column, denominator: Column
) -> Column:
    """Return the target's negative log probability, or null if it is not a valid class index."""
    return max_value - F.get(logits, target.try_cast("int")) + F.log(denominator)


def to_millionths(prob: Column) -> Column:
    """Round a probability half-up to integer millionths, for exact sums and comparisons."""
    return F.floor(prob * 1e6 + 0.5).cast("int")


def round_probability(prob: Column) -> Column:
    """Round half-up to 6 places, avoiding the decimal conversion that makes ``round`` slow."""
    return to_millionths(prob) / 1e6
