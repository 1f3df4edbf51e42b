"""Distributed regression weights for the rare words that do not fit in memory."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import checkpoint
from claimsift.models.words import vector_sum


def empty_rare_logits() -> Column:
    """Return an empty array, since long runs of null arrays are very slow to send to Python."""
    return F.array().cast("array<double>")


class RareWords:
    """``uses`` lists where each rare word occurs; ``table`` holds its weights and step size.

    ``common_words`` are excluded. Their count is already bounded, so they are safe to broadcast.
    """

    def __init__(
        self,
        rows: DataFrame,
        common_words: pa.Array,
        n_rows: int,
        width: int,
        decay: float,
    ):
        self.n_rows = n_rows
        self.width = width
        self.decay = decay
        common_words_df = rows.sparkSession.createDataFrame(
            pa.table({"word": common_words})
        )
        occurrences_df = rows.select("example_id", F.explode("words").alias("word"))
        self.uses = checkpoint(
            occurrences_df.join(F.broadcast(common_words_df), "word", "left_anti")
        )
        # Böhning's bound on the softmax Hessian gives each word a step that cannot overshoot.
        curvature = F.sum("count") / (2 * n_rows) + decay
        self.table = checkpoint(
            self.uses.join(self.uses.groupBy("example_id").count(), "example_id")
            .groupBy("word")
            .agg((1 / curvature).alias("step"), F.lit([0.0] * width).alias("weights"))
        )

    def add_logits(self, rows: DataFrame) -> DataFrame:
        """Set each row's ``rare_logits`` to the sum of its rare words' weights."""
        rare_logits_df = (
            self.uses.join(self.table, "word")
            .groupBy("example_id")
            .agg(vector_sum("weights", self.width).alias("rare_logits"))
        )
        joined_df = rows.drop("rare_logits").join(rare_logits_df, "example_id", "left")
        return joined_df.withColumn(
            "rare_logits", F.coalesce("rare_logits", empty_rare_logits())
        )

    def descend(self, errors_df: DataFrame) -> tuple[float, float]:
        """Take a gradient descent step.

        Returns the L2 penalty and the residual ``max(|gradient|) / decay``, both before the step.
        """
        gradient = F.zip_with(
            "error", "weights", lambda e, w: e / self.n_rows + self.decay * w
        )
        gradients_df = checkpoint(
            self.uses.join(errors_df, "example_id")
            .groupBy("word")
            .agg(vector_sum("error", self.width).alias("error"))
            .join(self.table, "word")
            .select("word", "step", "weights", gradient.alias("gradient"))
        )
        self.table = gradients_df.selectExpr(
            "word",
            "step",
            "zip_with(weights, gradient, (w, g) -> w - step * g) as weights",
        )
        squared_norm, max_abs_gradient = gradients_df.selectExpr(
            "sum(aggregate(weights, 0D, (total, w) -> total + w * w))",
            "max(greatest(array_max(gradient), -array_min(gradient)))",
        ).first()
        return self.decay / 2 * squared_norm, max_abs_gradient / self.decay
