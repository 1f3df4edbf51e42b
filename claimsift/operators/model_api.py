"""Model interfaces used by the scoring operators."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.columns import unique_column_name
from claimsift.functions.logits import softmax_denominator, argmax_class, max_logit
from claimsift.functions.predictions import prediction


class TextModel(ABC):
    @abstractmethod
    def with_prediction(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Add a ``struct<label int, score double>``, with nulls where a text cannot be scored."""


class LogitModel(TextModel):
    """A model that outputs one logit per class for each text."""

    @property
    @abstractmethod
    def num_classes(self) -> int: ...

    @abstractmethod
    def with_logits(
        self, df: DataFrame, text: Column, output_col: str = "logits"
    ) -> DataFrame:
        """Add an ``array<double>`` of logits in class order, or null for null text."""

    def label_of(self, index: Column) -> Column:
        """Return the class label for a logit index."""
        return index

    def position_of(self, label: Column) -> Column:
        """Return the logit index for a class label, or an invalid index for an unknown label."""
        return label

    def with_prediction(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        logits_col = unique_column_name(df, "_logits")
        max_logit_col = unique_column_name(df, "_top_logit")
        logits_df = self.with_logits(df, text, logits_col).withColumn(
            max_logit_col, max_logit(F.col(logits_col))
        )
        score = 1 / softmax_denominator(F.col(logits_col), F.col(max_logit_col))
        top_prediction = prediction(
            self.label_of(argmax_class(F.col(logits_col))), score
        )
        return logits_df.withColumn(output_col, top_prediction).drop(
            logits_col, max_logit_col
        )
