"""Scoring with a fitted Spark ML pipeline."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators.model_api import LogitModel


@dataclass(frozen=True)
class SparkMLModel(LogitModel):
    """Wraps a pipeline that reads ``text_col`` and adds a vector or array of logits."""

    stages: PipelineModel
    n_logits: int
    text_col: str = "text"
    logits_col: str = "rawPrediction"

    @property
    def num_classes(self) -> int:
        return self.n_logits

    def with_logits(
        self, df: DataFrame, text: Column, output_col: str = "logits"
    ) -> DataFrame:
        # Stages fail on null text and column name collisions, so fill nulls and nest the input.
        filled_text = F.coalesce(text, F.lit("")).alias(self.text_col)
        input_df = df.select(
            F.struct("*").alias("_row"), text.isNull().alias("_null"), filled_text
        )
        scored_df = self.stages.transform(input_df)
        logits = F.col(self.logits_col)
        if isinstance(scored_df.schema[self.logits_col].dataType, VectorUDT):
            logits = vector_to_array(logits)
        logits = F.when(~F.col("_null"), logits.cast("array<double>"))
        return scored_df.select("_row.*", logits.alias(output_col))

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the pipeline stages and return the metadata required by ``load``."""
        self.stages.save(f"{folder}/stages")
        return {
            name: getattr(self, name) for name in ("n_logits", "text_col", "logits_col")
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "SparkMLModel":
        return cls(PipelineModel.load(f"{folder}/stages"), **metadata)
