"""A classification head on frozen encoder embeddings, fitted with Spark ML."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.functions.logits import all_finite
from claimsift.operators.labeled import class_counts, class_index


def filter_valid_embeddings(df: DataFrame, width: int) -> DataFrame:
    """Keep rows with a non-null ``label`` and an ``embedding`` of ``width`` finite values."""
    embedding = F.col("embedding")
    is_valid = (F.size(embedding) == width) & all_finite(embedding)
    return df.where(F.col("label").isNotNull() & is_valid)


@dataclass(frozen=True)
class Head:
    regression: LogisticRegressionModel
    classes: Sequence[int]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add the ``probabilities`` of each ``embedding``, in the order of ``classes``."""
        features_df = df.withColumn("_features", array_to_vector("embedding"))
        scored_df = self.regression.transform(features_df)
        return scored_df.select(
            *df.columns, vector_to_array("_probability").alias("probabilities")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.regression.save(f"{path}/regression")
        files.write_json(spark, f"{path}/classes.json", self.classes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Head":
        classes = files.read_json(spark, f"{path}/classes.json")
        return cls(LogisticRegressionModel.load(f"{path}/regression"), classes)


def fit_head(df: DataFrame, decay: float) -> tuple[Head, float]:
    """Fit a head by minimizing mean cross-entropy plus the L2 penalty ``decay / 2 * ||w||^2``.

    Returns the head and final objective. Biases are not regularized; features are not standardized.
    """
    if not (classes := list(class_counts(df, "label"))):
        raise ValueError("there are no labelled vectors to fit")
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_position",
        probabilityCol="_probability",
        rawPredictionCol="_logits",
        predictionCol="_prediction",
        family="multinomial",
        regParam=decay,
        standardization=False,
        tol=1e-7,
        maxIter=1_000,
    ).fit(
        df.select(
            array_to_vector("embedding").alias("_features"),
            class_index(F.col("label"), classes).alias("_position"),
        )
    )
    return Head(regression, classes), regression.summary.objectiveHistory[-1]
