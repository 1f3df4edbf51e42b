"""Default dates and models for the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from claimsift.plans.scoring import Scorer
from claimsift.sources.registry import ModelRegistry

FIRST_DAY = date(2024, 1, 1)
RUN_DATE = date(2024, 3, 31)

SERVING_MODEL = "models:/hazard/16"
CANDIDATE_MODEL = "models:/hazard/17"
ENCODER_MODEL = "models:/hazard-encoder/1"
NUM_CLASSES = 8

PREDICTION_COLUMNS = [
    "claim_id",
    "revision",
    "label",
    "score",
    "rec_create_date",
    "rec_create_by",
]


def load_scorer(
    spark: SparkSession, data_dir: str, model_uri: str = SERVING_MODEL
) -> Scorer:
    """Load a narrative scorer from the registry tables in ``data_dir``."""
    return Scorer.from_registry(ModelRegistry(spark, data_dir), model_uri)
