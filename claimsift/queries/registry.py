"""Queries that evaluate registered models before and after deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.logits import round_probability
from claimsift.operators import comparison
from claimsift.operators.labeled import filter_valid_rows
from claimsift.operators.splitting import create_random_split
from claimsift.queries.defaults import CANDIDATE_MODEL, SERVING_MODEL, NUM_CLASSES
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.tables import load


def evaluate_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's logits, prediction and loss for each valid labelled example."""
    model = ModelRegistry(spark, data_dir).load(SERVING_MODEL)
    valid_df = filter_valid_rows(
        load(spark, data_dir, "labeled_texts"), model.num_classes
    )
    score = round_probability(F.col("score")).alias("score")
    loss = F.round("loss", 6).alias("loss")
    return comparison.evaluate_model(valid_df, model).select(
        "example_id", "target_class", "logits", "prediction", score, loss, "correct"
    )


def evaluate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model on the val and test rows a new training run would hold out."""
    model = ModelRegistry(spark, data_dir).load(SERVING_MODEL)
    valid_df = filter_valid_rows(
        load(spark, data_dir, "labeled_texts"), model.num_classes
    )
    held_out = create_random_split(valid_df).apply(valid_df).where("split != 'train'")
    evaluated = comparison.evaluate_model(held_out, model)
    return evaluated.select("example_id", "split", "target_class", "prediction", "loss")


def rank_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered hazard models of every type by accuracy on the labelled table."""
    registry = ModelRegistry(spark, data_dir)
    models = registry.word_models()
    models |= {
        uri: registry.load(uri)
        for uri in registry.versions("hazard")
        if uri not in models
    }
    valid_df = filter_valid_rows(load(spark, data_dir, "labeled_texts"), NUM_CLASSES)
    return comparison.rank_models(valid_df, models)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim label transitions from the serving model to the candidate model."""
    serving_model, candidate_model = map(
        ModelRegistry(spark, data_dir).load, (SERVING_MODEL, CANDIDATE_MODEL)
    )
    return comparison.compute_label_transitions(
        load(spark, data_dir, "claims"), serving_model, candidate_model
    )


def estimate_hazard_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candidate's label distribution on sampled claims, before a costly backfill."""
    model = ModelRegistry(spark, data_dir).load(CANDIDATE_MODEL)
    return comparison.estimate_label_distribution(
        load(spark, data_dir, "claims"), model, 20_000
    )
