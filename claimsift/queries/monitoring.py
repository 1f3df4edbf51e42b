"""Queries that monitor the scoring job, models and product hazards using stored predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import coverage, hazards, monitoring
from claimsift.queries.defaults import FIRST_DAY, RUN_DATE
from claimsift.sources.tables import load


def _load_scored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scored_claims")


def missed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions missed by the lookback runs, with the reason for each."""
    return coverage.find_missed_revisions(
        load(spark, data_dir, "claims"), _load_scored_claims(spark, data_dir)
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims daily runs would miss and the rows they would write, for five lookbacks."""
    claims = load(spark, data_dir, "claims")
    return coverage.compare_lookbacks(claims, FIRST_DAY, RUN_DATE, (1, 3, 7, 14, 30))


def scoring_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, rescored rows, fallbacks and confidence per scoring run."""
    return monitoring.summarize_scoring_runs(_load_scored_claims(spark, data_dir))


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose label changed between runs, flagging any text or model change."""
    return monitoring.find_label_changes(_load_scored_claims(spark, data_dir))


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class recall of each model's stored predictions against human labels."""
    labeled = load(spark, data_dir, "labeled_texts")
    return monitoring.compute_class_recall(
        _load_scored_claims(spark, data_dir), labeled
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's label distribution with the training data, to decide when to retrain."""
    labeled = load(spark, data_dir, "labeled_texts")
    return monitoring.compute_label_drift(_load_scored_claims(spark, data_dir), labeled)


def approx_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct claim count and median score per model and label, with totals."""
    return monitoring.summarize_with_sketches(_load_scored_claims(spark, data_dir))


def hazard_counts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts by product, week and predicted hazard."""
    return hazards.weekly_counts(_load_scored_claims(spark, data_dir))


def top_claims_per_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-confidence claims per product and hazard for safety review."""
    return hazards.top_k_claims(_load_scored_claims(spark, data_dir), 5)


def hazard_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in weekly claims per product and hazard against the prior four-week average."""
    return hazards.detect_weekly_spikes(
        _load_scored_claims(spark, data_dir), since=FIRST_DAY + timedelta(weeks=4)
    )
