"""Output table maintenance: daily runs, catch-up scoring, upserts, backfills and rescoring."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import new_workspace_path
from claimsift.operators.claims import REVISION_KEY, RUN_KEY, get_latest_predictions
from claimsift.operators.scoring import filter_recent
from claimsift.plans.backfill import MONTH_COL, Backfill
from claimsift.plans.current import CurrentPredictions
from claimsift.plans.history import PredictionHistory
from claimsift.queries.defaults import (
    CANDIDATE_MODEL,
    PREDICTION_COLUMNS,
    RUN_DATE,
    load_scorer,
)
from claimsift.sources.tables import append_table, create_table, load

FAULTY_MODEL = "models:/hazard/13"


def _copy_history(spark: SparkSession, data_dir: str) -> PredictionHistory:
    history_path = new_workspace_path(spark, "history")
    append_table(load(spark, data_dir, "scored_claims"), history_path)
    return PredictionHistory(spark, history_path)


def score_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four days, restarting after the second, and count rows and claims per run and label."""
    claims = load(spark, data_dir, "claims")
    scorer = load_scorer(spark, data_dir)
    run_dates = [RUN_DATE - timedelta(days=days_ago) for days_ago in (3, 2, 1, 0)]
    history = _copy_history(spark, data_dir)
    history.score_days(claims, scorer, run_dates[:2])
    resumed_history = PredictionHistory(spark, history.table.name)
    resumed_history.score_days(claims, scorer, run_dates)
    return (
        resumed_history.read()
        .groupBy(*RUN_KEY, "label")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("claim_id").alias("n_claims")
        )
    )


def score_unscored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, append and return unscored revisions, including late-arriving and undated ones."""
    claims = load(spark, data_dir, "claims")
    scorer = load_scorer(spark, data_dir)
    new_predictions = _copy_history(spark, data_dir).score_missing(
        claims, scorer, RUN_DATE
    )
    return new_predictions.select(*PREDICTION_COLUMNS)


def replace_model_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a faulty model's rows with the serving model and return the output table."""
    history = _copy_history(spark, data_dir)
    history.withdraw_model(FAULTY_MODEL, load_scorer(spark, data_dir), RUN_DATE)
    return history.read().select(*PREDICTION_COLUMNS)


def maintain_output_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two daily runs and a catch-up run to a catalog table, then rescore faulty output."""
    table = f"scored_claims_{uuid.uuid4().hex}"
    initial_rows = load(spark, data_dir, "scored_claims")
    initial_rows.write.saveAsTable(
        table, format="parquet", path=new_workspace_path(spark, "output")
    )
    claims = load(spark, data_dir, "claims")
    scorer = load_scorer(spark, data_dir)
    history = PredictionHistory(spark, table)
    one_day = timedelta(days=1)
    history.score_days(claims, scorer, [RUN_DATE - one_day, RUN_DATE])
    history.score_missing(claims, scorer, RUN_DATE + one_day)
    history.withdraw_model(FAULTY_MODEL, scorer, RUN_DATE + 2 * one_day)
    return spark.table(table).select(*PREDICTION_COLUMNS)


def upsert_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the past week's scores and return the current prediction for each claim."""
    current = CurrentPredictions(spark, new_workspace_path(spark, "current"))
    current.merge_scored(load(spark, data_dir, "scored_claims"))
    recent_claims = filter_recent(
        load(spark, data_dir, "claims"), "rec_create_date", RUN_DATE
    )
    current.merge_claims(recent_claims, load_scorer(spark, data_dir), RUN_DATE)
    return current.read().select(*PREDICTION_COLUMNS)


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each claim's latest row to a new table, with its first scoring date and row count."""
    scored = load(spark, data_dir, "scored_claims")
    aggregates = {"first_scored": F.min("rec_create_date"), "n_rows": F.count("*")}
    latest = get_latest_predictions(scored, *scored.columns, **aggregates)
    compacted = create_table(latest, new_workspace_path(spark, "compacted"))
    return compacted.select(
        *REVISION_KEY, "narrative", "label", "score", *RUN_KEY, *aggregates
    )


def rescore_all_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all claims with the candidate model, restarting after three monthly partitions."""
    claims = load(spark, data_dir, "claims")
    root = new_workspace_path(spark, "backfill")
    scorer = load_scorer(spark, data_dir, CANDIDATE_MODEL)
    Backfill(spark, root, scorer, RUN_DATE).run(claims, max_months=3)
    resumed_backfill = Backfill(spark, root, scorer, RUN_DATE)
    resumed_backfill.run(claims)
    return resumed_backfill.table.read().select(
        *REVISION_KEY, MONTH_COL, "label", "score", *RUN_KEY
    )
