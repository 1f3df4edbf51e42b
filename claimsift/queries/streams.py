"""Streaming queries that replay the stored tables in arrival order.

Each job is stopped after every batch and restarted from its checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from claimsift.cluster.workspace import new_workspace_path
from claimsift.queries.defaults import PREDICTION_COLUMNS, RUN_DATE, load_scorer
from claimsift.sources import schemas
from claimsift.sources.tables import load
from claimsift.streaming import claims, training
from claimsift.streaming.replay import replay
from claimsift.streaming.runtime import StreamJob, read_parquet_stream

ARRIVAL_ORDER = {
    "claims": "arrived_at",
    "model_replies": "replied_at",
    "epoch_logits": "epoch",
    "run_metrics": "log_id",
}


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, Iterator]:
    """Return a streaming DataFrame for a table and an iterator that writes its input batches."""
    input_dir = new_workspace_path(spark, "inbox")
    batches = replay(load(spark, data_dir, table), ARRIVAL_ORDER[table], input_dir)
    return (
        read_parquet_stream(spark, input_dir, schemas.SCHEMAS_BY_TABLE[table]),
        batches,
    )


def _run_stream_job(job: StreamJob, *batch_iterators: Iterator) -> DataFrame:
    for _ in zip(*batch_iterators, strict=True):
        job.catch_up()
    return job.read()


def stream_score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each claim revision once on arrival, instead of in overlapping lookback runs."""
    claim_stream, batches = _replay_as_stream(spark, data_dir, "claims")
    scorer = load_scorer(spark, data_dir)
    job_dir = new_workspace_path(spark, "scoring")
    scored = _run_stream_job(
        claims.score_claim_stream(claim_stream, scorer, RUN_DATE, job_dir), batches
    )
    return scored.select(*PREDICTION_COLUMNS)


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current prediction for each claim as claims and revisions arrive."""
    claim_stream, batches = _replay_as_stream(spark, data_dir, "claims")
    scorer = load_scorer(spark, data_dir)
    job_dir = new_workspace_path(spark, "current")
    current = _run_stream_job(
        claims.upsert_current_predictions(claim_stream, scorer, RUN_DATE, job_dir),
        batches,
    )
    return current.select("claim_id", "revision", "arrived_at", "label", "score")


def stream_hazard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted hazards in the claim stream over sliding seven-day windows."""
    claim_stream, batches = _replay_as_stream(spark, data_dir, "claims")
    model = load_scorer(spark, data_dir).model
    job_dir = new_workspace_path(spark, "counts")
    return _run_stream_job(claims.count_hazards(claim_stream, model, job_dir), batches)


def stream_match_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join streaming claims to the hosted model's replies received within an hour."""
    claim_stream, claim_batches = _replay_as_stream(spark, data_dir, "claims")
    reply_stream, reply_batches = _replay_as_stream(spark, data_dir, "model_replies")
    job = claims.match_replies(
        claim_stream, reply_stream, new_workspace_path(spark, "matches")
    )
    return _run_stream_job(job, claim_batches, reply_batches)


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the accuracy and loss of training runs as their logits arrive."""
    logit_stream, batches = _replay_as_stream(spark, data_dir, "epoch_logits")
    return _run_stream_job(
        training.track_epoch_metrics(
            logit_stream, new_workspace_path(spark, "metrics")
        ),
        batches,
    )


def stream_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's state from the metric stream and flag early stops with a patience of 2."""
    metric_stream, batches = _replay_as_stream(spark, data_dir, "run_metrics")
    return _run_stream_job(
        training.monitor_early_stopping(
            metric_stream, 2, new_workspace_path(spark, "stopping")
        ),
        batches,
    )
