"""Streaming results are independent of arrival order and unaffected by crashes."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimsift.plans.scoring import get_session_date
from claimsift.queries import streams_sql
from claimsift.queries.defaults import RUN_DATE, load_scorer
from claimsift.sources import schemas
from claimsift.sources.tables import load
from claimsift.streaming import claims, training
from claimsift.streaming.replay import replay
from claimsift.streaming.runtime import read_parquet_stream
from tests.helpers import assert_same_rows, records, count_rows_on_disk, run_sql


class MicroBatchFeeder:
    """Feeds the edge-case tables to a job in micro-batches and runs each batch twice."""

    def __init__(self, spark, tables_dir, folder):
        self.spark = spark
        self.tables = tables_dir
        self.folder = folder
        self.deliveries = []

    def stream(self, table, order_col="place_in_file"):
        input_dir = f"{self.folder}/{table}"
        df = load(self.spark, self.tables, table)
        indexed_df = df.withColumn("place_in_file", F.monotonically_increasing_id())
        self.deliveries.append(replay(indexed_df, order_col, input_dir, 2))
        return read_parquet_stream(
            self.spark, input_dir, schemas.SCHEMAS_BY_TABLE[table]
        )

    def check(self, job, expected_sql):
        for _ in zip(*self.deliveries):
            job.catch_up()
            # Delete the latest commit to simulate a crash right after the batch was written.
            latest_commit = max(Path(job.folder, "progress", "commits").glob("[0-9]"))
            for commit_file in latest_commit.parent.glob(f"*{latest_commit.name}*"):
                commit_file.unlink()
            job.catch_up()
        expected = run_sql(self.tables, expected_sql)
        assert_same_rows(records(job.read().select(*expected[0])), expected)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return MicroBatchFeeder(spark, odd_dir, tmp_path / "inboxes")


@pytest.fixture
def scorer(spark, odd_dir):
    return load_scorer(spark, odd_dir)


def test_each_revision_is_scored_once_with_all_columns(spark, feed, scorer, folder):
    original_conf = spark.conf.getAll
    job = claims.score_claim_stream(feed.stream("claims"), scorer, RUN_DATE, folder)
    feed.check(job, streams_sql.SCORES_OF_ALL_REVISIONS)
    batch_df = scorer.score(load(spark, feed.tables, "claims").distinct(), RUN_DATE)
    assert_same_rows(records(job.read()), records(batch_df))
    assert list(Path(folder, "progress", "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_upsert_ignores_late_older_revisions(feed, scorer, folder):
    job = claims.upsert_current_predictions(
        feed.stream("claims"), scorer, RUN_DATE, folder
    )
    feed.check(job, streams_sql.SCORES_OF_LATEST_REVISIONS)


def test_rolling_counts_include_late_rows_once(feed, scorer, folder):
    job = claims.count_hazards(feed.stream("claims"), scorer.model, folder)
    feed.check(job, streams_sql.ROLLING_LABEL_COUNTS)


def test_replies_join_to_claims_regardless_of_arrival_order(feed, folder):
    job = claims.match_replies(
        feed.stream("claims"), feed.stream("model_replies"), folder
    )
    feed.check(job, streams_sql.REPLIES_WITHIN_AN_HOUR)


def test_training_mini_batch_can_span_micro_batches(feed, folder):
    job = training.track_epoch_metrics(feed.stream("epoch_logits"), folder)
    feed.check(job, streams_sql.EPOCH_METRICS)


def test_early_stopping_emits_one_signal_per_stopped_run(spark, feed, folder):
    job = training.monitor_early_stopping(
        feed.stream("run_metrics", "log_id"), 2, folder
    )
    feed.check(job, streams_sql.RUN_STATES)
    stopped_df = (
        job.read()
        .where("stopped")
        .selectExpr("run_id", "last_step", "'no_improvement'")
    )
    assert (
        sorted(training.read_stop_signals(spark, folder).collect())
        == sorted(stopped_df.collect())
        != []
    )


def test_running_query_processes_batches_as_they_arrive(feed, scorer, folder):
    job = claims.count_hazards(
        feed.stream("claims"), scorer.model, folder, window_days=1
    )
    query = job.start(processingTime="100 milliseconds")
    totals = []
    try:
        for _ in zip(*feed.deliveries):
            query.processAllAvailable()
            totals.append(sum(row.n_revisions for row in job.read().collect()))
    finally:
        query.stop()
    dated_rows = run_sql(
        feed.tables, "select distinct * from claims where rec_create_date is not null"
    )
    assert 0 < totals[0] < totals[1] == len(dated_rows)


def create_batched_stream(spark, reference_dir, input_dir, table, batches):
    """Create a stream that reads each list of rows as a separate micro-batch."""
    schema = pq.read_schema(f"{reference_dir}/{table}.parquet")
    input_dir.mkdir()
    for n, rows in enumerate(batches):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_dir / f"{n:02d}.parquet"
        )
    return read_parquet_stream(
        spark, str(input_dir), schemas.SCHEMAS_BY_TABLE[table], maxFilesPerTrigger=1
    )


def test_replies_are_matched_once_across_many_micro_batches(spark, tiny_dir, tmp_path):
    event_time = datetime(2024, 1, 1, 12)
    key_batches = [
        [{"claim_id": 10 * n + m, "revision": 1} for m in range(10)] for n in range(20)
    ]
    claim_batches = [
        [key | {"arrived_at": event_time} for key in keys] for keys in key_batches
    ]
    reply_fields = {"model_uri": "m", "replied_at": event_time}
    reply_batches = [
        [key | reply_fields | {"reply_id": key["claim_id"]} for key in keys[1:]]
        for keys in key_batches
    ]
    job = claims.match_replies(
        create_batched_stream(
            spark, tiny_dir, tmp_path / "claims", "claims", claim_batches
        ),
        create_batched_stream(
            spark, tiny_dir, tmp_path / "replies", "model_replies", reply_batches[::-1]
        ),
        f"{tmp_path}/job",
    )
    job.catch_up()
    assert count_rows_on_disk(f"{job.folder}/output") == 20 * (10 + 9)
    assert job.read().selectExpr("count(*)", "count(reply_id)").first() == (200, 180)


def test_epoch_metrics_write_one_row_per_micro_batch(spark, tiny_dir, tmp_path):
    base_row = {
        "run_id": 1,
        "epoch": 0,
        "split": "val",
        "target_class": 0,
        "logits": [0.0, 0.0],
    }
    logit_batches = [
        [
            base_row | {"example_id": n, "batch_idx": n // 16}
            for n in range(start, start + 10)
        ]
        for start in range(0, 200, 10)
    ]
    stream = create_batched_stream(
        spark, tiny_dir, tmp_path / "outputs", "epoch_logits", logit_batches
    )
    job = training.track_epoch_metrics(stream, f"{tmp_path}/job")
    job.catch_up()
    assert count_rows_on_disk(job.folder) == 20
    assert job.read().collect() == [(1, 0, "val", 200, 1, pytest.approx(math.log(2)))]


def test_stream_scoring_accepts_current_date_as_run_date(spark, feed, scorer, folder):
    job = claims.score_claim_stream(
        feed.stream("claims"), scorer, F.current_date(), folder
    )
    start_date = get_session_date(spark)
    next(*feed.deliveries)
    job.catch_up()
    (create_date,) = {row.rec_create_date for row in job.read().collect()}
    assert start_date <= create_date <= get_session_date(spark)
