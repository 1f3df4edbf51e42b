"""Streaming jobs over incoming claims.

For multi-day jobs, pass ``current_date()`` as ``run_date`` so it is evaluated per micro-batch.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.operators.claims import REVISION_KEY
from claimsift.operators.joins import lookup_join
from claimsift.operators.model_api import TextModel
from claimsift.operators.replies import filter_timely_replies
from claimsift.operators.scoring import score_text
from claimsift.plans.current import CurrentPredictions
from claimsift.plans.scoring import Scorer
from claimsift.sources.keyed import UpsertTable
from claimsift.sources.loads import LoadedTable
from claimsift.streaming.runtime import StreamJob, deduplicate_stream, with_cached_batch


def score_claim_stream(
    claims: DataFrame, scorer: Scorer, run_date: date | Column, job_dir: str
) -> StreamJob:
    """Score each revision and append it, with all its columns, exactly once.

    Spark's file sink logs each batch's files, so a restart neither loses nor duplicates rows.
    """
    spark = claims.sparkSession
    output_path = f"{job_dir}/output"
    scored = scorer.score(deduplicate_stream(claims, REVISION_KEY), run_date)
    writer = scored.writeStream.format("parquet").option("path", output_path)
    return StreamJob(
        spark,
        writer,
        job_dir,
        lambda: spark.read.schema(scored.schema).parquet(output_path),
    )


def upsert_current_predictions(
    claims: DataFrame, scorer: Scorer, run_date: date | Column, job_dir: str
) -> StreamJob:
    """Upsert each batch into a table with one prediction per claim, from its highest revision.

    The table is the only state: duplicates, stale revisions and replayed batches never outrank
    the stored row.
    """

    def open_table() -> CurrentPredictions:
        return CurrentPredictions(claims.sparkSession, f"{job_dir}/output")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        open_table().merge_claims(batch, scorer, run_date)

    writer = claims.writeStream.foreachBatch(upsert_batch)
    return StreamJob(claims.sparkSession, writer, job_dir, lambda: open_table().read())


def count_hazards(
    claims: DataFrame, model: TextModel, job_dir: str, window_days: int = 7
) -> StreamJob:
    """Maintain revision counts per label over creation-date windows that slide by one day.

    Windows use calendar days, so they are independent of the time zone.
    """
    spark = claims.sparkSession
    keys = ["window_start", "label"]
    dated = claims.select(
        *REVISION_KEY, "narrative", F.expr("date(rec_create_date) as day")
    )
    labeled = score_text(dated.where("day is not null"), model, "narrative")
    window_starts = F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))
    counts = (
        deduplicate_stream(labeled.select(*REVISION_KEY, "day", "label"), REVISION_KEY)
        .withColumn("window_start", window_starts)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_revisions"))
    )

    def open_table() -> UpsertTable:
        return UpsertTable(spark, f"{job_dir}/output", keys, "n_revisions")

    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda updates, batch_id: open_table().merge(updates)
    )
    return StreamJob(spark, writer, job_dir, lambda: open_table().read())


def match_replies(
    claims: DataFrame,
    replies: DataFrame,
    job_dir: str,
    max_lead: timedelta = timedelta(minutes=1),
    max_lag: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Left join each revision to the replies sent within a time range around its arrival.

    Spark's stream-stream outer join requires watermarks, which drop late rows. Instead, the state
    store holds each revision's arrival time and emits it in batches containing replies to it. Only
    replies that arrive before their claim are buffered, in a table. Each batch therefore joins and
    writes only its own keys, regardless of how late it is.
    """
    spark, keys = claims.sparkSession, REVISION_KEY
    request_events = claims.select(*keys, "arrived_at")
    reply_events = replies.dropna(subset=keys).select(
        *keys, "reply_id", "replied_at", F.col("prediction.label").alias("raw_label")
    )
    events = request_events.unionByName(reply_events, allowMissingColumns=True)
    state = events.groupBy(*keys).agg(F.max("arrived_at").alias("known_since"))

    def open_table() -> UpsertTable:
        return UpsertTable(spark, f"{job_dir}/output", [*keys, "reply_id"])

    @with_cached_batch
    def match_batch(batch: DataFrame, batch_id: int) -> None:
        requests = (
            batch.where("arrived_at is not null")
            .select(*request_events.columns)
            .distinct()
        )
        arrival_times = batch.select(
            *keys, F.col("known_since").alias("arrived_at")
        ).dropna()
        new_replies = batch.where("reply_id is not null").select(*reply_events.columns)
        joined = lookup_join(
            new_replies, arrival_times, keys, "left", spread="reply_id"
        )
        reply_buffer = LoadedTable(spark, f"{job_dir}/waiting")
        load_id = f"batch-{batch_id}"
        if not reply_buffer.has(load_id):
            reply_buffer.load(
                load_id,
                joined.where("arrived_at is null").drop("arrived_at").distinct(),
            )
        buffered = _filter_replies_by_time_range(
            reply_buffer.read(), requests, max_lead, max_lag
        )
        joined = joined.unionByName(
            lookup_join(buffered, requests, keys, "inner", "reply_id")
        )
        # Also store a null-reply placeholder per request. It is filtered out on read once matched.
        matched = filter_timely_replies(joined, max_lead, max_lag).distinct()
        open_table().merge(
            matched.unionByName(requests.select(*keys), allowMissingColumns=True)
        )

    def read_output() -> DataFrame:
        df = open_table().read()
        matched = df.where("reply_id is not null")
        matched_keys = matched.select(*keys).distinct()
        return matched.unionByName(
            df.where("reply_id is null").join(matched_keys, keys, "left_anti")
        )

    combined = events.unionByName(state, allowMissingColumns=True)
    return StreamJob(
        spark,
        combined.writeStream.outputMode("update").foreachBatch(match_batch),
        job_dir,
        read_output,
    )


def _filter_replies_by_time_range(
    replies: DataFrame, requests: DataFrame, max_lead: timedelta, max_lag: timedelta
) -> DataFrame:
    """Filter ``replied_at`` on literal bounds so predicate pushdown skips replies too old to match."""
    start, end = requests.agg(
        F.min("arrived_at") - max_lead, F.max("arrived_at") + max_lag
    ).first()
    bounds = (F.lit(ts and ts.isoformat()).cast("timestamp_ntz") for ts in (start, end))
    return replies.where(F.col("replied_at").between(*bounds))
