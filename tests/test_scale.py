"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.operators.experiments import loss_progress
from claimsift.operators.hazards import top_k_predictions
from claimsift.operators.joins import salt_buckets_per_key, salted_join
from claimsift.operators.scoring import filter_recent
from claimsift.plans.datasets import DatasetSettings, write_encoded_splits
from claimsift.plans.reports import save_test_reports
from claimsift.queries import datasets, evaluation, monitoring, registry, scoring
from claimsift.queries.defaults import RUN_DATE, load_scorer
from claimsift.sources.tables import load
from claimsift.streaming.runtime import deduplicate_within_batches
from tests.helpers import assert_same_rows, get_physical_plan, records


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_shuffle_exchanges(df):
    return re.findall(r"\bExchange (\w+)", get_physical_plan(df))


def test_scoring_avoids_shuffles_and_pushes_down_date_filter(spark, tiny_dir):
    recent_df = filter_recent(
        load(spark, tiny_dir, "claims"), "rec_create_date", RUN_DATE
    )
    scored_df = load_scorer(spark, tiny_dir).score(recent_df, RUN_DATE)
    assert get_shuffle_exchanges(scored_df) == []
    assert "GreaterThanOrEqual(rec_create_date" in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_text,
        scoring.score_with_caller_model,
        scoring.score_top_classes,
        datasets.tokenize_text,
        datasets.truncation_report,
        registry.evaluate_registered_model,
        registry.rank_registered_models,
        registry.compare_model_versions,
        registry.estimate_hazard_shares,
    ],
)
def test_text_queries_use_one_scan_and_one_arrow_eval(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert (plan.count("FileScan"), re.findall(r"\w+EvalPython", plan)) == (
        1,
        ["ArrowEvalPython"],
    )


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (datasets.split_train_val_test, 0),
        (datasets.assign_batches, 3),
        (evaluation.cross_entropy, 1),
        (evaluation.classification_metrics, 2),
        (evaluation.per_class_auc, 4),
        (monitoring.missed_claims, 2),
    ],
)
def test_shuffle_count_and_no_single_partition_exchange(
    spark, tiny_dir, as_if_large, query, n_shuffles
):
    exchanges = get_shuffle_exchanges(query(spark, tiny_dir))
    assert len(exchanges) == n_shuffles and "SinglePartition" not in exchanges


def test_top_claims_applies_limit_and_prunes_text_before_shuffle(
    spark, tiny_dir, as_if_large
):
    ranked_df = top_k_predictions(load(spark, tiny_dir, "scored_claims"), 5)
    assert re.search(r"WindowGroupLimit .* 5, Partial", get_physical_plan(ranked_df))
    assert get_shuffle_exchanges(ranked_df) == [
        "hashpartitioning"
    ] * 2 and "narrative" not in get_physical_plan(ranked_df)
    report_plan = get_physical_plan(monitoring.top_claims_per_hazard(spark, tiny_dir))
    assert (
        re.search(r"BroadcastHashJoin .* LeftSemi", report_plan)
        and "SortAggregate" not in report_plan
    )


def test_write_encoded_splits_reads_texts_twice(spark, tiny_dir, folder):
    n_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(texts):
        n_read.add(len(texts))
        return texts

    labeled_df = load(spark, tiny_dir, "labeled_texts")
    instrumented_df = labeled_df.withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    instrumented_df.createOrReplaceTempView("watched")
    write_encoded_splits(
        spark, DatasetSettings(table="watched", id_col="example_id"), folder
    )
    assert n_read.value == 2 * labeled_df.count()


def test_reports_for_multiple_runs_are_written_to_one_file(spark, data_dir, tmp_path):
    report_df = save_test_reports(
        load(spark, data_dir, "epoch_logits"), f"{tmp_path}/reports"
    )
    n_reports = report_df.select("run_id", "epoch").distinct().count()
    files = list(tmp_path.rglob("part-*.json"))
    assert len(files) == 1 < n_reports == len(files[0].read_text().splitlines())


def test_reports_prune_unused_text_column(spark, tiny_dir):
    for query in (monitoring.hazard_counts_by_product, monitoring.live_accuracy):
        assert "narrative" not in get_physical_plan(query(spark, tiny_dir))


def test_broadcast_if_small_respects_row_limit(spark, as_if_large):
    for n_rows, expect_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(n_rows), 10), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_salted_join_spreads_hot_key_across_tasks(spark, as_if_large, hot_key):
    skewed_df = spark.range(0, 20_000, 1, 16).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) as key"
    )
    lookup_df = spark.range(5_000).groupBy(F.col("id").alias("key")).count()
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(
        records(joined_df), records(skewed_df.join(lookup_df, "key", "left"))
    )
    rows_per_task = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert max(rows_per_task.field("counts").to_pylist()) < 20_000 / 3


def test_hot_key_detection_uses_rows_per_task_not_row_fraction(spark):
    other_session = spark.newSession()
    for session, partitions, expected in (
        (spark, 8, {1}),
        (other_session, 300, {1, 6}),
    ):
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        df = session.range(200_000).selectExpr("if(id % 200 = 0, -1, id) as key")
        bucket_counts_df = df.select(salt_buckets_per_key(df, ["key"])).distinct()
        assert {n for (n,) in bucket_counts_df.collect()} == expected


def test_loss_progress_is_independent_of_block_size(spark, odd_dir):
    metrics_df = load(spark, odd_dir, "run_metrics").withColumn(
        "step", F.col("step") + 1
    )
    assert_same_rows(
        records(loss_progress(metrics_df, steps_per_block=3)),
        records(loss_progress(metrics_df)),
    )


def test_deduplicates_within_batches_before_stateful_shuffle(spark):
    df = spark.range(0, 8_000, 1, 2).selectExpr("'hot' as key", "-id as position")
    deduplicated_rows = deduplicate_within_batches(
        df, ["key"], order="position"
    ).collect()
    assert [row.position for row in deduplicated_rows] == [-3_999, -7_999]
