import math
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.operators import metrics
from claimsift.operators.batching import assign_batches
from claimsift.operators.comparison import evaluate_model
from claimsift.operators.labeled import filter_valid_rows
from claimsift.plans.training import TrainingRun, run_training, start_run
from claimsift.plans.training_setup import TrainingSettings
from claimsift.queries import training
from claimsift.sources.registry import ModelRegistry, UnknownModelError
from claimsift.sources.runs import Progress, RunLog
from claimsift.sources.tables import load
from claimsift.training.shards import Shards
from tests.helpers import (
    assert_same_rows,
    default_split_sizes,
    simulate_executor_loss,
    records,
    run_sql,
    compute_accuracy,
    read_records,
    read_valid_examples,
)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Return an uninterrupted training run with default settings, and its model registry."""
    registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("registry")))
    return training.train_hazard_model(spark, data_dir, registry), registry


def get_metric_history(run):
    return {
        (row.step, row.metric_key): row.metric_value
        for row in run.log.metrics().collect()
    }


def assert_same_weights(left, right):
    for name, value in left.model.weights.items():
        np.testing.assert_allclose(right.model.weights[name], value, atol=1e-5)


def test_metric_history_is_complete_and_loss_decreases(spark, data_dir):
    rows = training.train_and_evaluate(spark, data_dir).collect()
    history = {(row.step, row.metric_key): row.metric_value for row in rows}
    last_step = max(row.step for row in rows)
    (run_name,) = {row.run_name for row in rows}
    assert re.fullmatch(r"hazard:\d{8}-\d{6}", run_name)
    assert len(rows) == len(history) == 10 * (last_step + 1) + 4
    assert history[last_step, "train_loss"] < history[0, "train_loss"]
    assert (
        history[last_step, "test_accuracy"]
        == history[last_step, "test_f1_score"]
        >= 0.75
    )


def test_early_stopping_triggers_two_epochs_after_best_val_loss(trained):
    run, _ = trained
    history = get_metric_history(run)
    losses = [history[step, "val_loss"] for step in range(run.progress.step + 1)]
    assert losses.index(min(losses)) == len(losses) - 3
    assert run.log.read("outcome")["termination_reason"] == "no_improvement"


@pytest.mark.parametrize(
    "losses, stale",
    [
        ([0.9, 0.7, 0.7, 0.8], [0, 0, 1, 2]),
        ([0.9, 1.0, 0.8, 0.85, 0.7], [0, 1, 0, 1, 0]),
        ([math.nan, math.inf, 5.0, math.nan], [1, 2, 0, 1]),
    ],
)
def test_only_strictly_lower_loss_counts_as_improvement(losses, stale):
    progress = Progress()
    for loss, expected in zip(losses, stale, strict=True):
        progress = progress.after({"val_loss": loss})
        assert progress.stale_epochs == expected


def test_reloaded_model_reproduces_logged_metrics(trained):
    run, registry = trained
    evaluated_df = evaluate_model(
        assign_batches(run.examples()), registry.load(run.model_uri)
    )
    metrics_df = metrics.aggregate_epoch_metrics(
        metrics.aggregate_batch_metrics(evaluated_df, ["split"]), ["split"]
    )
    logged = {
        key: x
        for (step, key), x in get_metric_history(run).items()
        if step == run.progress.step
    }
    assert dict(metrics.unpivot_metrics(metrics_df, []).collect()) == pytest.approx(
        logged, abs=1e-12
    )
    confusion_df = metrics.confusion_counts(evaluated_df.where("split = 'test'"), [])
    assert_same_rows(
        run.log.read("report"), records(metrics.classification_report(confusion_df, []))
    )


def test_registered_version_links_to_source_run(spark, trained):
    run, registry = trained
    assert (
        TrainingRun(spark, registry.origin(run.model_uri)["run_folder"]).run_id
        == run.run_id
    )


def test_invalid_rows_are_quarantined(spark, trained, data_dir):
    run, _ = trained
    n_invalid = len(read_records(data_dir, "labeled_texts")) - len(
        read_valid_examples(data_dir)
    )
    (rejected_path,) = Path(run.log.folder).glob("data-*/rejected")
    assert spark.read.parquet(str(rejected_path)).count() == n_invalid


def test_run_recovers_from_crashes_between_writes(
    spark, trained, registry, folder, monkeypatch
):
    baseline_run, _ = trained
    original_write = RunLog.write
    for failing_record in ("epochs/00002", "test", "registered"):

        def failing_write(log, name, content, failing_record=failing_record):
            if name == failing_record:
                raise OSError("power cut")
            original_write(log, name, content)

        monkeypatch.setattr(RunLog, "write", failing_write)
        with pytest.raises(OSError, match="power cut"):
            run_training(spark, baseline_run.settings, registry, folder)
    monkeypatch.undo()
    resumed_run = TrainingRun(spark, folder).carry_on(registry)
    assert len(list(Path(folder, "weights").glob("00002-*"))) == 2
    assert_same_weights(baseline_run, resumed_run)
    assert resumed_run.log.metrics().count() == len(get_metric_history(baseline_run))
    assert get_metric_history(resumed_run) == pytest.approx(
        get_metric_history(baseline_run)
    )
    assert resumed_run.model_uri == "models:/hazard/1"
    with pytest.raises(UnknownModelError):
        registry.load("models:/hazard/2")
    with pytest.raises(ValueError, match="other settings"):
        run_training(spark, replace(baseline_run.settings, seed=1), registry, folder)


def test_executor_loss_between_epochs_does_not_affect_weights(
    spark, trained, registry, folder
):
    baseline_run, _ = trained
    run = start_run(spark, baseline_run.settings, registry, folder)
    with run.shards() as shards:
        while not run.is_fitted:
            run.fit(shards, epoch_budget=2)
            simulate_executor_loss(spark)
    assert_same_weights(baseline_run, run)


def test_weights_are_independent_of_test_labels_and_partitioning(
    spark, trained, registry, folder
):
    baseline_run, _ = trained
    corrupted_label = F.expr("if(split = 'test', (target_class + 3) % 8, target_class)")
    mislabeled_df = (
        baseline_run.examples()
        .withColumn("target_class", corrupted_label)
        .repartition(5)
    )
    mislabeled_df.createOrReplaceTempView("mislabeled")
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, "77")
    try:
        run = run_training(
            spark, replace(baseline_run.settings, table="mislabeled"), registry, folder
        )
    finally:
        spark.conf.unset(batch_size_key)
    assert_same_weights(baseline_run, run)


def test_shard_count_does_not_affect_model(spark, trained, registry, folder):
    settings = replace(trained[0].settings, num_epochs=2)
    unsharded_run, sharded_run = (
        run_training(spark, replace(settings, n_shards=n), registry, f"{folder}/{n}")
        for n in (1, 24)
    )
    assert_same_weights(unsharded_run, sharded_run)
    assert get_metric_history(sharded_run) == pytest.approx(
        get_metric_history(unsharded_run), abs=1e-9
    )


def test_effective_learning_rate_is_logged(trained):
    run, _ = trained
    assert run.settings.learning_rate is None
    assert run.log.read("run")["settings"]["learning_rate"] == 1.0


def test_workflow_predictions_meet_accuracy_threshold(spark, data_dir):
    scored_df = training.train_register_score(spark, data_dir)
    rows = records(
        scored_df.join(
            filter_valid_rows(load(spark, data_dir, "labeled_texts")), "claim_id"
        )
    )
    assert compute_accuracy(rows, "label") >= 0.55


def test_resumed_run_predictions_match_uninterrupted_run(spark, trained, data_dir):
    run, _ = trained
    resumed_rows = records(training.train_resume_after_stop(spark, data_dir))
    epochs = {
        (row.pop("resumed_at_epoch"), row.pop("last_epoch")) for row in resumed_rows
    }
    assert epochs == {(2, run.progress.step)}
    expected_df = evaluate_model(run.examples(), run.model).select(*resumed_rows[0])
    assert_same_rows(resumed_rows, records(expected_df))


def test_end_to_end_workflow_scores_recent_claims(spark, tables):
    scored_rows = training.train_register_score(spark, tables).collect()
    recent_claims = run_sql(tables, "from claims where rec_create_date >= '2024-03-24'")
    texts = {
        (row["claim_id"], row["revision"]): row["narrative"] for row in recent_claims
    }
    assert len(scored_rows) == len(recent_claims)
    results = {
        (texts[row.claim_id, row.revision], row.label, row.score) for row in scored_rows
    }
    assert len(results) == len(set(texts.values()))
    for text, label, score in results:
        assert (
            (label, score) == (99, 0)
            if text is None
            else 0 <= label < 8 and score >= 1 / 8
        )
    assert {row.rec_create_by for row in scored_rows} == {"models:/hazard/1"}


def test_training_on_another_table_requires_only_settings(spark, data_dir):
    rows = records(training.train_from_settings(spark, data_dir))
    languages = {
        row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")
    }
    class_names = sorted(set(languages.values()))
    assert {
        row["doc_id"]: class_names[row["target_class"]] for row in rows
    } == languages
    assert Counter(row["split"] for row in rows) == default_split_sizes(len(rows))
    assert {row["num_classes"] for row in rows} == {len(class_names)}
    assert compute_accuracy(rows, split="test") >= 0.95


@pytest.mark.parametrize(
    "name",
    "num_epochs patience batch_size steps_per_epoch learning_rate max_length train_share".split(),
)
def test_invalid_settings_are_rejected(name):
    with pytest.raises(ValueError, match=name):
        TrainingSettings(table="any", **{name: 0})


def test_shard_sums_match_with_and_without_shuffle(spark):
    def compute_partial_sums(batches):
        ids = np.concatenate(
            [np.zeros(0, int), *(batch["id"].to_numpy() for batch in batches)]
        )
        return {
            "histogram": np.bincount(ids % 7, minlength=30).reshape(10, 3),
            "n": len(ids),
        }

    shards = Shards(spark.range(140, numPartitions=4), 4).where("id < 70")
    for max_collected in (0, 10**6):
        sums = shards.sum(
            compute_partial_sums, {"histogram": (10, 3), "n": ()}, max_collected
        )
        assert sums["n"] == 70
        assert sums["histogram"].ravel().tolist() == [10] * 7 + [0] * 23


@pytest.mark.parametrize("n_shards", [6, 12])
def test_sum_over_many_shards_collects_only_reduced_result(
    spark, monkeypatch, n_shards
):
    df = spark.range(n_shards, numPartitions=n_shards)
    collected = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(result_df):
        collected.append(original_to_arrow(result_df))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    sums = Shards(df, n_shards).sum(
        lambda batches: {"table": np.full((500, 8), sum(map(len, batches)))},
        {"table": (500, 8)},
    )
    assert (sums["table"] == n_shards).all()
    assert sum(table.nbytes for table in collected) < 1.5 * sums["table"].nbytes
