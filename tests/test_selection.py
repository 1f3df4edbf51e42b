from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from claimsift.models.words import WordModel
from claimsift.operators.splitting import draw
from claimsift.plans import selection
from claimsift.plans.training import TrainingRun, run_training, split_dataset
from claimsift.plans.training_setup import TrainingSettings, initialize_learner
from claimsift.queries import training
from claimsift.queries.shared_sql import TOP_CLASS, with_logits
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.runs import Progress
from claimsift.sources.tables import load, table_path
from claimsift.training.epochs import (
    evaluate_shards,
    fit_epoch,
    evaluate_epoch,
    shard_examples,
)
from claimsift.training.learner import Learner
from claimsift.training.shards import Shards
from claimsift.training.vocabulary import build_word_learner
from tests.helpers import (
    assert_same_rows,
    records,
    run_sql,
    compute_accuracy,
    read_valid_examples,
)


@pytest.fixture
def short_run(tiny_dir):
    table = table_path(tiny_dir, "labeled_texts")
    return TrainingSettings(table=table, id_col="example_id", num_epochs=2)


@pytest.fixture
def noisy_run(spark):
    """Return settings for synthetic three-class data with label noise to trigger early stopping."""
    spark.range(100, numPartitions=2).selectExpr(
        "id",
        "if(id % 4 = 0, id % 11, id) % 3 as target_class",
        "concat(array('fire', 'leak', 'fall')[id % 3], ' x', char(97 + id % 23)) as text",
    ).createOrReplaceTempView("noisy")
    return TrainingSettings(table="noisy", id_col="id", num_epochs=2, steps_per_epoch=2)


def record_calls(monkeypatch, target, method_name):
    """Spy on a method and return a list that collects the result of each call."""
    results = []
    original_method = getattr(target, method_name)

    def spy(*args):
        results.append(result := original_method(*args))
        return result

    monkeypatch.setattr(target, method_name, spy)
    return results


def assert_old_predictions(rows, data_dir, version):
    scored_sql = with_logits("labeled_texts", version, "text")
    expected = run_sql(
        data_dir, f"select example_id, {TOP_CLASS} as top from {scored_sql}"
    )
    top_class_by_id = {row["example_id"]: row["top"] for row in expected}
    assert sorted(row["example_id"] for row in rows) == sorted(
        read_valid_examples(data_dir)
    )
    assert all(
        row["old_prediction"] == top_class_by_id[row["example_id"]] for row in rows
    )


def test_fine_tuning_improves_registered_model(spark, data_dir):
    rows = records(training.fine_tune_registered_model(spark, data_dir))
    assert_old_predictions(rows, data_dir, 14)
    assert compute_accuracy(rows, "new_prediction", "test") > compute_accuracy(
        rows, "old_prediction", "test"
    )


def test_fine_tuning_learns_weights_for_all_new_words(spark, registry, folder):
    base_weights_df = spark.sql("select 'unseen' as word, array(1D, -1D) as weights")
    base_uri = registry.register(
        "hazard", WordModel(base_weights_df, [0.0, 0.0], max_words=30_000)
    )
    numbers_expr = (
        "array_join(sequence(id * 25001, id * 25001 + 25000)::array<string>, ' ')"
    )
    spark.range(8).selectExpr(
        "id",
        "id % 2 as target_class",
        f"translate({numbers_expr}, '0123456789', 'abcdefghij') as text",
    ).createOrReplaceTempView("all_new")
    settings = TrainingSettings(
        table="all_new", id_col="id", base_model=base_uri, num_epochs=1
    )
    tuned_model = registry.load(
        run_training(spark, settings, registry, folder).model_uri
    )
    assert tuned_model.weights.where("weights[0] != 0").count() == 4 * 25_001 + 1


def test_training_with_overflow_table_matches_in_memory(
    spark, tiny_dir, short_run, registry, folder
):
    base_model = ModelRegistry(spark, tiny_dir).load("models:/hazard/14")
    settings = replace(short_run, steps_per_epoch=2)
    dataset, split = split_dataset(spark, settings, folder)
    train_df = split.apply(dataset.usable(spark)).where("split = 'train'")
    results = []
    for broadcast_limit in (10**6, 800):
        learner = build_word_learner(
            replace(base_model, max_broadcast_weights=broadcast_limit), train_df
        )
        assert (learner.overflow is None) == (broadcast_limit > 800)
        initial_run = TrainingRun.create(
            spark, f"{folder}/{broadcast_limit}", settings, dataset, split, learner
        )
        initial_run.carry_on(registry, epoch_budget=1)
        resumed_run = TrainingRun(spark, f"{folder}/{broadcast_limit}").carry_on(
            registry
        )
        weights_df = registry.load(resumed_run.model_uri).weights.select(
            "word", "weights"
        )
        results.append((dict(weights_df.collect()), resumed_run))
    (in_memory_weights, in_memory_run), (overflow_weights, overflow_run) = results
    assert overflow_weights == {
        word: pytest.approx(x, abs=1e-9) for word, x in in_memory_weights.items()
    }
    assert overflow_run.progress.metrics == pytest.approx(
        in_memory_run.progress.metrics
    )


def test_promotion_is_based_on_test_accuracy(spark, data_dir):
    rows = records(training.retrain_and_promote(spark, data_dir))
    assert_old_predictions(rows, data_dir, 16)
    old_accuracy, new_accuracy = (
        compute_accuracy(rows, f"{prefix}_prediction", "test")
        for prefix in ("old", "new")
    )
    assert new_accuracy >= 0.75
    assert {row["promoted"] for row in rows} == {new_accuracy > old_accuracy}


def test_challenger_is_promoted_only_if_strictly_better(
    spark, tiny_dir, short_run, registry, folder
):
    model = ModelRegistry(spark, tiny_dir).load("models:/hazard/14")
    constant_model = replace(
        model, weights=model.weights.limit(0), bias=[0.0] * 7 + [1.0]
    )
    registry.put_in_service(registry.register("hazard", constant_model))
    for version, promoted in ((2, True), (3, False)):
        selection.challenge(
            spark, short_run, registry, "models:/hazard/serving", f"{folder}/{version}"
        )
        record = registry.service_record("hazard")
        assert (record["model_uri"], record["promoted"]) == (
            "models:/hazard/2",
            promoted,
        )
        assert list(record["test_accuracy"]) == [
            f"models:/hazard/{version - 1}",
            f"models:/hazard/{version}",
        ]
    rerun_df = selection.challenge(
        spark, short_run, registry, "models:/hazard/serving", f"{folder}/2"
    )
    assert rerun_df.first().promoted
    assert registry.service_record("hazard") == record


def test_tuning_tests_only_run_with_lowest_validation_loss(spark, data_dir):
    rows = training.tune_training_settings(spark, data_dir).collect()
    assert [row[:3] for row in rows] == [
        (1, 64, 0),
        (2, 64, 0.01),
        (3, 256, 0),
        (4, 256, 0.01),
    ]
    assert {row.n_train for row in rows} == {len(read_valid_examples(data_dir)) // 2}
    assert len({row.val_loss for row in rows}) == 4
    assert all(3 <= row.epochs_run <= 20 for row in rows)
    best_run = min(rows, key=lambda row: row.val_loss)
    assert all(
        row.chosen == (row.test_accuracy is not None) == (row is best_run)
        for row in rows
    )
    assert best_run.test_accuracy >= 0.75


def test_tuning_run_matches_standalone_run(spark, short_run, registry, folder):
    param_grid = [{"max_length": 8}, {"max_length": 64}]
    summary = selection.tune_hyperparameters(
        spark, short_run, param_grid, registry, folder
    ).collect()
    assert (
        selection.tune_hyperparameters(
            spark, short_run, param_grid, registry, folder
        ).collect()
        == summary
    )
    runs = [TrainingRun(spark, f"{folder}/run-{run_number}") for run_number in (1, 2)]
    assert [run.model_uri is not None for run in runs] == [
        row.chosen for row in summary
    ]
    standalone_run = run_training(
        spark, replace(short_run, max_length=8), registry, f"{folder}/alone"
    )
    assert runs[0].progress.metrics == pytest.approx(standalone_run.progress.metrics)
    assert standalone_run.model_uri == "models:/hazard/2"
    with pytest.raises(ValueError, match="seed"):
        selection.tune_hyperparameters(
            spark, short_run, [{"seed": 1}], registry, f"{folder}/refused"
        )


def test_cross_validation_predicts_every_row(spark, data_dir):
    rows = records(training.cross_validate_classifier(spark, data_dir))
    assert sorted(row["example_id"] for row in rows) == sorted(
        read_valid_examples(data_dir)
    )
    sizes = Counter(row["fold"] for row in rows)
    assert (
        sorted(sizes) == [0, 1, 2, 3, 4]
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert all(1 / 8 <= row["score"] <= 1 for row in rows)
    assert compute_accuracy(rows) >= 0.75


def test_held_out_labels_do_not_leak_into_fold_model(
    spark, tiny_dir, short_run, registry, folder
):
    baseline_df = selection.cross_validate(
        spark, short_run, 2, registry, f"{folder}/first"
    )
    texts_df = load(spark, tiny_dir, "labeled_texts").drop("target_class")
    flipped_label = F.expr("if(fold = 0, 7 - target_class, target_class)")
    relabeled_df = baseline_df.withColumn("target_class", flipped_label).join(
        texts_df, "example_id"
    )
    relabeled_df.createOrReplaceTempView("changed_fold")
    settings = replace(short_run, table="changed_fold")
    rerun_df = selection.cross_validate(
        spark, settings, 2, registry, f"{folder}/second"
    )
    assert_same_rows(
        *(
            records(df.where("fold = 0").drop("target_class"))
            for df in (baseline_df, rerun_df)
        )
    )


def test_folds_share_encoding_and_data_passes(
    spark, noisy_run, registry, folder, monkeypatch
):
    encodings = record_calls(monkeypatch, Learner, "encode")
    passes = record_calls(monkeypatch, Shards, "sum")
    assert (
        selection.cross_validate(spark, noisy_run, 5, registry, folder).count() == 100
    )
    assert (len(encodings), len(passes)) == (1, 4)


@pytest.mark.parametrize("on_words", [False, True])
def test_each_fold_matches_standalone_training(
    spark, noisy_run, registry, folder, monkeypatch, on_words
):
    settings = replace(noisy_run, num_epochs=4, patience=1)
    if on_words:
        base_weights_df = spark.sql(
            "select 'fire' as word, array(1D, 0D, 0D) as weights"
        )
        base_uri = registry.register(
            "hazard", WordModel(base_weights_df, [0.0] * 3, max_words=9)
        )
        settings = replace(noisy_run, base_model=base_uri, num_epochs=1)
    cv_history = record_calls(monkeypatch, Progress, "after")
    predictions_df = selection.cross_validate(spark, settings, 3, registry, folder)
    monkeypatch.undo()
    texts_df = spark.table("noisy").selectExpr("id as example_id", "text")
    folds_df = predictions_df.drop("prediction", "score").join(texts_df, "example_id")
    is_val = draw(settings.seed, F.lit("val"), "example_id") % 5 == 0
    expected_rows, standalone_history = [], []
    for fold in range(3):
        split = (
            F.when(F.col("fold") == fold, "test").when(is_val, "val").otherwise("train")
        )
        examples_df = folds_df.withColumn("split", split)
        progress = Progress()
        learner = initialize_learner(
            settings, registry, 3, examples_df.where("split = 'train'")
        )
        with shard_examples(examples_df, 100, learner, settings) as shards:
            while progress.step + 1 < settings.num_epochs and not progress.stale_epochs:
                learner = fit_epoch(shards, learner, settings, progress.step + 1)
                standalone_history.append(
                    progress := progress.after(evaluate_epoch(shards, learner))
                )
            held_out_df = evaluate_shards(shards.where("split = 'test'"), learner)
            expected_rows += records(held_out_df.select(*predictions_df.columns))
    assert_same_rows(records(predictions_df), expected_rows)
    histories = (
        [dict(sorted(entry.metrics.items())) for entry in history]
        for history in (cv_history, standalone_history)
    )
    assert_same_rows(*histories)
