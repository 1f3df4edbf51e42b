"""Model selection: hyperparameter tuning, cross-validation and promotion."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.sizing import repartition_if_small
from claimsift.cluster.workspace import make_unique_path
from claimsift.functions.arrays import ID_BYTES
from claimsift.functions.tokens import TokenEncoder
from claimsift.models.words import MAX_BROADCAST_WEIGHTS
from claimsift.operators.comparison import with_predicted_classes
from claimsift.operators.splitting import assign_folds, draw
from claimsift.plans.datasets import validate_dataset
from claimsift.plans.training import (
    TrainingRun,
    create_run,
    run_training,
    split_dataset,
)
from claimsift.plans.training_setup import TrainingSettings, initialize_learner
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.runs import Progress, RunLog
from claimsift.sources.tables import create_table
from claimsift.training.epochs import (
    SplitView,
    evaluate_shards,
    fit_epoch_jointly,
    evaluate_epoch_jointly,
    shard_for_splits,
)
from claimsift.training.learner import Learner
from claimsift.training.shards import Shards

TUNABLE_PARAMS = {
    "max_length",
    "learning_rate",
    "weight_decay",
    "num_epochs",
    "patience",
}

_MAX_PARALLEL_FITS = 8
# In cross-validation, one in this many training-fold rows is held out for early stopping.
_ROWS_PER_VAL_ROW = 5
_SUMMARY_SCHEMA = """
    setting_no int, max_length int, weight_decay double, n_train bigint, epochs_run int,
    val_loss double, val_accuracy double, chosen boolean, test_accuracy double
"""


def _fit_in_parallel(spark: SparkSession, fit: Callable, candidates: Sequence) -> list:
    """Submit the candidates' Spark jobs concurrently to make use of idle cores."""
    with ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), c) for c in candidates
        ]
        return [future.result() for future in futures]


def _get_or_create_runs(
    spark: SparkSession,
    settings: TrainingSettings,
    param_grid: Sequence[Mapping],
    registry: ModelRegistry,
    folder: str,
) -> list[TrainingRun]:
    """Return one run per parameter set, restored from an earlier attempt or newly created."""
    runs, dataset_and_split = [], None
    for number, params in enumerate(param_grid, 1):
        run_settings = replace(settings, **params)
        run_folder = f"{folder}/run-{number}"
        if (run := TrainingRun.find(spark, run_folder, run_settings)) is None:
            dataset_and_split = dataset_and_split or split_dataset(
                spark, settings, folder
            )
            run = create_run(run_settings, registry, run_folder, *dataset_and_split)
        runs.append(run)
        dataset_and_split = run.dataset, run.split
    return runs


def tune_hyperparameters(
    spark: SparkSession,
    settings: TrainingSettings,
    param_grid: Sequence[Mapping],
    registry: ModelRegistry,
    folder: str,
) -> DataFrame:
    """Train a run per parameter set; test and register the one with the lowest final val loss.

    All runs share one split and one tokenized copy of the texts. Returns one summary row per run.
    """
    if untunable := {name for params in param_grid for name in params} - TUNABLE_PARAMS:
        raise ValueError(
            f"runs that share their data cannot differ in {sorted(untunable)}"
        )
    runs = _get_or_create_runs(spark, settings, param_grid, registry, folder)
    with max(runs, key=lambda run: run.settings.max_length).shards() as shared_shards:

        def truncate_shards(run: TrainingRun):
            ids = F.substring("ids", 1, ID_BYTES * run.learner.in_memory.reader.max_ids)
            return replace(
                shared_shards, rows=shared_shards.rows.withColumn("ids", ids)
            )

        _fit_in_parallel(spark, lambda run: run.fit(truncate_shards(run)), runs)
        best_run = min(runs, key=lambda run: run.progress.comparable_val_loss)
        test_accuracy = best_run.test(truncate_shards(best_run))
    best_run.register(registry)
    summary = [
        {
            "setting_no": number,
            "max_length": run.settings.max_length,
            "weight_decay": run.settings.weight_decay,
            "n_train": run.n_train,
            "epochs_run": run.progress.step + 1,
            "val_loss": run.progress.metrics.get("val_loss"),
            "val_accuracy": run.progress.metrics.get("val_accuracy"),
            "chosen": run is best_run,
            "test_accuracy": test_accuracy if run is best_run else None,
        }
        for number, run in enumerate(runs, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(summary), _SUMMARY_SCHEMA)


def _group_folds_by_encoding(learners: Sequence[Learner]) -> list[tuple[int, ...]]:
    """Group the folds that can share an encoding, limited to what fits in a task's memory.

    A word model builds its vocabulary from its own training rows, so each gets its own group.
    """
    model = learners[0].in_memory
    n_weights = sum(weights.size for weights in model.weights.values())
    group_size = (
        MAX_BROADCAST_WEIGHTS // n_weights
        if isinstance(model.reader, TokenEncoder)
        else 1
    )
    return list(batched(range(len(learners)), max(group_size, 1)))


def _fit_jointly(
    shards: Shards,
    learners: Mapping[int, Learner],
    views: Mapping[int, SplitView],
    settings: TrainingSettings,
) -> dict[int, Learner]:
    """Train the learners in shared passes, with early stopping on each one's validation loss."""
    fitted = {}
    progress = dict.fromkeys(learners, Progress())
    for epoch in range(settings.num_epochs):
        learners = fit_epoch_jointly(shards, learners, views, settings, epoch)
        for n, metrics in evaluate_epoch_jointly(shards, learners, views).items():
            fitted[n], progress[n] = learners[n], progress[n].after(metrics)
        learners = {
            n: fitted[n]
            for n in learners
            if progress[n].stale_epochs < settings.patience
        }
        if not learners:
            break
    return fitted


def cross_validate(
    spark: SparkSession,
    settings: TrainingSettings,
    n_folds: int,
    registry: ModelRegistry,
    folder: str,
) -> DataFrame:
    """Write and return the out-of-fold prediction for each valid row.

    Each model is trained as in a regular run, with early stopping on rows from the training folds.
    Token models share one encoded copy of the texts and every pass over it.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least 2 folds")
    dataset, _ = validate_dataset(spark, settings, folder)
    folds_df = assign_folds(dataset.usable(spark), n_folds, settings.seed)
    is_val = draw(settings.seed, F.lit("val"), "example_id") % _ROWS_PER_VAL_ROW == 0
    splits = [
        F.when(F.col("fold") == fold, "test")
        .when(F.col("is_val"), "val")
        .otherwise("train")
        for fold in range(n_folds)
    ]
    examples_df = folds_df.withColumn("is_val", is_val)

    def init_fold_learner(split: Column) -> Learner:
        train_df = examples_df.where(split == "train")
        return initialize_learner(settings, registry, dataset.num_classes, train_df)

    learners = _fit_in_parallel(spark, init_fold_learner, splits)

    def predict_fold(shards: Shards, fold: int, learner: Learner) -> DataFrame:
        holdout_df = evaluate_shards(shards.where(F.col("fold") == fold), learner)
        columns = ["example_id", "target_class", "fold", "prediction", "score"]
        return create_table(holdout_df.select(*columns), f"{folder}/predictions-{fold}")

    def predict_folds(folds: Sequence[int]) -> DataFrame:
        fold_splits = {fold: splits[fold] for fold in folds}
        first_learner = learners[folds[0]]
        shards, views = shard_for_splits(
            examples_df, fold_splits, dataset.n_rows, first_learner, settings
        )
        with shards:
            fitted = _fit_jointly(
                shards, {n: learners[n] for n in folds}, views, settings
            )
            fold_dfs = _fit_in_parallel(
                spark, lambda n: predict_fold(shards, n, fitted[n]), folds
            )
        return reduce(DataFrame.union, fold_dfs)

    return reduce(
        DataFrame.union,
        _fit_in_parallel(spark, predict_folds, _group_folds_by_encoding(learners)),
    )


def compare_models_on_examples(
    run: TrainingRun, registry: ModelRegistry, old_uri: str
) -> DataFrame:
    """Classify a completed run's examples with both an older model and the run's model."""
    uris = {"old_prediction": old_uri, "new_prediction": run.model_uri}
    models = {column: registry.load(uri) for column, uri in uris.items()}
    scored_df = with_predicted_classes(
        repartition_if_small(run.examples(), run.dataset.n_rows), **models
    )
    return scored_df.select("example_id", "split", "target_class", *models)


def challenge(
    spark: SparkSession,
    settings: TrainingSettings,
    registry: ModelRegistry,
    current_uri: str,
    folder: str,
) -> DataFrame:
    """Train and register a challenger model, and promote it only if its test accuracy is higher.

    Returns both models' predictions for every example, with the decision as ``promoted``. A rerun
    with the same folder compares the same two models and keeps the original decision.
    """
    log = RunLog(spark, folder)
    log.write("incumbent", registry.resolve(current_uri))
    current_uri = log.read("incumbent")
    settings = replace(settings, num_classes=registry.load(current_uri).num_classes)
    run = run_training(spark, settings, registry, f"{folder}/run")
    comparison_df = compare_models_on_examples(run, registry, current_uri)
    saved_df = create_table(comparison_df, make_unique_path(folder, "comparison"))
    old_accuracy, new_accuracy = (
        saved_df.where("split = 'test'")
        .selectExpr(
            *(
                f"avg(int({prefix}_prediction = target_class))"
                for prefix in ("old", "new")
            )
        )
        .first()
    )
    promoted = new_accuracy > old_accuracy
    registry.put_in_service(
        run.model_uri if promoted else current_uri,
        decision_id=run.run_id,
        promoted=promoted,
        test_accuracy={current_uri: old_accuracy, run.model_uri: new_accuracy},
    )
    return saved_df.withColumn("promoted", F.lit(promoted))
