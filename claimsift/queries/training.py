"""Queries for classifier training, model selection and deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.sizing import repartition_if_small
from claimsift.cluster.workspace import new_workspace_path
from claimsift.operators.comparison import evaluate_model
from claimsift.operators.experiments import run_overview
from claimsift.operators.labeled import class_index, filter_valid_rows
from claimsift.operators.softmax import softmax_probability, with_softmax_terms
from claimsift.plans import selection
from claimsift.plans.training import TrainingRun, run_training
from claimsift.plans.training_setup import TrainingSettings
from claimsift.queries.defaults import SERVING_MODEL, PREDICTION_COLUMNS
from claimsift.queries.scoring import score_recent_with_model
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.tables import append_table, load, table_path
from claimsift.training.head import fit_head, filter_valid_embeddings
from claimsift.training.word_regression import fit_word_regression

OLDEST_MODEL = "models:/hazard/14"


def _build_settings(data_dir: str, **overrides) -> TrainingSettings:
    table = table_path(data_dir, "labeled_texts")
    return TrainingSettings(table=table, id_col="example_id", **overrides)


def _create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_workspace_path(spark, "registry"))


def _copy_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, data_dir).copy_tables_to(
        new_workspace_path(spark, "registry")
    )


def _predict_examples(run: TrainingRun, registry: ModelRegistry) -> DataFrame:
    examples = repartition_if_small(run.examples(), run.dataset.n_rows)
    return evaluate_model(examples, registry.load(run.model_uri))


def train_hazard_model(
    spark: SparkSession, data_dir: str, registry: ModelRegistry, **overrides
) -> TrainingRun:
    """Run training on the labelled texts, applying any overrides to the default settings."""
    settings = _build_settings(data_dir, **overrides)
    return run_training(spark, settings, registry, new_workspace_path(spark, "run"))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping, test once, register the model and return the run's metrics."""
    return train_hazard_model(spark, data_dir, _create_registry(spark)).log.metrics()


def train_register_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model, then load it by URI to score recent claims."""
    registry = _create_registry(spark)
    uri = train_hazard_model(spark, data_dir, registry).model_uri
    return score_recent_with_model(spark, data_dir, registry, uri).select(
        *PREDICTION_COLUMNS
    )


def train_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the documents table by changing only the job's settings."""
    settings = TrainingSettings(
        table=table_path(data_dir, "documents"),
        id_col="doc_id",
        class_col="lang",
        named_classes=True,
        model_name="language",
        run_prefix="language",
    )
    registry = _create_registry(spark)
    run = run_training(spark, settings, registry, new_workspace_path(spark, "run"))
    return _predict_examples(run, registry).select(
        F.col("example_id").alias("doc_id"),
        "split",
        "target_class",
        F.lit(run.dataset.num_classes).alias("num_classes"),
        "prediction",
        "score",
    )


def train_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after two epochs, resume it from its checkpoint and return its predictions."""
    registry = _create_registry(spark)
    run_dir = new_workspace_path(spark, "run")
    run_training(spark, _build_settings(data_dir), registry, run_dir, epoch_budget=2)
    resumed_run = TrainingRun(spark, run_dir)
    resumed_at_epoch = resumed_run.progress.step + 1
    resumed_run.carry_on(registry)
    return _predict_examples(resumed_run, registry).select(
        "example_id",
        "split",
        "target_class",
        "prediction",
        "score",
        F.lit(resumed_at_epoch).alias("resumed_at_epoch"),
        F.lit(resumed_run.progress.step).alias("last_epoch"),
    )


def track_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log two new runs to a copy of the shared tracking tables and rank all runs."""
    tracking_dir = new_workspace_path(spark, "tracking")
    registry = _create_registry(spark)
    table_names = {"runs_table": "training_runs", "metrics_table": "run_metrics"}
    for name in table_names.values():
        append_table(load(spark, data_dir, name), table_path(tracking_dir, name))
    table_paths = {
        setting: table_path(tracking_dir, name) for setting, name in table_names.items()
    }
    for run_name, batch_size, patience in (("tracked-a", 16, 2), ("tracked-b", 8, 3)):
        overrides = {
            "run_name": run_name,
            "batch_size": batch_size,
            "patience": patience,
        }
        train_hazard_model(spark, data_dir, registry, **overrides, **table_paths)
    runs = load(spark, tracking_dir, "training_runs").drop("started_at", "base_model")
    return run_overview(load(spark, tracking_dir, "run_metrics"), runs)


def fine_tune_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a registered word model, register the result and compare their predictions."""
    registry = _copy_registry(spark, data_dir)
    overrides = {
        "base_model": OLDEST_MODEL,
        "num_classes": registry.load(OLDEST_MODEL).num_classes,
    }
    run = train_hazard_model(spark, data_dir, registry, **overrides)
    return selection.compare_models_on_examples(run, registry, OLDEST_MODEL)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on current labels and promote the result only if it outperforms the serving model."""
    registry = _copy_registry(spark, data_dir)
    work_dir = new_workspace_path(spark, "challenge")
    return selection.challenge(
        spark, _build_settings(data_dir), registry, SERVING_MODEL, work_dir
    )


def tune_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ``max_length`` and ``weight_decay``; test and register only the best model."""
    param_grid = [
        {"max_length": max_length, "weight_decay": weight_decay}
        for max_length in (64, 256)
        for weight_decay in (0.0, 0.01)
    ]
    work_dir = new_workspace_path(spark, "tuning")
    return selection.tune_hyperparameters(
        spark, _build_settings(data_dir), param_grid, _create_registry(spark), work_dir
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every labelled row.

    A single test split contains few examples of the rare hazards.
    """
    settings = _build_settings(data_dir)
    work_dir = new_workspace_path(spark, "folds")
    return selection.cross_validate(
        spark, settings, 5, ModelRegistry(spark, data_dir), work_dir
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and register an exact softmax regression on words.

    Return each example's target class probability along with the objective value.
    """
    valid_examples = filter_valid_rows(load(spark, data_dir, "labeled_texts"))
    fitted_model, objective = fit_word_regression(
        valid_examples, max_words=254, decay=0.01
    )
    registry = _create_registry(spark)
    model = registry.load(registry.register("hazard", fitted_model))
    target_logit = F.get(
        "logits", class_index(F.col("target_class"), model.classes).cast("int")
    )
    return with_softmax_terms(model.with_logits(valid_examples, F.col("text"))).select(
        "example_id",
        "target_class",
        softmax_probability(target_logit).alias("target_probability"),
        F.lit(objective).alias("objective"),
    )


def fit_head_on_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classification head on stored embeddings.

    Return each embedding's target class probability along with the objective value.
    """
    embeddings = filter_valid_embeddings(load(spark, data_dir, "embeddings"), width=64)
    head, objective = fit_head(embeddings, decay=0.01)
    head.save(spark, new_workspace_path(spark, "head"))
    target_index = class_index(F.col("label"), head.classes).cast("int")
    return head.with_probabilities(embeddings).select(
        "vec_id",
        "label",
        F.get("probabilities", target_index).alias("target_probability"),
        F.lit(objective).alias("objective"),
    )
