"""The training job: fit epoch by epoch with early stopping, test once, and register the model."""

import logging
import uuid
from dataclasses import asdict
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimsift.cluster.workspace import make_unique_path
from claimsift.functions.tokens import DEFAULT_VOCABULARY
from claimsift.models.sequence import SequenceModel
from claimsift.operators.experiments import NO_IMPROVEMENT
from claimsift.operators.metrics import (
    MICRO_METRIC_NAMES,
    classification_report,
    confusion_counts,
)
from claimsift.operators.model_api import LogitModel
from claimsift.operators.splitting import SplitSpec, compute_split_sizes
from claimsift.plans.datasets import Dataset, validate_dataset
from claimsift.plans.training_setup import TrainingSettings, initialize_learner
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.runs import Progress, RunLog
from claimsift.sources.tracking import RunTables
from claimsift.training import adamw
from claimsift.training.epochs import (
    evaluate_shards,
    fit_epoch,
    evaluate_epoch,
    shard_examples,
)
from claimsift.training.learner import Learner
from claimsift.training.shards import Shards

logger = logging.getLogger(__name__)

# A run's name is its prefix, a colon, and its start time in this format.
START_TIME_FORMAT = "%Y%m%d-%H%M%S"
# The base model name recorded in the runs table when training from scratch.
FROM_SCRATCH_MODEL = "linear-tokens"


class TrainingRun:
    """A training run whose state is stored entirely in its folder, so any process can resume it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = RunLog(spark, folder)
        record = self.log.read("run")
        self.run_id = record["run_id"]
        self.run_name = record["run_name"]
        self.settings = TrainingSettings(**record["requested"])
        self.dataset = Dataset(**record["dataset"])
        self.split = SplitSpec(**record["split"])
        self.progress, state = self.log.last_epoch() or (Progress(), record["state"])
        initial_model = SequenceModel.load(
            spark, f"{folder}/start-{self.run_id}", record["model"]
        )
        self.learner = Learner.starting_at(initial_model).restored(
            *self.log.load_state(state)
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        settings: TrainingSettings,
        dataset: Dataset,
        split: SplitSpec,
        learner: Learner,
    ) -> Self:
        """Create a run initialized from ``learner`` and record its effective settings."""
        run_id = uuid.uuid4().hex
        log = RunLog(spark, folder)
        model = learner.in_memory
        default_name = f"{settings.run_prefix}:{datetime.now():{START_TIME_FORMAT}}"
        record = {
            "run_id": run_id,
            "run_name": settings.run_name or default_name,
            "settings": asdict(settings) | asdict(settings.optimizer(learner)),
            "requested": {
                name: x for name, x in asdict(settings).items() if x is not None
            },
            "dataset": asdict(dataset),
            "split": asdict(split),
            "model": model.save(spark, f"{folder}/start-{run_id}"),
            "state": log.save_state("start", learner.arrays, learner.overflow),
            "tokenizer": settings.base_model
            or settings.vocabulary
            or DEFAULT_VOCABULARY,
            "vocabulary_size": model.reader.n_ids,
            "optimizer": "AdamW",
            "optimizer_constants": {
                "betas": [adamw.BETA1, adamw.BETA2],
                "epsilon": adamw.EPSILON,
            },
            "loss": "cross_entropy",
        }
        log.write("run", record)
        return cls(spark, folder)

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, settings: TrainingSettings
    ) -> Self | None:
        """Load the existing run in ``folder``, if any. Its settings must match ``settings``."""
        if not RunLog(spark, folder).has("run"):
            return None
        run = cls(spark, folder)
        if run.settings != settings:
            raise ValueError(
                f"{folder} holds a run with other settings: {run.settings}"
            )
        return run

    @property
    def model(self) -> LogitModel:
        return self.learner.model

    @property
    def stopped_early(self) -> bool:
        return self.progress.stale_epochs >= self.settings.patience

    @property
    def is_fitted(self) -> bool:
        return self.stopped_early or self.progress.step + 1 >= self.settings.num_epochs

    @property
    def n_train(self) -> int:
        return compute_split_sizes(self.dataset.n_rows, self.settings.train_share)[0]

    @property
    def model_uri(self) -> str | None:
        """The URI of the run's model, or None if it is not registered yet."""
        return (
            self.log.read("registered")["model_uri"]
            if self.log.has("registered")
            else None
        )

    def examples(self) -> DataFrame:
        """Return the run's valid rows with their ``split`` column."""
        return self.split.apply(self.dataset.usable(self.spark))

    def shards(self) -> Shards:
        return shard_examples(
            self.examples(), self.dataset.n_rows, self.learner, self.settings
        )

    def fit(self, shards: Shards, epoch_budget: int | None = None) -> None:
        """Train to completion or for ``epoch_budget`` more epochs, checkpointing after each."""
        self._share(self.progress.metrics)
        for _ in range(
            self.settings.num_epochs if epoch_budget is None else epoch_budget
        ):
            if self.is_fitted:
                break
            epoch = self.progress.step + 1
            self.learner = fit_epoch(shards, self.learner, self.settings, epoch)
            self.progress = self.progress.after(evaluate_epoch(shards, self.learner))
            self.log.save_epoch(
                self.progress, self.learner.arrays, self.learner.overflow
            )
            self._share(self.progress.metrics)
            logger.info("%s, epoch %d: %s", self.run_name, epoch, self.progress.metrics)
        if self.is_fitted:
            reason = NO_IMPROVEMENT if self.stopped_early else None
            self.log.write(
                "outcome", {"step": self.progress.step, "termination_reason": reason}
            )

    def test(self, shards: Shards) -> float:
        """Log the last epoch's per-class report and metrics on the test split; return accuracy."""
        evaluated_df = evaluate_shards(shards.where("split = 'test'"), self.learner)
        confusion_df = confusion_counts(evaluated_df, [])
        report = [
            row.asDict() for row in classification_report(confusion_df, []).collect()
        ]
        accuracy = next(row["f1_score"] for row in report if row["entry"] == "accuracy")
        metrics = {f"test_{metric}": accuracy for metric in MICRO_METRIC_NAMES}
        self.log.write("report", report)
        self.log.write("test", {"step": self.progress.step, "metrics": metrics})
        self._share(metrics, after=len(self.progress.metrics))
        return accuracy

    @cached_property
    def _shared_tables(self) -> RunTables:
        """Log this run to the shared tracking tables and return them."""
        settings = self.settings
        tables = RunTables(self.spark, settings.runs_table, settings.metrics_table)
        if not self.log.has("tracked"):
            self.log.write("tracked", tables.reserve(settings.num_epochs))
        tables.log_run(
            self.log.read("tracked"),
            run_name=self.run_name,
            base_model=settings.base_model or FROM_SCRATCH_MODEL,
            batch_size=settings.batch_size,
            num_epochs=settings.num_epochs,
            early_stopping_patience=settings.patience,
            learning_rate=settings.optimizer(self.learner).learning_rate,
        )
        return tables

    def _share(self, metrics: dict[str, float], after: int = 0) -> None:
        if self.settings.runs_table:
            tables = self._shared_tables
            tables.log_metrics(
                self.log.read("tracked"), self.progress.step, metrics, after
            )

    def register(self, registry: ModelRegistry) -> None:
        metadata = {
            "run_folder": self.log.folder,
            "class_names": self.dataset.class_names,
        }
        uri = registry.register(
            self.settings.model_name, self.model, self.run_id, **metadata
        )
        self.log.write("registered", {"model_uri": uri})
        logger.info("%s is registered as %s", self.run_name, uri)

    def carry_on(
        self, registry: ModelRegistry, epoch_budget: int | None = None
    ) -> Self:
        """Resume the run with any remaining fitting, testing and registration."""
        if self.model_uri is None:
            with self.shards() as shards:
                self.fit(shards, epoch_budget)
                if self.is_fitted:
                    self.test(shards)
                    self.register(registry)
        return self


def split_dataset(
    spark: SparkSession, settings: TrainingSettings, folder: str
) -> tuple[Dataset, SplitSpec]:
    """Validate and split the table in a unique subfolder, isolated from interrupted attempts."""
    return validate_dataset(spark, settings, make_unique_path(folder, "data"))


def create_run(
    settings: TrainingSettings,
    registry: ModelRegistry,
    folder: str,
    dataset: Dataset,
    split: SplitSpec,
) -> TrainingRun:
    """Create a run on a dataset that has already been validated and split."""
    train_df = split.apply(dataset.usable(registry.spark)).where("split = 'train'")
    learner = initialize_learner(settings, registry, dataset.num_classes, train_df)
    return TrainingRun.create(registry.spark, folder, settings, dataset, split, learner)


def start_run(
    spark: SparkSession,
    settings: TrainingSettings,
    registry: ModelRegistry,
    folder: str,
) -> TrainingRun:
    return create_run(
        settings, registry, folder, *split_dataset(spark, settings, folder)
    )


def run_training(
    spark: SparkSession,
    settings: TrainingSettings,
    registry: ModelRegistry,
    folder: str,
    epoch_budget: int | None = None,
) -> TrainingRun:
    """Train, test and register. An interrupted run in ``folder`` resumes from its last checkpoint.

    ``epoch_budget`` limits the epochs of this call, for runs that must fit a time slot.
    """
    run = TrainingRun.find(spark, folder, settings) or start_run(
        spark, settings, registry, folder
    )
    return run.carry_on(registry, epoch_budget)
