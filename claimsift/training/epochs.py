"""Distributed training and evaluation of a single epoch.

Each epoch assigns training rows to a fixed number of batches by a seeded hash of their keys. For
each batch, tasks sum the gradients of their rows and the optimizer takes one step. The model
therefore depends on the data and settings, but not on the cluster or the number of shards.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import materialize
from claimsift.operators.batching import DEFAULT_BATCH_SIZE, assign_batches
from claimsift.operators.metrics import (
    unpivot_metrics,
    aggregate_batch_weighted_metrics,
)
from claimsift.operators.softmax import evaluate_logits
from claimsift.operators.splitting import DEFAULT_SEED, draw
from claimsift.training.adamw import AdamW
from claimsift.training.learner import Learner, compute_partial_metrics, sum_gradients
from claimsift.training.shards import Shards, compute_shard_count


@dataclass(frozen=True, kw_only=True)
class StepSettings:
    """Optimizer settings and the parallelism of gradient aggregation.

    ``batch_size`` is the size of the mini-batches whose mean losses are averaged into the reported
    loss. If unset, ``learning_rate`` is the model's default and ``n_shards`` depends on table size.
    """

    steps_per_epoch: int = 4
    learning_rate: float | None = None
    weight_decay: float = 0.01
    batch_size: int = DEFAULT_BATCH_SIZE
    n_shards: int | None = None
    seed: int = DEFAULT_SEED

    def optimizer(self, learner: Learner) -> AdamW:
        learning_rate = (
            self.learning_rate or learner.in_memory.network.default_learning_rate
        )
        return AdamW(learning_rate, self.weight_decay)


@dataclass(frozen=True)
class SplitView:
    """Column expressions that give each row's split and mini-batch size for one learner."""

    split: Column = field(default_factory=lambda: F.col("split"))
    batch_rows: Column = field(default_factory=lambda: F.col("batch_rows"))


def shard_examples(
    examples: DataFrame, n_rows: int, learner: Learner, settings: StepSettings
) -> Shards:
    """Shuffle already split examples into shards and encode their text for the learner."""
    n_shards = settings.n_shards or compute_shard_count(examples.sparkSession, n_rows)
    batched = assign_batches(
        examples, 1, settings.batch_size, settings.seed, partitions=n_shards
    )
    return Shards(
        learner.encode(batched).drop("epoch", "row_pos", "batch_idx"), n_shards
    )


def shard_for_splits(
    examples: DataFrame,
    splits: Mapping[int, Column],
    n_rows: int,
    learner: Learner,
    settings: StepSettings,
) -> tuple[Shards, dict[int, SplitView]]:
    """Build shards with one view per split assignment, shuffling and encoding the text only once.

    Only keys are sorted into each split's batches, and only keys in partial batches are joined back.
    """
    n_shards = settings.n_shards or compute_shard_count(examples.sparkSession, n_rows)
    split_cols = (split.alias(f"split_{n}") for n, split in splits.items())
    keys = materialize(examples.select("example_id", *split_cols), "splits")
    batch_size = settings.batch_size

    def get_partial_batches(n: int) -> DataFrame:
        view_keys = keys.select("example_id", F.col(f"split_{n}").alias("split"))
        batched = assign_batches(
            view_keys, 1, batch_size, settings.seed, partitions=n_shards
        )
        return batched.where(F.col("batch_rows") < batch_size).withColumn(
            "view", F.lit(n)
        )

    size_exprs = (
        F.expr(f"max(if(view = {n}, batch_rows, null)) as short_{n}") for n in splits
    )
    partial_sizes = (
        reduce(DataFrame.union, map(get_partial_batches, splits))
        .groupBy("example_id")
        .agg(*size_exprs)
    )
    joined = examples.join(
        broadcast_if_small(materialize(partial_sizes, "batches")), "example_id", "left"
    )
    views = {
        n: SplitView(split, F.coalesce(f"short_{n}", F.lit(batch_size)).cast("int"))
        for n, split in splits.items()
    }
    return (
        Shards(learner.encode(joined.repartition(n_shards, "example_id")), n_shards),
        views,
    )


def fit_epoch_jointly(
    shards: Shards,
    learners: Mapping[int, Learner],
    views: Mapping[int, SplitView],
    settings: StepSettings,
    epoch: int,
) -> Mapping[int, Learner]:
    """Train all learners for one epoch, with one job per step, and return the updated learners."""
    n_steps = settings.steps_per_epoch
    assigned_step = draw(settings.seed, F.lit(f"epoch {epoch}"), "example_id") % n_steps
    is_train = {n: views[n].split == "train" for n in learners}
    for step in range(n_steps):
        batch, global_step = (
            shards.where(assigned_step == step),
            epoch * n_steps + step + 1,
        )
        sums = sum_gradients(batch, learners, is_train)
        learners = {
            n: learner.after_step(
                batch.where(is_train[n]),
                sums[n],
                settings.optimizer(learner),
                global_step,
            )
            for n, learner in learners.items()
        }
    return learners


def fit_epoch(
    shards: Shards, learner: Learner, settings: StepSettings, epoch: int
) -> Learner:
    """Train for one epoch and return the updated learner."""
    return fit_epoch_jointly(shards, {0: learner}, {0: SplitView()}, settings, epoch)[0]


def evaluate_shards(shards: Shards, learner: Learner) -> DataFrame:
    """Compute each row's ``prediction``, ``score``, ``loss`` and ``correct`` with fixed weights."""
    return evaluate_logits(learner.with_logits(shards.rows)).drop("logits")


def evaluate_epoch_jointly(
    shards: Shards, learners: Mapping[int, Learner], views: Mapping[int, SplitView]
) -> dict[int, dict[str, float]]:
    """Compute each learner's train and val metrics in one pass, keyed by metric name."""
    split_ids = {
        n: F.when(view.split == "train", 0).when(view.split == "val", 1).otherwise(-1)
        for n, view in views.items()
    }
    partials = compute_partial_metrics(
        shards, learners, split_ids, {n: view.batch_rows for n, view in views.items()}
    )
    totals = aggregate_batch_weighted_metrics(
        partials, ["learner", "part"], counted_in="n_rows"
    )
    split_metrics = totals.withColumn("split", F.lit(["train", "val"])[F.col("part")])
    rows = unpivot_metrics(split_metrics, ["learner"]).collect()
    return {
        n: {key: value for learner_id, key, value in rows if learner_id == n}
        for n in learners
    }


def evaluate_epoch(shards: Shards, learner: Learner) -> dict[str, float]:
    """Compute a learner's train and val metrics in one pass, keyed by metric name."""
    return evaluate_epoch_jointly(shards, {0: learner}, {0: SplitView()})[0]
