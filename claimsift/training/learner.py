"""Training state and distributed optimizer steps for linear models.

Learners that read the same encoded rows share each scan, and each selects its own subset of rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.functions.arrays import (
    list_lengths,
    lists_from_matrix,
    log_softmax,
    cross_entropy_gradient,
    unpack_ids,
)
from claimsift.functions.bags import BagOfWordsMatrix
from claimsift.models.linear import LinearNetwork, Weights
from claimsift.models.sequence import SequenceModel
from claimsift.models.words import WordModel
from claimsift.operators.model_api import LogitModel
from claimsift.training import overflow
from claimsift.training.adamw import AdamW
from claimsift.training.shards import Shards

_MOMENTS = ("mean", "square")
_PARTIAL_METRICS_SCHEMA = (
    "learner long, part long, batch_rows long, n_rows long, loss double, correct long"
)
# Rows per matrix product, and the maximum rows per occurrence for an id to get a dense column.
_BLOCK_ROWS, _MAX_DENSE_WITHIN = 2_000, 20


def _logits(
    network: LinearNetwork,
    weights: Weights,
    ids: pa.Array | BagOfWordsMatrix,
    rare_logits: pa.Array,
) -> np.ndarray:
    logits = network.logits(weights, ids)
    logits[list_lengths(rare_logits) > 0] += (
        rare_logits.flatten().to_numpy().reshape(-1, logits.shape[1])
    )
    return logits


@dataclass(frozen=True)
class Learner:
    """In-memory weights, their optimizer ``moments``, and an overflow table for remaining weights.

    Where a word's weights are stored affects a step's query plan, but not its result.
    """

    in_memory: SequenceModel
    moments: Weights
    overflow: DataFrame | None = None
    _broadcasts: list[Broadcast] = field(default_factory=list, init=False, repr=False)

    @classmethod
    def starting_at(
        cls, model: SequenceModel, overflow_df: DataFrame | None = None
    ) -> Self:
        named_weights = model.weights.items()
        moments = {
            f"{name}_{moment}": np.zeros(w.shape)
            for name, w in named_weights
            for moment in _MOMENTS
        }
        return cls(model, moments, overflow_df)

    @property
    def arrays(self) -> Weights:
        return self.in_memory.weights | self.moments

    def restored(self, arrays: Weights, overflow_df: DataFrame | None) -> Self:
        weights = {name: arrays[name] for name in self.in_memory.weights}
        moments = {name: arrays[name] for name in self.moments}
        return Learner(self.in_memory.with_weights(weights), moments, overflow_df)

    @property
    def model(self) -> LogitModel:
        """The current model, including any overflow weights."""
        if self.overflow is None:
            return self.in_memory
        return WordModel.from_memory(
            self.overflow.sparkSession, self.in_memory, self.overflow
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``ids``, plus ``rare_words`` if there is an overflow table."""
        spark = df.sparkSession
        text = F.col("text")
        model = self.in_memory
        encoded_cols = {"ids": model.ids(spark, text)}
        if self.overflow is not None:
            encoded_cols["rare_words"] = overflow.extract_rare_words(
                spark, text, model.reader
            )
        return df.withColumns(encoded_cols).drop("text")

    def with_logits(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``logits``. Evaluate the result before the next step destroys the broadcast."""
        network = self.in_memory.network
        weights = self._shared_weights(encoded_df.sparkSession)

        @F.arrow_udf("array<double>")
        def compute_logits(ids: pa.Array, rare_logits: pa.Array) -> pa.Array:
            return lists_from_matrix(
                _logits(network, weights.value, unpack_ids(ids), rare_logits)
            )

        df = overflow.add_rare_logits(encoded_df, self.overflow, network.num_classes)
        return df.withColumn("logits", compute_logits("ids", "rare_logits")).drop(
            "ids", "rare_logits"
        )

    def after_step(
        self, batch: Shards, gradient_sums: Weights, optimizer: AdamW, step_number: int
    ) -> Self:
        """Apply an optimizer step using the batch mean of ``sum_gradients``; skip empty batches."""
        if not (n_rows := int(gradient_sums["n_rows"])):
            return self
        arrays, overflow_df = self.arrays, self.overflow
        for name in self.in_memory.weights:
            state_keys = [name, *(f"{name}_{moment}" for moment in _MOMENTS)]
            new_state = optimizer.step(
                step_number, *map(arrays.get, state_keys), gradient_sums[name] / n_rows
            )
            arrays.update(zip(state_keys, new_state))
        if overflow_df is not None:
            errors_df = self._errors(batch.rows)
            num_classes = self.in_memory.num_classes
            overflow_df = overflow.apply_optimizer_step(
                overflow_df, errors_df, n_rows, num_classes, optimizer, step_number
            )
            overflow_df = materialize(overflow_df, "overflow")
        self._broadcasts.pop().destroy()
        return self.restored(arrays, overflow_df)

    def _shared_weights(self, spark: SparkSession) -> Broadcast:
        if not self._broadcasts:
            self._broadcasts.append(
                spark.sparkContext.broadcast(self.in_memory.weights)
            )
        return self._broadcasts[0]

    def _errors(self, encoded_df: DataFrame) -> DataFrame:
        num_classes = self.in_memory.num_classes

        @F.arrow_udf("array<double>")
        def compute_error(logits: pa.Array, targets: pa.Array) -> pa.Array:
            matrix = logits.flatten().to_numpy().reshape(-1, num_classes)
            return lists_from_matrix(cross_entropy_gradient(matrix, targets.to_numpy()))

        return self.with_logits(encoded_df).withColumn(
            "error", compute_error("logits", "target_class")
        )


def _select_task_inputs(
    shards: Shards, learners: Mapping[int, Learner], **extra_cols: Column
) -> Shards:
    """Select the columns that tasks need: encoded inputs, target class and ``extra_cols``."""
    first, *others = learners.values()
    if others and any(learner.overflow is not None for learner in learners.values()):
        raise ValueError("a learner with words in a table cannot share its rows")
    df = overflow.add_rare_logits(
        shards.rows, first.overflow, first.in_memory.num_classes
    )
    inputs_df = df.withColumns(extra_cols).select(
        "ids", "rare_logits", "target_class", *extra_cols
    )
    return Shards(inputs_df.coalesce(shards.count), shards.count)


def _broadcast_weights(
    spark: SparkSession, learners: Mapping[int, Learner]
) -> tuple[LinearNetwork, list[Broadcast]]:
    (network,) = {learner.in_memory.network for learner in learners.values()}
    return network, [learner._shared_weights(spark) for learner in learners.values()]


def _concat_weights(broadcasts: Sequence[Broadcast]) -> Weights:
    """Concatenate the learners' weights into one model that outputs their logits in order."""
    return {
        name: np.hstack([bc.value[name] for bc in broadcasts])
        for name in broadcasts[0].value
    }


def _iter_logit_blocks(
    batches: Iterator[pa.RecordBatch], network: LinearNetwork, weights: Weights
) -> Iterator[tuple[pa.RecordBatch, BagOfWordsMatrix, np.ndarray]]:
    """Yield each row block with its bag-of-words matrix and logits per (row, learner) pair."""
    dense_within = min(len(weights["bias"]), _MAX_DENSE_WITHIN)
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            bow_matrix = BagOfWordsMatrix(unpack_ids(block["ids"]), dense_within)
            logits = _logits(network, weights, bow_matrix, block["rare_logits"])
            yield block, bow_matrix, logits.reshape(-1, network.num_classes)


def _flatten_learner_columns(block: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Flatten per-learner columns into an array with one value per (row, learner) pair."""
    return np.stack(
        [block[name].to_numpy(zero_copy_only=False) for name in names], axis=1
    ).ravel()


def _gather_logits_and_targets(
    block: pa.RecordBatch, logits: np.ndarray, pair_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected pairs' logits (column-major for a faster softmax) and targets."""
    targets = block["target_class"].to_numpy().repeat(len(logits) // len(block))
    return np.asfortranarray(logits.take(pair_indices, axis=0)), targets.take(
        pair_indices
    )


def sum_gradients(
    batch: Shards, learners: Mapping[int, Learner], row_filters: Mapping[int, Column]
) -> dict[int, Weights]:
    """Sum each learner's cross-entropy gradient over the ``n_rows`` rows matching its filter."""
    network, broadcasts = _broadcast_weights(batch.rows.sparkSession, learners)
    mask_cols = {f"is_own_{n}": row_filters[n] for n in learners}
    mask_names = list(mask_cols)
    n_learners = len(learners)
    named_weights = next(iter(learners.values())).in_memory.weights.items()
    shapes = {
        name: (*w.shape[:-1], n_learners * w.shape[-1]) for name, w in named_weights
    }
    shapes["n_rows"] = (n_learners,)

    def sum_partition_gradients(batches: Iterator[pa.RecordBatch]) -> Weights:
        sums = {name: np.zeros(shape) for name, shape in shapes.items()}
        for block, bow_matrix, logits in _iter_logit_blocks(
            batches, network, _concat_weights(broadcasts)
        ):
            pair_indices = np.flatnonzero(_flatten_learner_columns(block, mask_names))
            errors = np.zeros(logits.shape)
            errors[pair_indices] = cross_entropy_gradient(
                *_gather_logits_and_targets(block, logits, pair_indices)
            )
            network.add_gradients(sums, bow_matrix, errors.reshape(len(block), -1))
            sums["n_rows"] += np.bincount(
                pair_indices % n_learners, minlength=n_learners
            )
        return sums

    inputs = _select_task_inputs(
        batch.where(reduce(or_, mask_cols.values())), learners, **mask_cols
    )
    totals = {
        name: np.hsplit(stacked, n_learners)
        for name, stacked in inputs.sum(sum_partition_gradients, shapes).items()
    }
    return {
        n: dict(zip(totals, learner_sums))
        for n, *learner_sums in zip(learners, *totals.values())
    }


def compute_partial_metrics(
    shards: Shards,
    learners: Mapping[int, Learner],
    parts: Mapping[int, Column],
    batch_rows: Mapping[int, Column],
) -> DataFrame:
    """Partially aggregate ``n_rows``, ``loss`` and ``correct`` by learner, part and ``batch_rows``.

    ``parts`` gives each row's zero-based subset index per learner, or -1 to exclude the row.
    """
    network, broadcasts = _broadcast_weights(shards.rows.sparkSession, learners)
    part_cols = {f"part_{n}": parts[n] for n in learners}
    size_cols = {f"size_{n}": batch_rows[n] for n in learners}
    learner_ids = np.array(list(learners))
    part_names = list(part_cols)
    size_names = list(size_cols)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, _, all_logits in _iter_logit_blocks(
            batches, network, _concat_weights(broadcasts)
        ):
            part = _flatten_learner_columns(block, part_names)
            size = _flatten_learner_columns(block, size_names)
            pair_indices = np.flatnonzero(part >= 0)
            logits, targets = _gather_logits_and_targets(
                block, all_logits, pair_indices
            )
            key_dims = len(learner_ids), int(part.max()) + 1, int(size.max()) + 1
            keys = np.ravel_multi_index(
                (
                    pair_indices % len(learner_ids),
                    part[pair_indices],
                    size[pair_indices],
                ),
                key_dims,
            )
            group_keys, n_rows = np.unique(keys, return_counts=True)
            group_indices = group_keys.searchsorted(keys)
            loss = np.bincount(
                group_indices,
                -log_softmax(logits)[np.arange(len(pair_indices)), targets],
            )
            correct = np.bincount(
                group_indices[logits.argmax(axis=1) == targets],
                minlength=len(group_keys),
            )
            learner_indices, *part_and_size = map(
                np.ascontiguousarray, np.unravel_index(group_keys, key_dims)
            )
            yield pa.record_batch(
                [learner_ids[learner_indices], *part_and_size, n_rows, loss, correct],
                names=["learner", "part", "batch_rows", "n_rows", "loss", "correct"],
            )

    filtered_shards = shards.where(
        reduce(or_, (part >= 0 for part in part_cols.values()))
    )
    return _select_task_inputs(
        filtered_shards, learners, **part_cols | size_cols
    ).rows.mapInArrow(evaluate_partition, _PARTIAL_METRICS_SCHEMA)
