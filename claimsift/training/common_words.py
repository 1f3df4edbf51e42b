"""The in-memory part of the bag-of-words regression: the bias and the common-word weights."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.arrays import (
    gather_sum,
    flatten_lists,
    list_lengths,
    lists_from_matrix,
    log_softmax,
    cross_entropy_gradient,
)
from claimsift.functions.words import lookup_word_ids
from claimsift.models.words import create_weights_df
from claimsift.training import lbfgs
from claimsift.training.rare_words import empty_rare_logits
from claimsift.training.shards import Shards

_INPUT_COLUMNS = ("ids", "rare_logits", "position")


def _logits(params: np.ndarray, ids: pa.Array, rare_logits: pa.Array) -> np.ndarray:
    row_indices, word_ids = flatten_lists(ids)
    logits = gather_sum(params[1:], word_ids, row_indices, len(ids)) + params[0]
    has_rare = list_lengths(rare_logits) > 0
    logits[has_rare] += rare_logits.flatten().to_numpy().reshape(-1, params.shape[1])
    return logits


class CommonWords:
    """Holds the parameter matrix ``point``: a column per class, a bias row, then a row per word."""

    def __init__(self, vocabulary: pa.Table, class_counts: Sequence[int], decay: float):
        self.words = vocabulary["word"].combine_chunks()
        self.n_rows, self.decay = sum(class_counts), decay
        self.word_shares = vocabulary["count"].to_numpy() / self.n_rows
        self.class_shares = np.array(class_counts) / self.n_rows
        self.point = np.zeros((1 + len(self.words), len(class_counts)))
        self.point[0] = np.log(self.class_shares)

    @property
    def bias(self) -> list[float]:
        return self.point[0].tolist()

    def table(self, spark: SparkSession) -> DataFrame:
        return create_weights_df(spark, self.words, self.point[1:])

    def encode(self, df: DataFrame, max_words: int) -> DataFrame:
        """Replace each row's ``words`` with the ``ids`` of its common words."""
        vocab_bc = df.sparkSession.sparkContext.broadcast(self.words)
        ids_udf = F.arrow_udf(
            lambda words: lookup_word_ids(words, vocab_bc.value, max_words, False),
            "array<int>",
        )
        encoded = df.withColumns(
            {"ids": ids_udf("words"), "rare_logits": empty_rare_logits()}
        )
        return encoded.drop("words")

    def fit(self, shards: Shards, tolerance: float) -> float:
        """Minimize the objective with ``rare_logits`` held fixed and return its final value."""
        objective = partial(self._evaluate, shards.select(*_INPUT_COLUMNS))
        self.point, loss = lbfgs.minimize(
            objective, self.point, self._precondition, tolerance
        )
        return loss

    def errors(self, df: DataFrame) -> DataFrame:
        """Compute each example's ``error``, the gradient of its loss with respect to its logits."""
        params_bc = df.sparkSession.sparkContext.broadcast(self.point)

        @F.arrow_udf("array<double>")
        def compute_error(
            ids: pa.Array, rare_logits: pa.Array, class_indices: pa.Array
        ) -> pa.Array:
            logits = _logits(params_bc.value, ids, rare_logits)
            return lists_from_matrix(
                cross_entropy_gradient(logits, class_indices.to_numpy())
            )

        return df.select("example_id", compute_error(*_INPUT_COLUMNS).alias("error"))

    def _evaluate(self, shards: Shards, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the objective and its gradient in one pass over the shards."""
        params_bc = shards.rows.sparkSession.sparkContext.broadcast(
            np.asfortranarray(params)
        )

        def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> dict:
            loss = 0.0
            gradient = np.zeros(params_bc.value.shape)
            for ids, rare_logits, class_indices in (batch.columns for batch in batches):
                logits = _logits(params_bc.value, ids, rare_logits)
                targets = class_indices.to_numpy()
                loss -= log_softmax(logits)[np.arange(len(targets)), targets].sum()
                error = cross_entropy_gradient(logits, targets)
                gradient[0] += error.sum(axis=0)
                gradient[1:] += gather_sum(
                    error, *flatten_lists(ids), len(gradient) - 1
                )
            return {"gradient": gradient, "loss": loss}

        sums = shards.sum(aggregate_shard, {"gradient": params.shape, "loss": ()})
        params_bc.destroy()
        gradient = sums["gradient"] / self.n_rows
        gradient[1:] += self.decay * params[1:]
        penalty = self.decay / 2 * np.square(params[1:]).sum()
        return float(sums["loss"] / self.n_rows + penalty), gradient

    def _precondition(self, gradient: np.ndarray) -> np.ndarray:
        """Apply the inverse Hessian at the initial parameters, assuming independent words."""
        word_freqs = self.word_shares
        class_priors = self.class_shares
        curvature = (
            np.outer(word_freqs * (1 - word_freqs), class_priors * (1 - class_priors))
            + self.decay
        )
        weights = (gradient[1:] - np.outer(word_freqs, gradient[0])) / curvature
        return np.vstack([gradient[0] / class_priors - word_freqs @ weights, weights])
