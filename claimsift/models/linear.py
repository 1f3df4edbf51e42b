"""Softmax regression on a bag of word or token IDs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimsift.functions.bags import BagOfWordsMatrix

Weights = dict[str, np.ndarray]


def _as_bags(sequences: pa.ListArray | BagOfWordsMatrix) -> BagOfWordsMatrix:
    return (
        sequences
        if isinstance(sequences, BagOfWordsMatrix)
        else BagOfWordsMatrix(sequences)
    )


@dataclass(frozen=True)
class LinearNetwork:
    """Computes logits as ``bias`` plus the sum of the ``table`` rows for a text's token IDs.

    With ``normalize``, the sum is divided by the square root of the token count so that text
    length alone does not inflate confidence.
    """

    num_classes: int
    normalize: bool = False

    @property
    def default_learning_rate(self) -> float:
        """Use a higher rate for normalized features, which are smaller and need larger weights."""
        return 1.0 if self.normalize else 0.1

    def zero_weights(self, vocab_size: int) -> Weights:
        return {
            "table": np.zeros((vocab_size, self.num_classes)),
            "bias": np.zeros(self.num_classes),
        }

    def logits(
        self, weights: Weights, sequences: pa.ListArray | BagOfWordsMatrix
    ) -> np.ndarray:
        bags = _as_bags(sequences)
        return (
            bags.times(weights["table"]) * self._scale(bags)[:, None] + weights["bias"]
        )

    def add_gradients(
        self,
        grads: Weights,
        sequences: pa.ListArray | BagOfWordsMatrix,
        logit_grads: np.ndarray,
    ) -> None:
        """Accumulate into ``grads`` in place, given each row's loss gradient w.r.t. its logits."""
        bags = _as_bags(sequences)
        bags.add_to(grads["table"], logit_grads * self._scale(bags)[:, None])
        grads["bias"] += logit_grads.sum(axis=0)

    def _scale(self, bags: BagOfWordsMatrix) -> np.ndarray:
        if not self.normalize:
            return np.ones(len(bags.lengths))
        return 1 / np.sqrt(np.maximum(bags.lengths, 1))
