"""Score text with an externally fine-tuned transformer encoder stored as rows of tensors.

Only the forward pass is implemented. It is intended for small encoders on CPUs; run larger models
in a dedicated runtime through ``CallerModel``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from claimsift.functions.arrays import log_softmax
from claimsift.functions.tokens import TokenEncoder
from claimsift.models.linear import Weights
from claimsift.models.sequence import make_logits_udf
from claimsift.operators.model_api import LogitModel

MAX_BROADCAST_WEIGHTS = 150_000_000


def collect_tensors(df: DataFrame, max_weights: int = MAX_BROADCAST_WEIGHTS) -> Weights:
    """Collect ``weights`` rows into one matrix per ``tensor``, ordered by ``row_idx``.

    Raises ``ValueError`` if the total number of weights exceeds ``max_weights``.
    """
    if (
        n_weights := df.selectExpr("zeroifnull(sum(size(weights)))").first()[0]
    ) > max_weights:
        raise ValueError(f"an encoder of {n_weights} weights is too large to broadcast")
    table = df.select("tensor", "row_idx", "weights").toArrow().sort_by("row_idx")
    tensors = {}
    for name in table["tensor"].unique().to_pylist():
        vectors = table.filter(pc.field("tensor") == name)["weights"].combine_chunks()
        tensors[name] = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return tensors


def _gelu(values: np.ndarray) -> np.ndarray:
    erf = np.fromiter(
        map(math.erf, (values / math.sqrt(2)).ravel().tolist()), float, values.size
    )
    return values * (1 + erf.reshape(values.shape)) / 2


@dataclass(frozen=True)
class EncoderNetwork:
    """A double-precision post-norm encoder with a classification head on the first token."""

    num_layers: int
    num_heads: int
    num_classes: int
    norm_eps: float

    def logits(self, tensors: Weights, ids: list[int]) -> np.ndarray:
        """Compute logits for a single text, so results never depend on padding or other rows."""

        def linear(name: str, x: np.ndarray) -> np.ndarray:
            return x @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]

        def layer_norm(name: str, x: np.ndarray) -> np.ndarray:
            centered = x - x.mean(axis=1, keepdims=True)
            std = np.sqrt(
                (centered * centered).mean(axis=1, keepdims=True) + self.norm_eps
            )
            return centered / std * tensors[f"{name}.weight"] + tensors[f"{name}.bias"]

        def project_heads(name: str, x: np.ndarray) -> np.ndarray:
            return linear(name, x).reshape(len(x), self.num_heads, -1).swapaxes(0, 1)

        embeddings = (
            tensors["embed.token"][ids].astype(float)
            + tensors["embed.position"][: len(ids)]
        )
        x = layer_norm("embed.norm", embeddings)
        for layer_idx in range(self.num_layers):
            layer = f"layer{layer_idx}"
            keys = project_heads(f"{layer}.key", x)
            values = project_heads(f"{layer}.value", x)
            if layer_idx == self.num_layers - 1:
                x = x[:1]
            scores = (
                project_heads(f"{layer}.query", x) @ keys.mT / math.sqrt(keys.shape[2])
            )
            attn_output = (
                (np.exp(log_softmax(scores)) @ values).swapaxes(0, 1).reshape(x.shape)
            )
            x = layer_norm(f"{layer}.norm1", x + linear(f"{layer}.mix", attn_output))
            x = layer_norm(
                f"{layer}.norm2",
                x + linear(f"{layer}.down", _gelu(linear(f"{layer}.up", x))),
            )
        return linear("head.out", np.tanh(linear("head.dense", x[:1])))[0]


@dataclass(frozen=True)
class EncoderModel(LogitModel):
    reader: TokenEncoder
    network: EncoderNetwork
    tensors: Weights

    @property
    def num_classes(self) -> int:
        return self.network.num_classes

    def with_logits(
        self, df: DataFrame, text: Column, output_col: str = "logits"
    ) -> DataFrame:
        network = self.network
        vocabulary = self.reader.vocabulary
        start_id = vocabulary.start_id
        end_id = vocabulary.end_id

        def forward(tensors: Weights, sequences: pa.ListArray) -> np.ndarray:
            logits = [
                network.logits(tensors, [start_id, *ids.as_py(), end_id])
                for ids in sequences
            ]
            return np.reshape(logits, (len(sequences), network.num_classes))

        udf = make_logits_udf(df.sparkSession, self.reader, forward, self.tensors)
        return df.withColumn(output_col, udf(text))
