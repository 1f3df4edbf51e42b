"""A fixed-size classifier: an encoder that maps text to ids, and a network over those ids."""

import io
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.functions.arrays import lists_from_matrix, pack_ids
from claimsift.functions.tokens import TokenEncoder, load_vocabulary
from claimsift.functions.words import WordEncoder
from claimsift.models.linear import LinearNetwork, Weights
from claimsift.operators.model_api import LogitModel


def make_logits_udf(
    spark: SparkSession,
    encoder: TokenEncoder | WordEncoder,
    forward: Callable[[Weights, pa.ListArray], np.ndarray],
    weights: Weights,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that computes logits for a text column using broadcast weights."""
    encode = encoder.distribute(spark)
    weights_bc = spark.sparkContext.broadcast(weights)

    def logits(texts: pa.Array) -> pa.Array:
        return lists_from_matrix(
            forward(weights_bc.value, encode(texts)), texts.is_null()
        )

    return F.arrow_udf(logits, "array<double>")


def save_weights(spark: SparkSession, path: str, weights: Weights) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **weights)
    files.write_bytes(spark, path, buffer.getvalue())


def load_weights(spark: SparkSession, path: str) -> Weights:
    return dict(np.load(io.BytesIO(files.read_bytes(spark, path))))


@dataclass(frozen=True)
class SequenceModel(LogitModel):
    """A classifier that can be broadcast, as its size depends on its vocabulary, not the data."""

    reader: TokenEncoder | WordEncoder
    network: LinearNetwork
    weights: Weights

    @classmethod
    def untrained(cls, encoder: TokenEncoder, num_classes: int) -> "SequenceModel":
        """Create a bag-of-tokens softmax regression model with zero-initialized weights."""
        network = LinearNetwork(num_classes, normalize=True)
        return cls(encoder, network, network.zero_weights(encoder.vocabulary.size))

    @property
    def num_classes(self) -> int:
        return self.network.num_classes

    def with_weights(self, weights: Weights) -> "SequenceModel":
        return replace(self, weights=weights)

    def ids(self, spark: SparkSession, text: Column) -> Column:
        """Encode text as packed input ids. Training computes these once for all epochs."""
        encode = self.reader.distribute(spark)
        return F.arrow_udf(lambda texts: pack_ids(encode(texts)), "binary")(text)

    def with_logits(
        self, df: DataFrame, text: Column, output_col: str = "logits"
    ) -> DataFrame:
        udf = make_logits_udf(
            df.sparkSession, self.reader, self.network.logits, self.weights
        )
        return df.withColumn(output_col, udf(text))

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the vocabulary and weights, and return the metadata required by ``load``."""
        encoder = self.reader
        if isinstance(encoder, TokenEncoder):
            files.write_bytes(
                spark, f"{folder}/tokenizer.json", encoder.vocabulary.definition
            )
            options = {"max_length": encoder.max_length}
        else:
            files.write_json(spark, f"{folder}/words.json", encoder.words.to_pylist())
            options = {"max_words": encoder.max_words, "distinct": encoder.distinct}
        save_weights(spark, f"{folder}/weights.npz", self.weights)
        return {"reader": options, "network_settings": asdict(self.network)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "SequenceModel":
        options = metadata["reader"]
        if "max_length" in options:
            encoder = TokenEncoder(
                load_vocabulary(spark, f"{folder}/tokenizer.json"), **options
            )
        else:
            words = pa.array(
                files.read_json(spark, f"{folder}/words.json"), pa.string()
            )
            encoder = WordEncoder(words, **options)
        network = LinearNetwork(**metadata["network_settings"])
        return cls(encoder, network, load_weights(spark, f"{folder}/weights.npz"))
