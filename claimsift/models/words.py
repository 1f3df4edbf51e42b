"""Linear bag-of-words models, with weights stored in a DataFrame with one row per word."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.sizing import collect_if_small
from claimsift.functions.arrays import lists_from_matrix
from claimsift.functions.columns import unique_column_name
from claimsift.functions.words import WordEncoder, first_words
from claimsift.models.linear import LinearNetwork
from claimsift.models.sequence import SequenceModel
from claimsift.operators.joins import salted_join
from claimsift.operators.labeled import class_index
from claimsift.operators.model_api import LogitModel

MAX_BROADCAST_WEIGHTS = 4_000_000
WEIGHTS_SCHEMA = "word string, weights array<double>"


def vector_sum(vector_col: str, size: int) -> Column:
    """Return an aggregate expression that sums fixed-size arrays element-wise."""
    return F.array(*(F.sum(F.col(vector_col)[i]) for i in range(size)))


def create_weights_df(
    spark: SparkSession, words: pa.Array, matrix: np.ndarray
) -> DataFrame:
    table = pa.table({"word": words, "weights": lists_from_matrix(matrix)})
    return spark.createDataFrame(table, WEIGHTS_SCHEMA)


@dataclass(frozen=True)
class WordModel(LogitModel):
    """A linear classifier over the first ``max_words`` words of a text.

    Logits are the bias plus the weights of each in-vocabulary word. With ``distinct``, repeated
    words count once. ``classes`` optionally maps logit indices to class labels. Models with up to
    ``max_broadcast_weights`` weights are broadcast to avoid a shuffle; larger ones use a join.
    """

    weights: DataFrame
    bias: Sequence[float]
    max_words: int
    distinct: bool = False
    classes: Sequence[int] | None = None
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS

    @property
    def num_classes(self) -> int:
        return len(self.bias)

    @cached_property
    def in_memory(self) -> SequenceModel | None:
        """The equivalent in-memory model, or None if it is too large to broadcast."""
        vocab_df = self.weights.where("word != ''").select("word", "weights")
        table = collect_if_small(
            vocab_df, self.max_broadcast_weights // self.num_classes
        )
        if table is None:
            return None
        words, vectors = (
            column.combine_chunks() for column in table.sort_by("word").columns
        )
        matrix = vectors.flatten().to_numpy().reshape(len(words), self.num_classes)
        return SequenceModel(
            WordEncoder(words, self.max_words, self.distinct),
            LinearNetwork(self.num_classes),
            {"table": matrix, "bias": np.array(self.bias, np.float64)},
        )

    @classmethod
    def from_memory(
        cls,
        spark: SparkSession,
        model: SequenceModel,
        extra_weights_df: DataFrame | None = None,
    ) -> "WordModel":
        encoder = model.reader
        weights_df = create_weights_df(spark, encoder.words, model.weights["table"])
        if extra_weights_df is not None:
            weights_df = weights_df.unionByName(
                extra_weights_df.select(*weights_df.columns)
            )
        return cls(
            weights_df,
            model.weights["bias"].tolist(),
            encoder.max_words,
            encoder.distinct,
        )

    def label_of(self, position: Column) -> Column:
        return (
            position
            if self.classes is None
            else F.get(F.lit(list(self.classes)), position)
        )

    def position_of(self, label: Column) -> Column:
        return label if self.classes is None else class_index(label, self.classes)

    def with_logits(
        self, df: DataFrame, text: Column, output_col: str = "logits"
    ) -> DataFrame:
        if self.in_memory is not None:
            return self.in_memory.with_logits(df, text, output_col)
        if df.isStreaming:
            raise ValueError(
                "a word model this large can score a stream only in foreachBatch"
            )
        return self._with_joined_logits(df, text, output_col)

    def _with_joined_logits(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Score each distinct text once, salting the word and text joins to handle skew."""
        hash_col = unique_column_name(df, "_digest")
        sums_col = unique_column_name(df, "_sums")
        hashed_df = df.withColumn(hash_col, F.sha2(text, 256))
        word = F.explode(
            first_words(F.col("text"), self.max_words, self.distinct)
        ).alias("word")
        words_df = (
            hashed_df.select(hash_col, text.alias("text"))
            .distinct()
            .select(hash_col, word)
        )
        sums_df = (
            salted_join(words_df, self.weights, ["word"], "inner")
            .groupBy(hash_col)
            .agg(vector_sum("weights", self.num_classes).alias(sums_col))
        )
        logits = [
            F.zeroifnull(F.col(sums_col)[i]) + bias for i, bias in enumerate(self.bias)
        ]
        return (
            salted_join(hashed_df, sums_df, [hash_col], "left")
            .withColumn(output_col, F.when(text.isNotNull(), F.array(*logits)))
            .drop(hash_col, sums_col)
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the weights and return the metadata required by ``load``."""
        self.weights.select("word", "weights").write.parquet(f"{folder}/weights")
        return {
            name: getattr(self, name)
            for name in ("bias", "max_words", "distinct", "classes")
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "WordModel":
        return cls(
            spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights"), **metadata
        )
