"""Selection of a bounded in-memory vocabulary from a table with any number of distinct words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.functions.words import WordEncoder, first_words
from claimsift.models.linear import LinearNetwork
from claimsift.models.sequence import SequenceModel
from claimsift.models.words import WordModel
from claimsift.training.learner import Learner


def get_frequent_words(df: DataFrame, limit: int) -> tuple[pa.Table, bool]:
    """Return up to ``limit`` of the most frequent ``words``, and whether all words are included.

    Words are selected in whole log2 frequency buckets, sized by a histogram of at most 64 rows
    before any words are collected. The result has ``word`` and ``count``, sorted by word.
    """
    counts_df = (
        df.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .withColumn("band", F.length(F.bin("count")))
        .persist()
    )
    try:
        histogram = sorted(
            counts_df.groupBy("band").agg(F.count("*")).collect(), reverse=True
        )
        cumulative_counts = np.cumsum([n_words for _, n_words in histogram])
        selected_buckets = [
            bucket
            for (bucket, _), total in zip(histogram, cumulative_counts)
            if total <= limit
        ]
        selected_df = counts_df.where(F.col("band").isin(selected_buckets)).select(
            "word", "count"
        )
        return selected_df.toArrow().sort_by("word"), len(selected_buckets) == len(
            histogram
        )
    finally:
        counts_df.unpersist()


def build_word_learner(base_model: WordModel, train_df: DataFrame) -> Learner:
    """Build a learner from ``base_model``, with zero weights for unseen words in ``text``.

    The most frequent words stay in memory, up to the broadcast limit. The rest overflow to a table.
    """
    spark = train_df.sparkSession
    num_classes = base_model.num_classes
    base_weights_df = base_model.weights.where("word != ''").select("word", "weights")
    train_words_df = train_df.select(
        first_words(F.col("text"), base_model.max_words, distinct=True).alias("words")
    )
    all_words_df = train_words_df.union(base_weights_df.select(F.array("word")))
    vocabulary, is_complete = get_frequent_words(
        all_words_df, base_model.max_broadcast_weights // num_classes
    )
    words = vocabulary["word"].combine_chunks()
    common_words_df = F.broadcast(spark.createDataFrame(vocabulary.select(["word"])))
    common_weights = base_weights_df.join(
        common_words_df, "word", "left_semi"
    ).toArrow()
    matrix = np.zeros((len(words), num_classes))
    vectors = (
        common_weights["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_classes)
    )
    matrix[pc.index_in(common_weights["word"], words).to_numpy()] = vectors
    model = SequenceModel(
        WordEncoder(words, base_model.max_words, base_model.distinct),
        LinearNetwork(num_classes),
        {"table": matrix, "bias": np.array(base_model.bias, np.float64)},
    )
    if is_complete:
        return Learner.starting_at(model)
    zeros = F.lit([0.0] * num_classes)
    overflow_df = (
        all_words_df.select(F.explode("words").alias("word"))
        .join(common_words_df, "word", "left_anti")
        .distinct()
        .join(base_weights_df, "word", "left")
        .withColumns(
            {"weights": F.coalesce("weights", zeros), "mean": zeros, "square": zeros}
        )
    )
    return Learner.starting_at(model, materialize(overflow_df, "overflow"))
