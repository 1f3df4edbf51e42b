"""Overflow table of weights and optimizer moments for words that do not fit in memory."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.arrays import unflatten_lists
from claimsift.functions.words import WordEncoder, first_words
from claimsift.models.words import vector_sum
from claimsift.training.adamw import AdamW
from claimsift.training.rare_words import empty_rare_logits

STATE_COLUMNS = ("weights", "mean", "square")


def extract_rare_words(
    spark: SparkSession, text: Column, encoder: WordEncoder
) -> Column:
    """Tokenize ``text`` with the encoder's settings and return the out-of-vocabulary words."""
    vocabulary = spark.sparkContext.broadcast(encoder.words)

    @F.arrow_udf("array<string>")
    def filter_rare_words(word_lists: pa.Array) -> pa.Array:
        is_rare = pc.invert(pc.is_in(word_lists.flatten(), vocabulary.value))
        row_indices = pc.list_parent_indices(word_lists).filter(is_rare).to_numpy()
        return unflatten_lists(
            row_indices, word_lists.flatten().filter(is_rare), len(word_lists)
        )

    return filter_rare_words(first_words(text, encoder.max_words, encoder.distinct))


def add_rare_logits(
    df: DataFrame, overflow_df: DataFrame | None, num_classes: int
) -> DataFrame:
    """Sum each row's ``rare_words`` weights into ``rare_logits``. Rare words cause no join skew."""
    if overflow_df is None:
        return df.withColumn("rare_logits", empty_rare_logits())
    rare_logits_df = (
        df.select("example_id", F.explode("rare_words").alias("word"))
        .join(overflow_df, "word")
        .groupBy("example_id")
        .agg(vector_sum("weights", num_classes).alias("rare_logits"))
    )
    joined_df = df.join(rare_logits_df, "example_id", "left")
    return joined_df.withColumn(
        "rare_logits", F.coalesce("rare_logits", empty_rare_logits())
    )


def apply_optimizer_step(
    overflow_df: DataFrame,
    errors_df: DataFrame,
    n_rows: int,
    num_classes: int,
    optimizer: AdamW,
    step_number: int,
) -> DataFrame:
    """Return the overflow table updated from the ``rare_words`` and ``error`` of a batch."""
    error_sums_df = (
        errors_df.select(F.explode("rare_words").alias("word"), "error")
        .groupBy("word")
        .agg(vector_sum("error", num_classes).alias("error"))
    )

    def update_state(weight: Column, index: Column) -> Column:
        gradient = F.zeroifnull(F.col("error")[index]) / n_rows
        state = optimizer.step(
            step_number, weight, F.col("mean")[index], F.col("square")[index], gradient
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(STATE_COLUMNS, state))
        )

    updated_df = overflow_df.join(error_sums_df, "word", "left").withColumn(
        "moved", F.transform("weights", update_state)
    )
    return updated_df.select("word", *(f"moved.{name}" for name in STATE_COLUMNS))
