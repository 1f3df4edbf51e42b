"""Softmax regression over a table's full vocabulary, fitted to convergence.

The objective is the mean cross-entropy plus the L2 penalty ``decay / 2 * ||w||^2``.

Common words, up to the broadcast limit, are fitted by L-BFGS with broadcast weights, so a pass does
not shuffle the rows. This usually covers the whole vocabulary. Any remaining words keep their
weights in a table and are fitted with joins, alternating with the common words until both converge.
Rare words cause no join skew, and they interact so weakly that few iterations are needed.

Spark ML's logistic regression has the same objective, but it keeps all weights in one array, and
it rescales features internally, which worsens the conditioning as words get rarer.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.words import first_words
from claimsift.models.words import MAX_BROADCAST_WEIGHTS, WordModel
from claimsift.operators.labeled import class_counts, class_index
from claimsift.training.common_words import CommonWords
from claimsift.training.rare_words import RareWords
from claimsift.training.shards import Shards, compute_shard_count
from claimsift.training.vocabulary import get_frequent_words

_MAX_ITERATIONS = 500


def _run_alternating_minimization(
    shards: Shards, common: CommonWords, rare: RareWords, tolerance: float
) -> float:
    """Alternate rare and common weight updates until convergence and return the objective."""
    rare.descend(common.errors(shards.rows))
    for _ in range(_MAX_ITERATIONS):
        with replace(
            shards, rows=rare.add_logits(shards.rows).coalesce(shards.count)
        ) as updated_shards:
            objective = common.fit(updated_shards, tolerance)
            penalty, residual = rare.descend(common.errors(updated_shards.rows))
        if residual <= tolerance:
            return objective + penalty
    raise RuntimeError(f"no minimum was reached in {_MAX_ITERATIONS} turns")


def fit_word_regression(
    labeled_df: DataFrame,
    max_words: int,
    decay: float,
    tolerance: float = 1e-8,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
) -> tuple[WordModel, float]:
    """Fit on the distinct words of each text and return the model and its final objective."""
    spark = labeled_df.sparkSession
    counts = class_counts(labeled_df)
    if not counts or decay <= 0:
        raise ValueError("a unique minimum needs labelled rows and a positive decay")
    classes = list(counts)
    n_rows = sum(counts.values())
    n_shards = compute_shard_count(spark, n_rows)
    tokenized_df = labeled_df.repartition(n_shards, "example_id").select(
        "example_id",
        class_index(F.col("target_class"), classes).alias("position"),
        first_words(F.col("text"), max_words, distinct=True).alias("words"),
    )
    with Shards(tokenized_df, n_shards):
        vocabulary, is_complete = get_frequent_words(
            tokenized_df, max_broadcast_weights // len(classes)
        )
        common = CommonWords(vocabulary, list(counts.values()), decay)
        with Shards(common.encode(tokenized_df, max_words), n_shards) as shards:
            objective = common.fit(shards, tolerance)
            if is_complete:
                weights_df = common.table(spark)
            else:
                rare = RareWords(
                    tokenized_df, common.words, n_rows, len(classes), decay
                )
                objective = _run_alternating_minimization(
                    shards, common, rare, tolerance
                )
                weights_df = common.table(spark).unionByName(rare.table.drop("step"))
    model = WordModel(
        weights_df, common.bias, max_words, distinct=True, classes=classes
    )
    return replace(model, max_broadcast_weights=max_broadcast_weights), objective
