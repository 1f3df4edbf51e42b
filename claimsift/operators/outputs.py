"""Raw model outputs logged by training runs: one row of logits per run, epoch and example."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import checkpoint
from claimsift.functions.logits import all_finite, is_valid_class_index
from claimsift.operators.metrics import confusion_counts, fraction_of_group
from claimsift.operators.ranking import get_top_k_rows
from claimsift.operators.softmax import evaluate_logits
from claimsift.operators.splitting import SPLITS

EPOCH_KEY = ["run_id", "epoch"]
SPLIT_KEY = [*EPOCH_KEY, "split"]
OUTPUT_KEY = [*SPLIT_KEY, "example_id"]


def filter_valid_outputs(
    outputs_df: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Keep rows in ``splits`` with finite logits and an in-range target. Does not deduplicate."""
    logits = F.col("logits")
    is_valid = all_finite(logits) & is_valid_class_index(logits, F.col("target_class"))
    return outputs_df.where(F.col("split").isin(*splits) & is_valid)


def find_unknown_split_rows(outputs_df: DataFrame) -> DataFrame:
    return (
        outputs_df.where(~F.col("split").isin(*SPLITS)).select(*OUTPUT_KEY).distinct()
    )


def compute_output_metrics(valid_df: DataFrame) -> DataFrame:
    """Replace each row's logits with its ``prediction``, ``score``, ``loss`` and ``correct``."""
    return evaluate_logits(valid_df).drop("logits")


def evaluate_outputs(
    outputs_df: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Compute per-row metrics for the valid outputs and deduplicate them.

    Deduplication runs last, so the shuffle carries only the few scalar columns that the caller
    uses, never the logits.
    """
    return compute_output_metrics(
        filter_valid_outputs(outputs_df, splits)
    ).dropDuplicates(OUTPUT_KEY)


def deduplicate_logits(valid_df: DataFrame) -> DataFrame:
    """Return the distinct rows with their logits, for metrics that need every class."""
    return valid_df.select(*OUTPUT_KEY, "target_class", "logits").distinct()


def last_epoch(valid_df: DataFrame) -> DataFrame:
    """Return the rows from the last epoch of each run and split."""
    max_epochs_df = valid_df.groupBy("run_id", "split").agg(
        F.max("epoch").alias("epoch")
    )
    return valid_df.join(
        broadcast_if_small(checkpoint(max_epochs_df)), SPLIT_KEY, "left_semi"
    )


def compute_final_confusion_matrix(valid_df: DataFrame) -> DataFrame:
    """Return last-epoch confusion counts per run and split, raw and normalized by true class."""
    deduped_df = compute_output_metrics(last_epoch(valid_df)).dropDuplicates(OUTPUT_KEY)
    class_key = ["run_id", "split", "target_class"]
    share = fraction_of_group("n_rows", class_key).alias("share_of_class")
    confusion_df = confusion_counts(deduped_df, SPLIT_KEY)
    return confusion_df.select(*class_key, "prediction", "epoch", "n_rows", share)


def get_top_misclassifications(
    valid_df: DataFrame, labeled_df: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` highest-loss misclassifications per run, epoch and true class.

    Texts are looked up only for these rows, so the labelled table is scanned but not shuffled.
    """
    group_cols = [*EPOCH_KEY, "target_class"]
    misclassified_df = (
        compute_output_metrics(valid_df).where("not correct").dropDuplicates(OUTPUT_KEY)
    )
    rounded_df = misclassified_df.select(
        *group_cols, "example_id", "prediction", F.round("loss", 6).alias("loss")
    )
    top_k_df = checkpoint(
        get_top_k_rows(rounded_df, group_cols, [F.desc("loss"), "example_id"], k)
    )
    example_ids_df = broadcast_if_small(top_k_df.select("example_id"))
    texts_df = labeled_df.select("example_id", "text").join(
        example_ids_df, "example_id", "left_semi"
    )
    joined_df = top_k_df.join(texts_df, "example_id", "left")
    return joined_df.select(
        *group_cols, "place", "example_id", "prediction", "loss", "text"
    )
