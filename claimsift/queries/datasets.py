"""Queries that validate, split, batch and tokenize training data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import new_workspace_path
from claimsift.functions.tokens import default_vocabulary
from claimsift.operators import batching, tokenizing
from claimsift.operators.claims import deduplicate_revisions
from claimsift.operators.labeled import (
    class_distribution,
    select_labeled,
    filter_valid_rows,
)
from claimsift.operators.splitting import create_random_split
from claimsift.plans import datasets
from claimsift.plans.datasets import DatasetSettings
from claimsift.sources.tables import load, read_table, table_path


def load_labeled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, text and class columns of the labelled table for training."""
    return select_labeled(read_table(spark, table_path(data_dir, "labeled_texts")))


def count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per class and the number of classes, which sets the model output size."""
    return class_distribution(load(spark, data_dir, "labeled_texts"))


def validate_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected labelled rows separately; return the rejected rows with reasons."""
    output_dir = new_workspace_path(spark, "validation")
    labeled = load_labeled_text(spark, data_dir)
    return datasets.quarantine_invalid_rows(
        labeled, f"{output_dir}/valid", f"{output_dir}/rejected"
    ).drop("text")


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid labelled rows to an exact 50/25/25 train/val/test split."""
    valid_df = filter_valid_rows(load(spark, data_dir, "labeled_texts"))
    return (
        create_random_split(valid_df)
        .apply(valid_df)
        .select("example_id", "target_class", "split")
    )


def split_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train, val and test splits of the labelled table using only text and class."""
    keyless_df = load(spark, data_dir, "labeled_texts").select("text", "target_class")
    return datasets.write_keyless_splits(
        keyless_df, new_workspace_path(spark, "splits")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to a mini-batch for each of the first three epochs."""
    batched = batching.assign_batches(split_train_val_test(spark, data_dir), n_epochs=3)
    return batched.select(
        "epoch",
        "example_id",
        "target_class",
        "split",
        "row_pos",
        "batch_idx",
        "batch_rows",
    )


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table as train, val and test splits of fixed-length token ids."""
    settings = DatasetSettings(
        table=table_path(data_dir, "labeled_texts"), id_col="example_id"
    )
    encoded_df = datasets.write_encoded_splits(
        spark, settings, new_workspace_path(spark, "sets")
    )
    return encoded_df.select(
        "example_id",
        "split",
        "input_ids",
        "attention_mask",
        "target_class",
        "num_classes",
    )


def prepare_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write encoded splits for three combinations of max length, padding and truncation."""
    source_kwargs = {
        "table": table_path(data_dir, "labeled_texts"),
        "id_col": "example_id",
    }
    variants = (
        DatasetSettings(**source_kwargs, max_length=512, padding="longest"),
        DatasetSettings(**source_kwargs, max_length=128, padding="do_not_pad"),
        DatasetSettings(**source_kwargs, max_length=64, truncation=False),
    )
    encoded_dfs = (
        datasets.write_encoded_splits(
            spark, settings, new_workspace_path(spark, "sets")
        ).select(
            F.lit(setting_no).alias("setting_no"),
            "example_id",
            "split",
            "target_class",
            "input_ids",
            "attention_mask",
            F.array_size(F.array_remove("attention_mask", 0)).alias("n_unpadded"),
        )
        for setting_no, settings in enumerate(variants, 1)
    )
    return reduce(DataFrame.union, encoded_dfs)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each revision's narrative into encoder input ids and an attention mask."""
    revisions = deduplicate_revisions(load(spark, data_dir, "claims"), "narrative")
    return tokenizing.tokenize(revisions, "narrative", default_vocabulary()).drop(
        "narrative"
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation and padding per class for four maximum sequence lengths."""
    valid_df = filter_valid_rows(load(spark, data_dir, "labeled_texts"))
    vocabulary = default_vocabulary()
    max_lengths = (64, 128, 256, 512)
    return tokenizing.build_truncation_report(
        valid_df, "text", "target_class", vocabulary, max_lengths
    )


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate narrative token length quantiles per channel, to check max length on live claims."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return tokenizing.compute_token_length_quantiles(
        load(spark, data_dir, "claims"),
        "narrative",
        "channel",
        default_vocabulary(),
        quantiles,
    )
