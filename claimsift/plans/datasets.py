"""Validate, split and encode a labelled table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.cluster.sizing import repartition_if_small
from claimsift.functions.columns import named, require_column
from claimsift.functions.tokens import (
    DEFAULT_MAX_LENGTH,
    load_vocabulary,
    max_text_tokens,
)
from claimsift.operators.labeled import (
    class_counts,
    get_rejected_rows,
    require_contiguous_classes,
    require_unique_keys,
    select_labeled,
    filter_valid_rows,
)
from claimsift.operators.splitting import (
    DEFAULT_SEED,
    DEFAULT_TRAIN_SHARE,
    SPLITS,
    SplitSpec,
    create_random_split,
    compute_split_sizes,
    with_surrogate_key,
)
from claimsift.operators.tokenizing import validate_padding, tokenize
from claimsift.sources.tables import create_table, read_table


@dataclass(frozen=True, kw_only=True)
class ExampleSettings:
    """Settings for the source table, the split and the maximum sequence length.

    ``id_col`` is a unique key; without one, a surrogate key is derived from text and class. With
    ``named_classes`` the class column holds strings, which are indexed in byte order.
    ``num_classes`` fixes K instead of inferring it from the data; higher classes are quarantined.
    ``vocabulary`` is the path of a ``tokenizer.json``.
    """

    table: str
    text_col: str = "text"
    class_col: str = "target_class"
    id_col: str | None = None
    named_classes: bool = False
    num_classes: int | None = None
    train_share: float = DEFAULT_TRAIN_SHARE
    seed: int = DEFAULT_SEED
    max_length: int = DEFAULT_MAX_LENGTH
    vocabulary: str | None = None

    def __post_init__(self):
        max_text_tokens(self.max_length)
        compute_split_sizes(0, self.train_share)


@dataclass(frozen=True, kw_only=True)
class DatasetSettings(ExampleSettings):
    """Source, split and encoding settings for writing a dataset.

    ``padding`` is "max_length", "longest" (in the row's split) or "do_not_pad". Without
    ``truncation``, sequences may exceed ``max_length``.
    """

    padding: str = "max_length"
    truncation: bool = True

    def __post_init__(self):
        super().__post_init__()
        validate_padding(self.padding)


@dataclass(frozen=True)
class Dataset:
    """A validated table with a unique key. ``columns`` holds its ``select_labeled`` arguments."""

    table: str
    columns: dict
    class_names: Sequence[str] | None
    num_classes: int
    n_rows: int

    def usable(self, spark: SparkSession) -> DataFrame:
        labeled_df = select_labeled(read_table(spark, self.table), **self.columns)
        return filter_valid_rows(labeled_df, self.num_classes)


def _get_class_names(df: DataFrame, settings: ExampleSettings) -> list[str]:
    for column in (settings.text_col, settings.class_col):
        require_column(df, column)
    return list(
        class_counts(df.where(named(settings.text_col).isNotNull()), settings.class_col)
    )


@contextmanager
def _cache_without_text(labeled_df: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows with non-null text blanked, so that all validation checks share one scan."""
    cached_df = labeled_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), "")
    ).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _quarantine_and_split(
    df: DataFrame, num_classes: int, settings: ExampleSettings, folder: str
) -> SplitSpec:
    create_table(get_rejected_rows(df, num_classes).drop("text"), f"{folder}/rejected")
    return create_random_split(
        filter_valid_rows(df, num_classes), settings.train_share, settings.seed
    )


def validate_dataset(
    spark: SparkSession, settings: ExampleSettings, folder: str
) -> tuple[Dataset, SplitSpec]:
    """Validate and split a labelled table, quarantining invalid rows in ``<folder>/rejected``.

    Fails before any write unless the classes are numbered 0 to K-1 and every valid row has a unique
    key. A table without a key is written to ``<folder>/keyed`` with a surrogate key, so that later
    passes avoid repeating the shuffle.
    """
    source_df = read_table(spark, settings.table)
    class_names = (
        _get_class_names(source_df, settings) if settings.named_classes else None
    )
    columns = {
        "text_col": settings.text_col,
        "class_col": settings.class_col,
        "id_col": settings.id_col,
        "class_names": class_names,
    }
    labeled_df = select_labeled(source_df, **columns)
    with _cache_without_text(labeled_df) as cached_df:
        valid_df = filter_valid_rows(cached_df, settings.num_classes)
        if not (counts := class_counts(valid_df)):
            raise ValueError(
                f"no row of {settings.table} has both a text and a usable class"
            )
        num_classes = settings.num_classes or require_contiguous_classes(list(counts))
        dataset = Dataset(
            settings.table, columns, class_names, num_classes, sum(counts.values())
        )
        if settings.id_col is not None:
            require_unique_keys(valid_df)
            return dataset, _quarantine_and_split(
                cached_df, num_classes, settings, folder
            )
    dataset = replace(dataset, table=f"{folder}/keyed", columns={})
    with _cache_without_text(
        create_table(with_surrogate_key(labeled_df), dataset.table)
    ) as cached_df:
        return dataset, _quarantine_and_split(cached_df, num_classes, settings, folder)


def quarantine_invalid_rows(
    labeled_df: DataFrame, valid_table: str, rejected_table: str
) -> DataFrame:
    """Write valid and rejected training rows to separate tables, and return the rejected rows."""
    num_classes = (
        filter_valid_rows(labeled_df).select("target_class").distinct().count()
    )
    create_table(filter_valid_rows(labeled_df, num_classes), valid_table)
    return create_table(get_rejected_rows(labeled_df, num_classes), rejected_table)


def write_splits(df: DataFrame, folder: str) -> DataFrame:
    """Write each split to ``<folder>/split=<name>``, even if empty, and return all splits."""
    spark = df.sparkSession
    df.write.partitionBy("split").parquet(folder)
    for name in SPLITS:
        if not files.exists(spark, f"{folder}/split={name}"):
            df.drop("split").limit(0).write.parquet(f"{folder}/split={name}")
    return spark.read.schema(df.schema).parquet(folder)


def write_encoded_splits(
    spark: SparkSession, settings: DatasetSettings, folder: str
) -> DataFrame:
    """Write and return the tokenized ``<folder>/sets``; invalid rows go to ``<folder>/rejected``."""
    vocabulary = load_vocabulary(spark, settings.vocabulary)
    dataset, split = validate_dataset(spark, settings, folder)
    tokenized_df = tokenize(
        repartition_if_small(split.apply(dataset.usable(spark)), dataset.n_rows),
        "text",
        vocabulary,
        max_length=settings.max_length,
        truncation=settings.truncation,
        padding=settings.padding,
        groups=["split"],
    )
    columns = ["example_id", "split", "input_ids", "attention_mask", "target_class"]
    splits_df = tokenized_df.select(
        *columns, F.lit(dataset.num_classes).alias("num_classes")
    )
    return write_splits(splits_df, f"{folder}/sets")


def write_keyless_splits(
    df: DataFrame,
    folder: str,
    train_share: float = DEFAULT_TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split a table that has no key and write the splits, preserving nulls and duplicate rows."""
    keyed_df = with_surrogate_key(df, "_key").persist()
    try:
        split = create_random_split(keyed_df, train_share, seed, "_key")
        return write_splits(split.apply(keyed_df).drop("_key"), folder)
    finally:
        keyed_df.unpersist()
