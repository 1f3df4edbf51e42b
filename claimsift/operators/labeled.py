"""Validation and profiling of labelled rows: ``example_id``, ``text`` and ``target_class``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from claimsift.cluster.sizing import collect_if_small
from claimsift.functions.columns import named, require_column

MAX_CLASSES = 10_000


def class_counts(df: DataFrame, class_col: str = "target_class") -> dict:
    """Return row counts per non-null class, sorted by class. A model has one output per class."""
    counts_df = df.where(named(class_col).isNotNull()).groupBy(named(class_col)).count()
    table = collect_if_small(counts_df, MAX_CLASSES)
    if table is None:
        raise ValueError(
            f"{class_col!r} has over {MAX_CLASSES} values; it is not a class column"
        )
    return dict(sorted(zip(*(column.to_pylist() for column in table.columns))))


def class_index(value: Column, classes: Sequence) -> Column:
    """Return the 0-based index of ``value`` in ``classes``, or -1 if it is not found."""
    return F.array_position(F.lit(list(classes)), value) - 1


def select_labeled(
    table: DataFrame,
    text_col: str = "text",
    class_col: str = "target_class",
    id_col: str | None = "example_id",
    class_names: Sequence[str] | None = None,
) -> DataFrame:
    """Validate the types of the text and class columns and alias them to the standard names.

    Classes must be integers and are never renumbered. If ``class_names`` is given, they must be
    strings and are encoded by their index in it. ``example_id`` is omitted if ``id_col`` is None.
    """
    if not isinstance(require_column(table, text_col), StringType):
        raise TypeError(f"the text column {text_col!r} must be a string")
    expected_type, type_name = (
        (IntegralType, "an integer")
        if class_names is None
        else (StringType, "a string")
    )
    if not isinstance(require_column(table, class_col), expected_type):
        raise TypeError(f"the class column {class_col!r} must be {type_name}")
    target = named(class_col)
    if class_names is not None:
        target = class_index(target, class_names)
    columns = [named(text_col).alias("text"), target.cast("long").alias("target_class")]
    if id_col is None:
        return table.select(*columns)
    require_column(table, id_col)
    return table.select(named(id_col).alias("example_id"), *columns)


def filter_valid_rows(
    labeled_df: DataFrame, num_classes: int | None = None
) -> DataFrame:
    """Keep rows with non-null text and a non-negative class, below ``num_classes`` if given."""
    valid_df = labeled_df.where("text is not null and target_class >= 0")
    return (
        valid_df
        if num_classes is None
        else valid_df.where(F.col("target_class") < num_classes)
    )


def get_rejected_rows(labeled_df: DataFrame, num_classes: int) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, each with its first matching ``reason``."""
    target = F.col("target_class")
    reason = (
        F.when(F.col("text").isNull(), "null_text")
        .when(target.isNull(), "null_class")
        .when(target < 0, "negative_class")
        .when(target >= num_classes, "class_too_high")
    )
    return labeled_df.withColumn("reason", reason).where("reason is not null")


def require_contiguous_classes(classes: Sequence[int]) -> int:
    """Check that the classes are exactly 0 to K-1, since they index the logits, and return K."""
    if sorted(classes) != list(range(len(classes))):
        raise ValueError(
            f"the {len(classes)} classes must be numbered 0 to {len(classes) - 1}, "
            f"but {sorted(set(range(len(classes))) - set(classes))} never occur"
        )
    return len(classes)


def require_unique_keys(labeled_df: DataFrame) -> None:
    """Raise on a null or duplicate ``example_id``, as such rows would hash to the same split."""
    invalid_keys_df = (
        labeled_df.groupBy("example_id")
        .count()
        .where("example_id is null or count > 1")
    )
    n_rows, sample_key = invalid_keys_df.agg(
        F.sum("count"), F.max("example_id")
    ).first()
    if n_rows:
        raise ValueError(
            f"the key of {n_rows} rows is null or repeated, for example {sample_key}"
        )


def class_distribution(labeled_df: DataFrame) -> DataFrame:
    """Return each class's row count and share, and whether it is a valid model output index."""
    counts_df = labeled_df.groupBy("target_class").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
    )
    totals_df = counts_df.agg(
        F.struct(
            F.sum("n_rows").alias("n_rows"),
            F.count("target_class").alias("num_classes"),
        )
    )
    return counts_df.withColumn("total", totals_df.scalar()).selectExpr(
        "target_class",
        "n_rows",
        "n_rows / total.n_rows as share",
        "n_null_text",
        "int(total.num_classes) as num_classes",
        "(target_class >= 0 and target_class < total.num_classes) is true as in_range",
    )
