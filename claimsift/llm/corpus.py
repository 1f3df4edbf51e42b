"""Helpers for preparing a document table for the operators and dropping the rows they reject."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import new_workspace_path, scratch, materialize_at
from claimsift.functions.columns import unique_column_name, named

_DOCS_PER_TASK = 2_000


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if ``df`` is too small for one file split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.count() <= n_cores * _DOCS_PER_TASK else df


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` (empty if null) and any ``extra_cols``.

    All other columns are dropped to avoid name collisions with temporary columns. The id and text
    hash form a composite key that identifies a document even when ids are null or duplicated.
    """
    text = text_or_empty(text_col)
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
    return ensure_parallelism(texts)


def drop_documents(
    docs: DataFrame,
    find_rejected: Callable[[], DataFrame],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Anti-join ``docs`` against the documents from ``find_rejected``, preserving all columns.

    The join key is ``doc_id`` (null-safe) and ``text_hash``, so duplicate rows are kept or dropped
    together. Only the rejected keys are persisted: the operator's indexes and intermediate tables
    are deleted.
    """
    key_col = unique_column_name(docs, "rejected")
    path = new_workspace_path(docs.sparkSession, "rejected")
    with scratch(docs.sparkSession):
        keys = materialize_at(
            find_rejected().select(F.array("doc_id", "text_hash").alias(key_col)), path
        )
    join_key = F.array(named(id_col).cast("long"), F.xxhash64(text_or_empty(text_col)))
    return docs.join(broadcast_if_small(keys), join_key == F.col(key_col), "anti")
