"""Resolve configured column names and generate collision-free names for temporary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def require_column(df: DataFrame, name: str) -> DataType:
    """Return the data type of a required column. Matching is case-insensitive, as in Spark."""
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field.dataType
    raise ValueError(f"no column {name!r} among {df.columns}")


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
