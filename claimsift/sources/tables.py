"""Table I/O. A name containing a slash is a Parquet path; any other name is a catalog table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift.cluster import files
from claimsift.sources import schemas


def is_path(table: str) -> bool:
    return "/" in table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warranty table from ``data_dir`` using its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        table_path(data_dir, name)
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    if is_path(table):
        return bool(files.list_names(spark, table))
    return spark.catalog.tableExists(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read all columns of a Parquet path or catalog table."""
    return spark.read.parquet(table) if is_path(table) else spark.table(table)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Raise on missing or extra columns."""
    if {name.lower() for name in schema.names} != {name.lower() for name in df.columns}:
        raise ValueError(f"the table has the columns {schema.names}, not {df.columns}")
    return df.to(schema)


def create_table(df: DataFrame, table: str) -> DataFrame:
    """Write a new table and read it back. The table must not already exist."""
    if is_path(table):
        df.write.parquet(table)
        return df.sparkSession.read.schema(df.schema).parquet(table)
    df.write.saveAsTable(table)
    return df.sparkSession.table(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows, creating the table if absent. Columns match by name; duplicates are kept."""
    if not is_path(table):
        df.write.mode("append").saveAsTable(table)
        return
    spark = df.sparkSession
    if table_exists(spark, table):
        # Plain Parquet has no schema enforcement on write, so a mismatch would only fail on read.
        df = align_to_schema(df, spark.read.parquet(table).schema)
    df.write.mode("append").parquet(table)
