import functools
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from claimsift.functions.tokens import default_vocabulary


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_rows_on_disk(root_dir: str) -> int:
    """Count the rows in all Parquet part files under a directory, including stale files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(root_dir).rglob("part-*.parquet")
    )


def read_valid_examples(data_dir: str) -> dict[int, dict]:
    valid_rows = run_sql(
        data_dir, "from labeled_texts where text is not null and target_class >= 0"
    )
    return {row["example_id"]: row for row in valid_rows}


def compute_accuracy(
    rows: list[dict], column: str = "prediction", split: str | None = None
) -> float:
    split_rows = [row for row in rows if split is None or row["split"] == split]
    return sum(row[column] == row["target_class"] for row in split_rows) / len(
        split_rows
    )


def default_split_sizes(n_rows: int) -> dict[str, int]:
    n_test = math.ceil((n_rows - n_rows // 2) / 2)
    return {"train": n_rows // 2, "val": n_rows - n_rows // 2 - n_test, "test": n_test}


@functools.cache
def _load_reference_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(default_vocabulary().definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(text: str | None) -> list[int] | None:
    """Return the token ids of ``text`` by calling the reference tokenizer directly."""
    return None if text is None else _load_reference_tokenizer().encode(text).ids


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {path.stem} as from '{path}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _order(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert _values_match(left, right), f"{left} is not {right}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Remove all cached blocks and shuffle outputs to simulate losing every executor."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    for rdd_id in context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
