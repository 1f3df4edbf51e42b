"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark``
tables. All stages but the last only filter ``docs`` and preserve every column, regardless of its
name. In every stage null text is treated as empty, long texts are not truncated, rows with null ids
or sources are processed normally, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimsift.cluster import files
from claimsift.cluster.workspace import new_workspace_path, make_unique_path
from claimsift.llm.corpus import drop_documents
from claimsift.llm.exact_dedup import ExactDeduplicator
from claimsift.llm.near_dedup import cluster_near_duplicates
from claimsift.llm.packing import pack_pieces
from claimsift.llm.queries import (
    find_benchmark_contamination,
    tokenize_documents,
    score_document_quality,
)
from claimsift.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being high quality is at least 0.5.

    Duplicate rows are kept or dropped together.
    """
    return drop_documents(
        docs, lambda: score_document_quality(docs, sf_dir).where("not kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id even if rows are identical."""
    return ExactDeduplicator.over_rows(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are kept or dropped together.
    """
    return drop_documents(docs, lambda: cluster_near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Duplicate rows are kept or dropped together."""
    return drop_documents(
        docs, lambda: find_benchmark_contamination(docs, sf_dir).where("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's position and token ``ids``."""
    packed_df = pack_pieces(tokenize_documents(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run_in(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages, keeping each one's output in ``folder``. A rerun skips the finished ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not files.exists(spark, output_path):
            staging_path = make_unique_path(folder, "draft")
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in a new directory of the cluster's shared workspace."""
    return run_in(spark, sf_dir, new_workspace_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run_in.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("folder", help="where each stage's output goes")
    options = parser.parse_args()
    run_in(
        SparkSession.builder.appName("corpus").getOrCreate(),
        options.data_dir,
        options.folder,
    )
