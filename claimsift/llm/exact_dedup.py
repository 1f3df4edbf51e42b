"""Incremental exact deduplication of a corpus with a stateful streaming query.

For each digest, the state stores the id of the first document seen and a locator for its text
(file and row). The state is kept on disk in RocksDB, never expires and contains no text. When a
digest recurs, both texts are fetched by locator and compared byte for byte.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift.cluster import files
from claimsift.cluster.settings import default_settings
from claimsift.cluster.sizing import broadcast_if_small
from claimsift.cluster.workspace import (
    new_workspace_path,
    scratch,
    materialize,
    make_unique_path,
)
from claimsift.functions.columns import named
from claimsift.llm.corpus import text_or_empty
from claimsift.operators.joins import salted_join
from claimsift.streaming.runtime import StreamJob

_GLOB_CHARS = frozenset("*?[]{},\\")
_LOCATOR_TYPE = "struct<file long, row long>"
_DEDUP_INDEX_SCHEMA = (
    f"doc_id long, locator {_LOCATOR_TYPE}, digest binary, "
    f"first_id long, first_locator {_LOCATOR_TYPE}, colliding_text string"
)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _get_source_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is provably a full, unmodified Parquet scan, else None."""
    spark = docs.sparkSession
    input_files = set(docs.inputFiles())
    if not input_files or not _GLOB_CHARS.isdisjoint(
        unquote(first_file := min(input_files))
    ):
        return None

    def read_parquet(path: str, **options) -> DataFrame:
        return spark.read.schema(docs.schema).parquet(path, **options)

    for uri in (first_file, posixpath.dirname(first_file)):
        if (
            set(read_parquet(unquote(uri), recursiveFileLookup=True).inputFiles())
            == input_files
        ):
            # sameSemantics only matches scans whose paths are written identically.
            for path in map(unquote, (uri, urlsplit(uri).path)):
                if files.exists(spark, path) and docs.sameSemantics(read_parquet(path)):
                    return path
    return None


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates Parquet files arriving in ``inbox``, storing its state and index in ``folder``.

    Source files must remain in place and unchanged, since later duplicates are compared with them.
    Texts of any length are compared byte for byte, and null text equals empty text. Among
    duplicates, the row with the largest id is kept; null ids sort first. Exactly one copy of a
    repeated row is kept. An empty source yields no rows. Other columns, regardless of their names,
    do not affect deduplication.
    """

    spark: SparkSession
    inbox: str
    schema: StructType
    folder: str
    id_col: str = "doc_id"
    text_col: str = "text"
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def over_table(
        cls, spark: SparkSession, path: str, **options
    ) -> "ExactDeduplicator":
        """Ingest an existing Parquet file or directory without copying it."""
        state_dir = new_workspace_path(spark, "exact-dedup")
        deduplicator = cls(
            spark, path, spark.read.parquet(path).schema, state_dir, **options
        )
        # No more batches will follow, so unload the state stores to release their native memory.
        with default_settings(
            spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        ):
            deduplicator.job().catch_up()
        return deduplicator

    @classmethod
    def over_rows(cls, docs: DataFrame, **options) -> "ExactDeduplicator":
        """Ingest a DataFrame. Anything but a plain Parquet scan is staged first to get locators."""
        if not (source_path := _get_source_path(docs)):
            source_path = new_workspace_path(docs.sparkSession, "inbox")
            docs.write.parquet(source_path)
        return cls.over_table(docs.sparkSession, source_path, **options)

    def job(self, **source_options) -> StreamJob:
        """Build the streaming job, with file source options such as ``maxBytesPerTrigger``."""
        incoming = self._located(
            self.spark.readStream.options(**source_options)
        ).select(self.digest(F.col("text")).alias("digest"), "doc_id", "locator")
        # This is the batch timestamp, so later batches never replace a digest's first document.
        arrival_key = F.struct(
            F.current_timestamp().alias("arrived_at"), "locator", "doc_id"
        )
        state = (
            incoming.withColumn("arrival", arrival_key)
            .groupBy("digest")
            .agg(F.min("arrival").alias("first"), F.count("*").alias("n_seen"))
        )
        combined = incoming.unionByName(state, allowMissingColumns=True)
        writer = combined.writeStream.outputMode("update").foreachBatch(self._record)
        return StreamJob(self.spark, writer, self.folder, self.decisions)

    def ledger(self) -> DataFrame:
        """Return the index: each ingested row with the id and locator of its digest's first row.

        ``colliding_text`` is null unless the row's bytes differ from those of that first row.
        """
        index_dir = f"{self.folder}/ledger"
        files.make_directory(self.spark, index_dir)
        return self.spark.read.schema(_DEDUP_INDEX_SCHEMA).parquet(
            index_dir, recursiveFileLookup=True
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, digest and locator per row."""
        entries = self.ledger().withColumn(
            "group", F.struct("first_locator", "colliding_text")
        )
        groups = entries.groupBy("group").agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        return salted_join(
            entries, groups, ["group"], "inner", spread="locator"
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows, with all their columns, from the files ingested so far."""
        duplicates = materialize(
            self.decisions().where(~F.col("kept")).select("locator"), "dropped"
        )
        source_df = self._files_of(self.ledger())
        return source_df.join(broadcast_if_small(duplicates), "locator", "anti").select(
            "columns.*"
        )

    def _located(self, reader) -> DataFrame:
        # Use a glob so the source can be a single file, which streaming reads otherwise reject.
        parent, name = posixpath.split(self.inbox.rstrip("/"))
        pattern = posixpath.join(parent, "{" + name + "}")
        df = reader.schema(self.schema).parquet(pattern, recursiveFileLookup=True)
        metadata = df.metadataColumn("_metadata")
        file_hash = F.xxhash64(F.regexp_replace(metadata["file_path"], ":/+", ":/"))
        return df.select(
            F.struct(file_hash.alias("file"), metadata["row_index"].alias("row")).alias(
                "locator"
            ),
            named(self.id_col).cast("long").alias("doc_id"),
            text_or_empty(self.text_col).alias("text"),
            F.struct(*map(named, df.columns)).alias("columns"),
        )

    def _files_of(self, locators: DataFrame) -> DataFrame:
        """Read all rows of the files referenced by ``locators``. All other files are pruned."""
        file_hashes = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        return self._located(locators.sparkSession.read).where(
            F.col("locator.file").isin(file_hashes)
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Atomically append a micro-batch to the index. A replayed batch only updates the state."""
        target_path = f"{self.folder}/ledger/batch-{batch_id}"
        with scratch(self.spark):
            batch = materialize(batch, "arrivals")
            if not files.exists(self.spark, target_path):
                staging_path = make_unique_path(self.folder, "draft")
                self._with_collisions(self._entries(batch)).write.parquet(staging_path)
                files.move(self.spark, staging_path, target_path)

    @staticmethod
    def _entries(batch: DataFrame) -> DataFrame:
        """Join each incoming row of a micro-batch to the state for its digest."""
        is_state = F.col("n_seen").isNotNull()
        incoming = batch.where(~is_state).select("digest", "doc_id", "locator")
        state = batch.where(is_state).select(
            "digest",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.locator").alias("first_locator"),
        )
        return materialize(
            salted_join(incoming, state, ["digest"], "inner", "locator"), "entries"
        )

    def _with_collisions(self, entries: DataFrame) -> DataFrame:
        """Detect hash collisions by comparing each match's bytes with its digest's first text."""
        matches = entries.where(F.col("locator") != F.col("first_locator"))
        first_seen = matches.select(
            "digest", F.col("first_locator").alias("locator")
        ).distinct()
        candidates = matches.select(
            "digest", "locator", F.lit(False).alias("is_first")
        ).unionByName(first_seen.withColumn("is_first", F.lit(True)))
        candidates = materialize(candidates, "compared")
        texts = self._files_of(candidates).join(
            broadcast_if_small(candidates), "locator"
        )
        # Grouping by text compares bytes, and partial aggregation merges copies before the shuffle.
        variants = texts.groupBy("digest", "text").agg(
            (~F.bool_or("is_first")).alias("collides"), F.count("*").alias("n_rows")
        )
        n_fetched, has_collisions = variants.agg(
            F.sum("n_rows"), F.bool_or("collides")
        ).first()
        if (n_fetched or 0) != candidates.count():
            raise RuntimeError(f"files that were taken in have gone from {self.inbox}")
        if not has_collisions:
            return entries.withColumn("colliding_text", F.lit(None).cast("string"))
        collisions = texts.join(
            materialize(variants.where("collides"), "forms"), ["digest", "text"], "semi"
        )
        colliding_texts = collisions.select(
            "locator", F.col("text").alias("colliding_text")
        )
        return entries.join(colliding_texts, "locator", "left")
