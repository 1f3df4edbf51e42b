"""A trigram inverted index of a corpus, built and queried using only built-in Spark functions.

Documents are numbered on write, so the index does not depend on the distribution of their IDs.
Each posting holds a trigram, a block of 64 documents, and a bitmap of the documents containing it.
Intersecting postings is therefore a bitwise AND, and no trigram becomes a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from claimsift.cluster.workspace import materialize_at, materialize
from claimsift.llm.corpus import select_texts
from claimsift.llm.trigram_query import MATCH_ALL, AllOf, Query, trigrams_in

_DOCUMENT_SCHEMA = "doc_id long, text string, block long, bit long"
_POSTINGS_SCHEMA = "trigram binary, block long, bits long"
_CHUNK_BYTES = 512


def _trigram_starts(content: Column, step: int) -> Column:
    return F.sequence(
        F.lit(1), F.greatest(F.length(content) - 2, F.lit(1)), F.lit(step)
    )


def _build_postings(docs_df: DataFrame) -> DataFrame:
    # Binary data can be sliced at any offset in constant time. Chunking long texts keeps rows small.
    content, chunk = F.col("content"), F.col("chunk")
    chunks = F.transform(
        _trigram_starts(content, _CHUNK_BYTES),
        lambda start: F.substring(content, start, _CHUNK_BYTES + 2),
    )
    return (
        docs_df.select("block", "bit", F.lower("text").cast("binary").alias("content"))
        .select("block", "bit", F.explode(chunks).alias("chunk"))
        .withColumn("start", F.explode(_trigram_starts(chunk, 1)))
        .groupBy(F.substring(chunk, F.col("start"), 3).alias("trigram"), "block")
        .agg(F.bit_or("bit").alias("bits"))
    )


def _match_bitmap(query: Query) -> Column:
    """Aggregate a block's postings into a bitmap of the documents that satisfy the query."""
    if isinstance(query, str):
        return F.bit_or(
            F.when(F.col("trigram") == query.encode(), F.col("bits")).otherwise(0)
        )
    bitmaps = map(_match_bitmap, query.parts)
    if isinstance(query, AllOf):
        return reduce(
            lambda left, right: left.bitwiseAND(right), bitmaps, F.lit(-1).cast("long")
        )
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


@dataclass(frozen=True)
class TrigramIndex:
    """An index stored in ``folder``. It covers all trigrams, so new rules need no rebuild."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        folder: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "TrigramIndex":
        """Write each row's text, and the postings of its lowercased bytes, to a new folder."""
        index = cls(docs_df.sparkSession, folder)
        texts_df = select_texts(docs_df, id_col, text_col)
        texts_df.withColumn("number", F.monotonically_increasing_id()).selectExpr(
            "doc_id",
            "text",
            "number div 64 as block",
            "shiftleft(1L, int(number % 64)) as bit",
        ).write.parquet(f"{folder}/documents", compression="zstd")
        postings_df = _build_postings(index.documents()).sortWithinPartitions(
            "trigram", "block"
        )
        materialize_at(postings_df, f"{folder}/postings", compression="zstd")
        return index

    def documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def postings(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{self.folder}/postings"
        )

    def candidates(self, queries: Sequence[Query]) -> DataFrame:
        """Return every ``doc_id`` and ``text`` with a ``may_match`` array of one flag per query."""
        trigrams = sorted(
            {trigram.encode() for query in queries for trigram in trigrams_in(query)}
        )
        bitmaps_df = (
            self.postings()
            .where(F.col("trigram").isin(trigrams))
            .groupBy("block")
            .agg(F.array(*map(_match_bitmap, queries)).alias("matching"))
        )
        bitmaps_df = broadcast_if_small(
            materialize(bitmaps_df, "blocks"), MAX_BROADCAST_ROWS // len(queries)
        )
        may_match = [
            F.lit(query == MATCH_ALL)
            | (F.zeroifnull(F.col("matching")[i]).bitwiseAND(F.col("bit")) != 0)
            for i, query in enumerate(queries)
        ]
        docs_df = self.documents().join(bitmaps_df, "block", "left")
        return docs_df.select("doc_id", "text", F.array(*may_match).alias("may_match"))
