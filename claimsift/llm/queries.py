"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality) and ``pages`` (page_id, url, html). The queries are audit reports: they
return digests instead of rewritten texts and token ids, so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import new_workspace_path
from claimsift.llm import pii, secret_scan
from claimsift.llm.corpus import text_or_empty
from claimsift.llm.decontamination import find_contamination
from claimsift.llm.exact_dedup import ExactDeduplicator
from claimsift.llm.html_extraction import extract_main_text
from claimsift.llm.near_dedup import cluster_near_duplicates
from claimsift.llm.packing import pack_pieces
from claimsift.llm.pieces import tokenize_into_pieces, load_tokenizer
from claimsift.llm.positional_index import PositionalIndex
from claimsift.llm.quality import classify_quality
from claimsift.llm.sharding import assign_shards
from claimsift.llm.spans import Rule
from claimsift.llm.substring_dedup import remove_duplicate_substrings
from claimsift.llm.trigram_index import TrigramIndex
from claimsift.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
N_SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_document_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score quality with ``source`` as host and ``lang`` as path, since documents have no URL."""
    labels = _table(docs.sparkSession, data_dir, "labels")
    return classify_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def find_benchmark_contamination(docs: DataFrame, data_dir: str) -> DataFrame:
    spark = docs.sparkSession
    index = PositionalIndex.build(docs, new_workspace_path(spark, "positional-index"))
    return find_contamination(index, _table(spark, data_dir, "benchmark"))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, load_tokenizer(TOKENIZER_FILE), END_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap in words, and the items it matches."""
    return find_benchmark_contamination(
        _table(spark, data_dir, "documents"), data_dir
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token training sequences."""
    return pack_pieces(
        tokenize_documents(_table(spark, data_dir, "documents")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 35+ words, and hash the remaining text."""
    normalized_text = F.regexp_replace("text", r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    return remove_duplicate_substrings(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group; the largest id in each group is kept."""
    decisions = ExactDeduplicator.over_table(
        spark, table_path(data_dir, "documents")
    ).decisions()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def _listed(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")


def _build_span_report(doc_spans: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    """Report counts and a digest of the spans matching ``base_rules``, plus a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [rule.kind for rule in base_rules]
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_listed(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, sorted by start offset and then by rule order."""
    docs = _table(spark, data_dir, "documents")
    doc_spans = secret_scan.scan_secrets(
        TrigramIndex.build(docs, new_workspace_path(spark, "trigrams"))
    )
    keyed_spans = F.transform(
        "spans", lambda span, i: F.struct(span["start"], i, span.alias("span"))
    )
    sorted_by_start = doc_spans.withColumn("spans", F.sort_array(keyed_spans)["span"])
    return _build_span_report(sorted_by_start, secret_scan.BASE_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good, given its text, source and language."""
    return score_document_quality(_table(spark, data_dir, "documents"), data_dir).drop(
        "text_hash"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, stratified by source."""
    content = text_or_empty("text").cast("binary")
    doc_stats = _table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_stats, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster; the smallest id in each cluster is kept."""
    return cluster_near_duplicates(_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans sorted by kind, followed by the terms that disclose PII."""
    kinds = F.lit(
        [*(rule.kind for rule in pii.BASE_RULES), pii.GENERALISED, pii.REMOVED]
    )

    def with_sort_key(span: Column) -> Column:
        return F.struct(F.array_position(kinds, span["kind"]), span.alias("span"))

    sanitised = pii.sanitise(_table(spark, data_dir, "documents"))
    sorted_by_kind = sanitised.withColumn(
        "spans", F.sort_array(F.transform("spans", with_sort_key))["span"]
    )
    return _build_span_report(sorted_by_kind, pii.BASE_RULES)
