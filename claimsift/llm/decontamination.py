"""Detect benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.columns import named
from claimsift.llm.corpus import text_or_empty
from claimsift.llm.positional_index import PositionalIndex, extract_terms

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int, id_col: str, text_col: str
) -> DataFrame:
    """Return word n-grams labelled by item id. An item shorter than ``ngram_size`` yields one."""
    if ngram_size < 1:
        raise ValueError(f"a window needs at least one word, not {ngram_size}")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return benchmark.select(
        named(id_col).cast("string").alias("label"),
        extract_terms(text_or_empty(text_col)).alias("words"),
    ).select("label", F.explode(ngrams).alias("terms"))


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        n_new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("words"), zero.alias("end")), merge_span
    )["words"]


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the matching benchmark items and match positions for every indexed document.

    A word counts as a hit if it falls within a match of a benchmark n-gram. A match may contain up
    to ``slop`` inserted words. The output columns are ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit``, ``contaminated``, ``item_ids`` (sorted as strings) and ``spans`` (the word offsets of
    the matches).

    There is one output row per indexed row, including duplicates and rows with null ids. In both
    inputs, null and empty texts have no words and long texts are not truncated. An item with a null
    id contributes hits but is omitted from ``item_ids``, and duplicate items count once. An empty
    benchmark flags no documents, an empty corpus returns no rows, and other columns of either table
    are ignored.
    """
    matches = index.search(
        build_benchmark_ngrams(benchmark, ngram_size, id_col, text_col), slop
    )
    matches_by_doc = matches.groupBy("segment", "slot").agg(
        F.sort_array(F.collect_set("label")).alias("item_ids"),
        F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans"),
    )
    matches_by_doc = matches_by_doc.withColumn(
        "n_hit", _count_covered_words(F.col("spans"))
    )
    return (
        index.documents()
        .join(matches_by_doc, ["segment", "slot"], "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )
