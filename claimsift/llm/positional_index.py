"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is a Parquet table of postings, partitioned by document into segments of a few megabytes
of text. This keeps posting lists short even for the most frequent terms and avoids task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize_at, materialize
from claimsift.functions.arrays import list_lengths
from claimsift.llm.corpus import select_texts
from claimsift.llm.words import (
    NORMALIZED_BYTE_MAP,
    Words,
    expand_ranges,
    split_ranges_by_size,
    runs,
    rebatch_by_size,
)

SEGMENT_BYTES = 2 * 2**20
PHRASE_BLOCK_BYTES = 16 * 2**20

# Matches a word as defined by ``NORMALIZED_BYTE_MAP``, after ASCII lowercasing.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each segment stores its documents and their start offsets under the empty term.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = (
    "segment long, term string, positions array<int>, "
    "documents array<struct<doc_id long, text_hash long>>"
)
_MATCH_SCHEMA = "segment long, slot int, doc_id long, label string, spans array<struct<start long, end long>>"
_POSITION_BITS = 32
_SENTINEL_POSITION = 2**31
_MAX_CANDIDATES_PER_BATCH = 500_000


def extract_terms(text: Column) -> Column:
    """Split text into terms using the same normalization as the index."""
    return F.regexp_extract_all(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(_TERM_PATTERN),
        0,
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        rebatch_by_size(batches, segment_bytes), first_segment_id
    ):
        words = Words.split(batch["text"], NORMALIZED_BYTE_MAP)
        keys = np.sort(
            words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
        )
        sizes = np.concatenate([[0, len(words.offsets)], np.bincount(words.codes)])
        positions = np.concatenate([words.offsets, keys]).astype(np.int32)
        doc_entries = batch.select(["doc_id", "text_hash"]).to_struct_array()
        directory = pa.ListArray.from_arrays([0, len(doc_entries)], doc_entries)
        n_terms = len(words.terms)
        yield pa.record_batch(
            {
                "segment": np.full(n_terms + 1, segment_id),
                "term": pa.concat_arrays(
                    [pa.array([_DIRECTORY_TERM]), words.terms.cast(pa.string())]
                ),
                "positions": pa.ListArray.from_arrays(
                    sizes.cumsum(dtype=np.int32), positions
                ),
                "documents": pa.concat_arrays(
                    [directory, pa.nulls(n_terms, directory.type)]
                ),
            }
        )


def _encode_phrases(phrases: pa.Table) -> tuple[pa.Array, pa.Array, list]:
    """Return the term and label dictionaries, and (label codes, term codes) per phrase length."""
    term_lists = phrases["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    labels = phrases["label"].combine_chunks().dictionary_encode(null_encoding="encode")
    lengths = list_lengths(term_lists)
    codes = terms.indices.to_numpy().astype(np.int64)
    phrases_by_length = [
        (
            labels.indices.to_numpy()[lengths == length],
            codes[np.repeat(lengths == length, lengths)].reshape(-1, length),
        )
        for length in np.unique(lengths)
    ]
    return terms.dictionary, labels.dictionary, phrases_by_length


class _PostingLists:
    """A segment's posting lists for the terms of a phrase block, as sorted (term, position) keys."""

    def __init__(self, postings: pa.Table, terms: pa.Array):
        row_indices = pc.index_in(terms, postings["term"].combine_chunks())
        posting_lists = postings["positions"].combine_chunks().take(row_indices)
        self.sizes = list_lengths(posting_lists).astype(np.int64)
        self.firsts = self.sizes.cumsum() - self.sizes
        self.positions = posting_lists.flatten().to_numpy()
        key_prefixes = (np.arange(len(terms)) << _POSITION_BITS).repeat(self.sizes)
        self.keys = np.append(key_prefixes | self.positions, np.iinfo(np.int64).max)

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        base = terms << _POSITION_BITS
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + min_positions)] - base,
            _SENTINEL_POSITION,
        )

    def intersect(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of (phrase index, first position, last position), one row per match."""
        phrase_length = phrases.shape[1]
        offsets_by_rarity = np.argsort(self.sizes[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_rarity[:, 0]]
        for low, high in split_ranges_by_size(
            self.sizes[rarest_terms] * (slop + 1), _MAX_CANDIDATES_PER_BATCH
        ):
            # Candidate starts are the rarest term's positions minus its offset in the phrase.
            sizes = self.sizes[rarest_terms[low:high]]
            phrase_ids = np.arange(low, high).repeat(sizes)
            positions = self.positions[
                expand_ranges(self.firsts[rarest_terms[low:high]], sizes)
            ]
            start = (positions - offsets_by_rarity[phrase_ids, 0])[:, None] - np.arange(
                slop + 1
            )
            candidates = np.unique(
                (phrase_ids[:, None] << _POSITION_BITS | start)[start >= 0]
            )
            phrase_ids, start = np.divmod(candidates, 1 << _POSITION_BITS)
            for rank in range(0 if slop else 1, phrase_length):
                offset = offsets_by_rarity[phrase_ids, rank]
                positions = self.next_position(
                    phrases[phrase_ids, offset], start + offset
                )
                within_slop = positions <= start + offset + np.where(
                    offset > 0, slop, 0
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            last = start
            for offset in range(1, phrase_length):
                last = self.next_position(phrases[phrase_ids, offset], last + 1)
            yield np.stack([phrase_ids, start, last], axis=1)[
                last - start < phrase_length + slop
            ]


def _search_segment(
    postings: pa.Table,
    terms: pa.Array,
    labels: pa.Array,
    phrases_by_length: list,
    slop: int,
) -> pa.Table:
    directory = postings.filter(pc.field("term") == _DIRECTORY_TERM)
    doc_offsets = directory["positions"][0].values.to_numpy()
    posting_lists = _PostingLists(postings, terms)
    label, start, last = np.concatenate(
        [
            np.column_stack([label_codes[matches[:, 0]], matches[:, 1:]])
            for label_codes, phrases in phrases_by_length
            for matches in posting_lists.intersect(phrases, slop)
        ]
    ).T
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    order = np.lexsort((last, start, label, slot))
    order = order[last[order] < doc_offsets[slot[order] + 1]]
    label = label[order]
    start = start[order]
    last = last[order]
    slot = slot[order]
    spans = pa.StructArray.from_arrays(
        [start - doc_offsets[slot], last + 1 - doc_offsets[slot]], ["start", "end"]
    )
    group_offsets = runs(slot * len(labels) + label)
    group_starts = group_offsets[:-1]
    return pa.table(
        {
            "segment": pa.repeat(directory["segment"][0], len(group_starts)),
            "slot": slot[group_starts].astype(np.int32),
            "doc_id": directory["documents"][0]
            .values.field("doc_id")
            .take(slot[group_starts]),
            "label": labels.take(label[group_starts]),
            "spans": pa.ListArray.from_arrays(group_offsets.astype(np.int32), spans),
        }
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored in ``folder``, built once and reused across searches."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word of every row into a new folder, in one pass without a shuffle."""
        texts = select_texts(docs, id_col, text_col)
        postings = texts.mapInArrow(
            lambda batches: _build_postings(batches, segment_bytes), _POSTINGS_SCHEMA
        )
        # Parquet v2 pages delta-encode the ascending positions.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        materialize_at(postings, folder, **write_options)
        return cls(docs.sparkSession, folder)

    def postings(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self.folder)

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash`` and ``n_words``, keyed by segment and slot."""
        doc_offsets = F.col("positions")
        docs_with_counts = F.transform(
            "documents",
            lambda doc, i: doc.withField(
                "n_words", (doc_offsets[i + 1] - doc_offsets[i]).cast("long")
            ),
        )
        return (
            self.postings()
            .where(F.col("term") == _DIRECTORY_TERM)
            .select("segment", F.posexplode(docs_with_counts).alias("slot", "document"))
            .select("segment", "slot", "document.*")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find all matches of ``phrases``, each given as a string ``label`` and a ``terms`` array.

        A phrase matches where its terms appear in order within one document, with at most ``slop``
        intervening words in total. Only the shortest match from each start position is reported.
        Returns one row per document and label: ``segment``, ``slot``, ``doc_id``, ``label`` and the
        sorted ``spans`` as end-exclusive word offsets. A phrase with no terms, or with a null or
        empty term, never matches. Phrases are broadcast in blocks of about ``block_bytes``, with
        one index scan per block.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, not {slop}")
        is_valid = (F.size("terms") > 0) & F.forall(
            "terms", lambda term: term != _DIRECTORY_TERM
        )
        phrases = materialize(
            phrases.select("label", "terms").where(is_valid).distinct(), "phrases"
        )
        phrase_bytes = F.octet_length(F.concat_ws(" ", "label", "terms")) + 8 * F.size(
            "terms"
        )
        n_blocks = math.ceil(
            (phrases.agg(F.sum(phrase_bytes)).first()[0] or 1) / block_bytes
        )
        block_id = F.pmod(F.xxhash64("label", "terms"), F.lit(n_blocks))
        block_matches = [
            self._search_block(phrases.where(block_id == i), slop)
            for i in range(n_blocks)
        ]
        return reduce(DataFrame.unionByName, block_matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        phrase_table = phrases.toArrow()
        if not phrase_table.num_rows:
            return self.spark.createDataFrame([], _MATCH_SCHEMA)
        broadcast_block = self.spark.sparkContext.broadcast(
            _encode_phrases(phrase_table)
        )
        terms = phrases.select(
            F.explode(F.array_append("terms", _DIRECTORY_TERM)).alias("term")
        )
        matches = (
            self.postings()
            .join(F.broadcast(terms.distinct()), "term", "semi")
            .groupBy("segment")
            .applyInArrow(
                lambda postings: _search_segment(
                    postings, *broadcast_block.value, slop
                ),
                _MATCH_SCHEMA,
            )
        )
        try:
            return materialize(matches, "matches")
        finally:
            broadcast_block.destroy()
