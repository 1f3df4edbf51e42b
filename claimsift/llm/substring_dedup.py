"""Remove long duplicate substrings from a corpus using fixed-block anchors.

Each document is split into blocks of half the minimum duplicate length, so every occurrence of a
duplicate contains a complete block. These blocks are the anchors.

1. Probe: look up every block-length sliding window among the anchors.
2. Extend: expand each hit to every minimum-length window that contains it. An extension is
   confirmed if another hit extends to the same words. Extensions are matched by fingerprint,
   because pairwise comparison would be quadratic in the number of occurrences.
3. Cut: merge overlapping extensions into maximal duplicate ranges and remove them.

Documents are hash-partitioned into segments of a few megabytes. Each segment emits a fingerprint at
most twice, so even a passage found in every document cannot overload the receiving task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import get_shuffle_partitions
from claimsift.cluster.workspace import materialize
from claimsift.functions.arrays import (
    flatten_lists,
    unflatten_lists,
    strings_from_buffers,
    utf8_buffers,
)
from claimsift.llm.corpus import select_texts
from claimsift.llm.words import VERBATIM_BYTE_MAP, Words, runs

MIN_REPEAT_WORDS = 35
SEGMENT_BYTES = 3 * 2**20

_MIN_SEGMENT_BYTES = 2**18
_PROBE_SCHEMA = "bucket int, segment int, probes array<int>, anchors array<int>"
_HIT_SCHEMA = "segment int, found array<int>"
_EXTENSION_SCHEMA = "bucket int, segment int, prints array<long>, checks array<int>"
_CONFIRMED_SCHEMA = "segment int, found array<long>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start long, end long>>, text string"
)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _explode_list_column(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list column into parallel arrays of segment IDs and values."""
    row_indices, values = flatten_lists(table[column].combine_chunks())
    return table["segment"].to_numpy()[row_indices], values


def _first_two_occurrences_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of each value's first two occurrences, enough to detect a duplicate."""
    mask = np.ones(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0


def _group_matches_by_segment(segments: np.ndarray, matches: np.ndarray) -> pa.Table:
    offsets = runs(segments)
    match_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), matches)
    return pa.table({"segment": segments[offsets[:-1]], "found": match_lists})


def _match_anchors(bucket: pa.Table) -> pa.Table:
    """Return probes that match an anchor. Anchors match themselves, so require two occurrences."""
    segments, probes = _explode_list_column(bucket, "probes")
    matches_anchor = _is_in(probes, _explode_list_column(bucket, "anchors")[1])
    segments = segments[matches_anchor]
    probes = probes[matches_anchor]
    _, inverse, counts = np.unique(probes, return_inverse=True, return_counts=True)
    is_hit = counts[inverse] > 1
    return _group_matches_by_segment(segments[is_hit], probes[is_hit])


def _match_extensions(bucket: pa.Table) -> pa.Table:
    """Return the extensions that match another extension on both independent hashes."""
    (segments, hashes), (_, checksums) = _explode_list_column(
        bucket, "prints"
    ), _explode_list_column(bucket, "checks")
    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_ids = (
        pa.array(hash_ids << 32 | checksums.view(np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = np.bincount(pair_ids)[pair_ids] > 1
    return _group_matches_by_segment(segments[is_duplicate], hashes[is_duplicate])


@dataclass(frozen=True)
class _AnchorMatcher:
    """Runs the probe, extend and cut steps on the documents of one segment."""

    min_words: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket hashes by their upper 32 bits, so sorted hashes yield sorted bucket IDs."""
        shift = np.uint64(32)
        return ((hashes >> shift) * np.uint64(self.n_buckets) >> shift).astype(np.int32)

    def _by_bucket(
        self, docs: pa.Table, **columns: tuple[np.ndarray, np.ndarray]
    ) -> pa.Table:
        """Build one row per bucket from each column's ``(sorted hashes, values)`` pair."""
        buckets = {name: self._bucket(hashes) for name, (hashes, _) in columns.items()}
        bucket_ids = np.unique(
            np.concatenate([ids[runs(ids)[:-1]] for ids in buckets.values()])
        )
        list_columns = {}
        for name, (_, values) in columns.items():
            offsets = np.append(np.searchsorted(buckets[name], bucket_ids), len(values))
            list_columns[name] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), values
            )
        segment = pa.repeat(docs["segment"][0], len(bucket_ids))
        return pa.table({"bucket": bucket_ids, "segment": segment, **list_columns})

    def probe(self, docs: pa.Table) -> pa.Table:
        """Emit the lower 32 bits of each hash. A false positive only costs a failed extension."""
        words = Words.split(docs["text"].combine_chunks(), VERBATIM_BYTE_MAP)
        starts = words.window_starts(self.block)
        hashes = words.fingerprints(starts, self.block)
        is_anchor = (starts - words.offsets[words.owners[starts]]) % self.block == 0
        anchors = np.sort(hashes[is_anchor])
        probes = np.sort(hashes)
        anchors = anchors[runs(anchors)[:-1]]
        probes = probes[_first_two_occurrences_mask(probes)]
        return self._by_bucket(
            docs,
            probes=(probes, probes.astype(np.int32)),
            anchors=(anchors, anchors.astype(np.int32)),
        )

    def extend(self, docs: pa.Table, hits: pa.Table) -> pa.Table:
        words = Words.split(docs["text"].combine_chunks(), VERBATIM_BYTE_MAP)
        block_starts = words.window_starts(self.block)
        probes = words.fingerprints(block_starts, self.block).astype(np.int32)
        hit_starts = block_starts[
            _is_in(probes, _explode_list_column(hits, "found")[1])
        ]
        min_starts = np.maximum(hit_starts + self.block - self.min_words, 0)
        starts = words.window_starts(self.min_words)
        starts = starts[
            _range_coverage_mask(min_starts, hit_starts + 1, len(words.codes))[starts]
        ]
        hashes = words.fingerprints(starts, self.min_words)
        order = np.argsort(hashes)
        order = order[_first_two_occurrences_mask(hashes[order])]
        hashes = hashes[order]
        checksums = words.fingerprints(starts[order], self.min_words, seed=1)
        return self._by_bucket(
            docs,
            prints=(hashes, hashes.view(np.int64)),
            checks=(hashes, checksums.astype(np.int32)),
        )

    def cut(self, docs: pa.Table, confirmed: pa.Table) -> pa.Table:
        texts = docs["text"].combine_chunks()
        words = Words.split(texts, VERBATIM_BYTE_MAP)
        starts = words.window_starts(self.min_words)
        hashes = words.fingerprints(starts, self.min_words).view(np.int64)
        starts = starts[_is_in(hashes, _explode_list_column(confirmed, "found")[1])]
        is_removed = _range_coverage_mask(
            starts, starts + self.min_words, len(words.codes)
        )
        word_doc_idx = words.owners
        run_offsets = runs(2 * word_doc_idx + is_removed)
        is_duplicate = is_removed[run_offsets[:-1]]
        dup_starts = run_offsets[:-1][is_duplicate]
        dup_ends = run_offsets[1:][is_duplicate]
        dup_doc_idx = word_doc_idx[dup_starts]
        base = words.offsets[word_doc_idx[dup_starts]]
        repeats = pa.StructArray.from_arrays(
            [dup_starts - base, dup_ends - base], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    word_doc_idx[is_removed], minlength=len(texts)
                ),
                "repeats": unflatten_lists(dup_doc_idx, repeats, len(texts)),
                "text": _remove_word_ranges(
                    texts, words, dup_doc_idx, dup_starts, dup_ends
                ),
            }
        )


def _remove_word_ranges(
    texts: pa.Array,
    words: Words,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove the given word ranges, and the whitespace following each, from the texts."""
    content, offsets = utf8_buffers(texts)
    first_bytes = np.append(words.first_bytes, len(content))
    low = first_bytes[starts]
    high = np.minimum(first_bytes[ends], offsets[doc_idx + 1])
    run_lengths = np.diff(
        np.column_stack([low, high]).ravel(), prepend=0, append=len(content)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    bytes_removed = np.bincount(doc_idx + 1, high - low, len(offsets)).astype(np.int64)
    return strings_from_buffers(
        content[keep_mask], offsets - bytes_removed.cumsum()
    ).cast(pa.string())


def remove_duplicate_substrings(
    docs_df: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Remove all occurrences of any duplicated sequence of at least ``min_words`` words.

    Words are split on ASCII whitespace and compared verbatim using 96-bit fingerprints. Occurrences
    may be in the same document and may overlap. Returns one row per input row with ``doc_id``,
    ``n_words``, ``n_removed``, ``repeats`` (the maximal removed word ranges, end exclusive) and the
    remaining ``text``, with its line breaks preserved.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows match each
    other, so words are removed from both. Null IDs are passed through. Empty input returns no rows,
    and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    texts_df = select_texts(docs_df, id_col, text_col)
    n_bytes = texts_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    min_segments = min(
        4 * get_shuffle_partitions(docs_df.sparkSession), n_bytes // _MIN_SEGMENT_BYTES
    )
    n_segments = max(math.ceil(n_bytes / segment_bytes), min_segments)
    matcher = _AnchorMatcher(min_words, n_buckets=n_segments)
    segment = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_segments)).cast("int")
    texts_df = texts_df.select(segment.alias("segment"), "doc_id", "text")

    def cogroup_with_texts(matches_df: DataFrame):
        return texts_df.groupBy("segment").cogroup(
            materialize(matches_df, "replies").groupBy("segment")
        )

    probes_df = texts_df.groupBy("segment").applyInArrow(
        lambda docs: matcher.probe(docs), _PROBE_SCHEMA
    )
    hits_df = probes_df.groupBy("bucket").applyInArrow(_match_anchors, _HIT_SCHEMA)
    extensions_df = cogroup_with_texts(hits_df).applyInArrow(
        lambda docs, hits: matcher.extend(docs, hits), _EXTENSION_SCHEMA
    )
    confirmed_df = extensions_df.groupBy("bucket").applyInArrow(
        _match_extensions, _CONFIRMED_SCHEMA
    )
    return cogroup_with_texts(confirmed_df).applyInArrow(
        lambda docs, confirmed: matcher.cut(docs, confirmed), _RESULT_SCHEMA
    )
