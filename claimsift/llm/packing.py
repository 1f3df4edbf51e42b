"""Best-two-fit bin packing of document pieces into as few training sequences as possible.

The heuristic (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces
that fit. It then swaps the shortest of them for two unpacked pieces, if that wastes less space.

Pieces of equal length are interchangeable, so the heuristic only needs a histogram of lengths,
whose size is bounded by the sequence length regardless of corpus size. The result is therefore the
same as a single pass over the whole corpus, with no efficiency lost at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.functions.columns import named
from claimsift.llm.ordering import rank_by_random_key, seeded_uniform
from claimsift.llm.pieces import SEQUENCE_TOKENS

_PLACEMENT_COLUMNS = [
    "size",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "base",
]


def _fill_greedily(unpacked_counts: np.ndarray, capacity: int) -> Counter:
    pattern = Counter()
    free_space = capacity
    max_length = capacity
    while len(
        candidate_lengths := np.flatnonzero(
            unpacked_counts[: min(free_space, max_length) + 1]
        )
    ):
        length = int(candidate_lengths[-1])
        pattern[length] = min(int(unpacked_counts[length]), free_space // length)
        free_space = free_space - length * pattern[length]
        max_length = length - 1
    return pattern


def _find_best_fit_pair(unpacked_counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two lengths that best fill the gap, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later.
    """
    shorter = np.flatnonzero(unpacked_counts[: gap // 2 + 1])
    lengths = np.flatnonzero(unpacked_counts)
    longer = lengths[np.searchsorted(lengths, gap - shorter, "right") - 1]
    is_available = (longer > shorter) | (unpacked_counts[shorter] > 1)
    if not is_available.any():
        return ()
    shorter = shorter[is_available]
    longer = longer[is_available]
    best_idx = np.lexsort((shorter, shorter + longer))[-1]
    return int(longer[best_idx]), int(shorter[best_idx])


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern (piece counts by length) and how many consecutive sequences use it."""
    unpacked_counts = np.zeros(capacity + 1, np.int64)
    unpacked_counts[list(histogram)] = list(histogram.values())
    while unpacked_counts.any():
        greedy_pattern = pattern = _fill_greedily(unpacked_counts, capacity)
        free_space = capacity - sum(
            length * count for length, count in greedy_pattern.items()
        )
        if free_space and greedy_pattern.total() > 1:
            remaining_counts = unpacked_counts.copy()
            shortest = min(greedy_pattern)
            remaining_counts[list(greedy_pattern)] -= list(greedy_pattern.values())
            pair = _find_best_fit_pair(remaining_counts, free_space + shortest)
            if sum(pair) > shortest:
                pattern = greedy_pattern - Counter([shortest]) + Counter(pair)
        # The pattern repeats while all pieces of both the greedy and final patterns are available.
        required = greedy_pattern | pattern
        repeats = 1 + min(
            (unpacked_counts[n] - required[n]) // count for n, count in pattern.items()
        )
        unpacked_counts[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, int(repeats)


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_COLUMNS`` rows mapping rank ranges of each piece length to sequences."""
    placed_counts, first_sequence = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        base_offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = placed_counts[length]
            placed_counts[length] += count * repeats
            yield length, first_rank, placed_counts[
                length
            ], count, first_sequence, base_offset
            base_offset += length * count
        first_sequence += repeats


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and a contiguous ``offset``.

    Requires ``doc_id``, ``piece`` and ``length``. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. The seed determines the order of
    equal-length pieces, regardless of partitioning. Duplicate rows and rows with null ids each get
    their own slot, and empty input yields no rows. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )
    plan = np.array(list(_iter_placements(histogram, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), _PLACEMENT_COLUMNS)
    )
    keyed_pieces = pieces.select(
        F.struct(*map(named, pieces.columns)).alias("row"),
        "doc_id",
        "piece",
        "length",
        seeded_uniform(seed, "doc_id", "piece").alias("draw"),
    )
    rank = F.col("row_pos")
    in_range = (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    return (
        rank_by_random_key(keyed_pieces, "length", "draw", ["doc_id", "piece"])
        .join(F.broadcast(placements), (F.col("length") == F.col("size")) & in_range)
        .select(
            "row.*",
            F.expr("first_sequence + (row_pos - first_rank) div copies").alias(
                "sequence_id"
            ),
            F.expr("base + (row_pos - first_rank) % copies * size").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into ``ids``, with their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
