import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import queries
from claimsift.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from claimsift.llm.pieces import ID_TYPE, tokenize_into_pieces, load_tokenizer
from tests.helpers import records, read_records
from tests.llm.corpora import make_prose, make_documents_df


def pack_one_by_one(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in best_pair:
                unpacked.remove(length)
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            current_bin += best_pair
        bins.append(Counter(current_bin))
    return bins


def get_planned_bins(lengths, capacity):
    plan = best_two_fit(Counter(lengths), capacity)
    return [pattern for pattern, n_bins in plan for _ in range(n_bins)]


def sequence_lengths(pieces):
    length_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    return list(length_by_sequence.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_per_piece_packing(lengths):
    assert get_planned_bins(lengths, 20) == pack_one_by_one(lengths, 20)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert get_planned_bins([4, 4, 3, 3, 3, 3], 10) == [{4: 1, 3: 2}] * 2


def test_plan_size_is_bounded_for_large_piece_counts():
    histogram = {length: 10**12 // length for length in range(1, 257)}
    plan = list(best_two_fit(histogram, 256))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 4 * 256


def test_packs_every_piece_once_without_overlap(spark, corpus):
    tokenizer = load_tokenizer(queries.TOKENIZER_FILE)
    expected = Counter()
    for doc in read_records(corpus, "documents"):
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = np.array(token_ids[start : start + 2048], "<u4")
            expected[
                doc["doc_id"],
                piece,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
            ] += 1
    pieces = records(queries.packed_sequences(spark, corpus))
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    lengths = sequence_lengths(pieces)
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= math.ceil(1.02 * sum(lengths) / 2048)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    tokenizer = load_tokenizer(f"{name}.json")
    texts = [make_prose(n, n) for n in range(25)] + [
        " ".join("a" * n) for n in (14, 15, 16, 31)
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts), tokenizer, 7, 16, by_word
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 as `row`", "2 as size", "-1 as offset"), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        sequence = sequences[piece.sequence_id]
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)
        assert (piece.row, piece.size) == (1, 2)
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        restored[piece.doc_id] += token_ids[piece.offset : piece.offset + piece.length]
    assert restored == [[*tokenizer.encode(text).ids, 7] for text in texts]


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.sql(
        "select 1L doc_id, 0 piece, length from values (3), (9), (null) t(length)"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)
