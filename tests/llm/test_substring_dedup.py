import random

import pytest

from claimsift.llm import queries
from claimsift.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_same_rows, records, read_records
from tests.llm import brute_force
from tests.llm.corpora import make_prose, make_documents_df


def test_removed_words_match_brute_force(spark, corpus):
    docs = read_records(corpus, "documents")
    actual = records(queries.repeated_passages(spark, corpus))
    assert_same_rows(actual, brute_force.repeats(docs))
    assert any(row["n_removed"] for row in actual) == bool(docs)


@pytest.mark.parametrize("min_words", [8, 9])
def test_distinguishes_duplicates_from_near_matches_across_segments(spark, min_words):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)]
    rows = remove_duplicate_substrings(
        make_documents_df(spark, texts), min_words, segment_bytes=300
    ).collect()
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    assert sorted((*row[:3], brute_force.sha256(row.text.strip())) for row in rows) == [
        tuple(row.values()) for row in brute_force.repeats(docs, min_words)
    ]


def test_removes_min_length_duplicates_at_every_offset_and_keeps_shorter_ones(spark):
    cases = [
        (size, shift, offset)
        for size in (34, 35)
        for shift in range(19)
        for offset in (shift, 1)
    ]
    texts = [
        f"{f'lead{n} ' * offset}{make_prose(size, 100 * size + shift)}\nend{n}\nof text"
        for n, (size, shift, offset) in enumerate(cases)
    ]
    *rows, self_overlap_row = sorted(
        remove_duplicate_substrings(
            make_documents_df(spark, [*texts, "ha " * 36])
        ).collect()
    )
    for row, text, (size, _, offset) in zip(rows, texts, cases, strict=True):
        deduplicated = f"{f'lead{row.doc_id} ' * offset}end{row.doc_id}\nof text"
        assert (row.repeats, row.text) == (
            ([(offset, offset + 35)], deduplicated) if size == 35 else ([], text)
        )
    assert (self_overlap_row.n_removed, self_overlap_row.text) == (36, "")
