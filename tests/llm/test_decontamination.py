import random

import pytest

from claimsift.llm import queries
from claimsift.llm.decontamination import find_contamination
from claimsift.llm.positional_index import PositionalIndex
from tests.helpers import assert_same_rows, records, read_records
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df

RNG = random.Random(0)
TEXTS = [" ".join(RNG.choices("aaabbcd", k=RNG.randint(0, 25))) for _ in range(60)]
PHRASES = [RNG.choices("abcde", k=RNG.randint(1, 5)) for _ in range(40)]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Build an index of many small segments. The four-word vocabulary makes near matches common."""
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    return PositionalIndex.build(
        make_documents_df(spark, TEXTS), index_dir, segment_bytes=100
    )


def find_phrase_matches(words, phrase, slop):
    for start in (n for n, word in enumerate(words) if word == phrase[0]):
        end = start
        try:
            for term in phrase:
                end = words.index(term, end) + 1
        except ValueError:
            continue
        if end - start <= len(phrase) + slop:
            yield start, end


def test_benchmark_overlap_matches_brute_force(spark, corpus):
    docs, items = (read_records(corpus, name) for name in ("documents", "benchmark"))
    actual = records(queries.benchmark_overlap(spark, corpus))
    assert_same_rows(actual, brute_force.compute_ngram_overlap(docs, items))
    assert any(row["contaminated"] for row in actual) == bool(docs)


@pytest.mark.parametrize("slop, block_bytes", [(0, 10**6), (2, 700)])
def test_phrase_and_proximity_search_find_every_occurrence(
    spark, index, slop, block_bytes
):
    phrases = [*PHRASES, [], None, ["a", None], ["a", ""]]
    labelled_phrases = [(str(n), terms) for n, terms in enumerate(phrases)]
    phrases_df = spark.createDataFrame(
        labelled_phrases, "label string, terms array<string>"
    )
    matches = index.search(phrases_df, slop, block_bytes).collect()
    assert sorted(
        (m.doc_id, int(m.label), *span) for m in matches for span in m.spans
    ) == [
        (doc_id, n, *span)
        for doc_id, text in enumerate(TEXTS)
        for n, phrase in enumerate(PHRASES)
        for span in find_phrase_matches(text.split(), phrase, slop)
    ]


def test_index_stores_every_word_position(index):
    n_positions = (
        index.postings()
        .where("term != ''")
        .selectExpr("sum(size(positions))")
        .first()[0]
    )
    assert n_positions == sum(len(text.split()) for text in TEXTS)
    assert index.postings().select("segment").distinct().count() > 8


def test_empty_benchmark_flags_no_documents(spark, index):
    report_df = find_contamination(
        index, spark.createDataFrame([], "item_id long, text string")
    )
    rows = report_df.select("n_hit", "contaminated", "item_ids", "spans").collect()
    assert rows == [(0, False, [], [])] * len(TEXTS)
