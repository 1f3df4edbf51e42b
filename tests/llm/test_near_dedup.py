import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import queries
from claimsift.llm.alignment import within_edit_distance
from claimsift.llm.components import connected_components
from claimsift.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from claimsift.llm.order_minhash import hash_kmers, compute_sketches
from tests.helpers import read_records
from tests.llm import brute_force
from tests.llm.corpora import make_prose, make_documents_df, words

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def sketches(texts, n_values, kmers_per_value):
    return compute_sketches(
        hash_kmers(pa.array(texts), 5), n_values, kmers_per_value, 0
    ).to_pylist()


def estimate_similarity(left, right, kmers_per_value):
    return np.mean(np.equal(*sketches([left, right], 1_000, kmers_per_value)))


def get_class_ids(spark, texts, config=SimilarityConfig()):
    rows = cluster_near_duplicates(make_documents_df(spark, texts), config).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: row.class_id for row in rows}


@settings(deadline=None, max_examples=1_000)
@given(SEQUENCES, SEQUENCES, st.integers(0, 25))
def test_banded_edit_distance_matches_brute_force(left, right, max_edits):
    expected = brute_force.edit_distance(left, right) <= max_edits
    assert within_edit_distance(np.array(left), np.array(right), max_edits) == expected


def test_alignment_band_widens_for_long_sequences():
    original = np.arange(9_000)
    edited = np.where(original % 10 == 0, -1, original)[300:]
    assert within_edit_distance(original, edited, 1_170) and not within_edit_distance(
        original, edited, 1_169
    )


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    first = make_prose(200, 1)
    second = make_prose(200, 2)
    swapped = f"{first} {second}", f"{second} {first}"
    assert estimate_similarity(*swapped, kmers_per_value=1) > 0.95
    assert estimate_similarity(*swapped, kmers_per_value=4) == pytest.approx(
        2 * 0.49**4, abs=0.04
    )
    assert estimate_similarity(first, f"{first} {first}", 1) == pytest.approx(
        0.5, abs=0.05
    )
    assert sketches(["a b", "", first, "A, b!"], 4, 4) == [
        *sketches(["a b"], 4, 4),
        [],
        *sketches([first, "a b"], 4, 4),
    ]


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 900))]
    edges += [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(45)] * 2
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_clusters_match_brute_force_pairwise_alignment(spark, corpus):
    docs = read_records(corpus, "documents")
    docs.sort(key=lambda doc: (doc["doc_id"] is None, doc["doc_id"] or 0))
    roots = brute_force.near_copy_classes(
        {n: doc["text"] for n, doc in enumerate(docs)}
    )
    cluster_sizes = Counter(roots.values())
    expected = Counter(
        (
            doc["doc_id"],
            canonical["doc_id"],
            cluster_sizes[roots[n]],
            doc["doc_id"] == canonical["doc_id"],
        )
        for n, doc in enumerate(docs)
        for canonical in [docs[roots[n]]]
    )
    assert (
        Counter(map(tuple, queries.near_duplicates(spark, corpus).collect()))
        == expected
    )


def test_finds_all_short_text_pairs_at_similarity_threshold(spark):
    texts = []
    for n, n_kmers in enumerate([5, 5, 6, 10, 15, 30] * 100):
        original = [f"w{n}x{position}" for position in range(n_kmers + 4)]
        new_words = [f"new{n}"] * (n_kmers // 5)
        edited = (
            new_words + original[len(new_words) :]
            if n % 2
            else original[: -len(new_words)] + new_words
        )
        texts += [" ".join(original), " ".join(edited)]
    assert get_class_ids(spark, texts) == {n: n - n % 2 for n in range(len(texts))}


def test_finds_all_pairs_in_skewed_bucket(spark):
    """With a single sketch value, dissimilar texts sharing a passage mostly hash to one bucket."""
    passage = make_prose(100, 0)
    texts = [
        f"{passage} {make_prose(45, n)} end{n}{suffix}"
        for n in range(1, 61)
        for suffix in "ab"
    ]
    assert Counter(map(tuple, sketches(texts, 1, 1))).most_common(1)[0][1] > 40
    expected = {n: n - n % 2 for n in range(len(texts))}
    assert (
        get_class_ids(spark, texts, SimilarityConfig(n_values=1, kmers_per_value=1))
        == expected
    )


def test_clusters_many_variants_and_excludes_reordered_or_dissimilar_texts(spark):
    base, other = words(200, 0), words(54, 1)
    variants = [
        " ".join([*base[: n % 200], f"new{n}", *base[n % 200 + 1 :]])
        for n in range(600)
    ]
    reordered = " ".join(base[100:] + base[:100])
    at_threshold = other[:44] + words(10, 2)
    below_threshold = words(11, 3) + other[11:]
    texts = [
        *variants,
        reordered,
        *map(" ".join, (other, at_threshold, below_threshold)),
    ]
    assert get_class_ids(spark, texts) == dict.fromkeys(range(600), 0) | {
        600: 600,
        601: 601,
        602: 601,
        603: 603,
    }
