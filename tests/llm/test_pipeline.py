from collections import Counter

import pytest

import corpus_pipeline
from claimsift.sources.tables import table_path
from tests.helpers import (
    assert_same_rows,
    simulate_executor_loss,
    records,
    read_records,
)

FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])
MAX_LONG = 2**63 - 1


def dropped_ids(before, after):
    output_counts = Counter(tuple(row.items()) for row in after)
    assert output_counts <= (
        input_counts := Counter(tuple(row.items()) for row in before)
    )
    return Counter(
        dict(row)["doc_id"] for row in (input_counts - output_counts).elements()
    )


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("exact_dedup", [1, 5, 8]),
        ("near_dedup", [2, 6, 7]),
        ("decontamination", [9, None, 10, MAX_LONG]),
    ],
)
def test_stage_drops_only_expected_rows_despite_executor_loss(
    spark, awkward_dir, stage, expected
):
    docs_df = spark.read.parquet(table_path(awkward_dir, "documents"))
    filtered_df = FILTER_STAGES[stage](spark, docs_df, awkward_dir)
    simulate_executor_loss(spark)
    assert dropped_ids(records(docs_df), records(filtered_df)) == Counter(expected)


def test_each_stage_consumes_previous_stage_output(
    spark, awkward_dir, folder, monkeypatch
):
    packed = records(corpus_pipeline.run_in(spark, awkward_dir, folder))
    before, dropped = read_records(awkward_dir, "documents"), {}
    for name in FILTER_STAGES:
        after = records(spark.read.parquet(f"{folder}/{name}"))
        before, dropped[name] = after, set(dropped_ids(before, after))
    assert dropped["quality"] & set(range(20, 62)) == set(range(50, 62))
    assert 5 in dropped["exact_dedup"] and 7 in dropped["near_dedup"]
    assert None in dropped["decontamination"]
    first_piece_counts = Counter(
        piece["doc_id"] for piece in packed if piece["piece"] == 0
    )
    assert first_piece_counts == Counter(doc["doc_id"] for doc in before)
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in packed)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        records(corpus_pipeline.run_in(spark, awkward_dir, folder)), packed
    )


def test_empty_corpus_yields_no_pieces(spark, empty_dir):
    packed_df = corpus_pipeline.run(spark, empty_dir)
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
