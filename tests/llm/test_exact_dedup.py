from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimsift.llm import queries
from claimsift.llm.exact_dedup import ExactDeduplicator
from tests.helpers import read_records
from tests.llm.brute_force import sha256

SCHEMA = "doc_id long, text string"


def append_input_batch(spark, input_dir, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
        input_dir
    )


def test_keeps_largest_id_per_duplicate_group(spark, corpus):
    ids_by_text = defaultdict(list)
    for doc in read_records(corpus, "documents"):
        ids_by_text[doc["text"] or ""].append(doc["doc_id"])
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), n == 0, sha256(text))
            for n, doc_id in enumerate(ids)
        )
    assert (
        Counter(map(tuple, queries.exact_copies(spark, corpus).collect())) == expected
    )


def test_unmodified_table_is_read_in_place(spark, folder):
    table_dir = f"{folder}/my docs"
    for rows in [(1, "a"), (2, "b")], [(3, "a")]:
        append_input_batch(spark, table_dir, rows)
    dedup = ExactDeduplicator.over_rows(spark.read.parquet(table_dir))
    assert dedup.inbox == table_dir
    assert sorted(dedup.survivors().collect()) == [(2, "b"), (3, "a")]


@pytest.mark.parametrize(
    "kind, kept", [("filtered", [1, 2]), ("altered", [3]), ("stale", [2, 3])]
)
def test_uses_dataframe_rows_when_they_differ_from_source_table(
    spark, folder, kind, kept
):
    table_dir = f"{folder}/docs"
    for rows in [(1, "a"), (2, "b")], [(3, "a")]:
        append_input_batch(spark, table_dir, rows)
    docs_df = spark.read.parquet(table_dir)
    if kind == "stale":
        append_input_batch(spark, table_dir, [(4, "b")])
    variants = {
        "filtered": docs_df.where("doc_id < 3"),
        "altered": docs_df.withColumn("text", F.lit("")),
    }
    deduplicated_df = ExactDeduplicator.over_rows(
        variants.get(kind, docs_df)
    ).survivors()
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == kept


def test_resolves_hash_collisions_across_restarts_and_replays(spark, folder):
    def length_as_digest(text):
        return F.length(text).cast("string").cast("binary")

    input_dir = f"{folder}/in box"
    dedup = ExactDeduplicator(
        spark, input_dir, SCHEMA, f"{folder}/job", digest=length_as_digest
    )
    batches = [(5, "aa"), (3, "bb"), (4, "c")], [
        (1, "aa"),
        (9, "bb"),
        (2, "dd"),
        (7, "c"),
    ]
    for rows in batches:
        append_input_batch(spark, input_dir, rows)
        dedup.job().catch_up()
    # Delete the checkpoint commit file to simulate a crash just after the batch was written.
    for commit_file in Path(folder, "job", "progress", "commits").glob("*1*"):
        commit_file.unlink()
    dedup.job().catch_up()
    decisions = {
        row.doc_id: (row.keep_id, row.group_size) for row in dedup.decisions().collect()
    }
    assert decisions == {
        1: (5, 2),
        5: (5, 2),
        3: (9, 2),
        9: (9, 2),
        2: (2, 1),
        4: (7, 2),
        7: (7, 2),
    }
    assert sorted(dedup.survivors().collect()) == [
        (2, "dd"),
        (5, "aa"),
        (7, "c"),
        (9, "bb"),
    ]
    assert {row.first_id for row in dedup.ledger().collect()} == {5, 4}
    assert list(Path(folder, "job", "progress", "state").rglob("*.changelog"))


def test_hash_match_raises_when_original_text_is_missing(spark, folder):
    dedup = ExactDeduplicator(spark, f"{folder}/inbox", SCHEMA, f"{folder}/job")
    append_input_batch(spark, dedup.inbox, [(1, "a")])
    dedup.job().catch_up()
    for file in Path(dedup.inbox).glob("part-*"):
        file.unlink()
    append_input_batch(spark, dedup.inbox, [(2, "a")])
    with pytest.raises(StreamingQueryException, match="have gone from"):
        dedup.job().catch_up()
