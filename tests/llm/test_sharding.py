import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimsift.llm import queries
from claimsift.llm.sharding import assign_shards, write_shards
from tests.helpers import get_physical_plan, read_records


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed sources: one with half the rows, two smaller, one null and several single-row."""
    source_expr = "case when id < 4000 then 'hot' when id < 6000 then 'b' when id < 6400 then 'c' "
    source_expr += "when id >= 7000 then string(id) end as source"
    return spark.range(7_003).selectExpr("id as doc_id", source_expr)


def assert_balanced_and_contiguous(assignments, n_shards):
    shard_sizes = Counter(row.shard for row in assignments)
    counts = [shard_sizes[shard] for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert sorted((row.shard, row.slot) for row in assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]


def test_assigns_each_row_exactly_one_slot(spark, corpus):
    sharded_df = queries.stratified_shards(spark, corpus)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(sharded_df)
    )
    assignments = sharded_df.collect()
    assert_balanced_and_contiguous(assignments, 8)
    texts = [
        (d["doc_id"], (d["text"] or "").encode())
        for d in read_records(corpus, "documents")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in assignments) == expected


def test_each_shard_and_its_prefix_preserve_source_distribution(rows):
    assignments = assign_shards(rows, 5).collect()
    assert_balanced_and_contiguous(assignments, 5)
    total_counts = Counter((row.shard, row.source) for row in assignments)
    prefix_counts = Counter(
        (row.shard, row.source) for row in assignments if row.slot < 70
    )
    for source, size in {"hot": 4000, "b": 2000, "c": 400, None: 600}.items():
        assert all(
            abs(total_counts[shard, source] - size / 5) <= 3 for shard in range(5)
        )
        assert all(
            abs(prefix_counts[shard, source] - size / 100) <= 3 for shard in range(5)
        )
    hot_ids = [
        row.doc_id for row in assignments if row.shard == 0 and row.source == "hot"
    ]
    assert 1_800 < sum(hot_ids) / len(hot_ids) < 2_200


def test_shard_assignment_depends_on_seed_but_not_partitioning(rows):
    baseline = sorted(assign_shards(rows, 5).collect())
    assert sorted(assign_shards(rows.repartition(3), 5).collect()) == baseline
    assert sorted(assign_shards(rows, 5, seed=1).collect()) != baseline


def test_write_shards_preserves_slot_order_and_all_columns(rows, tmp_path):
    extra_columns_df = rows.selectExpr(
        "*", "1 as `row`", "2 as `a.b`", "3 as draw", "'old' as shard"
    )
    write_shards(assign_shards(extra_columns_df, 2), f"{tmp_path}/shards")
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("part-*"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [row["slot"] for row in written_rows] == list(range(3_501))
    assert {(row["row"], row["a.b"], row["draw"]) for row in written_rows} == {
        (1, 2, 3)
    }
