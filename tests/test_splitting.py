from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimsift.operators import splitting
from claimsift.operators.batching import assign_batches
from claimsift.operators.ranking import rank_rows
from claimsift.plans.datasets import write_keyless_splits
from claimsift.queries import datasets
from tests.helpers import (
    assert_same_rows,
    default_split_sizes,
    simulate_executor_loss,
    records,
    read_records,
    read_valid_examples,
)


def examples(spark, n_rows):
    return spark.range(n_rows).toDF("example_id")


def get_split_assignments(df, **options):
    return dict(splitting.create_random_split(df, **options).apply(df).collect())


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 87, 399, 60_001])
def test_split_sizes_are_exact(spark, n_rows):
    sizes = Counter(get_split_assignments(examples(spark, n_rows)).values())
    assert sizes == Counter(default_split_sizes(n_rows))


def test_train_fraction_uses_decimal_arithmetic():
    assert splitting.compute_split_sizes(100, 0.29) == (29, 35, 36)
    assert splitting.compute_split_sizes(100, 0.8) == (80, 10, 10)


def test_split_depends_only_on_keys_and_seed(spark):
    df = examples(spark, 4_000)
    assignments = get_split_assignments(df)
    assert assignments == get_split_assignments(
        df.orderBy(F.desc("example_id")).repartition(3)
    )
    assert assignments != get_split_assignments(df, seed=7)
    assert sum(assignments[key] == "train" for key in range(2_000)) == pytest.approx(
        1_000, abs=80
    )


def test_split_thresholds_handle_clustered_and_duplicate_values(spark):
    df = examples(spark, 1_000)
    result = splitting.find_split_thresholds(
        df, F.col("example_id"), lambda n: [0, 1, 700, n]
    )
    assert [min(threshold, 1_000) for threshold in result[1]] == [0, 1, 700, 1_000]
    assert splitting.find_split_thresholds(
        df, F.expr("example_id div 100"), lambda n: [250]
    ) == (1_000, [2])


def test_folds_differ_in_size_by_at_most_one(spark):
    sizes = Counter(
        row.fold for row in splitting.assign_folds(examples(spark, 1_003), 5).collect()
    )
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert sorted(sizes.values()) == [200, 200, 201, 201, 201]


def test_sample_keys_keeps_all_rows_for_sampled_keys(spark):
    df = examples(spark, 500).union(examples(spark, 500))
    n_keys, sample_df = splitting.sample_keys(df, ["example_id"], 120)
    assert (n_keys, sample_df.distinct().count(), sample_df.count()) == (500, 120, 240)


def test_surrogate_keys_are_unique_and_deterministic_under_skew(spark):
    values = (
        [("hot", 1)] * 1_000 + [(None, None)] * 30 + [(None, 1), ("", 1), ("hot", None)]
    )
    df = spark.createDataFrame(values, "text string, target_class long")
    keyed_rows = records(splitting.with_surrogate_key(df))
    assert len({row["example_id"] for row in keyed_rows}) == len(values)
    assert Counter((row["text"], row["target_class"]) for row in keyed_rows) == Counter(
        values
    )
    redistributed_df = splitting.with_surrogate_key(
        df.repartition(5), max_copies_in_place=7
    )
    assert_same_rows(records(redistributed_df), keyed_rows)


def test_surrogate_keys_distinguish_nulls_in_different_columns(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a")], "first string, second string"
    )
    assert splitting.with_surrogate_key(df).select("example_id").distinct().count() == 2


def test_keyless_split_keeps_every_row(spark, tables):
    input_rows = [
        (row["text"], row["target_class"])
        for row in read_records(tables, "labeled_texts")
    ]
    split_rows = datasets.split_keyless_table(spark, tables).collect()
    assert Counter(row[:2] for row in split_rows) == Counter(input_rows)
    assert Counter(row.split for row in split_rows) == default_split_sizes(
        len(input_rows)
    )


def test_keyless_split_is_deterministic_and_spreads_duplicates_across_splits(
    spark, folder
):
    df = spark.range(900).selectExpr("if(id < 300, 'hot', string(id)) as text")
    first_run_rows = records(write_keyless_splits(df, f"{folder}/a", 0.8))
    assert_same_rows(
        records(write_keyless_splits(df.repartition(3), f"{folder}/b", 0.8)),
        first_run_rows,
    )
    assert {row["split"] for row in first_run_rows if row["text"] == "hot"} == {
        "train",
        "val",
        "test",
    }
    assert spark.read.parquet(f"{folder}/a/split=train").count() == 720


def test_batches_cover_each_split_in_every_epoch(spark, tables):
    groups = defaultdict(list)
    for row in sorted(
        datasets.assign_batches(spark, tables).collect(), key=lambda r: r.row_pos
    ):
        groups[row.epoch, row.split].append(row)
    sizes = default_split_sizes(len(read_valid_examples(tables)))
    assert len(groups) == 9
    for (_, split), rows in groups.items():
        batch_sizes = Counter(position // 16 for position in range(sizes[split]))
        expected = [
            (pos, pos // 16, batch_sizes[pos // 16]) for pos in range(sizes[split])
        ]
        assert [
            (row.row_pos, row.batch_idx, row.batch_rows) for row in rows
        ] == expected
    for split, n_orderings in (("train", 3), ("val", 1), ("test", 1)):
        orderings = {
            tuple(row.example_id for row in groups[epoch, split]) for epoch in range(3)
        }
        assert len(orderings) == n_orderings
        assert len(set(map(frozenset, orderings))) == 1


def test_batches_do_not_depend_on_partitions(spark):
    df = examples(spark, 700)
    split_df = splitting.create_random_split(df).apply(df)
    single_partition_df, multi_partition_df = (
        assign_batches(split_df.repartition(n), 2, partitions=n) for n in (1, 13)
    )
    assert_same_rows(records(multi_partition_df), records(single_partition_df))


def test_range_partitioned_ranking_matches_window_row_number(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "if(id % 3 = 0, string(id % 2), null) as kind",
        "id % 5 as loss",
        "sha1(string(id)) x",
    )
    expected_rank = F.row_number().over(
        Window.partitionBy("kind").orderBy("loss", "id")
    )
    ranked_df = rank_rows(df, ["kind"], ["loss", "id"]).withColumn(
        "expected", expected_rank
    )
    simulate_executor_loss(spark)
    assert ranked_df.where("place = expected").count() == 200_000
