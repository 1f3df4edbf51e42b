"""Prediction maintenance jobs can be interrupted at any point and safely rerun."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimsift.cluster import files
from claimsift.functions.predictions import prediction
from claimsift.operators.model_api import TextModel
from claimsift.plans.backfill import Backfill
from claimsift.plans.current import CurrentPredictions
from claimsift.plans.history import PredictionHistory
from claimsift.plans.scoring import Scorer
from claimsift.queries.defaults import RUN_DATE, load_scorer
from claimsift.queries.upkeep import FAULTY_MODEL
from claimsift.sources.keyed import UpsertTable, RunningSumTable
from claimsift.sources.tables import append_table, load
from claimsift.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows, records, count_rows_on_disk

DAYS = [date(2024, 3, 30), date(2024, 3, 31)]


class FailingModel(TextModel):
    def with_prediction(self, df, text, output_col):
        label = F.when(
            F.length(text) % 2 == 0, F.raise_error("stopped midway")
        ).otherwise(1)
        return df.withColumn(output_col, prediction(label, F.lit(0.5)))


FAILING_SCORER = Scorer(FailingModel(), "models:/hazard/16")


def expect_midway_failure():
    return pytest.raises(Exception, match="stopped midway")


@pytest.fixture
def claims(spark, tiny_dir):
    return load(spark, tiny_dir, "claims")


@pytest.fixture
def scored(spark, tiny_dir):
    return load(spark, tiny_dir, "scored_claims")


@pytest.fixture
def scorer(spark, tiny_dir):
    return load_scorer(spark, tiny_dir)


@pytest.fixture
def history(spark, scored, folder):
    """Return a factory that reopens the table on each call to simulate a job restart."""
    append_table(scored.repartitionByRange(3, "rec_create_by"), folder)
    return lambda: PredictionHistory(spark, folder)


@pytest.mark.parametrize("n_moves", [0, 1, 2, 3])
def test_recovers_from_crash_during_final_file_moves(
    history, scorer, monkeypatch, n_moves
):
    n_rows = history().read().count()
    original_move = files.move
    allowed_moves = iter(range(n_moves))

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise RuntimeError("stopped midway")
        original_move(*args)

    with monkeypatch.context() as patch, expect_midway_failure():
        patch.setattr(files, "move", failing_move)
        history().withdraw_model(FAULTY_MODEL, scorer, RUN_DATE)
    model_uris = [row.rec_create_by for row in history().read().collect()]
    assert len(model_uris) == n_rows and FAULTY_MODEL not in model_uris


def test_daily_scoring_is_atomic_and_skips_completed_days(history, claims, scorer):
    old_files = set(history().read().inputFiles())
    assert history().score_days(claims, scorer, DAYS[:1]) == DAYS[:1]
    rows_before = records(history().read())
    with expect_midway_failure():
        history().score_days(claims, FAILING_SCORER, DAYS)
    assert_same_rows(records(history().read()), rows_before)
    assert history().score_days(claims, scorer, DAYS) == DAYS[1:]
    assert history().score_days(claims, scorer, DAYS) == []
    assert old_files < set(history().read().inputFiles())


def test_day_without_claims_is_marked_complete(history, claims, scorer):
    assert history().score_days(claims.limit(0), scorer, DAYS) == DAYS
    assert history().score_days(claims, scorer, DAYS) == []


def test_missing_revisions_are_added_exactly_once(history, claims, scorer):
    n_before = history().read().count()
    with expect_midway_failure():
        history().score_missing(claims, FAILING_SCORER, RUN_DATE)
    n_added = history().score_missing(claims, scorer, RUN_DATE).count()
    assert history().score_missing(claims, scorer, RUN_DATE).count() == 0
    assert history().read().count() == n_before + n_added > n_before
    assert claims.join(
        history().read(), ["claim_id", "revision"], "left_anti"
    ).isEmpty()


def test_model_withdrawal_is_atomic_and_idempotent(history, scorer):
    rows_before = records(history().read())
    old_files = set(history().read().inputFiles())
    with expect_midway_failure():
        history().withdraw_model(FAULTY_MODEL, FAILING_SCORER, RUN_DATE)
    assert_same_rows(records(history().read()), rows_before)
    history().withdraw_model(FAULTY_MODEL, scorer, RUN_DATE)
    new_files = set(history().read().inputFiles())
    assert history().read().count() == len(rows_before)
    assert old_files & new_files
    history().withdraw_model(FAULTY_MODEL, scorer, RUN_DATE)
    assert set(history().read().inputFiles()) == new_files


def test_merges_are_atomic_and_idempotent(spark, scored, claims, scorer, folder):
    def open_predictions():
        return CurrentPredictions(spark, folder)

    open_predictions().merge_scored(scored)
    rows_before = records(open_predictions().read())
    with expect_midway_failure():
        open_predictions().merge_claims(claims, FAILING_SCORER, RUN_DATE)
    assert_same_rows(records(open_predictions().read()), rows_before)
    open_predictions().merge_claims(claims, scorer, RUN_DATE)
    merged_rows = records(open_predictions().read())
    single_claim_df = claims.where(F.col("claim_id") == merged_rows[0]["claim_id"])
    open_predictions().merge_claims(single_claim_df, scorer, RUN_DATE)
    assert_same_rows(records(open_predictions().read()), merged_rows)


def test_small_upsert_into_large_table_writes_only_incoming_rows(spark, folder):
    table = UpsertTable(spark, folder, ["id"], "version")
    table.merge(
        spark.range(200_000).selectExpr("id", "1L as version", "'old' as value")
    )
    table.merge(
        spark.range(199_970, 200_020).selectExpr("id", "id % 3 version", "'new' value")
    )
    assert count_rows_on_disk(folder) == 200_050
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 199_980,
        "new": 40,
    }


def test_compaction_rewrites_base_only_when_deltas_exceed_its_size(spark, folder):
    def open_table():
        return RunningSumTable(spark, folder, ["id"], max_layers=3)

    for batch_id, size in enumerate([100, 5, 5, 5, 60, 60]):
        for _ in range(2):
            open_table().add(
                spark.range(size, numPartitions=1).selectExpr("id", "1L as n"), batch_id
            )
        assert len(open_table().table.partitions) == [1, 2, 3, 2, 3, 1][batch_id]
    assert dict(open_table().read().groupBy("n").count().collect()) == {
        6: 5,
        3: 55,
        1: 40,
    }


def test_backfill_scans_claims_once_across_multiple_commits(
    spark, claims, scorer, folder
):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    backfill = Backfill(spark, folder, scorer, RUN_DATE)
    backfill.run(claims.mapInArrow(count_rows_read, claims.schema), rows_per_commit=100)
    assert backfill.table.version > 2 and n_read.value == claims.count()


def test_resumed_backfill_matches_uninterrupted_backfill(spark, claims, scorer, folder):
    def open_backfill(name, job_scorer=scorer):
        return Backfill(spark, f"{folder}/{name}", job_scorer, RUN_DATE)

    months = open_backfill("unbroken").run(claims)
    assert open_backfill("stopped").run(claims, max_months=2) == months[:2]
    with expect_midway_failure():
        open_backfill("stopped", FAILING_SCORER).run(claims)
    with pytest.raises(ValueError, match="those of models:/hazard/16"):
        open_backfill("stopped", replace(scorer, model_uri="other")).run(claims)
    assert open_backfill("stopped").run(claims, rows_per_commit=100) == months[2:]
    assert open_backfill("stopped").table.version > 2
    assert_same_rows(
        *(records(open_backfill(name).table.read()) for name in ("stopped", "unbroken"))
    )

    rescored_months = {"2024-01", "2024-03"}
    open_backfill("stopped", replace(scorer, model_uri="again")).score_months(
        claims, sorted(rescored_months)
    )
    rows = open_backfill("stopped").table.read().collect()
    assert len(rows) == open_backfill("unbroken").table.read().count()
    assert all(
        (row.rec_create_by == "again") == (row.opened_month in rescored_months)
        for row in rows
    )


def test_stale_writer_cannot_commit(spark, folder):
    writer, stale_writer = (VersionedTable(spark, folder, "part") for _ in range(2))
    writer.replace_partitions(spark.sql("select 1 as n, 'a:/b c' as part"))
    with pytest.raises(FileExistsError):
        stale_writer.replace_partitions(spark.sql("select 2 as n, 'a:/b c' as part"))
    table = VersionedTable(spark, folder, "part")
    assert table.read(["a:/b c"]).collect() == [(1, "a:/b c")]
    (orphan_dir,) = table.unused_folders()
    assert not any(Path(orphan_dir).name in path for path in table.read().inputFiles())
