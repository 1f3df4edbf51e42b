"""Integration tests for training, shared run tables, scoring and prediction maintenance."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from claimsift.operators.experiments import leaderboard
from claimsift.plans.history import PredictionHistory
from claimsift.plans.scoring import Scorer, ScoringSettings, run_scoring
from claimsift.plans.training import run_training
from claimsift.plans.training_setup import TrainingSettings
from claimsift.queries.defaults import RUN_DATE
from claimsift.queries.training import track_training_runs
from claimsift.sources.tables import load, table_path
from claimsift.sources.tracking import RunTables
from tests.helpers import records, run_sql


def test_runs_are_ranked_and_best_model_scores_all_claims_into_one_table(
    spark, tiny_dir, registry, folder, monkeypatch
):
    tracking_tables = {"runs_table": "all_runs", "metrics_table": "all_metrics"}
    labeled_path = table_path(tiny_dir, "labeled_texts")
    settings = TrainingSettings(
        table=labeled_path, id_col="example_id", num_epochs=2, **tracking_tables
    )
    low_lr_settings = replace(settings, learning_rate=1e-3)
    original_log_metrics = RunTables.log_metrics

    def crash_at_step_one(run_tables, ids, step, *args):
        if step == 1:
            raise OSError("power cut")
        original_log_metrics(run_tables, ids, step, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RunTables, "log_metrics", crash_at_step_one)
        run_training(spark, low_lr_settings, registry, f"{folder}/slow")
    assert spark.table("all_metrics").count() == 10
    best_run = run_training(spark, settings, registry, f"{folder}/fast")
    run_training(spark, low_lr_settings, registry, f"{folder}/slow")

    runs_df = spark.table("all_runs")
    metrics_df = spark.table("all_metrics")
    assert sorted(runs_df.select("run_id", "learning_rate").collect()) == [
        (1, 1e-3),
        (2, 1.0),
    ]
    steps = (
        metrics_df.dropDuplicates(["log_id"])
        .orderBy("log_id")
        .select("run_id", "step")
        .collect()
    )
    assert steps == [
        (run_id, step) for run_id in (1, 2) for step in [0] * 10 + [1] * 14
    ]
    assert metrics_df.count() == len(steps)
    assert sorted(
        leaderboard(metrics_df, runs_df).select("place", "run_id").collect()
    ) == [(1, 2), (2, 1)]

    claims = table_path(tiny_dir, "claims")
    model_uri = best_run.model_uri
    run_scoring(
        spark,
        ScoringSettings(model_uri, claims, "all_scores", run_date=RUN_DATE),
        registry,
    )
    n_recent = spark.table("all_scores").count()
    scorer = Scorer.from_registry(registry, model_uri)
    claims = load(spark, tiny_dir, "claims")
    added_df = PredictionHistory(spark, "all_scores").score_missing(
        claims, scorer, RUN_DATE
    )
    assert (
        spark.table("all_scores").count() == n_recent + added_df.count() > n_recent > 0
    )
    assert claims.join(
        spark.table("all_scores"), ["claim_id", "revision"], "left_anti"
    ).isEmpty()


def test_concurrent_runs_reserve_unique_ids(spark, folder):
    run_tables = RunTables(spark, f"{folder}/runs", f"{folder}/metrics")
    with ThreadPoolExecutor(4) as pool:
        reserved_ids = sorted(
            tuple(ids.values()) for ids in pool.map(run_tables.reserve, [2] * 4)
        )
    assert reserved_ids == [(1, 1), (2, 31), (3, 61), (4, 91)]


def test_leaderboard_ranks_new_and_existing_runs(spark, data_dir):
    rows = sorted(
        records(track_training_runs(spark, data_dir)), key=lambda row: row["place"]
    )
    assert [row.pop("place") for row in rows] == list(range(1, len(rows) + 1))
    sort_keys = [
        (row["best_val_loss"] is None, row["best_val_loss"], row["run_id"])
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    *existing_runs, run_a, run_b = sorted(rows, key=lambda row: row["run_id"])
    assert existing_runs == run_sql(
        data_dir,
        """with last as (
            select run_id, step, metric_key, arg_max(metric_value, log_id) as x
            from run_metrics group by all having isfinite(x))
        select * exclude (started_at, base_model),
            (select count(*) from run_metrics where run_id = r.run_id) as n_logged,
            (select min(x) from last where run_id = r.run_id and metric_key = 'val_loss')
                as best_val_loss,
            (select arg_max(x, step) from last
                where run_id = r.run_id and metric_key = 'test_accuracy') as test_accuracy
        from training_runs r order by run_id""",
    )
    assert tuple(run_a.values())[1:6] == ("tracked-a", 16, 20, 2, 1.0)
    assert tuple(run_b.values())[:6] == (
        run_a["run_id"] + 1,
        "tracked-b",
        8,
        20,
        3,
        1.0,
    )
    assert all(row["n_logged"] in range(34, 205, 10) for row in (run_a, run_b))
    assert all(row["test_accuracy"] >= 0.75 for row in (run_a, run_b))
