"""Test metrics against hand-computed values."""

import pytest

from claimsift.operators import metrics
from claimsift.plans.reports import log_metric_history
from claimsift.sources.tables import load
from tests.helpers import assert_same_rows, records, run_sql


def test_partial_and_full_batches_are_weighted_equally(spark):
    rows = [(0, 2, 1.0), (0, 2, 1.0), (1, 2, 1.0), (1, 2, 1.0), (2, 1, 6.0)]
    df = spark.createDataFrame(rows, "batch_idx int, batch_rows int, loss double")
    df = df.selectExpr("*", "loss < 2 as correct")
    totals = metrics.aggregate_epoch_metrics(
        metrics.aggregate_batch_metrics(df, []), []
    ).first()
    assert totals == pytest.approx((5, 3, 0.8, 8 / 3, 2))
    assert metrics.aggregate_batch_weighted_metrics(df, []).first() == pytest.approx(
        (0.8, 8 / 3)
    )


def test_report_includes_classes_with_no_support_or_no_predictions(spark):
    pairs = list(zip([0, 0, 0, 0, 1, 1, 2, 2], [0, 0, 0, 1, 1, 3, 0, 1]))
    df = spark.createDataFrame(pairs, "target_class long, prediction int")
    report = metrics.classification_report(
        metrics.confusion_counts(df, []), []
    ).collect()
    assert {row.entry: row[1:] for row in report} == {
        "0": pytest.approx((0.75, 0.75, 0.75, 4)),
        "1": pytest.approx((1 / 3, 0.5, 0.4, 2)),
        "2": (0, 0, 0, 2),
        "3": (0, 0, 0, 0),
        "accuracy": (None, None, 0.5, 8),
        "macro avg": pytest.approx((13 / 48, 0.3125, 0.2875, 8)),
        "weighted avg": pytest.approx((11 / 24, 0.5, 0.475, 8)),
    }


def test_rows_with_unknown_split_are_reported(spark, odd_dir, folder, caplog):
    outputs_df, runs_df = (
        load(spark, odd_dir, name) for name in ("epoch_logits", "training_runs")
    )
    log_metric_history(outputs_df, runs_df, f"{folder}/series", f"{folder}/unknown")
    keys_sql = "select distinct run_id, epoch, split, example_id from epoch_logits"
    expected = run_sql(odd_dir, f"{keys_sql} where split = 'Val'")
    assert_same_rows(records(spark.read.parquet(f"{folder}/unknown")), expected)
    assert f"{len(expected)} rows have an unknown split" in caplog.text
