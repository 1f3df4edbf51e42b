"""Test each query with an exact result against its reference SQL on regular and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimsift.queries import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    monitoring,
    monitoring_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.helpers import assert_same_rows, records, run_sql

SQL_BY_QUERY = {
    scoring.score_recent: scoring_sql.RECENT_SCORES,
    scoring.score_from_settings: scoring_sql.SCORES_OF_THREE_RUNS,
    scoring.score_with_caller_model: scoring_sql.KEYWORD_SCORES,
    scoring.register_caller_model: scoring_sql.SUBSTRING_SCORES,
    scoring.score_top_classes: scoring_sql.TOP_THREE_CLASSES,
    scoring.decode_model_replies: scoring_sql.DECODED_REPLIES,
    scoring.attach_replies_to_claims: scoring_sql.CLAIMS_WITH_LATEST_REPLY,
    scoring.load_scoring_table: scoring_sql.ALL_CLAIMS,
    scoring.filter_recent: scoring_sql.CLAIMS_IN_LOOKBACK,
    scoring.score_text: scoring_sql.SCORES_OF_ALL_CLAIMS,
    scoring.decode_label: scoring_sql.PARSED_CLASS_NAMES,
    scoring.guard_prediction: scoring_sql.PREDICTIONS_WITH_FALLBACK,
    scoring.attach_prediction: scoring_sql.FLATTENED_REPLIES,
    scoring.stamp_audit: scoring_sql.CLAIMS_WITH_AUDIT_COLUMNS,
    scoring.append_predictions: scoring_sql.HISTORY_PLUS_ONE_RUN,
    upkeep.score_daily_runs: upkeep_sql.COUNTS_AFTER_DAILY_RUNS,
    upkeep.score_unscored_claims: upkeep_sql.SCORES_OF_UNSCORED_REVISIONS,
    upkeep.replace_model_output: upkeep_sql.HISTORY_WITHOUT_FAULTY_MODEL,
    upkeep.maintain_output_table: upkeep_sql.MAINTAINED_HISTORY,
    upkeep.upsert_current_predictions: upkeep_sql.CURRENT_PREDICTIONS,
    upkeep.compact_predictions: upkeep_sql.COMPACTED_PREDICTIONS,
    upkeep.rescore_all_claims: upkeep_sql.BACKFILLED_SCORES,
    datasets.load_labeled_text: datasets_sql.LABELED_TEXT,
    datasets.count_classes: datasets_sql.CLASS_COUNTS,
    datasets.validate_training_table: datasets_sql.REJECTED_EXAMPLES,
    registry.evaluate_registered_model: registry_sql.EVALUATED_EXAMPLES,
    registry.rank_registered_models: registry_sql.MODEL_RANKING,
    registry.compare_model_versions: registry_sql.LABEL_TRANSITIONS,
    evaluation.softmax_top_class: evaluation_sql.SOFTMAX_OF_OUTPUTS,
    evaluation.cross_entropy: evaluation_sql.LOSS_OF_OUTPUTS,
    evaluation.epoch_loss: evaluation_sql.EPOCH_LOSSES,
    evaluation.classification_metrics: evaluation_sql.MICRO_METRICS,
    evaluation.classification_report: evaluation_sql.CLASS_REPORTS,
    evaluation.metric_history: evaluation_sql.METRIC_SERIES,
    evaluation.confusion_matrix: evaluation_sql.FINAL_CONFUSION_MATRIX,
    evaluation.worst_errors: evaluation_sql.TOP_MISCLASSIFICATIONS,
    evaluation.confidence_calibration: evaluation_sql.CALIBRATION_BINS,
    evaluation.confidence_threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.per_class_auc: evaluation_sql.CLASS_AUC,
    experiments.early_stopping: experiments_sql.EARLY_STOPPING_POINTS,
    experiments.patience_sweep: experiments_sql.PATIENCE_SWEEP,
    experiments.run_leaderboard: experiments_sql.LEADERBOARD,
    experiments.learning_curves: experiments_sql.MEAN_LOSS_CURVES,
    monitoring.missed_claims: monitoring_sql.MISSED_REVISIONS,
    monitoring.lookback_coverage: monitoring_sql.LOOKBACK_SWEEP,
    monitoring.scoring_run_audit: monitoring_sql.SCORING_RUN_SUMMARY,
    monitoring.label_changes: monitoring_sql.LABEL_CHANGES,
    monitoring.live_accuracy: monitoring_sql.CLASS_RECALL,
    monitoring.label_drift: monitoring_sql.LABEL_DRIFT,
    monitoring.hazard_counts_by_product: monitoring_sql.WEEKLY_COUNTS,
    monitoring.top_claims_per_hazard: monitoring_sql.HIGHEST_CONFIDENCE_CLAIMS,
    monitoring.hazard_spikes: monitoring_sql.WEEKLY_SPIKES,
    streams.stream_score_claims: streams_sql.SCORES_OF_ALL_REVISIONS,
    streams.stream_upsert_predictions: streams_sql.SCORES_OF_LATEST_REVISIONS,
    streams.stream_hazard_counts: streams_sql.ROLLING_LABEL_COUNTS,
    streams.stream_match_replies: streams_sql.REPLIES_WITHIN_AN_HOUR,
    streams.stream_epoch_metrics: streams_sql.EPOCH_METRICS,
    streams.stream_early_stopping: streams_sql.RUN_STATES,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test. Small queries mostly wait, so they run concurrently."""

    def run_query(query, data_dir):
        return records(query(spark, data_dir))

    cases = [
        (
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query, tables):
    expected = run_sql(tables, SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(results[query, tables].result(), expected)
