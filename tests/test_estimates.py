"""Test approximations and numerical searches against brute-force references."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from claimsift.operators.comparison import estimate_label_distribution
from claimsift.operators.temperature import find_optimal_temperature
from claimsift.queries import evaluation, monitoring, registry
from claimsift.queries.defaults import CANDIDATE_MODEL, load_scorer
from claimsift.queries.shared_sql import (
    DISTINCT_CLAIMS,
    evaluated_outputs_sql,
    predictions_sql,
)
from claimsift.sources.tables import load
from tests.helpers import assert_same_rows, records, run_sql


def outputs_by_epoch(data_dir, split):
    groups = defaultdict(list)
    for row in run_sql(data_dir, f"from {evaluated_outputs_sql(split)}"):
        groups[row["run_id"], row["epoch"]].append(row)
    return groups


def accuracy_and_macro_f1(targets, predicted):
    tp = np.bincount(targets[targets == predicted], minlength=8)
    f1_denom = np.bincount(targets, minlength=8) + np.bincount(predicted, minlength=8)
    return (
        tp.sum() / len(targets),
        (2 * tp[f1_denom > 0] / f1_denom[f1_denom > 0]).mean(),
    )


def test_bootstrap_intervals_match_row_resampling(spark, tables):
    groups = outputs_by_epoch(tables, "test")
    rng = np.random.default_rng(0)
    results = records(evaluation.bootstrap_metric_intervals(spark, tables))
    assert_same_rows(
        results, records(evaluation.bootstrap_metric_intervals(spark, tables))
    )
    assert len(results) == len(groups)
    for result in results:
        rows = groups[result["run_id"], result["epoch"]]
        pairs = np.array(
            sorted((row["target_class"], row["prediction"]) for row in rows)
        )
        resampled = [
            accuracy_and_macro_f1(*rng.choice(pairs, len(pairs)).T)
            for _ in range(4_000)
        ]
        quantiles = np.quantile(
            resampled, [0.005, 0.06, 0.94, 0.995], 0, method="inverted_cdf"
        )
        metrics = zip(
            ("accuracy", "macro_f1"), accuracy_and_macro_f1(*pairs.T), quantiles.T
        )
        assert result["n_rows"] == len(rows)
        for name, exact, (lower_min, lower_max, upper_min, upper_max) in metrics:
            assert result[name] == pytest.approx(exact)
            assert lower_min - 1e-12 <= result[f"{name}_low"] <= lower_max + 1e-12
            assert upper_min - 1e-12 <= result[f"{name}_high"] <= upper_max + 1e-12


def loss_and_gradient(rows, temperature):
    """Return the mean loss and its derivative with respect to the inverse temperature."""
    totals = np.zeros(2)
    for row in rows:
        logit_diffs = np.array(row["logits"]) - row["logits"][row["target_class"]]
        loss = np.logaddexp.reduce(logit_diffs / temperature)
        totals += loss, np.exp(logit_diffs / temperature - loss) @ logit_diffs
    return totals / len(rows)


def find_best_temperature(rows):
    if all(len(set(row["logits"])) == 1 for row in rows):
        return 1.0
    low, high = 0.5, 10.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if loss_and_gradient(rows, mid)[1] > 0 else (low, mid)
    return low


def assert_best_temperature(result, rows):
    best = find_best_temperature(rows)
    assert result["n_rows"] == len(rows)
    assert result["temperature"] == pytest.approx(best, abs=1e-7)
    assert result["loss_before"] == pytest.approx(
        loss_and_gradient(rows, 1)[0], abs=1e-9
    )
    assert result["loss_after"] == pytest.approx(
        loss_and_gradient(rows, best)[0], abs=1e-9
    )
    assert result["loss_after"] <= result["loss_before"]


def test_fitted_temperatures_match_bisection(spark, tables):
    groups = outputs_by_epoch(tables, "val")
    results = records(evaluation.fit_temperature(spark, tables))
    assert {row["run_id"]: row["epoch"] for row in results} == dict(sorted(groups))
    for result in results:
        assert_best_temperature(result, groups[result["run_id"], result["epoch"]])


def test_temperature_search_handles_extreme_and_uniform_logits(spark):
    rng = np.random.default_rng(0)
    cases = [
        [([3.0, 3.0], 0), ([1.0], 0)],
        [([900.0, 0.0], 0)],
        [([0.0, 2_000.0], 0)],
        [([0.0, 0.001], 0), ([0.002, 0.0], 0)],
        [([1_000.0, -1_000.0], 0), ([4.0, 0.0], 1), *[([4.0, 0.0], 0)] * 5],
    ]
    for scale in np.geomspace(0.3, 14, 40):
        logits = rng.normal(0, 2, (60, 8))
        targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
        cases.append(list(zip((logits * scale).tolist(), targets.tolist())))
    data = [
        (run, logits, target)
        for run, rows in enumerate(cases)
        for logits, target in rows
    ]
    outputs_df = spark.createDataFrame(
        data, "run int, logits array<double>, target_class long"
    )
    for result in records(find_optimal_temperature(outputs_df, ["run"])):
        rows = [
            {"logits": logits, "target_class": y} for logits, y in cases[result["run"]]
        ]
        assert_best_temperature(result, rows)


def test_approx_summary_is_within_error_bounds(spark, tables):
    exact = run_sql(
        tables,
        """select rec_create_by, label, count(distinct claim_id) as n_claims, list(score) as scores
        from scored_claims where score between 0 and 1 group by rollup (rec_create_by, label)""",
    )
    summary = monitoring.approx_prediction_summary(spark, tables).collect()
    results = {row[:2]: row for row in summary}
    assert len(summary) == len(exact)
    for group in exact:
        result = results[group["rec_create_by"], group["label"]]
        scores = np.array(group["scores"])
        assert result.n_rows == len(scores)
        assert result.approx_claims == pytest.approx(group["n_claims"], rel=0.05, abs=2)
        assert result.median_score in scores
        assert (scores < result.median_score).mean() <= 0.51
        assert (scores <= result.median_score).mean() >= 0.49


def test_label_distribution_is_exact_on_full_data_and_approximate_on_sample(
    spark, tables
):
    labels = [
        row["label"]
        for row in run_sql(tables, f"from {predictions_sql(DISTINCT_CLAIMS, 17)}")
    ]
    counts, n_total = Counter(labels), len(labels)
    exact = {label: counts[label] / n_total for label in [*range(8), 99]}
    full = registry.estimate_hazard_shares(spark, tables).collect()
    assert {row.label: row.share for row in full} == pytest.approx(exact)
    assert {(row.n_total, row.n_sampled) for row in full} == {(n_total, n_total)}
    model = load_scorer(spark, tables, CANDIDATE_MODEL).model
    size = n_total // 2
    sampled = estimate_label_distribution(
        load(spark, tables, "claims"), model, size
    ).collect()
    assert {row.label: row.share for row in sampled} == pytest.approx(
        exact, abs=1.5 / size**0.5
    )
    assert {(row.n_total, row.n_sampled) for row in sampled} == {(n_total, size)}
