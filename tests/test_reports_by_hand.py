"""Report tests with small inputs and hand-computed results for ties, nulls and boundary values."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsift.queries import (
    evaluation,
    experiments,
    monitoring,
    registry,
    scoring,
    upkeep,
)

NAN, INF = math.nan, math.inf


@pytest.fixture
def check(spark, tiny_dir, tmp_path):
    """Run a query on the given tables and assert its result. Omitted input columns are null."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    def approx_if_float(value):
        return pytest.approx(value, abs=2e-6) if isinstance(value, float) else value

    def assert_query_result(query, expected, **tables):
        for name, rows in tables.items():
            schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
            nullable_schema = pa.schema([field.with_nullable(True) for field in schema])
            pq.write_table(
                pa.Table.from_pylist(rows, nullable_schema),
                tmp_path / f"{name}.parquet",
            )
        actual = sorted(map(tuple, query(spark, str(tmp_path)).collect()), key=sort_key)
        assert actual == [
            tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
        ]

    return assert_query_result


def day(n):
    """Return the date of day n, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=n - 1)


def at(n, hour=0):
    return n and datetime(2024, 1, 1, hour) + timedelta(days=n - 1)


def claim(claim_id, created=1, arrived=1, revision=1, **extra_fields):
    timestamps = {"rec_create_date": at(created), "arrived_at": at(arrived, 23)}
    return {"claim_id": claim_id, "revision": revision, **timestamps, **extra_fields}


def make_scored_claim(
    claim_id, run=1, label=1, score=0.5, by="a", product="p", **extra_fields
):
    metadata = {
        "rec_create_date": day(run),
        "rec_create_by": by,
        "product_code": product,
    }
    return claim(claim_id, label=label, score=score, **extra_fields) | metadata


def example(example_id, target_class, claim_id=None, text="x"):
    columns = "example_id", "target_class", "claim_id", "text"
    return dict(zip(columns, (example_id, target_class, claim_id, text)))


def log(*rows):
    columns = "log_id", "run_id", "step", "metric_key", "metric_value"
    return [dict(zip(columns, (log_id, *row))) for log_id, row in enumerate(rows)]


def make_val_loss_rows(run_id, *losses):
    return [
        (run_id, step, "val_loss", loss)
        for step, loss in enumerate(losses)
        if loss is not None
    ]


def output(example_id, target_class, logits, split="test", epoch=0):
    batch_keys = {"run_id": 1, "epoch": epoch, "split": split, "batch_idx": 0}
    return batch_keys | {
        "example_id": example_id,
        "target_class": target_class,
        "logits": logits,
    }


def to_logits(*odds):
    return [math.log(value) for value in odds]


def word_models(**models):
    """Build registry tables from each version's word limit and per-word odds for classes 0 and 1."""
    versions, weights = [], []
    for name, (max_words, word_odds) in models.items():
        uri = {"model_uri": f"models:/hazard/{name[1:]}"}
        versions.append(uri | {"max_words": max_words, "bias": [0, 0, *[-1000] * 6]})
        weights += [
            uri | {"word": word, "weights": [*to_logits(*odds), *[0] * 6]}
            for word, odds in word_odds.items()
        ]
    return {"model_versions": versions, "model_weights": weights}


def test_missed_claims(check):
    claims = [
        claim(1),
        claim(1, 3, 10, revision=2),
        *[claim(2, None, 10)] * 2,
        claim(3, 2, 10),
    ]
    claims += [claim(4, 12, 11), claim(5, 13, 20), claim(6, 21, 21)]
    expected = [
        (1, 2, day(10), 7, "unexplained"),
        (2, 1, day(10), None, "no_date"),
        (3, 1, day(10), 8, "late"),
        (4, 1, day(20), -1, "run_gap"),
        (5, 1, day(20), 7, "unexplained"),
    ]
    scored_claims = [make_scored_claim(1, run=10), make_scored_claim(1, run=20)]
    check(
        monitoring.missed_claims, expected, claims=claims, scored_claims=scored_claims
    )


def test_lookback_coverage(check):
    claims = [*[claim(1, 10, 10)] * 2, claim(2, 10, 17), claim(3, None, 5)]
    claims += [claim(4, 400, 90), claim(5, 92, 92)]
    expected = [
        (1, 3, 3, 6),
        (3, 3, 3, 10),
        (7, 4, 2, 19),
        (14, 4, 2, 40),
        (30, 4, 2, 88),
    ]
    check(monitoring.lookback_coverage, expected, claims=claims)


def test_scoring_run_audit(check):
    rows = [
        *[make_scored_claim(1, score=1.0)] * 2,
        make_scored_claim(2, score=0.0),
        make_scored_claim(3, score=1.5),
    ]
    rows += [
        make_scored_claim(1, 4, 99),
        make_scored_claim(4, 4, 99, narrative=""),
        make_scored_claim(4, 4, score=0.25, by="b"),
    ]
    expected = [
        (day(1), "a", 4, 3, 3, 0, 0, 0.5, None),
        (day(4), "a", 2, 2, 1, 2, 1, None, 3),
        (day(4), "b", 1, 1, 1, 0, 0, 0.25, 3),
    ]
    check(monitoring.scoring_run_audit, expected, scored_claims=rows)


def test_label_changes(check):
    rows = [
        make_scored_claim(1, 1, 1),
        make_scored_claim(1, 2, 1),
        make_scored_claim(1, 5, 7, by="B"),
        make_scored_claim(1, 5, 99),
    ]
    rows += [
        make_scored_claim(1, 6, 3, by="z"),
        make_scored_claim(1, 6, 2, by="b", revision=2, narrative=""),
    ]
    rows += [make_scored_claim(2, 6)]
    expected = [
        (1, day(5), day(2), 1, 99, False, False),
        (1, day(6), day(5), 99, 2, True, True),
    ]
    check(monitoring.label_changes, expected, scored_claims=rows)


def test_live_accuracy(check):
    labeled = [
        example(1, 5, 1),
        example(2, 2, 1, None),
        example(3, -1, 1),
        example(4, 2, 2),
    ]
    labeled += [example(5, 99, 3), example(6, 2, 8)]
    rows = [
        make_scored_claim(1, 1, 5, revision=2),
        *[make_scored_claim(1, 2, 2)] * 2,
        make_scored_claim(2, 1, 99),
        make_scored_claim(3, 1, 99),
    ]
    rows += [make_scored_claim(1, 1, 4, by="b"), make_scored_claim(9)]
    expected = [("a", 2, 2, 1, 1, 0.5), ("a", 99, 1, 1, 0, 0.0), ("b", 2, 1, 0, 0, 0.0)]
    check(monitoring.live_accuracy, expected, scored_claims=rows, labeled_texts=labeled)


def test_label_drift(check):
    labeled = [example(1, 0, text=""), example(2, 1), example(3, 1), example(4, 1)]
    labeled += [example(5, 2, text=None), example(6, -1)]
    rows = [
        *[make_scored_claim(1, label=1)] * 3,
        make_scored_claim(2, label=3),
        make_scored_claim(3, label=99),
        make_scored_claim(3, 2, 99),
    ]
    shares = [(0, 0.0, 0.25), (1, 0.5, 0.75), (3, 0.5, 0.0)]
    expected = [(day(1), "a", *share, 0.5) for share in shares]
    check(monitoring.label_drift, expected, scored_claims=rows, labeled_texts=labeled)


def test_hazard_counts_by_product(check):
    rows = [
        make_scored_claim(1, 1, 2),
        *[make_scored_claim(1, 2, amount=Decimal(5))] * 2,
        make_scored_claim(2, label=99),
    ]
    rows += [make_scored_claim(3, arrived=7, amount=Decimal(-7)), make_scored_claim(4)]
    rows += [make_scored_claim(5, arrived=8, product=None)]
    expected = [
        ("p", day(1), 1, 3, 0.75, Decimal("-2.00")),
        ("p", day(1), 99, 1, 0.25, None),
        (None, day(8), 1, 1, 1.0, None),
    ]
    check(monitoring.hazard_counts_by_product, expected, scored_claims=rows)


def test_top_claims_per_hazard(check):
    rows = [
        make_scored_claim(1, score=0.75, narrative="old"),
        *[make_scored_claim(1, 2, score=1.0, narrative="new")] * 2,
    ]
    rows += [
        make_scored_claim(3),
        make_scored_claim(2),
        make_scored_claim(4, arrived=2),
        make_scored_claim(5, score=0.0),
        make_scored_claim(6, score=0.0),
    ]
    rows += [
        make_scored_claim(7, score=0.875),
        make_scored_claim(7, 2, label=0),
        make_scored_claim(8, score=NAN),
    ]
    rows += [make_scored_claim(9, label=99), make_scored_claim(10, product=None)]
    top_claims = [
        (1, 1.0, "new"),
        (4, 0.5, None),
        (2, 0.5, None),
        (3, 0.5, None),
        (5, 0.0, None),
    ]
    expected = [("p", 1, rank, *row) for rank, row in enumerate(top_claims, 1)]
    check(monitoring.top_claims_per_hazard, expected, scored_claims=rows)


def test_hazard_spikes(check):
    arrivals = (
        [(1, 1)] * 4 + [(1, 29)] * 3 + [(1, 36)] * 2 + [(2, 28)] * 5 + [(2, 35)] * 3
    )
    arrivals += [(0, 29), (99, 29)]
    rows = [
        make_scored_claim(claim_id, label=label, arrived=arrived)
        for claim_id, (label, arrived) in enumerate(arrivals)
    ]
    expected = [
        ("p", 1, day(29), 3, 1.0, True),
        ("p", 1, day(36), 2, 0.75, False),
        ("p", 2, day(29), 3, 1.25, False),
    ]
    check(monitoring.hazard_spikes, expected, scored_claims=rows)


def test_early_stopping(check):
    rows = make_val_loss_rows(1, 0.5, 0.1, None, 0.5, 0.25) + [(1, 1, "val_loss", 0.75)]
    rows += make_val_loss_rows(2, NAN, INF, NAN, 0.5) + make_val_loss_rows(
        3, 0.5, 0.75, 0.75, 0.25
    )
    runs = [{"run_id": 1, "early_stopping_patience": 2}, {"run_id": 2}]
    expected = [
        (1, 2, 3, "no_improvement", 0, 0.5),
        (2, 3, 2, "no_improvement", None, None),
        (3, 3, 3, None, 3, 0.25),
    ]
    metrics = log(*rows, (4, 0, "Val_Loss", 0.5))
    check(experiments.early_stopping, expected, run_metrics=metrics, training_runs=runs)


def test_patience_sweep(check):
    metrics = log(
        *make_val_loss_rows(1, 0.5, 0.75, None, 0.75, 0.25),
        *make_val_loss_rows(2, 0.5, NAN, 0.5, 0.5),
    )
    expected = [
        (1, 2, 2, 4, 1),
        (2, 2, 2, 2, 1),
        (3, 2, 1, 0, 0),
        (4, 2, 0, 0, 0),
        (5, 2, 0, 0, 0),
    ]
    check(experiments.patience_sweep, expected, run_metrics=metrics)


def test_run_leaderboard(check):
    rows = (
        make_val_loss_rows(1, 0.5, 0.25, 0.25)
        + make_val_loss_rows(2, -INF, 0.25)
        + make_val_loss_rows(3, 0.75)
    )
    rows += (
        make_val_loss_rows(4, 0.125)
        + make_val_loss_rows(4, NAN)
        + make_val_loss_rows(9, 0.125)
    )
    rows += [(1, step, "val_accuracy", step / 4) for step in range(3)]
    rows += [
        (1, step, "test_accuracy", value) for step, value in enumerate((0.75, 0.5, NAN))
    ]
    runs = [
        {"run_id": n, "run_name": "r", "base_model": "m" if n != 3 else None}
        for n in range(5)
    ]
    expected = [
        (1, "r", "m", 0.25, 1, 0.25, 0.5, 1),
        (2, "r", "m", 0.25, 1, None, None, 2),
        (3, "r", None, 0.75, 0, None, None, 1),
    ]
    check(
        experiments.run_leaderboard,
        expected,
        run_metrics=log(*rows),
        training_runs=runs,
    )


def test_learning_curves(check):
    rows = (
        make_val_loss_rows(1, 1.0, 1.0, 1.0)
        + make_val_loss_rows(2, 3.0)
        + make_val_loss_rows(3, NAN)
    )
    rows += [(n, 0, "train_loss", float(n)) for n in (1, 2, 3)] + [
        (1, 1, "train_loss", INF)
    ]
    runs = [{"run_id": 1}, {"run_id": 2, "batch_size": 8}, {"run_id": 3}]
    expected = [
        (None, 8, 0, 3, 1, 1.5, 2.0, 1.0, 3.0),
        (None, 8, 1, 1, 1, None, None, None, None),
    ]
    check(
        experiments.learning_curves,
        expected,
        run_metrics=log(*rows),
        training_runs=runs,
    )


def test_classification_metrics(check):
    rows = [*[output(1, 0, [1, 1])] * 2, output(2, 1, [1, 1]), output(3, 1, [0, 1])]
    rows += [output(4, 2, [0, 1]), output(5, 0, [NAN, 0]), output(6, 0, [1, None])]
    rows += [output(7, 0, []), output(8, 0, [1], "Val"), output(9, -100, [1], "val")]
    expected = [(1, 0, "test", 3, 2, *[2 / 3] * 4)]
    check(evaluation.classification_metrics, expected, epoch_logits=rows)


def test_confusion_matrix(check):
    last_epoch_rows = [
        (1, 0, [1, 1]),
        (1, 0, [1, 1]),
        (2, 0, [0, 1]),
        (3, 0, [0, 1]),
        (4, 1, [0, 1]),
    ]
    rows = [output(*row, "val", 1) for row in last_epoch_rows] + [
        output(1, 1, [1, 0], "val", 0)
    ]
    rows += [
        output(1, 0, [INF, 0], "val", 2),
        output(1, 0, [1], "train", 3),
        output(1, 1, [1, 0]),
    ]
    expected = [
        (1, "val", 0, 0, 1, 1, 1 / 3),
        (1, "val", 0, 1, 1, 2, 2 / 3),
        (1, "val", 1, 1, 1, 1, 1.0),
        (1, "test", 1, 0, 0, 1, 1.0),
    ]
    check(evaluation.confusion_matrix, expected, epoch_logits=rows)


def test_worst_errors(check):
    rows = [output(n, 1, [1, 1]) for n in range(1, 12)] + [
        output(20, 1, to_logits(3, 1))
    ] * 2
    rows += [output(21, 0, [1, 1]), output(22, 1, [9, 0], "val")]
    expected = [(1, 0, 1, 1, 20, 0, math.log(4), "worst")]
    expected += [(1, 0, 1, n + 1, n, 0, math.log(2), None) for n in range(1, 10)]
    labeled = [example(20, 5, text="worst")]
    check(evaluation.worst_errors, expected, epoch_logits=rows, labeled_texts=labeled)


def test_confidence_calibration(check):
    rows = [(1, 0, [0, 0]), (2, 1, [0, 0]), (3, 0, [99, 0]), (4, 1, to_logits(9, 1))]
    expected = [(1, 0, 5, 2, 0.5, 0.5, 0.225), (1, 0, 9, 2, 0.95, 0.5, 0.225)]
    outputs = [output(*row, "val") for row in rows] + [output(5, 0, [0, 0])]
    check(evaluation.confidence_calibration, expected, epoch_logits=outputs)


def test_confidence_threshold_sweep(check):
    rows = [output(1, 1, [0, 0]), *[output(2, 0, to_logits(3, 1))] * 2]
    expected = [(1, 0, pct, 2, 1.0, 0.5) for pct in range(0, 55, 5)]
    expected += [(1, 0, pct, 1, 0.5, 1.0) for pct in range(55, 80, 5)]
    expected += [(1, 0, pct, 0, 0.0, None) for pct in range(80, 100, 5)]
    check(evaluation.confidence_threshold_sweep, expected, epoch_logits=rows)


def test_per_class_auc(check):
    rows = [output(1, 0, [0]), output(2, 0, [0, 0]), *[output(3, 1, [5, 5])] * 2]
    rows += [output(4, 1, to_logits(3, 1)), output(5, 0, [0], "val")]
    expected = [(1, 0, "test", n, 2, 2, 0.625) for n in (0, 1)] + [
        (1, 0, "val", 0, 1, 0, None)
    ]
    check(evaluation.per_class_auc, expected, epoch_logits=rows)


def test_rank_registered_models(check):
    weak_odds = {"hot": (1, 3)}
    strong_odds = {"hot": (1, 9)}
    models = word_models(v9=(2, weak_odds), v10=(2, strong_odds), v11=(1, weak_odds))
    labeled = [example(1, 0, text=""), example(2, 1, text="Hot hot"), example(3, 8)]
    expected = [
        ("models:/hazard/10", 2, 1.0, 1.0, -math.log(0.5 * 0.9) / 2, 1),
        ("models:/hazard/9", 2, 1.0, 1.0, -math.log(0.5 * 0.75) / 2, 2),
        ("models:/hazard/11", 2, 0.5, 1 / 3, math.log(2), 3),
    ]
    check(registry.rank_registered_models, expected, labeled_texts=labeled, **models)


def test_compare_model_versions(check):
    models = word_models(v16=(1, {"hot": (1, 3)}), v17=(2, {"hot": (1, 4)}))
    claims = [claim(1, narrative="hot"), claim(1, revision=2), claim(2, narrative="")]
    claims += [*[claim(3, narrative="too hot")] * 2, claim(4, narrative="hot,hot")]
    expected = [
        (0, 0, 1, 0.5, 0.5, 0.5),
        (0, 1, 1, 0.5, 0.5, 0.8),
        (1, 1, 1, 1.0, 0.75, 16 / 17),
    ]
    check(registry.compare_model_versions, expected, claims=claims, **models)


def test_compact_predictions(check):
    rows = [
        make_scored_claim(1, 1, revision=3),
        make_scored_claim(1, 2, by="z"),
        make_scored_claim(1, 2, by="B", revision=2),
    ]
    rows += [
        *[make_scored_claim(1, 2, 99, 0.0, revision=2, narrative="last")] * 2,
        make_scored_claim(2, 3),
    ]
    expected = [
        (1, 2, "last", 99, 0.0, day(2), "a", day(1), 5),
        (2, 1, None, 1, 0.5, day(3), "a", day(3), 1),
    ]
    check(upkeep.compact_predictions, expected, scored_claims=rows)


def test_attach_replies_to_claims(check):
    reply_rows = [(1, 2, "LABEL_1"), (1, 2, " LABEL_-2\n"), (1, 1, "LABEL_3")]
    reply_rows += [(2, 1, "LABEL_4"), (2, 2, "label_4"), (9, 1, "5"), (None, 1, "6")]
    replies = [
        {"reply_id": n, "claim_id": claim_id, "revision": 1, "model_uri": f"m{n}"}
        | {"replied_at": at(reply_day), "prediction": {"label": label, "score": 0.0625}}
        for n, (claim_id, reply_day, label) in enumerate(reply_rows)
    ]
    claims = [*[claim(1, product_code="p")] * 2, claim(1, revision=2), claim(2)]
    expected = [(1, 1, "p", -2, 0.063, day(91), "m1")] * 2
    expected += [
        (1, 2, None, 99, 0.0, day(91), None),
        (2, 1, None, 99, 0.0, day(91), "m4"),
    ]
    check(
        scoring.attach_replies_to_claims, expected, claims=claims, model_replies=replies
    )
