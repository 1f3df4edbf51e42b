"""Test that convex models converge to the same minimum as a single-node Newton solver."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimsift.queries import training
from claimsift.sources.tables import load
from claimsift.training.head import Head, fit_head
from claimsift.training.word_regression import fit_word_regression
from tests.helpers import records, read_records, read_valid_examples


def softmax(logits):
    exps = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exps / exps.sum(axis=1, keepdims=True)


def newton_fit(features, labels, decay=0.01):
    """Fit by Newton's method and return each row's target probability and the final objective."""
    u, singular_values, _ = np.linalg.svd(features, full_matrices=False)
    x = np.c_[np.ones(len(features)), (u * singular_values)[:, singular_values > 1e-9]]
    y = np.array(labels)[:, None] == np.unique(labels)
    (n, d), k = x.shape, y.shape[1]
    penalty = np.repeat(np.r_[0, np.full(d - 1, decay)], k)
    weights = np.zeros(d * k)
    for step_size in [0.25] * 3 + [1] * 9:
        p = softmax(x @ weights.reshape(d, k))
        weighted_x = (x[:, :, None] * p[:, None, :]).reshape(n, -1)
        hessian = np.diag(penalty + 1e-10) - weighted_x.T @ weighted_x / n
        for c in range(k):
            hessian[c::k, c::k] += x.T @ weighted_x[:, c::k] / n
        gradient = (x.T @ (p - y) / n).ravel() + penalty * weights
        weights -= step_size * np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-10
    return p[y], -np.log(p[y]).mean() + penalty @ weights**2 / 2


def word_features(texts):
    word_sets = [set(re.findall("[A-Za-z]+", text)[:254]) for text in texts]
    vocabulary = sorted(set().union(*word_sets))
    return np.array(
        [[word in words for word in vocabulary] for words in word_sets], float
    )


def test_word_regression_converges_to_minimum(spark, odd_dir):
    fitted = training.fit_classifier(spark, odd_dir).collect()
    valid_examples = read_valid_examples(odd_dir)
    assert sorted(row.example_id for row in fitted) == sorted(valid_examples)
    features = word_features([valid_examples[row.example_id]["text"] for row in fitted])
    probabilities, objective = newton_fit(
        features, [row.target_class for row in fitted]
    )
    assert [row.target_probability for row in fitted] == pytest.approx(
        probabilities, abs=1e-5
    )
    assert [row.objective for row in fitted] == pytest.approx(
        [objective] * len(fitted), abs=1e-9
    )


def test_word_regression_converges_to_zero_gradient_on_real_texts(spark, tiny_dir):
    df = load(spark, tiny_dir, "labeled_texts").where(
        "text is not null and target_class >= 0"
    )
    model, _ = fit_word_regression(df, 254, 0.01)
    rows = df.collect()
    features = word_features([row.text for row in rows])
    weights = np.array([row.weights for row in model.weights.orderBy("word").collect()])
    error = (
        softmax(features @ weights + model.bias)
        - np.eye(8)[[row.target_class for row in rows]]
    )
    assert np.abs(features.T @ error / len(rows) + 0.01 * weights).max() < 1e-6
    assert np.abs(error.mean(axis=0)).max() < 1e-6


def test_word_regression_falls_back_to_joins_above_broadcast_limit(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice([0, 2, 5], 600).tolist()
    texts = [
        f"{rng.choice(['hot', 'wet', 'abcdef'[label]])} {''.join(rng.choice(list('xyzXYZ'), 4))}"
        for label in labels
    ]
    df = spark.createDataFrame(
        list(zip(range(600), texts, labels)),
        "example_id long, text string, target_class long",
    )
    model, objective = fit_word_regression(df, 254, 0.05, max_broadcast_weights=15)
    assert model.in_memory is None
    scored = model.with_logits(df, F.col("text")).sort("example_id").collect()
    fitted = softmax(np.array([row.logits for row in scored]))
    expected, min_objective = newton_fit(word_features(texts), labels, 0.05)
    assert fitted[np.array(labels)[:, None] == model.classes] == pytest.approx(
        expected, abs=1e-5
    )
    assert objective == pytest.approx(min_objective, abs=1e-9)


def test_head_converges_to_minimum_on_valid_embeddings(spark, tiny_dir, folder):
    source_rows = sorted(
        read_records(tiny_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    valid = [row | {"label": row["label"] * 3 - 4} for row in source_rows]
    invalid = [None, [], [1.0] * 63, [1.0] * 63 + [None], [np.nan] * 64, [np.inf] * 64]
    rows = valid + [
        {"vec_id": -1 - n, "embedding": v, "label": 2} for n, v in enumerate(invalid)
    ]
    rows.append({"vec_id": -99, "embedding": [1.0] * 64, "label": None})
    schema = pq.read_schema(f"{tiny_dir}/embeddings.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/embeddings.parquet")
    fitted = training.fit_head_on_embeddings(spark, folder).sort("vec_id").collect()
    features = np.array([row["embedding"] for row in valid])
    probabilities, objective = newton_fit(features, [row["label"] for row in valid])
    assert [row.target_probability for row in fitted] == pytest.approx(
        probabilities, abs=1e-6
    )
    assert fitted[0].objective == pytest.approx(objective, abs=1e-9)


@pytest.mark.parametrize("labels", ["label % 2", "4"])
def test_head_save_and_load_preserves_predictions(spark, tiny_dir, folder, labels):
    embeddings_df = load(spark, tiny_dir, "embeddings").withColumn(
        "label", F.expr(labels)
    )
    head, objective = fit_head(embeddings_df, decay=0.01)
    head.save(spark, folder)
    reloaded = records(Head.load(spark, folder).with_probabilities(embeddings_df))
    assert reloaded == records(head.with_probabilities(embeddings_df))
    assert 0 <= objective <= np.log(len(head.classes))
    assert all(sum(row["probabilities"]) == pytest.approx(1) for row in reloaded)
