"""Numerical tests for gradients and optimizer steps."""

import numpy as np
import pyarrow as pa
import pytest

from claimsift.functions.arrays import (
    log_softmax,
    cross_entropy_gradient,
    pack_ids,
    unpack_ids,
)
from claimsift.functions.bags import BagOfWordsMatrix
from claimsift.models.linear import LinearNetwork
from claimsift.training import lbfgs
from claimsift.training.adamw import AdamW


@pytest.mark.parametrize("normalize", [False, True])
@pytest.mark.parametrize("ids", [[[2, 3, 2], [], [0, 3]], [[], [], []]])
def test_linear_gradients_match_finite_differences(normalize, ids):
    network = LinearNetwork(3, normalize)
    rng = np.random.default_rng(0)
    weights = {"table": rng.normal(size=(5, 3)), "bias": rng.normal(size=3)}
    sequences = pa.array([[4], *ids], pa.list_(pa.int32()))[1:]
    targets = np.array([0, 2, 1])

    def loss(params):
        return -log_softmax(network.logits(params, sequences))[
            np.arange(3), targets
        ].mean()

    gradient_sums = network.zero_weights(5)
    logit_gradients = cross_entropy_gradient(
        network.logits(weights, sequences), targets
    )
    network.add_gradients(gradient_sums, sequences, logit_gradients)
    for name, gradient in gradient_sums.items():
        delta = rng.normal(0, 1e-6, weights[name].shape)
        f_plus, f_minus = (
            loss(weights | {name: weights[name] + sign * delta}) for sign in (1, -1)
        )
        assert np.vdot(gradient / 3, delta) == pytest.approx(
            (f_plus - f_minus) / 2, rel=1e-5
        )


def test_adamw_with_constant_gradient_steps_by_learning_rate_and_decays_all_weights():
    optimizer = AdamW(learning_rate=0.1, weight_decay=0.5)
    state = (np.full(3, 2.0), 0, 0)
    for step in (1, 2):
        state = optimizer.step(step, *state, np.array([7.0, 0.0, -3.0]))
    expected = [
        (2 * 0.95 - 0.1) * 0.95 - 0.1,
        2 * 0.95 * 0.95,
        (2 * 0.95 + 0.1) * 0.95 + 0.1,
    ]
    assert state[0] == pytest.approx(expected, abs=1e-5)


def test_lbfgs_backtracks_on_large_steps_and_raises_if_not_converged():
    scales = np.array([1.0, 30.0])

    def evaluate(point):
        distance = np.sqrt(1 + (point - 3) ** 2)
        return scales @ distance, scales * (point - 3) / distance

    point, value = lbfgs.minimize(
        evaluate, np.zeros(2), lambda g: 100 * g, tolerance=1e-9
    )
    assert (*point, value) == pytest.approx((3, 3, 31))
    with pytest.raises(RuntimeError, match="no minimum"):
        lbfgs.minimize(evaluate, np.zeros(2), lambda g: g, tolerance=1e-9, max_passes=2)


@pytest.mark.parametrize("dense_within", [0, 1, 2, 40])
@pytest.mark.parametrize("width", [1, 3, 8])
@pytest.mark.parametrize("ids", [[[2, 3, 2, 2], [], [0, 3]], [[], [], []]])
def test_bag_of_words_products_match_dense_count_matrix(ids, width, dense_within):
    packed = pack_ids(pa.array([ids[-1], *ids], pa.list_(pa.int32())))[1:]
    matrix = BagOfWordsMatrix(unpack_ids(packed), dense_within)
    rng = np.random.default_rng(0)
    counts = np.array([[row.count(n) for n in range(5)] for row in ids])
    weights = rng.normal(size=(5, width))
    updates = rng.normal(size=(3, width))
    assert matrix.times(weights) == pytest.approx(counts @ weights)
    expected = weights + counts.T @ updates
    matrix.add_to(weights, updates)
    assert weights == pytest.approx(expected)
